"""Reported outcomes, the versioned store, velocity, drift and thresholds on rows made up here."""

import datetime as dt
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from cardsentry.operators.drift import column_drift
from cardsentry.operators.ranking import running_totals
from cardsentry.operators.velocity import add_velocity
from cardsentry.plans import importing, monitoring, outcomes
from cardsentry.schemas import FRAUD_TABLE, NON_FRAUD_TABLE
from cardsentry.sources.tables import TableStore, read_table
from cardsentry.sources.versions import Versions


def test_a_stop_at_any_write_leaves_the_old_state(spark, scratch, small_dir, monkeypatch):
    tx, cards, reports = (read_table(spark, small_dir, t) for t in ("card_transactions", "cardholders", "fraud_reports"))
    versions = Versions(f"{scratch}/store")
    outcomes.import_version(tx, cards, versions)

    def rows():
        return sorted(importing.read_stored_rows(spark, TableStore(versions.current(spark))).collect(), key=str)

    before, write = rows(), TableStore.write
    for stop_at in range(4):
        calls = iter(range(10))

        def stopping(store, df, name, mode="append"):
            if next(calls) == stop_at:
                raise KeyboardInterrupt
            write(store, df, name, mode)

        monkeypatch.setattr(TableStore, "write", stopping)
        with pytest.raises(KeyboardInterrupt):
            outcomes.apply_reports(spark, versions, reports)
        assert rows() == before
    monkeypatch.setattr(TableStore, "write", write)
    outcomes.apply_reports(spark, versions, reports)
    after = rows()
    assert after != before and len(after) == len(before)
    outcomes.apply_reports(spark, versions, reports.orderBy(F.rand(3)))
    assert rows() == after and versions.note(spark) == "reports applied"
    store = TableStore(versions.current(spark))
    assert {r.is_fraud for r in store.read(spark, FRAUD_TABLE).collect()} == {1.0}
    assert {r.is_fraud for r in store.read(spark, NON_FRAUD_TABLE).collect()} == {0.0}
    stored = {r.trans_num for r in after}
    unmatched = {r.report_no for r in store.read(spark, outcomes.UNMATCHED_TABLE).collect()}
    assert unmatched == {r.report_no for r in reports.collect() if r.trans_num and r.is_fraud in (0, 1) and r.trans_num not in stored}


def test_no_version_yet(spark, scratch):
    with pytest.raises(FileNotFoundError):
        Versions(f"{scratch}/none").current(spark)


def test_velocity_matches_counting_every_pair(spark):
    random.seed(6)
    start = dt.datetime(2024, 3, 1)
    rows = [("busy" if i % 3 else "c2", f"t{i}", start + dt.timedelta(seconds=random.choice((0, 1, 86399, 86400, 86401, random.randint(0, 400000)))),
             None if i % 20 == 0 else round(random.random() * 100, 2)) for i in range(400)]
    rows += [(None, "n", start, 1.0), ("busy", "no time", None, 1.0), ("c2", "odd", start, math.inf), rows[0], rows[1]]
    found = add_velocity(spark.createDataFrame(rows, "cc_num string, trans_num string, trans_time timestamp, amt double"))
    paid = set(rows)
    got = {tuple(r[:4]): (r.n_before, r.amt_before) for r in found.collect()}
    assert set(got) == paid and found.count() == len(paid)
    for card, num, at, amt in paid:
        if card is None or at is None:
            assert got[card, num, at, amt] == (None, None)
            continue
        near = [p for p in paid if p[0] == card and p[2] and 1 <= (at - p[2]).total_seconds() <= 86400]
        n, total = got[card, num, at, amt]
        assert n == len(near)
        assert total == pytest.approx(sum(p[3] for p in near if p[3] and p[3] < math.inf), abs=1e-9)


def test_busy_card_is_spread_over_days(spark):
    card = F.when(F.col("id") % 3 < 3, "busy")
    rows = spark.range(20000).select(card.alias("cc_num"), F.col("id").cast("string").alias("trans_num"),
                                     F.timestamp_seconds(F.col("id") * 60).alias("trans_time"), F.lit(1.0).alias("amt"))
    result = add_velocity(rows)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"windowspecdefinition\(cc_num#\d+, day#\d+L?, at#", plan)
    assert result.agg(F.max("n_before")).first()[0] == 1440
    assert result.where("n_before <> least(cast(trans_num as int), 1440) or amt_before <> n_before").count() == 0


def test_velocity_over_other_spans(spark):
    rows = [("c", str(at), dt.datetime(1970, 1, 1) + dt.timedelta(seconds=at), 0.1) for at in (-9, -3, -1, 0, 4, 6, 7, 14, 99)]
    payments = spark.createDataFrame(rows, "cc_num string, trans_num string, trans_time timestamp, amt double")
    for seconds in (1, 7, 10):
        found = {int(r.trans_num): (r.n_before, r.amt_before) for r in add_velocity(payments, seconds).collect()}
        near = {at: sum(1 <= at - other <= seconds for other in found) for at in found}
        assert found == {at: (n, pytest.approx(n * 0.1)) for at, n in near.items()}


def test_velocity_reads_the_history_once(spark, small_dir):
    query = monitoring.card_velocity(spark, small_dir)._jdf.queryExecution()
    query.toRdd().count()
    final = query.executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1 and "Broadcast" not in final
    assert len(re.findall(r"(?<!, )Exchange hashpartitioning", final)) == 5


def test_drift_of_text_and_numbers(spark):
    nan = math.nan
    trained = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", nan), (None, None)], "name string, value double")
    live = spark.createDataFrame([("a", 2.0), ("c", 2.0), ("A", nan), ("b", nan), (None, 5.0)], "name string, value double")
    got = {r.feature: tuple(r[1:]) for r in column_drift(trained, live, ["name"], ["value"]).collect()}
    assert got["name"] == (5, 1, 2, pytest.approx((abs(2 / 3 - 1 / 4) + abs(1 / 3 - 1 / 4) + 1 / 4 + 1 / 4) / 2))
    assert got["value"] == (5, 0, 1, pytest.approx(1 / 3))
    same = {r.drift for r in column_drift(live, live, ["name"], ["value"]).collect()}
    assert same == {0.0}
    none = column_drift(trained, live.where("false"), ["name"], ["value"]).collect()
    assert [tuple(r[1:]) for r in none] == [(0, 0, 0, None)] * 2


def test_running_totals_go_on_over_ranges(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("g"), "id", F.lit(1).alias("n"))
    for parts in (1, 7):
        got = running_totals(rows, ["g"], [F.desc("id")], ["n"], parts)
        assert got.where("n <> floor((999 - id) / 3) + 1").count() == 0 and got.count() == 1000
