"""Merchants suspected of leaking card data, on payments made up for the test."""

import datetime as dt

from cardsentry.operators.leaks import cards_by_merchant, leak_suspicion
from cardsentry.plans import outcomes
from cardsentry.sources.tables import TableStore

SCHEMA = "cc_num string, merchant string, trans_time timestamp, fraud boolean"


def day(n, seconds=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n, seconds=seconds)


def test_first_fraud_decides_who_was_hit(spark):
    rows = [
        ("a", "cafe", day(0), False), ("a", "shop", day(30), True), ("a", "shop", day(40), False),  # exactly 30 days
        ("b", "cafe", day(0), False), ("b", "web", day(30, 1), True), ("b", "cafe", day(31), False),  # a second too late
        ("c", "cafe", day(5), False), ("c", "web", None, True),  # fraud at an unknown time: neither hit nor open
        ("d", "cafe", day(9), False), ("d", "cafe", day(9), False), ("d", None, day(9), False),
        ("e", "shop", day(3), False), ("e", "shop", day(3), True),  # at the same instant: not after the visit
        (None, "cafe", day(1), False), (None, "kiosk", day(1), False),
    ]
    cards = cards_by_merchant(spark.createDataFrame(rows, SCHEMA))
    found = {r.merchant: tuple(r)[1:] for r in leak_suspicion(cards).collect()}
    assert found == {"cafe": (4, 1, 1, 1.5), "shop": (2, 0, 0, 0.0), "kiosk": (0, 0, 0, None)}


def test_no_hit_or_no_payment(spark):
    one = spark.createDataFrame([("a", "cafe", day(0), False)], SCHEMA)
    assert [tuple(r) for r in leak_suspicion(cards_by_merchant(one)).collect()] == [("cafe", 1, 0, 1, None)]
    assert leak_suspicion(cards_by_merchant(one.limit(0))).count() == 0


def test_stored_rows_become_payments_once(spark, scratch, monkeypatch):
    rows = [
        ("a", "1", day(0), "cafe", 0.0), ("a", "1", day(0), "cafe", 0.0), ("a", "2", day(3), "shop", 1.0), ("a", "2", day(3), "shop", 1.0),
        ("b", "3", day(1), "cafe", 0.0), ("b", "4", day(2), "cafe", 0.0), ("b", "4", day(2), "cafe", 1.0),  # labelled both ways: a fraud
        ("c", "5", day(1), "cafe", 0.0), ("c", "6", None, "shop", 1.0), ("d", "7", day(1), "cafe", 0.0), ("d", "8", day(1), None, 0.0),
        (None, "9", day(1), "cafe", 1.0), (None, "10", day(1), "kiosk", 0.0), ("e", "11", day(2), "cafe", None),
    ]
    stored = spark.createDataFrame(rows, "cc_num string, trans_num string, trans_time timestamp, merchant string, is_fraud double").selectExpr(
        "*", "'travel' as category", "1.5 as amt", "0.0 as merch_lat", "0.0 as merch_long", "2.0 as distance", "40 as age")
    plans, keep = [], outcomes.reliable_checkpoint

    def keeping(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return keep(df)

    monkeypatch.setattr(outcomes, "reliable_checkpoint", keeping)
    store = TableStore(f"{scratch}/leaks")
    found = {r.merchant: tuple(r)[1:4] for r in outcomes.trace_leaks(stored, store).collect()}
    assert found == {"cafe": (5, 2, 2), "kiosk": (0, 0, 0)}
    assert sorted(map(tuple, store.read(spark, outcomes.EXPOSED_TABLE).collect())) == [("cafe", "d"), ("cafe", "e")]
    assert sum("Aggregate [" in line and "trans_num" in line for line in plans[0].splitlines()) == 1
