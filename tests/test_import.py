import os

import pytest
from pyspark.sql import functions as F

from cardsentry.operators.labels import is_fraud, is_legitimate, is_not_fraud
from cardsentry.operators.split import split_part
from cardsentry.plans import importing
from cardsentry.schemas import CUSTOMER_TABLE, FRAUD_TABLE, NON_FRAUD_TABLE
from cardsentry.sources.tables import TableStore, read_table


def test_label_predicates(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (None,)], "is_fraud double")
    def pick(condition):
        return sorted(r[0] for r in df.where(condition).collect())

    assert pick(is_fraud()) == [1.0]
    assert pick(is_legitimate()) == [0.0]
    assert pick(is_not_fraud()) == [0.0, 2.0]


def test_import_append_and_overwrite(spark, small_dir, scratch):
    tx = read_table(spark, small_dir, "card_transactions")
    ch = read_table(spark, small_dir, "cardholders")
    store = TableStore(f"{scratch}/store")
    importing.run_import(tx, ch, store, mode="overwrite")
    once = {t: store.read(spark, t).count() for t in (CUSTOMER_TABLE, FRAUD_TABLE, NON_FRAUD_TABLE)}
    importing.run_import(tx, ch, store)
    twice = {t: store.read(spark, t).count() for t in once}
    assert twice == {t: 2 * n for t, n in once.items()}
    importing.run_import(tx, ch, store, mode="overwrite")
    assert {t: store.read(spark, t).count() for t in once} == once
    assert store.read(spark, FRAUD_TABLE).where("is_fraud != 1").count() == 0
    assert store.read(spark, NON_FRAUD_TABLE).where("is_fraud != 0").count() == 0
    assert "age" not in store.read(spark, CUSTOMER_TABLE).columns


def test_label_counts_law(spark, small_dir):
    counts = {r.outcome: r.rows for r in importing.import_label_counts(spark, small_dir).collect()}
    assert set(counts) == {"fraud", "non_fraud", "unlabelled", "no_cardholder"}
    assert counts["fraud"] + counts["non_fraud"] == importing.enriched_labelled_rows(spark, small_dir).count()


def test_upsert_rerun_replaces_rows(spark, small_dir, scratch):
    tx = read_table(spark, small_dir, "card_transactions")
    ch = read_table(spark, small_dir, "cardholders")
    store = TableStore(f"{scratch}/upsert")
    importing.run_upsert_import(tx, ch, store)
    first = importing.read_stored_rows(spark, store).collect()
    importing.run_upsert_import(tx, ch, store)
    second = importing.read_stored_rows(spark, store)
    assert sorted(second.collect()) == sorted(first)
    assert second.groupBy("trans_num").count().where("count > 1").count() == 0
    assert store.read(spark, CUSTOMER_TABLE).groupBy("cc_num").count().where("count > 1").count() == 0


def test_split_is_repeatable_and_near_seventy_thirty(spark):
    df = spark.range(20000).select(F.md5(F.col("id").cast("string")).alias("trans_num"))
    parts = df.select("trans_num", split_part("trans_num", 42).alias("p"))
    share = parts.where("p = 'test'").count() / 20000
    assert abs(share - 0.3) <= 0.01
    again = df.select("trans_num", split_part("trans_num", 42).alias("p"))
    assert sorted(parts.collect()) == sorted(again.collect())
    other = df.select("trans_num", split_part("trans_num", 7).alias("p"))
    assert sorted(parts.collect()) != sorted(other.collect())


@pytest.mark.parametrize("name", ["job_import", "job_import_csv", "training_rows"])
def test_stored_jobs_run(spark, small_dir, name):
    assert getattr(importing, name)(spark, small_dir).count() > 0


def test_preview_orders_by_text(spark, small_dir):
    rows = importing.preview_cardholders(spark, small_dir).collect()
    cards = [r.cc_num for r in rows]
    assert len(rows) == min(20, read_table(spark, small_dir, "cardholders").count())
    assert cards == sorted(cards, key=lambda s: s.encode("utf-8"))
    assert os.path.isdir(small_dir)


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json"])
def test_store_round_trip_by_format(spark, scratch, fmt):
    store = TableStore(f"{scratch}/{fmt}", fmt=fmt)
    df = spark.createDataFrame([("a", 1.5), ("b", None)], "k string, v double")
    store.write(df, "t", mode="overwrite")
    store.write(df, "t")
    assert sorted(store.read(spark, "t").select("k", "v").collect(), key=str) == \
        sorted(df.collect() * 2, key=str)
    assert TableStore("x", fmt="jdbc")._address("t") == ({"dbtable": "t"}, None)
