import json

from pyspark.sql import functions as F

from cardsentry.functions.messages import encode_transactions
from cardsentry.schemas import TRANSACTION_SCHEMA
from cardsentry.sources.channel import Channel
from cardsentry.streaming import stages

CARDHOLDERS = [("4001", "A", "B", "F", "s", "c", "KS", "0501", 40.0, -100.0, "j", "1984-02-01T00:00:00.000+05:30"),
               ("4002", "C", "D", "M", "s", "c", "KS", "501", 41.0, -101.0, "j", "1990-06-30")]


def _cardholders(spark):
    return spark.createDataFrame(CARDHOLDERS, "cc_num string, first string, last string, gender string, "
                                 "street string, city string, state string, zip string, lat double, "
                                 "long double, job string, dob string")


def _transactions(spark, start, n):
    # Made-up transactions for the test; every third names an unknown card.
    rows = [("4001" if i % 3 == 0 else "4002" if i % 3 == 1 else "9999", "x", "y", f"t{i}",
             "2024-01-05T00:00:00.000+05:30", "12:14:25", 1704456865, "travel", f"m{i % 4}",
             float(10 * i), 41.0, -100.0, float(i % 2)) for i in range(start, start + n)]
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA)


def test_unscored_reasons(spark):
    # Made-up payloads for the test.
    values = [None, "not json", '{"cc_num": "4001"', '{"amt": "1"}', '{"cc_num": "9999"}',
              '{"cc_num": "4001", "amt": "x"}']
    rows = [(0, i, None if v is None else bytearray(v.encode())) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, "partition int, offset long, value binary")
    got = {r.offset: r.reason for r in stages.unscored(records, _cardholders(spark)).collect()}
    assert got == {0: "no_value", 1: "bad_json", 2: "bad_json", 3: "no_card", 4: "no_card"}


def test_published_values_parse_back(spark, scratch):
    channel = Channel(path=f"{scratch}/channel")
    channel.publish(encode_transactions(_transactions(spark, 0, 5)))
    records = spark.read.parquet(channel.path)
    assert records.columns == ["topic", "partition", "offset", "timestamp", "key", "value"]
    values = [json.loads(r.v) for r in records.select(F.col("value").cast("string").alias("v")).collect()]
    assert sorted(v["trans_num"] for v in values) == [f"t{i}" for i in range(5)]
