import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardsentry.functions.dates import age_years, birth_date, event_time, message_event_time
from cardsentry.functions.geo import distance_km
from cardsentry.functions.messages import decode_messages, encode_transactions, parse_message
from cardsentry.functions.text import double_text, read_number
from cardsentry.schemas import TRANSACTION_SCHEMA


def test_event_time_is_strict(spark):
    rows = [("2020-06-21T00:00:00.000+05:30", "12:14:25"), ("2020-06-21", "12:14:25"),
            ("2020-06-21", None), (None, "12:14:25"), ("2020-06-21", "1:14:25"),
            ("2020-06-21", "12:14:25.123"), ("2020-02-30", "10:00:00")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(event_time("d", "t")).collect()]
    assert got == [dt.datetime(2020, 6, 21, 12, 14, 25), dt.datetime(2020, 6, 21, 12, 14, 25),
                   None, None, None, None, None]


def test_event_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-01-05", "12:14:25")], "d string, t string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        epoch = df.select(F.unix_timestamp(event_time("d", "t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert epoch == int(dt.datetime(2024, 1, 5, 12, 14, 25, tzinfo=dt.timezone.utc).timestamp())


def test_birth_date_takes_written_date(spark):
    rows = [("1930-03-10T00:00:00.000+05:53",), ("1984-02-01",), ("1984-02-30",), ("abc",), (None,)]
    df = spark.createDataFrame(rows, "dob string")
    got = [r[0] for r in df.select(birth_date("dob")).collect()]
    assert got == [dt.date(1930, 3, 10), dt.date(1984, 2, 1), None, None, None]


def test_age_in_whole_365_day_years(spark):
    births = [dt.date(1984, 2, 1), dt.date(1984, 2, 11), dt.date(1984, 2, 12), dt.date(2024, 6, 1), None]
    df = spark.createDataFrame([(b,) for b in births], "b date")
    got = [r[0] for r in df.select(age_years("b", dt.date(2024, 2, 1))).collect()]
    assert got == [40, 40, 39, 0, None]


@pytest.mark.parametrize("points, expected", [
    ((0.0, 0.0, 0.0, 0.0), 0.0),
    ((0.0, 0.0, 0.0, 1.0), 111.19),
    ((0.0, 0.0, 90.0, 0.0), 10007.54),
    ((0.0, 0.0, 0.0, 180.0), 20015.09),
    ((60.0, 0.0, 60.0, 1.0), 55.6),
    ((0.0, 179.5, 0.0, -179.5), 111.19),
    ((2.5, 0.0, -2.5, 180.0), 20015.09),
    ((None, 0.0, 0.0, 1.0), None),
])
def test_haversine(spark, points, expected):
    df = spark.createDataFrame([points], "a double, b double, c double, d double")
    assert df.select(distance_km("a", "b", "c", "d")).first()[0] == expected


def test_double_text_plain_shortest(spark):
    values = [1e7, 1.2345678e7, 1.23456789e7, 1e-4, -1.5e-5, 250.0, 46.82, 0.1 + 0.2, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(double_text("x")).collect()]
    assert got == ["10000000.0", "12345678.0", "12345678.9", "0.0001", "-0.000015", "250.0",
                   "46.82", "0.30000000000000004", None]
    assert [float(g) for g in got[:-1]] == values[:-1]


def test_message_time_rules(spark):
    rows = [("12:14:25", "2024-01-05T00:00:00.000+05:30"), ("12:14:25", None),
            ("2024-07-02 03:04:05", None), ("2024-07-02 03:04:05.250", None),
            ("12:14:25.5", "2024-01-05"), ("1:14:25", "2024-01-05"), ("junk", "2024-01-05")]
    df = spark.createDataFrame(rows, "t string, d string")
    got = [r[0] for r in df.select(message_event_time("t", "d")).collect()]
    assert got == [dt.datetime(2024, 1, 5, 12, 14, 25), None, dt.datetime(2024, 7, 2, 3, 4, 5),
                   dt.datetime(2024, 7, 2, 3, 4, 5), dt.datetime(2024, 1, 5, 12, 14, 25), None, None]


def _records(spark, values):
    rows = [(0, i, None if v is None else bytearray(v.encode("utf-8"))) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary")


def test_decode_bad_messages_give_nulls(spark):
    # Made-up message payloads for the test, some deliberately broken.
    values = ['junk', '{"cc_num": "1", "amt": "x"', '[1, 2]', None,
              '{"cc_num": 42, "amt": 12.50, "extra": {"a": 1}, "merch_lat": "12,50"}',
              '{"cc_num": "7", "amt": "3.5", "trans_time": "2024-07-02 03:04:05"}']
    rows = decode_messages(_records(spark, values)).orderBy("offset").collect()
    for r in rows[:4]:
        assert all(r[c] is None for c in ("cc_num", "trans_num", "amt", "trans_time"))
    assert rows[4]["cc_num"] == "42" and rows[4]["amt"] == 12.5 and rows[4]["merch_lat"] is None
    assert rows[5]["cc_num"] == "7" and rows[5]["trans_time"] == dt.datetime(2024, 7, 2, 3, 4, 5)


def test_encode_then_decode_round_trip(spark):
    row = ("4000000000000001", "Ana", None, "t1", "2024-01-05T00:00:00.000+05:30", "12:14:25",
           1704456865, "travel", 'Keeper, "bees" & Söhne', 250.0, 41.0, -100.0, 1.0)
    df = spark.createDataFrame([row], TRANSACTION_SCHEMA)
    value = encode_transactions(df).first()[0]
    import json
    parsed = json.loads(value)
    assert list(parsed) == [f.name for f in TRANSACTION_SCHEMA.fields]
    assert parsed["last"] is None and parsed["amt"] == "250.0" and parsed["unix_time"] == "1704456865"
    decoded = decode_messages(_records(spark, [value])).first()
    assert decoded["merchant"] == row[8] and decoded["amt"] == 250.0
    assert decoded["trans_time"] == dt.datetime(2024, 1, 5, 12, 14, 25)


def test_alert_json_leaves_out_nulls(spark):
    from cardsentry.functions.messages import encode_alerts
    rows = [("4001", "t1", dt.datetime(2024, 7, 1, 0, 10, 45), "travel", None, 12.5, 3.0, None, 1.0, None, 2.0)]
    df = spark.createDataFrame(rows, "cc_num string, trans_num string, trans_time timestamp, category string, "
                               "merchant string, amt double, distance double, age int, is_fraud double, "
                               "lat double, lon double")
    df = df.withColumn("merch_location", F.struct(F.col("lat").alias("lat"), F.col("lon").alias("lon")))
    import json
    value = json.loads(encode_alerts(df).first()[0])
    assert value == {"cc_num": "4001", "trans_num": "t1", "trans_time": "2024-07-01T00:10:45.000Z",
                     "category": "travel", "amt": 12.5, "distance": 3.0, "is_fraud": 1.0,
                     "merch_location": {"lon": 2.0}}


def test_double_text_reads_back_at_every_magnitude(spark):
    values = [1.2345678901234568e-05, 1.23e-22, 5e-324, 1e18, 1.7976931348623157e308, -2.5e7, 12345678.9, 0.0, 250.0]
    texts = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(double_text("v")).collect()]
    assert [float(t) for t in texts] == values
    assert not any("E" in t for t in texts)


def test_only_decimal_text_is_a_number(spark):
    rows = spark.createDataFrame([(t,) for t in ("12", " 1.5 ", "1e3", "12d", "12f", "0x1p3", "x", "")], "t string")
    assert [r[0] for r in rows.select(read_number("t", "double")).collect()] == [12, 1.5, 1000, None, None, None, None, None]


def test_bare_numbers_keep_their_text(spark):
    # Made-up payloads for the test.
    long_note = "5, " * 30_000 + '\\\\ \\" 7'
    payloads = ['{"trans_num": 1.50, "merchant": "a, 2.50 \\" 3", "category": -1e3, "amt": 12.30, "cc_num": 4005519200000004}',
                '{"note": "' + long_note + '", "trans_num": 0.10, "merchant": null, "category": true}',
                '{"trans_num": 01}', '[1.50]']
    rows = spark.createDataFrame([(p,) for p in payloads], "text string").select(parse_message(F.col("text")).alias("m")).collect()
    assert tuple(rows[0].m[c] for c in ("trans_num", "merchant", "category", "amt", "cc_num")) == (
        "1.50", 'a, 2.50 " 3', "-1e3", "12.30", "4005519200000004")
    assert (rows[1].m.trans_num, rows[1].m.merchant, rows[1].m.category) == ("0.10", None, "true")
    assert rows[2].m is None and rows[3].m is None


def test_only_whole_json_objects_are_messages(spark):
    # Made-up payloads for the test, most deliberately broken.
    good = ['{"cc_num": "1"}', ' {"cc_num" : "1", "x": {"y": [true]}} ', '{"x": 5, "cc_num": "1"}']
    bad = ['', 'null', '"a"', 'true', '""', '{}, {}', '{"cc_num": "1"} x', '{"cc_num": "1"}] x', '{"cc_num": "1"},',
           "{'cc_num': '1'}", '{"cc_num": NaN}', '{"cc_num": "1", "x": tru}', '{"cc_num": "1"', '{"cc_num": "1"}, {}, {}', None]
    rows = spark.createDataFrame([(p,) for p in [*good, *bad]], "text string").select(parse_message(F.col("text"), ["cc_num"]).alias("m")).collect()
    assert [r.m and r.m.cc_num for r in rows] == ["1"] * len(good) + [None] * len(bad)
    assert all(r.m is None for r in rows[len(good):])


def test_only_fields_in_use_are_parsed(spark):
    decoded = decode_messages(spark.createDataFrame([(0, 1, b'{"cc_num": "1"}')], "partition int, offset long, value binary"))
    assert "first" not in decoded._jdf.queryExecution().optimizedPlan().toString()


def test_rare_exponents_do_not_lengthen_the_code_for_other_numbers(spark):
    plan = spark.range(1).select(double_text(F.col("id") / 7).alias("t"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract") <= plan.count("lambda") and [r.t for r in spark.range(1).select(double_text(F.lit(1e9)).alias("t")).collect()] == ["1000000000.0"]
