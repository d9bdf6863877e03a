from pyspark.sql import functions as F

from cardsentry.sources.csv_lines import scan_by_header, scan_by_position, split_fields, unquote

HEADER = "cc_num,first,last,trans_num,trans_date,trans_time,unix_time,category,merchant,amt,merch_lat,merch_long,is_fraud"
SWAPPED = "trans_num,cc_num,first,last,trans_date,trans_time,unix_time,category,merchant,amt,merch_lat,merch_long,is_fraud"


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_position_binding_and_dirty_lines(spark):
    # Made-up acquirer files for the test.
    files = {"a.csv": [
        HEADER + "\r",
        '4001,Ana,Ex,t1,2024-01-05T00:00:00.000+05:30,12:14:25,1704456865,travel,"Keeper, ""bees""",250.0,41.0,-100.0,1\r',
        "",
        HEADER,
        "4002,Bo, Spaced,t2,2024-01-05,01:00:00, 17 ,dining,m2,x,41.5,-99.5,0",
        "4003,Cy,Short,t3,2024-01-05",
        "4004,Di,Long,t4,2024-01-05,02:00:00,n/a,fuel,m4,,1,2,0,extra,more",
    ]}
    got = sorted(scan_by_position(_lines(spark, files)).collect(), key=lambda r: r.cc_num)
    assert [r.cc_num for r in got] == ["4001", "4002", "4003", "4004"]
    assert got[0].merchant == 'Keeper, "bees"' and got[0].is_fraud == 1.0 and got[0].amt == 250.0
    assert got[1].last == " Spaced" and got[1].unix_time == 17 and got[1].amt is None
    assert got[2].trans_date == "2024-01-05" and got[2].trans_time is None and got[2].is_fraud is None
    assert got[3].unix_time is None and got[3].amt is None and got[3].merch_lat == 1.0


def test_header_binding_law(spark):
    # Made-up files: the same two rows in the standard and in another column order.
    a = [HEADER, '4001,Ana,Ex,t1,2024-01-05,12:14:25,1,travel,"m, one",2.5,1.0,2.0,0',
         "4002,Bo,Ex,t2,2024-01-05,,2,dining,m2,3.5,1.0,2.0,1"]
    b = [", ".join(SWAPPED.split(",")),
         't1, 4001, Ana, Ex, 2024-01-05, 12:14:25, 1, travel, "m, one", 2.5, 1.0, 2.0, 0',
         "t2, 4002, Bo, Ex, 2024-01-05, , 2, dining, m2, 3.5, 1.0, 2.0, 1"]
    standard = scan_by_header(_lines(spark, {"a.csv": a}))
    swapped = scan_by_header(_lines(spark, {"b.csv": b}))
    assert sorted(standard.collect()) == sorted(swapped.collect())
    row = standard.where("cc_num = '4002'").first()
    assert row.trans_time is None and row.is_fraud == "1"


def test_long_quoted_fields_are_read_whole(spark):
    long, doubled = "x," * 100_000, '""' * 100_000
    line = spark.createDataFrame([(f'1,"{long}","{doubled}",2',)], "line string")
    values = line.select(F.transform(split_fields("line"), unquote)).first()[0]
    assert values == ["1", long, '"' * 100_000, "2"]
