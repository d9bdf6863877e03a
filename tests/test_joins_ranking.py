import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardsentry.operators.joins import JoinPlan, join_dimension
from cardsentry.operators.ranking import dense_index


def _facts_and_dim(spark):
    rng = random.Random(7)
    # One hot key holds a third of the rows; some keys are null or unknown.
    keys = ["hot"] * 300 + [f"k{rng.randrange(40)}" for _ in range(560)] + [None] * 20 + ["unknown"] * 20
    facts = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key string, id long")
    dim_rows = [(f"k{i}", float(i)) for i in range(40)] + [("hot", -1.0), ("k3", 33.0)]
    dim = spark.createDataFrame(dim_rows, "key string, v double")
    return facts, dim


def test_salted_join_equals_broadcast_join(spark):
    facts, dim = _facts_and_dim(spark)
    salted_plan = JoinPlan(max_broadcast_bytes=0, hot_key_rows=50)
    for how in ("inner", "left"):
        plain = join_dimension(facts, dim, "key", how=how, broadcast=True)
        salted = join_dimension(facts, dim, "key", how=how, plan=salted_plan)
        assert salted.columns == plain.columns
        assert sorted(salted.collect(), key=str) == sorted(plain.collect(), key=str)
    # A card listed twice doubles its rows; null and unknown keys vanish from inner joins.
    inner = join_dimension(facts, dim, "key", plan=salted_plan)
    assert inner.count() == 300 + facts.where("key like 'k%'").count() + facts.where("key = 'k3'").count()


def test_salted_plan_spreads_the_hot_key(spark):
    facts, dim = _facts_and_dim(spark)
    joined = join_dimension(facts, dim, "key", plan=JoinPlan(max_broadcast_bytes=0, hot_key_rows=50))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "__salt" in plan


def test_dense_index_matches_row_number(spark):
    rng = random.Random(3)
    rows = [(g, f"v{i}", rng.randrange(5)) for g in ("a", "b", "c") for i in range(rng.randrange(1, 200))]
    df = spark.createDataFrame(rows, "g string, v string, n long")
    got = dense_index(df, ["g"], [F.desc("n"), F.asc("v")], num_partitions=7)
    w = Window.partitionBy("g").orderBy(F.desc("n"), F.asc("v"))
    expected = df.withColumn("index", F.row_number().over(w) - 1)
    assert sorted(got.collect()) == sorted(expected.collect())


def test_unsupported_join_type_is_refused(spark):
    import pytest
    facts, dim = _facts_and_dim(spark)
    with pytest.raises(ValueError):
        join_dimension(facts, dim, "key", how="right")


def test_hot_file_header_join_salted(spark):
    from cardsentry.sources.csv_lines import scan_by_position
    header = "cc_num,first,last,trans_num,trans_date,trans_time,unix_time,category,merchant,amt,merch_lat,merch_long,is_fraud"
    # Made-up lines: one file holds most of the rows, and some lines repeat.
    rows = [("big.csv", 1, header)] + [("big.csv", i + 2, f"{i % 7},a,b,t{i},d,t,1,c,m,1.0,2.0,3.0,0")
                                       for i in range(300)]
    rows += [("small.csv", 1, header), ("small.csv", 2, "9,a,b,s,d,t,1,c,m,1.0,2.0,3.0,1")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    plain = scan_by_position(lines)
    salted = scan_by_position(lines, JoinPlan(max_broadcast_bytes=0, hot_key_rows=20))
    assert sorted(plain.collect()) == sorted(salted.collect())
    assert salted.count() == 301
