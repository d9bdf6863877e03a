from pyspark.sql import functions as F

from cardsentry.functions.vectors import one_hot_vector, sparse_vector
from cardsentry.operators.features import FeatureModel, fit_dictionary, fit_feature_model


def test_unseen_and_null_get_last_index(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "x string")
    model = fit_feature_model(train, categorical=["x"])
    new = spark.createDataFrame([(i, v) for i, v in enumerate(["c", "a", "b", "z", None])],
                                "i int, x string")
    out = model.transform(new).orderBy("i").collect()
    assert [r.x_indexed for r in out] == [0.0, 1.0, 2.0, 3.0, 3.0]
    assert model.width == 3
    assert [r.features.size for r in out] == [3] * 5
    assert [[int(i) for i in r.features.toArray().nonzero()[0]] for r in out] == [[0], [1], [2], [], []]
    assert [list(r.positions) for r in out] == [[0], [1], [2], [], []]


def test_numbers_indexed_as_text_ties_by_text(spark):
    df = spark.createDataFrame([(9.0,), (10.0,), (2.5,)], "x double")
    got = fit_dictionary(df, ["x"]).orderBy("index").collect()
    assert [r.value for r in got] == ["10.0", "2.5", "9.0"]


def test_blocks_follow_column_order(spark):
    df = spark.createDataFrame([("a", 1, 2.0), ("a", 2, None), ("b", 1, 4.0)], "s string, n int, d double")
    model = fit_feature_model(df, categorical=["s", "n"], numeric=["d"])
    assert model.sizes == {"s": 2, "n": 2} and model.width == 5
    rows = {r.n: r for r in model.transform(df).collect() if r.s == "a"}
    assert list(rows[1].positions) == [0, 2] and list(rows[2].positions) == [0, 3]
    # A null number is replaced by the training mean of that column.
    assert list(rows[2].numbers) == [3.0]
    assert rows[2].features[4] == 3.0


def test_save_and_load_give_the_same_vectors(spark, scratch):
    df = spark.createDataFrame([("a", 1.5), ("b", 2.5), ("a", None)], "s string, d double")
    model = fit_feature_model(df, categorical=["s", "d"])
    path = f"{scratch}/model"
    model.save(path)
    loaded = FeatureModel.load(spark, path)
    probe = spark.createDataFrame([("a", 2.5), ("z", 9.0), (None, None)], "s string, d double")
    before = model.transform(probe).select("s", "d", "features").collect()
    after = loaded.transform(probe).select("s", "d", "features").collect()
    assert sorted(before, key=str) == sorted(after, key=str)
    try:
        model.save(path)
        raised = False
    except Exception:
        raised = True
    assert raised
    model.save(path, overwrite=True)


def test_dictionary_counts_every_training_row(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "x string")
    got = {r.value: r["count"] for r in fit_dictionary(df, ["x"]).collect()}
    assert got == {"a": 2, "b": 1}
    assert fit_dictionary(df, ["x"]).agg(F.max("index")).first()[0] == 1


def test_vectors_do_not_describe_their_slots(spark):
    rows = spark.range(50).select(F.col("id").cast("string").alias("x"), F.col("id").cast("double").alias("y"))
    model = fit_feature_model(rows, categorical=["x"], numeric=["y"])
    encoded = model.transform(rows)
    assert encoded.schema["features"].metadata == {}
    assert {(int(r.x), r.features[50], sum(r.features.toArray()[:50])) for r in encoded.collect()} == {(i, float(i), 1.0) for i in range(50)}


def test_one_hot_vectors_equal_those_of_entries(spark):
    rows = spark.createDataFrame([([],), ([0],), ([1, 4, 19],)], "positions array<int>")
    ones = F.transform("positions", lambda _: F.lit(1.0))
    made = rows.select(one_hot_vector(20, F.col("positions")).alias("a"), sparse_vector(20, F.col("positions"), ones).alias("b")).collect()
    assert all(row.a == row.b for row in made)
