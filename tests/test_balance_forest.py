import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardsentry.functions.vectors import sparse_vector
from cardsentry.operators.balance import _in_shards, balanced_set, dense_array, kmeans_centres
from cardsentry.operators.features import fit_feature_model
from cardsentry.operators.forest import load_forest, save_forest, score, train_forest, tree_summary
from cardsentry.operators.sparse_forest import best_splits


def _encoded(spark, rows, categorical=("a", "b")):
    df = spark.createDataFrame(rows, "trans_num string, a string, b string, is_fraud double")
    model = fit_feature_model(df, categorical=list(categorical))
    return model, model.transform(df)


def _dense(centres, width):
    return [(r.centre_id, r.n_rows, np.array(r.f))
            for r in centres.select("centre_id", "n_rows",
                                    dense_array(F.col("indices"), F.col("values"), width).alias("f")).collect()]


def _majority_mean(encoded, width):
    rows = encoded.where("is_fraud != 1").select("positions").collect()
    m = np.zeros(width)
    for r in rows:
        m[list(r.positions)] += 1
    return m / len(rows), len(rows)


@pytest.mark.parametrize("shard_rows", [None, 200])
def test_centre_laws(spark, shard_rows):
    rng = np.random.default_rng(0)
    rows = [(f"t{i}", f"a{rng.integers(12)}", f"b{rng.integers(30)}", 0.0) for i in range(600)]
    rows += [(f"f{i}", "a0", "b0", 1.0) for i in range(8)]
    model, enc = _encoded(spark, rows)
    centres = _dense(kmeans_centres(enc, model.width, shard_rows=shard_rows), model.width)
    mean, n_major = _majority_mean(enc, model.width)
    assert 1 <= len(centres) <= 8
    assert sorted(c[0] for c in centres) == list(range(len(centres)))
    assert sum(c[1] for c in centres) == n_major
    weighted = sum(c[1] * c[2] for c in centres) / n_major
    assert np.allclose(weighted, mean)
    for _, _, f in centres:
        assert f.min() >= 0 and f.max() <= 1
        assert f[:model.sizes["a"]].sum() <= 1 + 1e-9 and f[model.sizes["a"]:].sum() <= 1 + 1e-9


def test_few_distinct_vectors_are_the_centres(spark):
    rows = [(f"t{i}", f"a{i % 3}", f"b{i % 3}", 0.0) for i in range(9)]
    rows += [(f"f{i}", "a9", "b9", 1.0) for i in range(5)]
    model, enc = _encoded(spark, rows)
    centres = _dense(kmeans_centres(enc, model.width), model.width)
    assert len(centres) == 3 and sorted(c[1] for c in centres) == [3, 3, 3]
    assert all(set(np.unique(c[2])) <= {0.0, 1.0} for c in centres)


def test_single_fraud_gives_majority_mean_and_none_is_an_error(spark):
    rows = [(f"t{i}", f"a{i % 4}", f"b{i % 5}", 0.0) for i in range(40)] + [("f", "a0", "b0", 1.0)]
    model, enc = _encoded(spark, rows)
    centres = _dense(kmeans_centres(enc, model.width), model.width)
    mean, _ = _majority_mean(enc, model.width)
    assert len(centres) == 1 and np.allclose(centres[0][2], mean)
    with pytest.raises(ValueError):
        kmeans_centres(enc.where("is_fraud = 0"), model.width)


def test_forest_laws_and_round_trip(spark, scratch):
    rng = np.random.default_rng(1)
    # A planted rule: category "bad" is fraud.
    rows = [(f"t{i}", rng.choice(["bad", "ok1", "ok2", "ok3"]), f"b{rng.integers(6)}", 0.0) for i in range(400)]
    rows = [(t, a, b, 1.0 if a == "bad" else 0.0) for t, a, b, _ in rows]
    model, enc = _encoded(spark, rows)
    train_part = enc.where(F.xxhash64("trans_num") % 3 != 0)
    test_part = enc.where(F.xxhash64("trans_num") % 3 == 0)
    centres = kmeans_centres(train_part, model.width)
    forest = train_forest(balanced_set(train_part, centres, model.width))
    trees = tree_summary(spark, forest).collect()
    assert len(trees) == 20
    assert all(0 <= t.depth <= 5 and t.nodes % 2 == 1 and t.nodes <= 2 ** (t.depth + 1) - 1 for t in trees)
    assert all(t.features == model.width for t in trees)
    scored = score(forest, test_part).collect()
    assert all(0 <= r.p_fraud <= 1 and r.prediction == (1.0 if r.p_fraud > 0.5 else 0.0) for r in scored)
    assert sum(r.prediction == r.is_fraud for r in scored) / len(scored) > 0.95
    path = f"{scratch}/forest"
    save_forest(forest, path)
    with pytest.raises(Exception):
        save_forest(forest, path)
    again = score(load_forest(path), test_part).collect()
    assert [(r.p_fraud, r.prediction) for r in again] == [(r.p_fraud, r.prediction) for r in scored]


def test_more_shards_than_centres_stay_bounded(spark):
    rng = np.random.default_rng(5)
    rows = [(f"t{i}", f"a{rng.integers(12)}", f"b{rng.integers(30)}", 0.0) for i in range(600)]
    rows += [(f"f{i}", "a0", "b0", 1.0) for i in range(3)]
    model, enc = _encoded(spark, rows)
    # Shards of 50 rows for k = 3: local centres are merged over several levels.
    centres = _dense(kmeans_centres(enc, model.width, shard_rows=50), model.width)
    mean, n_major = _majority_mean(enc, model.width)
    assert 1 <= len(centres) <= 3
    assert sum(c[1] for c in centres) == n_major
    assert np.allclose(sum(c[1] * c[2] for c in centres) / n_major, mean)
    for _, _, f in centres:
        assert f.min() >= 0 and f.max() <= 1


def test_numeric_slots_take_group_means(spark):
    df = spark.createDataFrame(
        [(f"t{i}", f"a{i % 7}", float(i % 11), 0.0) for i in range(300)]
        + [(f"f{i}", "a0", 100.0, 1.0) for i in range(4)],
        "trans_num string, a string, x double, is_fraud double")
    model = fit_feature_model(df, categorical=["a"], numeric=["x"])
    enc = model.transform(df)
    for shard_rows in (40, None):
        got = kmeans_centres(enc, model.width, n_numeric=1, shard_rows=shard_rows)
        centres = _dense(got, model.width)
        total = sum(c[1] for c in centres)
        assert total == 300 and len(centres) <= 4
        assert abs(sum(c[1] * c[2][-1] for c in centres) / total - np.mean([i % 11 for i in range(300)])) < 1e-9


def test_identical_majority_rows_give_one_centre(spark):
    rows = [(f"t{i}", "a1", "b1", 0.0) for i in range(50)] + [(f"f{i}", "a0", "b0", 1.0) for i in range(4)]
    model, enc = _encoded(spark, rows)
    centres = _dense(kmeans_centres(enc, model.width), model.width)
    assert len(centres) == 1 and centres[0][1] == 50


@pytest.mark.parametrize("shard_rows", [None, 300, 50])
def test_planted_groups_are_found_in_one_shard_and_in_many(spark, shard_rows):
    rng = np.random.default_rng(4)
    columns = list("abcdef")
    rows = [(i % 20, *(f"{c}{i % 20 if rng.random() < 0.85 else rng.integers(100, 200)}" for c in columns), 0.0) for i in range(2000)]
    rows += [(-1, *(["x"] * 6), 1.0) for _ in range(20)]
    df = spark.createDataFrame(rows, f"planted int, {', '.join(f'{c} string' for c in columns)}, is_fraud double")
    model = fit_feature_model(df, categorical=columns)
    encoded = model.transform(df)
    centres = _dense(kmeans_centres(encoded, model.width, shard_rows=shard_rows), model.width)
    # Each planted group has its own value in most columns, so its centre is near those positions.
    own = {r.planted: r.positions for r in encoded.where("planted >= 0 and " + " and ".join(f"{c} = concat('{c}', planted)" for c in columns)).collect()}
    found = [max(own, key=lambda g: f[list(own[g])].sum()) for _, _, f in centres]
    assert sorted(found) == list(range(20))


def test_ids_have_no_gaps_for_many_centres(spark):
    card = F.concat(F.lit("c"), F.floor(F.col("id") / 5))
    rows = spark.range(45_000).select(card.alias("a"), F.concat(F.lit("m"), F.col("id") % 1000).alias("b"), F.lit(0.0).alias("is_fraud"))
    encoded = (lambda m: (m.width, m.transform(rows)))(fit_feature_model(rows, categorical=["a", "b"]))
    centres = kmeans_centres(encoded[1], encoded[0], k=20_000)
    n, low, high, ids, total = centres.selectExpr(
        "count(*)", "min(centre_id)", "max(centre_id)", "count(distinct centre_id)", "sum(n_rows)").first()
    assert (low, high, ids, total) == (0, n - 1, n, 45_000) and 15_000 < n <= 20_000


def test_forest_fits_vectors_with_millions_of_slots(spark):
    slots = 6_000_000
    # Made-up rows: slot 7 tells the label, every row has a slot of its own besides.
    own = (F.col("id") * 9973 + 100).cast("int")
    rows = spark.range(600).select(
        F.when(F.col("id") % 2 == 0, F.array(F.lit(7), own)).otherwise(F.array(own)).alias("i"), (F.col("id") % 2 == 0).cast("double").alias("label"))
    balanced = rows.select(sparse_vector(slots, F.col("i"), F.transform("i", lambda _: F.lit(1.0))).alias("features"), "label")
    forest = train_forest(balanced, numTrees=3, maxDepth=2)
    assert [t.numFeatures for t in forest.trees] == [slots] * 3
    assert score(forest, balanced).where("p_fraud between 0 and 1").count() == 600


def test_best_splits_count_missing_numbers_as_zeros():
    found = pa.table({"node": pa.array([0, 0, 0], pa.int32()), "feature": pa.array([2, 2, 5], pa.int32()),
                      "value": [1.0, 0.5, -1.0], "none": [0.0, 1.0, 1.0], "some": [4.0, 0.0, 1.0]})
    (best,) = best_splits(found, np.array([[6.0, 4.0]]), 10, 7000, 1, 0.0).to_pylist()
    assert (best["feature"], best["threshold"], best["none"], best["some"]) == (2, 0.75, 6.0, 0.0)
    assert best["gain"] == pytest.approx(0.48)


def test_shards_hold_similar_points_and_no_more_than_asked(spark):
    points = spark.range(4000).select(
        F.array((F.col("id") % 8).cast("int"), (8 + F.col("id") / 8).cast("int")).alias("positions"),
        F.array().cast("array<double>").alias("numbers"), F.lit(1.0).alias("weight"))
    found = _in_shards(points, 4000, 500).groupBy("shard").agg(F.count("*"), F.countDistinct(F.col("positions")[0])).collect()
    assert sorted(tuple(r) for r in found) == [(shard, 500, 1) for shard in range(8)]
    far = points.withColumn("numbers", F.array((F.col("positions")[0] % 2 * 1000).cast("double"), F.rand(1)))
    assert _in_shards(far, 4000, 2000).select("shard", F.col("numbers")[0]).distinct().count() == 2


def test_encoded_rows_carry_no_vectors_until_asked(spark):
    df = spark.createDataFrame([("t1", "a1", "b1", 0.0), ("t2", "a2", "b1", 1.0)], "trans_num string, a string, b string, is_fraud double")
    model = fit_feature_model(df, categorical=["a", "b"])
    encoded = model.encode(df)
    assert "positions" in encoded.columns and "features" not in encoded.columns
    assert model.with_vectors(encoded).select("trans_num", "features").collect() == model.transform(df).select("trans_num", "features").collect()
