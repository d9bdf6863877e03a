"""Laws of the learned reports on the small tables."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsentry.plans import importing, replay, training


@pytest.fixture(scope="module")
def tables(small_dir):
    return small_dir


def test_training_counts(spark, tables):
    row = training.job_train(spark, tables).first()
    n_fraud = importing.enriched_labelled_rows(spark, tables).where("is_fraud = 1").count()
    assert row.n_fraud == n_fraud and row.n_scored == row.n_fraud + row.n_centres
    assert 0 <= row.n_matching <= row.n_scored and row.n_centres <= row.n_fraud
    widths = training.index_fit(spark, tables).count()
    assert row.width == widths
    numeric = training.job_train_numeric(spark, tables).first()
    assert numeric.width == training.index_fit(spark, tables).where(
        F.col("column").isin("cc_num", "category", "merchant")).count() + 3


def test_centres_and_balanced_set(spark, tables):
    width = training.job_train(spark, tables).first().width
    centres = training.kmeans_undersample(spark, tables).collect()
    rows = training.feature_vectors(spark, tables).collect()
    majority = [r for r in rows if r.label != 1]
    mean = np.zeros(width)
    for r in majority:
        mean[list(r.positions)] += 1
    mean /= len(majority)
    assert sum(c.n_rows for c in centres) == len(majority)
    assert np.allclose(sum(c.n_rows * np.array(c.features) for c in centres) / len(majority), mean)
    balanced = training.balanced_training_set(spark, tables).collect()
    frauds = sorted(tuple(np.nonzero(np.array(b.features))[0]) for b in balanced if b.label == 1.0)
    assert frauds == sorted(tuple(r.positions) for r in rows if r.label == 1)
    assert sum(1 for b in balanced if b.label == 0.0) == len(centres)


def test_forest_reports(spark, tables):
    trees = training.forest_train(spark, tables).collect()
    width = training.job_train(spark, tables).first().width
    assert len(trees) == 20 and all(t.features == width and 0 <= t.depth <= 5 for t in trees)
    predicted = training.forest_predict(spark, tables).collect()
    assert all((r.prediction == 1.0) == (r.p_fraud > 0.5) for r in predicted)
    assert all(r.same for r in training.forest_model_roundtrip(spark, tables).collect())
    h = training.holdout_evaluation(spark, tables).first()
    assert h.n_caught <= h.n_test_fraud and h.n_caught <= h.n_alerts <= h.n_test
    assert h.n_matching == h.n_test - h.n_test_fraud - h.n_alerts + 2 * h.n_caught


def test_index_unseen_uses_the_last_index(spark, tables):
    fitted = training.index_fit(spark, tables)
    sizes = {r.column: r["count"] for r in fitted.groupBy("column").count().collect()}
    rows = training.index_unseen(spark, tables).collect()
    for c, n in sizes.items():
        assert max(r[f"{c}_indexed"] for r in rows) <= n
    roundtrip = training.feature_model_roundtrip(spark, tables).collect()
    assert len(roundtrip) == len(rows)


def test_replay_and_detect_runs(spark, tables):
    alerts = replay.replay_and_detect(spark, tables)
    assert alerts.columns[-2:] == ["is_fraud", "merch_location"]
    assert alerts.where("is_fraud != 1.0").count() == 0


def test_csv_label_counts_law(spark, tables):
    counts = {r.outcome: r.rows for r in importing.import_label_counts_csv(spark, tables).collect()}
    assert set(counts) == {"fraud", "non_fraud", "unlabelled", "no_cardholder"}
    assert counts["fraud"] + counts["non_fraud"] == importing.job_import_csv(spark, tables).count()
