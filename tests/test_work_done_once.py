"""Costly columns are computed once, and only where something reads them."""

from pyspark.sql import functions as F

from cardsentry.operators.alerts import to_alerts
from cardsentry.operators.features import fit_dictionary
from cardsentry.plans import training
from cardsentry.schemas import ALERT_COLUMNS, TRAINING_COLUMNS


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_alerts_are_scored_for_the_filter_only(spark):
    rows = spark.range(4).select(*[F.lit(None).cast("string").alias(c) for c in ALERT_COLUMNS if c not in ("is_fraud", "merch_location")],
                                 F.lit(1.5).alias("merch_lat"), F.lit(2.5).alias("merch_long"), F.sqrt("id").alias("prediction"))
    alerts = to_alerts(rows)
    assert _plan(alerts).count("SQRT(") == 1
    assert [(r.is_fraud, r.merch_location.lat) for r in alerts.collect()] == [(1.0, 1.5)]


def test_plain_digits_are_written_for_distinct_numbers(spark):
    rows = spark.createDataFrame([(1e7, "1.0E7"), (1e7, "x"), (2.5e-5, "x"), (-0.0, None), (0.0, "x")], "n double, s string")
    found = fit_dictionary(rows, ["n", "s"])
    assert sorted((r.column, r.value, r["count"], r["index"]) for r in found.collect()) == [
        ("n", "-0.0", 1, 1), ("n", "0.0", 1, 2), ("n", "0.000025", 1, 3), ("n", "10000000.0", 2, 0), ("s", "1.0E7", 1, 1), ("s", "x", 3, 0)]


def test_training_rows_hold_no_unused_columns(spark, small_dir):
    assert sorted(training._training(spark, small_dir).columns) == sorted(["trans_num", *TRAINING_COLUMNS])
