"""Retraining: fit on newer payments, compare with the model in use, switch if better.

Saved models are kept in a :class:`~cardsentry.sources.versions.Versions`
folder.  Detection started with ``models.current(spark)`` loads the pair in
use; a new pair is saved beside it and becomes current in one step, or never.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.plans.outcomes import job_apply_reports, with_outcomes
from cardsentry.plans.training import load_models, message_rows, save_models, train, trained_model_dir, trained_row_count
from cardsentry.schemas import TRAINING_COLUMNS
from cardsentry.session import reliable_checkpoint, run_dir
from cardsentry.sources.tables import read_table
from cardsentry.sources.versions import Versions
from cardsentry.streaming import stages

# Payments from this time on judge the models of the named query.
TEST_FROM = dt.datetime(2024, 7, 8)


def judge(spark: SparkSession, model_dir: str, test: DataFrame) -> dict[str, int]:
    """How many test rows there are, are fraud, raise an alert, and do both."""
    alert, fraud = F.col("prediction") == 1, F.col("is_fraud") == 1
    return stages.scored(test, *load_models(spark, model_dir)).agg(
        F.count("*").alias("n_test"), F.count_if(fraud).alias("n_fraud"), F.count_if(alert).alias("n_alerts"),
        F.count_if(alert & fraud).alias("n_caught")).first().asDict()


def f1_score(counts: dict[str, int]) -> float:
    """Agreement of alerts and frauds, from 0 (none, or neither occurs) to 1."""
    both = counts["n_alerts"] + counts["n_fraud"]
    return 2 * counts["n_caught"] / both if both else 0.0


def retrain(spark: SparkSession, models: Versions, rows: DataFrame, test: DataFrame) -> tuple[dict, dict, bool]:
    """Train on ``rows``, judge the models in use and the new ones on ``test``, and keep the better.

    Returns the counts of both (the new ones' with ``n_train``) and whether
    the new models are in use now.  The models in use are never written to.
    """
    trained = train(rows)
    folder = models.new_folder()
    save_models(trained, folder)
    current, new = judge(spark, models.current(spark), test), judge(spark, folder, test)
    better = f1_score(new) > f1_score(current)
    if better:
        models.switch_to(spark, folder, "new")
    return current, {**new, "n_train": trained.n_train}, better


def job_retrain(spark: SparkSession, tables_dir: str, test_from: dt.datetime = TEST_FROM) -> DataFrame:
    """Retrain on corrected history and live payments before ``test_from``; judge both models on later ones.

    Live payments are labelled by their reported outcome, 0 without one.
    Those without a time are not used.
    """
    models = Versions(run_dir(spark, "models-in-use"))
    models.switch_to(spark, trained_model_dir(spark, tables_dir), "current")
    live = reliable_checkpoint(with_outcomes(message_rows(spark, tables_dir), read_table(spark, tables_dir, "fraud_reports"),
                                             otherwise=0.0))
    split = F.unix_seconds("trans_time") < int(test_from.replace(tzinfo=dt.UTC).timestamp())
    rows = job_apply_reports(spark, tables_dir).select(*TRAINING_COLUMNS).unionByName(live.where(split).select(*TRAINING_COLUMNS))
    current, new, better = retrain(spark, models, rows, live.where(~split))
    current["n_train"] = trained_row_count(spark, tables_dir)
    columns = ["n_train", "n_test", "n_fraud", "n_alerts", "n_caught"]
    report = [(name, *[counts[c] for c in columns], in_use)
              for name, counts, in_use in (("current", current, not better), ("new", new, better))]
    return spark.createDataFrame(report, f"model string, {', '.join(f'{c} long' for c in columns)}, in_use boolean")
