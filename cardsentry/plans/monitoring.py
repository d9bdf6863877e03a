"""Reports on how cards are used and how live traffic differs from the training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.operators.drift import column_drift
from cardsentry.operators.enrich import with_event_time
from cardsentry.operators.velocity import add_velocity
from cardsentry.plans.importing import enriched_labelled_rows
from cardsentry.plans.training import NUMERIC_FEATURES, feature_lists, message_rows
from cardsentry.sources.tables import read_table


def card_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how much each card paid in the 24 hours before each payment."""
    return add_velocity(with_event_time(read_table(spark, tables_dir, "card_transactions")))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each model feature of live traffic has moved from the training rows."""
    text, _ = feature_lists(numeric_features=True)
    return column_drift(enriched_labelled_rows(spark, tables_dir), message_rows(spark, tables_dir), text, NUMERIC_FEATURES)
