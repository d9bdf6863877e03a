"""Shaping scored rows into alerts and cleared rows.

An alert keeps the enriched transaction, the predicted label under the name
``is_fraud`` and the merchant location nested as ``{lat, lon}``; no index,
encoding, vector or probability column leaks into it.  Cleared rows (the
complement) keep flat coordinates for a second sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.schemas import ALERT_COLUMNS

CLEARED_COLUMNS = [
    "cc_num", "trans_num", "trans_time", "category", "merchant", "amt",
    "merch_lat", "merch_long", "distance", "age", "is_fraud",
]


def merchant_location(lat: str = "merch_lat", lon: str = "merch_long"):
    return F.struct(F.col(lat).alias("lat"), F.col(lon).alias("lon"))


def to_alerts(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Rows predicted fraud (``prediction = 1.0``) as alerts."""
    flagged = scored.where(F.col(prediction) == 1.0)
    # The label is written as the number it was found to be, so that rows are scored for the filter only.
    return flagged.select(
        "cc_num", "trans_num", "trans_time", "category", "merchant", "amt", "distance", "age",
        F.lit(1.0).alias("is_fraud"),
        merchant_location().alias("merch_location"),
    ).select(*ALERT_COLUMNS)


def to_cleared(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Rows not predicted fraud, with the prediction as ``is_fraud``."""
    cleared = scored.where(~(F.col(prediction) == 1.0) | F.col(prediction).isNull())
    return cleared.withColumn("is_fraud", F.col(prediction)).select(*CLEARED_COLUMNS)
