"""The detection stream's stages, each a stateless DataFrame transformation.

They take and return streaming DataFrames, and work unchanged on batch
DataFrames of the same shape, which is how batch and stream results are
compared.  Nothing here keeps state: no watermark, window or deduplication;
late or repeated messages are handled like any other.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.messages import decode_messages, parse_message, payload_text
from cardsentry.operators.enrich import add_cardholder, cardholder_profile
from cardsentry.operators.features import FeatureModel
from cardsentry.operators.forest import score
from cardsentry.operators.joins import DEFAULT_PLAN, JoinPlan, busy_keys, join_dimension
from cardsentry.session import reliable_checkpoint

ENRICHED_STREAM_COLUMNS = [
    "partition", "offset", "cc_num", "trans_num", "trans_time", "category", "merchant",
    "amt", "merch_lat", "merch_long", "distance", "age",
]


def decoded(records: DataFrame) -> DataFrame:
    """Broker records -> typed transactions keyed by ``partition, offset``."""
    return decode_messages(records)


def enriched(decoded_rows: DataFrame, cardholders: DataFrame, as_of=None,
             plan: JoinPlan = DEFAULT_PLAN, profile: DataFrame | None = None,
             busy: DataFrame | None = None) -> DataFrame:
    """Decoded rows joined to their cardholder, with ``distance`` and ``age``.

    A null or unknown card vanishes; a card listed twice gives two rows.  A
    prepared ``profile`` (:func:`scoring_profile`) also brings its per-card
    columns along.  ``busy`` (:func:`busy_cards`) keeps a card with much of
    the traffic from meeting in one task.
    """
    rows = add_cardholder(decoded_rows, cardholders, as_of, plan, profile=profile, busy=busy)
    extra = [c for c in rows.columns if c not in ENRICHED_STREAM_COLUMNS]
    return rows.select(*ENRICHED_STREAM_COLUMNS, *extra)


def scoring_profile(cardholders: DataFrame, model: FeatureModel, as_of=None) -> DataFrame:
    """The cardholder side of scoring, prepared once when a detector starts.

    Home coordinates and age per card, plus the card's dictionary index, so
    that each micro-batch joins on ``cc_num`` once instead of twice.  It is
    materialised in the shared folder: the list is read once, at start.
    """
    profile = cardholder_profile(cardholders, as_of)
    if "cc_num" in model.categorical:
        profile = model.with_key_index(profile, "cc_num")
    return reliable_checkpoint(profile)


def busy_cards(model: FeatureModel) -> DataFrame:
    """Cards that held much of the traffic the model was trained on; at most a few dozen."""
    counts = model.dictionary.where(F.col("column") == "cc_num").select(F.col("value").alias("cc_num"), "count")
    return reliable_checkpoint(busy_keys(counts, "cc_num"))


def unscored(records: DataFrame, cardholders: DataFrame, plan: JoinPlan = DEFAULT_PLAN) -> DataFrame:
    """Messages that can never be scored, with the first reason that applies.

    ``no_value`` (null payload), ``bad_json`` (not a JSON object), or
    ``no_card`` (no card number, or none the cardholder list knows).
    """
    text = payload_text(F.col("value"))
    message = F.inline_outer(F.array(F.struct(parse_message(text, ["cc_num"]).alias("m"))))
    parsed = records.select("partition", "offset", F.col("value").isNull().alias("__null"), message).select(
        "partition", "offset", "__null", F.col("m").isNotNull().alias("__object"), F.col("m.cc_num").alias("cc_num"))
    known = cardholders.select("cc_num").distinct().withColumn("__known", F.lit(True))
    joined = join_dimension(parsed, known, "cc_num", how="left", plan=plan)
    reason = (F.when(F.col("__null"), F.lit("no_value"))
              .when(~F.coalesce(F.col("__object"), F.lit(False)), F.lit("bad_json"))
              .when(F.col("__known").isNull(), F.lit("no_card")))
    return joined.select("partition", "offset", reason.alias("reason")).where(F.col("reason").isNotNull())


def scored(enriched_rows: DataFrame, model: FeatureModel,
           forest: RandomForestClassificationModel) -> DataFrame:
    """Enriched rows with ``p_fraud`` and ``prediction`` (models applied in the JVM).

    A null or unseen value only leaves its one-hot block empty.
    """
    encoded = model.transform(enriched_rows)
    keep = [c for c in enriched_rows.columns if not c.startswith("__")] + ["features"]
    return score(forest, encoded.select(*keep)).drop("features")
