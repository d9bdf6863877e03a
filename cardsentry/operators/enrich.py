"""Enrichment shared by the import job and the detection stream.

Each transaction is joined to its cardholder on ``cc_num`` (inner: a null or
unknown card vanishes, a card listed twice gives two rows) and gains

* ``age``: whole 365-day years from the written birth date to ``as_of``;
* ``distance``: haversine km from home to merchant, rounded to 2 places.

Only the columns the job needs are taken from the cardholder list before the
join, and age is computed on that narrow dimension, once per cardholder
rather than once per payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.dates import age_years, birth_date, event_time
from cardsentry.functions.geo import distance_km
from cardsentry.operators.joins import DEFAULT_PLAN, JoinPlan, join_dimension
from cardsentry.schemas import ENRICHED_COLUMNS


def cardholders_with_age(cardholders: DataFrame, as_of=None) -> DataFrame:
    """``cc_num, dob_date, age`` for every cardholder row, repeats kept."""
    dob_date = birth_date("dob")
    return cardholders.select("cc_num", dob_date.alias("dob_date"),
                              age_years(dob_date, as_of).alias("age"))


def cardholder_profile(cardholders: DataFrame, as_of=None) -> DataFrame:
    """The narrow join side: ``cc_num, lat, long, age``."""
    return cardholders.select(
        "cc_num", F.col("lat").alias("home_lat"), F.col("long").alias("home_long"),
        age_years(birth_date("dob"), as_of).alias("age"))


def add_cardholder(facts: DataFrame, cardholders: DataFrame, as_of=None,
                   plan: JoinPlan = DEFAULT_PLAN, broadcast: bool | None = None,
                   profile: DataFrame | None = None, busy: DataFrame | None = None) -> DataFrame:
    """Inner-join ``facts`` to cardholders and add ``distance`` and ``age``.

    ``facts`` needs ``cc_num``, ``merch_lat`` and ``merch_long``; all its
    columns are kept, followed by ``distance`` and ``age``.  A prepared
    ``profile`` (see :func:`cardholder_profile`) may carry further per-card
    columns; they follow ``age``.  ``busy`` names the cards whose rows are
    spread over several tasks when a stream is joined by a shuffle.
    """
    dim = profile if profile is not None else cardholder_profile(cardholders, as_of)
    extra = [c for c in dim.columns if c not in ("cc_num", "home_lat", "home_long", "age")]
    joined = join_dimension(facts, dim, "cc_num", how="inner", plan=plan, broadcast=broadcast, busy=busy)
    return joined.select(
        *facts.columns,
        distance_km("home_lat", "home_long", "merch_lat", "merch_long").alias("distance"),
        "age",
        *extra,
    )


def with_event_time(transactions: DataFrame) -> DataFrame:
    """Replace the text ``trans_date``/``trans_time`` by a ``trans_time`` timestamp."""
    return transactions.withColumn(
        "trans_time", event_time("trans_date", "trans_time")).drop("trans_date")


def enrich_transactions(transactions: DataFrame, cardholders: DataFrame, as_of=None,
                        plan: JoinPlan = DEFAULT_PLAN, broadcast: bool | None = None) -> DataFrame:
    """Labelled transactions -> the eleven stored columns, for every label.

    Names and address are dropped before the join (both sides carry
    ``first`` and ``last``); ``unix_time`` is not stored.
    """
    facts = with_event_time(transactions).select(
        "cc_num", "trans_num", "trans_time", "category", "merchant", "amt",
        "merch_lat", "merch_long", "is_fraud")
    return add_cardholder(facts, cardholders, as_of, plan, broadcast).select(*ENRICHED_COLUMNS)
