"""Where card data was probably stolen: merchants that cards visited shortly before their first fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.joins import DEFAULT_PLAN, JoinPlan, join_dimension


def cards_by_merchant(payments: DataFrame, days: int = 30, plan: JoinPlan = DEFAULT_PLAN,
                      frauds: DataFrame | None = None) -> DataFrame:
    """``merchant, cc_num, hit, open`` for every merchant and card that paid there without fraud.

    ``payments`` has ``cc_num``, ``merchant``, ``trans_time`` and a boolean
    ``fraud``.  A card was hit if its first fraud, at any merchant, came at
    most ``days`` days after a visit here; it is open if it has no fraud at
    all.  Visits without a time or merchant are left out.

    ``frauds`` may give the rows of the fraudulent payments apart, repeats
    allowed.  Otherwise they are picked from ``payments``, which is then
    worked out again for them.
    """
    found = payments.where("fraud") if frauds is None else frauds
    first_frauds = found.where("cc_num is not null").groupBy("cc_num").agg(
        F.min("trans_time").alias("first_fraud"), F.lit(True).alias("defrauded"))
    visits = payments.where("not fraud and trans_time is not null and merchant is not null").select("merchant", "cc_num", "trans_time")
    since = F.expr(f"first_fraud - make_dt_interval({int(days)})")
    hit = (F.col("trans_time") < F.col("first_fraud")) & (F.col("trans_time") >= since)
    return join_dimension(visits, first_frauds, "cc_num", how="left", plan=plan).groupBy("merchant", "cc_num").agg(
        F.coalesce(F.bool_or(hit), F.lit(False)).alias("hit"),
        (F.col("cc_num").isNotNull() & F.max("defrauded").isNull()).alias("open"))


def leak_suspicion(cards: DataFrame) -> DataFrame:
    """Per merchant the cards, those hit and those still open, and how much likelier than usual a hit is.

    ``lift`` has the mean 1 over all cards, and is null if no card was hit anywhere.
    """
    n_cards, n_hit = cards.agg(F.count("cc_num"), F.count_if("hit")).first()
    usual = F.lit(n_hit / n_cards if n_hit else None).cast("double")
    return (cards.groupBy("merchant").agg(F.count("cc_num").alias("n_cards"), F.count_if("hit").alias("n_hit"), F.count_if("open").alias("n_open"))
            .withColumn("lift", F.try_divide("n_hit", "n_cards") / usual))
