"""How often and how much each card paid shortly before a payment.

A window over all payments of a card would sort a busy card in one task and
sum up every payment's past anew.  Instead a card's payments of one second are
added up first, and each day is summed by itself.  A day starts with the total
of the day before.  A payment adds to the running total after its second, and
is taken away on the next day when it has grown too old.  However busy a card
is, no task gets more than two rows for each second of a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 24 * 60 * 60
# Amounts are summed exactly, so what is added and taken away again leaves 0.
_EXACT = "decimal(38,6)"
_AMOUNT = "decimal(28,6)"
_PAYMENT = ["cc_num", "trans_num", "trans_time", "amt"]


def add_velocity(payments: DataFrame, seconds: int = DAY) -> DataFrame:
    """Each distinct payment with ``n_before`` and ``amt_before``.

    They count and sum the payments of the same card from ``seconds`` to one
    second earlier.  Rows equal in card, ``trans_num``, ``trans_time`` (whole
    seconds) and ``amt`` are one payment.  A null amount adds 0, and so does
    one that is no number below 10**22.  Both results are null without a card
    or a time.
    """
    paid = payments.select(*_PAYMENT).distinct().withColumn("at", F.unix_seconds("trans_time"))
    amount = F.coalesce(F.expr(f"try_cast(amt as {_AMOUNT})"), F.lit(0))
    by_second = paid.groupBy("cc_num", "at").agg(F.count("*").alias("n"), F.sum(amount).cast(_EXACT).alias("total"))

    def change(later: int, sign: int):
        return F.struct("cc_num", (F.col("at") + later).alias("at"), (F.col("n") * sign).alias("n"),
                        (F.col("total") * sign).cast(_EXACT).alias("total"))

    # Rows without a card or time are left out only here, so that payments are made distinct once for both uses.
    changes = by_second.select(F.inline(F.array(change(0, 1), change(seconds, -1)))).where("cc_num is not null and at is not null")
    # A day here lasts ``seconds``, so that a day's payments all grow too old during the next one.
    day = Window.partitionBy("cc_num", "day").orderBy("at")
    whole = day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = day.rangeBetween(Window.unboundedPreceding, -1)

    def before(column: str):
        day_before = F.sum(F.when(F.col("n") < 0, -F.col(column))).over(whole)
        return F.coalesce(day_before, F.lit(0)) + F.coalesce(F.sum(column).over(so_far), F.lit(0))

    results = changes.withColumn("day", F.floor(F.col("at") / seconds)).select(
        "cc_num", "at", "n", before("n").alias("n_before"), before("total").cast("double").alias("amt_before"))
    # There are nearly as many results as payments: too many to send to every task.
    results = results.where("n > 0").drop("n").hint("merge")
    return paid.join(results, ["cc_num", "at"], "left").select(*_PAYMENT, "n_before", "amt_before")
