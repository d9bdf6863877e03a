"""How far the values of some columns have moved between two sets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.ranking import running_totals
from cardsentry.session import reliable_checkpoint


def _values(rows: DataFrame, text: list[str], numbers: list[str], side: str) -> DataFrame:
    """One row for each value of each column, counted in ``side``."""
    none = {"text": F.lit(None).cast("string"), "number": F.lit(None).cast("double")}
    cells = [F.struct(F.lit(c).alias("feature"), *[(F.col(c).cast(kind) if own else none[name]).alias(name)
             for name, kind, own in (("text", "string", c in text), ("number", "double", c in numbers))])
             for c in [*text, *numbers]]
    other = {"trained": "live", "live": "trained"}[side]
    return rows.select(F.inline(F.array(*cells)), F.lit(1).alias(side), F.lit(0).alias(other))


def column_drift(trained: DataFrame, live: DataFrame, text: list[str], numbers: list[str]) -> DataFrame:
    """``feature, n_live, n_null, n_unseen, drift`` for each column.

    ``n_unseen`` counts live rows whose value no trained row has.  ``drift``
    lies between 0 (equal shares) and 1, over values that are not null: half
    the summed differences of the shares of each text, or the greatest
    difference between the shares of numbers up to some bound (the
    Kolmogorov-Smirnov distance; NaN is above all others).  It is null if one
    side has no value.

    Values are counted before they are shuffled, and the shares of numbers are
    added up range by range, so neither a frequent value nor a long column
    meets in one task.
    """
    side = ("trained", "live")
    each = _values(trained, text, numbers, "trained").unionByName(_values(live, text, numbers, "live"))
    counts = reliable_checkpoint(
        each.groupBy("feature", "text", "number").agg(*[F.sum(c).alias(c) for c in side]))
    known = F.col("text").isNotNull() | F.col("number").isNotNull()
    whole = counts.groupBy("feature").agg(
        F.sum("live").alias("n_live"), F.sum(F.when(~known, F.col("live")).otherwise(0)).alias("n_null"),
        F.sum(F.when(known & (F.col("trained") == 0), F.col("live")).otherwise(0)).alias("n_unseen"),
        *[F.sum(F.when(known, F.col(c))).alias(f"all_{c}") for c in side])

    apart = F.abs(F.try_divide("trained", "all_trained") - F.try_divide("live", "all_live"))
    # One row for each column: as many as there are names in the two lists.
    sizes = F.broadcast(whole.select("feature", "all_trained", "all_live"))
    texts = counts.where("text is not null").join(sizes, "feature").groupBy("feature").agg((F.sum(apart) / 2).alias("drift"))
    summed = running_totals(counts.where("number is not null").drop("text"), ["feature"], [F.col("number")], list(side))
    greatest = summed.join(sizes, "feature").groupBy("feature").agg(F.max(apart).alias("drift"))
    asked = trained.sparkSession.createDataFrame([(c,) for c in [*text, *numbers]], "feature string")
    return asked.join(whole, "feature", "left").join(texts.unionByName(greatest), "feature", "left").select(
        "feature", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_live", "n_null", "n_unseen")],
        F.when(F.col("drift") > 1, 1.0).otherwise(F.col("drift")).alias("drift"))
