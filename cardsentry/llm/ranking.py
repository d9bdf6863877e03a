"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_TASK = 250_000


def number_in_groups(df: DataFrame, group: str, key: str, to: str,
                     rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in the new column ``to``.

    A group may hold any share of the rows: it is dealt by a hash of ``key``
    into parts of about ``rows_per_task`` rows, rows are numbered within
    parts, and each part's offset comes from the counts of the parts before
    it.  ``key`` identifies a row.  Null groups count as one group.
    """
    parts = df.count() // rows_per_task + 1
    part = F.pmod(F.xxhash64(key), F.lit(parts))
    dealt = df.withColumn("_part", part)
    counts = dealt.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_p")).agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_group").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_group", "_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_part").orderBy(key)
    numbered = dealt.withColumn("_within", F.row_number().over(within) - 1)
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_p"))
    return (numbered.join(offsets, same)
            .withColumn(to, (F.col("_before") + F.col("_within")).cast("long"))
            .drop("_part", "_within", "_group", "_p", "_before"))
