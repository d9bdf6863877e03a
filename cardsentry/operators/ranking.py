"""Numbering and running totals within groups, without gathering a group in one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY ...)`` sends every row
of a group to a single task; a dictionary of card numbers is one such group
and grows with the data.  :func:`dense_index` instead

1. range-partitions the rows on ``(group, order...)`` and sorts each
   partition, so every partition holds a contiguous run of the global order;
2. tags each row with its position inside its partition
   (``monotonically_increasing_id`` keeps the row number in its low 33 bits);
3. counts rows per ``(partition, group)`` -- a table of at most
   ``partitions + groups`` rows -- and turns the counts into per-partition
   starting offsets with a small window;
4. adds the offset back with a size-checked join.

The ordering columns together with the group columns must form a unique key,
so the numbering is a deterministic function of the data.

:func:`running_totals` works alike, with sums in place of row numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.operators.joins import join_dimension
from cardsentry.session import reliable_checkpoint

_PID = "__pid"
_POS = "__pos"
_ROW_MASK = (1 << 33) - 1


def dense_index(df: DataFrame, group_cols: list[str], order: list[Column],
                index_col: str = "index", num_partitions: int | None = None,
                max_groups: int | None = None) -> DataFrame:
    """Add ``index_col``: 0, 1, ... within each group, following ``order``.

    When the number of groups is known (``max_groups``), the per-partition
    table has at most ``partitions + max_groups`` rows and is broadcast by
    that bound; otherwise its size is measured.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols] + list(order)
    # Written once: range boundaries are sampled anew whenever the sort runs
    # again, and counts and rows must see the same ones.
    tagged = reliable_checkpoint(
              df.repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_MASK))))
    runs = tagged.groupBy(_PID, *group_cols).agg(
        F.min(_POS).alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1)
    runs = runs.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    bounded = None
    if max_groups is not None:
        bounded = (n + max_groups) * 64 <= 64 * 1024 * 1024
    joined = join_dimension(tagged, runs.drop("__n"), [_PID] + list(group_cols), broadcast=bounded)
    return joined.select(
        *df.columns,
        (F.col("__offset") + F.col(_POS) - F.col("__first")).cast("long").alias(index_col))


def running_totals(df: DataFrame, group_cols: list[str], order: list[Column], totals: list[str],
                   num_partitions: int | None = None) -> DataFrame:
    """Replace each column of ``totals`` by its sum over the group's rows up to this one.

    ``order`` must tell the rows of a group apart.  Each range of the order is
    summed up on its own and begins with the sum of the ranges before it.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols] + list(order)
    dealt = reliable_checkpoint(df.repartitionByRange(n, *keys).withColumn(_PID, F.spark_partition_id()))
    earlier = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy(_PID, *group_cols).agg(*[F.sum(c).alias(c) for c in totals]).select(
        _PID, *group_cols, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"__{c}") for c in totals])
    so_far = Window.partitionBy(_PID, *group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = dealt.select(*[F.sum(c).over(so_far).alias(c) if c in totals else c for c in [*df.columns, _PID]])
    return join_dimension(summed, before, [_PID, *group_cols]).select(
        *[(F.col(c) + F.col(f"__{c}")).alias(c) if c in totals else c for c in df.columns])
