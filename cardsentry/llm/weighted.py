"""Joins in which a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most so many keys are sent to every task; any other key holds less than
# this share of the rows.
HEAVY_KEYS = 10_000


def join_weighted(rows: DataFrame, table: DataFrame, key: str, weight: str) -> DataFrame:
    """Inner join of ``rows`` to a ``table`` with one row per ``key``.

    ``weight`` is the number of rows that carry the key.  Keys with at least
    1/HEAVY_KEYS of the total weight, which can't be more than HEAVY_KEYS, are
    broadcast.  The rest are shuffled; rows of heavy keys, whose partner is
    found by then, are dealt evenly.
    """
    total = table.agg(F.sum(weight)).first()[0] or 0
    heavy = F.col(weight) * HEAVY_KEYS >= total
    partner = F.struct(*[c for c in table.columns if c != key])
    few = table.where(heavy).select(key, partner.alias("_heavy"))
    rest = table.where(~heavy).select(key, F.lit(0).cast("long").alias("_deal"), partner.alias("_light"))
    deal = F.when(F.col("_heavy").isNull(), 0).otherwise(F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 40)) + 1)
    found = rows.join(F.broadcast(few), key, "left").withColumn("_deal", deal).join(rest, [key, "_deal"], "left")
    return found.select(*rows.columns, F.coalesce("_heavy", "_light").alias("_partner")).where(
        "_partner is not null").select(*rows.columns, "_partner.*")
