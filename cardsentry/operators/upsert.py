"""Upserts by primary key for stores that only append or overwrite.

A rerun of an import, or a corrected resend of a transaction, must replace
rows rather than add them.  :func:`upsert` merges an incoming batch into the
current rows: within the batch one row per key survives (the greatest by
``order`` and then by the whole row, a deterministic choice computed by a
partially aggregated ``max`` so a hot key never gathers in one task), and
current rows whose key is not in the batch are kept (a left anti join).

:func:`upsert_table` applies that to a :class:`TableStore` table: the merged
rows are first checkpointed to the shared folder (Parquet cannot overwrite a
path it is reading) and then overwrite the table.  Stores with native
upserts (a Cassandra table keyed the same way, Delta ``MERGE``) do not need
this.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.session import reliable_checkpoint
from cardsentry.sources.tables import TableStore


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per key: the greatest by ``order`` columns, then by the whole row."""
    rest = [c for c in rows.columns if c not in keys]
    order = [c for c in (order or []) if c in rest]
    ranked = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in rest])
    picked = rows.groupBy(*keys).agg(F.max(ranked).alias("__best"))
    return picked.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in rest]).select(*rows.columns)


def upsert(current: DataFrame | None, incoming: DataFrame, keys: list[str],
           order: list[str] | None = None) -> DataFrame:
    """Current rows with every key of ``incoming`` replaced by its latest incoming row."""
    fresh = latest_per_key(incoming, keys, order)
    if current is None:
        return fresh
    kept = current.join(fresh.select(*keys), on=keys, how="left_anti")
    return kept.select(*incoming.columns).unionByName(fresh)


def _read_if_exists(store: TableStore, spark: SparkSession, name: str) -> DataFrame | None:
    try:
        df = store.read(spark, name)
        df.schema  # resolves the path
        return df
    except AnalysisException:
        return None


def upsert_table(store: TableStore, spark: SparkSession, name: str, incoming: DataFrame,
                 keys: list[str], order: list[str] | None = None) -> None:
    """Merge ``incoming`` into table ``name`` of ``store`` by ``keys``."""
    current = _read_if_exists(store, spark, name)
    merged = reliable_checkpoint(upsert(current, incoming, keys, order))
    store.write(merged, name, mode="overwrite")


def replace_rows(store: TableStore, spark: SparkSession, name: str, keys: DataFrame, rows: DataFrame) -> None:
    """Put ``rows`` in the place of all rows of table ``name`` whose key is in ``keys``.

    ``keys`` may name more than ``rows`` has, for rows that now belong to
    another table.  Only the rows that stay are set aside while the table is
    overwritten.  ``rows`` must not read from the table.
    """
    current = _read_if_exists(store, spark, name)
    if current is not None:
        kept = current.join(keys, on=keys.columns, how="left_anti").select(*rows.columns)
        rows = reliable_checkpoint(kept).unionByName(rows)
    store.write(rows, name, mode="overwrite")
