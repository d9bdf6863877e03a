"""Joining a fact table to a dimension without letting one hot key sink a task.

Card data is heavily skewed: a fleet card can carry a large share of all
payments, and one key may hold a third of the rows.  :func:`join_dimension`
chooses between two plans:

* **broadcast** -- when the dimension's measured size fits a budget, it is
  shipped to every task and the facts are never shuffled, so skew cannot
  matter.  The size is checked by counting the dimension's rows (cheap on a
  Parquet scan) and multiplying by an estimated row width.
* **salted shuffle** -- otherwise the facts' hot keys are found with one
  partially aggregated count per key.  Every fact row of a hot key gets a
  salt in ``[0, n_salts)`` from a hash of its content, and the dimension's
  rows of that key are replicated once per salt, so the key's rows spread
  over ``n_salts`` tasks.  The hot-key table has at most
  ``fact_rows / hot_key_rows`` rows, a proven bound, so it is broadcast.

Streaming facts cannot be counted in advance; they get the broadcast plan
when the dimension fits, else a shuffle join in which the keys that earlier
data showed to be busy (:func:`busy_keys`) are salted.  Adaptive execution's
skew-join splitting stays on as a second line of defence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SALT = "__salt"
_N_SALTS = "__n_salts"
# Rows without a key, and those of a key with all rows, go to so many tasks.
SPREAD = 64


@dataclass(frozen=True)
class JoinPlan:
    """Thresholds for :func:`join_dimension`."""

    max_broadcast_bytes: int = 256 * 1024 * 1024
    hot_key_rows: int = 1_000_000


DEFAULT_PLAN = JoinPlan()


def _type_width(data_type: T.DataType) -> int:
    if isinstance(data_type, (T.StringType, T.BinaryType)):
        return 48
    if isinstance(data_type, (T.ArrayType, T.MapType)):
        return 128
    if isinstance(data_type, T.StructType):
        return sum(_type_width(f.dataType) for f in data_type.fields)
    if isinstance(data_type, (T.IntegerType, T.DateType, T.FloatType)):
        return 4
    return 8


def estimated_bytes(df: DataFrame) -> int:
    """Row count times an estimated row width (a Spark job over the dimension)."""
    width = 16 + sum(_type_width(f.dataType) for f in df.schema.fields)
    return df.count() * width


def fits_broadcast(dim: DataFrame, plan: JoinPlan = DEFAULT_PLAN) -> bool:
    """True when ``dim`` is small enough to ship to every task."""
    return estimated_bytes(dim) <= plan.max_broadcast_bytes


def hot_keys(facts: DataFrame, keys: list[str], plan: JoinPlan = DEFAULT_PLAN) -> DataFrame:
    """Keys holding at least ``hot_key_rows`` fact rows, with their salt count."""
    return (facts.groupBy(*keys).count()
            .where(F.col("count") >= plan.hot_key_rows)
            .select(*keys, F.ceil(F.col("count") / plan.hot_key_rows).cast("int").alias(_N_SALTS)))


def busy_keys(counts: DataFrame, keys: list[str] | str, count: str = "count") -> DataFrame:
    """Keys with at least 1/SPREAD of the rows counted, at most SPREAD, with their salt count."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    total = counts.agg(F.sum(count)).first()[0] or 0
    return counts.where(F.col(count) * SPREAD >= total).select(
        *keys, F.ceil(F.col(count) * SPREAD / F.lit(total)).cast("int").alias(_N_SALTS))


def join_dimension(facts: DataFrame, dim: DataFrame, keys: list[str] | str,
                   how: str = "inner", plan: JoinPlan = DEFAULT_PLAN,
                   broadcast: bool | None = None, busy: DataFrame | None = None) -> DataFrame:
    """Equi-join ``facts`` to ``dim`` on ``keys`` (``inner`` or ``left``).

    ``broadcast`` forces the plan when given; by default the dimension's size
    decides.  ``busy`` names the keys to salt in a stream.  Result columns are the facts' followed by the dimension's
    non-key columns, as with ``DataFrame.join(..., on=keys)``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    use_broadcast = fits_broadcast(dim, plan) if broadcast is None else broadcast
    if use_broadcast:
        return facts.join(F.broadcast(dim), on=keys, how=how)
    if facts.isStreaming and busy is None:
        return facts.join(dim, on=keys, how=how)
    return _salted_join(facts, dim, keys, how, hot_keys(facts, keys, plan) if busy is None else busy)


def _salted_join(facts: DataFrame, dim: DataFrame, keys: list[str], how: str,
                 hot: DataFrame) -> DataFrame:
    hot = F.broadcast(hot)
    fact_cols = facts.columns
    salted_facts = (
        facts.join(hot, on=keys, how="left")
        .withColumn(_N_SALTS, F.when(F.greatest(*[F.col(c).isNull() for c in [keys[0], *keys]]), SPREAD).otherwise(F.col(_N_SALTS)))
        .withColumn(_SALT, F.when(
            F.col(_N_SALTS).isNull(), F.lit(0)
        ).otherwise(F.pmod(F.xxhash64(*[F.col(c) for c in fact_cols]), F.col(_N_SALTS)).cast("int")))
        .drop(_N_SALTS)
    )
    salted_dim = (
        dim.join(hot, on=keys, how="left")
        .withColumn(_SALT, F.explode(F.sequence(
            F.lit(0), F.coalesce(F.col(_N_SALTS), F.lit(1)) - 1)))
        .drop(_N_SALTS)
    )
    joined = salted_facts.join(salted_dim, on=keys + [_SALT], how=how)
    dim_rest = [c for c in dim.columns if c not in keys]
    return joined.select(*keys, *[c for c in fact_cols if c not in keys], *dim_rest)
