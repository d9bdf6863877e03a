"""Spark ML vectors from arrays."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_HOLDER = T.StructType([T.StructField("v", VectorUDT())])


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """The vector of ``size`` slots with ``values`` at the ascending ``indices``.

    Unlike the column of an assembler, it carries no description of each slot,
    which takes longer to handle than the rows once there are many slots.
    """
    parts = F.struct(F.lit(0).alias("type"), F.lit(size).alias("size"), indices.alias("indices"), values.alias("values"))
    return F.from_json(F.to_json(F.struct(parts.alias("v"))), _HOLDER)["v"]


def one_hot_vector(size: int, positions: Column) -> Column:
    """The vector of ``size`` slots with 1.0 at the ascending ``positions``, made faster than by :func:`sparse_vector`."""
    ones = F.array_join(F.array_repeat(F.lit("1.0"), F.size(positions)), ",")
    text = F.concat(F.lit(f'{{"v":{{"type":0,"size":{size},"indices":['), F.array_join(positions, ","), F.lit('],"values":['), ones, F.lit("]}}"))
    return F.from_json(text, _HOLDER)["v"]
