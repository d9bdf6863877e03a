"""Vectors in packed blocks, so that tasks work on matrices and blocks meet in joins."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there, not empty, and all its components are finite numbers."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def pack_vectors(vectors: DataFrame, rows_per_block: int) -> DataFrame:
    """Rows of (id, vector) packed into blocks of about ``rows_per_block``, dealt by a hash of the id.

    Returns ``block``, ``width`` (a block's vectors are of one length),
    ``ids`` and ``matrix``, both binary.  Of rows with one id and one length,
    that with the smallest vector counts; rows without an id are left out.
    """
    vectors = vectors.where("id is not null")
    blocks = vectors.count() // rows_per_block + 1
    dealt = vectors.select(
        F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.size("vector").cast("long").alias("width"),
        F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))

    def pack(rows: pa.Table) -> pa.Table:
        ids = rows.column("id").to_numpy()
        width = rows.column("width")[0].as_py()
        matrix = rows.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        order = np.argsort(ids, kind="stable")
        if (ids[order][1:] == ids[order][:-1]).any():
            order = np.lexsort((*matrix.T[::-1], ids))
            order = order[np.concatenate([[True], ids[order][1:] != ids[order][:-1]])]
        return pa.table([rows.column("block").slice(0, 1), [width], [ids[order].tobytes()], [matrix[order].tobytes()]],
                        ["block", "width", "ids", "matrix"])

    return dealt.groupBy("block", "width").applyInArrow(pack, "block long, width long, ids binary, matrix binary")


def unpack(row: dict, prefix: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Ids and matrix of a packed block."""
    ids = np.frombuffer(row[prefix + "ids"], np.int64)
    return ids, np.frombuffer(row[prefix + "matrix"], np.float64).reshape(len(ids), -1)


def meet(queries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every packed query block beside every block of vectors of the same length.

    Query columns get the prefix ``query_``.  A query block is sent to each
    block by an ordinary join on the block's number.
    """
    numbers = blocks.groupBy("width").agg(F.collect_set("block").alias("blocks"))
    sent = (queries.select(F.col("width"), F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix"))
            .join(numbers, "width").withColumn("block", F.explode("blocks")).drop("blocks"))
    return blocks.join(sent, ["block", "width"])
