"""Exact top-k search by aggregation of sorted lists without random access.

Each component of the vectors gives one list of rows, sorted by what they add
to a query's score.  The lists are read from the top to a growing depth.
What was read, with the last value read and the least value of each list,
bounds every row's score from below and above.  Reading stops when few rows
can still reach the k best, and their final scores are resolved
(Fagin, Lotem and Naor, 2003).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.vectors import meet, pack_vectors, unpack, usable

DEPTHS = (0.5, 0.75, 0.875, 1.0)


class SortedLists:
    """A block's components as lists that are read from either end."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.rank = np.empty(matrix.shape, np.int64)
        order = np.argsort(matrix, axis=0, kind="stable")
        np.put_along_axis(self.rank, order, np.arange(len(matrix))[:, None], axis=0)
        self.ordered = np.take_along_axis(matrix, order, axis=0)

    def bounds(self, queries: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of each row for each query after reading to a depth."""
        up, down = np.maximum(queries, 0).T, np.minimum(queries, 0).T
        low = high = 0.0
        ends = ((up, self.rank >= len(self.matrix) - depth, self.ordered[-depth], self.ordered[0]),
                (down, self.rank < depth, self.ordered[depth - 1], self.ordered[-1]))
        for weights, read, frontier, worst in ends:
            seen = np.where(read, self.matrix, 0) @ weights
            unread = (~read).astype(np.float64)
            low = low + seen + (unread * worst) @ weights
            high = high + seen + (unread * frontier) @ weights
        return low, high

    def best(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) of all rows that may be among a query's k best."""
        n = len(self.matrix)
        k = min(k, n)
        for share in DEPTHS:
            low, high = self.bounds(queries, max(1, int(n * share)))
            least = np.partition(low, n - k, axis=0)[n - k]
            left = high >= least
            if left.mean() < 0.02:
                break
        row, query = np.nonzero(left)
        score = np.concatenate([np.einsum("ij,ij->i", self.matrix[row[i:i + 65536]], queries[query[i:i + 65536]])
                                for i in range(0, len(row), 65536)] or [np.zeros(0)])
        return query, row, score


def keep_best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k highest scores, ties to the smaller id, in order."""
    order = np.lexsort((ids, -score, query))
    firsts = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - firsts < k]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, rows_per_block: int = 8192,
          queries_per_block: int = 512) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for each query, exactly.

    Both tables have ``id`` and ``vector`` (whole numbers, for exact sums).
    A row never answers its own id.  Returns ``query_id``, ``rank`` (from 1),
    ``id`` and ``score``; ties go to the smaller id.  Vectors that are null,
    empty or hold null or non-finite components take no part, nor do rows
    without an id; vectors of different lengths do not meet.  Fewer than k rows are returned when there
    are no more.
    """
    blocks = pack_vectors(vectors.where(usable(F.col("vector"))), rows_per_block)
    asked = pack_vectors(queries.where(usable(F.col("vector"))), queries_per_block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, lists = None, None
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, matrix = unpack(row)
                if block != (row["block"], row["width"]):
                    block, lists = (row["block"], row["width"]), SortedLists(matrix)
                query_ids, wanted = unpack(row, "query_")
                query, found, score = lists.best(wanted, k + 1)
                other = query_ids[query] != ids[found]
                query, found, score = query[other], found[other], score[other]
                kept = keep_best(query, ids[found], score, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[query[kept]]), pa.array(ids[found[kept]]), pa.array(score[kept])],
                    ["query_id", "id", "score"])

    found = meet(asked, blocks).mapInArrow(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
