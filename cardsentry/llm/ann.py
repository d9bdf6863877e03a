"""Approximate nearest neighbours by a neighbour graph built with NN-descent.

A neighbour of a neighbour is likely a neighbour.  From random neighbours,
each round joins the graph with itself, scores the neighbours of neighbours
of every vector, and keeps the nearest (Dong, Moses and Li, 2011).  Queries
walk the finished graph greedily.  Vectors are dealt into blocks of bounded
size, each with a graph of its own, and a query's results from all blocks are
merged.  Equal vectors are one node, however often they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.topk import keep_best
from cardsentry.llm.vectors import meet, pack_vectors, unpack, usable
from cardsentry.session import reliable_checkpoint

SLICE_ROWS = 256


def nearest(matrix: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """The k candidates of each node with the largest inner product, without the node and repeats (-1: none)."""
    candidates = np.sort(candidates, axis=1)
    score = np.einsum("ncd,nd->nc", matrix[candidates], matrix[nodes])
    bad = (candidates < 0) | (candidates == nodes[:, None])
    bad[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
    score[bad] = -np.inf
    top = np.argsort(-score, axis=1)[:, :k]
    return np.where(np.take_along_axis(bad, top, 1), -1, np.take_along_axis(candidates, top, 1))


def build_graph(blocks: DataFrame, degree: int = 32, sample: int = 12, rounds: int = 5) -> DataFrame:
    """Neighbour lists of the vectors of packed blocks: ``block``, ``width``, ``node`` and ``near``.

    Nodes are positions in their block.  Each round joins up to ``sample``
    neighbours of a node, and as many nodes that it is a neighbour of, with
    the neighbours of those.
    """
    key = ["block", "width"]
    schema = "block long, width long, node int, near array<int>, sample array<int>"

    def table(block: int, width: int, nodes: np.ndarray, near: np.ndarray) -> pa.Table:
        mixed = np.random.default_rng(block).permuted(near, axis=1)[:, :sample]
        lists = [pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum((x >= 0).sum(1))]).astype(np.int32), x[x >= 0].astype(np.int32)) for x in (near, mixed)]
        return pa.table([np.full(len(nodes), block), np.full(len(nodes), width), nodes.astype(np.int32), *lists],
                        [*key, "node", "near", "sample"])

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.select([*key, "ids"]).to_pylist():
                n = len(row["ids"]) // 8
                near = np.random.default_rng(row["block"]).integers(0, n, (n, degree))
                near[near == np.arange(n)[:, None]] = -1
                yield from table(row["block"], row["width"], np.arange(n), near).to_batches()

    def improve(vectors: pa.Table, around: pa.Table) -> pa.Table:
        if not vectors.num_rows or not around.num_rows:
            return table(0, 0, np.zeros(0, np.int64), np.zeros((0, degree), np.int64))
        row = vectors.to_pylist()[0]
        matrix = unpack(row)[1].astype(np.float32)
        nodes, found = around.column("node").to_numpy(), []
        lists = around.column("candidates").combine_chunks()
        flat, ends = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        for i in range(0, len(nodes), SLICE_ROWS):
            part = ends[i:i + SLICE_ROWS + 1]
            sizes = np.diff(part)
            candidates = np.full((len(sizes), max(degree, int(sizes.max()))), -1)
            candidates[np.arange(candidates.shape[1]) < sizes[:, None]] = flat[part[0]:part[-1]]
            found.append(nearest(matrix, nodes[i:i + SLICE_ROWS], candidates, degree))
        return table(row["block"], row["width"], nodes, np.concatenate(found))

    graph = reliable_checkpoint(blocks.mapInArrow(start, schema))
    for _ in range(rounds):
        edges = graph.select(*key, "node", F.explode("sample").alias("other"))
        chosen = Window.partitionBy(*key, "other").orderBy(F.xxhash64("node", "other"))
        back = edges.withColumn("n", F.row_number().over(chosen)).where(F.col("n") <= sample)
        links = edges.unionByName(back.select(*key, F.col("other").alias("node"), F.col("node").alias("other")))
        around = links.groupBy(*key, "node").agg(F.collect_set("other").alias("others"))
        steps = around.select(*key, F.col("node").alias("from"), F.explode("others").alias("node"))
        reached = steps.join(around, [*key, "node"]).select(*key, F.col("from").alias("node"), F.col("others").alias("found"))
        known = graph.select(*key, "node", F.col("near").alias("found"))
        candidates = reached.unionByName(known).groupBy(*key, "node").agg(F.flatten(F.collect_list("found")).alias("candidates"))
        graph = reliable_checkpoint(
            blocks.groupBy(*key).cogroup(candidates.groupBy(*key)).applyInArrow(improve, schema))
    return graph.drop("sample")


def walk(matrix: np.ndarray, links: np.ndarray, queries: np.ndarray, beam: int, step: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and scores of each query's beam after greedy search from spread-out nodes.

    The best nodes not yet visited are replaced by their neighbours until the
    whole beam is visited.  Missing links are -1.
    """
    n, m = len(matrix), len(queries)
    beam, rows = min(beam, n), np.arange(len(queries))[:, None]
    pool = np.tile(np.random.default_rng(n).permutation(n)[:beam], (m, 1))
    score = queries @ matrix[pool[0]].T
    visited = np.zeros((m, beam), bool)
    seen = np.zeros((m, n + 1), bool)
    seen[:, -1] = True
    seen[rows, pool] = True
    while not visited.all():
        open_score = np.where(visited, -np.inf, score)
        width = min(step, beam)
        best = np.argpartition(-open_score, width - 1, axis=1)[:, :width]
        reached = np.where(np.take_along_axis(visited, best, 1)[:, :, None], -1, links[np.take_along_axis(pool, best, 1)])
        np.put_along_axis(visited, best, True, axis=1)
        reached = np.sort(reached.reshape(m, -1), axis=1)
        new = ~seen[rows, reached]
        new[:, 1:] &= reached[:, 1:] != reached[:, :-1]
        seen[rows, reached] = True
        query, at = np.nonzero(new)
        gained = np.full(reached.shape, -np.inf, np.float32)
        gained[query, at] = np.einsum("ij,ij->i", matrix[reached[query, at]], queries[query])
        pool, score = np.concatenate([pool, reached], 1), np.concatenate([score, gained], 1)
        visited = np.concatenate([visited, ~new], 1)
        top = np.argpartition(-score, beam - 1, axis=1)[:, :beam]
        pool, score, visited = (np.take_along_axis(x, top, 1) for x in (pool, score, visited))
    return pool, score


def search_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, beam: int = 200,
                      rows_per_block: int = 16384, queries_per_block: int = 1024) -> DataFrame:
    """The k nearest vectors of each query, by largest inner product, as found on the graph.

    Both tables have ``id`` and ``vector``.  A row never answers its own id.
    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score`` in double
    precision; ties go to the smaller id.  Vectors that are null, empty, all
    zero or hold null or non-finite components take no part, nor do rows
    without an id; vectors of different lengths do not meet.  Tables of no more rows than ``beam`` are
    searched whole.
    """
    def taking_part(df: DataFrame) -> DataFrame:
        vector = F.col("vector").cast("array<double>")
        return (df.select(F.col("id").cast("long").alias("id"), vector.alias("vector"))
                .where(F.col("id").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)))

    least = Window.partitionBy("vector").orderBy("id")
    members = taking_part(vectors).withColumn("n", F.dense_rank().over(least)).where(F.col("n") <= k + 1)
    classes = reliable_checkpoint(members.groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("members")))
    nodes = classes.select(F.col("members")[0].alias("id"), "vector")
    blocks = reliable_checkpoint(pack_vectors(nodes, rows_per_block))
    graph = build_graph(blocks)
    key = ["block", "width"]

    def gather(rows: pa.Table) -> pa.Table:
        nodes, near = rows.column("node").to_numpy(), rows.column("near").combine_chunks()
        sizes, flat = near.value_lengths().to_numpy(), near.flatten().to_numpy()
        source, target = np.repeat(nodes, sizes), flat
        ends = np.concatenate([source, target]), np.concatenate([target, source])
        order = np.random.default_rng(len(nodes)).permutation(len(target)) + len(source)
        order = np.concatenate([np.arange(len(source)), order])
        order = order[np.argsort(ends[0][order], kind="stable")]
        place = np.arange(len(order)) - np.searchsorted(ends[0][order], ends[0][order])
        wide = int(2 * max(sizes, default=0))
        links = np.full((len(nodes), wide), -1, np.int32)
        kept = place < wide
        links[ends[0][order][kept], place[kept]] = ends[1][order][kept]
        return pa.table([rows.column("block").slice(0, 1), rows.column("width").slice(0, 1), [links.tobytes()]], [*key, "links"])

    linked = blocks.join(graph.groupBy(*key).applyInArrow(gather, "block long, width long, links binary"), key)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, matrix = unpack(row)
                query_ids, wanted = unpack(row, "query_")
                links = np.frombuffer(row["links"], np.int32).reshape(len(ids), -1)
                single = matrix.astype(np.float32)
                for start in range(0, len(query_ids), SLICE_ROWS):
                    part = wanted[start:start + SLICE_ROWS]
                    pool, rough = walk(single, links, part.astype(np.float32), max(beam, k + 1))
                    top = np.argsort(-rough, axis=1)[:, :2 * k + 2]
                    found = np.take_along_axis(pool, top, 1).ravel()
                    query = np.repeat(np.arange(len(part)), top.shape[1])
                    score = np.einsum("ij,ij->i", matrix[found], part[query])
                    kept = keep_best(query, ids[found], score, k + 1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query_ids[start + query[kept]]), pa.array(ids[found[kept]]), pa.array(score[kept])],
                        ["query_id", "first", "score"])

    asked = pack_vectors(taking_part(queries), queries_per_block)
    found = meet(asked, linked).mapInArrow(search, "query_id long, first long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "first")
    classes_found = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).drop("n")
    each = (classes_found.join(classes.select(F.col("members")[0].alias("first"), "members"), "first")
            .select("query_id", F.explode("members").alias("id"), "score").where("query_id <> id")
            .groupBy("query_id", "id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
