"""The prefix trie of all conversations: which openings they share, and what sharing saves.

Conversations are turned into sequences of turn digests and dealt by range, so
a shard holds neighbours in sequence order and a node of the trie is a run of
rows.  In a shard the digests become small numbers in a matrix padded with
zeros; sorting it by its columns and comparing each row with the one before
shows where nodes start, and a reduction over each run gives their totals.
Only nodes that reach over the end of a shard are combined afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.arrays import ranges
from cardsentry.llm.weighted import join_weighted
from cardsentry.session import reliable_checkpoint

DIGEST_BYTES = 16
# Turns in a shard, on average; a task holds one shard.
SHARD_TURNS = 1 << 19
# Columns of the padded matrix; longer sequences are taken piece by piece.
WINDOW = 64

_NODES = ("node binary, conv long, depth long, parent binary, parent_conv long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends array<long>")


def conversation_sequences(turns: DataFrame, ids: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """``conv``, ``path`` (the digests of its turns, end to end) and ``sizes`` (bytes of each text)."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    name = F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary"))
    one = F.struct(F.col(turn).alias("turn"), name.alias("name"), F.octet_length(text).cast("long").alias("size"))
    parts = turns.select(F.col(conversation).cast("long").alias("conv"), one.alias("part"))
    empty = ids.select(F.col(conversation).cast("long").alias("conv")).distinct()
    whole = (parts.unionByName(empty, allowMissingColumns=True).where("conv is not null")
             .groupBy("conv").agg(F.array_sort(F.collect_list("part")).alias("parts")))
    return whole.select("conv", F.unhex(F.array_join("parts.name", "")).alias("path"), F.col("parts.size").alias("sizes"))


@dataclass(frozen=True)
class Edge:
    """How a shard's first row meets the row before it, and its last row the one after."""

    shared_before: int = -1
    length_before: int = -1
    shared_after: int = -1


def _shared(a: bytes, b: bytes) -> int:
    """Number of equal digests at the beginning of two paths."""
    n = min(len(a), len(b)) // DIGEST_BYTES
    differs = (np.frombuffer(a, "<u8", 2 * n) != np.frombuffer(b, "<u8", 2 * n)).reshape(n, 2).any(axis=1)
    return int(differs.argmax()) if differs.any() else n


def shard_edges(dealt: DataFrame) -> dict[int, Edge]:
    """The Edge of every shard, from each one's least and greatest path; two are held at a time."""
    edges, last, end = {}, None, b""
    for shard, low, high in dealt.groupBy("shard").agg(F.min("path"), F.max("path")).orderBy("shard").toLocalIterator():
        low, high = bytes(low), bytes(high)
        if last is None:
            edges[shard] = Edge()
        else:
            shared = _shared(end, low)
            edges[shard] = Edge(shared, len(end) // DIGEST_BYTES)
            edges[last] = Edge(edges[last].shared_before, edges[last].length_before, shared)
        last, end = shard, high
    return edges


class _Shard:
    """Sequences of one shard in order, with the number of turns each shares with the one before."""

    def __init__(self, conv: np.ndarray, length: np.ndarray, digests: np.ndarray, sizes: np.ndarray, edge: Edge):
        order = np.lexsort((digests[:, 1], digests[:, 0]))
        new = np.ones(len(order), np.int32)
        new[1:] = (digests[order[1:]] != digests[order[:-1]]).any(axis=1)
        self.numbers = np.empty(len(order), np.int32)
        self.numbers[order] = np.cumsum(new)
        self.begin, self.length = np.cumsum(length) - length, length

        rows = np.argsort(conv, kind="stable")
        self.longest = int(length.max())
        steps = range(0, self.longest, WINDOW)
        for at in reversed(steps):
            deep = length[rows] > at
            some = rows[deep]
            rows = np.concatenate([rows[~deep], some[np.lexsort(self._padded(some, at).T[::-1])]])

        shared, changed = np.zeros(len(rows), np.int64), np.zeros(len(rows), bool)
        changed[0] = True
        for at in steps:
            deep = np.flatnonzero((length[rows] > at) & ~changed)
            here, before = self._padded(rows[deep], at), self._padded(rows[deep - 1], at)
            starts = np.logical_or.accumulate(here != before, axis=1)
            shared[deep] += (~starts & (here > 0)).sum(axis=1)
            changed[deep] = starts[:, -1]
        shared[0] = edge.shared_before

        self.conv, self.length, self.shared, self.edge = conv[rows], length[rows], shared, edge
        self.begin = self.begin[rows]
        self.bytes = np.concatenate([[0], np.cumsum(sizes)])
        self.digests = digests
        ended = np.concatenate([[edge.length_before], self.length[:-1]])
        # A row adds a leaf to the nodes it shares, unless it is a copy or prolongs the row before.
        self.more_leaves = ((shared < self.length) & (ended != shared)).astype(np.int64)

    def _padded(self, rows: np.ndarray, at: int) -> np.ndarray:
        """Numbers of up to WINDOW turns of the rows, from turn ``at`` on; zeros follow the last."""
        n = np.clip(self.length[rows] - at, 0, WINDOW)
        matrix = np.zeros((len(rows), min(self.longest - at, WINDOW)), np.int32)
        matrix[np.repeat(np.arange(len(rows)), n), ranges(np.zeros(len(n), np.int64), n)] = self.numbers[ranges(self.begin[rows] + at, n)]
        return matrix

    def nodes(self) -> Iterator[pa.RecordBatch]:
        """Totals of the nodes of each depth; those that reach over an end of the shard carry a name."""
        names = [md5(b""), md5(b"")]
        parents = parent_names = np.full(1, None, object)
        parent_rows = np.zeros(1, np.int64)
        for depth in range(self.longest + 1):
            rows = np.flatnonzero(self.length >= depth)
            shared, length, conv = self.shared[rows], self.length[rows], self.conv[rows]
            first = shared < depth
            first[0] = True
            heads = np.flatnonzero(first)
            begin = self.begin[rows]
            saved = np.where(shared >= depth, self.bytes[begin + np.maximum(shared, 0)] - self.bytes[begin + max(depth, 1) - 1], 0)
            least = np.minimum.reduceat(conv, heads)
            ends = length == depth

            own = np.full(len(heads), None, object)
            for side, (row, open_to) in enumerate(((0, self.edge.shared_before), (len(self.length) - 1, self.edge.shared_after))):
                if depth <= open_to:
                    if depth:
                        names[side].update(self.digests[self.begin[row] + depth - 1].tobytes())
                    own[-side] = names[side].digest()
            of = np.searchsorted(parent_rows, rows[heads], "right") - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(own, pa.binary()), pa.array(least), pa.array(np.full(len(heads), depth)),
                pa.array(parent_names[of], pa.binary()), pa.array(parents[of], pa.int64()),
                pa.array(np.diff(np.append(heads, len(rows)))),
                pa.array(np.add.reduceat(((shared <= depth) & (length > depth)).astype(np.int64), heads)),
                pa.array(np.add.reduceat(np.where(shared < depth, 1, self.more_leaves[rows]), heads)),
                pa.array(np.add.reduceat(saved, heads)),
                pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(np.add.reduceat(ends.astype(np.int64), heads))]).astype(np.int32), pa.array(conv[ends]))],
                [c.split()[0] for c in _NODES.split(", ")])
            parents, parent_rows, parent_names = least, rows[heads], own


def _shard_nodes(edges: dict[int, Edge]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if len(batch)]
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        digests = np.frombuffer(b"".join(rows.column("path").to_pylist()), ">u8").astype(np.uint64).reshape(-1, 2)
        length = np.array([len(path) for path in rows.column("path").to_pylist()], np.int64) // DIGEST_BYTES
        sizes = rows.column("sizes").combine_chunks().flatten().to_numpy()
        yield from _Shard(rows.column("conv").to_numpy(), length, digests, sizes, edges[rows.column("shard")[0].as_py()]).nodes()

    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ids of each node, comma-joined; rows come sorted by node and id."""
    node, state = None, None

    def done() -> pa.RecordBatch:
        return pa.record_batch([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    for batch in batches:
        names, convs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for name, conv in zip(names, convs, strict=True):
            if name != node:
                if node is not None:
                    yield done()
                node, state = name, sha256(str(conv).encode())
            else:
                state.update(f",{conv}".encode())
    if node is not None:
        yield done()


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text") -> DataFrame:
    """One row for each distinct beginning of a conversation, from the empty one on.

    A node of depth d stands for the first d turns (role and text) that some
    conversations have in common; those are its members.  Returns the least
    id of the members under the name of the ``conversation`` column, ``depth``,
    ``parent_<conversation>`` (the least id of the parent's members), the
    numbers of members ``n_convs``, of child nodes ``n_children`` and of
    childless nodes from here on ``n_leaves``, ``saved_tokens`` (the bytes of
    text that need no second pass if each node's text is read once, from here
    on) and ``ends_sha256`` (digest of the comma-joined ids, in ascending
    order, of the members that end here).

    Turns are ordered by ``turn`` (null first), then by a digest of role and
    text.  Null roles and texts are empty.  Turns without a conversation id
    belong to none and are left out.  ``ids`` may name conversations without
    turns; they end at the root.  Without any conversation there is no node.
    Other columns are ignored.  A conversation's digests must fit into one row.
    """
    ids = turns if ids is None else ids
    spark = turns.sparkSession
    sequences = reliable_checkpoint(conversation_sequences(turns, ids, conversation, turn, role, text))
    total = sequences.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, -(-total // SHARD_TURNS))
    dealt = reliable_checkpoint(
        sequences.repartitionByRange(shards, "path", "conv").withColumn("shard", F.spark_partition_id()))
    found = reliable_checkpoint(dealt.mapInArrow(_shard_nodes(shard_edges(dealt)), _NODES))

    totals = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    parts = found.where("node is not null")
    ends = (parts.select("node", F.explode("ends").alias("conv")).repartition("node").sortWithinPartitions("node", "conv")
            .mapInArrow(_digests, "node binary, ends_sha256 string"))
    across = reliable_checkpoint(
        parts.groupBy("node", "depth", "parent").agg(F.min("conv").alias("conv"), *(F.sum(c).alias(c) for c in totals))
        .join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))))

    inside = found.where("node is null").withColumn("ends_sha256", F.sha2(F.array_join(F.col("ends").cast("array<string>"), ","), 256))
    columns = ["conv", "depth", *totals, "ends_sha256"]
    nodes = inside.select(*columns, "parent", "parent_conv").unionByName(
        across.select(*columns, "parent", F.lit(None).cast("long").alias("parent_conv")))
    above = across.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"), F.col("n_children").alias("rows_below"))
    below = join_weighted(nodes.where("parent is not null").drop("parent_conv"), above, "parent", "rows_below")
    return nodes.where("parent is null").unionByName(below.drop("rows_below")).select(
        F.col("conv").alias(conversation), "depth", F.col("parent_conv").alias(f"parent_{conversation}"), *totals, "ends_sha256")
