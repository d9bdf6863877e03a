"""Near-duplicate documents by SetSketch registers, joint likelihood and full shingle sets.

A document's sketch holds, for each register, the exponent of the smallest of
exponentially distributed values drawn by its word shingles.  Equal registers
become likelier with similarity, so documents that agree in all registers of
some band are candidates.  The similarity of candidates is estimated from
their registers by maximum likelihood, and confirmed on their whole shingle
sets (Ertl, 2021).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import log, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.arrays import RangeHash, chunks, lower, mix, ranges, words
from cardsentry.llm.components import components
from cardsentry.session import reliable_checkpoint

SHINGLE_WORDS = 5
BAND_REGISTERS = 6
BANDS = 42
REGISTERS = BANDS * BAND_REGISTERS
LEVELS_PER_OCTAVE = 8
LOWEST_LEVEL = 32
# Candidates whose estimated similarity is lower than the threshold by more
# than this, six standard errors, are not confirmed on their sets.
ESTIMATE_MARGIN = 0.13
# Documents on each side that one task compares with each other, and bytes of their sets.
BLOCK_DOCS = 2048
BLOCK_BYTES = 16 << 20
# Different shingles of such documents counted at a time.
COLUMNS = 1024
# Ids of documents to compare are sent to every task up to this many (64 MB).
BROADCAST_IDS = 8_000_000
# Values drawn at a time by each element of sets of at least and below these sizes.
DRAWS = ((1, 48, 64), (48, 256, 16), (256, 1024, 4), (1024, 1 << 62, 1))

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's word shingles, end to end, and their offsets."""
    data = lower(data)
    starts, ends, firsts = words(data, offsets)
    word = RangeHash(data)(starts, ends)
    n_words = np.diff(firsts)
    factors = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64) * _GOLDEN) | np.uint64(1)
    n = np.where(n_words >= SHINGLE_WORDS, n_words - SHINGLE_WORDS + 1, np.minimum(n_words, 1))
    begins = np.concatenate([[0], np.cumsum(n)])
    padded = np.concatenate([word, np.zeros(SHINGLE_WORDS, np.uint64)])
    sums = np.zeros(len(word), np.uint64)
    left = np.repeat(firsts[1:], n_words) - np.arange(len(word))
    for i, factor in enumerate(factors):
        sums += np.where(left > i, padded[i:i + len(word)], 0).astype(np.uint64) * factor
    first_words = np.repeat(firsts[:-1] - begins[:-1], n) + np.arange(begins[-1])
    hashes = mix(sums[first_words] + np.repeat(np.minimum(n_words, SHINGLE_WORDS), n).astype(np.uint64))
    for a, b in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[begins[:-1][n > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[begins]


def registers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of REGISTERS exponents for each set; a set's row depends on the set alone.

    Each element sends values to random registers at growing distances.  Only
    those that can be a register's smallest are drawn; sets with a register
    left empty are drawn again, further.
    """
    size = np.diff(offsets)
    least = np.full(len(size) * REGISTERS, np.inf, np.float32)
    reach = ((log(REGISTERS) + 3) / np.maximum(size, 1)).astype(np.float32)
    todo = size > 0
    while todo.any():
        for at_least, below, batch in DRAWS:
            chosen = todo & (size >= at_least) & (size < below)
            owner = np.repeat(np.flatnonzero(chosen), size[chosen])
            seed = hashes[np.repeat(chosen, size)]
            far, step = np.zeros(len(seed), np.float32), 0
            while len(seed):
                draws = mix(seed[:, None] + np.arange(step + 1, step + batch + 1, dtype=np.uint64) * _GOLDEN)
                gaps = np.log(((draws >> np.uint64(40)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0 ** -24))
                at = far[:, None] - np.cumsum(gaps, axis=1) * np.float32(1 / REGISTERS)
                near = at < reach[owner][:, None]
                place = owner[:, None] * REGISTERS + (draws & np.uint64(0xFFFFF)).astype(np.int64) % REGISTERS
                np.minimum.at(least, place[near], at[near])
                going = near[:, -1]
                seed, owner, far, step = seed[going], owner[going], at[going, -1], step + batch
        todo &= np.isinf(least.reshape(-1, REGISTERS)).any(axis=1)
        reach = np.where(todo, reach * 2, reach)
    level = np.floor(-np.log2(np.clip(least, 1e-30, 1.0)) * LEVELS_PER_OCTAVE) + LOWEST_LEVEL
    return np.clip(level, 0, 255).astype(np.uint8).reshape(-1, REGISTERS)


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of sets from their registers and sizes."""
    base = 2 ** (1 / LEVELS_PER_OCTAVE)
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    best, similarity = np.full(len(u), -np.inf), np.zeros(len(u))
    for share in np.linspace(0, 1, 101):
        j = share * np.minimum(u / v, v / u)
        p, q = (np.clip(-np.log2(1 - np.maximum(x, 0) * (base - 1) / base) / log2(base), 1e-9, 1)
                for x in (u - v * j, v - u * j))
        chance = more * np.log(p) + less * np.log(q) + (a.shape[1] - more - less) * np.log(np.maximum(1 - p - q, 1e-9))
        similarity = np.where(chance > best, j, similarity)
        best = np.maximum(best, chance)
    return similarity


def sketch_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc``, ``size`` of its shingle set, ``set_a`` and ``set_b`` (a hash of the set), ``registers``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches, "text"):
            hashes, ends = shingle_sets(data, offsets)
            total = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (mix(hashes), mix(hashes ^ _GOLDEN))]
            names = [(x[ends[1:]] - x[ends[:-1]]).view(np.int64) for x in total]
            rows_of = registers(hashes, ends)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.diff(ends)), *map(pa.array, names), pa.array([r.tobytes() for r in rows_of])],
                ["doc", "size", "set_a", "set_b", "registers"])

    return docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).mapInArrow(
        sketch, "doc long, size long, set_a long, set_b long, registers binary")


def _band_groups(sketches: DataFrame) -> DataFrame:
    """(``band``, ``doc``) rows; documents of one band agree in all its registers."""
    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if not len(rows):
                continue
            wide = np.zeros((len(rows), BANDS, 8), np.uint8)
            wide[:, :, :BAND_REGISTERS] = _registers_of(rows.column(1)).reshape(len(rows), BANDS, BAND_REGISTERS)
            wide[:, :, -1] = np.arange(BANDS)
            names = mix(wide.view(np.uint64)[:, :, 0] + _GOLDEN)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.view(np.int64).ravel()), pa.array(np.repeat(rows.column(0).to_numpy(), BANDS))], ["band", "doc"])

    return sketches.select("doc", "registers").mapInArrow(bands, "band long, doc long")


def _registers_of(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, REGISTERS)


def alike_sketches(outer: pa.ChunkedArray, members: pa.ChunkedArray, least: float) -> np.ndarray:
    """For each two sketches of the lists, whether a share ``least`` of their registers is equal."""
    outer, members = _registers_of(outer), _registers_of(members)
    return np.array([np.count_nonzero(members == own, axis=1) >= least * REGISTERS for own in outer])


def alike_sets(outer: pa.ChunkedArray, members: pa.ChunkedArray, percent: int) -> np.ndarray:
    """For each two sets of the lists, whether they are at least ``percent`` similar.

    Shingles that lie in the same sets are counted once, with a weight, so
    the work grows with what near copies differ in rather than their length.
    """
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for side in (outer, members) for x in side]
    size, n = np.array([len(x) for x in sets]), len(outer)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], np.repeat(np.arange(len(sets)), size)[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    holders = np.diff(np.append(starts, len(values)))
    of_outer = np.add.reduceat((owner < n).astype(np.int64), starts)
    on_both = (of_outer > 0) & (of_outer < holders)
    held_by = np.add.reduceat(mix((owner + 1).astype(np.uint64)), starts)[on_both]
    _, first, weight = np.unique(held_by, return_index=True, return_counts=True)
    starts, holders = starts[on_both][first], holders[on_both][first]
    shared = np.zeros((n, len(members)))
    for at in range(0, len(starts), COLUMNS):
        some = slice(at, at + COLUMNS)
        holds = np.zeros((len(sets), len(starts[some])), np.float32)
        holds[owner[ranges(starts[some], holders[some])], np.repeat(np.arange(holds.shape[1]), holders[some])] = 1
        shared += (holds[:n] * weight[some].astype(np.float32)) @ holds[n:].T
    return 100 * shared >= percent * (size[:n, None] + size[None, n:] - shared)


def joining_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of true cells that join all that the true cells join.

    There are never more of them than rows and columns together.
    """
    part = np.arange(linked.shape[1])
    rows, columns = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for row in np.flatnonzero(linked.any(axis=1)):
        near = np.flatnonzero(linked[row])
        parts, first = np.unique(part[near], return_index=True)
        rows.append(np.full(len(first), row))
        columns.append(near[first])
        if len(parts) > 1:
            part[np.isin(part, parts)] = parts[0]
    return np.concatenate(rows), np.concatenate(columns)


def _links_across(placed: DataFrame, data: DataFrame, alike: Callable[[pa.ChunkedArray, pa.ChunkedArray], np.ndarray]) -> DataFrame:
    """Links (``a``, ``b``) that join components within groups of documents.

    ``placed`` has rows (``group``, ``doc``, ``component``, ``bytes``) and
    ``data`` the sketch or set of each ``doc``, about so many bytes long.  All
    documents outside a group's largest component are compared with all of
    the group, a block of each in one task, which returns only as many links
    as it takes to join what is linked.
    """
    parts = placed.groupBy("group", "component").agg(F.count("*").alias("docs"), F.sum("bytes").alias("bytes"))
    apart = parts.groupBy("group").agg(
        F.max(F.struct("docs", "component", "bytes")).alias("main"), F.sum("docs").alias("docs"),
        F.sum("bytes").alias("all_bytes"), F.count("*").alias("parts")).where("parts > 1")
    place, outer = F.xxhash64("doc"), F.col("component") != F.col("main.component")
    last, last_outer = (F.floor(F.greatest(docs / BLOCK_DOCS, size / BLOCK_BYTES)) for docs, size in (
        (F.col("docs"), F.col("all_bytes")), (F.col("docs") - F.col("main.docs"), F.col("all_bytes") - F.col("main.bytes"))))

    def meeting(block: Column, outer_block: Column, is_outer: bool) -> Column:
        return F.struct(block.alias("block"), outer_block.alias("outer_block"), F.lit(is_outer).alias("outer"))

    first = F.lit(0).cast("long")
    as_member = F.transform(F.sequence(first, last_outer), lambda x: meeting(F.pmod(place, last + 1), x, False))
    as_outer = F.transform(F.sequence(first, last), lambda x: meeting(x, F.pmod(place, last_outer + 1), True))
    meetings = F.explode(F.when(outer, F.concat(as_member, as_outer)).otherwise(as_member))
    rows = placed.drop("bytes").join(apart, "group").select("group", "doc", "component", meetings.alias("meeting"))

    def compare(rows: pa.Table) -> pa.Table:
        outer, members = rows.filter(rows.column("outer")), rows.filter(pc.invert(rows.column("outer")))
        if not len(outer) or not len(members):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        crossing = outer.column("component").to_numpy()[:, None] != members.column("component").to_numpy()
        a, b = joining_links(alike(outer.column("data"), members.column("data")) & crossing)
        return pa.table({"a": outer.column("doc").take(a), "b": members.column("doc").take(b)})

    return (rows.select("group", "meeting.*", "doc", "component").join(data, "doc")
            .groupBy("group", "block", "outer_block").applyInArrow(compare, "a long, b long"))


def _sets(docs: DataFrame) -> DataFrame:
    """The whole shingle set of each ``doc``, as sorted hashes."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches, "text"):
            hashes, ends = shingle_sets(data, offsets)
            sets = [hashes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(sets, pa.binary())], ["doc", "data"])

    return docs.select("doc", "text").mapInArrow(gather, "doc long, data binary")


def _only(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts of the wanted documents, without shuffling texts where the ids are few enough."""
    return docs.join(F.broadcast(wanted) if wanted.count() < BROADCAST_IDS else wanted, "doc", "left_semi")


def _confirm(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Of the pairs (``a``, ``b``), those whose shingle sets are at least ``percent`` similar."""
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if len(rows):
                a, b = _registers_of(rows.column(2)), _registers_of(rows.column(4))
                likely = likely_similarity(a, b, rows.column(3).to_numpy(), rows.column(5).to_numpy())
                yield rows.select(["a", "b"]).filter(pa.array(likely >= percent / 100 - ESTIMATE_MARGIN))

    def side(name: str) -> DataFrame:
        return sketches.select(F.col("doc").alias(name), F.col("registers").alias(f"of_{name}"), F.col("size").alias(f"size_{name}"))

    alike = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    both = pairs.join(side("a"), "a").join(side("b"), "b").where(alike)
    likely = reliable_checkpoint(
        both.select("a", "b", "of_a", "size_a", "of_b", "size_b").mapInArrow(estimate, "a long, b long"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            kept = []
            for a, b in zip(rows.column(2), rows.column(3), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                merged = np.concatenate([a, b])
                merged.sort(kind="stable")
                shared = int((merged[1:] == merged[:-1]).sum())
                kept.append(100 * shared >= percent * (len(merged) - shared))
            yield rows.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    involved = likely.select(F.col("a").alias("doc")).unionByName(likely.select(F.col("b").alias("doc"))).distinct()
    sets = _sets(_only(docs, involved))
    first, second = (sets.select(F.col("doc").alias(n), F.col("data").alias(f"of_{n}")) for n in "ab")
    return likely.join(first, "a").join(second, "b").select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents that are linked by near-duplicate texts.

    Two documents are linked when 100 times the size of the intersection of
    their shingle sets is at least ``percent`` times that of the union.
    Returns one row per document: the key (whole numbers without repeats),
    ``n_shingles``, ``component_id`` (the smallest key it can reach over
    links) and ``kept`` (whether that is its own).  Texts without words have
    no shingles and no links; null counts as empty.  A row without a key is
    compared with equal sets only, and has no component if there are none.
    Different texts under one key may come into one group.

    Equal sets are one document from the start.  In a group of candidates all
    are first compared with one of them.  Where the links found leave a group
    apart, its sketches and then its whole sets are compared in blocks that
    return only links between its parts.  So no link between parts is left
    out, and a group of many near copies never becomes a table of its pairs.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    sketches = reliable_checkpoint(sketch_documents(docs, key, text))
    name = ["set_a", "set_b", "size"]
    classes = sketches.where("size > 0").groupBy(*name).agg(F.min("doc").alias("first"))
    member = reliable_checkpoint(
        sketches.select("doc", *name).join(classes, name, "left")
        .select("doc", "size", F.coalesce("first", "doc").alias("first")))
    single = (sketches.join(member.where("size > 0 and doc = first").select("doc"), "doc", "left_semi")
              .select("doc", "size", "registers"))

    groups = _band_groups(single)
    hub = F.min(F.struct(F.xxhash64("band", "doc"), "doc"))["doc"]
    hubs = groups.groupBy("band").agg(hub.alias("hub"), F.count("*").alias("n")).where("n > 1")
    groups = reliable_checkpoint(groups.join(hubs, "band"))
    pairs = reliable_checkpoint(
        groups.where("doc <> hub").select(F.least("hub", "doc").alias("a"), F.greatest("hub", "doc").alias("b")).distinct())
    reached = reliable_checkpoint(components(_confirm(pairs, single, texts, percent)))

    known = reached.withColumnRenamed("node", "doc")
    component = F.coalesce("component", "doc").alias("component")
    least = percent / 100 - ESTIMATE_MARGIN
    candidates = reliable_checkpoint(_links_across(
        groups.join(known, "doc", "left").select(F.col("band").alias("group"), "doc", component, F.lit(REGISTERS).alias("bytes")),
        single.select("doc", F.col("registers").alias("data")), lambda a, b: alike_sketches(a, b, least)))
    if not candidates.isEmpty():
        clusters = reliable_checkpoint(
            components(candidates).select(F.col("node").alias("doc"), F.col("component").alias("group"))
            .join(known, "doc", "left").join(single, "doc").select("group", "doc", component, (8 * F.col("size")).alias("bytes")))
        links = _links_across(clusters, _sets(_only(texts, clusters.select("doc"))), lambda a, b: alike_sets(a, b, percent))
        reached = reliable_checkpoint(components(reached.toDF("a", "b").unionByName(links)))
    reached = reached.withColumnRenamed("node", "first")
    return (member.join(reached, "first", "left")
            .select(F.col("doc").alias(key), F.col("size").alias("n_shingles"),
                    F.coalesce("component", "first").alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))
