"""Balancing the classes: legitimate rows replaced by k-means centres.

Fraud is rare, so the majority class (every row not labelled fraud) is
summarised by at most ``k`` centres, ``k`` being the number of fraud rows.
Each centre is the mean of one non-empty group of majority rows found by
k-means (squared Euclidean distance, at most 30 iterations, seeded), and
carries the group's size ``n_rows``.  The centres are synthetic rows, not
samples.

Edge cases are explicit: no fraud row is an error; ``k = 1`` gives the
majority mean; when the majority has at most ``k`` distinct vectors, those
vectors are the centres.

Scale.  Identical vectors are first collapsed into weighted rows, so repeated
rows cost nothing and cannot pile up in one task.  Then similar vectors are put
into shards of bounded size, each shard gets its share of ``k``, and an Arrow
function runs weighted k-means in each over a compact local re-indexing of its
one-hot positions.  Shards are runs of one sort that brings similar vectors
together, so dealing them costs a sort however many shards there are.  When
there are more shards than ``k``, each shard is first summarised by
local centres and those are clustered the same way, level by level, until at
most ``k`` remain.  Small data is simply one shard.  No centre of the result
reaches the driver and no task holds more than one bounded shard.

A group's mean is taken where it is found, from all its rows and their numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.functions.vectors import sparse_vector
from cardsentry.operators.joins import join_dimension
from cardsentry.operators.ranking import dense_index
from cardsentry.session import reliable_checkpoint

# Shards are sized so that one shard's local centres fit this many bytes.
SHARD_BUDGET_BYTES = 64 * 1024 * 1024
# Points times centres of one shard.  Each round of k-means compares them all, so
# larger shards take longer for the same points.
SHARD_WORK = 100_000
# Similar points are told by so many bits of each number and so many positions.
NUMBER_BITS = 20
ORDER_POSITIONS = 8
MAX_ITER = 30
DEFAULT_SEED = 1
_CENTRE_SCHEMA = "centre_id int, n_rows bigint, indices array<int>, values array<double>"


def dense_array(indices: Column, values: Column, width: int) -> Column:
    """The full-width vector as an array of doubles."""
    return vector_to_array(sparse_vector(width, indices, values))


def as_vector(width: int, indices: str = "indices", values: str = "values") -> Column:
    """A Spark ML vector from sparse entries (used for the ``k`` centres only)."""
    return sparse_vector(width, F.col(indices), F.col(values))


def _collapse(majority: DataFrame) -> DataFrame:
    """Identical vectors as one weighted row."""
    return majority.groupBy("positions", "numbers").agg(F.count(F.lit(1)).alias("weight"))


def _group_means(assigned: DataFrame, numeric_start: int) -> DataFrame:
    """Exact weighted means of every non-empty group; ``cluster`` is the group key."""
    numbers = F.transform("numbers", lambda x, i: F.struct((i + numeric_start).cast("int").alias("pos"), x.alias("v")))
    held = F.transform("positions", lambda p: F.struct(p.cast("int").alias("pos"), F.lit(1.0).alias("v")))
    # The sum at position -1 is the size of the group.
    size = F.array(F.struct(F.lit(-1).alias("pos"), F.lit(1.0).alias("v")))
    sums = (assigned.select("cluster", "weight", F.explode(F.concat(size, held, numbers)).alias("e"))
            .groupBy("cluster", "e.pos").agg(F.sum(F.col("e.v") * F.col("weight")).alias("s")))
    centres = sums.groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("pos", "s"))).alias("e")).select(
        "cluster", F.col("e")[0]["s"].alias("n_rows"), F.slice("e", F.lit(2), F.size("e")).alias("e"))
    means = centres.select("cluster", "n_rows", F.col("e.pos").alias("indices"),
                           F.transform("e.s", lambda s: s / F.col("n_rows")).alias("values"))
    return _numbered(means, "cluster")


MAX_SHARD_ROWS = 200_000


def _shard_rows(k: int, n_rows: int, nnz: int, budget_bytes: int) -> int:
    """Rows per shard so that one shard's work fits ``budget_bytes``.

    A shard of ``r`` distinct rows gets about ``k r / n`` centres over at most
    ``nnz r`` local positions: ``8 nnz (k / n) r^2`` bytes of centres.  Its own
    rows take ``16 nnz r`` bytes, and no shard exceeds ``MAX_SHARD_ROWS``.
    """
    nnz = max(nnz, 1)
    ratio = max(k / max(n_rows, 1), 1e-12)
    by_centres = math.sqrt(budget_bytes / (8.0 * nnz * ratio))
    by_rows = budget_bytes / (16.0 * nnz)
    return max(2, int(min(by_centres, by_rows, MAX_SHARD_ROWS)))


def _spread_points(rng: np.random.Generator, k: int, weight: np.ndarray, cols: np.ndarray, vals: np.ndarray,
                   numbers: np.ndarray, dummy: int, tries: int) -> np.ndarray:
    """``k`` points to start from, each likelier the farther it is from those chosen (k-means++).

    Of ``tries`` drawn points the one that leaves the least distance is taken.
    """
    norm = (vals ** 2).sum(axis=1) + (numbers ** 2).sum(axis=1)
    one = np.zeros(dummy + 1)

    def distance(point: int) -> np.ndarray:
        one[cols[point]] = vals[point]
        one[dummy] = 0.0
        shared = (one[cols] * vals).sum(axis=1) + numbers @ numbers[point]
        one[cols[point]] = 0.0
        return np.maximum(norm + norm[point] - 2 * shared, 0)

    chosen = [int(rng.choice(len(weight), p=weight / weight.sum()))]
    nearest = distance(chosen[0])
    nearest[chosen[0]] = 0
    while len(chosen) < k:
        reach = np.cumsum(nearest * weight)
        if reach[-1] <= 0:
            left = np.setdiff1d(np.arange(len(weight)), chosen)
            return np.array(chosen + left[:k - len(chosen)].tolist())
        drawn = np.unique(np.minimum(np.searchsorted(reach, rng.random(tries) * reach[-1], "right"), len(weight) - 1))
        after = [np.minimum(nearest, distance(int(point))) for point in drawn]
        best = int(np.argmin([(d * weight).sum() for d in after]))
        chosen.append(int(drawn[best]))
        nearest = after[best]
        nearest[chosen[-1]] = 0
    return np.array(chosen)


def _lloyd(seed: int, max_iter: int, tries: int):
    """Weighted Lloyd iterations over one shard of sparse points (an Arrow function).

    A point is ``positions`` with ``values`` (1.0 each when there is no
    ``values`` column), then ``numbers`` in the trailing slots, and a
    ``weight``.  Positions are re-indexed to the shard's own, so the centres
    are ``k_s x (distinct positions in the shard)``.  Returns the
    exact means of the non-empty groups as points with values.
    """

    def run(points: pa.Table) -> pa.Table:
        n = len(points)
        shard, k = points["shard"][0].as_py(), min(points["k_s"][0].as_py(), n)
        w = points["weight"].to_numpy().astype(float)
        positions = points["positions"].combine_chunks()
        lengths = positions.value_lengths().to_numpy().astype(np.int64)
        flat = positions.flatten().to_numpy().astype(np.int64)
        x_num = points["numbers"].combine_chunks().flatten().to_numpy().reshape(n, -1)
        n_num = x_num.shape[1]
        width_nnz = max(int(lengths.max()), 1)
        total = len(flat)
        unit = "values" not in points.column_names
        flat_values = np.ones(total) if unit else points["values"].combine_chunks().flatten().to_numpy()
        uniq, inv = np.unique(flat, return_inverse=True)
        dummy = len(uniq)
        cols = np.full((n, width_nnz), dummy, dtype=np.int64)
        vals = np.zeros((n, width_nnz))
        row_of = np.repeat(np.arange(n), lengths)
        slot_of = np.arange(total) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        cols[row_of, slot_of] = inv
        vals[row_of, slot_of] = flat_values

        init = _spread_points(np.random.default_rng([seed, shard]), k, w, cols, vals, x_num, dummy, tries)
        centres = np.zeros((k, dummy + 1))
        centres[np.repeat(np.arange(k), width_nnz), cols[init].ravel()] = vals[init].ravel()
        centres[:, dummy] = 0.0
        z = x_num[init].copy()
        chunk = max(1, 4_000_000 // max(k * width_nnz, 1))
        assign = np.full(n, -1, dtype=np.int64)
        for _ in range(max_iter):
            norms = (centres ** 2).sum(axis=1) + (z ** 2).sum(axis=1)
            # One row for each position, so that a point adds up whole rows.
            by_position = np.ascontiguousarray(centres.T)
            new = np.empty(n, dtype=np.int64)
            for start in range(0, n, chunk):
                part = slice(start, start + chunk)
                dot = np.zeros((len(cols[part]), k))
                for slot in range(width_nnz):
                    held = by_position[cols[part, slot]]
                    dot += held if unit else held * vals[part, slot, None]
                if n_num:
                    dot = dot + x_num[part] @ z.T
                new[part] = np.argmin(norms[None, :] - 2.0 * dot, axis=1)
            if np.array_equal(new, assign):
                break
            assign = new
            cw = np.bincount(assign, weights=w, minlength=k)
            live = cw > 0
            sums = np.zeros_like(centres)
            np.add.at(sums, (np.repeat(assign, width_nnz), cols.ravel()), (vals * w[:, None]).ravel())
            sums[:, dummy] = 0.0
            centres[live] = sums[live] / cw[live, None]
            if n_num:
                zs = np.zeros_like(z)
                np.add.at(zs, assign, x_num * w[:, None])
                z[live] = zs[live] / cw[live, None]
        live = np.flatnonzero(np.bincount(assign, minlength=k))
        group, position = np.nonzero(centres[live, :dummy])
        ends = np.searchsorted(group, np.arange(len(live) + 1)).astype(np.int32)
        slots = np.arange(0, len(live) * n_num + 1, n_num, dtype=np.int32) if n_num else np.zeros(len(live) + 1, np.int32)
        return pa.table({
            "key": shard * (1 << 31) + live,
            "positions": pa.ListArray.from_arrays(ends, uniq[position].astype(np.int32)),
            "values": pa.ListArray.from_arrays(ends, centres[live[group], position]),
            "numbers": pa.ListArray.from_arrays(slots, z[live].ravel()),
            "weight": np.bincount(assign, weights=w, minlength=k)[live]})

    return run


_POINTS = "key long, positions array<int>, values array<double>, numbers array<double>, weight double"


def _common_positions(points: DataFrame, held: Column, least: float) -> np.ndarray:
    """Positions that at least ``least`` points hold, most frequent first.

    There are at most ``n / least`` times as many as a point holds.
    """
    counts = points.select(F.explode(held).alias("position")).groupBy("position").count().where(F.col("count") >= least)
    found = sorted((-row["count"], row["position"]) for row in counts.collect())
    return np.array([position for _, position in found], dtype=np.int64)


def _add_order(points: DataFrame, rows: int, to: str) -> DataFrame:
    """Add a binary by which similar points are sorted near each other.

    Numbers come first, their bits interleaved (a Z-order curve), because they
    may differ by far more than positions do.  They count in whole units: less
    is no more than another position makes.  Then come the positions, most
    frequent first, so that neighbours share as many as they can.
    """
    held = F.col("positions")
    if "values" in points.columns:
        mostly = F.filter(F.arrays_zip("positions", "values"), lambda e: e["values"] > 0.5)
        held = F.transform(mostly, lambda e: e["positions"])
    common = _common_positions(points, held, rows / 10)
    by_position = np.argsort(common)
    ascending = common[by_position]
    ranges = points.select(F.posexplode("numbers").alias("i", "x")).groupBy("i").agg(F.min("x"), F.max("x")).collect()
    low = np.array([least for _, least, _ in sorted(ranges)], dtype=float)
    unit = max([1.0, *((most - least) / 2 ** NUMBER_BITS for _, least, most in ranges)])

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            positions, numbers = batch.column(batch.num_columns - 1), batch.column(batch.schema.get_field_index("numbers"))
            lengths, flat = positions.value_lengths().to_numpy(), positions.flatten().to_numpy()
            ranks = np.full((n, max(int(lengths.max(initial=0)), ORDER_POSITIONS)), len(common), np.uint32)
            if len(common):
                at = np.minimum(np.searchsorted(ascending, flat), len(common) - 1)
                slots = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                ranks[np.repeat(np.arange(n), lengths), slots] = np.where(ascending[at] == flat, by_position[at], len(common))
            ranks = np.sort(ranks, axis=1)[:, :ORDER_POSITIONS].astype(">u4", order="C")
            units = np.nan_to_num((numbers.flatten().to_numpy().reshape(n, len(low)) - low) / unit)
            whole = np.clip(units, 0, 2 ** NUMBER_BITS - 1).astype(np.int64)
            bits = whole[:, None, :] >> np.arange(NUMBER_BITS - 1, -1, -1)[:, None] & 1
            curve = np.packbits(bits.reshape(n, NUMBER_BITS * len(low)).astype(np.uint8), axis=1)
            keys = np.concatenate([curve, ranks.view(np.uint8).reshape(n, -1)], axis=1)
            ends = np.arange(n + 1, dtype=np.int32) * keys.shape[1]
            column = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends), pa.py_buffer(keys)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column], [*batch.schema.names[:-1], to])

    return points.withColumn("__held", held).mapInArrow(order, T.StructType([*points.schema.fields, T.StructField(to, T.BinaryType())]))


def _in_shards(points: DataFrame, n_points: int, rows: int) -> DataFrame:
    """Add ``shard``: similar points share one, and none has more than ``rows``."""
    if n_points <= rows:
        return points.withColumn("shard", F.lit(0))
    shards = math.ceil(n_points / rows)
    order = [F.col("__order"), F.xxhash64("positions", "numbers")]
    numbered = dense_index(_add_order(points, rows, "__order"), [], order, "__number", max_groups=1)
    return numbered.withColumn("shard", F.floor(F.col("__number") * shards / n_points).cast("int")).drop("__order", "__number")


def _shares(stats: DataFrame, k: int) -> DataFrame:
    """``shard, k_s``: one centre for each shard and the rest of ``k`` in proportion to ``w``."""
    every = Window.partitionBy()
    more = stats.withColumn("more", F.greatest(F.lit(k) * F.col("w") / F.sum("w").over(every) - 1, F.lit(0.0)))
    spare = F.lit(k) - F.count("*").over(every)
    scaled = more.withColumn("more", F.coalesce(F.col("more") * spare / F.nullif(F.sum("more").over(every), F.lit(0.0)), F.lit(0.0)))
    whole = scaled.withColumn("whole", F.floor(F.col("more") + 1e-9)).withColumn("spare", spare)
    rank = F.row_number().over(Window.orderBy(F.desc(F.col("more") - F.col("whole")), "shard"))
    extra = (rank <= F.col("spare") - F.sum("whole").over(every)).cast("int")
    return whole.select("shard", F.least(1 + F.col("whole") + extra, F.col("n_vec")).cast("int").alias("k_s"))


def _cluster_in_shards(sharded: DataFrame, shares: DataFrame, seed: int, max_iter: int, tries: int) -> DataFrame:
    """The centres of k-means in each shard, ``k_s`` of them, as weighted points."""
    # One row for each shard of thousands of points.
    work = join_dimension(sharded, shares, "shard")
    # A given number of partitions, because a shard is little data but much work.
    parts = int(sharded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return work.repartition(parts, "shard").groupBy("shard").applyInArrow(_lloyd(seed, max_iter, tries), _POINTS)


def _tenth(stats: DataFrame, budget_bytes: int, nnz: int, rows: int) -> DataFrame:
    """``shard, k_s``: a tenth as many centres as points, as far as the budget allows."""
    most = max(1, int(budget_bytes // (8 * max(nnz, 1) * rows)))
    return stats.select("shard", F.least(F.ceil(F.col("n_vec") / 10), F.lit(most)).cast("int").alias("k_s"))


def _centres(points: DataFrame, k: int, n_points: int, nnz: int, seed: int, max_iter: int,
             budget_bytes: int, shard_rows: int | None) -> DataFrame:
    """The means of at most ``k`` groups of points, as weighted points.

    When there are more shards than ``k``, or one shard could hold a summary
    of all (a few times ``k`` centres), each is first summarised by its share of
    such centres, or by a tenth as many as it has points.  Those weighted centres
    are clustered the same way.  So a small ``k`` is found in view of all points,
    and the mean of a group of centres is that of all their points.
    """
    rows = shard_rows or min(_shard_rows(k, n_points, nnz, budget_bytes), max(2, math.isqrt(SHARD_WORK * n_points // k)))
    # A centre has the positions of all its points, and some have many more than others.
    widest = 4 * nnz * math.ceil(n_points / (4 * k))
    view = min(4 * k, shard_rows or _shard_rows(k, 4 * k, widest, budget_bytes))
    in_one_view = n_points > rows and 2 * k <= view <= n_points // 2
    if in_one_view:
        # The summary has more centres than k, so its shards must be smaller.
        rows = shard_rows or _shard_rows(view, n_points, nnz, budget_bytes)
    sharded = reliable_checkpoint(_in_shards(points, n_points, rows))
    stats = reliable_checkpoint(sharded.groupBy("shard").agg(F.count(F.lit(1)).alias("n_vec"), F.sum("weight").alias("w")))
    shards = stats.count()
    # With few centres, where missing a group matters most, more points are tried.
    tries = 4 + 600 // k
    if shards == 1 or (shards <= k and not in_one_view):
        return _cluster_in_shards(sharded, _shares(stats, k), seed, max_iter, tries)
    if in_one_view and shards <= view:
        summary = _shares(stats, view)
    else:
        summary = _tenth(stats, budget_bytes, nnz, rows)
    local = reliable_checkpoint(_cluster_in_shards(sharded, summary, seed, max_iter, tries))
    n_local, nnz_local = local.agg(F.count(F.lit(1)), F.max(F.size("positions") + F.size("numbers"))).first()
    return _centres(local, k, n_local, int(nnz_local or 1), seed, max_iter, budget_bytes, shard_rows)


def _numbered(centres: DataFrame, order: str) -> DataFrame:
    """``centre_id, n_rows, indices, values``, with ids from 0 in the given order."""
    ranked = dense_index(centres, [], [F.col(order)], "centre_id", max_groups=1)
    return ranked.select(F.col("centre_id").cast("int"), F.col("n_rows").cast("long"), "indices", "values")


def kmeans_centres(encoded: DataFrame, width: int, n_numeric: int = 0, k: int | None = None,
                   label: str = "is_fraud", seed: int = DEFAULT_SEED, max_iter: int = MAX_ITER,
                   shard_budget: int = SHARD_BUDGET_BYTES, shard_rows: int | None = None) -> DataFrame:
    """Centres of the majority class: ``centre_id, n_rows, indices, values``.

    ``encoded`` carries ``positions``, ``numbers``, ``features`` and the label,
    as :meth:`FeatureModel.transform` gives them.
    """
    if k is None:
        k = encoded.where(F.col(label) == 1).count()
    if k <= 0:
        raise ValueError("no fraud rows: the classes cannot be balanced (k = 0)")
    numeric_start = width - n_numeric
    distinct = reliable_checkpoint(_collapse(encoded.where(F.col(label) != 1)))
    n_distinct, nnz = distinct.agg(F.count(F.lit(1)), F.max(F.size("positions"))).first()
    if not n_distinct:
        return distinct.sparkSession.createDataFrame([], _CENTRE_SCHEMA)
    if n_distinct <= k:
        assigned = distinct.withColumn("cluster", F.struct("positions", "numbers"))
    elif k == 1:
        assigned = distinct.withColumn("cluster", F.lit(0))
    else:
        points = distinct.withColumn("weight", F.col("weight").cast("double"))
        centres = reliable_checkpoint(_centres(points, k, n_distinct, int(nnz or 0) + n_numeric, seed, max_iter, shard_budget, shard_rows))
        slots = F.transform("numbers", lambda _, i: (i + numeric_start).cast("int"))
        return _numbered(centres.select("key", F.round("weight").alias("n_rows"), F.concat("positions", slots).alias("indices"),
                                        F.concat("values", "numbers").alias("values")), "key")
    return _group_means(assigned, numeric_start)


def balanced_set(encoded: DataFrame, centres: DataFrame, width: int,
                 label: str = "is_fraud") -> DataFrame:
    """``features, label``: every fraud vector labelled 1.0 plus the centres labelled 0.0."""
    fraud = encoded.where(F.col(label) == 1).select("features", F.lit(1.0).alias("label"))
    synthetic = centres.select(as_vector(width).alias("features"), F.lit(0.0).alias("label"))
    return fraud.unionByName(synthetic)
