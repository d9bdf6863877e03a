"""Fitting a two-class random forest on very wide, sparse vectors.

One-hot vectors have a slot for every card, merchant and amount, and hold few
numbers.  All trees grow together, one level at a time.  Each open node draws
about the square root of the width as candidate features.  The tasks send on
only the numbers that rows hold in their nodes' candidates; what is missing to
a node's rows is zero.  So the work grows with the numbers held and not with
rows times slots, and only the best split of each node reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.session import reliable_checkpoint


@dataclass
class Tree:
    """Nodes in order of creation, the root first; a leaf has feature -1."""

    weights: list[tuple[float, float]]
    feature: list[int] = field(default_factory=lambda: [-1])
    threshold: list[float] = field(default_factory=lambda: [0.0])
    gain: list[float] = field(default_factory=lambda: [0.0])
    left: list[int] = field(default_factory=lambda: [0])

    def split(self, node: int, feature: int, threshold: float, gain: float, below: tuple[float, float]) -> list[int]:
        """Give ``node`` two leaves, the left one with the class weights ``below``; return their numbers."""
        first = len(self.weights)
        self.feature[node], self.threshold[node], self.gain[node], self.left[node] = feature, threshold, gain, first
        none, some = self.weights[node]
        self.weights += [below, (none - below[0], some - below[1])]
        self.feature += [-1, -1]
        self.threshold += [0.0, 0.0]
        self.gain += [0.0, 0.0]
        self.left += [0, 0]
        return [first, first + 1]


    def ends(self, node: int) -> bool:
        """Whether the node is a leaf, or all leaves under it predict the same class."""
        first = self.left[node]
        return self.feature[node] < 0 or (
            self.ends(first) and self.ends(first + 1) and self.predicts_fraud(first) == self.predicts_fraud(first + 1))

    def predicts_fraud(self, node: int) -> bool:
        none, some = self.weights[node]
        return some > none


def gini(none: np.ndarray, some: np.ndarray) -> np.ndarray:
    """Gini impurity of two class weights."""
    total = np.maximum(none + some, 1e-300)
    return 1 - (none / total) ** 2 - (some / total) ** 2


def nodes_of(tree: Tree, keys: np.ndarray, values: np.ndarray, n_rows: int, width: int) -> np.ndarray:
    """The leaf that each row reaches; ``keys`` are row * width + slot of the numbers held, ascending."""
    feature, threshold, left = np.array(tree.feature), np.array(tree.threshold), np.array(tree.left)
    node, rows = np.zeros(n_rows, np.int64), np.arange(n_rows)
    while len(rows := rows[feature[node[rows]] >= 0]):
        wanted = rows * width + feature[node[rows]]
        at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
        value = np.where(keys[at] == wanted, values[at], 0.0) if len(keys) else np.zeros(len(rows))
        node[rows] = left[node[rows]] + (value > threshold[node[rows]])
    return node


def best_splits(found: pa.Table, totals: np.ndarray, width: int, max_bins: int, min_rows: int, min_gain: float) -> pa.Table:
    """The best split of each open node over the candidates in ``found``.

    ``found`` has ``node`` (its number among the open ones), ``feature``,
    ``value`` and the weights ``none`` and ``some`` of the classes; ``totals``
    are the weights of whole nodes.
    """
    node, feature, value, none, some = (found.column(c).to_numpy() for c in ("node", "feature", "value", "none", "some"))
    groups, group = np.unique(node.astype(np.int64) * width + feature, return_inverse=True)
    of_node = totals[groups // width]
    zeros = of_node - np.stack([np.bincount(group, w, len(groups)) for w in (none, some)], axis=1)
    group = np.concatenate([group, np.arange(len(groups))])
    value = np.concatenate([value, np.zeros(len(groups))])
    weights = np.concatenate([np.stack([none, some], axis=1), np.maximum(zeros, 0)])
    held = weights.sum(axis=1) > 0
    group, value, weights = group[held], value[held], weights[held]
    order = np.lexsort((value, group))
    group, value, weights = group[order], value[order], weights[order]
    starts = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (value[1:] != value[:-1])]))
    group, value, weights = group[starts], value[starts], np.add.reduceat(weights, starts)
    below = np.cumsum(weights, axis=0)
    begins = np.searchsorted(group, np.arange(len(groups)))
    below -= (below[begins] - weights[begins])[group]
    total = of_node[group]
    above = total - below
    size, under = total.sum(axis=1), below.sum(axis=1)
    last = np.append(group[1:] != group[:-1], True)
    # With more values than bins, only those that end an equal share of the rows are tried.
    bins = np.floor(under * max_bins / size)
    tried = (np.bincount(group)[group] <= max_bins) | (bins != np.append(bins[1:], -1))
    gain = gini(*total.T) - under / size * gini(*below.T) - (1 - under / size) * gini(*above.T)
    good = np.flatnonzero(~last & tried & (under >= min_rows) & (size - under >= min_rows) & (gain > 1e-12) & (gain >= min_gain))
    open_node = groups[group[good]] // width
    good = good[np.lexsort((value[good], groups[group[good]], -gain[good], open_node))]
    open_node, first = np.unique(groups[group[good]] // width, return_index=True)
    good = good[first]
    return pa.table({"node": open_node.astype(np.int32), "feature": (groups[group[good]] % width).astype(np.int32),
                     "threshold": (value[good] + value[np.minimum(good + 1, len(value) - 1)]) / 2, "gain": gain[good],
                     "none": below[good, 0], "some": below[good, 1]})


def _as_model(spark: SparkSession, trees: list[Tree], width: int) -> RandomForestClassificationModel:
    """The trees as a Spark ML model, which scores, saves and loads them."""
    jvm, gateway = spark._jvm, spark.sparkContext._gateway
    ml = jvm.org.apache.spark.ml

    def build(tree: Tree, node: int):
        none, some = tree.weights[node]
        stats = gateway.new_array(jvm.double, 2)
        stats[0], stats[1] = float(none), float(some)
        counts = jvm.org.apache.spark.mllib.tree.impurity.GiniCalculator(stats, int(none + some))
        prediction, impurity = float(tree.predicts_fraud(node)), float(gini(np.float64(none), np.float64(some)))
        if tree.ends(node):
            return ml.tree.LeafNode(prediction, impurity, counts)
        split = ml.tree.ContinuousSplit(int(tree.feature[node]), float(tree.threshold[node]))
        left = tree.left[node]
        return ml.tree.InternalNode(prediction, impurity, float(tree.gain[node]), build(tree, left), build(tree, left + 1), split, counts)

    built = gateway.new_array(ml.classification.DecisionTreeClassificationModel, len(trees))
    for i, tree in enumerate(trees):
        built[i] = ml.classification.DecisionTreeClassificationModel(build(tree, 0), width, 2)
    return RandomForestClassificationModel(ml.classification.RandomForestClassificationModel(built, width, 2))


def _level_splits(points: DataFrame, trees: list[Tree], open_nodes: list[tuple[int, int]], candidates: list[np.ndarray],
                  width: int, limits: tuple[int, int, float]) -> DataFrame:
    """The best split of each open node (tree and node number) in each share of its candidate features."""
    totals = np.array([trees[i].weights[node] for i, node in open_nodes])
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            indices, values = (batch.column(batch.schema.get_field_index(c)) for c in ("indices", "values"))
            row = np.repeat(np.arange(n), indices.value_lengths().to_numpy())
            slots, values = indices.flatten().to_numpy().astype(np.int64), values.flatten().to_numpy()
            keys = row * width + slots
            fraud = batch.column(0).to_numpy() == 1
            copies = np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint8).reshape(n, len(trees))
            for i in sorted({i for i, _ in open_nodes}):
                reached = nodes_of(trees[i], keys, values, n, width)
                own = [(at, node) for at, (tree, node) in enumerate(open_nodes) if tree == i]
                number = np.full(len(trees[i].weights), -1)
                wanted = np.zeros(width, bool)
                for at, node in own:
                    number[node] = at
                    wanted[candidates[at]] = True
                at_node = number[reached]
                some = np.flatnonzero(wanted[slots])
                some = some[(at_node[row[some]] >= 0) & (copies[row[some], i] > 0)]
                pairs = np.concatenate([at * width + candidates[at] for at, _ in own])
                mine = at_node[row[some]] * width + slots[some]
                some = some[pairs[np.minimum(np.searchsorted(pairs, mine), len(pairs) - 1)] == mine]
                weight, is_fraud = copies[row[some], i].astype(float), fraud[row[some]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at_node[row[some]].astype(np.int32)), pa.array(slots[some].astype(np.int32)), pa.array(values[some]),
                     pa.array(weight * ~is_fraud), pa.array(weight * is_fraud)], ["node", "feature", "value", "none", "some"])

    def choose(found: pa.Table) -> pa.Table:
        return best_splits(found, totals, width, *limits)

    found = points.mapInArrow(gather, "node int, feature int, value double, none double, some double")
    merged = found.groupBy("node", "feature", "value").agg(F.sum("none").alias("none"), F.sum("some").alias("some"))
    return merged.groupBy(F.pmod(F.xxhash64("node", "feature"), F.lit(parts))).applyInArrow(
        choose, "node int, feature int, threshold double, gain double, none double, some double")


def fit_sparse_forest(rows: DataFrame, features: str, label: str, seed: int, numTrees: int, maxDepth: int, maxBins: int,
                      subsamplingRate: float, bootstrap: bool, minInstancesPerNode: int, minInfoGain: float) -> RandomForestClassificationModel:
    """Fit on ``features`` (vectors) and ``label`` (0 or 1) by Gini impurity.

    The settings are those of Spark ML's forest.
    """
    spark = rows.sparkSession
    vector = F.unwrap_udt(features)
    points = rows.select(F.col(label).cast("double").alias("label"), F.coalesce(vector["size"], F.size(vector["values"])).alias("width"),
                         F.coalesce(vector["indices"], F.transform(vector["values"], lambda _, i: i)).alias("indices"),
                         vector["values"].alias("values"))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        random = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            shape = (len(batch), numTrees)
            copies = random.poisson(subsamplingRate, shape) if bootstrap else random.random(shape) < subsamplingRate
            drawn = pa.array([x.tobytes() for x in copies.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, drawn], [*batch.schema.names, "copies"])

    points = reliable_checkpoint(points.mapInArrow(draw, "label double, width int, indices array<int>, values array<double>, copies binary"))
    sums = points.select("width", "label", F.posexplode(F.transform(F.sequence(F.lit(1), F.lit(numTrees)), lambda i: F.conv(
        F.hex(F.substring("copies", i, F.lit(1))), 16, 10).cast("long"))).alias("tree", "n")).groupBy("tree").agg(
        F.max("width"), F.sum(F.when(F.col("label") == 1, 0).otherwise(F.col("n"))), F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)))
    counted = sorted(sums.collect())
    if not counted:
        raise ValueError("no rows to fit a forest on")
    width = counted[0][1]
    trees = [Tree([(float(none), float(some))]) for _, _, none, some in counted]
    random = np.random.default_rng(seed)
    open_nodes = [(i, 0) for i in range(numTrees)]
    for _ in range(maxDepth):
        open_nodes = [(i, node) for i, node in open_nodes if min(trees[i].weights[node]) > 0]
        if not open_nodes:
            break
        candidates = [np.sort(random.choice(width, ceil(sqrt(width)), replace=False)) for _ in open_nodes]

        splits = _level_splits(points, trees, open_nodes, candidates, width, (maxBins, minInstancesPerNode, minInfoGain))
        best = splits.groupBy("node").agg(F.min(F.struct(-F.col("gain"), "feature", "threshold", "none", "some"))).collect()
        grown = []
        for at, (loss, feature, threshold, none, some) in sorted(best):
            i, node = open_nodes[at]
            grown += [(i, leaf) for leaf in trees[i].split(node, feature, threshold, -loss, (none, some))]
        open_nodes = grown
    return _as_model(spark, trees, width)
