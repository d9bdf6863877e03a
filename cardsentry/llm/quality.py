"""Quality scores by a sparse ensemble of rules over text statistics.

Small decision trees are grown on labelled texts.  Each path from a root to a
node is a rule: a conjunction of comparisons of statistics.  A logistic
regression with an L1 penalty weighs the rules and leaves most of them out
(Friedman and Popescu, 2008).  The rest are compiled into one Spark column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cardsentry.llm.arrays import RangeHash, chunks, sums, words
from cardsentry.session import reliable_checkpoint

STATISTICS = (
    "log_bytes", "word_bytes", "upper_share", "digit_share", "symbol_share", "exclamation_share",
    "non_ascii_share", "blank_share", "line_words", "distinct_share", "repeat_share", "long_word_share",
    "symbol_word_share", "bare_word_share", "short_word_share")

_UPPER, _DIGIT, _SYMBOL, _SHOUT, _WIDE, _BLANK, _LINE = 1, 2, 4, 8, 16, 32, 64
_KIND = np.zeros(256, np.uint8)
_KIND[65:91] = _UPPER
_KIND[48:58] = _DIGIT
_KIND[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"()-?"]] = _SYMBOL
_KIND[33] |= _SHOUT
_KIND[128:] = _WIDE
_KIND[[32, *range(9, 14)]] = _BLANK
_KIND[10] |= _LINE
_LETTER = np.array([c > 127 or chr(c).isalnum() for c in range(256)])


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of STATISTICS for each text; shares of an empty text are 0."""
    kind = _KIND[data]
    size = np.diff(offsets)
    per_byte = np.maximum(size, 1)
    count = {k: sums((kind & k) > 0, offsets) for k in (_UPPER, _DIGIT, _SYMBOL, _SHOUT, _WIDE, _BLANK, _LINE)}
    starts, ends, firsts = words(data, offsets)
    length = ends - starts
    n_words = np.diff(firsts)
    per_word = np.maximum(n_words, 1)
    text = np.repeat(np.arange(len(size)), n_words)
    hashed = RangeHash(data)(starts, ends)
    order = np.lexsort((hashed, text))
    new = np.ones(len(order), bool)
    new[1:] = (hashed[order][1:] != hashed[order][:-1]) | (text[order][1:] != text[order][:-1])
    distinct = np.bincount(text[order][new], minlength=len(size))
    again = np.zeros(len(starts), bool)
    again[1:] = (hashed[1:] == hashed[:-1]) & (text[1:] == text[:-1])
    symbols = np.concatenate([[0], np.cumsum((kind & _SYMBOL) > 0)])
    letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
    return np.column_stack([
        np.log1p(size), (size - count[_BLANK]) / per_word, count[_UPPER] / per_byte, count[_DIGIT] / per_byte,
        count[_SYMBOL] / per_byte, count[_SHOUT] / per_byte, count[_WIDE] / per_byte, count[_BLANK] / per_byte,
        n_words / (count[_LINE] + 1), distinct / np.sqrt(per_word), sums(again, firsts) / per_word,
        sums(length > 12, firsts) / per_word, sums(symbols[ends] > symbols[starts], firsts) / per_word,
        sums(letters[ends] == letters[starts], firsts) / per_word, sums(length <= 3, firsts) / per_word]).astype(np.float64)


def add_statistics(docs: DataFrame, text: str = "text", to: str = "statistics") -> DataFrame:
    """Add a struct of the STATISTICS of the whole text; null counts as empty."""
    docs = docs.drop(to)
    numbers = StructType([StructField(name, DoubleType()) for name in STATISTICS])
    schema = StructType([*docs.schema.fields, StructField(to, numbers)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches, text):
            values = text_statistics(data, offsets)
            column = pa.StructArray.from_arrays([pa.array(v) for v in values.T], list(STATISTICS))
            yield pa.RecordBatch.from_arrays([*rows.columns, column], [*rows.schema.names, to])

    return docs.mapInArrow(measure, schema)


@dataclass(frozen=True)
class RuleModel:
    """Rules as (statistic, is above, threshold) triples, their weights, and the intercept."""

    rules: list[tuple[tuple[str, bool, float], ...]]
    weights: list[float]
    intercept: float

    def score(self, statistics: str = "statistics") -> Column:
        """Probability of label 1 as a Spark column."""
        total = reduce(lambda a, b: a + b,
                       (F.when(holds(rule, statistics), w).otherwise(0.0)
                        for rule, w in zip(self.rules, self.weights, strict=True)), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[tuple[str, bool, float], ...], statistics: str = "statistics") -> Column:
    """Whether a row meets every comparison of the rule."""
    value = F.col(statistics)
    return reduce(lambda a, b: a & b, (value[name] > at if above else value[name] <= at for name, above, at in rule))


def tree_rules(node, path: tuple = ()) -> Iterator[tuple[tuple[str, bool, float], ...]]:
    """The path to every node below the root of a fitted tree."""
    if path:
        yield path
    if node.subtreeDepth() > 0:
        name, at = STATISTICS[node.split().featureIndex()], node.split().threshold()
        yield from tree_rules(node.leftChild(), (*path, (name, False, at)))
        yield from tree_rules(node.rightChild(), (*path, (name, True, at)))


def rule_matrix(rules: list[tuple[tuple[str, bool, float], ...]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from labelled statistics to the label and a 1 or 0 for each rule, as one array a row."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            value = dict(zip(STATISTICS, (x.to_numpy(zero_copy_only=False) for x in rows.column("statistics").flatten()), strict=True))
            met = np.ones((len(rows), len(rules)))
            for i, rule in enumerate(rules):
                for name, above, at in rule:
                    met[:, i] *= value[name] > at if above else value[name] <= at
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(rules), met.ravel())
            yield pa.RecordBatch.from_arrays([rows.column("label"), lists], ["label", "met"])

    return match


def fit_quality(texts: DataFrame, trees: int = 12, depth: int = 4, penalty: float = 0.001) -> RuleModel:
    """Fit on a bounded sample of rows with ``text`` and ``label`` (1: good quality).

    A null text counts as empty.  With no rows, or one label only, the model
    has no rules and scores that label's share.
    """
    known = texts.select("text", F.col("label").cast("double").alias("label"))
    measured = reliable_checkpoint(add_statistics(known).drop("text"))
    rows, ones = measured.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, rows):
        share = (ones + 0.5) / (rows + 1)
        return RuleModel([], [], float(np.log(share / (1 - share))))
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, minInstancesPerNode=3).fit(
        vectors.transform(measured.select("label", "statistics.*")))
    found = (rule for tree in forest.trees for rule in tree_rules(tree._call_java("rootNode")))
    rules = sorted(dict.fromkeys(found))
    matrix = reliable_checkpoint(measured.mapInArrow(rule_matrix(rules), "label double, met array<double>"))
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60).fit(
        matrix.select("label", array_to_vector("met").alias("features")))
    used = [(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w]
    return RuleModel([r for r, _ in used], [w for _, w in used], float(lasso.intercept))


def score_quality(docs: DataFrame, model: RuleModel, text: str = "text", to: str = "score") -> DataFrame:
    """Add the probability (0 to 1) that the whole text is of good quality.

    A null text counts as empty and gets a score as well.  All columns are
    kept; a column named ``to`` is replaced.
    """
    statistics = "_statistics_of_text"
    measured = add_statistics(docs.drop(to), text, statistics)
    return measured.withColumn(to, model.score(statistics)).drop(statistics)
