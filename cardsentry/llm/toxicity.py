"""Toxicity scores by FTRL-proximal logistic regression on hashed word n-grams.

Features of a text are the hashes of its words, word beginnings, pairs of
neighbouring words and pairs with one word between them.  The weights are
learned online with a rate of their own for each coordinate and an L1 penalty
that leaves most of them at zero (McMahan et al., 2013), so the model is a
short list of weights that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cardsentry.llm.arrays import RangeHash, chunks, distinct, lower, mix, words
from cardsentry.session import reliable_checkpoint

HASH_BITS = 20
STEM_BYTES = (4, 5)
# Slices in which the features of the labelled sample come to the driver.
FETCHES = 16


def gram_features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, feature) arrays, one pair for each kind of feature."""
    data = lower(data)
    starts, ends, firsts = words(data, offsets, terms=True)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    hashed = RangeHash(data)
    whole = hashed(starts, ends)
    cut = np.uint64(64 - HASH_BITS)
    yield text, (whole >> cut).astype(np.int32)
    for n in STEM_BYTES:
        long = ends - starts > n
        stem = mix(hashed(starts[long], starts[long] + n) + np.uint64(n))
        yield text[long], (stem >> cut).astype(np.int32)
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        pair = mix(whole[:-gap][same] * np.uint64(2 * gap + 1) + whole[gap:][same])
        yield text[gap:][same], (pair >> cut).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """The weights other than zero, by feature, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, epochs: int = 8, alpha: float = 1.0,
             beta: float = 1.0, l1: float = 8.0, l2: float = 1.0) -> ToxicityModel:
    """Learn from the distinct features of each text, in a repeatable mixed order.

    Both labels weigh the same in total, however rare one is, so 0.5 lies
    between them at every sample size.  No rows, or rows of one label only,
    give a model that scores that label's share.
    """
    size = 1 << HASH_BITS
    z, n = np.zeros(size), np.zeros(size)
    labels = labels.astype(np.int64)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    both = 0 < labels.sum() < len(labels)
    intercept, squares = 0.0 if both else float(np.log(share / (1 - share))), 1.0
    weight = len(labels) / 2 / np.maximum(np.bincount(labels, minlength=2), 1)
    order = np.random.default_rng(7)
    for _ in range(epochs if both else 0):
        for i in order.permutation(len(rows)):
            f = rows[i]
            zf, nf = z[f], n[f]
            w = np.where(np.abs(zf) > l1, (np.sign(zf) * l1 - zf) / ((beta + np.sqrt(nf)) / alpha + l2), 0.0)
            g = 1 / (1 + np.exp(-np.clip(w.sum() + intercept, -35, 35))) - labels[i]
            g *= weight[labels[i]]
            n[f] = nf + g * g
            z[f] = zf + g - (np.sqrt(n[f]) - np.sqrt(nf)) / alpha * w
            squares += g * g
            intercept -= alpha / np.sqrt(squares) * g
    kept = np.flatnonzero(np.abs(z) > l1)
    weights = (np.sign(z[kept]) * l1 - z[kept]) / ((beta + np.sqrt(n[kept])) / alpha + l2)
    return ToxicityModel(kept.astype(np.int32), weights, intercept)


def fit_toxicity(texts: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of rows with ``text`` and ``label`` (1: toxic).

    Only their hashed features come to Spark's driver.  A null text counts as
    empty.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches, "text"):
            found = list(gram_features(data, offsets))
            at = np.concatenate([x[0] for x in found]).astype(np.int64)
            pairs = distinct(at << HASH_BITS | np.concatenate([x[1] for x in found]))
            cuts = np.searchsorted(pairs >> HASH_BITS, np.arange(len(rows) + 1))
            values = (pairs & ((1 << HASH_BITS) - 1)).astype(np.int32)
            packed = [values[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
            yield pa.record_batch([rows.column(1), pa.array(packed, pa.binary())], ["label", "features"])

    found = texts.select("text", "label").mapInArrow(features, "label int, features binary")
    # Fetched in slices, so the driver never holds the sample more than once.
    slices = reliable_checkpoint(found.repartition(FETCHES)).toLocalIterator()
    rows = sorted((bytes(r.features), r.label) for r in slices)
    return fit_ftrl([np.frombuffer(f, np.int32) for f, _ in rows], np.array([label for _, label in rows], np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", to: str = "score") -> DataFrame:
    """Add the probability (0 to 1) that the whole text is toxic.

    Each feature counts once however often it occurs.  A null or empty text
    gets the score of a text without features.  All columns are kept; a column
    named ``to`` is replaced.
    """
    docs = docs.drop(to)
    schema = StructType([*docs.schema.fields, StructField(to, DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << HASH_BITS)
        weights[model.features] = model.weights
        used = weights != 0
        for rows, data, offsets in chunks(batches, text):
            hits = []
            for at, feature in gram_features(data, offsets):
                hit = used[feature]
                hits.append(at[hit].astype(np.int64) << HASH_BITS | feature[hit])
            pairs = distinct(np.concatenate(hits))
            total = np.bincount(pairs >> HASH_BITS, weights[pairs & ((1 << HASH_BITS) - 1)], len(rows))
            values = 1 / (1 + np.exp(-np.clip(total + model.intercept, -35, 35)))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(values)], [*rows.schema.names, to])

    return docs.mapInArrow(score, schema)
