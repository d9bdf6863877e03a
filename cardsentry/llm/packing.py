"""Pack tokenised documents into as few training sequences as possible.

Only the lengths of the pieces matter, and there are no more of them than a
sequence has tokens.  So the histogram of lengths, not the documents, is
packed: around the largest length left, bin completion searches the fillings
that leave the least waste, with the best-fit filling as the first incumbent,
and repeats the winner for as many sequences as the counts allow.  Documents
then take their places by their number within their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.arrays import chunks
from cardsentry.llm.bpe import assemble, encode_words, number_words
from cardsentry.llm.ranking import number_in_groups
from cardsentry.session import reliable_checkpoint

END_OF_TEXT = 0
# Text tokenised at once.  A worker needs some 40 times as much memory; larger
# blocks only save words that repeat between them.
BLOCK_BYTES = 1 << 20


def cut_texts(batches: Iterator[pa.RecordBatch], ranks: bytes, capacity: int) -> Iterator[pa.RecordBatch]:
    """The pieces of ``cut_documents`` for batches of ``key`` and ``text``."""
    # A worker may still hold what earlier work has freed.
    pa.default_memory_pool().release_unused()
    for rows, data, offsets in chunks(batches, "text", BLOCK_BYTES):
        codes, words, _, firsts = number_words(data, offsets)
        ids, ends = assemble(codes, firsts, *encode_words(words, ranks))
        raw = memoryview(ids.astype("<u4").tobytes())
        end_id = END_OF_TEXT.to_bytes(4, "little")
        out: list[tuple[int, int, int, int, int]] = []
        for row, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
            total = b - a + 1
            cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
            for piece, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
                crc = zlib.crc32(raw[4 * (a + start):4 * min(a + stop, b)])
                out.append((row, piece, start, stop - start, zlib.crc32(end_id, crc) if stop == total else crc))
        columns = list(zip(*out, strict=True))
        yield pa.RecordBatch.from_arrays(
            [rows.column(0).take(pa.array(columns[0])), pa.array(columns[1], pa.int32()),
             *(pa.array(c, pa.int64()) for c in columns[2:])], ["key", "piece", "start", "length", "ids_crc32"])


def cut_documents(docs: DataFrame, ranks: bytes, capacity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every text, with an end token.

    Returns the key, ``piece`` (from 0), ``start``, ``length`` and
    ``ids_crc32``.  Only a longer document is cut, and its first piece takes
    what does not fill a sequence.  A null or empty text is one end token.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(lambda batches: cut_texts(batches, ranks, capacity),
                            f"key {kind}, piece int, start long, length long, ids_crc32 long")


def best_filling(gap: int, sizes: list[int], left: dict[int, int], nodes: int = 2000) -> list[int]:
    """Lengths that leave the least of ``gap`` unused, larger ones first.

    ``sizes`` are the lengths at hand in ascending order and ``left`` their
    counts.  Fillings with a larger last length dominate those with a smaller
    one, so only the largest that fits closes a filling.  A branch ends when
    its waste cannot beat the incumbent, even with all lengths left to it;
    ``nodes`` bounds the search after the first filling, which is always
    completed.  The open branches are kept in a list, because a filling of
    short pieces has thousands of them.
    """
    total = list(accumulate(size * left[size] for size in sizes))
    best: list[int] = []
    waste = gap
    used: Counter[int] = Counter()
    chosen: list[int] = []
    first = True
    # Room left and the next length to try, one entry for each chosen length and one before them.
    branches = [(gap, len(sizes) - 1)]
    while branches:
        room, at = branches.pop()
        at = min(at, bisect_right(sizes, room) - 1)
        while at >= 0 and used[sizes[at]] >= left[sizes[at]]:
            at -= 1
        if at < 0 or room - total[at] >= waste or not waste or (nodes <= 0 and not first):
            first = False
            if chosen:
                used[chosen.pop()] -= 1
            continue
        size = sizes[at]
        nodes -= 1
        used[size] += 1
        chosen.append(size)
        if room - size < waste:
            best, waste = chosen.copy(), room - size
        branches.append((room, min(at - 1, bisect_right(sizes, room - sizes[0]) - 1)))
        branches.append((room - size, at))
    return best


def plan_sequences(lengths: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """How often to repeat which filling, so that every length is used up."""
    left = {size: n for size, n in lengths.items() if n}
    sizes = sorted(left)
    plan = []
    while sizes:
        largest = sizes[-1]
        left[largest] -= 1
        filling = best_filling(capacity - largest, sizes, left) if capacity - largest >= sizes[0] else []
        left[largest] += 1
        bin_ = [largest, *filling]
        need = Counter(bin_)
        times = min(left[size] // n for size, n in need.items())
        plan.append((times, bin_))
        for size, n in need.items():
            left[size] -= n * times
            if not left[size]:
                sizes.remove(size)
    return plan


def place_table(plan: list[tuple[int, list[int]]]) -> np.ndarray:
    """Rows of (length, first number, first sequence, pieces per sequence, offset), in order."""
    taken: Counter[int] = Counter()
    rows, sequence = [], 0
    for times, filling in plan:
        offset = 0
        for size, n in sorted(Counter(filling).items(), reverse=True):
            rows.append((size, taken[size], sequence, n, offset))
            taken[size] += n * times
            offset += size * n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, ranks: bytes, capacity: int = 2048, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity`` tokens.

    Returns the columns of ``cut_documents`` with ``sequence_id`` and
    ``offset``; pieces fill a sequence gaplessly from 0.  Repeated keys are
    packed as documents of their own; an empty table gives an empty one.
    """
    pieces = reliable_checkpoint(cut_documents(docs, ranks, capacity, key, text))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = place_table(plan_sequences(histogram, capacity))
    names = ["key", "piece", "start", "length", "ids_crc32"]
    one = F.struct("key", "piece").alias("one")
    numbered = number_in_groups(pieces.select(*names, one), "length", "one", "number").select(*names, "number")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wide = np.int64(1) << 50
        starts = table[:, 0] * wide + table[:, 1]
        for batch in batches:
            size, number = (batch.column(i).to_numpy(zero_copy_only=False) for i in (3, 5))
            _, first, sequence, each, offset = table[np.searchsorted(starts, size * wide + number, "right") - 1].T
            rank = number - first
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + rank // each), pa.array(offset + rank % each * size)],
                [*names, "sequence_id", "offset"])

    schema = pieces.select(*names).schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(place, schema).withColumnRenamed("key", key)
