"""Passages that also occur in earlier documents, by a distributed sparse suffix array.

Suffixes begin at anchors: positions chosen by their own content, so that
every window of ``length`` bytes holds one at the same place wherever the
window occurs.  Sampled splitters range-partition the suffixes by their
leading tokens; each bucket is sorted by multikey quicksort, and neighbours
are compared, across bucket boundaries too.

A suffix whose whole surroundings also occur in an earlier document is a copy.
At the ends of copies, where surroundings differ, the suffixes of single
windows are sorted and compared in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from cardsentry.llm.arrays import CHUNK_BYTES, RangeHash, chunks, mix, ranges, runs, text_slices
from cardsentry.session import reliable_checkpoint

TOKEN_BYTES = 20
GATHER_ROWS = 1_500_000
SAMPLED_TEXTS = 64

# What a suffix turns out to be: equal to one of an earlier document, the
# earliest of several equal ones, or equal to others in its leading token only.
_COPY, _SOURCE, _SHARED = 1, 2, 3
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)

# Places of different rows lie this far apart when they are searched together.
_ROW = 1 << 32

Suffixes = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _over_window(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` values from a position on."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:len(values) - done], values[done:])
        done *= 2
    rest = width - done
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> Suffixes:
    """Text number, position in the text, leading token and surroundings' hash of each anchor.

    An anchor is where the smallest token of some window begins.  Its
    surroundings are all windows that hold its token.
    """
    width = length - TOKEN_BYTES + 1
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashed = RangeHash(data)
    at = np.arange(len(data) - TOKEN_BYTES + 1)
    text_end = np.repeat(offsets[1:], np.diff(offsets))
    tokens = hashed(at, at + TOKEN_BYTES) >> np.uint64(1)
    tokens[at + TOKEN_BYTES > text_end[at]] = _NONE
    least = _over_window(tokens, width, np.minimum)
    starts = np.arange(len(least))
    least[starts + length > text_end[starts]] = 0
    padding = np.zeros(width - 1, np.uint64)
    chosen = _over_window(np.concatenate([padding, least, padding]), width, np.maximum)[:len(tokens)] == tokens
    place = np.flatnonzero(chosen & (tokens != _NONE))
    text = np.searchsorted(offsets, place, "right") - 1
    low = np.maximum(place - (width - 1), offsets[text])
    high = np.minimum(place + length, offsets[text + 1])
    return text, place - offsets[text], mix(tokens[place]), mix(hashed(low, high) + (place - low).astype(np.uint64))


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Order by the first key, and by the next ones only where it ties (multikey quicksort over whole keys)."""
    order = np.argsort(keys[0])
    same = np.diff(keys[0][order]) == 0
    tied = np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(order) else np.zeros(0, bool)
    part = order[tied]
    order[tied] = part[np.lexsort([key[part] for key in reversed(keys)])]
    return order


def _changes(*keys: np.ndarray) -> np.ndarray:
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return new


def compare_suffixes(doc: np.ndarray, token: np.ndarray, rest: np.ndarray,
                     open_tokens: np.ndarray = np.zeros(0, np.uint64)) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes by token, rest and document, and in that order what each is.

    ``open_tokens`` go on beyond this bucket's boundaries, so their suffixes
    are taken to be shared.
    """
    order = multikey_order([token, rest, doc])
    if not len(order):
        return order, np.zeros(0, np.int64)
    doc, token, rest = doc[order], token[order], rest[order]
    new = _changes(token, rest)
    heads = np.flatnonzero(new)
    of = np.cumsum(new) - 1
    copy = doc > doc[heads][of]
    source = ~copy & np.logical_or.reduceat(copy, heads)[of]
    run = np.cumsum(_changes(token)) - 1
    shared = (np.bincount(run, new)[run] > 1) | np.isin(token, open_tokens)
    return order, np.select([copy, shared, source], [_COPY, _SHARED, _SOURCE], 0)


def _pack_rows(part: int, kind: int, doc: np.ndarray, pos: np.ndarray, token: np.ndarray, rest: np.ndarray) -> pa.RecordBatch:
    """One row of suffixes of one part; documents are stored once for all their suffixes."""
    heads = np.flatnonzero(_changes(doc))
    steps = np.diff(pos, prepend=0).astype("<i4").view(np.uint8).reshape(-1, 4).T
    packed = [doc[heads].tobytes(), np.diff(np.append(heads, len(doc))).astype("<u4").tobytes(), np.ascontiguousarray(steps).tobytes()]
    tokens = [token.tobytes(), (rest >> np.uint64(16)).astype("<u4").tobytes(), rest.astype("<u2").tobytes()]
    columns = [pa.compress(x, codec="zstd", asbytes=True) for x in packed] + (tokens if kind == 0 else [b""] * 3)
    return pa.record_batch([[part], [kind], [len(doc)], [len(heads)], *([x] for x in columns)],
                           ["part", "kind", "n", "n_docs", "docs", "counts", "steps", "tokens", "rest_high", "rest_low"])


_PACKED = ("part long, kind long, n long, n_docs long, docs binary, counts binary, steps binary, "
           "tokens binary, rest_high binary, rest_low binary")


def _unpack_rows(row: dict) -> Suffixes:
    docs, counts, steps = (
        np.frombuffer(pa.decompress(row[name], size, codec="zstd", asbytes=True), kind)
        for name, size, kind in (("docs", 8 * row["n_docs"], np.int64), ("counts", 4 * row["n_docs"], "<u4"),
                                 ("steps", 4 * row["n"], np.uint8)))
    pos = np.cumsum(np.ascontiguousarray(steps.reshape(4, -1).T).view("<i4").ravel(), dtype=np.int64)
    if row["kind"]:
        return np.repeat(docs, counts), pos, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    token = np.frombuffer(row["tokens"], np.uint64)
    high, low = np.frombuffer(row["rest_high"], "<u4"), np.frombuffer(row["rest_low"], "<u2")
    return np.repeat(docs, counts), pos, token, high.astype(np.uint64) << np.uint64(16) | low


def _sort_everywhere(rows: DataFrame, suffixes: Callable[[Iterator[pa.RecordBatch]], Iterator[Suffixes]],
                     sources: bool = False) -> DataFrame:
    """Sort the suffixes that a function finds in the rows, and say what they are.

    Returns rows of ``doc``, ``kind`` and ``places`` (packed 32-bit positions);
    a document may have several.  Earliest of equal suffixes are told only if
    ``sources`` are asked for.  Equal suffixes within a task are settled there,
    so only the earliest of them travels, however common a passage is.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, token, rest in suffixes(batches):
            step = max(1, len(token) // 2000)
            yield pa.record_batch([pa.array(token[::step].view(np.int64)), pa.array((rest[::step] >> np.uint64(16)).view(np.int64))],
                                  ["token", "rest"])

    sampled = rows.where(F.pmod(F.xxhash64("doc"), F.lit(SAMPLED_TEXTS)) == 0)
    found = sampled.mapInArrow(sample, "token long, rest long").orderBy(F.xxhash64("token", "rest")).limit(100 * parts).toPandas()
    tokens, rests = (found[c].to_numpy(np.int64).view(np.uint64) for c in ("token", "rest"))
    order = np.lexsort((rests, tokens))[len(tokens) // parts // 2::max(1, len(tokens) // parts)][:parts - 1]
    splitters = np.empty(len(order), [("token", np.uint64), ("rest", np.uint64)])
    splitters["token"], splitters["rest"] = tokens[order], rests[order]

    def part_of(token: np.ndarray, rest: np.ndarray) -> np.ndarray:
        low = np.searchsorted(splitters["token"], token, "left")
        high = np.searchsorted(splitters["token"], token, "right")
        for i in np.flatnonzero(low < high):
            low[i] += np.searchsorted(splitters["rest"][low[i]:high[i]], rest[i], "right")
        return low

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(held: list[Suffixes]) -> Iterator[pa.RecordBatch]:
            doc, pos, token, rest = (np.concatenate(x) for x in zip(*held, strict=True))
            rest = rest >> np.uint64(16)
            order, found = compare_suffixes(doc, token, rest)
            kind = np.empty(len(order), np.int64)
            kind[order] = found
            for told in (_COPY, _SOURCE):
                some = kind == told
                if some.any() and (told == _COPY or sources):
                    yield _pack_rows(int(token[0] % np.uint64(parts)), told, doc[some], pos[some], token, rest)
            doc, pos, token, rest = (x[kind != _COPY] for x in (doc, pos, token, rest))
            part = part_of(token, rest)
            order = np.argsort(part, kind="stable")
            for chosen in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                if len(chosen):
                    yield _pack_rows(int(part[chosen[0]]), 0, doc[chosen], pos[chosen], token[chosen], rest[chosen])

        held: list[Suffixes] = []
        for some in suffixes(batches):
            held.append(some)
            if sum(len(x[0]) for x in held) >= GATHER_ROWS:
                yield from flush(held)
                held = []
        if sum(len(x[0]) for x in held):
            yield from flush(held)

    def by_document(doc: np.ndarray, pos: np.ndarray, kind: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((pos, kind, doc))
        doc, pos, kind = doc[order], pos[order], kind[order]
        heads = np.flatnonzero(_changes(doc, kind)) if len(doc) else np.zeros(0, np.int64)
        raw, ends = pos.astype("<i4").tobytes(), np.append(heads[1:], len(doc))
        places = [raw[4 * a:4 * b] for a, b in zip(heads.tolist(), ends.tolist(), strict=False)]
        yield pa.record_batch([pa.array(doc[heads]), pa.array(kind[heads].astype(np.int64)), pa.array(places, pa.binary())],
                              ["doc", "kind", "places"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[Suffixes]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["kind"]:
                    doc, pos, _, _ = _unpack_rows(row)
                    yield from by_document(doc, pos, np.full(len(doc), row["kind"]))
                else:
                    held.setdefault(row["part"], []).append(_unpack_rows(row))
        for part, some in held.items():
            doc, pos, token, rest = (np.concatenate(x) for x in zip(*some, strict=True))
            order, kind = compare_suffixes(doc, token, rest, splitters["token"][max(0, part - 1):part + 1])
            told = (kind > 0) & (sources | (kind != _SOURCE))
            yield from by_document(doc[order[told]], pos[order[told]], kind[told])

    dealt = rows.mapInArrow(deal, _PACKED).repartitionById(parts, F.col("part").cast("int"))
    return dealt.mapInArrow(sort, "doc long, kind long, places binary")


def _places_of(found: DataFrame, **kinds: tuple[int, ...]) -> DataFrame:
    """One row per document, with a column of places for some kinds of suffixes each."""
    return found.groupBy("doc").agg(*(
        F.collect_list(F.when(F.col("kind").isin(*told), F.col("places"))).alias(name) for name, told in kinds.items()))


def _squeezed(docs: DataFrame, text: str) -> DataFrame:
    """The texts as compressed binaries, for a join that moves them."""
    schema = StructType([StructField(f.name, BinaryType()) if f.name == text else f for f in docs.schema])

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            raw = [b"" if x is None else x.encode() for x in batch.column(at).to_pylist()]
            packed = [len(x).to_bytes(8, "little") + pa.compress(x, codec="zstd", asbytes=True) for x in raw]
            columns = batch.columns
            columns[at] = pa.array(packed, pa.binary())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(squeeze, schema)


def _texts(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Like ``chunks``, for squeezed texts."""
    for batch in batches:
        at = batch.schema.get_field_index(text)
        sizes = [int.from_bytes(x.as_buffer()[:8].to_pybytes(), "little") for x in batch.column(at)]
        for a, b in text_slices(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), CHUNK_BYTES):
            rows = batch.slice(a, b - a)
            raw = b"".join(pa.decompress(x.as_buffer()[8:], n, codec="zstd", asbytes=True)
                           for x, n in zip(rows.column(at), sizes[a:b], strict=True))
            yield rows, np.frombuffer(raw, np.uint8), np.concatenate([[0], np.cumsum(sizes[a:b])]).astype(np.int64)


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and place of all places in a column of lists of packed places."""
    packed = [b"".join(x or []) for x in column.to_pylist()]
    row = np.repeat(np.arange(len(packed)), [len(x) // 4 for x in packed])
    return row, np.frombuffer(b"".join(packed), "<i4").astype(np.int64)


def _wide(row: np.ndarray, place: np.ndarray) -> np.ndarray:
    return row * _ROW + place


def _covered(offsets: np.ndarray, row: np.ndarray, places: np.ndarray, low: int, length: int) -> np.ndarray:
    """Bytes of the texts within windows: from ``low`` before each place to ``length`` after it."""
    edges = np.zeros(offsets[-1] + 1, np.int64)
    first = np.maximum(places - low, 0) + offsets[row]
    np.add.at(edges, first, 1)
    np.add.at(edges, np.minimum(places + offsets[row], offsets[row + 1] - length) + length, -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeated(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove the bytes of every ``length``-byte string that also starts in a document with a smaller key.

    Strings are compared as UTF-8 bytes on the input, not on what is left, and
    never cross documents.  Replaces the text of ``docs`` by ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256`` of the bytes
    left, and ``kept_text``, in which a character cut in half is kept whole.
    Keys are whole numbers.  Repeated rows are not compared with each other,
    but different texts need different keys; those without a key stay whole.  A null text counts as empty.
    """
    width = length - TOKEN_BYTES + 1
    half = TOKEN_BYTES + (length - TOKEN_BYTES) // 2
    texts = docs.withColumns({"doc": F.col(key).cast("long"), "_text": F.col(text)}).select("doc", F.col("_text").alias("text")).where("doc is not null")

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[Suffixes]:
        for rows, data, offsets in chunks(batches, "text"):
            at, pos, token, rest = anchors(data, offsets, length)
            yield rows.column(0).to_numpy()[at], pos, token, rest

    found = reliable_checkpoint(_places_of(_sort_everywhere(texts, anchored), copies=(_COPY,), shared=(_SHARED,)))

    def ends_of_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The parts of each text with windows around shared anchors, but for windows that hold a copy's token.

        Those are known to stand in an earlier document as they are.  A window
        across two copies may not, even if they cover all its bytes: it can be
        the first of its kind, which later documents repeat.
        """
        for rows, data, offsets in _texts(batches, "text"):
            shared, anchor = _numbers(rows.column(3))
            wanted = np.zeros(len(data) + 1, bool)
            first = np.maximum(anchor - (width - 1), 0) + offsets[shared]
            wanted[ranges(first, np.minimum(anchor + offsets[shared], offsets[shared + 1] - length) - first + 1)] = True
            wanted[:-1] &= ~_covered(offsets, *_numbers(rows.column(2)), width - 1, 1)
            starts, stops = runs(wanted)
            row = np.searchsorted(offsets, starts, "right") - 1
            size = stops - starts + length - 1
            text, begin, sizes = data[ranges(starts, size)].tobytes(), (starts - offsets[row]).astype("<i4"), size.astype("<i4")
            ends, cuts = np.concatenate([[0], np.cumsum(size)]), np.searchsorted(row, np.arange(len(rows) + 1))
            marks = np.searchsorted(shared, np.arange(len(rows) + 1))
            packed = [[text[ends[a]:ends[b]] for a, b in zip(cuts, cuts[1:], strict=False)],
                      *([x[a:b].tobytes() for a, b in zip(at, at[1:], strict=False)]
                        for x, at in ((begin, cuts), (sizes, cuts), (anchor.astype("<i4"), marks)))]
            yield pa.RecordBatch.from_arrays([rows.column(0), *(pa.array(x, pa.binary()) for x in packed)],
                                             ["doc", "pieces", "starts", "sizes", "marks"]).filter(pa.array(np.diff(cuts) > 0))

    moved = _squeezed(texts, "text").join(found.where(F.size("shared") > 0), "doc")
    ends = reliable_checkpoint(moved.select("doc", "text", "copies", "shared").mapInArrow(
        ends_of_copies, "doc long, pieces binary, starts binary, sizes binary, marks binary"))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Documents, bytes, and places of the pieces; places of all documents are made distinct by their row."""
        for batch in batches:
            for at in range(0, len(batch), 1024):
                rows = batch.slice(at, 1024)
                data = np.frombuffer(b"".join(rows.column(1).to_pylist()), np.uint8)
                starts, sizes, marks = (_wide(*_numbers(pa.array([[x] for x in rows.column(i).to_pylist()]))) for i in (2, 3, 4))
                yield rows, data, starts, sizes & (_ROW - 1), marks

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[Suffixes]:
        """An anchor's token with half the rest of a window before or after it; every window has one of the two."""
        for rows, data, starts, sizes, marks in parts(batches):
            place = np.concatenate([marks, marks - (half - TOKEN_BYTES)])
            piece = np.maximum(np.searchsorted(starts, place, "right") - 1, 0)
            fits = (place >= starts[piece]) & (place + half <= starts[piece] + sizes[piece])
            place, piece = place[fits], piece[fits]
            at = (np.cumsum(sizes) - sizes)[piece] + place - starts[piece]
            token = RangeHash(data)(at, at + half)
            yield rows.column(0).to_numpy()[place // _ROW], place % _ROW, token, np.zeros(len(token), np.uint64)

    known = _places_of(_sort_everywhere(ends, halves, sources=True), known=(_COPY, _SOURCE, _SHARED))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Suffixes]:
        """All windows with a half that other documents have too."""
        for rows, data, starts, sizes, _ in parts(batches):
            common = np.append(np.sort(_wide(*_numbers(rows.column(5)))), np.iinfo(np.int64).max)
            place = ranges(starts, sizes - length + 1)
            at = ranges(np.cumsum(sizes) - sizes, sizes - length + 1)
            near = common[np.searchsorted(common, place)] <= place + length - half
            place, at = place[near], at[near]
            hashed = RangeHash(data)
            rest = mix(hashed(at, at + half) * np.uint64(3) + hashed(at + half, at + length))
            yield rows.column(0).to_numpy()[place // _ROW], place % _ROW, hashed(at, at + length), rest >> np.uint64(32) << np.uint64(32)

    single = _places_of(_sort_everywhere(reliable_checkpoint(ends.join(known, "doc")), windows), shared=(_COPY,))
    whole = reliable_checkpoint(
        found.select("doc", "copies").join(single, "doc", "full")
        .select("doc", *(F.coalesce(c, F.array().cast("array<binary>")).alias(c) for c in ("copies", "shared")))
        .where((F.size("copies") > 0) | (F.size("shared") > 0)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in _texts(batches, "_text"):
            copies, single = (_numbers(rows.column(rows.schema.get_field_index(c))) for c in ("_copies", "_shared"))
            left = ~(_covered(offsets, *copies, width - 1, length) | _covered(offsets, *single, 0, length))
            characters = np.flatnonzero((data & 0xC0) != 0x80)
            whole = left
            if len(data):
                whole = np.repeat(np.logical_or.reduceat(left, characters), np.diff(np.append(characters, len(data))))
            out = []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                kept = data[a:b][left[a:b]].tobytes()
                out.append((b - a, b - a - len(kept), len(runs(~left[a:b])[0]), hashlib.sha256(kept).hexdigest(),
                            data[a:b][whole[a:b]].tobytes().decode("utf-8")))
            results = list(zip(*out, strict=True))
            kept_columns = [rows.column(rows.schema.get_field_index(c)) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [*kept_columns, *(pa.array(c, pa.int64()) for c in results[:3]), *(pa.array(c, pa.string()) for c in results[3:])],
                [*columns, *added])

    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
    others = docs.drop(text, *added)
    columns = others.columns
    schema = StructType([*others.schema.fields, *(StructField(c, LongType()) for c in added[:3]),
                         *(StructField(c, StringType()) for c in added[3:])])
    moved = _squeezed(docs.drop(*added).withColumn("_text", F.col(text)).drop(text), "_text")
    beside = whole.select(F.col("doc").alias("_doc"), F.col("copies").alias("_copies"), F.col("shared").alias("_shared"))
    return moved.join(beside, F.col(key).cast("long") == F.col("_doc"), "left").drop("_doc").mapInArrow(cut, schema)
