"""Byte-level BPE encoding and decoding with each distinct word encoded once.

BPE never merges across the words of its split pattern, so the ids of a text
are the ids of its words in order.  Blocks of texts are split into numbered
words; the distinct words of all blocks meet in one shuffle, are encoded once
each, and their ids go back to the blocks that asked, where the texts are
put together again by word position.
"""

from __future__ import annotations

import base64
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from cardsentry.llm.arrays import CHUNK_BYTES, RangeHash, chunks, mix, ranges, text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 6 << 20
DECODED_IDS = 1 << 20

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_WHITE_SPACE = (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kinds = np.zeros(sys.maxunicode + 1, np.uint8)
    for c in range(sys.maxunicode + 1):
        major = unicodedata.category(chr(c))[0]
        if major in "LN":
            kinds[c] = _LETTER if major == "L" else _NUMBER
    kinds[list(_WHITE_SPACE)] = _SPACE
    return kinds


def split_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where the words of SPLIT_PATTERN begin, for texts laid end to end.

    A word is a run of letters, numbers or other characters with at most one
    space before it, an English contraction, or white space.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    kind = _classes()[chars]
    first = np.zeros(len(chars) + 1, bool)
    first[np.searchsorted(at, offsets[offsets < len(data)])] = True
    first[-1] = True
    opens, last = first[:-1], first[1:]
    space = kind == _SPACE
    same = np.zeros(len(chars), bool)
    same[1:] = kind[1:] == kind[:-1]
    glued = np.zeros(len(chars), bool)
    glued[1:] = chars[:-1] == 32
    before_text = np.zeros(len(chars), bool)
    before_text[:-1] = ~space[1:]
    begins = opens | np.where(space, ~same | (before_text & ~last), ~same & ~glued)
    quotes = np.flatnonzero((chars == 39) & begins)
    if len(quotes):
        ends = np.searchsorted(np.flatnonzero(first), quotes, "right")
        left = np.flatnonzero(first)[ends] - quotes
        padded = np.concatenate([chars, np.zeros(2, np.uint32)])
        one, two = padded[quotes + 1], padded[quotes + 2]
        short = np.isin(one, [ord(c) for c in "stmd"]) & (left > 1)
        long = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b)) & (left > 2)
        begins[quotes[short | long] + 1] = False
        after = quotes[short | long] + np.where(short, 2, 3)[short | long]
        begins[after[after < len(chars)]] = True
    return at[begins]


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray, np.ndarray]:
    """The encoder, and the bytes of all tokens with their offsets."""
    pairs = [line.split() for line in ranks.splitlines() if line]
    by_token = {base64.b64decode(token): int(rank) for token, rank in pairs}
    encoder = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=by_token, special_tokens={})
    tokens = [b""] * (max(by_token.values(), default=-1) + 1)
    for token, rank in by_token.items():
        tokens[rank] = token
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int64)
    return encoder, np.frombuffer(b"".join(tokens), np.uint8), offsets


def read_ranks(path: str) -> bytes:
    """The rank file of a vocabulary; its size is that of the vocabulary, whatever the corpus."""
    with open(path, "rb") as file:
        return file.read()


def encode_words(words: list[bytes], ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each word, end to end, and the number of ids of each word."""
    encode = _vocabulary(ranks)[0].encode_ordinary
    ids = [encode(word.decode("utf-8")) for word in words]
    return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))


def number_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    """Words of a block of texts, numbered by frequency.

    Returns each word's number, the distinct words and their hashes by number,
    and the count of words before each text.  Numbers depend on the words and
    their counts alone, not on the order of the texts.
    """
    found = []
    for a, b in text_slices(offsets, CHUNK_BYTES):
        part = data[offsets[a]:offsets[b]]
        begins = split_words(part, offsets[a:b + 1] - offsets[a])
        found.append((begins + offsets[a], RangeHash(part)(begins, np.append(begins[1:], len(part))[:len(begins)])))
    starts, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
    ends = np.append(starts[1:], len(data))[:len(starts)]
    low = np.uint64(max(len(starts), 1).bit_length())
    order = np.sort(hashes >> low << low | np.arange(len(starts), dtype=np.uint64)) & ((np.uint64(1) << low) - np.uint64(1))
    order = order.astype(np.int64)
    ordered = hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    heads = np.flatnonzero(new)
    by_count = np.lexsort((ordered[heads], -np.diff(np.append(heads, len(order)))))
    number = np.empty(len(heads), np.uint32)
    number[by_count] = np.arange(len(heads), dtype=np.uint32)
    codes = np.empty(len(order), np.uint32)
    codes[order] = number[np.cumsum(new) - 1]
    at = order[heads[by_count]]
    raw = data.tobytes()
    words = [raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
    return codes, words, hashes[at], np.searchsorted(starts, offsets)


def assemble(codes: np.ndarray, firsts: np.ndarray, ids: np.ndarray,
             counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, and their offsets, from word numbers and the ids of each word."""
    begins = np.cumsum(counts) - counts
    lengths = counts[codes]
    total = np.concatenate([[0], np.cumsum(lengths)])
    return ids[ranges(begins[codes], lengths)], total[firsts]


def decode_ids(ids: np.ndarray, ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the ids end to end, and the number of bytes of each id."""
    _, tokens, offsets = _vocabulary(ranks)
    lengths = np.diff(offsets)[ids]
    return tokens[ranges(offsets[ids], lengths)], lengths


def _pack(values: np.ndarray) -> bytes:
    """Unsigned 32-bit values, compressed byte by byte: first all low bytes, then the next."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def _unpack(packed: bytes, n: int) -> np.ndarray:
    if not n:
        return np.zeros(0, np.uint32)
    planes = np.frombuffer(pa.decompress(packed, 4 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").ravel()


def _block_of(hashes: np.ndarray, codes: np.ndarray) -> int:
    """Name of a block, by its distinct words and their counts."""
    counts = np.bincount(codes, minlength=len(hashes)).astype(np.uint64)
    return int(mix(np.array([mix(hashes ^ mix(counts)).sum()], np.uint64)).view(np.int64)[0])


def encode_documents(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text, as ``tiktoken`` gives them without special tokens.

    Returns the key and ``ids``: a binary of little-endian unsigned 32-bit
    ids, empty for a null or empty text.  Repeated keys give a row each, and
    other columns are ignored.  ``docs`` is read twice and must give the same
    rows in the same partitions both times, as stored tables do.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = texts.schema["key"].dataType.simpleString()

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in chunks(batches, "text", BLOCK_BYTES):
            codes, words, hashes, _ = number_words(data, offsets)
            block = _block_of(hashes, codes)
            part = hashes % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            for chosen in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                if len(chosen):
                    asked = [words[i] for i in chosen.tolist()]
                    lengths = np.fromiter(map(len, asked), np.uint32, len(asked))
                    yield pa.record_batch(
                        [[int(part[chosen[0]])], [block], [len(chosen)], [_pack(np.diff(chosen, prepend=0))],
                         [_pack(lengths)], [pa.compress(b"".join(asked), codec="zstd", asbytes=True)]],
                        ["part", "block", "n", "numbers", "lengths", "words"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, list[int]] = {}
        encoder = _vocabulary(ranks)[0].encode_ordinary
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(_unpack(row["lengths"], row["n"]), dtype=np.int64)
                joined = pa.decompress(row["words"], int(ends[-1]), codec="zstd", asbytes=True)
                found, start = [], 0
                for end in ends.tolist():
                    word = joined[start:end]
                    start = end
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = encoder(word.decode("utf-8"))
                    found.append(ids)
                counts = np.fromiter(map(len, found), np.uint32, len(found))
                ids = np.fromiter(chain.from_iterable(found), np.uint32)
                yield pa.record_batch([[row["block"]], [row["n"]], [row["numbers"]], [_pack(counts)], [len(ids)], [_pack(ids)]],
                                      ["block", "n", "numbers", "counts", "n_ids", "ids"])

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches, "text", BLOCK_BYTES):
            codes, _, hashes, firsts = number_words(data, offsets)
            keys = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_block_of(hashes, codes)]), keys, pa.array([np.diff(firsts).astype("<i8").tobytes()]),
                 pa.array([len(hashes)]), pa.array([_pack(codes)], pa.binary())],
                ["block", "keys", "n_words", "n_distinct", "codes"])

    def reassemble(texts: pa.Table, words: pa.Table) -> pa.Table:
        words = words.to_pylist()
        size = max((r["n_distinct"] for r in texts.select(["n_distinct"]).to_pylist()), default=0)
        counts = np.zeros(size, np.int64)
        numbers, ids = [], []
        for row in words:
            numbers.append(np.cumsum(_unpack(row["numbers"], row["n"]).astype(np.int32), dtype=np.int64))
            if texts.num_rows:
                counts[numbers[-1]] = _unpack(row["counts"], row["n"])
            ids.append(_unpack(row["ids"], row["n_ids"]))
        if texts.num_rows and size and not counts.all():
            raise RuntimeError("the documents read differently the second time; write them to a table first")
        keys, out = [], []
        if texts.num_rows and size:
            asked = np.concatenate(numbers)
            flat = np.empty(int(counts.sum()), np.uint32)
            flat[ranges((np.cumsum(counts) - counts)[asked], counts[asked])] = np.concatenate(ids)
        for row in texts.to_pylist():
            n_words = np.frombuffer(row["n_words"], "<i8")
            keys += row["keys"]
            if not size:
                out += [b""] * len(n_words)
                continue
            firsts = np.concatenate([[0], np.cumsum(n_words)])
            whole, ends = assemble(_unpack(row["codes"], int(firsts[-1])), firsts, flat, counts)
            raw = memoryview(whole.astype("<u4").tobytes())
            out += [bytes(raw[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        return pa.table([pa.array(keys, texts.schema.field("keys").type.value_type), pa.array(out, pa.binary())], ["key", "ids"])

    asked = texts.mapInArrow(distinct_words, "part long, block long, n long, numbers binary, lengths binary, words binary")
    encoded = asked.repartitionById(parts, F.col("part").cast("int")).mapInArrow(
        encode, "block long, n long, numbers binary, counts binary, n_ids long, ids binary")
    placed = texts.mapInArrow(positions, f"block long, keys array<{key_type}>, n_words binary, n_distinct long, codes binary")
    whole = placed.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(reassemble, f"key {key_type}, ids binary")
    return whole.withColumnRenamed("key", key)


def decode_documents(encoded: DataFrame, ranks: bytes, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the bytes that the ids of each row stand for, from the table of token bytes.

    Null ids count as none.  An id outside the vocabulary is an error.
    """
    encoded = encoded.drop(to)
    schema = StructType([*encoded.schema.fields, StructField(to, BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(ids))), 0).to_numpy(zero_copy_only=False)
            for start, end in text_slices(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), 4 * DECODED_IDS):
                rows = batch.slice(start, end - start)
                packed = [x or b"" for x in rows.column(rows.schema.get_field_index(ids)).to_pylist()]
                text, lengths = decode_ids(np.frombuffer(b"".join(packed), "<u4"), ranks)
                ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0] + [len(x) // 4 for x in packed])].tolist()
                raw = text.tobytes()
                out = pa.array([raw[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns, out], [*rows.schema.names, to])

    return encoded.mapInArrow(decode, schema)
