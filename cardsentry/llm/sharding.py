"""Deal documents into shards by jump consistent hashing.

The shard of a row follows from its key and the number of shards alone: no
ring table is stored, and a shard appended later takes rows only into itself,
1/(n+1) of them on average.  (Lamping and Veach, 2014.)
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.ranking import number_in_groups

_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unsigned 64-bit key, from 0 to ``shards`` - 1."""
    keys = keys.astype(np.uint64)
    place = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        keys[moving] = keys[moving] * _MULTIPLIER + np.uint64(1)
        draw = (keys[moving] >> np.uint64(33)).astype(np.float64) + 1
        jump = np.floor((place[moving] + 1) * ((1 << 31) / draw))
        moving, jump = moving[jump < shards], jump[jump < shards]
        place[moving] = jump
    return place


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a row by its key column; null keys share one shard."""
    @F.pandas_udf("int")
    def jump(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for hashes in batches:
            yield pd.Series(jump_hash(hashes.to_numpy(np.int64).view(np.uint64), shards), dtype="int32")

    return jump(F.xxhash64(key))


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard, place and size of every document.

    Returns the key, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``law`` ("key": key and shard count decide), ``shard``, ``slot`` (gapless
    from 0 within a shard) and ``grown_shard`` (the shard after one more is
    appended).  A null text counts as empty; repeated keys get slots of their
    own; other columns are ignored; an empty table gives an empty one.
    """
    text_bytes = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    placed = docs.select(
        F.col(key),
        (F.octet_length(text_bytes) + 8).cast("long").alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col(key), shards).alias("shard"),
        shard_of(F.col(key), shards + 1).alias("grown_shard"))
    numbered = number_in_groups(placed, "shard", key, "slot")
    return numbered.select(key, "size", "text_crc32", "law", "shard", "slot", "grown_shard")
