"""A repeatable train/test split by transaction id.

The part of a row depends only on its ``trans_num`` and a seed: a 64-bit
hash of both, reduced to a uniform number in [0, 1).  It is the same on
every run, partitioning and scale, every copy of a transaction lands in the
same part, and no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_BUCKETS = 1_000_000


def split_part(trans_num="trans_num", seed: int = DEFAULT_SEED,
               test_fraction: float = 0.3) -> Column:
    """``'test'`` for about ``test_fraction`` of transaction ids, else ``'train'``."""
    key = F.col(trans_num) if isinstance(trans_num, str) else trans_num
    bucket = F.pmod(F.xxhash64(F.lit(int(seed)), key), F.lit(_BUCKETS))
    return F.when(bucket < int(round(test_fraction * _BUCKETS)), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(df: DataFrame, seed: int = DEFAULT_SEED,
                     test_fraction: float = 0.3) -> tuple[DataFrame, DataFrame]:
    """``(train, test)``; ``test_fraction=0`` keeps every row for training."""
    tagged = df.withColumn("__part", split_part("trans_num", seed, test_fraction))
    return (tagged.where(F.col("__part") == "train").drop("__part"),
            tagged.where(F.col("__part") == "test").drop("__part"))
