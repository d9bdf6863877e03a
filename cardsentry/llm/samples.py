"""Bounded samples of labelled texts for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = 8000,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """At most ``max_rows`` texts with their label, up to half of them of each label (0 and 1).

    The rows are chosen from the labels by a hash of their key, so only the
    texts chosen leave the documents.  Null labels are left out.
    """
    known = labels.select(F.col(key), F.col(label).cast("int").alias("label"))
    ones, zeros = (known.where(F.col("label") == value).orderBy(F.xxhash64(key), key).limit(max_rows // 2) for value in (1, 0))
    return docs.select(key, F.col(text).alias("text")).join(F.broadcast(ones.unionAll(zeros)), key).select("text", "label")
