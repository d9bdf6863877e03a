"""From raw documents to training sequences, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)``.  All but the last
return the columns of the documents table; every stage's result is written as
Parquet and read again as the next one's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm import bpe, near_duplicates, packing, quality, repeated_text, toxicity
from cardsentry.llm.samples import labelled_sample
from cardsentry.session import run_dir
from cardsentry.sources.tables import read_table

SEQUENCE_TOKENS = 2048
NEAR_DUPLICATE_PERCENT = 80
PASSAGE_BYTES = 50


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic."""
    labels = read_table(spark, tables_dir, "labels")
    model = toxicity.fit_toxicity(labelled_sample(docs, labels, "toxic"))
    return toxicity.score_toxicity(docs, model, to="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are likelier of good quality than not."""
    labels = read_table(spark, tables_dir, "labels")
    model = quality.fit_quality(labelled_sample(docs, labels, "quality"))
    return quality.score_quality(docs, model, to="_quality").where("_quality >= 0.5").drop("_quality")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates.

    Rows that share an id go only if none of them is to stay; those without one stay.
    """
    found = near_duplicates.near_duplicates(docs, NEAR_DUPLICATE_PERCENT)
    dropped = found.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept")
    return docs.join(dropped, "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that already stand in earlier ones."""
    cut = repeated_text.remove_repeated(docs, PASSAGE_BYTES).withColumn("text", F.col("kept_text"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every token of the documents left, placed in training sequences."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packing.pack_documents(docs, ranks, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    root = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
