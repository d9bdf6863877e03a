"""The operators applied to the whole tables of a folder.

Each report is a function of ``(spark, tables_dir)``.  Tokenizer files are
read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm import (ann, bpe, html_text, near_duplicates, packing, quality, repeated_lines, repeated_text, sharding, topk,
                            toxicity)
from cardsentry.llm.samples import labelled_sample
from cardsentry.sources.tables import read_table


def _remainder(modulus: int) -> Column:
    """The fold of a document, from a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(modulus))


def _ranks() -> bytes:
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def _decided(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, by rules learned on two thirds of the labels."""
    held_out = _remainder(3) == 1
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = quality.fit_quality(labelled_sample(docs, labels, "quality"))
    return _decided(quality.score_quality(docs, model), held_out)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by n-gram weights learned on four fifths of the labels."""
    held_out = _remainder(5) == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = toxicity.fit_toxicity(labelled_sample(docs, labels, "toxic"))
    return _decided(toxicity.score_toxicity(docs, model), held_out)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    texts = pages.select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte passages of earlier ones."""
    cut = repeated_text.remove_repeated(read_table(spark, tables_dir, "documents"), 50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def repeated_line_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines that at least three share."""
    cut = repeated_lines.drop_repeated_lines(read_table(spark, tables_dir, "documents"), min_documents=3, min_chars=20)
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of at most 2048."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), _ranks(), 2048)


def top_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector, the five with the highest inner product of components in 1/256 steps."""
    vectors = read_table(spark, tables_dir, "embeddings").where(topk.usable(F.col("embedding"))).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    found = topk.top_k(vectors, vectors.where("id % 50 = 0"), 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards, and its shard if there were 25."""
    return sharding.shard_documents(read_table(spark, tables_dir, "documents"), 24)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), 85)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text decoded from them."""
    ranks = _ranks()
    encoded = bpe.encode_documents(read_table(spark, tables_dir, "documents"), ranks)
    return bpe.decode_documents(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector, its twenty nearest by inner product, as found on a neighbour graph."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = ann.search_neighbours(vectors, vectors.where("id % 20 = 0"), 20)
    return found.withColumnRenamed("id", "vec_id")
