"""Remove lines that stand in many documents.

Menus, licence lines and other boilerplate return word for word across a
corpus.  A line is compared by its key: the line without white space at either
end and with A-Z in lower case.  Long enough keys that stand in enough
documents lose all their lines but those of the last document holding them.
Everything here is a Spark expression.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.weighted import join_weighted
from cardsentry.session import reliable_checkpoint

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_keys(text: Column) -> Column:
    """The key of every line of a text, in order."""
    def key(line: Column) -> Column:
        # lower() is quicker, but would fold letters beyond A-Z as well.
        ascii_only = F.octet_length(line) == F.char_length(line)
        folded = F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, ascii_uppercase, ascii_lowercase))
        return F.btrim(folded, F.lit(WHITE_SPACE))

    return F.transform(F.split(text, "\n"), key)


def _digest(key: Column) -> Column:
    return F.unhex(F.md5(key))


def drop_repeated_lines(docs: DataFrame, min_documents: int = 3, min_chars: int = 20,
                        key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the lines that at least ``min_documents`` documents share.

    Lines whose key has fewer than ``min_chars`` code points always stay, and
    so do those in the document with the greatest ``key`` of all that hold the
    line.  Returns one row per document: ``key``, ``n_lines`` (before),
    ``n_dropped`` and ``kept_text`` (the lines left, joined by newlines); other
    columns are left out.

    A null or empty text is one empty line.  Every row is a document: rows
    that share a key count one by one, and a line that stays in one of them
    stays in all.  A row without a key comes before all others.  An empty
    table gives an empty one.
    """
    texts = docs.select(F.col(key).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    long_enough = F.char_length("line") >= min_chars

    once = texts.select("doc", F.explode(F.array_distinct(line_keys(F.col("text")))).alias("line")).where(long_enough)
    shared = reliable_checkpoint(
        once.groupBy(_digest(F.col("line")).alias("line")).agg(F.count("*").alias("documents"), F.max("doc").alias("last"))
        .where(F.col("documents") >= min_documents))

    # Rows that share a key are told apart by their text.
    whole = F.xxhash64("text").alias("whole")
    places = (texts.select("doc", whole, F.posexplode(line_keys(F.col("text"))).alias("place", "line"))
              .where(long_enough).withColumn("line", _digest(F.col("line"))))
    dropped = (join_weighted(places, shared, "line", "documents").where(~F.col("doc").eqNullSafe(F.col("last")))
               .groupBy("doc", "whole").agg(F.collect_set("place").alias("places")))

    same = F.col("t.doc").eqNullSafe(F.col("d.doc")) & (F.col("t.whole") == F.col("d.whole"))
    lines = F.split("text", "\n")
    joined = texts.select("*", whole).alias("t").join(dropped.alias("d"), same, "left").select(
        F.col("t.doc").alias(key), lines.alias("lines"), F.coalesce("places", F.array().cast("array<int>")).alias("places"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("places"))
    return joined.select(
        key, F.size("lines").cast("long").alias("n_lines"), F.size("places").cast("long").alias("n_dropped"),
        F.array_join(F.transform(kept, lambda place: F.col("lines")[place]), "\n").alias("kept_text"))
