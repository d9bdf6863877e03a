"""CSV files on a file system, read with Spark's CSV source.

Columns bind **by position** to a fixed schema (the header line is skipped,
not matched), unparsable cells become null, and quoted fields keep their
commas with ``""`` read as one quote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions.dates import birth_date
from cardsentry.schemas import CARDHOLDER_COLUMNS, CARDHOLDER_SCHEMA, TRANSACTION_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Labelled transactions from CSV files, 13 typed columns by position."""
    return spark.read.options(**CSV_OPTIONS).schema(TRANSACTION_SCHEMA).csv(path)


def read_cardholder_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """The cardholder list from CSV files, 12 columns by position, ``dob`` as written.

    Zip codes stay text, so a lost leading zero stays lost and a kept one
    stays kept.
    """
    return spark.read.options(**CSV_OPTIONS).schema(CARDHOLDER_SCHEMA).csv(path)


def read_cardholders_csv(spark: SparkSession, path: str) -> DataFrame:
    """:func:`read_cardholder_text_csv` with ``dob`` as a date.

    It is the date written in the first ten characters, whatever offset
    follows; null or invalid gives null.
    """
    raw = read_cardholder_text_csv(spark, path)
    return raw.select(*[c for c in CARDHOLDER_COLUMNS if c != "dob"],
                      birth_date(F.col("dob")).alias("dob"))


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of CSV files as :mod:`cardsentry.sources.csv_lines` reads them.

    Large files are read in blocks by many tasks.  ``line_no`` puts a file's
    lines in order: where the line's block starts, then its place in there.
    A line end inside a quoted field ends the line.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.struct(F.col("_metadata.file_block_start").alias("block"),
                 F.monotonically_increasing_id().alias("place")).alias("line_no"),
        F.col("value").alias("line"))
