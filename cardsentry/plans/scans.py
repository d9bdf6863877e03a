"""Named scans of the acquirer CSV files delivered as a table of lines.

Each function takes ``(spark, tables_dir)`` and reads
``transaction_csv_lines`` from ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.sources.csv_lines import scan_by_header, scan_by_position
from cardsentry.sources.tables import read_table


def csv_scan_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions bound by position to the fixed typed schema."""
    return scan_by_position(read_table(spark, tables_dir, "transaction_csv_lines"))


def csv_scan_by_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions bound by each file's header names, all values as text."""
    return scan_by_header(read_table(spark, tables_dir, "transaction_csv_lines"))
