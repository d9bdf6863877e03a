"""Reading raw tables and the store written by the import job.

The store is a folder of named tables in one data-source format: Parquet by
default, any other format Spark can write by name and options (for example
``org.apache.spark.sql.cassandra`` or ``delta`` when their connectors are on
the classpath; those are passed through and not exercised by the tests).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("cardholders", "card_transactions", "transaction_messages",
              "transaction_csv_lines")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


@dataclass
class TableStore:
    """Named tables under one root, written and read with one format.

    ``append`` is the default write mode, as an import adds data.  A Parquet
    append duplicates rows when a job is rerun, so reruns pass
    ``mode="overwrite"``; upserts by key are in :mod:`cardsentry.operators.upsert`.
    """

    root: str
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _address(self, name: str) -> tuple[dict, str | None]:
        """Options and path that name a table: by name for stores with a catalog, else a folder."""
        key = _NAMED_FORMATS.get(self.fmt)
        if key:
            return {key: name}, None
        return {}, self.path(name)

    def write(self, df: DataFrame, name: str, mode: str = "append") -> None:
        options, path = self._address(name)
        writer = df.write.format(self.fmt).mode(mode).options(**self.options).options(**options)
        if path:
            writer.save(path)
        else:
            writer.save()

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        options, path = self._address(name)
        reader = spark.read.format(self.fmt).options(**self.options).options(**options)
        return reader.load(path) if path else reader.load()


# Formats that address a table by name (the option that carries it); every
# other format (parquet, orc, json, delta, ...) stores a table in a folder.
_NAMED_FORMATS = {
    "org.apache.spark.sql.cassandra": "table",
    "cassandra": "table",
    "jdbc": "dbtable",
}
