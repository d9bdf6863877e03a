"""The transaction channel: where messages are published and read from.

One :class:`Channel` value names both ends, so a producer and a detector
configured from it cannot drift apart.  Two kinds exist:

* ``kafka`` -- a broker topic; ``options`` carry ``kafka.bootstrap.servers``
  and friends.  It needs the Kafka connector on the classpath and is not
  exercised by the tests here.
* a file format (``parquet`` by default) -- a folder of records shaped like a
  broker's (``topic, partition, offset, timestamp, key, value``).  Each
  publish appends files, which a running file-stream detector picks up.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.schemas import MESSAGE_SCHEMA

_ROW_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class Channel:
    """Location of a message channel; see the module docstring."""

    path: str | None = None
    fmt: str = "parquet"
    topic: str = "transactions"
    options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.fmt == "kafka"

    def publish(self, values: DataFrame) -> None:
        """Append one unkeyed message per row of ``values`` (a ``value`` text column)."""
        if self.is_kafka:
            (values.select(F.lit(None).cast("binary").alias("key"),
                           F.col("value").cast("binary").alias("value"))
             .write.format("kafka").options(**self.options).option("topic", self.topic).save())
            return
        records = values.select(
            F.lit(self.topic).alias("topic"),
            F.spark_partition_id().alias("partition"),
            F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_MASK)).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(None).cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
        )
        records.write.format(self.fmt).mode("append").save(self.path)

    def read_stream(self, spark: SparkSession, starting_offsets: str = "latest",
                    max_files_per_trigger: int | None = None) -> DataFrame:
        """The channel as a stream of broker records."""
        if self.is_kafka:
            return (spark.readStream.format("kafka").options(**self.options)
                    .option("subscribe", self.topic)
                    .option("startingOffsets", starting_offsets).load())
        return record_stream(spark, self.path, self.fmt, max_files_per_trigger)


def _local_file(path: str) -> bool:
    plain = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in path and os.path.isfile(plain)


def record_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream broker-shaped records from a folder, or from one file of a folder."""
    reader = spark.readStream.format(fmt).schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _local_file(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)
