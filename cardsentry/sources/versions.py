"""Folders whose contents change all at once.

A job that rewrites several tables, or a model of several parts, first writes
everything into a new folder and then records that folder as the current one.
The record is a single file, so readers see the old contents or the new, and a
job that stops halfway leaves nothing but an unused folder.  Folders that are
no longer current stay until someone removes them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_RECORD = "number long, folder string, note string"


@dataclass(frozen=True)
class Versions:
    """The versions kept under ``root``; one job at a time may add to them."""

    root: str

    def _records(self, spark: SparkSession):
        return spark.read.schema(_RECORD).json(f"{self.root.rstrip('/')}/current")

    def _latest(self, spark: SparkSession):
        try:
            return self._records(spark).orderBy(F.desc("number"), F.desc("folder")).first()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def new_folder(self) -> str:
        """A folder of its own for the next version; it doesn't exist yet."""
        return f"{self.root.rstrip('/')}/versions/{uuid.uuid4().hex}"

    def switch_to(self, spark: SparkSession, folder: str, note: str = "") -> None:
        """Make a completely written folder the current one."""
        latest = self._latest(spark)
        record = [(latest.number + 1 if latest else 1, folder, note)]
        (spark.createDataFrame(record, _RECORD).coalesce(1)
         .write.mode("append").json(f"{self.root.rstrip('/')}/current"))

    def current(self, spark: SparkSession) -> str:
        """The folder in use; an error if there is none yet."""
        latest = self._latest(spark)
        if latest is None:
            raise FileNotFoundError(f"no version has been recorded under {self.root}")
        return latest.folder

    def note(self, spark: SparkSession) -> str | None:
        """What was noted when the current folder came into use; None if there is none."""
        latest = self._latest(spark)
        return latest.note if latest else None
