"""Session settings and the shared work folder.

Jobs that cut lineage (``DataFrame.checkpoint``), keep fitted models between
queries, or run streams with checkpoints need a folder every executor can
reach.  On a cluster that folder is named by ``spark.checkpoint.dir``; this
module reads it from the session and never substitutes a machine-local path
there.  Only a local-mode session without the setting (tests, a laptop) gets
a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings the jobs are designed for: UTC wall-clock times, adaptive query
# execution (partition coalescing and skew-join splitting), Arrow transfer for
# the few pandas functions, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int = 8,
                  app_name: str = "cardsentry", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``master`` is left to ``spark-submit`` when not given (``local[*]`` when
    run without it).  Size ``shuffle_partitions`` to the cluster: a few times
    the executor cores, so that each shuffle partition fits executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, models and stream state.

    Read from ``spark.checkpoint.dir``.  When it is unset on a local-mode
    session a new temporary folder is registered as the checkpoint folder
    (the setting itself cannot change at run time); on a cluster an unset
    value is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(value)
        return value.rstrip("/")
    registered = sc.getCheckpointDir()
    if registered:
        return registered.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardsentry-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing sub-folder of the work folder for one run."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A lost executor's share is read back from the shared folder rather than
    recomputed from the start of the plan.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
