"""Alerts gathered into cases: one for each card and burst of alerts.

Two alerts of a card belong to one case if at most a pause of given length
lies between them, or if a chain of others closes the gap.  A late alert can
therefore prolong a case or join two.

Alerts of a card that fall into one slice of time as long as the pause always
belong together.  So the stream keeps state for each card and slice, however
busy a card is, and stores a slice again whenever an alert changes it.  The
latest slices, chained in order of time, are the cases, whatever the order in
which alerts arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DAY = 24 * 60 * 60
CASE_TABLE = "alert_case"


def start_case_tracking(alerts: DataFrame, folder: str, checkpoint: str, pause: int = DAY,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the slices of a stream of alerts in ``folder``.

    Alerts equal in card, ``trans_num``, ``trans_time`` and ``amt`` count
    once.  A micro-batch that runs again after a stop stores the same slices
    again, which changes nothing.
    """
    one = F.struct("trans_num", "trans_time", "amt")
    slices = alerts.groupBy("cc_num", F.floor(F.unix_seconds("trans_time") / pause).alias("slice")).agg(
        F.collect_set(one).alias("alerts"))

    def store(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(folder)

    writer = slices.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(store)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_cases(spark: SparkSession, folder: str, pause: int = DAY) -> DataFrame:
    """The cases so far: card, first and last time, alerts, their sum and ``trans_nums``.

    Alerts without a time form one case of the card.
    """
    latest = spark.read.parquet(folder).groupBy("cc_num", "slice").agg(F.max_by("alerts", "batch").alias("alerts"))
    total = F.aggregate("alerts", F.lit(0.0), lambda so_far, alert: so_far + F.coalesce(alert["amt"], F.lit(0.0)))
    slices = latest.select("cc_num", "slice", F.array_min("alerts.trans_time").alias("first"),
                           F.array_max("alerts.trans_time").alias("last"), F.size("alerts").alias("n"), total.alias("total"),
                           F.array_compact("alerts.trans_num").alias("trans_nums"))
    in_order = Window.partitionBy("cc_num").orderBy("slice")
    goes_on = F.col("first") <= F.lag("last").over(in_order) + F.make_dt_interval(secs=F.lit(pause))
    chained = slices.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    numbered = chained.withColumn("case", F.sum("starts").over(in_order))
    return numbered.groupBy("cc_num", "case").agg(
        F.min("first").alias("first_time"), F.max("last").alias("last_time"), F.sum("n").alias("n_alerts"),
        F.sum("total").alias("total_amt"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("trans_nums")))).alias("trans_nums")).drop("case")
