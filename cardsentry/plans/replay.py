"""Publishing transactions as messages, and replaying CSV files end to end.

* :func:`history_values` turns stored transactions into the thirteen-field
  JSON text the detection stream reads (every value a JSON string, null as
  JSON null, doubles in shortest form).
* :func:`replay_values` reads acquirer CSV files by each file's header names
  and turns every data line into one message, values kept as written.

Both publish through a :class:`Channel`; the detection job reads the same
channel, so one setting names both ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions.messages import encode_text_fields, encode_transactions
from cardsentry.operators.joins import DEFAULT_PLAN, JoinPlan
from cardsentry.plans.detection import alert_stream
from cardsentry.plans.importing import AS_OF
from cardsentry.plans.training import load_models, trained_model_dir
from cardsentry.session import run_dir
from cardsentry.sources.channel import Channel
from cardsentry.sources.csv_lines import header_bound_fields
from cardsentry.sources.tables import read_table
from cardsentry.streaming.sinks import run_available


def history_values(transactions: DataFrame) -> DataFrame:
    """One JSON ``value`` per stored transaction."""
    return encode_transactions(transactions)


def replay_values(lines: DataFrame, plan: JoinPlan = DEFAULT_PLAN) -> DataFrame:
    """One JSON ``value`` per CSV data line, in file and line order.

    A field is ``""`` when empty and JSON null when the line is too short to
    reach it; extra fields are ignored.
    """
    fields = header_bound_fields(lines, plan).orderBy("file_name", "line_no")
    return encode_text_fields(fields)


def run_replay(lines: DataFrame, channel: Channel) -> None:
    """The replay job: publish every CSV data line to ``channel``."""
    channel.publish(replay_values(lines))


def channel_values(spark: SparkSession, channel: Channel) -> DataFrame:
    """What a file channel holds, as text values."""
    return spark.read.format(channel.fmt).load(channel.path).select(
        F.col("value").cast("string").alias("value"))


# --- named queries -----------------------------------------------------------

def publish_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every stored transaction as one message; return the published values."""
    channel = Channel(path=run_dir(spark, "history-channel"))
    channel.publish(history_values(read_table(spark, tables_dir, "card_transactions")))
    return channel_values(spark, channel)


def job_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the CSV files onto a channel; return the published values."""
    channel = Channel(path=run_dir(spark, "replay-channel"))
    run_replay(read_table(spark, tables_dir, "transaction_csv_lines"), channel)
    return channel_values(spark, channel)


def replay_and_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the CSV files onto a channel and detect frauds on it with the saved models."""
    channel = Channel(path=run_dir(spark, "replay-channel"))
    run_replay(read_table(spark, tables_dir, "transaction_csv_lines"), channel)
    model, forest = load_models(spark, trained_model_dir(spark, tables_dir))
    cardholders = read_table(spark, tables_dir, "cardholders")
    alerts = alert_stream(channel.read_stream(spark), cardholders, model, forest, AS_OF)
    folder = run_dir(spark, "replay-alerts")
    run_available(alerts, f"{folder}/out", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/out")
