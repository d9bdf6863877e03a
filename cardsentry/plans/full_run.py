"""The whole project in one run, from history and CSV files to published alerts.

Each stage reads what earlier ones stored: training the label tables,
detection the stored cardholders and the saved models.  The stream counts its
messages and scored rows while it runs, so that the stages can be reconciled
without reading their input again.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsentry.functions.messages import encode_alerts
from cardsentry.operators.alerts import to_alerts
from cardsentry.plans.importing import AS_OF, read_training_rows, run_import
from cardsentry.plans.training import load_models, run_training
from cardsentry.schemas import CUSTOMER_TABLE
from cardsentry.session import run_dir
from cardsentry.sources.csv_lines import scan_by_position
from cardsentry.sources.channel import record_stream
from cardsentry.sources.tables import TableStore, read_table, table_path
from cardsentry.streaming import stages
from cardsentry.streaming.sinks import run_available, start_sink


def observed_totals(query: StreamingQuery) -> Counter:
    """Wait for a query to end and add up what its micro-batches counted."""
    batches = {}
    while True:
        ended = query.awaitTermination(1)
        for progress in query.recentProgress:
            batches[progress.batchId] = {name: row[0] for name, row in progress.observedMetrics.items()} or batches.get(progress.batchId, {})
        if ended:
            return sum(map(Counter, batches.values()), Counter())


def publish_alerts(spark: SparkSession, records: DataFrame, cardholders: DataFrame, model_dir: str, folder: str,
                   as_of=AS_OF) -> Counter:
    """Publish the alerts of all messages available as JSON; returns the numbers ``read`` and ``scored``."""
    model, forest = load_models(spark, model_dir)
    profile = stages.scoring_profile(cardholders, model, as_of)
    messages = stages.decoded(records.observe("read", F.count(F.lit(1)).alias("n")))
    rows = stages.scored(stages.enriched(messages, cardholders, as_of, profile=profile), model, forest)
    alerts = encode_alerts(to_alerts(rows.observe("scored", F.count(F.lit(1)).alias("n"))))
    return observed_totals(start_sink(alerts, f"{folder}/alerts", f"{folder}/checkpoint", "text", {"availableNow": True}))


def job_full_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import history and CSV files, train, publish alerts; one row with the counts of all stages."""
    folder = run_dir(spark, "full-run")
    store = TableStore(f"{folder}/store")
    listed = read_table(spark, tables_dir, "cardholders")
    run_import(read_table(spark, tables_dir, "card_transactions"), listed, store, AS_OF)
    run_import(scan_by_position(read_table(spark, tables_dir, "transaction_csv_lines")), listed, store, AS_OF, with_cardholders=False)
    trained = run_training(read_training_rows(spark, store), f"{folder}/models").first()

    cardholders = store.read(spark, CUSTOMER_TABLE)
    messages = table_path(tables_dir, "transaction_messages")
    counted = publish_alerts(spark, record_stream(spark, messages), cardholders, f"{folder}/models", folder)
    run_available(stages.unscored(record_stream(spark, messages), cardholders), f"{folder}/unscored", f"{folder}/unscored-checkpoint")
    counts = {"n_fraud": trained.n_fraud, "n_legitimate": trained.n_train - trained.n_fraud, "n_messages": counted["read"],
              "n_unscored": spark.read.parquet(f"{folder}/unscored").count(), "n_scored": counted["scored"],
              "n_alerts": spark.read.text(f"{folder}/alerts").count()}
    return spark.createDataFrame([tuple(counts.values())], ", ".join(f"{name} long" for name in counts))
