"""The import job and the reports built on the enriched transactions.

The job joins labelled transactions to the cardholder list, adds age and the
home-to-merchant distance, and stores three tables: the cardholders as read
(``customer``), fraud rows (``fraud_transaction``, ``is_fraud = 1``) and
legitimate rows (``non_fraud_transaction``, ``is_fraud = 0``).  Rows with a
null or any other label are stored nowhere, and transactions on unknown
cards are dropped; :func:`label_outcome_counts` reports both.

The functions taking ``(spark, tables_dir)`` read the raw tables
``cardholders``, ``card_transactions`` and ``transaction_csv_lines`` from
``tables_dir`` and return one DataFrame each.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators.enrich import cardholders_with_age as _with_age
from cardsentry.operators.enrich import enrich_transactions
from cardsentry.operators.joins import DEFAULT_PLAN, JoinPlan, join_dimension
from cardsentry.operators.labels import is_fraud, is_legitimate, labelled
from cardsentry.operators.upsert import latest_per_key, replace_rows, upsert_table
from cardsentry.schemas import (
    CARDHOLDER_COLUMNS,
    CUSTOMER_TABLE,
    ENRICHED_COLUMNS,
    FRAUD_TABLE,
    NON_FRAUD_TABLE,
    TRAINING_COLUMNS,
)
from cardsentry.session import reliable_checkpoint, run_dir
from cardsentry.sources.csv_lines import scan_by_position
from cardsentry.sources.tables import TableStore, read_table

# The reporting date the named queries use for ages.
AS_OF = dt.date(2024, 7, 1)


def import_rows(transactions: DataFrame, cardholders: DataFrame, as_of=AS_OF,
                plan: JoinPlan = DEFAULT_PLAN) -> DataFrame:
    """The rows an import stores: enriched transactions labelled 0 or 1."""
    return labelled(enrich_transactions(transactions, cardholders, as_of, plan))


def run_import(transactions: DataFrame, cardholders: DataFrame, store: TableStore,
               as_of=AS_OF, mode: str = "append", plan: JoinPlan = DEFAULT_PLAN,
               with_cardholders: bool = True) -> None:
    """Write the three tables, or the two of transactions if the cardholders are stored already.

    ``append`` (the default) adds to existing tables; ``overwrite`` replaces
    them, so a rerun after a stop leaves them as after one complete run.  The
    enriched rows are computed once and persisted for the two label writes.
    """
    if with_cardholders:
        store.write(cardholders.select(*CARDHOLDER_COLUMNS), CUSTOMER_TABLE, mode)
    enriched = import_rows(transactions, cardholders, as_of, plan).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        store.write(enriched.where(is_fraud()), FRAUD_TABLE, mode)
        store.write(enriched.where(is_legitimate()), NON_FRAUD_TABLE, mode)
    finally:
        enriched.unpersist()


def read_stored_rows(spark: SparkSession, store: TableStore) -> DataFrame:
    """Both stored label tables stacked, duplicates kept (11 columns)."""
    fraud = store.read(spark, FRAUD_TABLE).select(*ENRICHED_COLUMNS)
    legit = store.read(spark, NON_FRAUD_TABLE).select(*ENRICHED_COLUMNS)
    return fraud.unionByName(legit)


def read_training_rows(spark: SparkSession, store: TableStore) -> DataFrame:
    """The training input: six model columns and the label, from both tables."""
    return read_stored_rows(spark, store).select(*TRAINING_COLUMNS)


def label_outcome_counts(transactions: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Rows per outcome of an import: ``fraud``, ``non_fraud``, ``unlabelled``, ``no_cardholder``.

    The first three count joined pairs (a card listed twice counts its
    transactions twice); ``no_cardholder`` counts transactions whose card is
    null or unknown.  One pass: each transaction meets its card's number of
    listings (one row per card, so the join cannot multiply rows).
    """
    listings = cardholders.groupBy("cc_num").agg(F.count(F.lit(1)).alias("listings"))
    joined = join_dimension(transactions.select("cc_num", "is_fraud"), listings, "cc_num",
                            how="left")
    n = F.coalesce(F.col("listings"), F.lit(0))
    totals = joined.agg(
        F.sum(F.when(F.col("is_fraud") == 1, n).otherwise(0)).alias("fraud"),
        F.sum(F.when(F.col("is_fraud") == 0, n).otherwise(0)).alias("non_fraud"),
        F.sum(F.when(~F.col("is_fraud").isin(0.0, 1.0) | F.col("is_fraud").isNull(), n)
              .otherwise(0)).alias("unlabelled"),
        F.count_if(n == 0).alias("no_cardholder"),
    )
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("outcome"), F.coalesce(F.col(name), F.lit(0)).cast("long").alias("rows"))
        for name in ("fraud", "non_fraud", "unlabelled", "no_cardholder")])).alias("r")).select("r.*")


def run_upsert_import(transactions: DataFrame, cardholders: DataFrame, store: TableStore,
                      as_of=AS_OF, plan: JoinPlan = DEFAULT_PLAN) -> None:
    """Import as upserts: cardholders by ``cc_num``, transactions by ``trans_num``.

    The cardholder table keeps one listing per card, so each transaction is
    enriched once.  A repeated ``trans_num`` keeps its greatest label (a later
    correction that marks a payment as fraud wins), and a row that moves
    between the label tables is removed from the other one.
    """
    spark = cardholders.sparkSession
    upsert_table(store, spark, CUSTOMER_TABLE, cardholders.select(*CARDHOLDER_COLUMNS), ["cc_num"])
    current_cards = store.read(spark, CUSTOMER_TABLE)
    fresh = reliable_checkpoint(latest_per_key(
        import_rows(transactions, current_cards, as_of, plan), ["trans_num"], ["is_fraud"]))
    for name, label in ((FRAUD_TABLE, is_fraud()), (NON_FRAUD_TABLE, is_legitimate())):
        replace_rows(store, spark, name, fresh.select("trans_num"), fresh.where(label))


# --- named queries over the raw tables ------------------------------------

def _raw(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "card_transactions"),
            read_table(spark, tables_dir, "cardholders"))


def fraud_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which transactions were fraudulent, how old was the cardholder, how far from home."""
    tx, ch = _raw(spark, tables_dir)
    return enrich_transactions(tx, ch, AS_OF).where(is_fraud())


def enriched_labelled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The import's rows computed from the raw tables without storing them."""
    tx, ch = _raw(spark, tables_dir)
    return import_rows(tx, ch, AS_OF)


def job_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the import into a fresh store and return the stored transaction rows."""
    tx, ch = _raw(spark, tables_dir)
    store = TableStore(run_dir(spark, "import"))
    run_import(tx, ch, store, AS_OF, mode="overwrite")
    return read_stored_rows(spark, store)


def job_import_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The import with transactions read from CSV files bound by position."""
    lines = read_table(spark, tables_dir, "transaction_csv_lines")
    ch = read_table(spark, tables_dir, "cardholders")
    store = TableStore(run_dir(spark, "import-csv"))
    run_import(scan_by_position(lines), ch, store, AS_OF, mode="overwrite")
    return read_stored_rows(spark, store)


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import into a fresh store, then read both label tables back as training input."""
    tx, ch = _raw(spark, tables_dir)
    store = TableStore(run_dir(spark, "training-rows"))
    run_import(tx, ch, store, AS_OF, mode="overwrite")
    return read_training_rows(spark, store)


def import_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows each stored table gets, how many none, how many find no cardholder."""
    tx, ch = _raw(spark, tables_dir)
    return label_outcome_counts(tx, ch)


def import_label_counts_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The import's outcome counts when transactions come from CSV files bound by position."""
    lines = read_table(spark, tables_dir, "transaction_csv_lines")
    return label_outcome_counts(scan_by_position(lines), read_table(spark, tables_dir, "cardholders"))


def import_upsert_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import twice as upserts into one store; the second run replaces, never adds."""
    tx, ch = _raw(spark, tables_dir)
    store = TableStore(run_dir(spark, "upsert"))
    run_upsert_import(tx, ch, store, AS_OF)
    run_upsert_import(tx, ch, store, AS_OF)
    return read_stored_rows(spark, store)


def preview_cardholders(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` cardholders by card number (text order), ties by every other column."""
    ch = read_table(spark, tables_dir, "cardholders").select(*CARDHOLDER_COLUMNS)
    return ch.orderBy(*[F.col(c).asc_nulls_first() for c in CARDHOLDER_COLUMNS]).limit(n)


def cardholders_with_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cardholder with the written birth date and age as of the reporting date."""
    return _with_age(read_table(spark, tables_dir, "cardholders"), AS_OF)
