"""What became of payments: reported outcomes applied to the stored transactions.

Banks report for months afterwards whether a payment was a fraud.  Of the
reports on one payment the latest decides.  Applying them moves stored rows
between the two label tables, which therefore live in a
:class:`~cardsentry.sources.versions.Versions` folder and change together: a
run that stops leaves the tables as they were, and another run with the same
reports changes nothing.

The functions taking ``(spark, tables_dir)`` also read ``fraud_reports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators.joins import DEFAULT_PLAN, JoinPlan, join_dimension
from cardsentry.operators.labels import is_fraud, is_legitimate, labelled
from cardsentry.operators.leaks import cards_by_merchant, leak_suspicion
from cardsentry.operators.ranking import running_totals
from cardsentry.plans.importing import AS_OF, read_stored_rows, run_import
from cardsentry.plans.training import load_models, trained_model_dir
from cardsentry.schemas import CUSTOMER_TABLE, ENRICHED_COLUMNS, FRAUD_TABLE, NON_FRAUD_TABLE
from cardsentry.session import reliable_checkpoint, run_dir
from cardsentry.sources.tables import TableStore, read_table
from cardsentry.sources.versions import Versions
from cardsentry.streaming import stages

UNMATCHED_TABLE = "unmatched_report"
EXPOSED_TABLE = "exposed_card"


def counting_reports(reports: DataFrame) -> DataFrame:
    """Reports that name a payment and say fraud (1) or not (0)."""
    return labelled(reports.where("trans_num is not null"))


def decided_outcomes(reports: DataFrame) -> DataFrame:
    """``trans_num, outcome``: what the counting report with the greatest number says."""
    return counting_reports(reports).groupBy("trans_num").agg(F.max_by("is_fraud", "report_no").alias("outcome"))


def with_outcomes(rows: DataFrame, reports: DataFrame, otherwise=None, plan: JoinPlan = DEFAULT_PLAN) -> DataFrame:
    """Rows with ``is_fraud`` as reported, else ``otherwise`` (by default their own label)."""
    label = F.coalesce("outcome", F.col("is_fraud") if otherwise is None else F.lit(otherwise))
    joined = join_dimension(rows, decided_outcomes(reports), "trans_num", how="left", plan=plan)
    return joined.withColumn("is_fraud", label).select(*dict.fromkeys([*rows.columns, "is_fraud"]))


def import_version(transactions: DataFrame, cardholders: DataFrame, versions: Versions, as_of=AS_OF) -> None:
    """Run the import into a new version of the store and switch to it."""
    folder = versions.new_folder()
    run_import(transactions, cardholders, TableStore(folder), as_of)
    versions.switch_to(cardholders.sparkSession, folder, "import")


def apply_reports(spark: SparkSession, versions: Versions, reports: DataFrame) -> None:
    """Relabel the stored rows in a new version of the store and switch to it.

    Reports that count but match no stored row go to a table of their own.
    """
    store, new = TableStore(versions.current(spark)), TableStore(versions.new_folder())
    rows = reliable_checkpoint(with_outcomes(read_stored_rows(spark, store), reports).select(*ENRICHED_COLUMNS))
    new.write(store.read(spark, CUSTOMER_TABLE), CUSTOMER_TABLE)
    new.write(rows.where(is_fraud()), FRAUD_TABLE)
    new.write(rows.where(is_legitimate()), NON_FRAUD_TABLE)
    new.write(counting_reports(reports).join(rows.select("trans_num"), "trans_num", "left_anti"), UNMATCHED_TABLE)
    versions.switch_to(spark, new.root, "reports applied")


def single_payments(rows: DataFrame) -> DataFrame:
    """Each payment once, with a boolean ``fraud``.

    Rows that differ at most in ``distance``, ``age`` and label are one
    payment, fraudulent if any of them is.
    """
    payment = [c for c in ENRICHED_COLUMNS if c not in ("distance", "age", "is_fraud")]
    return rows.groupBy(*payment).agg(F.coalesce(F.max(F.col("is_fraud") == 1), F.lit(False)).alias("fraud"))


def monthly_fraud(rows: DataFrame) -> DataFrame:
    """Payments and fraud per month and category.

    Categories are compared in lower case without spaces around them.
    Counting payments by month and category comes second, so a month's rows
    are added up before they meet.
    """
    amount, fraud = F.coalesce("amt", F.lit(0.0)), F.col("fraud")
    return single_payments(rows).groupBy(F.date_format("trans_time", "yyyy-MM").alias("month"),
                            F.lower(F.trim("category")).alias("category")).agg(
        F.count("*").alias("n_payments"), F.count_if(fraud).alias("n_fraud"),
        F.sum(amount).alias("amt"), F.sum(F.when(fraud, amount).otherwise(0.0)).alias("fraud_amt"))


def trace_leaks(rows: DataFrame, store: TableStore, days: int = 30) -> DataFrame:
    """Suspicion of each merchant; cards to watch or replace go to a table of the store.

    A payment is fraudulent if any of its rows is, so a card's first fraud is
    found in the few rows labelled as fraud, repeats or not.
    """
    cards = reliable_checkpoint(cards_by_merchant(single_payments(rows), days, frauds=rows.where(is_fraud())))
    store.write(cards.where("open").select("merchant", "cc_num"), EXPOSED_TABLE)
    return leak_suspicion(cards)


def threshold_costs(scored: DataFrame) -> DataFrame:
    """For every score that occurs, what alerting from it on would have caught.

    ``scored`` has ``p_fraud``, ``is_fraud`` and ``amt``.  Equal scores are
    added up first; their totals run from the highest score down.
    """
    caught = F.col("is_fraud") == 1
    by_score = scored.groupBy(F.col("p_fraud").alias("threshold")).agg(
        F.count("*").alias("n_alerts"), F.count_if(caught).alias("n_caught"),
        F.coalesce(F.sum(F.when(caught, F.col("amt"))), F.lit(0.0)).alias("caught_amt"))
    return running_totals(by_score, [], [F.desc("threshold")], ["n_alerts", "n_caught", "caught_amt"])


# --- named queries -----------------------------------------------------------

def reported_store(spark: SparkSession, tables_dir: str) -> TableStore:
    """Import the history into a fresh store and apply the reported outcomes."""
    versions = Versions(run_dir(spark, "outcomes"))
    import_version(read_table(spark, tables_dir, "card_transactions"), read_table(spark, tables_dir, "cardholders"), versions)
    apply_reports(spark, versions, read_table(spark, tables_dir, "fraud_reports"))
    return TableStore(versions.current(spark))


def job_apply_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored transactions after reported outcomes have been applied."""
    return read_stored_rows(spark, reported_store(spark, tables_dir))


def fraud_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many payments and how much money were fraudulent, per month and category."""
    return monthly_fraud(job_apply_reports(spark, tables_dir))


def job_trace_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants where card data was probably stolen, by the cards defrauded soon after paying there."""
    store = reported_store(spark, tables_dir)
    return trace_leaks(read_stored_rows(spark, store), store)


def scored_messages(spark: SparkSession, tables_dir: str, model_dir: str) -> DataFrame:
    """Live payments with the score of the saved models and their reported outcome (none: 0)."""
    model, forest = load_models(spark, model_dir)
    cardholders = read_table(spark, tables_dir, "cardholders")
    rows = stages.enriched(stages.decoded(read_table(spark, tables_dir, "transaction_messages")), cardholders, AS_OF,
                           profile=stages.scoring_profile(cardholders, model, AS_OF))
    return with_outcomes(stages.scored(rows, model, forest), read_table(spark, tables_dir, "fraud_reports"), otherwise=0.0)


def alert_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each alert threshold would have cost and caught on live traffic."""
    return threshold_costs(scored_messages(spark, tables_dir, trained_model_dir(spark, tables_dir)))
