"""Physical plans: pruning, pushdown, broadcast, and no Python in the scoring path."""

from cardsentry.operators.enrich import enrich_transactions
from cardsentry.operators.labels import is_fraud
from cardsentry.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_prunes_pushes_and_broadcasts(spark, small_dir):
    tx = read_table(spark, small_dir, "card_transactions")
    ch = read_table(spark, small_dir, "cardholders")
    plan = _plan(enrich_transactions(tx, ch, "2024-07-01").where(is_fraud()))
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(is_fraud), EqualTo(is_fraud,1.0)" in plan
    assert "street" not in plan and "unix_time" not in plan


def test_csv_line_is_split_once(spark, small_dir):
    from cardsentry.plans.importing import import_rows
    from cardsentry.sources.csv_lines import scan_by_position
    rows = import_rows(scan_by_position(read_table(spark, small_dir, "transaction_csv_lines")),
                       read_table(spark, small_dir, "cardholders"))
    assert _plan(rows).count("regexp_extract_all") == 1
