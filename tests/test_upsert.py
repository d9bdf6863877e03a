from cardsentry.operators.upsert import latest_per_key, upsert
from cardsentry.plans.importing import read_stored_rows, run_upsert_import
from cardsentry.schemas import CUSTOMER_TABLE, TRANSACTION_SCHEMA
from cardsentry.sources.tables import TableStore

CARDHOLDER_DDL = ("cc_num string, first string, last string, gender string, street string, city string, "
                  "state string, zip string, lat double, long double, job string, dob string")


def _tx(spark, rows):
    # Made-up transactions for the test.
    full = [(c, "a", "b", t, "2024-01-05", "10:00:00", 1, "travel", "m", 5.0, 40.0, -100.0, y)
            for c, t, y in rows]
    return spark.createDataFrame(full, TRANSACTION_SCHEMA)


def _cards(spark, streets):
    return spark.createDataFrame([("4001", "A", "B", "F", s, "c", "KS", "1", 40.0, -100.0, "j", "1980-01-01")
                                  for s in streets], CARDHOLDER_DDL)


def test_latest_per_key_prefers_order_then_row(spark):
    df = spark.createDataFrame([("k", 0.0, "x"), ("k", 1.0, "a"), ("j", 0.0, "b"), ("j", 0.0, "c")],
                               "key string, label double, v string")
    got = {r.key: (r.label, r.v) for r in latest_per_key(df, ["key"], ["label"]).collect()}
    assert got == {"k": (1.0, "a"), "j": (0.0, "c")}


def test_upsert_replaces_and_keeps(spark):
    current = spark.createDataFrame([("a", 1), ("b", 2)], "key string, v int")
    incoming = spark.createDataFrame([("b", 3), ("c", 4)], "key string, v int")
    assert sorted(upsert(current, incoming, ["key"]).collect()) == [("a", 1), ("b", 3), ("c", 4)]


def test_correction_moves_a_row_between_tables(spark, scratch):
    store = TableStore(f"{scratch}/store")
    run_upsert_import(_tx(spark, [("4001", "t1", 0.0), ("4001", "t2", 0.0)]),
                      _cards(spark, ["s1", "s1"]), store, "2024-07-01")
    # A later resend marks t1 as fraud; the same rows again must add nothing.
    run_upsert_import(_tx(spark, [("4001", "t1", 0.0), ("4001", "t1", 1.0), ("4001", "t2", 0.0)]),
                      _cards(spark, ["s2"]), store, "2024-07-01")
    rows = {r.trans_num: r.is_fraud for r in read_stored_rows(spark, store).collect()}
    assert rows == {"t1": 1.0, "t2": 0.0}
    assert read_stored_rows(spark, store).count() == 2
    assert [r.street for r in store.read(spark, CUSTOMER_TABLE).collect()] == ["s2"]


def test_an_import_computes_its_rows_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    tx = _tx(spark, [("4001", f"t{i}", float(i % 2)) for i in range(10)]).mapInArrow(count, TRANSACTION_SCHEMA)
    store = TableStore(f"{scratch}/once")
    run_upsert_import(tx, _cards(spark, ["x"]), store)
    assert read.value == 10
    assert read_stored_rows(spark, store).count() == 10
