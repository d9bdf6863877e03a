import json
import os

import pytest
from pyspark.sql import functions as F

from cardsentry.__main__ import main
from cardsentry.plans.replay import channel_values
from cardsentry.schemas import CARDHOLDER_COLUMNS, CUSTOMER_TABLE, FRAUD_TABLE, NON_FRAUD_TABLE, TRANSACTION_COLUMNS
from cardsentry.sources.channel import Channel
from cardsentry.sources.files import read_csv_lines
from cardsentry.sources.tables import TableStore, read_table


def write_csv(rows, path):
    rows.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def test_import_train_and_publish_alerts_from_the_command_line(spark, small_dir, scratch):
    store = f"{scratch}/store"
    main(["import", "--tables", small_dir, "--store", store, "--as-of", "2024-07-01"])
    assert TableStore(store).read(spark, FRAUD_TABLE).count() > 0
    main(["train", "--store", store, "--models", f"{scratch}/models"])
    assert os.path.isdir(f"{scratch}/models/feature_model") and os.path.isdir(f"{scratch}/models/forest")

    main(["replay", "--tables", small_dir, "--channel", f"{scratch}/topic"])
    detect = ["detect", "--tables", small_dir, "--channel", f"{scratch}/topic", "--models", f"{scratch}/models",
              "--as-of", "2024-07-01", "--once"]
    main([*detect, "--alerts", f"{scratch}/rows", "--checkpoint", f"{scratch}/rows-checkpoint"])
    as_json = [*detect, "--alerts-json", "--alerts", f"{scratch}/json", "--checkpoint", f"{scratch}/json-checkpoint"]
    main(as_json)
    main(as_json)
    rows = sorted(r.trans_num for r in spark.read.parquet(f"{scratch}/rows").collect())
    published = sorted(json.loads(r.value)["trans_num"] for r in spark.read.text(f"{scratch}/json").collect())
    assert rows and published == rows


def test_import_of_csv_files_equals_that_of_tables(spark, small_dir, scratch):
    people, payments = read_table(spark, small_dir, "cardholders"), read_table(spark, small_dir, "card_transactions")
    write_csv(people.select(*CARDHOLDER_COLUMNS), f"{scratch}/people")
    write_csv(payments.select(*TRANSACTION_COLUMNS), f"{scratch}/payments")
    main(["import", "--tables", small_dir, "--store", f"{scratch}/a", "--as-of", "2024-07-01"])
    main(["import", "--transactions-csv", f"{scratch}/payments", "--cardholders-csv", f"{scratch}/people",
          "--store", f"{scratch}/b", "--store-format", "orc", "--as-of", "2024-07-01"])
    for name in (FRAUD_TABLE, NON_FRAUD_TABLE, CUSTOMER_TABLE):
        a, b = TableStore(f"{scratch}/a").read(spark, name), TableStore(f"{scratch}/b", "orc").read(spark, name)
        assert a.dtypes == b.dtypes and a.count() > 0
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_replay_of_csv_files_binds_each_by_its_header(spark, scratch):
    # Made-up files; the second has another column order.
    for name, columns in (("one", TRANSACTION_COLUMNS), ("two", TRANSACTION_COLUMNS[::-1])):
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write(",".join(columns) + "\n")
            f.writelines(",".join(f"{c} {name} {i}" for c in columns) + "\n" for i in range(300))
    main(["replay", "--csv", f"{scratch}/*.csv", "--channel", f"{scratch}/topic"])
    found = [json.loads(r.value) for r in channel_values(spark, Channel(path=f"{scratch}/topic")).collect()]
    expected = [{c: f"{c} {name} {i}" for c in TRANSACTION_COLUMNS} for name in ("one", "two") for i in range(300)]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_lines_of_a_file_read_in_blocks_keep_their_order(spark, scratch):
    with open(f"{scratch}/long.csv", "w") as f:
        f.writelines(f"{i}\n" for i in range(5000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines = read_csv_lines(spark, f"{scratch}/long.csv")
        assert lines.select("line_no.block").distinct().count() > 5
        assert [int(r.line) for r in lines.orderBy("file_name", "line_no").select(F.col("line")).collect()] == list(range(5000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("argv", [
    ["import", "--store", "s", "--transactions-csv", "t"],
    ["import", "--tables", "t"],
    ["replay", "--csv", "c", "--topic", "t"],
    ["detect", "--tables", "t", "--channel", "c", "--models", "m", "--checkpoint", "k"],
])
def test_options_that_do_not_go_together_are_refused(argv):
    with pytest.raises(SystemExit):
        main(argv)
