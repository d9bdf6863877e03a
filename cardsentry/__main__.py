"""Command line for the four jobs, for ``spark-submit`` or ``python -m cardsentry``.

    python -m cardsentry import  (--tables DIR | --transactions-csv PATH --cardholders-csv PATH)
                                 --store DIR [--as-of 2024-07-01] [--overwrite]
    python -m cardsentry train   --store DIR --models DIR [--numeric] [--overwrite]
    python -m cardsentry replay  (--tables DIR | --csv PATH) (--channel DIR | --topic NAME --kafka HOST:PORT)
    python -m cardsentry detect  (--tables DIR | --cardholders-csv PATH)
                                 (--channel DIR | --topic NAME --kafka HOST:PORT)
                                 --models DIR --alerts DIR --checkpoint DIR [--as-of ...]
                                 [--alerts-format parquet | --alerts-json [--alerts-topic NAME]]
                                 [--trigger-seconds 5 | --once]

``--tables`` is a folder of Parquet tables (``cardholders``,
``card_transactions``, ``transaction_csv_lines``); the CSV options take a
file, a folder or a pattern instead.  ``import`` and ``train`` keep the store
in any format Spark can write (``--store-format``, ``--store-option``), for
example Cassandra.  On a cluster, set ``spark.checkpoint.dir`` to a shared
folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardsentry.plans import detection, importing, replay, training
from cardsentry.session import build_session
from cardsentry.sources.channel import Channel
from cardsentry.sources.files import read_cardholder_text_csv, read_csv_lines, read_transactions_csv
from cardsentry.sources.tables import TableStore, read_table


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _add_store(job: argparse.ArgumentParser) -> None:
    job.add_argument("--store", default="", help="folder of the stored tables; not needed by formats with a catalog")
    job.add_argument("--store-format", default="parquet", help="Spark data source of the stored tables")
    job.add_argument("--store-option", type=_setting, action="append", default=[], metavar="NAME=VALUE")


def _add_channel(job: argparse.ArgumentParser) -> None:
    place = job.add_mutually_exclusive_group(required=True)
    place.add_argument("--channel", help="folder of messages")
    place.add_argument("--topic", help="Kafka topic of messages")
    job.add_argument("--kafka", metavar="HOST:PORT", help="Kafka servers, for topics")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardsentry", description=__doc__.split("\n")[0])
    parser.add_argument("--master", default=None, help="Spark master; default: from spark-submit")
    jobs = parser.add_subparsers(dest="job", required=True)

    imp = jobs.add_parser("import", help="enrich labelled transactions and store them by label")
    imp.add_argument("--tables")
    imp.add_argument("--transactions-csv", help="labelled transactions, columns by position")
    imp.add_argument("--cardholders-csv", help="cardholder list, columns by position")
    _add_store(imp)
    imp.add_argument("--as-of", default=None, help="date ages are computed at; default today")
    imp.add_argument("--overwrite", action="store_true", help="replace the tables instead of appending")

    trn = jobs.add_parser("train", help="fit the feature model and the forest from the store")
    _add_store(trn)
    trn.add_argument("--models", required=True)
    trn.add_argument("--numeric", action="store_true", help="keep distance, amount and age as numbers")
    trn.add_argument("--overwrite", action="store_true", help="replace existing saved models")

    rep = jobs.add_parser("replay", help="publish CSV lines as transaction messages")
    lines = rep.add_mutually_exclusive_group(required=True)
    lines.add_argument("--tables")
    lines.add_argument("--csv", help="CSV files, columns by each file's header")
    _add_channel(rep)

    det = jobs.add_parser("detect", help="score the transaction channel into alerts")
    people = det.add_mutually_exclusive_group(required=True)
    people.add_argument("--tables")
    people.add_argument("--cardholders-csv")
    _add_channel(det)
    det.add_argument("--models", required=True)
    det.add_argument("--alerts", help="folder alerts are appended to")
    det.add_argument("--alerts-format", default="parquet", help="Spark sink of the alerts, such as json or console")
    det.add_argument("--alerts-json", action="store_true", help="publish alerts as JSON text messages")
    det.add_argument("--alerts-topic", help="Kafka topic for JSON alerts, instead of a folder")
    det.add_argument("--checkpoint", required=True)
    det.add_argument("--as-of", default=None)
    det.add_argument("--trigger-seconds", type=int, default=5)
    det.add_argument("--once", action="store_true", help="process what is available, then stop")
    return parser


def _channel(args: argparse.Namespace) -> Channel:
    if args.channel:
        return Channel(path=args.channel)
    return Channel(fmt="kafka", topic=args.topic, options={"kafka.bootstrap.servers": args.kafka})


def _store(args: argparse.Namespace) -> TableStore:
    return TableStore(args.store, args.store_format, dict(args.store_option))


def _check(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    """Stop with a message where options do not go together."""
    if args.job == "import" and not args.tables and not (args.transactions_csv and args.cardholders_csv):
        parser.error("import needs --tables, or both --transactions-csv and --cardholders-csv")
    if args.job in ("import", "train") and args.store_format == "parquet" and not args.store:
        parser.error("a parquet store needs --store")
    if args.job in ("replay", "detect") and not args.kafka and (args.topic or getattr(args, "alerts_topic", None)):
        parser.error("topics need --kafka")
    if args.job == "detect":
        if args.alerts_topic and not args.alerts_json:
            parser.error("--alerts-topic needs --alerts-json")
        if not args.alerts and not args.alerts_topic and (args.alerts_json or args.alerts_format != "console"):
            parser.error("detect needs --alerts, --alerts-topic or --alerts-format console")


def _start_detection(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    trigger = {"availableNow": True} if args.once else {"processingTime": f"{args.trigger_seconds} seconds"}
    cardholders = (read_cardholder_text_csv(spark, args.cardholders_csv) if args.cardholders_csv
                   else read_table(spark, args.tables, "cardholders"))
    if not args.alerts_json:
        return detection.start_detection(
            spark, _channel(args), cardholders, args.models, args.alerts, args.checkpoint, args.as_of,
            args.alerts_format, trigger, starting_offsets="earliest")
    out_format, options = "text", None
    if args.alerts_topic:
        out_format, options = "kafka", {"kafka.bootstrap.servers": args.kafka, "topic": args.alerts_topic}
    return detection.start_alert_publisher(
        spark, _channel(args), cardholders, args.models, args.alerts, args.checkpoint, args.as_of,
        out_format, options, trigger, starting_offsets="earliest")


def main(argv: list[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    _check(parser, args)
    spark = build_session(args.master)
    if args.job == "import":
        transactions = (read_transactions_csv(spark, args.transactions_csv) if args.transactions_csv
                        else read_table(spark, args.tables, "card_transactions"))
        cardholders = (read_cardholder_text_csv(spark, args.cardholders_csv) if args.cardholders_csv
                       else read_table(spark, args.tables, "cardholders"))
        importing.run_import(transactions, cardholders, _store(args), args.as_of,
                             mode="overwrite" if args.overwrite else "append")
    elif args.job == "train":
        rows = importing.read_training_rows(spark, _store(args))
        training.run_training(rows, args.models, args.numeric, args.overwrite).show()
    elif args.job == "replay":
        lines = read_csv_lines(spark, args.csv) if args.csv else read_table(spark, args.tables, "transaction_csv_lines")
        replay.run_replay(lines, _channel(args))
    else:
        _start_detection(spark, args).awaitTermination()


if __name__ == "__main__":
    main()
