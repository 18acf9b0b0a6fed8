"""Command line for the two streaming jobs and the batch backfill.

Run with spark-submit (ship the package with ``--py-files``), for example::

    spark-submit floodsense/cli.py ingest  --landing s3://logs/in  --checkpoint s3://ck/ingest  --servers broker:9092
    spark-submit floodsense/cli.py detect  --table s3://tables/attacks --checkpoint s3://ck/detect --servers broker:9092
    spark-submit floodsense/cli.py backfill --lines s3://logs/archive --table s3://tables/attacks

Without ``--servers`` the topic is the Parquet folder given by ``--topic-path``.
With ``--jdbc-url`` the alert table is the SQL table named by ``--table``.
``--option name=value``, given any number of times, is passed to the topic's
connector, for example ``--option kafka.security.protocol=SSL``.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from floodsense.config import ALERT_THRESHOLD, TOPIC_NAME, TRIGGER_INTERVAL, WATERMARK_DELAY
from floodsense.operators import parse as P
from floodsense.operators import windows as W
from floodsense.sources import logdir
from floodsense.sources.alert_table import JdbcAlertTable, ParquetAlertTable
from floodsense.streaming import jobs


def _table(spark: SparkSession, args: argparse.Namespace) -> ParquetAlertTable | JdbcAlertTable:
    if args.jdbc_url:
        return JdbcAlertTable(spark, args.jdbc_url, args.table, dict(args.jdbc_property), merge_sql=args.merge_sql)
    return ParquetAlertTable(spark, args.table)


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not name or not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not name=value")
    return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="floodsense")
    sub = parser.add_subparsers(dest="command", required=True)

    ingest = sub.add_parser("ingest", help="publish new log files to the topic, then stop")
    ingest.add_argument("--landing", required=True)
    ingest.add_argument("--checkpoint", required=True)

    detect = sub.add_parser("detect", help="run the flood detector until stopped")
    detect.add_argument("--table", required=True)
    detect.add_argument("--checkpoint", required=True)
    detect.add_argument("--mode", choices=["append", "upsert"], default="append")
    detect.add_argument("--trigger", default=TRIGGER_INTERVAL)
    detect.add_argument("--threshold", type=int, default=ALERT_THRESHOLD)
    detect.add_argument("--watermark", default=WATERMARK_DELAY)
    detect.add_argument("--clock-guard-seconds", type=int,
                        help="ignore lines dated further than this after their arrival in the topic")

    backfill = sub.add_parser("backfill", help="batch alerts over a folder of log files")
    backfill.add_argument("--lines", required=True)
    backfill.add_argument("--table", required=True)
    backfill.add_argument("--threshold", type=int, default=ALERT_THRESHOLD)

    for p in (ingest, detect):
        p.add_argument("--servers")
        p.add_argument("--topic", default=TOPIC_NAME)
        p.add_argument("--topic-path")
        p.add_argument("--option", type=_setting, action="append", default=[], metavar="NAME=VALUE")
    for p in (detect, backfill):
        p.add_argument("--jdbc-url")
        p.add_argument("--jdbc-property", type=_setting, action="append", default=[], metavar="NAME=VALUE")
        p.add_argument("--merge-sql", help="the database's keyed merge, for --mode upsert")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"floodsense-{args.command}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")

    if args.command == "ingest":
        jobs.run_to_end(jobs.ingest_access_logs(
            spark, args.landing, args.checkpoint, topic_path=args.topic_path,
            servers=args.servers, topic_name=args.topic, options=dict(args.option)))
    elif args.command == "detect":
        query = jobs.detect_floods(
            spark, _table(spark, args), args.checkpoint, topic_path=args.topic_path,
            servers=args.servers, topic_name=args.topic, mode=args.mode,
            trigger={"processingTime": args.trigger}, threshold=args.threshold,
            delay=args.watermark, clock_guard_seconds=args.clock_guard_seconds, options=dict(args.option))
        query.awaitTermination()
    else:
        requests = P.parse_requests(logdir.read_log_lines(spark, args.lines))
        _table(spark, args).append(W.flood_alerts(requests, args.threshold))
    return 0


if __name__ == "__main__":
    sys.exit(main())
