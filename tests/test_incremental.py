"""Jobs that take their input in steps give what one step would give."""

import datetime as dt
import os
import random
import tempfile

import pytest

from floodsense.config import session_conf
from floodsense.plans.nightly import NightlyRun
from floodsense.sources.alert_table import ParquetAlertTable
from floodsense.sources.minute_counts import MinuteCounts
from floodsense.sources.topic import KAFKA_RECORD_SCHEMA

DAY = dt.datetime(2026, 3, 1)


def folder():
    return tempfile.mkdtemp(prefix="steps-", dir=os.environ.get("TMPDIR", "/tmp"))


def line(ip, minute, zone="+0000"):
    return f'{ip} - - [01/Mar/2026:10:{minute:02}:30 {zone}] "GET / HTTP/1.1" 200 1'


def alerts_of(table):
    return sorted((r["start"], r["ip"], r["count"]) for r in table.read().collect())


def test_nightly_runs_equal_one_run_over_all_files(spark):
    # Made-up files: a flood over two of them, copies shipped on the same and on a later day, and two zones.
    bodies = {
        "a": (0, [line("x", 1)] * 70 + [line("y", 1)] * 101), "b": (1, [line("x", 1)] * 60), "a.1": (26, [line("x", 1)] * 70 + [line("y", 1)] * 101),
        "b.1": (1, [line("x", 1)] * 60), "c": (27, [line("x", 1, "-0100")] * 99 + ["garbage", ""]), "d": (50, [line("x", 1, "-0100")] * 2), "empty": (51, []),
    }
    files = spark.createDataFrame([(n, DAY + dt.timedelta(hours=h)) for n, (h, _) in bodies.items()], "file_name string, arrived_at timestamp")
    lines = spark.createDataFrame([(n, i, v) for n, (_, body) in bodies.items() for i, v in enumerate(body, 1)], "file_name string, line_no long, value string")
    at = lambda hour: dt.datetime(2026, 3, 1, hour, 1)
    stored = [(7, at(10), at(10) + dt.timedelta(minutes=1), "y", None)]
    results = []
    for runs in [["date = 1", "date = 2", "date = 3", "date = 3"], ["true"]]:
        table = ParquetAlertTable(spark, folder()).insert(spark.createDataFrame(stored, "attack_id long, start timestamp, end timestamp, ip string, count long"))
        nightly = NightlyRun(spark, folder(), table)
        for where in runs:
            nightly.run(where, files.selectExpr("*", "day(arrived_at) AS date").where(where).drop("date"), lines)
        results.append(alerts_of(table))
        assert [r["attack_id"] for r in table.read().where("ip = 'y'").collect()] == [7]
    assert results[0] == results[1] == [(at(10), "x", 130), (at(10), "y", 101), (at(11), "x", 101)]


def test_a_day_with_many_counts_is_written_by_several_tasks(spark):
    counts = MinuteCounts(spark, f"{folder()}/counts")
    minute = dt.datetime(2026, 3, 1, 12)
    many = spark.range(20000).selectExpr("uuid() AS ip", "id AS count").selectExpr(
        f"TIMESTAMP '{minute}' AS start", f"TIMESTAMP '{minute}' + INTERVAL 1 MINUTE AS end", "ip", "count")
    with session_conf(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"):
        counts.put("1", many)
    assert len(counts.read().inputFiles()) > 1
    assert counts.read().count() == 20000
