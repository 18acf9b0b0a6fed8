"""Alert table: append keeps a changelog, upsert merges by key, retries apply once."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from floodsense.config import session_conf
from floodsense.sources.alert_table import JdbcAlertTable, ParquetAlertTable

W1 = dt.datetime(2015, 5, 25, 23, 11)
W2 = dt.datetime(2015, 5, 25, 23, 12)
M = dt.timedelta(minutes=1)
SCHEMA = "start TIMESTAMP, `end` TIMESTAMP, ip STRING, count BIGINT"


@pytest.fixture
def table(spark):
    path = tempfile.mkdtemp(prefix="alerts-", dir=os.environ.get("TMPDIR", "/tmp"))
    return ParquetAlertTable(spark, path)


def alerts(spark, rows):
    return spark.createDataFrame([(s, s + M, ip, c) for s, ip, c in rows], SCHEMA)


def rows_of(table):
    return sorted((r["start"], r["ip"], r["count"]) for r in table.read().collect())


def test_append_keeps_every_row_with_new_ids(spark, table):
    table.append(alerts(spark, [(W1, "192.0.2.1", 101)]), batch_id=0)
    table.append(alerts(spark, [(W1, "192.0.2.1", 102), (W2, "o'brien", 150)]), batch_id=1)
    assert rows_of(table) == [(W1, "192.0.2.1", 101), (W1, "192.0.2.1", 102), (W2, "o'brien", 150)]
    ids = [r["attack_id"] for r in table.read().collect()]
    assert len(set(ids)) == 3


def test_retried_batch_is_applied_once(spark, table):
    batch = alerts(spark, [(W1, "192.0.2.1", 101)])
    table.append(batch, batch_id=7)
    table.append(batch, batch_id=7)
    assert len(rows_of(table)) == 1


def test_upsert_keeps_largest_count_and_ids(spark, table):
    table.append(alerts(spark, [(W1, "a", 101), (W1, "a", 120), (W2, "b", 200)]))
    before = {(r["start"], r["ip"], r["count"]): r["attack_id"] for r in table.read().collect()}
    table.upsert(alerts(spark, [(W1, "a", 110), (W2, "b", 150), (W2, "c", 300)]))
    after = table.read().collect()
    got = sorted((r["start"], r["ip"], r["count"]) for r in after)
    assert got == [(W1, "a", 110), (W1, "a", 120), (W2, "b", 200), (W2, "c", 300)]
    kept = {r["attack_id"] for r in after if r["ip"] != "c"}
    assert kept == set(before.values())
    table.upsert(alerts(spark, [(W1, "a", 110), (W2, "b", 150), (W2, "c", 300)]))
    assert sorted((r["start"], r["ip"], r["count"]) for r in table.read().collect()) == got


def test_upsert_fills_null_count(spark, table):
    existing = spark.createDataFrame([(1, W1, W1 + M, "a", None)],
                                     "attack_id BIGINT, start TIMESTAMP, `end` TIMESTAMP, ip STRING, count BIGINT")
    path = tempfile.mkdtemp(prefix="alerts-", dir=os.environ.get("TMPDIR", "/tmp"))
    t = ParquetAlertTable(spark, path).insert(existing)
    t.upsert(alerts(spark, [(W1, "a", 105)]))
    assert [(r["attack_id"], r["count"]) for r in t.read().collect()] == [(1, 105)]


def test_writes_use_at_most_five_tasks(spark, table):
    big = alerts(spark, [(W1 + i * M, f"10.0.0.{i % 250}", 101 + i) for i in range(300)])
    table.append(big.repartition(40))
    files = {}
    for folder, _, names in os.walk(table.path):
        files[folder] = sum(name.endswith(".parquet") for name in names)
    assert 1 <= max(files.values()) <= 5
    assert len(rows_of(table)) == 300


@pytest.mark.parametrize("mode", ["append", "upsert"])
def test_batches_run_again_change_nothing_and_make_no_version(spark, table, mode):
    batches = [[(W1, "a", 101)], [], [(W1, "a", 120), (W2, "b", 130)]]
    for number in (0, 1, 2, 2, 0, 1):
        table.write_batch(alerts(spark, batches[number]), number, mode, writer="stream")
    assert sorted(r["count"] for r in table.read().collect()) == ([101, 120, 130] if mode == "append" else [120, 130])
    assert sorted(tuple(r)[1:] for r in table.versions().collect()) == [(1, 0, 1, 1), (2, 2, 2, 3)]


def test_replaced_days_leave_others_alone(spark, table):
    day = dt.timedelta(days=1)
    table.append(alerts(spark, [(W1, "a", 101), (W1 + day, "b", 102), (W1 + 2 * day, "c", 103)]))
    table.upsert(alerts(spark, [(W1, "a", 111)]))
    days = spark.createDataFrame([("2015-05-25",), ("2015-05-26",), ("2015-06-01",)], "day string")
    for _ in range(2):
        table.replace_days(days, alerts(spark, [(W1, "new", 200), (W1 + 2 * day, "other day", 300)]))
        assert rows_of(table) == [(W1, "new", 200), (W1 + 2 * day, "c", 103)]


def test_two_writers_keep_separate_batch_numbers(spark, table):
    table.append(alerts(spark, [(W1, "a", 101)]), batch_id=0, writer="stream-1")
    table.append(alerts(spark, [(W2, "b", 102)]), batch_id=0, writer="stream-2")
    # A batch that is run again takes the place of what it stored before, and of nothing else.
    table.append(alerts(spark, [(W2, "b", 999)]), batch_id=0, writer="stream-2")
    assert rows_of(table) == [(W1, "a", 101), (W2, "b", 999)]


def test_upserts_from_the_same_view_double_nothing(spark, table):
    table.append(alerts(spark, [(W1, "a", 101), (W1, "b", 102)]))
    table.append(alerts(spark, [(W2, "a", 103)]))
    other = ParquetAlertTable(spark, table.path)
    before = spark.createDataFrame(table._stored().collect(), table._stored().schema)
    other._stored = lambda: before
    table.upsert(alerts(spark, [(W1, "a", 110), (W2, "c", 120)]))
    other.upsert(alerts(spark, [(W1, "a", 105), (W1, "b", 130), (W2, "c", 125)]))
    assert rows_of(table) == [(W1, "a", 110), (W1, "b", 130), (W2, "a", 103), (W2, "c", 125)]
    assert len({r["attack_id"] for r in table.read().collect()}) == 4


def test_every_merge_into_a_database_has_its_own_staging_table(spark, monkeypatch):
    written, run = [], []
    monkeypatch.setattr(DataFrameWriter, "jdbc", lambda self, url, table, **_: written.append(table))
    monkeypatch.setattr(DataFrameReader, "jdbc", lambda self, url, table, properties: run.append(properties["sessionInitStatement"]) or spark.range(1))
    table = JdbcAlertTable(spark, "jdbc:any://db.example/alerts", "attacks", merge_sql="MERGE {staging} INTO {table}")
    for _ in range(2):
        table.upsert(alerts(spark, [(W1, "a", 101)]))
    assert len(set(written)) == 2
    assert run == [s for name in written for s in (f"MERGE {name} INTO attacks", f"DROP TABLE {name}")]


def test_a_stream_batch_is_shuffled_once_to_be_written(spark, table):
    rows = alerts(spark, [(W1, "a", 101), (W1, "a", 101), (W1, "b", 150)])
    spark.sparkContext.setJobGroup(table.path, "append a batch")
    try:
        with session_conf(spark, "spark.sql.adaptive.enabled", "false"):
            table.append(rows, 7, "stream")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup(table.path) for stage in tracker.getJobInfo(job).stageIds}
    assert len(stages) == 2
    assert table.read().count() == 3
