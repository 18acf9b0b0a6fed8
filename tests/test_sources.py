"""Log folders, the topic folder and the quarantine split."""

import os
import tempfile

from pyspark.sql import functions as F

from floodsense.operators import parse as P
from floodsense.sources import logdir, topic

# Made-up log lines for the test, some deliberately broken.
LINES_A = ['192.0.2.1 - - [25/May/2015:23:11:53 +0000] "GET / HTTP/1.1" 200 512', "", " lead space"]
LINES_B = ["garbage", "héllo wörld 😀 - [x", '10.0.0.1 - - [1/Jun/2015:00:00:00 +0000] "GET /a HTTP/1.1" 404 1']


def _landing(files):
    root = tempfile.mkdtemp(prefix="landing-", dir=os.environ.get("TMPDIR", "/tmp"))
    for name, lines in files.items():
        with open(os.path.join(root, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    return root


def test_read_log_lines_keeps_every_line(spark):
    root = _landing({"a.log": LINES_A, "b.log": LINES_B})
    got = sorted(r["value"] for r in logdir.read_log_lines(spark, root).collect())
    assert got == sorted(LINES_A + LINES_B)


def test_distinct_records_keeps_one_copy(spark):
    rows = [(b"k", b"v", "access-log", 0, 5, None, 0)] * 3 + [(b"k", b"v", "access-log", 0, 6, None, 0)]
    df = spark.createDataFrame(rows, topic.KAFKA_RECORD_SCHEMA)
    assert topic.distinct_records(df).count() == 2


def test_quarantine_splits_all_lines(spark):
    df = spark.createDataFrame([(v,) for v in LINES_A + LINES_B], "value STRING")
    good, bad = P.quarantine(P.parse_requests(df))
    assert good.count() + bad.count() == len(LINES_A + LINES_B)
    reasons = sorted(r["reason"] for r in bad.collect())
    assert reasons == ["bad_time", "empty", "too_few_tokens", "too_few_tokens"]


def test_many_folders_are_listed_by_few_tasks(spark):
    root = tempfile.mkdtemp()
    for number in range(60):
        os.makedirs(f"{root}/{number}")
        with open(f"{root}/{number}/access.log", "w") as file:
            file.write(f"client-{number}\n")
    spark.sparkContext.setJobGroup(root, "list many folders")
    try:
        with logdir.shared_listing(spark):
            lines = spark.read.text(f"{root}/*")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(root) for stage in tracker.getJobInfo(job).stageIds]
    assert stages
    assert max(stage.numTasks for stage in stages) <= 2 * spark.sparkContext.defaultParallelism
    assert lines.count() == 60
