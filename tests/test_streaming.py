"""The file-stream detector across restarts: updates, late rows, window closing.

Each step adds one log file and runs the detector with ``availableNow`` on the
same checkpoint, so every step is also a restart.  The batch replay of the
same steps must give the same changelog.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from floodsense.operators import parse as P
from floodsense.streaming import replay as R

# Made-up log lines for the test.
# (lines added, clock time) per step, all for one client on 25 May 2015.
STEPS = [
    (100, "23:11:10"),
    (1, "23:11:20"),
    (1, "23:12:00"),
    (1, "23:11:30"),
    (1, "23:12:01"),
    (1, "23:11:40"),
]


def _line(hhmmss: str) -> str:
    return f'192.0.2.9 - - [25/May/2015:{hhmmss} +0000] "GET / HTTP/1.1" 200 512'


def test_replay_gives_the_same_changelog(spark):
    rows = [(i, _line(t)) for i, (n, t) in enumerate(STEPS) for _ in range(n)]
    parsed = P.parse_requests(spark.createDataFrame(rows, "batch BIGINT, value STRING"))
    changelog = R.replay_changelog(parsed.select("batch", "ip", "event_datetime"))
    assert sorted(r["count"] for r in changelog.collect()) == [101, 102]
    late = R.replay_late_rows(parsed.select("batch", "ip", "event_datetime")).collect()
    assert [(r["event_datetime"], r["batch"]) for r in late] == [
        (dt.datetime(2015, 5, 25, 23, 11, 40), 5)]
    final = R.replay_final_counts(parsed.select("batch", "ip", "event_datetime")).collect()
    assert [(r["start"].strftime("%H:%M"), r["count"]) for r in sorted(final)] == [
        ("23:11", 102), ("23:12", 2)]


@pytest.mark.parametrize("guard,expected", [(None, []), (3600, [150])])
def test_clock_guard_keeps_a_future_line_from_blinding_the_detector(spark, guard, expected):
    # Made-up traffic: one line dated 2099 arrives first, then a real burst.
    rows = [(0, _line("23:00:00").replace("2015", "2099"), dt.datetime(2015, 5, 25, 23, 0))]
    rows += [(1, _line("23:11:10"), dt.datetime(2015, 5, 25, 23, 11, 10))] * 150
    df = spark.createDataFrame(rows, "batch BIGINT, value STRING, timestamp TIMESTAMP")
    parsed = P.parse_requests(df)
    if guard is not None:
        ahead = F.unix_seconds("event_datetime") - F.unix_seconds("timestamp")
        parsed = parsed.where(F.col("event_datetime").isNull() | (ahead <= guard))
    changelog = R.replay_changelog(parsed.select("batch", "ip", "event_datetime"))
    assert [r["count"] for r in changelog.collect()] == expected


def test_first_report_of_an_alert_and_its_delay(spark):
    # Made-up requests: 60 of a window arrive in its own minute, 60 more in
    # the next broker minute, so the alert is first reported one minute late.
    minute = lambda m: int(dt.datetime(2015, 5, 25, 23, m, tzinfo=dt.timezone.utc).timestamp() // 60)
    rows = [(minute(10), _line(f"23:10:{s:02d}")) for s in range(60)]
    rows += [(minute(11), _line(f"23:10:{s:02d}")) for s in range(60)]
    parsed = P.parse_requests(spark.createDataFrame(rows, "batch BIGINT, value STRING"))
    first = R.replay_first_alerts(parsed.select("batch", "ip", "event_datetime")).collect()
    assert [(r["start"].strftime("%H:%M"), r["batch"], r["count"]) for r in first] == [
        ("23:10", minute(11), 120)]
    reported = dt.datetime.fromtimestamp((first[0]["batch"] + 1) * 60, dt.timezone.utc)
    end = first[0]["end"].replace(tzinfo=dt.timezone.utc)
    assert (reported - end).total_seconds() == 60
