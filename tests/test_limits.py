"""Cases at the edges: empty clients, small inputs, wide zone offsets, lone carriage returns and slow streams."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from floodsense.functions import logline
from floodsense.operators.analytics import approx_distinct_clients_per_window
from floodsense.operators.sketches import heavy_hitters
from floodsense.sources import logdir

MINUTE = dt.datetime(2026, 3, 1)


def test_an_empty_client_counts_as_a_client(spark):
    rows = spark.createDataFrame([("", MINUTE), ("a", MINUTE), ("b", MINUTE)], "ip STRING, event_datetime TIMESTAMP")
    assert round(approx_distinct_clients_per_window(rows).first()["estimate"]) == 3


def test_single_requests_are_no_heavy_hitters_in_a_small_input(spark):
    rows = [("hot", MINUTE)] * 99 + [(f"c{i}", MINUTE) for i in range(100)]
    found = heavy_hitters(spark.createDataFrame(rows, "ip STRING, event_datetime TIMESTAMP")).collect()
    assert [r["ip"] for r in found] == ["hot"]


def test_zone_offset_beyond_eighteen_hours(spark):
    line = '192.0.2.1 - - [02/May/2026:20:00:00 +1900] "GET / HTTP/1.1" 200 1'
    row = spark.createDataFrame([(line,)], "value STRING").select(F.date_format(logline.event_time_utc("value"), "dd HH:mm").alias("t")).first()
    assert row["t"] == "02 01:00"


def test_a_lone_carriage_return_stays_in_its_line(spark, tmp_path):
    (tmp_path / "a.log").write_bytes(b"one\rtwo\nthree\n")
    assert sorted(r["value"] for r in logdir.read_log_lines(spark, str(tmp_path)).collect()) == ["one\rtwo", "three"]
