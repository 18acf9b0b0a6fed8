"""Threshold and window edges of the flood count, batch and sliding."""

import datetime as dt

from floodsense.operators import analytics as A
from floodsense.operators import parse as P
from floodsense.operators import windows as W


# Made-up log lines for the test.
def line(ip: str, hhmmss: str) -> str:
    return f'{ip} - - [25/May/2015:{hhmmss} +0000] "GET / HTTP/1.1" 200 512'


def requests(spark, spec):
    rows = [(line(ip, t),) for ip, t, n in spec for _ in range(n)]
    return P.parse_requests(spark.createDataFrame(rows, "value STRING"))


SPEC = [
    ("192.0.2.1", "23:11:10", 99),
    ("192.0.2.2", "23:11:10", 100),
    ("192.0.2.3", "23:11:10", 101),
    ("192.0.2.4", "23:11:59", 100), ("192.0.2.4", "23:12:00", 100),
    ("192.0.2.5", "23:11:00", 1), ("192.0.2.5", "23:11:59", 100),
    ("192.0.2.6", "23:11:30", 101), ("192.0.2.6", "23:12:30", 102),
    ("host.example", "23:11:10", 101),
]


def test_strict_threshold_and_fixed_windows(spark):
    got = sorted((r["ip"], r["start"].strftime("%H:%M"), r["count"])
                 for r in W.flood_alerts(requests(spark, SPEC)).collect())
    assert got == [("192.0.2.3", "23:11", 101), ("192.0.2.5", "23:11", 101),
                   ("192.0.2.6", "23:11", 101), ("192.0.2.6", "23:12", 102),
                   ("host.example", "23:11", 101)]


def test_counts_sum_to_timed_rows(spark):
    req = requests(spark, SPEC + [("bad", "99:99:99", 3)])
    total = W.requests_per_window(req).groupBy().sum("count").first()[0]
    assert total == sum(n for _, _, n in SPEC)


def test_sliding_catches_split_flood(spark):
    got = {(r["ip"], r["start"].strftime("%H:%M:%S"), r["count"])
           for r in W.sliding_alerts(requests(spark, SPEC)).collect()}
    assert ("192.0.2.4", "23:11:10", 200) in got
    assert all(c > 100 for _, _, c in got)


def test_multi_scale_and_sweep(spark):
    counts = W.requests_per_window(requests(spark, SPEC))
    five = [r for r in W.multi_scale_alerts(counts, (5,)).collect()]
    # 5-minute windows need more than 500 requests: none here.
    assert five == []
    sweep = W.threshold_sweep(counts, (100, 200)).collect()
    assert sorted((r["threshold"], r["ip"]) for r in sweep) == [
        (100, "192.0.2.3"), (100, "192.0.2.5"), (100, "192.0.2.6"), (100, "192.0.2.6"),
        (100, "host.example")]


def test_episodes_merge_adjacent_windows(spark):
    alerts = W.flood_alerts(requests(spark, SPEC))
    eps = {r["ip"]: (r["windows"], r["requests"], r["peak"]) for r in A.alert_episodes(alerts).collect()}
    assert eps["192.0.2.6"] == (2, 203, 102)
    assert eps["192.0.2.3"] == (1, 101, 101)


def test_tumbling_assignment_edges(spark):
    req = requests(spark, [("a", "23:12:00", 1), ("a", "23:11:59", 1)])
    got = sorted((r["window_start"], r["window_end"]) for r in W.tumbling_assignment(req).collect())
    assert got == [(dt.datetime(2015, 5, 25, 23, 11), dt.datetime(2015, 5, 25, 23, 12)),
                   (dt.datetime(2015, 5, 25, 23, 12), dt.datetime(2015, 5, 25, 23, 13))]
