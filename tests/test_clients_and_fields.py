"""Visits, groups of attackers, the review queue's counts and the full log grammar on small made-up inputs."""

import datetime as dt
import os
import random

from floodsense.operators import parse as P
from floodsense.operators import visits
from floodsense.operators.botnets import attacker_groups, linked_groups
from floodsense.plans import alert_store, topic_reports
from floodsense.sources import tables as T
from tests.compare import data_dir

START = dt.datetime(2026, 3, 1)


def requests(spark, rows):
    """rows: (ip, seconds after the start or None, request)."""
    made = [(ip, None if s is None else START + dt.timedelta(seconds=s), f'x "{r}" y') for ip, s, r in rows]
    return spark.createDataFrame(made, "ip string, event_datetime timestamp, value string")


def test_visits_end_after_more_than_thirty_minutes(spark):
    rows = [("a", 0, "/"), ("a", 1800, "/"), ("a", 3601, "/x"), ("a", 3601, "/"), ("a", None, "/"), ("b", 5, "/")]
    got = {(r.ip, r.first_request, r.last_request, r.requests, r.distinct_requests) for r in visits.client_sessions(requests(spark, rows)).collect()}
    at = lambda s: START + dt.timedelta(seconds=s)
    assert got == {("a", at(0), at(1800), 2, 1), ("a", at(3601), at(3601), 2, 2), ("b", at(5), at(5), 1, 1)}


def test_groups_follow_long_chains(spark):
    draw = random.Random(2)
    names = [f"{draw.randrange(10**9):09}" for _ in range(400)]
    links = [(names[i], names[i + 1]) for i in range(299)] + [(names[i], names[i - i % 10]) for i in range(300, 400)]
    root = {n: n for n in names}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    got = {r["node"]: r["group"] for r in linked_groups(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {n: find(n) for n in names}


def test_clients_are_grouped_by_what_they_hammer(spark):
    rows = []
    for ip, request, times in [("b", "/1", 101), ("a", "/1", 150), ("a", "/2", 101), ("c", "/2", 101), ("d", "/2", 100), ("e", "/3", 101)]:
        rows += [(ip, i % 60, request) for i in range(times)]
    rows += [("f", i, "/1") for i in range(120)]  # over two minutes
    got = sorted(map(tuple, attacker_groups(requests(spark, rows)).collect()))
    assert got == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("e", "e", 1)]


def test_log_fields_keep_to_the_format(spark):
    fit = [
        '192.0.2.1 - - [25/May/2015:23:11:53 +0000] "GET / HTTP/1.1" 200 512',
        'host.example id o\'neil [5/march/2026:00:00:00 -0500] "GET  /a b  HTTP/1.1" 304 - "-" ""',
        '::1 - x [01/Jan/2026:00:00:00 +0100] "POST /é😀?q=%22 HTTP/2" 500 0 " r " "an agent \\x22"',
    ]
    broken = [
        "", " ", '"', fit[0] + " ", " " + fit[0], fit[0].replace(" - - ", "  - "), fit[0].replace("GET / ", "GET "), fit[0].replace("200", "20"),
        fit[0].replace("512", "1" * 19), fit[0].replace("May", "Mai"), fit[0].replace("+0000", "0000"), fit[1].replace('"-"', '"-" '), fit[2] + '"',
        fit[0] + "\n", fit[0].replace("25/", "32/"), fit[0] + ' "one"', fit[0].replace("GET / ", "GET  "),
    ]
    rows = P.access_log_fields(spark.createDataFrame([(i, v) for i, v in enumerate(fit + broken)], "line_no long, value string")).orderBy("line_no").collect()
    assert [r.fits for r in rows] == [True] * len(fit) + [False] * len(broken)
    assert rows[1].asDict() | {"value": 0} == {
        "line_no": 1, "value": 0, "fits": True, "ip": "host.example", "user": "o'neil", "event_datetime": dt.datetime(2026, 3, 5), "zone": "-0500",
        "method": "GET", "path": " /a b ", "protocol": "HTTP/1.1", "status": 304, "bytes": None, "referer": None, "agent": "",
    }
    assert (rows[2].path, rows[2].referer, rows[2].agent, rows[0].referer) == ("/é😀?q=%22", " r ", "an agent \\x22", None)


def test_signed_years_and_line_ends_are_no_times_or_addresses(spark):
    lines = ["a - - [5/May/+12015:23:11:53 +0000]", "10.0.0.1\n - - [5/May/2015:23:11:53 +0000]"]
    parsed = P.parse_requests(spark.createDataFrame([(v,) for v in lines], "value string")).collect()
    assert [r.event_datetime for r in parsed] == [None, dt.datetime(2015, 5, 5, 23, 11, 53)]
    from floodsense.functions.logline import client_kind
    kinds = spark.createDataFrame([(x + end,) for end in ("", "\n") for x in ("10.0.0.1", "::1", "a.example")], "ip string").select(client_kind("ip")).collect()
    assert [r[0] for r in kinds] == ["ipv4", "ipv6", "hostname", "other", "other", "other"]


def test_rebuilt_days_hold_the_topics_alerts(spark):
    for scale in ("odd", "sf0.01"):
        folder = os.path.join(data_dir(), scale)
        days = {r[0] for r in T.topic_records(spark, folder).selectExpr("to_date(timestamp)").distinct().collect()}
        on = lambda r: r["start"] is not None and r["start"].date() in days
        stored = [tuple(r) for r in T.attacks(spark, folder).select("attack_id", "start", "end", "ip", "count").collect() if not on(r)]
        made = [tuple(r) for r in topic_reports.flood_alerts(spark, folder).collect() if on(r)]
        after = [tuple(r) for r in alert_store.rebuild_alert_table(spark, folder).collect()]
        key = lambda r: tuple(map(str, r))
        assert sorted((r for r in after if r[1] is None or r[1].date() not in days), key=key) == sorted(stored, key=key)
        assert sorted((r[1:] for r in after if r[1] is not None and r[1].date() in days), key=key) == sorted(made, key=key)
