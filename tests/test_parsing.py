"""Line parsing edge cases: months, offsets, clients, short and broken lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from floodsense.functions import logline as L
from floodsense.operators import parse as P

# Made-up log lines for the test; many are deliberately broken.
BASE = '192.0.2.1 - - [25/May/2015:23:11:53 +0000] "GET / HTTP/1.1" 200 512'
T0 = dt.datetime(2015, 5, 25, 23, 11, 53)

CASES = [
    (BASE, "192.0.2.1", T0),
    (BASE.replace("May", "Jun"), "192.0.2.1", dt.datetime(2015, 6, 25, 23, 11, 53)),
    (BASE.replace("May", "June"), "192.0.2.1", dt.datetime(2015, 6, 25, 23, 11, 53)),
    (BASE.replace("+0000", "-0500"), "192.0.2.1", T0),
    (BASE.replace("192.0.2.1", "2001:db8::1"), "2001:db8::1", T0),
    (BASE.replace("192.0.2.1", "host.example"), "host.example", T0),
    (BASE.replace("192.0.2.1", "999.1.1.1"), "999.1.1.1", T0),
    (BASE.replace("192.0.2.1", "o'brien"), "o'brien", T0),
    (BASE.replace("May", "Foo"), "192.0.2.1", None),
    (BASE.replace("May", "may"), "192.0.2.1", T0),
    (BASE.replace("25/May", "5/May"), "192.0.2.1", dt.datetime(2015, 5, 5, 23, 11, 53)),
    (BASE.replace("25/May", "31/April"), "192.0.2.1", None),
    (" " + BASE, "", None),
    ("garbage", "garbage", None),
    ("", "", None),
    (BASE.replace("25/May/2015", "29/Feb/2026"), "192.0.2.1", None),
    (BASE.replace("25/May/2015", "28/FEBRUARY/2026"), "192.0.2.1", dt.datetime(2026, 2, 28, 23, 11, 53)),
    (BASE.replace("192.0.2.1 -", "192.0.2.1  -"), "192.0.2.1", None),
    (BASE.replace("May", "Sept"), "192.0.2.1", None),
]


def test_client_and_event_time(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(CASES)], "i INT, value STRING")
    got = {r["i"]: r for r in P.parse_requests(df).collect()}
    for i, (_, ip, ts) in enumerate(CASES):
        assert got[i]["ip"] == ip, (i, CASES[i][0])
        assert got[i]["event_datetime"] == ts, (i, CASES[i][0], got[i]["event_datetime"])


def test_all_months_both_spellings(spark):
    rows = []
    for m, (full, short) in enumerate(zip(L.FULL_MONTH_NAMES, L.SHORT_MONTH_NAMES), start=1):
        for word in (full, short, full.upper(), short.lower()):
            rows.append((m, f"10/{word}/2024:01:02:03"))
    df = spark.createDataFrame(rows, "m INT, tt STRING").select("m", L.event_time("tt").alias("t"))
    for r in df.collect():
        assert r["t"] == dt.datetime(2024, r["m"], 10, 1, 2, 3)


def test_full_month_rule_is_case_sensitive(spark):
    rows = [("1/March/2026:00:00:00",), ("1/march/2026:00:00:00",), ("1/Mar/2026:00:00:00",),
            ("25/May/2015:23:11:53",)]
    df = spark.createDataFrame(rows, "tt STRING")
    got = [r[0] for r in df.select(L.event_time_full_month("tt")).collect()]
    assert got == [dt.datetime(2026, 3, 1), None, None, T0]


def test_time_does_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(BASE,)], "value STRING")
        epoch = P.parse_requests(df).select(F.unix_seconds("event_datetime")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert epoch == int(T0.replace(tzinfo=dt.timezone.utc).timestamp())


@pytest.mark.parametrize(
    "zone,expected",
    [("-0500", dt.datetime(2015, 5, 26, 4, 11, 53)), ("+0100", dt.datetime(2015, 5, 25, 22, 11, 53)),
     ("+0000", T0), ("junk", None), ("+5", None)],
)
def test_offset_applied(spark, zone, expected):
    df = spark.createDataFrame([(BASE.replace("+0000", zone),)], "value STRING")
    assert P.parse_requests_utc(df).first()["event_datetime_utc"] == expected


def test_request_fields_on_short_lines(spark):
    rows = [("a b c [d e",), (" x y z [w",), ("",), ("abc",), ("a  b c [t",), ("a b c",)]
    df = spark.createDataFrame(rows, "value STRING")
    got = [(r["ip"], r["time_text"]) for r in P.request_fields(df).collect()]
    assert got == [("a", "d"), ("", ""), ("", None), ("abc", None), ("a", ""), ("a", None)]


def test_pattern_filters(spark):
    rows = [(BASE,), ("",), ("host.example - -",), ("999.10.0.1 x",), ("10.0.0.1\tx",), (None,)]
    df = spark.createDataFrame(rows, "value STRING")
    assert P.pattern_filter(df).count() == 5
    assert [r[0] for r in P.strict_ipv4_filter(df).collect()] == [BASE, "10.0.0.1\tx"]


def test_client_kind_and_subnet(spark):
    rows = [("",), ("10.0.0.1",), ("010.000.0.1",), ("2001:db8::1",), ("host-1.example",),
            ("999.1.1.1",), ("o'neil-gw.example",), ("[::1]",), ("1.2.3",)]
    df = spark.createDataFrame(rows, "ip STRING")
    got = [(r[0], r[1]) for r in df.select(L.client_kind("ip"), L.ipv4_subnet24("ip")).collect()]
    assert got == [("empty", None), ("ipv4", "10.0.0.0/24"), ("ipv4", "10.0.0.0/24"), ("ipv6", None),
                   ("hostname", None), ("other", None), ("other", None), ("other", None),
                   ("other", None)]


def test_status_and_request_text(spark):
    rows = [(BASE,), ('x - - [t z] "GET /a HTTP/1.1" 404 1 "-" "agent"',), ("no quotes 200 ",), ('one " 500 ',)]
    df = spark.createDataFrame(rows, "value STRING")
    got = [(r[0], r[1]) for r in df.select(L.status_code("value"), L.request_text("value")).collect()]
    assert got == [("200", "GET / HTTP/1.1"), ("404", "GET /a HTTP/1.1"), (None, None), ("500", None)]
