"""Generated inputs: per-window counts equal a plain-Python count of the same lines."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from floodsense.functions.logline import FULL_MONTH_NAMES, SHORT_MONTH_NAMES
from floodsense.operators import parse as P
from floodsense.operators import windows as W
from floodsense.streaming import replay as R

# Generated, made-up log lines; some are cut off on purpose.
CLIENTS = ["192.0.2.1", "10.0.0.7", "host.example", "2001:db8::1", "", "o'neil"]
MONTHS = {name.lower(): i + 1 for i, name in enumerate(FULL_MONTH_NAMES)}
MONTHS.update({name.lower(): i + 1 for i, name in enumerate(SHORT_MONTH_NAMES)})

line_parts = st.tuples(
    st.sampled_from(CLIENTS),
    st.integers(min_value=1, max_value=31),
    st.sampled_from(["Feb", "February", "feb", "MAR", "March", "Foo", "Sept"]),
    st.integers(min_value=0, max_value=2),
    st.integers(min_value=0, max_value=59),
    st.booleans(),
)


def render(client, day, month, minute, second, cut):
    text = f'{client} - - [{day}/{month}/2026:10:{minute:02d}:{second:02d} +0000] "GET / HTTP/1.1" 200 5'
    return text[:12] if cut else text


def brute_force_counts(lines):
    """Count lines per (minute, client) with ordinary Python parsing."""
    out = Counter()
    for line in lines:
        tokens = line.split(" ")
        if len(tokens) < 4:
            continue
        text = tokens[3][1:]
        try:
            day, month, rest = text.split("/")
            year, hh, mm, ss = rest.split(":")
            if len(year) != 4 or not (len(hh) == len(mm) == len(ss) == 2) or len(day) > 2:
                continue
            t = dt.datetime(int(year), MONTHS[month.lower()], int(day), int(hh), int(mm), int(ss))
        except (ValueError, KeyError):
            continue
        out[(t.replace(second=0), tokens[0])] += 1
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line_parts, min_size=1, max_size=60))
def test_window_counts_match_plain_python(spark, parts):
    lines = [render(*p) for p in parts]
    df = spark.createDataFrame([(v,) for v in lines], "value STRING")
    counts = W.requests_per_window(P.parse_requests(df))
    got = Counter({(r["start"], r["ip"]): r["count"] for r in counts.collect()})
    assert got == brute_force_counts(lines)
    # Row order does not matter.
    shuffled = spark.createDataFrame([(v,) for v in reversed(lines)], "value STRING").repartition(3)
    again = Counter({(r["start"], r["ip"]): r["count"]
                     for r in W.requests_per_window(P.parse_requests(shuffled)).collect()})
    assert again == got


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line_parts, min_size=1, max_size=40))
def test_in_order_stream_ends_at_batch_counts(spark, parts):
    """Batches in event-time order have no late rows: the last update equals the batch count."""
    lines = [render(*p) for p in parts]
    df = P.parse_requests(spark.createDataFrame([(v,) for v in lines], "value STRING"))
    batched = df.select(
        F.coalesce(F.unix_seconds("event_datetime"), F.lit(0)).alias("batch"), "ip", "event_datetime"
    )
    changelog = R.replay_changelog(batched, threshold=0)
    last = {}
    for r in changelog.collect():
        key = (r["start"], r["ip"])
        last[key] = max(last.get(key, 0), r["count"])
    batch = {(r["start"], r["ip"]): r["count"] for r in W.requests_per_window(df).collect()}
    assert last == batch


def _brute_windows(lines, width, slide):
    """Count lines per (window start, client) for windows of ``width`` s every ``slide`` s."""
    out = Counter()
    for line in lines:
        tokens = line.split(" ")
        if len(tokens) < 4:
            continue
        text = tokens[3][1:]
        try:
            day, month, rest = text.split("/")
            year, hh, mm, ss = rest.split(":")
            if len(year) != 4 or not (len(hh) == len(mm) == len(ss) == 2) or len(day) > 2:
                continue
            t = dt.datetime(int(year), MONTHS[month.lower()], int(day), int(hh), int(mm), int(ss),
                            tzinfo=dt.timezone.utc)
        except (ValueError, KeyError):
            continue
        epoch = int(t.timestamp())
        first = epoch - epoch % slide
        for start in range(first - width + slide, first + 1, slide):
            out[(start, tokens[0])] += 1
    return out


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line_parts, min_size=1, max_size=60))
def test_sliding_and_multi_scale_windows_match_plain_python(spark, parts):
    lines = [render(*p) for p in parts]
    req = P.parse_requests(spark.createDataFrame([(v,) for v in lines], "value STRING"))
    sliding = {(int(r["start"].replace(tzinfo=dt.timezone.utc).timestamp()), r["ip"]): r["count"]
               for r in W.sliding_alerts(req, 60, 10, threshold=1).collect()}
    expected = {k: v for k, v in _brute_windows(lines, 60, 10).items() if v > 1}
    assert sliding == expected
    counts = W.requests_per_window(req)
    five = {(int(r["start"].replace(tzinfo=dt.timezone.utc).timestamp()), r["ip"]): r["count"]
            for r in W.multi_scale_alerts(counts, (5,), per_minute_threshold=0).collect()}
    assert five == {k: v for k, v in _brute_windows(lines, 300, 300).items() if v > 0}


replay_rows = st.lists(
    st.tuples(st.integers(0, 4), st.sampled_from(["a", "b"]), st.integers(0, 3), st.integers(0, 59)),
    min_size=1, max_size=50,
)


def _python_replay(rows, threshold):
    """Micro-batch semantics in plain Python: watermark, late rows, running totals."""
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    emitted, totals, latest = Counter(), Counter(), None
    for batch in sorted({b for b, _, _, _ in rows}):
        wm = None if latest is None else latest - dt.timedelta(milliseconds=500)
        gained = set()
        for b, ip, minute, sec in rows:
            if b != batch:
                continue
            start = base + dt.timedelta(minutes=minute)
            if wm is None or start + dt.timedelta(minutes=1) > wm:
                totals[(start, ip)] += 1
                gained.add((start, ip))
        for key in gained:
            if totals[key] > threshold:
                emitted[(key[0], key[1], totals[key])] += 1
        times = [base + dt.timedelta(minutes=m, seconds=s) for b, _, m, s in rows if b == batch]
        latest = max([latest] + times) if latest is not None else max(times)
    return emitted


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(replay_rows)
def test_replay_matches_plain_python(spark, rows):
    base = dt.datetime(2026, 3, 1)
    data = [(b, ip, base + dt.timedelta(minutes=m, seconds=s)) for b, ip, m, s in rows]
    df = spark.createDataFrame(data, "batch BIGINT, ip STRING, event_datetime TIMESTAMP")
    got = Counter((r["start"].replace(tzinfo=dt.timezone.utc), r["ip"], r["count"])
                  for r in R.replay_changelog(df, threshold=1).collect())
    assert got == _python_replay(rows, threshold=1)
