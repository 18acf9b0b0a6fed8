"""Heavy hitters and the classifier against brute force and held-out labels."""

import datetime as dt
import os
import random

import pytest

from pyspark.sql import functions as F

from floodsense.operators.classifier import score_windows
from floodsense.operators.sketches import heavy_hitters


@pytest.mark.parametrize("fan_in", [64, 2])
def test_heavy_hitters_match_exact_counts(spark, fan_in):
    rng = random.Random(7)
    rows = []
    for i in range(20000):
        r = rng.random()
        ip = "hot" if r < 0.3 else ("warm" if r < 0.32 else f"c{rng.randrange(5000)}")
        rows.append((ip, dt.datetime(2026, 3, 1, 0, i % 60)))
    rows.append(("éé", dt.datetime(2026, 3, 1)))
    df = spark.createDataFrame(rows, "ip STRING, event_datetime TIMESTAMP").repartition(7)
    exact = {r["ip"]: r["count"] for r in df.groupBy("ip").count().collect()}
    n = len(rows)
    # A small summary (k=200) forces trimming, so the bound is exercised.
    got = {r["ip"]: r["est_requests"] for r in heavy_hitters(df, 0.01, counters=200, fan_in=fan_in).collect()}
    for ip, c in exact.items():
        if c >= 0.01 * n:
            assert ip in got
    for ip, est in got.items():
        assert exact[ip] - n / 200 <= est <= exact[ip]
        assert exact[ip] >= (0.01 - 1 / 200) * n


def test_classifier_scores_every_window_and_ranks_floods_first(spark):
    # Made-up floods and crawls for the test.
    rng = random.Random(3)
    rows, labels = [], []
    base = dt.datetime(2026, 3, 1)
    for m in range(40):
        start = base + dt.timedelta(minutes=m)
        flood = m % 2 == 0
        ip = f"10.0.0.{m}"
        n = rng.randrange(120, 300)
        for j in range(n):
            path = "/login" if flood else f"/p/{j}"
            agent = "loadhammer/0.9" if flood else "CrawlyBot/2.0"
            rows.append((f'{ip} - - [x] "GET {path} HTTP/1.1" 200 10 "-" "{agent}"', ip,
                         start + dt.timedelta(seconds=j % 60)))
        labels.append((ip, start, flood))
    req = spark.createDataFrame(rows, "value STRING, ip STRING, event_datetime TIMESTAMP")
    lab = spark.createDataFrame(labels, "ip STRING, window_start TIMESTAMP, is_attack BOOLEAN")
    scored = score_windows(req, lab).join(
        lab.withColumnRenamed("window_start", "start"), ["ip", "start"]
    ).collect()
    assert len(scored) == 40
    pos = [r["score"] for r in scored if r["is_attack"]]
    neg = [r["score"] for r in scored if not r["is_attack"]]
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert auc >= 0.85
    assert all(0.0 <= r["score"] <= 1.0 for r in scored)
    assert score_windows(req, lab).select("ip", "start").distinct().count() == 40
    assert req.select(F.window("event_datetime", "1 minute")).distinct().count() == 40


@pytest.mark.parametrize("n_labels", [0, 1, 6])
def test_classifier_never_uses_a_windows_own_label(spark, n_labels):
    start = dt.datetime(2026, 3, 1)
    rows = [(f'c{i} - - [x] "GET /{j % (i + 1)} HTTP/1.1" 200 10 "-" "a"', f"c{i}", start)
            for i in range(8) for j in range(30 + 10 * i)]
    req = spark.createDataFrame(rows, "value STRING, ip STRING, event_datetime TIMESTAMP")

    def scores(first):
        labels = [(f"c{i}", start, first if i == 0 else i % 2 == 0) for i in range(n_labels)]
        lab = spark.createDataFrame(labels, "ip STRING, window_start TIMESTAMP, is_attack BOOLEAN")
        return {r["ip"]: r["score"] for r in score_windows(req, lab).collect()}

    one, other = scores(True), scores(False)
    assert len(one) == 8
    assert one["c0"] == pytest.approx(other["c0"], abs=1e-9)
    assert (one["c7"] != other["c7"]) == (n_labels > 0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_topic_heavy_hitters_against_exact_counts(spark, scale):
    from floodsense.plans import topic_reports as TR

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r["ip"]: r["est_requests"] for r in TR.heavy_hitters_approx(spark, folder).collect()}
    timed = TR.topic_requests(spark, folder).where("event_datetime IS NOT NULL")
    exact = {r["ip"]: r["count"] for r in timed.groupBy("ip").count().collect()}
    n = sum(exact.values())
    assert {ip for ip, c in exact.items() if c >= 0.01 * n} <= set(got)
    for ip, est in got.items():
        assert exact[ip] >= 0.009 * n
        assert abs(est - exact[ip]) <= 0.01 * exact[ip]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_topic_classifier_held_out_auc(spark, scale):
    from floodsense.operators.verdicts import latest_labels
    from floodsense.plans import topic_reports as TR
    from floodsense.sources import tables as T

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    scored = TR.learned_flood_classifier(spark, folder)
    assert scored.count() == scored.select("ip", "start").distinct().count()
    assert scored.count() == TR.requests_per_window(spark, folder).count()
    labels = latest_labels(T.verdicts(spark, folder)).withColumnRenamed("window_start", "start")
    pairs = [(r["score"], r["is_attack"]) for r in scored.join(labels, ["ip", "start"]).collect()]
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert auc >= 0.85


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_clients_close_to_exact(spark, scale):
    from floodsense.plans import topic_reports as TR

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    approx = {r["start"]: (r["requests"], r["estimate"])
              for r in TR.approx_distinct_clients_per_minute(spark, folder).collect()}
    exact = {r["start"]: (r["requests"], r["clients"])
             for r in TR.distinct_clients_per_minute(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for k, (req, clients) in exact.items():
        a_req, est = approx[k]
        assert a_req == req
        if clients < 20:
            assert est == clients
        else:
            assert abs(est - clients) <= 0.05 * clients


def test_rate_quantiles_rank_within_tolerance(spark):
    import math
    from collections import defaultdict

    from floodsense.plans import topic_reports as TR

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    per_ip = defaultdict(list)
    for r in TR.requests_per_window(spark, folder).collect():
        per_ip[r["ip"]].append(r["count"])
    got = {r["ip"]: r for r in TR.approx_rate_quantiles(spark, folder).collect()}
    assert got.keys() == per_ip.keys()
    for ip, counts in per_ip.items():
        counts.sort()
        n = len(counts)
        assert got[ip]["active_minutes"] == n
        for q, col in ((0.5, "p50"), (0.99, "p99")):
            target, slack = math.ceil(q * n), max(1, 0.01 * n)
            ranks = [i + 1 for i, c in enumerate(counts) if c == got[ip][col]]
            assert any(abs(i - target) <= slack for i in ranks), (ip, col, counts, got[ip][col])
