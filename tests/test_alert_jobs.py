"""Appending and merging the topic's alerts into the stored alert table."""

import os
from collections import Counter

from floodsense.plans import alert_store, topic_reports
from floodsense.sources import tables as T
from tests.compare import data_dir


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_append_adds_new_ids_and_keeps_stored_rows(spark):
    folder = os.path.join(data_dir(), "odd")
    stored = _rows(T.attacks(spark, folder))
    new = _rows(topic_reports.flood_alerts(spark, folder))
    after = _rows(alert_store.alert_sink_append(spark, folder))
    stored_ids = {r["attack_id"] for r in stored}
    kept = [r for r in after if r["attack_id"] in stored_ids]
    added = [r for r in after if r["attack_id"] not in stored_ids]
    assert Counter(tuple(sorted(r.items())) for r in kept) == Counter(
        tuple(sorted(r.items())) for r in stored)
    key = lambda r: (r["start"], r["end"], r["ip"], r["count"])
    assert Counter(map(key, added)) == Counter(map(key, new))
    assert len({r["attack_id"] for r in added}) == len(added)


def test_upsert_merges_by_window_and_client(spark):
    folder = os.path.join(data_dir(), "odd")
    stored = _rows(T.attacks(spark, folder))
    new = {(r["start"], r["end"], r["ip"]): r["count"]
           for r in _rows(topic_reports.flood_alerts(spark, folder))}
    after = _rows(alert_store.alert_sink_upsert(spark, folder))
    by_id = {r["attack_id"]: r for r in after}
    for r in stored:
        got = by_id[r["attack_id"]]
        k = (r["start"], r["end"], r["ip"])
        expect = r["count"]
        if k in new and (expect is None or new[k] > expect):
            expect = new[k]
        assert got["count"] == expect and (got["start"], got["end"], got["ip"]) == k
    stored_keys = {(r["start"], r["end"], r["ip"]) for r in stored}
    inserted = [r for r in after if r["attack_id"] not in {s["attack_id"] for s in stored}]
    assert sorted((r["start"], r["ip"], r["count"]) for r in inserted) == sorted(
        (k[0], k[2], c) for k, c in new.items() if k not in stored_keys)


def test_request_table_keeps_every_record(spark):
    folder = os.path.join(data_dir(), "odd")
    table = topic_reports.parse_requests(spark, folder)
    records = T.topic_records(spark, folder)
    assert table.count() == records.where("value IS NOT NULL").count()
    timed = table.where("event_datetime IS NOT NULL").count()
    per_window = topic_reports.requests_per_window(spark, folder).groupBy().sum("count").first()[0]
    assert timed == per_window


def test_threshold_scores_agree_with_rule_precision(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    at_100 = [r for r in alert_store.alert_threshold_scores(spark, folder).collect()
              if r["threshold"] == 100]
    rule = alert_store.alert_rule_precision(spark, folder).collect()
    assert len(at_100) == 1 and len(rule) == 1
    keep = ["labelled", "tp", "fp", "fn", "tn", "precision", "recall"]
    assert [at_100[0][k] for k in keep] == [rule[0][k] for k in keep]
