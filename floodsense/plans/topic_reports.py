"""Batch reports over the access-log topic as landed (``topic_records``).

Every job reads the folder's tables, parses each record's line once
(client = text before the first space, event time from the bracketed time
text, read as UTC) and works on the typed requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodsense.config import new_workspace
from floodsense.operators import analytics as A
from floodsense.operators import block_list as networks
from floodsense.operators import botnets, pages
from floodsense.operators import parse as P
from floodsense.operators import windows as W
from floodsense.operators.classifier import score_windows
from floodsense.operators.rate_limit import refused_requests
from floodsense.operators.sketches import heavy_hitters
from floodsense.operators.verdicts import latest_labels, review_queue
from floodsense.operators.visits import client_sessions as client_visits
from floodsense.plans.sql_parts import TOPIC_REQUESTS, is_dotted_quad
from floodsense.sources import tables as T


def topic_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Typed requests of every topic record with a value: value, ip, event_datetime."""
    return P.parse_requests(P.topic_lines(T.topic_records(spark, folder)))


def parse_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed request table of the topic (value, ip, event_datetime) and return it.

    Every record with a value gives one row; lines without a usable time keep
    a null event_datetime so they stay visible.
    """
    out = new_workspace(spark, "topic-requests")
    topic_requests(spark, folder).select("value", "ip", "event_datetime").write.parquet(out)
    return spark.read.parquet(out)


def topic_minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    return W.requests_per_window(topic_requests(spark, folder))


def topic_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return W.flood_alerts(topic_requests(spark, folder))


def flood_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every client-minute of the topic with more than 100 requests."""
    return topic_alerts(spark, folder)


def requests_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per client and minute, no threshold."""
    return topic_minute_counts(spark, folder)


def tumbling_window(spark: SparkSession, folder: str) -> DataFrame:
    """Each timed request with its minute window bounds."""
    return W.tumbling_assignment(topic_requests(spark, folder))


def messages_to_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Record values decoded to text; null values stay null."""
    return P.messages_to_lines(T.topic_records(spark, folder))


def pattern_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Lines passing the optional dotted-quad pattern: every non-null line."""
    return P.pattern_filter(P.topic_lines(T.topic_records(spark, folder)))


def request_fields(spark: SparkSession, folder: str) -> DataFrame:
    """value, ip and raw time text of each line."""
    return P.request_fields(P.topic_lines(T.topic_records(spark, folder)))


def distinct_clients_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return A.distinct_clients_per_window(topic_requests(spark, folder))


def approx_distinct_clients_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_distinct_clients_per_window(topic_requests(spark, folder))


def top_clients_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_clients_per_window(topic_minute_counts(spark, folder), k=10)


def top_clients_overall(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_clients_overall(topic_requests(spark, folder), k=20)


def client_minute_profile(spark: SparkSession, folder: str) -> DataFrame:
    return A.client_profile(A.client_minute_stats(topic_requests(spark, folder)))


def approx_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.rate_quantiles(topic_minute_counts(spark, folder))


def rate_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return A.rate_anomalies(topic_minute_counts(spark, folder))


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return A.alert_episodes(topic_alerts(spark, folder))


def daily_attack_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.daily_summary(topic_alerts(spark, folder))


def subnet_floods(spark: SparkSession, folder: str) -> DataFrame:
    return A.subnet_floods(topic_requests(spark, folder))


def alert_request_mix(spark: SparkSession, folder: str) -> DataFrame:
    requests = topic_requests(spark, folder)
    return A.alert_request_mix(requests, W.flood_alerts(requests))


def repeat_offenders(spark: SparkSession, folder: str) -> DataFrame:
    return A.repeat_offenders(topic_alerts(spark, folder), T.attacks(spark, folder))


def first_time_attackers(spark: SparkSession, folder: str) -> DataFrame:
    return A.first_time_attackers(topic_alerts(spark, folder), T.attacks(spark, folder))


def client_kind_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.client_kind_counts(topic_requests(spark, folder))


def flood_alerts_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return W.threshold_sweep(topic_minute_counts(spark, folder), (50, 100, 200, 500, 1000))


def multi_scale_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return W.multi_scale_alerts(topic_minute_counts(spark, folder), (1, 5, 15))


def sliding_window_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return W.sliding_alerts(topic_requests(spark, folder), 60, 10)


def clock_skew_report(spark: SparkSession, folder: str, max_skew_seconds: float = 3600.0) -> DataFrame:
    """Records whose line time is more than an hour away from the broker time."""
    records = T.topic_records(spark, folder).where(F.col("value").isNotNull())
    parsed = P.parse_requests(
        records.select("partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))
    )
    skew = (F.unix_micros("timestamp") - F.unix_micros("event_datetime")) / F.lit(1_000_000.0)
    return (
        parsed.where(F.col("event_datetime").isNotNull())
        .withColumn("skew_seconds", skew)
        .where(F.abs("skew_seconds") > max_skew_seconds)
        .select("partition", "offset", "ip", "event_datetime", "timestamp", "skew_seconds")
    )


def dedup_flood_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flood alerts counting each stored record once (landing copies removed)."""
    records = T.topic_records(spark, folder).where(F.col("value").isNotNull())
    lines = records.select("topic", "partition", "offset", F.col("value").cast("string").alias("value"))
    # Parse before removing copies so the shuffle carries keys and parsed
    # fields, not whole lines.
    parsed = P.parse_requests(lines).select("topic", "partition", "offset", "ip", "event_datetime")
    unique = parsed.dropDuplicates(["topic", "partition", "offset"])
    return W.flood_alerts(unique)


def client_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's visits, which end after 30 idle minutes."""
    return client_visits(topic_requests(spark, folder))


def attacker_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Flooding clients that hammer the same requests, in groups: the botnets behind single alerts."""
    return botnets.attacker_groups(topic_requests(spark, folder))


def alert_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """The topic's alerts that analysts still have to decide, with the record of each client."""
    return review_queue(topic_alerts(spark, folder), T.verdicts(spark, folder), T.attacks(spark, folder))


def page_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Floods seen from their target: minutes in which a page gets far more requests than usual."""
    return pages.page_surges(topic_requests(spark, folder))


def rate_limit_replay(spark: SparkSession, folder: str) -> DataFrame:
    """What a limit of 100 requests a minute for each client would have refused."""
    return refused_requests(topic_requests(spark, folder))


def block_list(spark: SparkSession, folder: str) -> DataFrame:
    """The fewest IPv4 networks to block that hold every hostile client and no other one."""
    return networks.block_list(networks.judged_clients(topic_requests(spark, folder), T.verdicts(spark, folder)))


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the tables as views (used to
# check the jobs above).

FLOOD_ALERTS_SQL = f"WITH {TOPIC_REQUESTS} SELECT * FROM alerts"

REQUESTS_PER_WINDOW_SQL = f"WITH {TOPIC_REQUESTS} SELECT * FROM minute_counts"

TUMBLING_WINDOW_SQL = f"""WITH {TOPIC_REQUESTS}
SELECT ip, t AS event_datetime, "start" AS window_start, "end" AS window_end FROM timed"""

DISTINCT_CLIENTS_PER_MINUTE_SQL = f"""WITH {TOPIC_REQUESTS}
SELECT "start", count(*) AS requests, count(DISTINCT ip) AS clients FROM timed GROUP BY 1"""

TOP_CLIENTS_PER_MINUTE_SQL = f"""WITH {TOPIC_REQUESTS}, ranked AS (
  SELECT "start", CAST(row_number() OVER (PARTITION BY "start" ORDER BY "count" DESC, ip ASC) AS INTEGER) AS rank,
         ip, "count" FROM minute_counts)
SELECT * FROM ranked WHERE rank <= 10"""

TOP_CLIENTS_OVERALL_SQL = f"""WITH {TOPIC_REQUESTS}, per_ip AS (
  SELECT ip, count(*) AS requests FROM timed GROUP BY ip),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY requests DESC, ip ASC) AS INTEGER) AS rank, ip, requests,
         requests / sum(requests) OVER () AS share FROM per_ip)
SELECT * FROM ranked WHERE rank <= 20"""

CLIENT_MINUTE_PROFILE_SQL = f"""WITH {TOPIC_REQUESTS}
SELECT ip, sum("count")::BIGINT AS requests, count(*) AS active_minutes, max("count") AS peak,
       count(*) FILTER (WHERE "count" > 100) AS alert_minutes,
       (SELECT min(t) FROM timed x WHERE x.ip IS NOT DISTINCT FROM m.ip) AS first_seen,
       (SELECT max(t) FROM timed x WHERE x.ip IS NOT DISTINCT FROM m.ip) AS last_seen
FROM minute_counts m GROUP BY ip"""

RATE_ANOMALIES_SQL = f"""WITH {TOPIC_REQUESTS}, stats AS (
  SELECT ip, avg("count") AS mean, stddev_pop("count") AS std, count(*) AS n FROM minute_counts GROUP BY ip)
SELECT m.ip, m."start", m."count", s.mean, s.std
FROM minute_counts m JOIN stats s ON m.ip = s.ip
WHERE s.n >= 10 AND m."count" >= 20 AND m."count" > s.mean + 4 * s.std"""

ALERT_EPISODES_SQL = f"""WITH {TOPIC_REQUESTS}, marked AS (
  SELECT *, CASE WHEN lag("end") OVER (PARTITION BY ip ORDER BY "start") = "start" THEN 0 ELSE 1 END AS new_run
  FROM alerts),
numbered AS (
  SELECT *, sum(new_run) OVER (PARTITION BY ip ORDER BY "start" ROWS UNBOUNDED PRECEDING) AS episode FROM marked)
SELECT ip, min("start") AS "start", max("end") AS "end", count(*) AS windows,
       sum("count")::BIGINT AS requests, max("count") AS peak
FROM numbered GROUP BY ip, episode"""

DAILY_ATTACK_SUMMARY_SQL = f"""WITH {TOPIC_REQUESTS}
SELECT CAST("start" AS DATE) AS day, count(*) AS alert_windows, count(DISTINCT ip) AS attackers,
       sum("count")::BIGINT AS requests, max("count") AS peak
FROM alerts GROUP BY 1"""

SUBNET_FLOODS_SQL = f"""WITH {TOPIC_REQUESTS}, quads AS (
  SELECT *, CAST(split_part(ip, '.', 1) AS INTEGER)::VARCHAR || '.' || CAST(split_part(ip, '.', 2) AS INTEGER)::VARCHAR
            || '.' || CAST(split_part(ip, '.', 3) AS INTEGER)::VARCHAR || '.0/24' AS subnet
  FROM timed WHERE {is_dotted_quad('ip')})
SELECT "start", "end", subnet, count(*) AS "count", count(DISTINCT ip) AS clients
FROM quads GROUP BY ALL HAVING count(*) > 100"""

ALERT_REQUEST_MIX_SQL = f"""WITH {TOPIC_REQUESTS}, flagged AS (
  SELECT t.*, CASE WHEN t.value LIKE '%"%"%' THEN split_part(t.value, '"', 2) END AS request
  FROM timed t JOIN alerts a ON t."start" = a."start" AND t.ip = a.ip),
per_request AS (
  SELECT "start", ip, request, count(*) AS n FROM flagged GROUP BY ALL),
top AS (
  SELECT "start", ip, request AS top_request, n AS top_n,
         row_number() OVER (PARTITION BY "start", ip ORDER BY n DESC, request ASC) AS rk
  FROM per_request WHERE request IS NOT NULL),
mix AS (
  SELECT "start", ip, count(request) AS requests FROM per_request GROUP BY ALL)
SELECT a."start", a."end", a.ip, a."count", coalesce(m.requests, 0) AS requests, t.top_request,
       t.top_n / a."count" AS top_share
FROM alerts a LEFT JOIN mix m ON a."start" = m."start" AND a.ip = m.ip
LEFT JOIN top t ON a."start" = t."start" AND a.ip = t.ip AND t.rk = 1"""

REPEAT_OFFENDERS_SQL = f"""WITH {TOPIC_REQUESTS}, both_alerts AS (
  SELECT ip, "start" FROM alerts
  UNION ALL
  SELECT ip, timezone('UTC', "start") FROM attacks WHERE "start" IS NOT NULL AND ip IS NOT NULL)
SELECT ip, count(DISTINCT CAST("start" AS DATE)) AS days, count(DISTINCT "start") AS windows,
       min("start") AS first_alert, max("start") AS last_alert
FROM both_alerts GROUP BY ip HAVING count(DISTINCT CAST("start" AS DATE)) >= 2"""

FIRST_TIME_ATTACKERS_SQL = f"""WITH {TOPIC_REQUESTS}
SELECT ip, min("start") AS first_start, count(*) AS windows, max("count") AS peak
FROM alerts WHERE ip NOT IN (SELECT ip FROM attacks WHERE ip IS NOT NULL) GROUP BY ip"""

CLIENT_KIND_COUNTS_SQL = f"""WITH {TOPIC_REQUESTS}, kinds AS (
  SELECT ip, CASE
    WHEN ip = '' THEN 'empty'
    WHEN {is_dotted_quad('ip')} THEN 'ipv4'
    WHEN length(ip) - length(replace(ip, ':', '')) >= 2 AND regexp_full_match(ip, '[0-9A-Fa-f:]+') THEN 'ipv6'
    WHEN regexp_full_match(ip, '[A-Za-z0-9.\\-]+') AND regexp_matches(ip, '[A-Za-z]') THEN 'hostname'
    ELSE 'other' END AS kind
  FROM requests WHERE value IS NOT NULL)
SELECT kind, count(*) AS requests, count(DISTINCT ip) AS clients FROM kinds GROUP BY kind"""

FLOOD_ALERTS_THRESHOLD_SWEEP_SQL = f"""WITH {TOPIC_REQUESTS}
SELECT CAST(th.threshold AS INTEGER) AS threshold, m."start", m."end", m.ip, m."count"
FROM minute_counts m JOIN (VALUES (50), (100), (200), (500), (1000)) th(threshold)
  ON m."count" > th.threshold"""

MULTI_SCALE_ALERTS_SQL = f"""WITH {TOPIC_REQUESTS}, scaled AS (
  SELECT CAST(w.m AS INTEGER) AS window_minutes,
         make_timestamp(CAST(floor(epoch_us(t) / (w.m * 60000000)) * w.m * 60000000 AS BIGINT)) AS "start", ip
  FROM timed, (VALUES (1), (5), (15)) w(m))
SELECT window_minutes, "start", "start" + window_minutes * INTERVAL 1 MINUTE AS "end", ip, count(*) AS "count"
FROM scaled GROUP BY ALL HAVING count(*) > 100 * window_minutes"""

SLIDING_WINDOW_ALERTS_SQL = f"""WITH {TOPIC_REQUESTS}, spread AS (
  SELECT make_timestamp(CAST((floor(epoch_us(t) / 10000000) - k.k) * 10000000 AS BIGINT)) AS "start", ip
  FROM timed, (VALUES (0), (1), (2), (3), (4), (5)) k(k))
SELECT "start", "start" + INTERVAL 60 SECOND AS "end", ip, count(*) AS "count"
FROM spread GROUP BY ALL HAVING count(*) > 100"""

CLOCK_SKEW_REPORT_SQL = f"""WITH {TOPIC_REQUESTS}
SELECT "partition", "offset", ip, t AS event_datetime, ts AS "timestamp",
       (epoch_us(ts) - epoch_us(t)) / 1e6 AS skew_seconds
FROM requests WHERE t IS NOT NULL AND abs(epoch_us(ts) - epoch_us(t)) > 3600 * 1e6"""

DEDUP_FLOOD_ALERTS_SQL = f"""WITH {TOPIC_REQUESTS}, uniq AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM timed)
SELECT "start", "end", ip, count(*) AS "count" FROM uniq GROUP BY ALL HAVING count(*) > 100"""


def heavy_hitters_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Clients with at least 1% of all timed topic requests, from a bounded summary."""
    return heavy_hitters(topic_requests(spark, folder), support=0.01, counters=20000)


def learned_flood_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Attack score for every client-minute of the topic, learned from verdicts."""
    labels = latest_labels(T.verdicts(spark, folder))
    return score_windows(topic_requests(spark, folder), labels)


CLIENT_SESSIONS_SQL = f"""WITH {TOPIC_REQUESTS}, gaps AS (
  -- in bytes that are not UTF-8, quotes are escapes as well
  SELECT ip, t, CASE WHEN value LIKE '%"%"%' THEN split_part(value, '"', 2)
                     WHEN value LIKE '%\\x22%\\x22%' THEN split_part(value, '\\x22', 2) END AS request,
         coalesce(t - lag(t) OVER (PARTITION BY ip ORDER BY t) > INTERVAL 30 MINUTE, true) AS opens
  FROM timed),
visits AS (
  SELECT *, sum(opens::INTEGER) OVER (PARTITION BY ip ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM gaps)
SELECT ip, min(t) AS first_request, max(t) AS last_request, count(*) AS requests, count(DISTINCT request) AS distinct_requests
FROM visits GROUP BY ip, visit"""

ALERT_REVIEW_QUEUE_SQL = f"""WITH {TOPIC_REQUESTS}, latest AS (
  SELECT ip, timezone('UTC', window_start) AS "start", is_attack,
         row_number() OVER (PARTITION BY ip, window_start ORDER BY decided_at DESC, verdict_id DESC) AS rk
  FROM verdicts)
SELECT a."start", a."end", a.ip, a."count",
       (SELECT count(*) FILTER (WHERE is_attack) FROM verdicts v WHERE v.ip = a.ip) AS attack_verdicts,
       (SELECT count(*) FILTER (WHERE NOT is_attack) FROM verdicts v WHERE v.ip = a.ip) AS benign_verdicts,
       (SELECT count(DISTINCT s."start") FROM attacks s WHERE s.ip = a.ip AND timezone('UTC', s."start") < a."start") AS stored_windows
FROM alerts a
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.rk = 1 AND l.is_attack IS NOT NULL AND l.ip = a.ip AND l."start" = a."start")"""

PAGE_SURGES_SQL = f"""WITH {TOPIC_REQUESTS}, asked AS (
  SELECT "start", ip, split_part(split_part(split_part(value, '"', 2), ' ', 2), '?', 1) AS page
  FROM timed WHERE length(value) - length(replace(value, '"', '')) >= 2),
hits AS (SELECT "start", page, ip, count(*) AS n FROM asked WHERE page <> '' GROUP BY ALL),
minutes AS (SELECT "start", page, sum(n)::BIGINT AS "count", count(*) AS clients, max(n) AS top_client_count FROM hits GROUP BY ALL),
big AS (SELECT * FROM minutes WHERE "count" > 100),
-- the sixty minutes before each big one, also those without a request
earlier AS (SELECT *, "start" - INTERVAL 1 MINUTE * unnest(range(1, 61)) AS minute FROM big),
usual AS (
  SELECT e."start", e.page, median(coalesce(m."count", 0)) AS usual
  FROM earlier e LEFT JOIN minutes m ON m.page = e.page AND m."start" = e.minute GROUP BY ALL)
SELECT "start", page, "count", usual, clients, top_client_count FROM big JOIN usual USING ("start", page) WHERE "count" > 10 * usual"""
