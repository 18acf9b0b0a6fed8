"""Jobs over the stored alert table, analyst verdicts and the topic as landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodsense.config import new_workspace
from floodsense.operators import audit as U
from floodsense.operators import verdicts as V
from floodsense.operators import windows as W
from floodsense.plans.sql_parts import TOPIC_REQUESTS
from floodsense.plans import topic_reports
from floodsense.plans.topic_reports import topic_alerts
from floodsense.sources import tables as T
from floodsense.sources.alert_table import ALERT_TABLE_COLUMNS, ParquetAlertTable, utc_day


def existing_table(spark: SparkSession, folder: str) -> ParquetAlertTable:
    """An alert table that starts with the rows of the folder's ``attacks`` table."""
    return ParquetAlertTable(spark, new_workspace(spark, "alerts")).insert(T.attacks(spark, folder))


def read_stored_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return T.attacks(spark, folder).select(*ALERT_TABLE_COLUMNS)


def alert_sink_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the topic's alerts to the existing alert table; return the table."""
    table = existing_table(spark, folder)
    table.append(topic_alerts(spark, folder))
    return table.read()


def alert_sink_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the topic's alerts into the existing table on (start, end, ip)."""
    table = existing_table(spark, folder)
    table.upsert(topic_alerts(spark, folder))
    return table.read()


def bounded_write_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Store the topic's alerts in a new table through at most five writers."""
    table = ParquetAlertTable(spark, new_workspace(spark, "alerts"), writers=5)
    table.append(topic_alerts(spark, folder))
    return table.read().select(*W.ALERT_COLUMNS)


def rebuild_alert_table(spark: SparkSession, folder: str) -> DataFrame:
    """Recovery after a detector fault: the stored alerts of every day the topic still holds are made anew.

    A day is rebuilt if some topic record arrived on it.  Older days, and rows
    without a start, stay as they were.
    """
    table = existing_table(spark, folder)
    days = T.topic_records(spark, folder).select(utc_day("timestamp").alias("day"))
    table.replace_days(days, topic_alerts(spark, folder))
    return table.read()


def compact_stored_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the alert changelog folded to one row per window and client."""
    out = new_workspace(spark, "compacted-alerts")
    U.compact_alerts(T.attacks(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def verdict_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return V.verdict_conflicts(T.verdicts(spark, folder))


def alert_rule_precision(spark: SparkSession, folder: str) -> DataFrame:
    labels = V.latest_labels(T.verdicts(spark, folder))
    return V.rule_precision(topic_alerts(spark, folder), labels)


def alert_threshold_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of the per-minute count rule at thresholds 50 to 1000."""
    labels = V.latest_labels(T.verdicts(spark, folder))
    counts = topic_reports.topic_minute_counts(spark, folder)
    return V.threshold_scores(counts, labels, (50, 100, 200, 500, 1000))


def dedup_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the topic with landing copies removed and return it."""
    out = new_workspace(spark, "topic-dedup")
    U.dedup_records(T.topic_records(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def topic_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    return U.topic_partition_summary(T.topic_records(spark, folder))


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the tables as views.

READ_STORED_ALERTS_SQL = """SELECT attack_id, timezone('UTC', "start") AS "start", timezone('UTC', "end") AS "end",
       ip, "count" FROM attacks"""

BOUNDED_WRITE_FANOUT_SQL = f"WITH {TOPIC_REQUESTS} SELECT * FROM alerts"

COMPACT_STORED_ALERTS_SQL = """SELECT timezone('UTC', "start") AS "start", timezone('UTC', "end") AS "end", ip,
       max("count") AS "count", count(*) AS "rows", min(attack_id) AS first_attack_id
FROM attacks GROUP BY ALL"""

_LATEST_VERDICT = """ranked_verdicts AS (
  SELECT *, row_number() OVER (PARTITION BY ip, window_start ORDER BY decided_at DESC, verdict_id DESC) AS rk
  FROM verdicts)"""

VERDICT_CONFLICTS_SQL = f"""WITH {_LATEST_VERDICT}
SELECT ip, timezone('UTC', window_start) AS window_start, count(*) AS reviews,
       count(*) FILTER (WHERE is_attack) AS attack_votes,
       count(*) FILTER (WHERE NOT is_attack) AS benign_votes,
       count(*) FILTER (WHERE is_attack IS NULL) AS undecided,
       any_value(is_attack) FILTER (WHERE rk = 1) AS latest
FROM ranked_verdicts GROUP BY ip, window_start HAVING count(*) >= 2"""

ALERT_RULE_PRECISION_SQL = f"""WITH {TOPIC_REQUESTS}, {_LATEST_VERDICT},
labels AS (
  SELECT ip, timezone('UTC', window_start) AS window_start, is_attack FROM ranked_verdicts
  WHERE rk = 1 AND is_attack IS NOT NULL),
scored AS (
  SELECT l.is_attack AS actual, a.ip IS NOT NULL AS pred
  FROM labels l LEFT JOIN alerts a ON l.ip = a.ip AND l.window_start = a."start"),
c AS (
  SELECT count(*) AS labelled,
         count(*) FILTER (WHERE pred AND actual) AS tp, count(*) FILTER (WHERE pred AND NOT actual) AS fp,
         count(*) FILTER (WHERE NOT pred AND actual) AS fn, count(*) FILTER (WHERE NOT pred AND NOT actual) AS tn
  FROM scored)
SELECT labelled, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c"""

ALERT_THRESHOLD_SCORES_SQL = f"""WITH {TOPIC_REQUESTS}, {_LATEST_VERDICT},
labels AS (
  SELECT ip, timezone('UTC', window_start) AS window_start, is_attack FROM ranked_verdicts
  WHERE rk = 1 AND is_attack IS NOT NULL),
scored AS (
  SELECT l.is_attack AS actual, coalesce(m."count", 0) AS n, th.threshold
  FROM labels l LEFT JOIN minute_counts m ON l.ip = m.ip AND l.window_start = m."start",
       (VALUES (50), (100), (200), (500), (1000)) th(threshold)),
c AS (
  SELECT threshold, count(*) AS labelled,
         count(*) FILTER (WHERE n > threshold AND actual) AS tp,
         count(*) FILTER (WHERE n > threshold AND NOT actual) AS fp,
         count(*) FILTER (WHERE n <= threshold AND actual) AS fn,
         count(*) FILTER (WHERE n <= threshold AND NOT actual) AS tn
  FROM scored GROUP BY threshold)
SELECT CAST(threshold AS INTEGER) AS threshold, labelled, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c"""

DEDUP_TOPIC_RECORDS_SQL = """SELECT DISTINCT key, value, topic, "partition", "offset",
       timezone('UTC', "timestamp") AS "timestamp", timestampType FROM topic_records"""

TOPIC_PARTITION_SUMMARY_SQL = """WITH per_offset AS (
  SELECT topic, "partition", "offset", count(*) AS copies, bool_or(key IS NULL) AS null_key,
         bool_or(value IS NULL) AS null_value, min("timestamp") AS first_ts, max("timestamp") AS last_ts
  FROM topic_records GROUP BY ALL)
SELECT topic, "partition", sum(copies)::BIGINT AS landed_rows, count(*) AS records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE null_key) AS null_keys, count(*) FILTER (WHERE null_value) AS null_values,
       timezone('UTC', min(first_ts)) AS first_timestamp, timezone('UTC', max(last_ts)) AS last_timestamp
FROM per_offset GROUP BY topic, "partition\""""
