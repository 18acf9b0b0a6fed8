"""Batch jobs over the shipped log files (``log_files`` listing and ``log_lines``)."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodsense.config import ALERT_THRESHOLD, WINDOW_DURATION, new_workspace
from floodsense.functions import logline as L
from floodsense.operators import analytics as A
from floodsense.operators import audit as U
from floodsense.operators import pages
from floodsense.operators import parse as P
from floodsense.functions.logline import FULL_MONTH_NAMES, STRICT_IPV4_PREFIX_PATTERN
from floodsense.operators import windows as W
from floodsense.operators.stand_ins import with_stand_ins
from floodsense.plans.sql_parts import FILE_REQUESTS
from floodsense.sources import tables as T
from floodsense.sources.alert_table import ParquetAlertTable, read_partitions

ACCESS_LOG_SCHEMA = (
    "file_name STRING, line_no BIGINT, ip STRING, user STRING, event_datetime TIMESTAMP, zone STRING, method STRING, "
    "path STRING, protocol STRING, status INT, bytes BIGINT, referer STRING, agent STRING"
)


def file_requests(
    spark: SparkSession,
    folder: str,
    full_month_only: bool = False,
    columns: tuple[str, ...] = ("file_name", "line_no", "value"),
) -> DataFrame:
    """Parsed shipped lines: ``columns`` of log_lines plus ip and event_datetime.

    Only the listed columns are read from the table (the parse step passes
    whole rows through, so pruning has to happen before it).
    """
    lines = T.log_lines(spark, folder).select(*columns)
    return P.parse_requests(lines, full_month_only=full_month_only)


def event_time(spark: SparkSession, folder: str) -> DataFrame:
    return file_requests(spark, folder).select("file_name", "line_no", "event_datetime")


def event_time_full_month_only(spark: SparkSession, folder: str) -> DataFrame:
    """Event times under the strict month rule: exact full month names only."""
    return file_requests(spark, folder, full_month_only=True).select(
        "file_name", "line_no", "event_datetime"
    )


def event_time_with_offset(spark: SparkSession, folder: str) -> DataFrame:
    return P.parse_requests_utc(T.log_lines(spark, folder).select("file_name", "line_no", "value")).select(
        "file_name", "line_no", "event_datetime_utc"
    )


def key_by_client(spark: SparkSession, folder: str) -> DataFrame:
    return P.key_by_client(T.log_lines(spark, folder).select("value"))


def strict_ipv4_filter(spark: SparkSession, folder: str) -> DataFrame:
    return P.strict_ipv4_filter(T.log_lines(spark, folder)).select("file_name", "line_no", "value")


def parse_file_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed request table of all shipped lines and return it."""
    out = new_workspace(spark, "file-requests")
    file_requests(spark, folder).select(
        "file_name", "line_no", "value", "ip", "event_datetime"
    ).write.parquet(out)
    return spark.read.parquet(out)


def file_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return W.flood_alerts(file_requests(spark, folder, columns=("value",)))


def backfill_file_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill: store every client-minute above 100 requests of the log files."""
    table = ParquetAlertTable(spark, new_workspace(spark, "backfill-alerts"))
    table.append(file_alerts(spark, folder))
    return table.read().select(*W.ALERT_COLUMNS)


def site_traffic_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return A.site_traffic(file_requests(spark, folder, columns=("value",)))


def flood_alerts_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts with event times corrected to UTC by each line's zone offset."""
    requests = P.parse_requests_utc(T.log_lines(spark, folder).select("value"))
    return W.flood_alerts(requests, time_col="event_datetime_utc")


def reference_alert_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Windows where the full-month-only rule changes the file alerts.

    ``ours`` and ``reference`` are the alert counts under each rule (null when
    that rule raises no alert); only keys where they differ are kept.
    """
    time = L.time_text("value")
    requests = P.with_computed_once(T.log_lines(spark, folder).select("value"), {
        "ip": L.client_of("value"),
        "event_datetime": L.event_time(time),
        "full_month": L.event_time_full_month(time).isNotNull(),
    })
    # A line that has a time under the strict rule has the same one under ours.
    counts = requests.groupBy(F.window("event_datetime", WINDOW_DURATION).alias("window"), "ip").agg(
        F.count("*").alias("all"), F.count_if("full_month").alias("strict")
    )
    ours, reference = (F.when(F.col(n) > ALERT_THRESHOLD, F.col(n)) for n in ("all", "strict"))
    return counts.where(~ours.eqNullSafe(reference)).select(
        "window.start", "window.end", "ip", ours.alias("ours"), reference.alias("reference")
    )


def host_flood_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Client-minutes above 100 requests on a single edge host.

    Lines are counted per (file, window, ip) before the host is joined in, so
    the join sees pre-aggregated rows and the file listing stays the small side.
    """
    requests = file_requests(spark, folder, columns=("file_name", "value"))
    per_file = W.requests_per_window(requests, keys=("file_name", "ip"))
    files = T.log_files(spark, folder).select("file_name", "host")
    per_host = (
        per_file.join(files, "file_name")
        .groupBy("host", "start", "end", "ip")
        .agg(F.sum("count").alias("count"))
    )
    return per_host.where(F.col("count") > 100).select("host", "start", "end", "ip", "count")


def quarantine_unparsable_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write parsed lines and quarantined lines (with a reason) in one pass.

    Both land in one table partitioned by ``quarantined``, so the input is read
    and parsed once; the request table is the ``false`` partition and the
    quarantine the ``true`` one.  Returns the quarantine.
    """
    out = new_workspace(spark, "parsed-lines")
    tagged = P.with_parse_reason(file_requests(spark, folder))
    tagged.withColumn("quarantined", F.col("reason") != "ok").write.partitionBy(
        "quarantined"
    ).parquet(out)
    table = read_partitions(spark, out, "file_name STRING, line_no BIGINT, value STRING, reason STRING, quarantined BOOLEAN")
    return table.where("quarantined").select("file_name", "line_no", "value", "reason")


def parse_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    tagged = P.with_parse_reason(file_requests(spark, folder, columns=("file_name", "value")))
    return U.parse_quality(T.log_files(spark, folder), tagged)


def file_ingest_manifest(spark: SparkSession, folder: str) -> DataFrame:
    lines = file_requests(spark, folder, columns=("file_name", "value"))
    return U.file_manifest(T.log_files(spark, folder), lines)


def reshipped_files(spark: SparkSession, folder: str) -> DataFrame:
    return U.reshipped_files(T.log_files(spark, folder), T.log_lines(spark, folder))


def access_log_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the shipped lines as a typed access-log table and, beside it, the lines that don't follow the format.

    One pass over the lines writes both: ``fits=true`` holds the typed table and
    ``fits=false`` the other lines unchanged (file_name, line_no, value).
    """
    out = new_workspace(spark, "access-log")
    fields = P.access_log_fields(T.log_lines(spark, folder).select("file_name", "line_no", "value"))
    other_lines = F.when(~F.col("fits"), F.col("value"))
    fields.withColumn("value", other_lines).write.partitionBy("fits").parquet(out)
    return read_partitions(spark, out, f"{ACCESS_LOG_SCHEMA}, fits BOOLEAN").where("fits").drop("fits")


def flood_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Whether floods hurt other visitors: their server-error rate in flooded and in quiet minutes, by host."""
    return A.flood_impact(file_requests(spark, folder, columns=("file_name", "value")), T.log_files(spark, folder))


def page_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily requests, visitors and bytes of every page and of all, without floods and files shipped again."""
    again = reshipped_files(spark, folder).select("file_name")
    requests = file_requests(spark, folder, columns=("file_name", "value"))
    return pages.page_traffic(requests.join(again, "file_name", "left_anti"))


def shareable_requests(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Write the timed requests of the log files with stand-ins for the clients, fit to hand to others.

    The same ``secret`` gives the same stand-ins in every run; without one, each run draws its own
    and forgets it.  The secret isn't written.
    """
    out = new_workspace(spark, "shareable-requests")
    timed = file_requests(spark, folder).where(F.col("event_datetime").isNotNull())
    hidden = with_stand_ins(timed, secret or secrets.token_hex(32))
    hidden.select("file_name", "line_no", "event_datetime", L.page("value").alias("page"), "client").write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the tables as views.

_FULL_MONTHS = ", ".join(f"'{m}'" for m in FULL_MONTH_NAMES)

EVENT_TIME_SQL = f"WITH {FILE_REQUESTS} SELECT file_name, line_no, t AS event_datetime FROM file_requests"

EVENT_TIME_FULL_MONTH_ONLY_SQL = f"""WITH {FILE_REQUESTS}
SELECT file_name, line_no,
       CASE WHEN split_part(tt, '/', 2) IN ({_FULL_MONTHS}) THEN t END AS event_datetime
FROM file_requests"""

_ZONED = f"""WITH {FILE_REQUESTS}, zoned AS (
  SELECT *, regexp_extract(zone_token, '^([+-][0-9]{{4}})\\]?$', 1) AS z FROM file_requests),
utc AS (
  SELECT *, CASE WHEN z <> '' AND CAST(substr(z, 4, 2) AS INTEGER) < 60
                 AND CAST(substr(z, 2, 2) AS INTEGER) * 60 + CAST(substr(z, 4, 2) AS INTEGER) <= 1080
    THEN t - (CASE WHEN substr(z, 1, 1) = '-' THEN -1 ELSE 1 END)
             * (CAST(substr(z, 2, 2) AS INTEGER) * 60 + CAST(substr(z, 4, 2) AS INTEGER)) * INTERVAL 1 MINUTE
    END AS t_utc
  FROM zoned)"""

EVENT_TIME_WITH_OFFSET_SQL = f"{_ZONED} SELECT file_name, line_no, t_utc AS event_datetime_utc FROM utc"

FLOOD_ALERTS_UTC_SQL = f"""{_ZONED}
SELECT date_trunc('minute', t_utc) AS "start", date_trunc('minute', t_utc) + INTERVAL 1 MINUTE AS "end",
       ip, count(*) AS "count"
FROM utc WHERE t_utc IS NOT NULL GROUP BY ALL HAVING count(*) > 100"""

KEY_BY_CLIENT_SQL = "SELECT split_part(value, ' ', 1) AS key, value FROM log_lines"

STRICT_IPV4_FILTER_SQL = f"""SELECT file_name, line_no, value FROM log_lines
WHERE regexp_matches(value, '{STRICT_IPV4_PREFIX_PATTERN}')"""

PARSE_FILE_REQUESTS_SQL = f"""WITH {FILE_REQUESTS}
SELECT file_name, line_no, value, ip, t AS event_datetime FROM file_requests"""

BACKFILL_FILE_ALERTS_SQL = f"WITH {FILE_REQUESTS} SELECT * FROM file_alerts"

SITE_TRAFFIC_PER_MINUTE_SQL = f"""WITH {FILE_REQUESTS}, st AS (
  SELECT "start", nullif(regexp_extract(value, '" ([0-9]{{3}}) ', 1), '') AS status FROM file_timed)
SELECT "start", count(*) AS requests,
       count(*) FILTER (WHERE status LIKE '4%') AS errors_4xx,
       count(*) FILTER (WHERE status LIKE '5%') AS errors_5xx,
       count(*) FILTER (WHERE status IS NULL) AS no_status
FROM st GROUP BY 1"""

REFERENCE_ALERT_DIFF_SQL = f"""WITH {FILE_REQUESTS}, ref_timed AS (
  SELECT *, date_trunc('minute', t) AS "start" FROM file_requests
  WHERE t IS NOT NULL AND split_part(tt, '/', 2) IN ({_FULL_MONTHS})),
ref_alerts AS (
  SELECT "start", "start" + INTERVAL 1 MINUTE AS "end", ip, count(*) AS "count"
  FROM ref_timed GROUP BY ALL HAVING count(*) > 100)
SELECT coalesce(o."start", r."start") AS "start", coalesce(o."end", r."end") AS "end",
       coalesce(o.ip, r.ip) AS ip, o."count" AS ours, r."count" AS reference
FROM file_alerts o FULL JOIN ref_alerts r ON o."start" = r."start" AND o.ip = r.ip
WHERE o."count" IS DISTINCT FROM r."count\""""

HOST_FLOOD_ALERTS_SQL = f"""WITH {FILE_REQUESTS}
SELECT f.host, l."start", l."end", l.ip, count(*) AS "count"
FROM file_timed l JOIN log_files f ON l.file_name = f.file_name
GROUP BY ALL HAVING count(*) > 100"""

_REASONED = f"""WITH {FILE_REQUESTS}, reasoned AS (
  SELECT *, CASE WHEN t IS NOT NULL THEN 'ok' WHEN value = '' THEN 'empty'
                 WHEN value NOT LIKE '% % % %' THEN 'too_few_tokens' ELSE 'bad_time' END AS reason
  FROM file_requests)"""

QUARANTINE_UNPARSABLE_LINES_SQL = f"""{_REASONED}
SELECT file_name, line_no, value, reason FROM reasoned WHERE reason <> 'ok'"""

PARSE_QUALITY_REPORT_SQL = f"""{_REASONED}
SELECT f.host, r.reason, count(*) AS lines
FROM reasoned r JOIN log_files f ON r.file_name = f.file_name GROUP BY ALL"""

FILE_INGEST_MANIFEST_SQL = f"""WITH {FILE_REQUESTS}, per_file AS (
  SELECT file_name, count(*) AS lines, count(t) AS parsed, min(t) AS first_event, max(t) AS last_event
  FROM file_requests GROUP BY 1)
SELECT f.file_name, f.host, timezone('UTC', f.arrived_at) AS arrived_at,
       coalesce(p.lines, 0) AS lines, coalesce(p.parsed, 0) AS parsed, p.first_event, p.last_event,
       (epoch_us(timezone('UTC', f.arrived_at)) - epoch_us(p.last_event)) / 1e6 AS lag_seconds
FROM log_files f LEFT JOIN per_file p ON f.file_name = p.file_name"""

RESHIPPED_FILES_SQL = """WITH content AS (
  SELECT l.file_name, list(l.value ORDER BY l.line_no) AS body, count(*) AS lines,
         any_value(f.arrived_at) AS arrived_at
  FROM log_lines l JOIN log_files f ON l.file_name = f.file_name GROUP BY l.file_name),
ranked AS (
  SELECT *, first_value(file_name) OVER (PARTITION BY body ORDER BY arrived_at, file_name) AS same_as
  FROM content)
SELECT file_name, same_as, lines FROM ranked WHERE file_name <> same_as"""


ACCESS_LOG_TABLE_SQL = f"""WITH {FILE_REQUESTS}, matched AS (
  SELECT file_name, line_no, t, regexp_extract(value,
    '^([^ "]+) [^ "]+ ([^ "]+) \\[[^ "]+ ([+-][0-9]{{4}})\\] "([^ "]+) ([^"]+) ([^ "]+)" ([0-9]{{3}}) (-|[0-9]{{1,18}})( "([^"]*)" "([^"]*)")?$',
    ['ip', 'user', 'zone', 'method', 'path', 'protocol', 'status', 'bytes', 'more', 'referer', 'agent'], 's') AS m
  FROM file_requests WHERE value NOT LIKE '%' || chr(10))
SELECT file_name, line_no, m.ip AS ip, nullif(m."user", '-') AS "user", t AS event_datetime, m.zone AS zone, m.method AS method,
       m.path AS path, m.protocol AS protocol, m.status::INTEGER AS status, nullif(m.bytes, '-')::BIGINT AS bytes,
       CASE WHEN m.more <> '' THEN nullif(m.referer, '-') END AS referer, CASE WHEN m.more <> '' THEN nullif(m.agent, '-') END AS agent
FROM matched WHERE m.ip <> '' AND t IS NOT NULL"""

FLOOD_IMPACT_SQL = f"""WITH {FILE_REQUESTS}, hits AS (
  SELECT f.host, l."start", l.ip, count(*) AS n,
         count(*) FILTER (WHERE regexp_extract(l.value, '" ([0-9]{{3}}) ', 1) LIKE '5%') AS failed
  FROM file_timed l JOIN log_files f ON l.file_name = f.file_name GROUP BY ALL),
minutes AS (
  SELECT host, "start", max(n) > 100 AS flooded, coalesce(sum(n) FILTER (WHERE n <= 100), 0) AS n,
         coalesce(sum(failed) FILTER (WHERE n <= 100), 0) AS failed
  FROM hits GROUP BY ALL)
SELECT host, count(*) FILTER (WHERE flooded) AS flooded_minutes, coalesce(sum(n) FILTER (WHERE flooded), 0)::BIGINT AS flooded_requests,
       coalesce(sum(n) FILTER (WHERE NOT flooded), 0)::BIGINT AS quiet_requests,
       sum(failed) FILTER (WHERE flooded) / nullif(sum(n) FILTER (WHERE flooded), 0) AS flooded_error_rate,
       sum(failed) FILTER (WHERE NOT flooded) / nullif(sum(n) FILTER (WHERE NOT flooded), 0) AS quiet_error_rate
FROM minutes GROUP BY host"""

PAGE_TRAFFIC_REPORT_SQL = f"""WITH {FILE_REQUESTS}, again AS ({RESHIPPED_FILES_SQL}),
once AS (
  SELECT *, count(*) OVER (PARTITION BY "start", ip) AS n, split_part(split_part(split_part(value, '"', 2), ' ', 2), '?', 1) AS page,
         regexp_extract(value, '" [0-9]{{3}} ([^ ]*)', 1) AS size
  FROM file_timed WHERE file_name NOT IN (SELECT file_name FROM again)),
calm AS (
  SELECT "start"::DATE AS day, page, ip, CASE WHEN regexp_full_match(size, '[0-9]{{1,12}}') THEN size::BIGINT ELSE 0 END AS size
  FROM once WHERE n <= 100 AND page <> '' AND length(value) - length(replace(value, '"', '')) >= 2)
SELECT day, page, count(*) AS requests, count(DISTINCT ip) AS visitors, sum(size)::BIGINT AS bytes
FROM calm GROUP BY GROUPING SETS ((day, page), (day))"""
