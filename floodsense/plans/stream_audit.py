"""Audits of the streaming detector computed as batch jobs over history.

The detector's output depends on how input was cut into micro-batches.  These
jobs rebuild the batches from the data (the minute each log file arrived, or
the minute of each topic record's broker timestamp) and compute what the
stream emitted or dropped; see :mod:`floodsense.streaming.replay`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodsense.operators import parse as P
from floodsense.plans.sql_parts import FILE_REQUESTS, TOPIC_REQUESTS
from floodsense.sources import tables as T
from floodsense.streaming import replay as R


def topic_batches(spark: SparkSession, folder: str, clock_guard_seconds: int | None = None) -> DataFrame:
    """Parsed topic rows with ``batch`` = the minute of the broker timestamp."""
    records = T.topic_records(spark, folder).where(F.col("value").isNotNull())
    rows = P.parse_requests(
        records.select("timestamp", F.col("value").cast("string").alias("value"))
    ).withColumn("batch", R.minute_batches("timestamp"))
    if clock_guard_seconds is not None:
        ahead = F.unix_micros("event_datetime") - F.unix_micros("timestamp")
        rows = rows.where(
            F.col("event_datetime").isNull() | (ahead <= clock_guard_seconds * 1_000_000)
        )
    return rows.select("batch", "ip", "event_datetime")


def file_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed log lines with ``batch`` = the minute their file arrived."""
    files = T.log_files(spark, folder).select(
        "file_name", R.minute_batches("arrived_at").alias("batch")
    )
    lines = P.parse_requests(T.log_lines(spark, folder).select("file_name", "line_no", "value"))
    return lines.join(files, "file_name").select(
        "file_name", "line_no", "batch", "ip", "event_datetime"
    )


def stream_topic_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Alert changelog of the detector consuming the topic minute by minute."""
    return R.replay_changelog(topic_batches(spark, folder))


def stream_clock_guard(spark: SparkSession, folder: str) -> DataFrame:
    """As the minute-by-minute changelog, ignoring lines dated over an hour ahead."""
    return R.replay_changelog(topic_batches(spark, folder, clock_guard_seconds=3600))


def alert_detection_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How long after a flood window closes the minute-trigger detector reports it.

    The topic is consumed in one-minute triggers by broker time; each alert is
    reported at the end of the trigger minute in which its running count first
    passed the threshold.  ``delay_seconds`` is that moment minus the window
    end: 0 for a flood seen in the trigger that covers its own minute, more
    when the lines reach the broker late.
    """
    first = R.replay_first_alerts(topic_batches(spark, folder))
    reported = F.timestamp_seconds((F.col("batch") + 1) * 60)
    return first.select(
        "start",
        "end",
        "ip",
        "count",
        reported.alias("reported_at"),
        (F.unix_seconds(reported) - F.unix_seconds("end")).cast("bigint").alias("delay_seconds"),
    )


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Shipped lines the file stream's watermark drops as late."""
    late = R.replay_late_rows(file_batches(spark, folder))
    return late.select("file_name", "line_no", "event_datetime", "watermark")


def file_stream_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Alert rows the file-stream detector appends, batch by arrival minute."""
    return R.replay_changelog(file_batches(spark, folder))


def file_stream_final_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counted rows per (window, ip) of the file stream after late rows are dropped."""
    return R.replay_final_counts(file_batches(spark, folder))


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the tables as views.


def _replay_sql(rows_cte: str, tail: str) -> str:
    return f"""{rows_cte},
per_batch AS (SELECT batch, max(t) AS bmax FROM batched GROUP BY batch),
wm AS (
  SELECT batch, max(bmax) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - INTERVAL 500 MILLISECOND AS watermark
  FROM per_batch),
marked AS (
  SELECT b.*, wm.watermark, date_trunc('minute', b.t) AS "start",
         b.t IS NOT NULL AND (wm.watermark IS NULL OR date_trunc('minute', b.t) + INTERVAL 1 MINUTE > wm.watermark)
           AS counted
  FROM batched b JOIN wm ON b.batch = wm.batch)
{tail}"""


_CHANGELOG_TAIL = """, gains AS (
  SELECT "start", ip, batch, count(*) AS gained FROM marked WHERE counted GROUP BY ALL),
totals AS (
  SELECT "start", ip, sum(gained) OVER (PARTITION BY "start", ip ORDER BY batch ROWS UNBOUNDED PRECEDING) AS total
  FROM gains)
SELECT "start", "start" + INTERVAL 1 MINUTE AS "end", ip, total::BIGINT AS "count" FROM totals WHERE total > 100"""

STREAM_TOPIC_UPDATES_SQL = _replay_sql(
    f"""WITH {TOPIC_REQUESTS},
batched AS (SELECT floor(epoch_us(ts) / 60000000) AS batch, ip, t FROM requests)""",
    _CHANGELOG_TAIL,
)

STREAM_CLOCK_GUARD_SQL = _replay_sql(
    f"""WITH {TOPIC_REQUESTS},
batched AS (SELECT floor(epoch_us(ts) / 60000000) AS batch, ip, t FROM requests
            WHERE t IS NULL OR epoch_us(t) - epoch_us(ts) <= 3600000000)""",
    _CHANGELOG_TAIL,
)

ALERT_DETECTION_DELAY_SQL = _replay_sql(
    f"""WITH {TOPIC_REQUESTS},
batched AS (SELECT floor(epoch_us(ts) / 60000000) AS batch, ip, t FROM requests)""",
    """, gains AS (
  SELECT "start", ip, batch, count(*) AS gained FROM marked WHERE counted GROUP BY ALL),
totals AS (
  SELECT "start", ip, batch,
         sum(gained) OVER (PARTITION BY "start", ip ORDER BY batch ROWS UNBOUNDED PRECEDING) AS total
  FROM gains),
first AS (
  SELECT "start", ip, batch, total,
         row_number() OVER (PARTITION BY "start", ip ORDER BY batch) AS rk
  FROM totals WHERE total > 100)
SELECT "start", "start" + INTERVAL 1 MINUTE AS "end", ip, total::BIGINT AS "count",
       make_timestamp(CAST((batch + 1) * 60000000 AS BIGINT)) AS reported_at,
       CAST((batch + 1) * 60 - epoch("start" + INTERVAL 1 MINUTE) AS BIGINT) AS delay_seconds
FROM first WHERE rk = 1""",
)

LATE_ROWS_REPORT_SQL = _replay_sql(
    f"""WITH {FILE_REQUESTS},
batched AS (
  SELECT l.file_name, l.line_no, l.ip, l.t,
         floor(epoch_us(timezone('UTC', f.arrived_at)) / 60000000) AS batch
  FROM file_requests l JOIN log_files f ON l.file_name = f.file_name)""",
    """SELECT file_name, line_no, t AS event_datetime, watermark FROM marked
WHERE t IS NOT NULL AND NOT counted""",
)
