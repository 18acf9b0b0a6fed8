"""What a watermarked streaming count emits when input arrives in given batches.

Streaming results depend on batch boundaries: a row is late only relative to
rows of earlier batches.  These functions compute, as ordinary batch jobs,
what the detector's update-mode stream emits when the rows are grouped into
micro-batches by a batch column (the minute a file arrived, or the minute of
the broker timestamp):

* the watermark of a batch is the latest event time of all earlier batches
  minus the delay;
* a row counts unless its time is null or its window ends at or before its
  batch's watermark;
* after each batch, every (window, ip) that gained a counted row emits its
  running total if it is above the threshold.

This lets a team audit a stream (which rows were dropped, what the alert
table received) over months of history without running thousands of
micro-batches.  The batch table has one row per batch, so its ordered scan
stays small however much data each batch holds.

A stream that takes many of these batches in one trigger uses the same rules: it adds
what earlier triggers counted as one more batch, :data:`BEFORE`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodsense.config import ALERT_THRESHOLD

WATERMARK_DELAY_MICROS = 500_000
#: The batch that stands for everything counted before; it comes ahead of all others.
BEFORE = -1


def minute_batches(ts_col: str) -> F.Column:
    """Batch key: the UTC minute of a timestamp column (epoch microseconds)."""
    return F.floor(F.unix_micros(F.col(ts_col)) / 60_000_000)


def batch_watermarks(rows: DataFrame, delay_micros: int = WATERMARK_DELAY_MICROS) -> DataFrame:
    """Per batch: the watermark in force while it runs (null for the first batches)."""
    per_batch = rows.groupBy("batch").agg(
        F.max(F.unix_micros("event_datetime")).alias("batch_max")
    )
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(
        "batch",
        F.timestamp_micros(F.max("batch_max").over(earlier) - delay_micros).alias("watermark"),
    )


def with_lateness(rows: DataFrame, window_seconds: int = 60,
                  delay_micros: int = WATERMARK_DELAY_MICROS) -> DataFrame:
    """Add ``start``, ``end``, ``watermark`` and ``counted`` to rows with a ``batch``.

    ``rows`` needs ``batch``, ``ip`` and ``event_datetime``.
    """
    wm = batch_watermarks(rows, delay_micros)
    secs = window_seconds
    start = F.timestamp_seconds(F.floor(F.unix_micros("event_datetime") / (secs * 1_000_000)) * secs)
    end = F.timestamp_seconds(F.unix_seconds(F.col("start")) + secs)
    joined = rows.join(wm, "batch", "left").withColumn("start", start).withColumn("end", end)
    counted = F.col("event_datetime").isNotNull() & (
        F.col("watermark").isNull() | (F.col("end") > F.col("watermark"))
    )
    return joined.withColumn("counted", counted)


def window_counts_per_batch(rows: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Timed rows folded to (batch, window, ip): count and latest event time.

    Whether a row is late depends only on its window and its batch, so the
    decision can be made on these folded rows; the input is read once and
    shuffled only after map-side aggregation.
    """
    secs = window_seconds
    start = F.timestamp_seconds(F.floor(F.unix_micros("event_datetime") / (secs * 1_000_000)) * secs)
    return (
        rows.where(F.col("event_datetime").isNotNull())
        .groupBy("batch", start.alias("start"), "ip")
        .agg(F.count(F.lit(1)).alias("n"), F.max(F.unix_micros("event_datetime")).alias("tmax"))
    )


def _gains(rows: DataFrame, window_seconds: int, delay_micros: int) -> DataFrame:
    return counted_gains(window_counts_per_batch(rows, window_seconds), window_seconds, delay_micros)


def counted_gains(folded: DataFrame, window_seconds: int = 60, delay_micros: int = WATERMARK_DELAY_MICROS) -> DataFrame:
    """What each batch adds to a (window, ip), late rows left out; ``folded`` is from window_counts_per_batch."""
    per_batch = folded.groupBy("batch").agg(F.max("tmax").alias("batch_max"))
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    wm = per_batch.select(
        "batch", (F.max("batch_max").over(earlier) - delay_micros).alias("wm_micros")
    )
    end = F.timestamp_seconds(F.unix_seconds("start") + window_seconds)
    counted = F.col("wm_micros").isNull() | (F.unix_micros("end") > F.col("wm_micros"))
    return (
        folded.join(wm, "batch", "left")
        .withColumn("end", end)
        .where(counted)
        .select("start", "end", "ip", "batch", F.col("n").alias("gained"), "tmax")
    )


def running_totals(gains: DataFrame) -> DataFrame:
    """Add ``count``: what the (window, ip) has after the batch."""
    so_far = Window.partitionBy("start", "ip").orderBy("batch").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return gains.withColumn("count", F.sum("gained").over(so_far))


def replay_changelog(rows: DataFrame, threshold: int = ALERT_THRESHOLD, window_seconds: int = 60,
                     delay_micros: int = WATERMARK_DELAY_MICROS) -> DataFrame:
    """Rows the update-mode stream emits over all batches: start, end, ip, count.

    A (window, ip) recurs with a rising count when several batches add to it.
    """
    totals = running_totals(_gains(rows, window_seconds, delay_micros))
    return totals.where(F.col("count") > threshold).select("start", "end", "ip", "count")


def replay_first_alerts(rows: DataFrame, threshold: int = ALERT_THRESHOLD, window_seconds: int = 60,
                        delay_micros: int = WATERMARK_DELAY_MICROS) -> DataFrame:
    """For each alerted (window, ip): the batch whose trigger first reported it.

    Output: start, end, ip, batch, count (the running total first reported).
    """
    totals = running_totals(_gains(rows, window_seconds, delay_micros)).where(F.col("count") > threshold)
    first = totals.groupBy("start", "end", "ip").agg(
        F.min_by(F.struct("batch", "count"), F.col("batch")).alias("first")
    )
    return first.select("start", "end", "ip", F.col("first.batch").alias("batch"),
                        F.col("first.count").alias("count"))


def replay_final_counts(rows: DataFrame, window_seconds: int = 60,
                        delay_micros: int = WATERMARK_DELAY_MICROS) -> DataFrame:
    """Counted rows per (window, ip) over all batches: start, end, ip, count."""
    gains = _gains(rows, window_seconds, delay_micros)
    return gains.groupBy("start", "end", "ip").agg(F.sum("gained").alias("count"))


def replay_late_rows(rows: DataFrame, window_seconds: int = 60,
                     delay_micros: int = WATERMARK_DELAY_MICROS) -> DataFrame:
    """Rows with a time that the watermark drops, with their batch's watermark."""
    marked = with_lateness(rows, window_seconds, delay_micros)
    return marked.where(F.col("event_datetime").isNotNull() & ~F.col("counted"))
