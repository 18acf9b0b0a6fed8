"""Event-time windows, per-window counts and the flood threshold.

Counting is a partial (map-side) plus final hash aggregate: a hot client is
collapsed to one partial row per task before the shuffle, so no salting is
needed for ``count``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodsense.config import ALERT_THRESHOLD, WINDOW_DURATION

ALERT_COLUMNS = ("start", "end", "ip", "count")


def window_start_of(time_col: Column | str, seconds: int) -> Column:
    """Epoch-aligned bucket start of ``seconds`` length (independent of time zone)."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.timestamp_seconds(F.floor(F.unix_micros(t) / (seconds * 1_000_000)) * seconds)


def requests_per_window(
    requests: DataFrame,
    duration: str = WINDOW_DURATION,
    keys: Sequence[str] = ("ip",),
    time_col: str = "event_datetime",
) -> DataFrame:
    """One row per (window, keys) with at least one timed request: start, end, keys, count.

    Rows without a time fall out (the window of a null time is null).
    Works on a watermarked stream as well as on a table.
    """
    counts = requests.groupBy(F.window(time_col, duration).alias("window"), *keys).count()
    return counts.select(
        F.col("window.start").alias("start"),
        F.col("window.end").alias("end"),
        *keys,
        "count",
    )


def over_threshold(counts: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Strict threshold: a count of exactly ``threshold`` is not an alert."""
    return counts.where(F.col("count") > threshold)


def shape_alerts(counts: DataFrame) -> DataFrame:
    """Fix the alert column order: start, end, ip, count (writers bind by position)."""
    return counts.select(*ALERT_COLUMNS)


def flood_alerts(
    requests: DataFrame,
    threshold: int = ALERT_THRESHOLD,
    duration: str = WINDOW_DURATION,
    time_col: str = "event_datetime",
) -> DataFrame:
    """Every (window, ip) with more than ``threshold`` requests."""
    counts = requests_per_window(requests, duration, ("ip",), time_col)
    return shape_alerts(over_threshold(counts, threshold))


def tumbling_assignment(requests: DataFrame, duration: str = WINDOW_DURATION) -> DataFrame:
    """Each timed request with its window bounds: ip, event_datetime, window_start, window_end."""
    return (
        requests.where(F.col("event_datetime").isNotNull())
        .withColumn("window", F.window("event_datetime", duration))
        .select(
            "ip",
            "event_datetime",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
        )
    )


def threshold_sweep(minute_counts: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Alerts at several thresholds from one set of counts, without another shuffle."""
    arr = F.array(*[F.lit(int(t)) for t in sorted(thresholds)])
    return (
        minute_counts.select("*", F.explode(arr).alias("threshold"))
        .where(F.col("count") > F.col("threshold"))
        .select(F.col("threshold").cast("int").alias("threshold"), *ALERT_COLUMNS)
    )


def multi_scale_alerts(
    minute_counts: DataFrame,
    window_minutes: Sequence[int] = (1, 5, 15),
    per_minute_threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Alerts for several tumbling window lengths, threshold scaled with length.

    Longer windows are rolled up from 1-minute counts, so the raw requests are
    shuffled once and the roll-up shuffles only pre-aggregated rows.
    """
    scales = F.array(*[F.lit(int(w)) for w in window_minutes])
    exploded = minute_counts.select(
        "ip", "start", "count", F.explode(scales).alias("window_minutes")
    )
    secs = F.col("window_minutes") * 60
    bucket = F.timestamp_seconds(F.floor(F.unix_seconds("start") / secs) * secs)
    rolled = exploded.groupBy("window_minutes", bucket.alias("start"), "ip").agg(
        F.sum("count").alias("count")
    )
    return rolled.where(F.col("count") > F.col("window_minutes") * per_minute_threshold).select(
        F.col("window_minutes").cast("int").alias("window_minutes"),
        "start",
        (F.col("start") + F.make_dt_interval(mins=F.col("window_minutes"))).alias("end"),
        "ip",
        "count",
    )


def sliding_alerts(
    requests: DataFrame,
    width_seconds: int = 60,
    slide_seconds: int = 10,
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Alerts over windows of ``width_seconds`` sliding every ``slide_seconds``.

    Requests are first counted per slide-sized bucket (one shuffle with
    map-side combine); each bucket count then feeds the width/slide windows that
    contain it, and a second, much smaller aggregate adds them up.
    """
    if width_seconds % slide_seconds:
        raise ValueError("width_seconds must be a multiple of slide_seconds")
    k = width_seconds // slide_seconds
    buckets = (
        requests.where(F.col("event_datetime").isNotNull())
        .groupBy(window_start_of("event_datetime", slide_seconds).alias("bucket"), "ip")
        .count()
    )
    offsets = F.array(*[F.lit(i * slide_seconds) for i in range(k)])
    spread = buckets.select("ip", "count", "bucket", F.explode(offsets).alias("back")).select(
        "ip",
        "count",
        F.timestamp_seconds(F.unix_seconds("bucket") - F.col("back")).alias("start"),
    )
    windows = spread.groupBy("start", "ip").agg(F.sum("count").alias("count"))
    return windows.where(F.col("count") > threshold).select(
        "start",
        (F.col("start") + F.expr(f"INTERVAL {width_seconds} SECONDS")).alias("end"),
        "ip",
        "count",
    )
