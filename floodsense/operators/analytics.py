"""Traffic analytics over parsed requests and per-window counts.

Functions taking ``requests`` expect the parsed request table (``ip``,
``event_datetime``, ``value``); functions taking ``minute_counts`` expect the
output of :func:`floodsense.operators.windows.requests_per_window`.  Rows
without an event time never count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodsense.config import ALERT_THRESHOLD, WINDOW_DURATION, shared_root
from floodsense.functions import logline as L


def utc_date(ts_col: str) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts_col)) / 86400).cast("int"))


def _timed(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("event_datetime").isNotNull())


def distinct_clients_per_window(requests: DataFrame, duration: str = WINDOW_DURATION) -> DataFrame:
    """Per window with a request: start, requests, clients (exact distinct ip texts).

    Requests are folded per (window, ip) first, with map-side combine, so a
    client's flood crosses the shuffle as one row per task; the second
    aggregate counts clients and adds up their requests.
    """
    per_client = (
        _timed(requests)
        .groupBy(F.window("event_datetime", duration).alias("w"), "ip")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_client.groupBy("w").agg(
        F.sum("n").alias("requests"), F.count("ip").alias("clients")
    ).select(F.col("w.start").alias("start"), "requests", "clients")


def approx_distinct_clients_per_window(
    requests: DataFrame, duration: str = WINDOW_DURATION, lg_config_k: int = 14
) -> DataFrame:
    """Per window: start, requests, estimate of distinct clients from an HLL sketch.

    The sketch is mergeable and fixed in size, so a long-running stream keeps
    one small sketch per window instead of every client text.  With
    ``lg_config_k=14`` the relative standard error is about 0.8%; small
    windows are counted exactly by the sketch's list mode.
    """
    return (
        _timed(requests)
        .groupBy(F.window("event_datetime", duration).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            # The sketch skips empty texts, so every client gets a prefix.
            F.hll_sketch_agg(F.concat(F.lit("="), F.col("ip")), lg_config_k).alias("sketch"),
        )
        .select(
            F.col("w.start").alias("start"),
            "requests",
            F.hll_sketch_estimate("sketch").cast("double").alias("estimate"),
        )
    )


def top_clients_per_window(minute_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest clients of each window: start, rank, ip, count.

    Ties go to the smaller ip in byte order.  Spark applies the rank limit
    inside each partition before the final window (group limit), so only ``k``
    rows per window and task move.
    """
    w = Window.partitionBy("start").orderBy(F.col("count").desc(), F.col("ip").asc())
    return (
        minute_counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("start", F.col("rank").cast("int").alias("rank"), "ip", "count")
    )


def requests_per_client(requests: DataFrame) -> DataFrame:
    return _timed(requests).groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))


def top_clients_overall(requests: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` clients with most timed requests: rank, ip, requests, share of all.

    The per-client counts are checkpointed once (one row per client), so the
    total and the top ``k`` both come from that small table instead of a
    second pass over the requests.
    """
    shared_root(requests.sparkSession)
    per_client = requests_per_client(requests).checkpoint()
    total = per_client.agg(F.sum("requests")).first()[0]
    top = per_client.orderBy(F.col("requests").desc(), F.col("ip").asc()).limit(k)
    w = Window.orderBy(F.col("requests").desc(), F.col("ip").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "ip",
        "requests",
        (F.col("requests") / F.lit(float(total) if total else None)).alias("share"),
    )


def client_minute_stats(requests: DataFrame, duration: str = WINDOW_DURATION) -> DataFrame:
    """Per (window, ip): count plus first and last request time in the window."""
    return (
        _timed(requests)
        .groupBy(F.window("event_datetime", duration).alias("w"), "ip")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.min("event_datetime").alias("first_seen"),
            F.max("event_datetime").alias("last_seen"),
        )
        .select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "ip", "count",
                "first_seen", "last_seen")
    )


def client_profile(minute_stats: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Per ip: requests, active_minutes, peak, alert_minutes, first_seen, last_seen."""
    return minute_stats.groupBy("ip").agg(
        F.sum("count").alias("requests"),
        F.count(F.lit(1)).alias("active_minutes"),
        F.max("count").alias("peak"),
        F.count_if(F.col("count") > threshold).alias("alert_minutes"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def rate_quantiles(minute_counts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per ip: active_minutes and approximate p50/p99 of its per-minute counts."""
    q = F.percentile_approx("count", [0.5, 0.99], accuracy)
    return (
        minute_counts.groupBy("ip")
        .agg(F.count(F.lit(1)).alias("active_minutes"), q.alias("q"))
        .select(
            "ip",
            "active_minutes",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p99"),
        )
    )


def rate_anomalies(
    minute_counts: DataFrame,
    min_windows: int = 10,
    min_count: int = 20,
    sigmas: float = 4.0,
) -> DataFrame:
    """Client-minutes far above that client's own usual rate.

    Per ip with at least ``min_windows`` active windows: mean and population
    standard deviation of its per-window counts; a window is anomalous when its
    count is at least ``min_count`` and above ``mean + sigmas * std``.  A
    client's partition holds one row per active minute, so it stays small even
    for the busiest client.
    """
    w = Window.partitionBy("ip")
    stats = minute_counts.select(
        "ip",
        "start",
        "count",
        F.avg("count").over(w).alias("mean"),
        F.stddev_pop("count").over(w).alias("std"),
        F.count(F.lit(1)).over(w).alias("n"),
    )
    return stats.where(
        (F.col("n") >= min_windows)
        & (F.col("count") >= min_count)
        & (F.col("count") > F.col("mean") + sigmas * F.col("std"))
    ).select("ip", "start", "count", "mean", "std")


def alert_episodes(alerts: DataFrame) -> DataFrame:
    """Merge each client's back-to-back alert windows into episodes.

    An episode is a maximal run of windows each starting where the previous
    one ends: ip, start, end, windows, requests, peak.
    """
    w = Window.partitionBy("ip").orderBy("start")
    new_run = F.coalesce(F.lag("end").over(w) != F.col("start"), F.lit(True))
    marked = alerts.withColumn("new_run", new_run.cast("int"))
    numbered = marked.withColumn(
        "episode", F.sum("new_run").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("ip", "episode").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.count(F.lit(1)).alias("windows"),
        F.sum("count").alias("requests"),
        F.max("count").alias("peak"),
    ).drop("episode")


def daily_summary(alerts: DataFrame) -> DataFrame:
    """Per UTC day with an alert: alert_windows, attackers, requests, peak."""
    return alerts.groupBy(utc_date("start").alias("day")).agg(
        F.count(F.lit(1)).alias("alert_windows"),
        F.count_distinct("ip").alias("attackers"),
        F.sum("count").alias("requests"),
        F.max("count").alias("peak"),
    )


def subnet_floods(
    requests: DataFrame, threshold: int = ALERT_THRESHOLD, duration: str = WINDOW_DURATION
) -> DataFrame:
    """IPv4 /24 networks above ``threshold`` requests in a window: start, end, subnet, count, clients.

    Requests are first counted per (window, subnet, ip) with map-side combine,
    so the distinct-client count runs on pre-aggregated rows.
    """
    per_client = (
        _timed(requests)
        .where(L.is_dotted_quad("ip"))
        .groupBy(F.window("event_datetime", duration).alias("w"),
                 L.ipv4_subnet24("ip").alias("subnet"), "ip")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_client.groupBy("w", "subnet")
        .agg(F.sum("n").alias("count"), F.count(F.lit(1)).alias("clients"))
        .where(F.col("count") > threshold)
        .select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "subnet", "count",
                "clients")
    )


def alert_request_mix(requests: DataFrame, alerts: DataFrame,
                      duration: str = WINDOW_DURATION) -> DataFrame:
    """For each alert, how varied its requests are.

    Only requests of alerted (window, ip) pairs are looked at: the alert list
    is small, so the join keeps the heavy per-request aggregation to flagged
    traffic.  An alert without any request in ``requests`` is left out.  Output: start, end, ip, count, requests (distinct non-null request
    texts), top_request (most frequent, ties to the smaller text), top_share.
    """
    flagged = _timed(requests).select(
        F.window("event_datetime", duration).start.alias("start"), "ip",
        L.request_text("value").alias("request"),
    ).join(alerts.select("start", "end", "ip", "count"), ["start", "ip"])
    alert = ["start", "end", "ip", "count"]
    per_request = flagged.groupBy(*alert, "request").agg(F.count(F.lit(1)).alias("n"))
    mix = per_request.groupBy(*alert).agg(
        F.count("request").alias("requests"),
        F.min_by("request", F.when(F.col("request").isNotNull(),
                                   F.struct((-F.col("n")).alias("neg_n"), F.col("request"))))
        .alias("top_request"),
        F.max(F.when(F.col("request").isNotNull(), F.col("n"))).alias("top_n"),
    )
    return mix.select(*alert, "requests", "top_request",
                      (F.col("top_n") / F.col("count")).alias("top_share"))


def repeat_offenders(topic_alerts: DataFrame, stored: DataFrame, min_days: int = 2) -> DataFrame:
    """Clients alerted on ``min_days`` or more UTC days across stored and new alerts."""
    both = topic_alerts.select("ip", "start").unionByName(
        stored.where(F.col("start").isNotNull() & F.col("ip").isNotNull()).select("ip", "start")
    )
    return (
        both.groupBy("ip")
        .agg(
            F.count_distinct(utc_date("start")).alias("days"),
            F.count_distinct("start").alias("windows"),
            F.min("start").alias("first_alert"),
            F.max("start").alias("last_alert"),
        )
        .where(F.col("days") >= min_days)
    )


def first_time_attackers(topic_alerts: DataFrame, stored: DataFrame) -> DataFrame:
    """Alerted clients never seen in the stored alert table: ip, first_start, windows, peak."""
    known = stored.where(F.col("ip").isNotNull()).select("ip")
    return (
        topic_alerts.join(known, "ip", "left_anti")
        .groupBy("ip")
        .agg(
            F.min("start").alias("first_start"),
            F.count(F.lit(1)).alias("windows"),
            F.max("count").alias("peak"),
        )
    )


def client_kind_counts(requests: DataFrame) -> DataFrame:
    """Requests and distinct clients per kind of client text."""
    per_client = requests.groupBy(L.client_kind("ip").alias("kind"), "ip").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_client.groupBy("kind").agg(
        F.sum("n").alias("requests"), F.count("ip").alias("clients")
    )


def site_traffic(requests: DataFrame, duration: str = WINDOW_DURATION) -> DataFrame:
    """Per window: requests, errors_4xx, errors_5xx and rows with no status."""
    status = L.status_code("value")
    return (
        _timed(requests)
        .withColumn("status", status)
        .groupBy(F.window("event_datetime", duration).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("status").startswith("4")).alias("errors_4xx"),
            F.count_if(F.col("status").startswith("5")).alias("errors_5xx"),
            F.count_if(F.col("status").isNull()).alias("no_status"),
        )
        .select(F.col("w.start").alias("start"), "requests", "errors_4xx", "errors_5xx",
                "no_status")
    )


def flood_impact(requests: DataFrame, files: DataFrame, threshold: int = ALERT_THRESHOLD,
                 duration: str = WINDOW_DURATION) -> DataFrame:
    """Per host, how often other visitors met a server error in flooded and in quiet minutes.

    A client with more than ``threshold`` requests to a host in a minute floods it then;
    visitors are all others.  ``requests`` needs ``file_name``, which names the host in
    ``files``.  Output: host, flooded_minutes, flooded_requests, quiet_requests (of visitors),
    flooded_error_rate, quiet_error_rate (null without requests).  Lines are counted per
    file, minute and client before anything is joined.
    """
    failed = F.count_if(L.status_code("value").startswith("5")).alias("failed")
    per_file = _timed(requests).groupBy("file_name", F.window("event_datetime", duration).alias("w"), "ip").agg(F.count("*").alias("n"), failed)
    per_client = per_file.join(files.select("file_name", "host"), "file_name").groupBy("host", "w", "ip").agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"))
    visitor = F.col("n") <= threshold
    minutes = per_client.groupBy("host", "w").agg(
        (F.max("n") > threshold).alias("flooded"), F.sum(F.when(visitor, F.col("n")).otherwise(0)).alias("n"),
        F.sum(F.when(visitor, F.col("failed")).otherwise(0)).alias("failed"))

    def of(flooded: bool, column: str) -> F.Column:
        return F.sum(F.when(F.col("flooded") == flooded, F.col(column)).otherwise(0))

    return minutes.groupBy("host").agg(
        F.count_if("flooded").alias("flooded_minutes"), of(True, "n").alias("flooded_requests"), of(False, "n").alias("quiet_requests"),
        F.try_divide(of(True, "failed"), of(True, "n")).alias("flooded_error_rate"),
        F.try_divide(of(False, "failed"), of(False, "n")).alias("quiet_error_rate"))
