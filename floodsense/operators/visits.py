"""Visits: runs of a client's requests without a long break."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodsense.functions import logline as L


def client_sessions(requests: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """Per visit: ip, first_request, last_request, requests, distinct_requests.

    A visit goes on as long as neighbouring requests are at most ``idle_seconds`` apart.
    distinct_requests counts the texts between a line's first two double quotes.

    Requests are folded by second and text before anything is ordered, so the ordered
    rows of a client are bounded by the seconds of the time span, not by its traffic.
    """
    timed = requests.where(F.col("event_datetime").isNotNull())
    folded = timed.groupBy("ip", "event_datetime", L.request_text("value").alias("request")).agg(F.count("*").alias("n"))
    in_order = Window.partitionBy("ip").orderBy("event_datetime")
    idle = F.unix_micros("event_datetime") - F.lag(F.unix_micros("event_datetime")).over(in_order)
    opened = folded.groupBy("ip", "event_datetime").agg(F.sum("n").alias("at_once")).withColumn(
        "opens", F.when(idle.isNull() | (idle > idle_seconds * 1_000_000), F.col("event_datetime")))
    visits = opened.select("ip", "event_datetime", F.last("opens", ignorenulls=True).over(in_order).alias("first_request"))
    per_text = folded.join(visits, ["ip", "event_datetime"]).groupBy("ip", "first_request", "request").agg(
        F.sum("n").alias("n"), F.max("event_datetime").alias("last"))
    return per_text.groupBy("ip", "first_request").agg(
        F.max("last").alias("last_request"), F.sum("n").alias("requests"), F.count("request").alias("distinct_requests"))
