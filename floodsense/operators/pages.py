"""Reports on the pages that requests ask for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodsense.config import ALERT_THRESHOLD
from floodsense.functions import logline as L
from floodsense.operators.parse import with_computed_once
from floodsense.operators.windows import window_start_of


def page_surges(requests: DataFrame, threshold: int = ALERT_THRESHOLD, factor: float = 10, minutes: int = 60) -> DataFrame:
    """Minutes in which a page gets over ``threshold`` requests and over ``factor`` times the usual number.

    Usual is the median of the page's counts in the ``minutes`` before, an even number;
    minutes without a request count as 0.  Per surge: start, page, count, usual, clients
    and top_client_count, the requests of the busiest client.

    Requests are folded by client before a page's minutes are put in order, so a page has
    one ordered row a minute however popular it is.
    """
    named = with_computed_once(requests.select("ip", "event_datetime", "value"), {"page": L.page("value")})
    asked = named.where(F.col("event_datetime").isNotNull() & (F.col("page") != ""))
    per_client = asked.groupBy(window_start_of("event_datetime", 60).alias("start"), "page", "ip").agg(F.count("*").alias("n"))
    per_minute = per_client.groupBy("start", "page").agg(
        F.sum("n").alias("count"), F.count("*").alias("clients"), F.max("n").alias("top_client_count"))
    before = Window.partitionBy("page").orderBy(F.unix_seconds("start")).rangeBetween(-60 * minutes, -60)
    counted = per_minute.withColumn("earlier", F.sort_array(F.collect_list("count").over(before)))
    quiet = minutes - F.size("earlier")
    middle = [F.coalesce(F.get("earlier", i - quiet), F.lit(0)) for i in (minutes // 2 - 1, minutes // 2)]
    usual = counted.withColumn("usual", (middle[0] + middle[1]) / 2)
    return usual.where((F.col("count") > threshold) & (F.col("count") > factor * F.col("usual"))).select(
        "start", "page", "count", "usual", "clients", "top_client_count")


def page_traffic(requests: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Requests, visitors and bytes sent per UTC day and page, and per day with a null page for all pages.

    Everything that a client asks for in a minute with over ``threshold`` of its requests is left out.
    """
    parts = {"page": L.page("value"), "size": L.response_size("value")}
    timed = with_computed_once(requests.select("ip", "event_datetime", "value"), parts).where(F.col("event_datetime").isNotNull())
    folded = timed.groupBy(window_start_of("event_datetime", 60).alias("start"), "ip", "page").agg(
        F.count("*").alias("n"), F.sum("size").alias("size"))
    floods = folded.groupBy("start", "ip").agg(F.sum("n").alias("n")).where(F.col("n") > threshold)
    calm = folded.join(floods, ["start", "ip"], "left_anti").where(F.col("page") != "")
    both = calm.select(F.to_date("start").alias("day"), "ip", "n", "size", F.explode(F.array("page", F.lit(None))).alias("page"))
    visitors = both.groupBy("day", "page", "ip").agg(F.sum("n").alias("n"), F.sum("size").alias("size"))
    return visitors.groupBy("day", "page").agg(
        F.sum("n").alias("requests"), F.count("*").alias("visitors"), F.sum("size").alias("bytes"))
