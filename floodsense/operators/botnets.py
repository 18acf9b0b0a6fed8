"""Groups of clients that flood the same requests, directly or through others."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodsense.config import ALERT_THRESHOLD, WINDOW_DURATION, new_workspace
from floodsense.functions import logline as L


def hammered_requests(requests: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """(ip, request) where a client sent exactly this request more than ``threshold`` times in a minute."""
    named = requests.select("ip", "event_datetime", L.request_text("value").alias("request"))
    timed = named.where(F.col("event_datetime").isNotNull() & F.col("request").isNotNull())
    counts = timed.groupBy(F.window("event_datetime", WINDOW_DURATION), "ip", "request").count()
    return counts.where(F.col("count") > threshold).select("ip", "request").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, group) for the nodes of links (a, b): group is the smallest node that links lead to.

    Every node takes the smallest group next to it and then the group of that group, so
    the way to the smallest node halves each round and long chains need few rounds.  Each
    round is written to the shared folder and read again: a lost executor costs no earlier
    round, and Spark plans with the real size of the tables.
    """
    spark, folder = links.sparkSession, new_workspace(links.sparkSession, "groups")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    both = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    groups = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("group")), "0")
    for number in count(1):
        beside = both.join(groups, both["b"] == groups["node"]).groupBy(F.col("a").alias("node")).agg(F.min("group").alias("beside"))
        lowered = groups.join(beside, "node").select("node", F.col("group").alias("before"), F.least("group", "beside").alias("next"))
        jumps = groups.select(F.col("node").alias("next"), F.col("group").alias("further"))
        moved = stored(lowered.join(jumps, "next").select("node", "before", F.least("next", "further").alias("group")), f"{number}")
        groups = moved.select("node", "group")
        if moved.where(F.col("group") != F.col("before")).isEmpty():
            break
    return groups


def attacker_groups(requests: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Per client that hammered a request: ip, group_ip (the smallest of its group), clients (in the group).

    Clients are tied to the smallest client of each request, not to each other, so a
    request that thousands hammer gives thousands of links, not millions.
    """
    hammered = hammered_requests(requests, threshold)
    smallest = hammered.groupBy("request").agg(F.min("ip").alias("b"))
    groups = linked_groups(hammered.join(smallest, "request").select(F.col("ip").alias("a"), "b"))
    sizes = groups.groupBy("group").agg(F.count("*").alias("clients"))
    return groups.join(sizes, "group").select(F.col("node").alias("ip"), F.col("group").alias("group_ip"), "clients")
