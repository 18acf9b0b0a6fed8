"""The shortest list of networks that shuts out hostile clients and no others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodsense.config import ALERT_THRESHOLD
from floodsense.functions import logline as L
from floodsense.operators.windows import window_start_of


def judged_clients(requests: DataFrame, verdicts: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """(address, hostile) for every IPv4 client of requests and verdicts.

    The majority of a client's verdicts decides.  Without one, a client is hostile if it
    sent more than ``threshold`` requests in some minute.
    """
    counts = requests.groupBy(window_start_of("event_datetime", 60).alias("start"), "ip").count()
    per_minute = counts.select(L.ipv4_number("ip").alias("address"), "start", "count").where("address IS NOT NULL")
    peaks = per_minute.groupBy("address", "start").agg(F.sum("count").alias("count")).groupBy("address").agg(
        F.max(F.when(F.col("start").isNotNull(), F.col("count"))).alias("peak"))
    votes = verdicts.select(L.ipv4_number("ip").alias("address"), "is_attack").where("address IS NOT NULL").groupBy("address").agg(
        (F.count_if("is_attack") - F.count_if(~F.col("is_attack"))).alias("majority"))
    majority = F.coalesce("majority", F.lit(0))
    hostile = (majority > 0) | ((majority == 0) & (F.coalesce("peak", F.lit(0)) > threshold))
    return peaks.join(votes, "address", "full").select("address", hostile.alias("hostile"))


def block_list(clients: DataFrame, largest: int = 24) -> DataFrame:
    """(network, clients): the fewest networks that hold every hostile client and no other one.

    clients has (address, hostile).  No network is larger than a /``largest``, and each is
    as small as its clients allow.  Every hostile client takes the largest network around it
    that holds no other client; these never overlap, and no list can do with fewer.
    """
    every = clients.select("address", "hostile", F.explode(F.sequence(F.lit(largest), F.lit(32))).alias("bits"))
    networks = every.groupBy("bits", F.expr("shiftright(address, 32 - bits)").alias("prefix")).agg(
        F.bool_and("hostile").alias("clean"), F.min("address").alias("low"), F.max("address").alias("high"), F.count("*").alias("clients"))
    clean = networks.where("clean")
    halves = clean.select((F.col("bits") + 1).alias("bits"), F.explode(F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix"))
    widest = clean.join(halves, ["bits", "prefix"], "left_anti")
    free = F.when(F.col("low") == F.col("high"), 0).otherwise(F.length(F.bin(F.col("low").bitwiseXOR(F.col("high")))))
    based = widest.select("clients", "low", free.alias("free")).withColumn("base", F.expr("shiftleft(shiftright(low, free), free)"))
    parts = [F.shiftright("base", shift).bitwiseAND(255).cast("string") for shift in (24, 16, 8, 0)]
    return based.select(F.concat(F.concat_ws(".", *parts), F.lit("/"), (32 - F.col("free")).cast("string")).alias("network"), "clients")
