"""What a limit on each client's request rate would refuse."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodsense.config import ALERT_THRESHOLD
from floodsense.operators.windows import window_start_of


def refused_requests(requests: DataFrame, limit: int = ALERT_THRESHOLD) -> DataFrame:
    """Per minute and client with a refused request: start, ip, requests (all of that minute), refused.

    A client may save up ``limit`` requests and regains ``limit`` a minute.  A request that
    finds less than one left is refused and costs nothing.  Times count in whole seconds.

    After a minute's pause the whole limit is back, so a client's requests fall into stretches
    that don't depend on each other.  Only stretches of over ``limit`` requests can have
    refusals; they are replayed second by second in constant memory.
    """
    timed = requests.where(F.col("event_datetime").isNotNull())
    folded = timed.groupBy("ip", F.unix_seconds("event_datetime").alias("second")).agg(F.count("*").alias("n"))
    in_order = Window.partitionBy("ip").orderBy("second")
    pause = F.col("second") - F.lag("second").over(in_order)
    opened = folded.withColumn("opens", F.when(pause.isNull() | (pause >= 60), F.col("second")))
    stretches = opened.withColumn("stretch", F.last("opens", ignorenulls=True).over(in_order)).drop("opens")
    busy = stretches.withColumn("total", F.sum("n").over(Window.partitionBy("ip", "stretch"))).where(F.col("total") > limit)

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, left, last = None, 0, 0  # left counts sixtieths of a request, so that all sums are exact
        for batch in batches:
            refused = []
            for ip, stretch, second, n in zip(batch["ip"], batch["stretch"], batch["second"], batch["n"], strict=True):
                left = min(60 * limit, left + limit * (second - last)) if (ip, stretch) == current else 60 * limit
                served = min(n, left // 60)
                left, last, current = left - 60 * served, second, (ip, stretch)
                refused.append(n - served)
            yield batch[["ip", "second", "n"]].assign(refused=refused)

    ordered = busy.select("ip", "stretch", "second", "n").repartition("ip", "stretch").sortWithinPartitions("ip", "stretch", "second")
    replayed = ordered.mapInPandas(replay, "ip string, second long, n long, refused long")
    minute = window_start_of(F.timestamp_seconds("second"), 60).alias("start")
    return replayed.groupBy(minute, "ip").agg(F.sum("n").alias("requests"), F.sum("refused").alias("refused")).where(F.col("refused") > 0)
