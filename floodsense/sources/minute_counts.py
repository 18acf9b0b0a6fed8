"""Requests per client and minute, added up over many runs of a job.

A run stores what it counted as partitions of its own.  Run again, it overwrites them, so
nothing is ever counted twice.  Unlike the state of a watermarked stream the counts stay
open: a row that comes days late still adds to its minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodsense.config import ALERT_THRESHOLD
from floodsense.operators.windows import over_threshold, shape_alerts
from floodsense.sources.alert_table import ALERT_KEY, overwrite_partitions, read_partitions, utc_day

MINUTE_COUNTS_SCHEMA = "start TIMESTAMP, `end` TIMESTAMP, ip STRING, count BIGINT, day STRING, run STRING"
OPEN_COUNTS_SCHEMA = "start TIMESTAMP, ip STRING, n BIGINT, tmax BIGINT, run BIGINT"


class OpenCounts:
    """What a stream has counted in the minutes that its watermark leaves open, under ``path``.

    Each trigger stores them anew, so they don't grow with the age of the stream, and a
    trigger that is run again starts from the same counts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def after(self, run: int) -> DataFrame:
        """(start, ip, n, tmax) after a trigger: requests and the time of the latest, in microseconds."""
        return read_partitions(self.spark, self.path, OPEN_COUNTS_SCHEMA).where(F.col("run") == run).drop("run")

    def put(self, run: int, counts: DataFrame) -> None:
        overwrite_partitions(counts.select("start", "ip", "n", "tmax", F.lit(run).alias("run")), self.path, ["run"])


class MinuteCounts:
    """Counts under ``path``, partitioned by day and run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> DataFrame:
        return read_partitions(self.spark, self.path, MINUTE_COUNTS_SCHEMA)

    def put(self, run: str, counts: DataFrame) -> None:
        """Store the counts (start, end, ip, count) of a run."""
        rows = counts.select(*ALERT_KEY, "count", utc_day("start").alias("day"), F.lit(run).alias("run"))
        # Rebalanced, a day with many counts is written by several tasks.
        overwrite_partitions(rows.hint("rebalance", "day"), self.path, ["day", "run"])

    def alerts_after(self, run: str, threshold: int = ALERT_THRESHOLD) -> DataFrame:
        """Every (minute, client) that the run added to and that all runs together lift above the threshold.

        Only the days that the run touched are read.
        """
        mine = [F.max(F.col("run") == run).alias("touched"), F.sum("count").alias("count")]
        days = self.read().where(F.col("run") == run).select("day").distinct()
        totals = self.read().join(days, "day").groupBy(*ALERT_KEY).agg(*mine)
        return shape_alerts(over_threshold(totals.where("touched"), threshold))
