"""The nightly batch: alerts from the log files that arrived since the last run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodsense.config import new_workspace
from floodsense.operators import audit as U
from floodsense.operators import parse as P
from floodsense.operators import windows as W
from floodsense.plans.alert_store import existing_table
from floodsense.sources import tables as T
from floodsense.sources.alert_table import ParquetAlertTable, overwrite_partitions, read_partitions, utc_day
from floodsense.sources.minute_counts import MinuteCounts

SEEN_FILES_SCHEMA = "file_name STRING, arrived_at TIMESTAMP, print STRING, run STRING"


class NightlyRun:
    """Keeps under ``state`` what later runs need: the prints of all files, and counts per client and minute.

    A file whose lines equal, in order, those of a file that arrived earlier is skipped,
    whichever run took that one.  Times are corrected to UTC by the offset in each line.
    """

    def __init__(self, spark: SparkSession, state: str, table: ParquetAlertTable):
        self.spark, self.state, self.table = spark, state.rstrip("/"), table
        self.counts = MinuteCounts(spark, f"{self.state}/counts")

    def _seen(self) -> DataFrame:
        return read_partitions(self.spark, f"{self.state}/files", SEEN_FILES_SCHEMA)

    def run(self, name: str, files: DataFrame, lines: DataFrame) -> None:
        """Take new files (file_name, arrived_at) and their lines, and raise the alert table to the new totals.

        ``name`` names the run and sorts after those of earlier runs.  The same run again changes nothing.
        """
        lines = lines.join(files.select("file_name"), "file_name", "left_semi")
        prints = U.file_prints(lines).join(files, "file_name").select("file_name", "arrived_at", "print", F.lit(name).alias("run"))
        overwrite_partitions(prints, f"{self.state}/files", ["run"])
        first = self._seen().where(F.col("run") <= name).groupBy("print").agg(F.min(F.struct("arrived_at", "file_name")).alias("first"))
        fresh = first.select(F.col("first.file_name").alias("file_name"))
        requests = P.parse_requests_utc(lines.join(fresh, "file_name", "left_semi").select("value"))
        self.counts.put(name, W.requests_per_window(requests, time_col="event_datetime_utc"))
        self.table.upsert(self.counts.alerts_after(name))


def nightly_file_run(spark: SparkSession, folder: str) -> DataFrame:
    """One run for each date on which log files arrived, in order; returns the alert table after the last one."""
    table = existing_table(spark, folder)
    nightly = NightlyRun(spark, new_workspace(spark, "nightly"), table)
    files = T.log_files(spark, folder).select("file_name", "arrived_at", utc_day("arrived_at").alias("day"))
    for (day,) in files.select("day").distinct().orderBy("day").collect():
        nightly.run(day, files.where(F.col("day") == day).drop("day"), T.log_lines(spark, folder).select("file_name", "line_no", "value"))
    return table.read()
