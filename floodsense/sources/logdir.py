"""Access-log files in a landing folder, read as lines."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from floodsense.config import session_conf


def shared_listing(spark: SparkSession) -> AbstractContextManager:
    """Within the block, Spark lists many folders in two tasks a core, each for its share of them.

    By default every folder is a task of its own, which takes far longer to start than to run.
    """
    tasks = 2 * spark.sparkContext.defaultParallelism
    return session_conf(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(tasks))


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Batch: one ``value`` row per line of every file under ``path``."""
    return spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n")


def stream_log_lines(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream: one ``value`` row per line of each new file in ``path``.

    The checkpoint of the query that consumes it records the files already
    read, so every file is read once, also across restarts.  Files must be
    complete when they appear (moved in, not written in place).
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
