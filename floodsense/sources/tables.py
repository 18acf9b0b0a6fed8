"""Batch readers for the Parquet tables a deployment lands next to each other.

A *table folder* holds one ``<name>.parquet`` per table: ``topic_records``
(the access-log topic as landed, Kafka source schema), ``log_files`` and
``log_lines`` (shipped hourly log files and their lines), ``attacks`` (the
stored alert table) and ``verdicts`` (analyst labels).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodsense.config import use_utc


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records")


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_lines")


def log_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_files")


def attacks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "attacks")


def verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "verdicts")
