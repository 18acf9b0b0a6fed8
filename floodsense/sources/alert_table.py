"""The alert table: where detected floods are stored.

Two stores share one interface (``read``, ``append``, ``upsert``):

* :class:`ParquetAlertTable` keeps the table as Parquet, partitioned by the day of the
  alert and by the write that stored it.  A write overwrites only its own partitions,
  so a stream batch that is retried changes nothing, and writers never wait for each
  other.  Ids follow from the alert and its write, so nobody hands them out.
* :class:`JdbcAlertTable` writes through Spark's JDBC writer, which binds
  values as statement parameters (a quote in a client text is data, not SQL).

Both write through at most ``writers`` concurrent tasks.  The bound is applied
with a shuffle of the small alert set, so it never narrows the counting
stages upstream.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from floodsense.config import MAX_WRITERS

ALERT_TABLE_COLUMNS = ["attack_id", "start", "end", "ip", "count"]
ALERT_TABLE_SCHEMA = "attack_id BIGINT, start TIMESTAMP, `end` TIMESTAMP, ip STRING, count BIGINT"
ALERT_KEY = ["start", "end", "ip"]
WRITE_KEY = ["day", "writer", "batch"]


def bounded_writers(df: DataFrame, writers: int = MAX_WRITERS, *keys: str) -> DataFrame:
    """Spread rows over at most ``writers`` partitions, each one write task; equal ``keys`` share one.

    ``repartition`` (not ``coalesce``) keeps the stages before it at full
    parallelism; only the already-small alert rows cross the exchange.
    """
    return df.repartition(writers, *keys)


def utc_day(ts: str) -> Column:
    """The UTC date of a timestamp column as text, ``none`` for a null."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))
    return F.coalesce(day.cast("string"), F.lit("none"))


def _new_id(*parts: str | Column) -> Column:
    """An id that follows from the parts alone, so that no writer has to know the others' ids."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 1)


def overwrite_partitions(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Write rows to a Parquet table in place of the partitions that they belong to; others stay."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def read_partitions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table with a known schema; one that was never written to is empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class ParquetAlertTable:
    """Alert table kept as partitioned Parquet under ``path``; it needs no creation."""

    def __init__(self, spark: SparkSession, path: str, writers: int = MAX_WRITERS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.writers = writers

    def _stored(self) -> DataFrame:
        return read_partitions(self.spark, self.path, f"{ALERT_TABLE_SCHEMA}, day STRING, writer STRING, batch BIGINT")

    def _write(self, rows: DataFrame, writer: str, batch_id: int | None) -> None:
        """Store rows (attack_id, start, end, ip, count), already dealt to the writers, as one write.

        A stream batch is named by its stream and number.  Rows with a column ``batch``
        belong to several, each stored as one of its own.
        """
        name = uuid.uuid4().hex if batch_id is None else hashlib.sha256(writer.encode()).hexdigest()
        # As text, the number is no constant in the generated code, which Spark would otherwise compile again for every batch.
        number = F.col("batch") if "batch" in rows.columns else F.lit(str(batch_id or 0))
        named = rows.select(*ALERT_TABLE_COLUMNS, utc_day("start").alias("day"), F.lit(name[:16]).alias("writer"), number.alias("batch"))
        overwrite_partitions(named, self.path, WRITE_KEY)

    def read(self) -> DataFrame:
        """Every alert once, with the largest count that any write has for it."""
        return self._merged(self._stored()).select(*ALERT_TABLE_COLUMNS)

    def _merged(self, stored: DataFrame) -> DataFrame:
        rows = stored.where(F.col("attack_id").isNotNull())
        return rows.groupBy("attack_id", "day", *ALERT_KEY).agg(F.max("count").alias("count"))

    def insert(self, rows: DataFrame) -> ParquetAlertTable:
        """Take over rows of another alert table with the ids they have."""
        self._write(bounded_writers(rows, self.writers), "", None)
        return self

    def append(self, alerts: DataFrame, batch_id: int | None = None, writer: str = "") -> None:
        """Insert every alert as a new row with a new id, even if its window is stored.

        ``batch_id`` and ``writer`` (e.g. the stream's checkpoint) identify a
        stream batch, so a batch retried after a failure is stored once.  If it took
        several batches of input at once, a column ``batch`` can tell their alerts apart.
        """
        batch = ["batch"] if "batch" in alerts.columns else []
        # Equal alerts of one write are told apart by their number.
        equal = Window.partitionBy(*batch, *ALERT_KEY, "count").orderBy("count")
        write = F.lit(uuid.uuid4().hex if batch_id is None else f"{writer}:{batch_id}")
        # Dealt by their key, or by their batch so that each is one file, they are numbered where they are written.
        dealt = bounded_writers(alerts.select(*ALERT_KEY, "count", *batch), self.writers, *(batch or ALERT_KEY))
        numbered = dealt.withColumn("copy", F.row_number().over(equal))
        self._write(numbered.withColumn("attack_id", _new_id(write, *batch, *ALERT_KEY, "count", "copy")), writer, batch_id)

    def upsert(self, alerts: DataFrame, batch_id: int | None = None, writer: str = "") -> None:
        """Keyed merge on (start, end, ip) keeping the largest count.

        Stored rows keep their ids; a matching new alert raises their count
        (or fills a null one).  New keys are inserted once.  Applying the same
        alerts again leaves the table unchanged.  Only the days of the alerts are read.
        """
        incoming = alerts.groupBy(utc_day("start").alias("day"), *ALERT_KEY).agg(F.max("count").alias("new_count"))
        # What this very batch stored before a retry must not count as known, or the retry would drop it.
        name = None if batch_id is None else hashlib.sha256(writer.encode()).hexdigest()[:16]
        others = self._stored().where(F.lit(name is None) | (F.col("writer") != name) | (F.col("batch") != (batch_id or 0)))
        stored = self._merged(others).withColumn("stored", F.lit(True))
        larger = F.col("stored").isNull() | F.col("count").isNull() | (F.col("new_count") > F.col("count"))
        # A new alert's id follows from its key, so that writers that insert it at the same time agree.
        attack_id = F.when(F.col("stored"), F.col("attack_id")).otherwise(_new_id(F.lit("upsert"), *ALERT_KEY))
        changed = incoming.join(stored, ["day", *ALERT_KEY], "left").where(larger)
        rows = changed.select(attack_id.alias("attack_id"), *ALERT_KEY, F.col("new_count").alias("count"))
        self._write(bounded_writers(rows, self.writers), writer, batch_id)

    def replace_days(self, days: DataFrame, alerts: DataFrame) -> None:
        """Put alerts in place of everything stored for the given days; other days stay as they are.

        ``days`` has a column ``day`` with dates, of which few exist.  Alerts that start on
        another day are left out.  Doing it again gives the same table.
        """
        wanted = F.broadcast(days.select(F.col("day").cast("string").alias("day")).distinct())
        # A row without an id takes the place of all that a partition held.
        emptied = self._stored().join(wanted, "day").select(*WRITE_KEY).distinct()
        columns = [F.lit(None).cast(kind).alias(name) for name, kind in zip(ALERT_TABLE_COLUMNS, ("bigint", "timestamp", "timestamp", "string", "bigint"), strict=True)]
        new = alerts.select(
            _new_id(F.lit("rebuilt"), *ALERT_KEY).alias("attack_id"), *ALERT_KEY, "count",
            utc_day("start").alias("day"), F.lit("rebuilt").alias("writer"), F.lit(0).cast("bigint").alias("batch"),
        ).join(wanted, "day").select(*ALERT_TABLE_COLUMNS, *WRITE_KEY)
        overwrite_partitions(bounded_writers(emptied.select(*columns, *WRITE_KEY).unionByName(new), self.writers), self.path, WRITE_KEY)

    def versions(self) -> DataFrame:
        """Every stream batch that stored rows: writer, version (from 1), batch, added and stored (rows so far)."""
        added = self._stored().where(F.col("attack_id").isNotNull()).groupBy("writer", "batch").agg(F.count("*").alias("added"))
        so_far = Window.partitionBy("writer").orderBy("batch")
        return added.select(
            "writer", F.row_number().over(so_far).cast("bigint").alias("version"), "batch", "added", F.sum("added").over(so_far).alias("stored")
        )

    def write_batch(self, alerts: DataFrame, batch_id: int, mode: str = "append",
                    writer: str = "") -> None:
        """``foreachBatch`` entry point: apply one micro-batch of alerts once."""
        if mode == "append":
            self.append(alerts, batch_id, writer)
        elif mode == "upsert":
            self.upsert(alerts, batch_id, writer)
        else:
            raise ValueError(f"unknown mode {mode!r}")


class JdbcAlertTable:
    """Alert table in a SQL database reached over JDBC.

    ``append`` inserts through Spark's JDBC writer (prepared statements,
    batched).  ``upsert`` writes the batch to a staging table and then runs
    ``merge_sql`` (the database's keyed merge, e.g. ``MERGE`` or
    ``INSERT ... ON DUPLICATE KEY UPDATE``) as the session statement of a
    one-row read.  The table's ``attack_id`` is assigned by the database.
    """

    def __init__(self, spark: SparkSession, url: str, table: str,
                 properties: dict | None = None, writers: int = MAX_WRITERS,
                 merge_sql: str | None = None):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        self.writers = writers
        self.merge_sql = merge_sql

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.table, properties=self.properties)

    def _write_props(self) -> dict:
        # A created table holds 64-bit counts and client texts longer than an
        # IPv6 address.
        return {
            "createTableColumnTypes": "ip VARCHAR(255), count BIGINT",
            **self.properties,
            "numPartitions": str(self.writers),
        }

    def append(self, alerts: DataFrame, batch_id: int | None = None, writer: str = "") -> None:
        rows = bounded_writers(alerts.select("start", "end", "ip", "count"), self.writers)
        props = self._write_props()
        rows.write.jdbc(self.url, self.table, mode="append", properties=props)

    def upsert(self, alerts: DataFrame, batch_id: int | None = None, writer: str = "") -> None:
        if not self.merge_sql:
            raise ValueError("upsert over JDBC needs merge_sql for the target database")
        # Every write has a staging table of its own, so that no other writer replaces it before the merge.
        staging = f"{self.table}_staging_{uuid.uuid4().hex[:12]}"
        rows = bounded_writers(alerts.select("start", "end", "ip", "count"), self.writers)
        rows.write.jdbc(self.url, staging, mode="overwrite", properties=self._write_props())
        for statement in (self.merge_sql.format(table=self.table, staging=staging), f"DROP TABLE {staging}"):
            probe = {**self.properties, "sessionInitStatement": statement}
            self.spark.read.jdbc(self.url, "(SELECT 1 AS done) merged", properties=probe).count()

    def write_batch(self, alerts: DataFrame, batch_id: int, mode: str = "append",
                    writer: str = "") -> None:
        (self.append if mode == "append" else self.upsert)(alerts, batch_id)
