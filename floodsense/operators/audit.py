"""Data-quality and bookkeeping reports over log files, the topic and stored alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def file_manifest(files: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """One row per listed file: lines, parsed lines, event-time range and arrival lag.

    Lines are aggregated per file before the join, so the join sees one row
    per file on each side.
    """
    per_file = parsed_lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("event_datetime").alias("parsed"),
        F.min("event_datetime").alias("first_event"),
        F.max("event_datetime").alias("last_event"),
    )
    lag = (F.unix_micros("arrived_at") - F.unix_micros("last_event")) / F.lit(1_000_000.0)
    return files.join(per_file, "file_name", "left").select(
        "file_name",
        "host",
        "arrived_at",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("parsed"), F.lit(0)).cast("bigint").alias("parsed"),
        "first_event",
        "last_event",
        lag.alias("lag_seconds"),
    )


def parse_quality(files: DataFrame, lines_with_reason: DataFrame) -> DataFrame:
    """Lines per (host, reason); counted per file first, then rolled up by host."""
    per_file = lines_with_reason.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.join(files.select("file_name", "host"), "file_name")
        .groupBy("host", "reason")
        .agg(F.sum("n").alias("lines"))
    )


def topic_partition_summary(records: DataFrame) -> DataFrame:
    """Per (topic, partition): landed rows, distinct records, offset range and gaps,
    null keys and values, and the broker time range.

    Copies share (topic, partition, offset), so rows are first folded per
    offset and the per-partition figures come from the folded rows.
    """
    per_offset = records.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("key").isNull().cast("int")).alias("null_key"),
        F.max(F.col("value").isNull().cast("int")).alias("null_value"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    summary = per_offset.groupBy("topic", "partition").agg(
        F.sum("copies").alias("landed_rows"),
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("null_key").cast("bigint").alias("null_keys"),
        F.sum("null_value").cast("bigint").alias("null_values"),
        F.min("first_ts").alias("first_timestamp"),
        F.max("last_ts").alias("last_timestamp"),
    )
    return summary.select(
        "topic",
        "partition",
        "landed_rows",
        "records",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
        "null_keys",
        "null_values",
        "first_timestamp",
        "last_timestamp",
    )


def dedup_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); producer retries at new offsets stay."""
    return records.dropDuplicates(["topic", "partition", "offset"])


def compact_alerts(stored: DataFrame) -> DataFrame:
    """Fold the alert changelog to one row per (start, end, ip) with its final count."""
    return stored.groupBy("start", "end", "ip").agg(
        F.max("count").alias("count"),
        F.count(F.lit(1)).alias("rows"),
        F.min("attack_id").alias("first_attack_id"),
    )


def file_prints(lines: DataFrame) -> DataFrame:
    """(file_name, print) for every file with lines: a 192-bit print of its lines in order.

    Positions and lines are hashed together and the hashes added up, so no file is ever
    gathered in one place.
    """
    sums = [F.sum(F.xxhash64(F.lit(salt), "line_no", "value").cast("decimal(38,0)")) for salt in (1, 2)]
    return lines.groupBy("file_name").agg(F.concat_ws(":", F.count("*"), *sums).alias("print"))


def reshipped_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files whose line sequence equals that of a file that arrived earlier.

    Each file gets an order-sensitive fingerprint (line count plus two sums of
    per-position hashes), computed with ordinary aggregation and no per-file
    list.  Files sharing a fingerprint are paired with the group's original
    (earliest arrival, then smallest name) only, and each pair is confirmed
    line by line, so a hash collision cannot report a false copy.
    """
    h1 = F.xxhash64("line_no", "value").cast("decimal(38,0)")
    h2 = F.hash("value", "line_no").cast("decimal(38,0)")
    prints = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2")
    )
    placed = prints.join(files.select("file_name", "arrived_at"), "file_name")
    group = ["lines", "h1", "h2"]
    originals = placed.groupBy(*group).agg(
        F.min_by("file_name", F.struct("arrived_at", "file_name")).alias("same_as"),
        F.count(F.lit(1)).alias("members"),
    )
    candidates = (
        placed.join(originals.where(F.col("members") > 1), group)
        .where(F.col("file_name") != F.col("same_as"))
        .select("file_name", "same_as", "lines")
    )
    copy_lines = lines.join(candidates.select("file_name", "same_as"), "file_name")
    originals_used = candidates.select(F.col("same_as").alias("file_name")).distinct()
    orig_lines = lines.join(originals_used, "file_name", "left_semi").select(
        F.col("file_name").alias("same_as"), "line_no", F.col("value").alias("orig_value")
    )
    mismatched = (
        copy_lines.join(orig_lines, ["same_as", "line_no"], "left")
        .where(~F.col("value").eqNullSafe(F.col("orig_value")))
        .select("file_name")
        .distinct()
    )
    return candidates.join(mismatched, "file_name", "left_anti")
