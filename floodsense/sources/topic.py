"""The access-log topic: subscribe to it and publish keyed lines to it.

With ``servers`` set, both directions use Spark's Kafka connector.  Without,
the topic is a folder of Parquet files in the Kafka record schema, which
stands in for a broker where none is reachable.  Spark's file sink appends
what is published, without the partitions and offsets that only a broker
assigns; the subscriber is a file stream over the folder, whose checkpoint
remembers the files read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from floodsense.config import TOPIC_NAME
from floodsense.sources.alert_table import read_partitions

KAFKA_RECORD_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, "
    "`timestamp` TIMESTAMP, timestampType INT"
)


def subscribe(
    spark: SparkSession,
    *,
    path: str | None = None,
    servers: str | None = None,
    topic: str = TOPIC_NAME,
    starting_offsets: str = "earliest",
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Streaming DataFrame of topic records with the Kafka source schema.

    A new checkpoint starts at ``starting_offsets``; a restart on an existing
    checkpoint continues after the positions saved there.
    """
    if servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
        )
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    if path is None:
        raise ValueError("give the topic folder (path) or the Kafka servers")
    reader = spark.readStream.schema(KAFKA_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.parquet(path).where(F.col("topic") == topic)


def read_topic(spark: SparkSession, path: str, topic: str = TOPIC_NAME) -> DataFrame:
    """Batch read of a topic folder (every record stored so far; none if nothing was published)."""
    return read_partitions(spark, path, KAFKA_RECORD_SCHEMA).where(F.col("topic") == topic)


def publish(
    keyed: DataFrame,
    *,
    checkpoint: str,
    path: str | None = None,
    servers: str | None = None,
    topic: str = TOPIC_NAME,
    trigger: dict | None = None,
    query_name: str | None = None,
    options: dict | None = None,
) -> StreamingQuery:
    """Start a stream that publishes ``key, value`` rows to the topic.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process
    what is available, then stop).  The checkpoint records which input was
    published, so a restart publishes only new input.  ``options`` go to the
    topic's writer, such as security settings of the Kafka connector.
    """
    messages = keyed.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    if not servers:
        messages = messages.select("*", F.lit(topic).alias("topic"), F.current_timestamp().alias("timestamp"))
    writer = messages.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if query_name:
        writer = writer.queryName(query_name)
    if servers:
        return (
            writer.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .options(**(options or {}))
            .start()
        )
    if path is None:
        raise ValueError("give the topic folder (path) or the Kafka servers")
    return writer.format("parquet").option("path", path).start()


def distinct_records(records: DataFrame, within: str | None = None) -> DataFrame:
    """One row per (topic, partition, offset) of a topic stream or table.

    A record landed twice is kept once.  A stream remembers the keys of all
    records.  ``within`` bounds that state to a span of broker time, at the cost
    of dropping every record that arrives later than this; give it only where
    the topic is in time order.
    """
    keys = ["topic", "partition", "offset"]
    if records.isStreaming and within is not None:
        return records.withWatermark("timestamp", within).dropDuplicatesWithinWatermark(keys)
    return records.dropDuplicates(keys)
