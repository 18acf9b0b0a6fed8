"""Defaults of the detector and helpers for session-level settings."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Detection defaults: a client is flooding when it sends more than 100
# requests inside one 1-minute tumbling event-time window; late rows are
# judged against a 500 ms watermark; the streaming detector fires once a
# minute and writes through at most five concurrent writers.
ALERT_THRESHOLD = 100
WINDOW_DURATION = "1 minute"
WATERMARK_DELAY = "500 milliseconds"
TRIGGER_INTERVAL = "1 minute"
MAX_WRITERS = 5

TOPIC_NAME = "access-log"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so timestamps render and bucket in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint directory).  Only a local-mode session without one gets a
    fresh folder of its own; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="floodsense-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a session configuration for the duration of a block, then restore it.

    Useful for settings a streaming checkpoint fixes at its first batch, such
    as ``spark.sql.shuffle.partitions`` (the number of state partitions).
    """
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)
