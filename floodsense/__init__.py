"""floodsense: request-flood detection for web access logs on Apache Spark.

Access-log lines (from a directory of log files or from a Kafka-style topic)
are parsed into typed requests, counted per client in event-time windows, and
every client-window above a threshold becomes an alert written to an alert
table.  The same DataFrame operators serve batch backfills and watermarked,
checkpointed Structured Streaming jobs.
"""

from floodsense.config import (
    ALERT_THRESHOLD,
    MAX_WRITERS,
    TRIGGER_INTERVAL,
    WATERMARK_DELAY,
    WINDOW_DURATION,
)

__all__ = [
    "ALERT_THRESHOLD",
    "MAX_WRITERS",
    "TRIGGER_INTERVAL",
    "WATERMARK_DELAY",
    "WINDOW_DURATION",
]
