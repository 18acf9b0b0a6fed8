"""Bounded-memory summaries of request streams.

Heavy hitters use the Misra-Gries frequent-items summary: each task keeps at
most ``k`` counters, summaries of different tasks merge by adding counters
(and trimming back to ``k``), and every count is underestimated by at most
N / k over the whole input of N rows.  Each task folds its Arrow batches into
its summary with pandas; Spark shuffles only the small summaries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodsense.config import shared_root

_SUMMARY_SCHEMA = "ip BINARY, cnt BIGINT, is_total BOOLEAN"


def _summarize(k: int, weighted: bool):
    """Per-task Misra-Gries summary of client texts (or a merge of summaries)."""
    # Everything the task needs is defined in here, so the function ships to
    # the Python workers by value.
    def trim(counts: pd.Series) -> pd.Series:
        """Keep at most ``k`` counters: subtract the (k+1)-th largest count."""
        if len(counts) <= k:
            return counts
        cut = counts.nlargest(k + 1).iloc[-1]
        counts = counts - cut
        return counts[counts > 0]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            if weighted:
                totals = batch["is_total"].astype(bool)
                total += int(batch.loc[totals, "cnt"].sum())
                counts = batch.loc[~totals].groupby("ip")["cnt"].sum()
            else:
                total += len(batch)
                counts = batch["ip"].value_counts()
            summary = trim(summary.add(counts, fill_value=0).astype("int64"))
        out = pd.DataFrame({"ip": summary.index.astype(object), "cnt": summary.values.astype("int64"),
                            "is_total": False})
        yield pd.concat([out, pd.DataFrame({"ip": [None], "cnt": [total], "is_total": [True]})])

    return run


def heavy_hitters(
    requests: DataFrame, support: float = 0.01, counters: int = 20000, fan_in: int = 64
) -> DataFrame:
    """Clients with at least ``support`` of all timed requests, in one pass.

    With ``counters`` = k, every client at or above ``support * N`` is reported,
    none below ``(support - 1/k) * N``, and ``est_requests`` is at most N / k
    below the true count (k = 20,000 keeps it within 1% for clients near the
    support).  The merged summary is checkpointed, so N and the final filter
    read the small summary rather than the input again.
    """
    # Client texts travel as bytes: a line that is not valid UTF-8 must not
    # stop the job.  Every line has a client (possibly empty), never null.
    timed = requests.where(F.col("event_datetime").isNotNull()).select(
        F.col("ip").cast("binary").alias("ip")
    )
    partial = timed.mapInPandas(_summarize(counters, weighted=False), _SUMMARY_SCHEMA)
    # Merge summaries in a tree so no exchange carries more than
    # ``fan_in`` summaries per task; merging keeps the N / k bound.
    parts = partial.rdd.getNumPartitions()
    while parts > fan_in:
        parts = math.ceil(parts / fan_in)
        partial = partial.repartition(parts).mapInPandas(
            _summarize(counters, weighted=True), _SUMMARY_SCHEMA
        )
    merged = partial.groupBy("ip", "is_total").agg(F.sum("cnt").alias("cnt"))
    shared_root(requests.sparkSession)
    merged = merged.checkpoint()
    total = merged.where("is_total").agg(F.sum("cnt")).first()[0] or 0
    least = (support - 1.0 / counters) * total
    return merged.where(~F.col("is_total") & (F.col("cnt") >= max(least, 1))).select(
        F.col("ip").cast("string").alias("ip"), F.col("cnt").cast("double").alias("est_requests")
    )
