"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

Byte n-grams of the lower-cased text are hashed to buckets.  Each bucket's
presence in a document counts as much as the log ratio of its document
frequencies in toxic and other texts; a logistic regression is trained on these
scaled features.  Buckets without a clear ratio are dropped, so that a long text
gathers no noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodsense.llm.buffers import ascii_lower, ngram_buckets, slices, text_bytes
from floodsense.llm.frames import append_columns, sampled_texts, training_sample

SIZES = (4, 5, 6)
BITS = 18


@dataclass
class ToxicityModel:
    """weights: one for each bucket, zero where the bucket says nothing; bias: log-odds of a text without any."""

    weights: np.ndarray
    bias: float


def _features(column: pa.Array, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, bucket) pairs of the n-grams, only of chosen buckets if given."""
    data, rows = text_bytes(column)
    data = ascii_lower(data)
    pairs = []
    for size in SIZES:
        bucket = ngram_buckets(data, size, BITS)
        at = np.arange(len(bucket)) if chosen is None else np.flatnonzero(chosen[bucket])
        row = np.searchsorted(rows, at, "right") - 1
        inside = at + size <= rows[row + 1]
        pairs.append(row[inside] << BITS | bucket[at[inside]])
    pair = np.sort(np.concatenate(pairs))
    pair = pair[np.diff(pair, prepend=-1) != 0]
    return pair >> BITS, pair & ((1 << BITS) - 1)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << BITS), np.int64)
    seen = np.zeros(2, np.int64)
    for batch in batches:
        for start, end in slices(batch.column(1)):
            part = batch.slice(start, end - start)
            label = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            row, bucket = _features(part.column(1))
            np.add.at(counts, (label[row], bucket), 1)
            seen += np.bincount(label, minlength=2)
    used = np.flatnonzero(counts.sum(0))
    for start in range(0, len(used), 50_000):
        b = used[start : start + 50_000]
        yield pa.RecordBatch.from_pydict({"bucket": b, "clean": counts[0, b], "toxic": counts[1, b]})
    yield pa.RecordBatch.from_pydict({"bucket": np.array([-1]), "clean": seen[:1], "toxic": seen[1:]})


def _fit(label: np.ndarray, row: np.ndarray, value: np.ndarray, at: np.ndarray, size: int, decay: float) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient steps with momentum; classes weigh the same."""
    weight, bias = np.zeros(size), 0.0
    push, push_bias = np.zeros(size), 0.0
    share = np.where(label == 1, 0.5 / max(1, label.sum()), 0.5 / max(1, (1 - label).sum()))
    longest = max(1.0, np.bincount(row, value**2, len(label)).max(initial=0))
    for _ in range(1000):
        margin = np.bincount(row, weight[at] * value, len(label)) + bias
        error = share * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label)
        push = 0.9 * push - (np.bincount(at, error[row] * value, size) + decay * weight) * 4 / longest
        push_bias = 0.9 * push_bias - error.sum()
        weight, bias = weight + push, bias + push_bias
    return weight, bias


def train(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    per_label: int = 10_000, least_documents: int = 5, least_share: float = 0.002, least_ratio: float = 2.0,
    decay: float = 1e-5,
) -> ToxicityModel:
    """Learn from about per_label labelled documents of each label (0 or 1) that are not held out.

    least_documents, least_share and least_ratio choose the buckets: seen in so many
    and in such a share of the sampled documents, with a log ratio of that size.  Without documents of
    both labels the model scores every text 0.
    """
    sample = training_sample(labels.where(labels[label].isin(0, 1)), key, label, per_label).distinct()
    texts = sampled_texts(docs, key, text, sample)
    counts = texts.mapInArrow(_document_frequencies, "bucket long, clean long, toxic long")
    sums = counts.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    often = (F.col("clean") + F.col("toxic") >= least_documents) | (F.col("bucket") < 0)
    table = sums.where(often).toPandas().to_numpy(np.int64)
    n_clean, n_toxic = table[table[:, 0] == -1, 1:].sum(0)
    ratio = np.zeros(1 << BITS)
    if not n_clean or not n_toxic:
        return ToxicityModel(ratio.astype(np.float32), -30.0)
    bucket, clean, toxic = table[table[:, 0] >= 0].T
    log_ratio = np.log((toxic + 1) / (n_toxic + 2)) - np.log((clean + 1) / (n_clean + 2))
    use = (clean + toxic >= max(least_documents, least_share * (n_clean + n_toxic))) & (np.abs(log_ratio) >= least_ratio)
    ratio[bucket[use]] = log_ratio[use]
    chosen = ratio != 0

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1)):
                part = batch.slice(start, end - start)
                row, found = _features(part.column(1), chosen)
                lists = np.split(found, np.searchsorted(row, np.arange(1, len(part))))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int32()), pa.array(lists, pa.list_(pa.int32()))], ["label", "buckets"]
                )

    rows = texts.mapInArrow(present, "label int, buckets array<int>").toPandas()
    sizes = rows.buckets.map(len).to_numpy(np.int64)
    found = np.concatenate([np.zeros(0, np.int64), *rows.buckets]).astype(np.int64)
    columns, at = np.unique(found, return_inverse=True)
    weight, bias = _fit(
        rows.label.to_numpy(np.float64), np.repeat(np.arange(len(rows)), sizes), ratio[found], at, len(columns), decay
    )
    weights = np.zeros(1 << BITS, np.float32)
    weights[columns] = weight * ratio[columns]
    return ToxicityModel(weights, bias)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """docs with score (0 to 1, higher: more likely toxic) and predicted (1 from the threshold on).

    An empty or null text has no n-grams and gets the score of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        weights = shared.value.weights
        row, bucket = _features(column, weights != 0)
        margin = np.bincount(row, weights[bucket], len(column)) + shared.value.bias
        value = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        return [pa.array(value), pa.array((value >= threshold).astype(np.int32))]

    return append_columns(docs, text, "score double, predicted int", compute)
