"""Quality grades by ordinal cumulative-link regression on hashed text.

One weight vector over the shares of hashed character trigrams gives a document's
position on a line; ordered thresholds cut the line into grades.  The logistic
link turns the distances to the thresholds into the probability of each grade or
better, which a selection can use directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodsense.llm.buffers import ngram_buckets, slices, text_bytes
from floodsense.llm.frames import append_columns, sampled_texts, training_sample

SIZE = 3
BITS = 11


@dataclass
class GradeModel:
    """grades: ascending; weights: of the trigram buckets; thresholds: ascending, one fewer than grades."""

    grades: list[float]
    weights: np.ndarray
    offset: float
    thresholds: np.ndarray


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slices(batch.column(1)):
            part = batch.slice(start, end - start)
            data, rows = text_bytes(part.column(1))
            bucket = ngram_buckets(data, SIZE, BITS)
            share = [np.bincount(bucket[a : max(a, b - SIZE + 1)], minlength=1 << BITS) / max(1, b - a - SIZE + 1)
                     for a, b in zip(rows[:-1], rows[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).cast(pa.float64()), pa.array([s.astype(np.float32) for s in share], pa.list_(pa.float32()))],
                ["grade", "shares"],
            )


def fit_ordinal(x: np.ndarray, grade: np.ndarray, n_grades: int, decay: float = 1e-3, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds that maximise the likelihood; every grade counts the same.

    x: standardised features; grade: 0 to n_grades - 1.
    """
    weights = np.zeros(x.shape[1], np.float32)
    thresholds = np.arange(n_grades - 1) - (n_grades - 2) / 2.0
    push, push_thresholds = np.zeros_like(weights), np.zeros_like(thresholds)
    share = 1.0 / n_grades / np.maximum(1, np.bincount(grade, minlength=n_grades))[grade]
    rate = 1.0 / max(1e-9, float((x**2).sum(1).mean()))
    for _ in range(steps):
        place = x @ weights
        above = 1 / (1 + np.exp(-np.clip(place[:, None] - thresholds, -30, 30)))  # P(grade > k)
        edge = np.hstack([np.ones((len(x), 1)), above, np.zeros((len(x), 1))])
        slope = edge * (1 - edge)
        rows = np.arange(len(x))
        likely = np.maximum(edge[rows, grade] - edge[rows, grade + 1], 1e-9)
        lower, upper = share * slope[rows, grade] / likely, share * slope[rows, grade + 1] / likely
        push = 0.9 * push + rate * (x.T @ (lower - upper).astype(np.float32) - decay * weights)
        down = np.bincount(grade, lower, n_grades)[1:]
        up = np.bincount(grade, upper, n_grades)[:-1]
        push_thresholds = 0.9 * push_thresholds + 0.5 * (up - down)
        weights, thresholds = weights + push, np.sort(thresholds + push_thresholds)
    return weights, thresholds


def train(
    docs: DataFrame, ratings: DataFrame, key: str = "doc_id", text: str = "text", grade: str = "grade", per_grade: int = 1_500
) -> GradeModel:
    """Learn from about per_grade rated documents of each grade (a number) that are not held out.

    With fewer than two grades among them, every document gets the one grade, or 0.
    """
    sample = training_sample(ratings, key, grade, per_grade).distinct()
    rows = sampled_texts(docs, key, text, sample).mapInArrow(_shares, "grade double, shares array<float>").toPandas()
    grades = sorted(rows.grade.unique())
    if len(grades) < 2:
        return GradeModel(grades or [0.0], np.zeros(1 << BITS), 0.0, np.zeros(0))
    x = np.stack(rows.shares.to_numpy()).astype(np.float32)
    mean, spread = x.mean(0), x.std(0) + 1e-4
    weights, thresholds = fit_ordinal((x - mean) / spread, np.searchsorted(grades, rows.grade), len(grades))
    return GradeModel(grades, weights / spread, -float(weights @ (mean / spread)), thresholds)


def grade(docs: DataFrame, model: GradeModel, text: str = "text") -> DataFrame:
    """docs with expected_grade and at_least: the probability of each grade or a better one, lowest first.

    A null or empty text, or one shorter than a trigram, is graded as a text
    without any known trigram.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        m = shared.value
        data, rows = text_bytes(column)
        total = np.concatenate([[0.0], np.cumsum(m.weights[ngram_buckets(data, SIZE, BITS)], dtype=np.float64)])
        last = np.minimum(np.maximum(rows[:-1], rows[1:] - SIZE + 1), len(total) - 1)
        first = np.minimum(rows[:-1], last)
        place = (total[last] - total[first]) / np.maximum(1, last - first) + m.offset
        above = 1 / (1 + np.exp(-np.clip(place[:, None] - m.thresholds, -30, 30)))
        at_least = np.hstack([np.ones((len(column), 1)), above])
        expected = m.grades[0] + above @ np.diff(m.grades)
        return [pa.array(expected), pa.array(list(at_least), pa.list_(pa.float64()))]

    return append_columns(docs, text, "expected_grade double, at_least array<double>", compute)


def ratings_from_labels(labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Grades 0 (low quality), 1 (good but toxic) and 2 (good) from the columns quality and toxic.

    Unknown quality gives a null grade, which teaches nothing.
    """
    good = F.when(F.col("toxic") == 1, 1).otherwise(2)
    return labels.select(key, F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, good).alias("grade"))
