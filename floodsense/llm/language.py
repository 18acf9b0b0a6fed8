"""Language of documents that may mix several languages.

Each language has a distribution over hashed character trigrams, learned from
labelled texts.  A document is a mixture of languages: expectation-maximisation
over its short runs of words estimates the proportions.  Starting from all
languages, the weakest one is dropped as long as the likelihood loses less than
the penalty for one more language; the largest proportion names the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodsense.llm.buffers import ascii_lower, ngram_buckets, slices, text_bytes, words
from floodsense.llm.frames import append_columns, sampled_texts, training_sample

SIZE = 3
BITS = 16
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """names: the languages; log_share: log probability of each bucket (row) in each language (column)."""

    names: list[str]
    log_share: np.ndarray


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for start, end in slices(batch.column(1)):
            part = batch.slice(start, end - start)
            data, rows = text_bytes(part.column(1))
            bucket = ngram_buckets(ascii_lower(data), SIZE, BITS)
            for i, name in enumerate(part.column(0).to_pylist()):
                mine = bucket[rows[i] : max(rows[i], rows[i + 1] - SIZE + 1)]
                counts[name] = counts.get(name, 0) + np.bincount(mine, minlength=1 << BITS)
    for name, n in counts.items():
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"label": pa.array([name] * len(used), pa.string()), "bucket": used, "n": n[used]})


def train(
    docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
    per_language: int = 2_000, smoothing: float = 0.1,
) -> LanguageModel:
    """Learn from about per_language documents of each language that are not held out.

    Rows without a language, and empty tables, teach nothing; a model without
    languages calls every text unknown.
    """
    sample = training_sample(docs, key, label, per_language).distinct()
    texts = sampled_texts(docs, key, text, sample).withColumn("label", F.col("label").cast("string"))
    counts = texts.mapInArrow(_bucket_counts, "label string, bucket long, n long")
    table = counts.groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(table.label.unique())
    share = np.full((1 << BITS, len(names)), smoothing)
    for i, name in enumerate(names):
        own = table[table.label == name]
        share[own.bucket.to_numpy(np.int64), i] += own.n.to_numpy(np.float64)
    return LanguageModel(names, np.log(share / share.sum(0)).astype(np.float32))


def _letters(column: pa.Array, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether each row has a letter of any script."""
    small = data | 32
    latin = np.concatenate([[0], np.cumsum((small >= 97) & (small <= 122))])
    has = latin[rows[1:]] > latin[rows[:-1]]
    for i in np.flatnonzero(~has & (np.diff(rows) > 0)):
        has[i] = any(c.isalpha() for c in column[int(i)].as_py() or "")
    return has


def _runs(data: np.ndarray, rows: np.ndarray, log_share: np.ndarray, run_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Row of each run of words, and the log-likelihood of its trigrams in each language."""
    bucket = np.zeros(len(data), np.int64)
    found = ngram_buckets(data, SIZE, BITS)
    bucket[: len(found)] = found
    start, _ = words(data, rows)
    row = np.searchsorted(rows, start, "right") - 1
    place = np.arange(len(start)) - np.searchsorted(row, row)
    first = place % run_words == 0
    likelihood = log_share[bucket]
    for back in range(1, SIZE):  # trigrams that would reach into the next row
        at = rows[1:] - back
        likelihood[at[at >= rows[:-1]]] = 0
    return row[first], np.add.reduceat(likelihood, start[first], axis=0, dtype=np.float64) if len(start) else np.zeros((0, log_share.shape[1]))


def _mixture(row: np.ndarray, share: np.ndarray, allowed: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in each document, and the log-likelihood they reach.

    row: ascending document numbers of the runs, none missing; share: likelihoods of the runs.
    """
    first = np.searchsorted(row, np.arange(len(allowed)))
    n = np.diff(np.append(first, len(row)))
    part = allowed / allowed.sum(1, keepdims=True)
    for _ in range(steps):
        joint = share * part[row]
        total = joint.sum(1, keepdims=True)
        part = np.add.reduceat(joint / np.maximum(total, 1e-300), first, axis=0) / n[:, None]
    total = (share * part[row]).sum(1)
    return part, np.add.reduceat(np.log(np.maximum(total, 1e-300)), first)


def mixtures(row: np.ndarray, likelihood: np.ndarray, penalty: float, steps: int = 12) -> np.ndarray:
    """Proportions of the languages chosen for each document by penalised likelihood."""
    share = np.exp(likelihood - likelihood.max(1, keepdims=True))
    documents = row[-1] + 1
    allowed = np.ones((documents, likelihood.shape[1]), bool)
    part, reached = _mixture(row, share, allowed, steps)
    open_ = np.arange(documents)
    while len(open_):
        open_ = open_[allowed[open_].sum(1) > 1]
        if not len(open_):
            break
        tried = allowed[open_].copy()
        tried[np.arange(len(open_)), np.where(tried, part[open_], 2).argmin(1)] = False
        number = np.full(documents, -1)
        number[open_] = np.arange(len(open_))
        mine = number[row] >= 0
        smaller, likely = _mixture(number[row[mine]], share[mine], tried, steps)
        better = reached[open_] - likely <= penalty
        open_ = open_[better]
        allowed[open_], part[open_], reached[open_] = tried[better], smaller[better], likely[better]
    return part


def predict(
    docs: DataFrame, model: LanguageModel, text: str = "text", run_words: int = 5, penalty: float = 6.0
) -> DataFrame:
    """docs with lang_pred, score (its proportion, 0 to 1) and languages (all chosen, largest first).

    A null or empty text, and one without a letter, is "und" with score 0.  penalty
    is the log-likelihood that one more language has to add.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        names, log_share = shared.value.names, shared.value.log_share
        data, rows = text_bytes(column)
        name, score, chosen = [UNKNOWN] * len(column), np.zeros(len(column)), [[] for _ in column]
        known = _letters(column, data, rows) if names else np.zeros(len(column), bool)
        row, likelihood = _runs(ascii_lower(data), rows, log_share, run_words) if known.any() else (None, None)
        if known.any():
            mine = known[row]
            ids, row = np.unique(row[mine], return_inverse=True)
            part = mixtures(row, likelihood[mine], penalty)
            order = np.argsort(-part, axis=1, kind="stable")
            for i, parts, best in zip(ids, part, order, strict=True):
                name[i], score[i] = names[best[0]], min(1.0, parts[best[0]])
                chosen[i] = [names[k] for k in best if parts[k] > 0]
        return [pa.array(name, pa.string()), pa.array(score), pa.array(chosen, pa.list_(pa.string()))]

    return append_columns(docs, text, "lang_pred string, score double, languages array<string>", compute)


def keep_clear(docs: DataFrame, model: LanguageModel, text: str = "text", least_share: float = 0.4) -> DataFrame:
    """The documents whose main language has at least least_share of the text, with the columns of docs.

    A model that has learned no language cannot tell: then all texts with a letter stay.
    """
    if not model.names:
        return docs.where(F.regexp_like(F.col(f"`{text}`"), F.lit(r"\p{L}")))
    names = [f"c{i}" for i in range(len(docs.columns))]  # no column of docs meets those of the prediction
    found = predict(docs.toDF(*names), model, names[docs.columns.index(text)])
    clear = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_share)
    return found.where(clear).select(*names).toDF(*docs.columns)
