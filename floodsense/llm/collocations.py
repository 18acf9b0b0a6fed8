"""Collocations: phrases of two to four words that are frequent for the words they are made of.

Frequent phrases are mined by Toivonen's method.  A sample of the documents, judged by
a lowered threshold, proposes phrases.  One pass over all documents counts them
exactly, and with them their negative border: every phrase whose parts are proposed
though it is not.  Where a phrase of the border turns out frequent, longer ones around
it may have been missed, so a further pass counts those, until nothing new is found.

Tasks look proposals up in a table of bits of fixed size.  Bits that phrases share can
only let more phrases be counted.  Counts are exact up to collisions of 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodsense.llm.buffers import ascii_lower, mix, slices, span_hashes, spans, text_bytes
from floodsense.llm.frames import checkpointed
from floodsense.llm.tallies import BitTable, tally

MOST_WORDS = 4
SLICE_BYTES = 4 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BREAKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))


def admitted(proposals: BitTable, shorter: np.ndarray) -> np.ndarray:
    """Which phrases have both parts that are one word shorter among the proposals; shorter has the parts from each word on."""
    inside = proposals.has(shorter)
    return inside[:-1] & inside[1:]


class Phrases:
    """All phrases of a slice of texts: hashes[k] and whole[k] of the k words from each word on.

    whole tells which lie in one piece, between the marks that end a phrase.
    """

    def __init__(self, texts: pa.Array, langs: pa.Array):
        data, rows = text_bytes(texts)
        self.data = ascii_lower(data)
        breaks = _BREAKS[self.data]
        self.start, self.end = spans(~(breaks | (self.data == 32) | (self.data == 9)), rows)
        self.row = np.searchsorted(rows, self.start, "right") - 1
        piece = np.cumsum(breaks)[self.start] + self.row
        coded = langs.dictionary_encode()
        seeds = [int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in coded.dictionary.to_pylist()]
        self.seed = np.array(seeds or [0], np.uint64)[coded.indices.to_numpy()[self.row]]
        word = span_hashes(self.data, self.start, self.end)
        self.hashes, self.whole = [self.seed, mix(word + self.seed)], [np.ones(len(word), bool)] * 2
        for k in range(2, MOST_WORDS + 1):
            self.hashes.append(mix(self.hashes[-1][:-1] * _BASE + word[k - 1 :]))
            self.whole.append(piece[k - 1 :] == piece[: max(0, len(word) - k + 1)])

    def text(self, first: int, words: int) -> bytes:
        return b" ".join(self.data[self.start[i] : self.end[i]].tobytes() for i in range(first, first + words))


def counts(source: DataFrame, least: int, now: BitTable | None = None, before: BitTable | None = None) -> DataFrame:
    """(kind, hash, f, known) of the phrases with f >= least in source (lang, text); kind is the number of words.

    Counted are single words and the phrases whose parts are among the proposals now
    (without them all phrases), but not what the earlier proposals before had counted.
    known tells which were proposed themselves.  Kind 0 stands for a language and all its words.
    """
    def values(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for start, end in slices(batch.column(1), SLICE_BYTES):
            found = Phrases(batch.column(1).slice(start, end - start), batch.column(0).slice(start, end - start))
            for size in range(2 if before else 0, MOST_WORDS + 1):
                counted = found.whole[size]
                if size > 1 and now:
                    counted = counted & admitted(now, found.hashes[size - 1])
                if size > 1 and before:
                    counted = counted & ~admitted(before, found.hashes[size - 1])
                yield size, found.hashes[size][counted]

    return tally(source.select("lang", "text"), values, least, now)


def frequent_phrases(source: DataFrame, least: int, share: float = 0.125) -> DataFrame:
    """(kind, hash, f) of every phrase of up to four words with f >= least; share of the documents is the sample."""
    expected = least * share
    now, before = BitTable.of(counts(source.sample(share, seed=1), max(1, ceil(expected - sqrt(expected))))), None
    found = None
    while True:
        new = checkpointed(counts(source, least, now, before))
        found = new if found is None else found.unionByName(new)
        missed = new.where(~F.col("known") & F.col("kind").between(1, MOST_WORDS - 1))
        if missed.isEmpty():
            return found.select("kind", "hash", "f")
        now, before = now | BitTable.of(missed), now


def _spelled_by_tasks(source: DataFrame, wanted: BitTable) -> DataFrame:
    """(hash, lang, phrase) of the wanted phrases in source; each task names a phrase once."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = np.zeros(0, np.uint64)
        for batch in batches:
            for start, end in slices(batch.column(1), SLICE_BYTES):
                langs = batch.column(0).slice(start, end - start)
                found = Phrases(batch.column(1).slice(start, end - start), langs)
                for size in range(2, MOST_WORDS + 1):
                    at = np.flatnonzero(found.whole[size] & wanted.has(found.hashes[size]))
                    value, first = np.unique(found.hashes[size][at], return_index=True)
                    new = ~np.isin(value, named)
                    value, at = value[new], at[first[new]]
                    named = np.union1d(named, value)
                    text = pa.array([found.text(i, size) for i in at], pa.binary()).cast(pa.string())
                    yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), langs.take(pa.array(found.row[at])), text], ["hash", "lang", "phrase"])

    return source.select("lang", "text").mapInArrow(spell, "hash long, lang string, phrase string")


def spelled(source: DataFrame, frequent: DataFrame, shares: tuple[float, ...] = (1 / 64, 1 / 8)) -> DataFrame:
    """(hash, lang, phrase) of every frequent phrase of two words or more.

    Small samples of the documents name most phrases, so that not every task names every
    phrase.  All documents are then read for those that no sample holds.
    """
    left, names = frequent.where("kind > 1").select("hash"), None
    for share in (*shares, None):
        part = source if share is None else source.sample(share, seed=2)
        found = _spelled_by_tasks(part, BitTable.of(left)).join(left, "hash", "left_semi")
        found = checkpointed(found.groupBy("hash").agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase")))
        names = found if names is None else names.unionByName(found)
        left = left.join(found, "hash", "left_anti")
    return names


def cuts(names: DataFrame) -> DataFrame:
    """names with a row for each way to cut the phrase in two: cut (words of the first part), first and rest (hashes)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = Phrases(batch.column(2), batch.column(1))
            start = np.searchsorted(found.row, np.arange(batch.num_rows))
            size = np.bincount(found.row, minlength=batch.num_rows)
            for first in range(1, MOST_WORDS):
                for rest in range(1, MOST_WORDS - first + 1):
                    own = np.flatnonzero(size == first + rest)
                    parts = found.hashes[first][start[own]], found.hashes[rest][start[own] + first]
                    rows = batch.take(pa.array(own))
                    yield pa.RecordBatch.from_arrays(
                        [*rows.columns, pa.array([size_ for size_ in size[own]], pa.int32()), pa.array([first] * len(own), pa.int32()), *[pa.array(p.view(np.int64)) for p in parts]],
                        ["hash", "lang", "phrase", "size", "cut", "first", "rest"],
                    )

    return names.select("hash", "lang", "phrase").mapInArrow(cut, "hash long, lang string, phrase string, size int, cut int, first long, rest long")


def mine(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, most: int = 2000, covered_percent: int = 80
) -> DataFrame:
    """The most phrases of each language that score best: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z), cut into pieces at .,;:!? and line breaks, and those
    into words at spaces and tabs.  a, l and r count the phrase and its two parts within
    pieces, and n all words of the language; a row without a language counts as "und", a
    null text as empty.  The score is 2,000,000 * a / (l + r), rounded down, for the cut
    that makes it lowest.  A phrase is left out if a longer one around it has
    covered_percent of its occurrences or more.  Ties go to the more frequent phrase, then
    by its bytes.
    """
    source = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = checkpointed(frequent_phrases(source, least))
    counted = found.select("hash", "f")
    named = spelled(source, found).join(counted.withColumnRenamed("f", "a"), "hash")
    parts = (
        cuts(named).join(counted.toDF("hash", "a"), "hash")
        .join(counted.toDF("first", "l"), "first").join(counted.toDF("rest", "r"), "rest")
    )
    parts = checkpointed(parts)
    around = parts.where("size > 2").select(F.explode(F.array(
        F.when((F.col("cut") == 1) & (100 * F.col("a") >= covered_percent * F.col("r")), F.col("rest")),
        F.when((F.col("cut") == F.col("size") - 1) & (100 * F.col("a") >= covered_percent * F.col("l")), F.col("first")),
    )).alias("hash")).where("hash IS NOT NULL").distinct()
    score = F.expr("CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(19,0)) div CAST(l + r AS DECIMAL(20,0))")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    scored = parts.groupBy("hash", "lang", "phrase", "a").agg(lowest).join(around, "hash", "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return _with_totals(best, found).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("lowest.l").alias("l"), F.col("lowest.r").alias("r"),
        "n", F.col("lowest.score").alias("score"),
    )


def _with_totals(phrases: DataFrame, found: DataFrame) -> DataFrame:
    """phrases with n, the number of all words of their language."""
    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = Phrases(pa.array(["x"] * batch.num_rows), batch.column(0)).seed if batch.num_rows else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(value.view(np.int64))], ["lang", "hash"])

    langs = phrases.select("lang").distinct().mapInArrow(seed, "lang string, hash long")
    totals = langs.join(found.where("kind = 0").select("hash", F.col("f").alias("n")), "hash").select("lang", "n")
    return phrases.join(totals, "lang")
