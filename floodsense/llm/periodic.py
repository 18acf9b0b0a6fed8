"""Periodic runs: stretches of a document that repeat the same words three times or more.

Periods are searched octave by octave.  For the periods m to 2m - 1 a document is
cut into tiles of several m words that overlap, with a boundary at every m words.
From a boundary b the Z-function says how many words agree with those one period
further on, the backward one how many before b do.  A run agrees with itself for
two periods at least, so some boundary in it is followed by a whole period of
agreement.  Tiles know nothing of each other: each gives the parts of runs that it
sees, and Spark stitches the parts of a document and period together.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodsense.llm.buffers import slices

#: Words of a tile; tiles of long periods have eight times the least period.
TILE = 1 << 15
#: Two primes and the bases of the word hashes; products of residues fit into 64 bits.
_FIELDS = ((2147483647, 911382323), (2147483629, 972663749))
RUN = "struct<start:long,length:long,period:long>"


@lru_cache
def _smallest_factors(limit: int) -> np.ndarray:
    factor = np.arange(limit + 1)
    for i in range(2, isqrt(limit) + 1):
        if factor[i] == i:
            multiples = factor[i * i :: i]
            multiples[multiples == np.arange(i * i, limit + 1, i)] = i
    return factor


class Agreement:
    """Where the words of a text equal those one period further on; words are given as numbers."""

    def __init__(self, words: np.ndarray):
        self.n, self.fields = len(words), []
        for prime, base in _FIELDS:
            power = np.ones(1, np.int64)
            while len(power) <= self.n:
                power = np.concatenate([power, power * (int(power[-1]) * base % prime) % prime])
            total = np.zeros(self.n + 1, np.int64)
            np.cumsum((words + 1) * power[: self.n] % prime, out=total[1:])
            self.fields.append((prime, power, total % prime))

    def same(self, at: np.ndarray, period: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether length words from at equal those one period further on."""
        out = np.ones(len(at), bool)
        for prime, power, total in self.fields:
            here, there = total[at + length] - total[at], total[at + period + length] - total[at + period]
            out &= (here % prime) * power[period] % prime == there % prime
        return out

    def z(self, at: np.ndarray, period: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """Z-function of the text from at (or back from it): words that agree, most at the most."""
        length = np.zeros(len(at), np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step := step >> 1:
            fits = np.flatnonzero(length + step <= most)
            start = at[fits] - length[fits] - step if back else at[fits] + length[fits]
            length[fits] += step * self.same(start, period[fits], step)
        return length

    def primitive(self, at: np.ndarray, _: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the length words from at are no repetition of fewer words."""
        factor = _smallest_factors(1 << int(length.max(initial=1)).bit_length())
        rest, out = length.copy(), np.ones(len(at), bool)
        while (open_ := np.flatnonzero(out & (rest > 1))).size:
            prime = factor[rest[open_]]
            part = length[open_] // prime
            out[open_] = ~self.same(at[open_], part, length[open_] - part)
            rest[open_] //= prime
        return out


def tiles(n: int, longest: int) -> Iterator[tuple[int, int, int]]:
    """(least period, first word, end) of the tiles of n words, for periods up to longest."""
    least = 1
    while least <= longest:
        size = max(TILE, 8 * least)
        for start in range(0, n, size):
            yield least, start, min(n, start + size)
        least *= 2


def parts(words: np.ndarray, longest: int) -> np.ndarray:
    """(period, start, end) of the places where words agree with those one period on, tile by tile.

    Only places that go on for two periods, of longest words at the most, are sure to be found.
    Parts of one run overlap or touch.  Periods that are multiples of a smaller one are left out.
    """
    found, agree = [np.zeros((0, 3), np.int64)], None
    n = len(words)
    for least, first, end in tiles(n, longest):
        bounds = len(range(first, min(end, n - 2 * least + 1), least))
        if not bounds:
            continue
        ahead = words[first + least : first + least + bounds * least].reshape(bounds, least)
        row, column = np.nonzero(ahead == words[first : first + bounds * least : least, None])
        at, period = first + row * least, least + column
        fits = at + 2 * period <= n
        at, period = at[fits], period[fits]
        for word in {least - 1, least // 2, least // 4}:
            fits = words[at + word] == words[at + word + period]
            at, period = at[fits], period[fits]
        agree = agree or Agreement(words)
        for test in (agree.same, agree.primitive):
            fits = test(at, period, period)
            at, period = at[fits], period[fits]
        if not len(at):
            continue
        on = agree.z(at, period, np.minimum(end + 2 * least, n - period) - at)
        back = agree.z(at, period, at - max(0, first - least), back=True)
        found.append(np.unique(np.stack([period, at - back, at + on], 1), axis=0))
    return np.concatenate(found)


def runs_of(texts: pa.Array, copies: int) -> Iterator[np.ndarray]:
    """(row, period, start, end) of the parts found in a column of texts, a slice of rows at a time.

    The texts of a slice are searched as one, with a number of its own between every two.
    """
    for top, end in slices(texts):
        first: dict[bytes, int] = {}
        numbers, ends, longest = [], [], 0
        for i in range(top, end):
            words = _words(texts[i])
            numbers += map(first.setdefault, words, range(len(numbers), len(numbers) + len(words)))
            longest = max(longest, len(words))
            numbers.append(len(numbers))
            ends.append(len(numbers))
        found = parts(np.array(numbers), longest // copies)
        row = np.searchsorted(ends, found[:, 1], "right")
        yield np.column_stack([row + top, found[:, 0], found[:, 1:] - np.array([0, *ends])[row, None]])


def _words(text: pa.Scalar) -> list[bytes]:
    return text.as_buffer().to_pybytes().split() if text.is_valid else []


def _address(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def find(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 24, copies: int = 3) -> DataFrame:
    """(key, address, runs) of the texts with periodic runs; address is a hash of the text.

    runs holds start, length and period (in words between ASCII white space, numbered
    from 0) of every stretch of shortest words and copies periods or more that no
    neighbouring word extends, by start, then period.  Only the smallest period of a
    stretch counts.  Null and empty texts have none; rows that repeat a key are told
    apart by their text.  copies is 3 or more.
    """
    if copies < 3:
        raise ValueError("shorter runs could lie between two boundaries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in runs_of(batch.column(2), copies):
                taken = [batch.column(k).take(pa.array(found[:, 0])) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*taken, *map(pa.array, found.T[1:].copy())], ["key", "address", "period", "start", "end"])

    source = docs.select(F.col(key).alias("key"), _address(F.col(text)).alias("address"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    seen = source.mapInArrow(search, f"key {kind}, address long, period long, start long, end long")
    before = Window.partitionBy("key", "address", "period").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True)).cast("long")
    upto = before.rowsBetween(Window.unboundedPreceding, 0)
    stitched = seen.withColumn("opens", opens).withColumn("run", F.sum("opens").over(upto))
    length = (F.max("end") - F.min("start") + F.col("period")).alias("length")
    runs = stitched.groupBy("key", "address", "period", "run").agg(F.min("start").alias("start"), length)
    long_enough = runs.where((F.col("length") >= shortest) & (F.col("length") >= copies * F.col("period")))
    # Ordered by start, then period, which decides because two runs differ in one of them.
    ordered = F.array_sort(F.collect_list(F.struct("start", "period", "length")))
    listed = F.transform(ordered, lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period")))
    return long_enough.groupBy("key", "address").agg(listed.alias("runs")).withColumnRenamed("key", key)


def collapse(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 24, copies: int = 3) -> DataFrame:
    """(key, runs, strongest, collapsed) for every document: its periodic runs and its text with one period of each.

    runs is as in find, and empty where a text has none.  strongest is the run with
    most periods (ties: smallest start, then period), or null.  collapsed has the
    words that are left, joined by single spaces; it is empty for a null text.
    """
    found = find(docs, key, text, shortest, copies).select(F.col(key).alias("__key"), F.col("address").alias("__address"), "runs")
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    same = F.col("key").eqNullSafe(F.col("__key")) & (_address(F.col("text")) == F.col("__address"))
    joined = source.join(found, same, "left").select("key", "text", "runs")

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, best = [], []
            for value, runs in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                words = _words(value)
                if runs:
                    keep = np.ones(len(words), bool)
                    for run in runs:
                        keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                left.append(b" ".join(words))
                best.append(min(runs or [None], key=lambda r: r and (-Fraction(r["length"], r["period"]), r["start"], r["period"])))
            run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(best, run), pa.array(left, pa.binary()).cast(pa.string())],
                ["key", "runs", "strongest", "collapsed"],
            )

    kind = joined.schema["key"].dataType.simpleString()
    out = joined.mapInArrow(shorten, f"key {kind}, runs array<{RUN}>, strongest {RUN}, collapsed string")
    return out.select(F.col("key").alias(key), F.coalesce("runs", F.array().cast(f"array<{RUN}>")).alias("runs"), "strongest", "collapsed")
