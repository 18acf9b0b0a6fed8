"""Removes passages that repeat: of every window of words only the first occurrence stays.

Windows are the edges of a de Bruijn graph: each leads from its first words to its last
ones.  Edges that always follow one another form a path without branches, which is
compacted into one row with its first place in the corpus, its source.  Wherever the
path starts elsewhere, all its words repeat the source.

Most windows occur once and need not enter the graph.  Each has an anchor, its smallest
run of some words by hash, which equal windows share; only windows whose anchor occurs
twice go on.  Stretches of such windows that are equal as a whole, as in copies of a
document, enter the graph once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodsense.llm.buffers import counts_per_row, mix, slices, span_hashes, spans, text_bytes, words
from floodsense.llm.frames import checkpointed
from floodsense.llm.tallies import BitTable, tally, with_keys

SLICE_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15


def joined_hashes(word: np.ndarray, size: int) -> np.ndarray:
    """Hash of the size words from each word on."""
    def chain(a: np.ndarray, a_size: int, b: np.ndarray, b_size: int) -> np.ndarray:
        n = max(0, len(b) - a_size)
        return a[:n] * np.uint64(pow(_BASE, b_size, 1 << 64)) + b[a_size : a_size + n]

    out, done, power, width = word, 0, word, 1
    while width <= size:
        if size & width:
            out, done = (chain(out, done, power, width) if done else power), done + width
        power, width = chain(power, width, power, width), 2 * width
    return mix(out)


def sliding(pick: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """Smallest or largest of each width neighbours."""
    done = 1
    while done < width and len(x):
        step = min(done, width - done)
        x, done = pick(x[: max(0, len(x) - step)], x[step:]), done + step
    return x


class Windows:
    """The windows of size words in a slice of texts: hashes, rows, and which lie in one text."""

    def __init__(self, texts: pa.Array, size: int):
        data, rows = text_bytes(texts)
        start, end = words(data, rows)
        word = span_hashes(data, start, end)
        self.row = np.repeat(np.arange(len(texts)), counts_per_row(start, rows))
        self.first = np.searchsorted(self.row, np.arange(len(texts)))
        self.hashes = joined_hashes(word, size)
        n = len(self.hashes)
        self.whole = self.row[:n] == self.row[size - 1 : size - 1 + n]
        width = (size + 1) // 2
        self.runs = joined_hashes(word, size - width + 1)
        self.anchor = sliding(np.minimum, self.runs, width)
        self.chosen = np.zeros(len(self.runs), bool)
        if n:
            padded = np.concatenate([np.zeros(width - 1, np.uint64), np.where(self.whole, self.anchor, 0), np.zeros(width - 1, np.uint64)])
            self.chosen = sliding(np.maximum, padded, width) == self.runs


def stretches(source: DataFrame, size: int) -> DataFrame:
    """(key, start, n, edges, content) of the stretches of n windows from word start on that may all repeat."""
    def anchors(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for start, end in slices(batch.column(1), SLICE_BYTES):
            found = Windows(batch.column(1).slice(start, end - start), size)
            yield 0, found.runs[found.chosen]

    repeated = BitTable.of(tally(source, anchors, 2))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1), SLICE_BYTES):
                found = Windows(batch.column(1).slice(start, end - start), size)
                # A stretch also ends where the next text begins, since no window there is whole.
                first, last = spans(found.whole & repeated.has(found.anchor), found.first[:0])
                row = found.row[first]
                edges = pa.array([found.hashes[a:b].tobytes() for a, b in zip(first, last, strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + start)), pa.array(first - found.first[row]), pa.array(last - first), edges],
                    ["key", "start", "n", "edges"],
                )

    found = source.mapInArrow(cut, "key long, start long, n long, edges binary")
    return found.withColumn("content", F.xxhash64("edges", "n"))


def edges(distinct: DataFrame, only: BitTable | None = None) -> DataFrame:
    """(edge, around, key, start) of each window of the stretches, or of those in only.

    around has 16 bits each of the hashes of the windows before and after it, 0 for none.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end in slices(batch.column(3), SLICE_BYTES):
                part = batch.slice(at, end - at)
                n = part.column(2).to_numpy()
                edge = np.frombuffer(b"".join(part.column(3).to_pylist()), np.uint64)
                first = np.repeat(np.cumsum(n) - n, n)
                place = np.arange(len(edge)) - first
                print_ = np.maximum(edge >> np.uint64(48), np.uint64(1))
                before = np.where(place > 0, np.roll(print_, 1), 0)
                after = np.where(place < np.repeat(n, n) - 1, np.roll(print_, -1), 0)
                around = (before << np.uint64(16) | after).astype(np.uint32).view(np.int32)
                row, start = np.repeat(np.arange(len(n)), n), place + np.repeat(part.column(1).to_numpy(), n)
                taken = np.flatnonzero(only.has(edge)) if only else np.arange(len(edge))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(edge.view(np.int64)[taken]), pa.array(around[taken]), part.column(0).take(pa.array(row[taken])), pa.array(start[taken])],
                    ["edge", "around", "key", "start"],
                )

    return distinct.select("key", "start", "n", "edges").mapInArrow(unpack, "edge long, around int, key long, start long")


def compacted(occurring: DataFrame) -> DataFrame:
    """(edge, key, start, n): the paths of repeated edges, by their first edge, with their source and length.

    An edge continues a path if it and the one before occur equally often, always together.
    A path is a stretch of its source, so sorting the sources of edges finds it.
    """
    repeated = occurring.groupBy("edge").agg(
        F.min(F.struct("key", "start")).alias("source"), F.count("*").alias("times"), F.bit_and("around").alias("all"), F.bit_or("around").alias("any")
    ).where("times > 1")
    # Bits that only some occurrences have around them show different neighbours.  Two edges
    # are tied only if both see the other alone, and as often as themselves.
    mixed, low = F.col("all").bitwiseXOR(F.col("any")), F.lit(0xFFFF)
    before, after = F.shiftrightunsigned("all", 16), F.col("all").bitwiseAND(low)
    placed = repeated.select(
        "edge", "source.key", "source.start", "times", ((F.shiftrightunsigned(mixed, 16) == 0) & (before != 0)).alias("one_before"),
        ((mixed.bitwiseAND(low) == 0) & (after != 0)).alias("one_after"),
    )
    along = Window.partitionBy("key").orderBy("start")
    goes_on = F.col("one_before") & F.lag("one_after").over(along) & (F.lag("times").over(along) == F.col("times")) & (F.lag("start").over(along) + 1 == F.col("start"))
    opened = placed.withColumn("opens", F.when(goes_on, 0).otherwise(1))
    numbered = opened.withColumn("path", F.sum("opens").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("key", "path").agg(F.min_by("edge", "start").alias("edge"), F.min("start").alias("start"), F.count("*").alias("n"))


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 20) -> DataFrame:
    """(key, start, end, source_key, source_start) of spans of size words or more that repeat an earlier one.

    Places are words between ASCII white space, from 0.  Earlier means in a document with
    a smaller key, or before in the same one; where the span repeats several places, one of
    them is given.  Spans can overlap.
    """
    source = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    found = stretches(source, size)
    first = F.min(F.struct("key", "start")).alias("source")
    distinct = checkpointed(found.groupBy("content").agg(first, F.first("n").alias("n"), F.first("edges").alias("edges")))
    placed = found.select("key", "start", "n", "content").join(distinct.select("content", "source"), "content")
    copies = placed.where(F.struct("key", "start") != F.col("source")).select("key", "start", "n", "source")
    sources = distinct.select("source.key", "source.start", "n", "edges")

    def held(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for at, end in slices(batch.column(0), SLICE_BYTES):
            yield 0, np.frombuffer(b"".join(batch.column(0).slice(at, end - at).to_pylist()), np.uint64)

    # Many windows of the stretches repeat only in equal stretches; they are not needed as edges.
    repeated = BitTable.of(tally(sources.select("edges"), held, 2))
    paths = checkpointed(compacted(edges(sources, repeated)).select("edge", "n", F.struct("key", "start").alias("source")))
    starts = edges(sources, BitTable.of(paths.select(F.col("edge").alias("hash"))))
    later = starts.drop("around").join(paths, "edge").where(F.struct("key", "start") != F.col("source"))
    return copies.unionByName(later.drop("edge")).select(
        F.col("key").alias(key), "start", (F.col("start") + F.col("n") + size - 1).alias("end"),
        F.col("source.key").alias("source_key"), F.col("source.start").alias("source_start"),
    )


def remove(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 20) -> DataFrame:
    """(key, n_words, n_removed, kept) for every document: its text without the spans that repeat earlier ones.

    kept has the words that stay, joined by single spaces; it is empty for a null text.
    Keys are integers.  Rows that repeat a key count as one document and are cut at the
    same places.  Rows without a key are neither cut nor a source for others.
    """
    cut = F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")
    cuts = checkpointed(repeated_spans(docs, key, text, size).groupBy(F.col(key).alias("__key")).agg(cut))
    touched = BitTable.of(cuts.select(F.col("__key").alias("hash")))
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))

    def keep(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start, end in slices(batch.column(1), SLICE_BYTES):
            part, n, left, kept = batch.slice(start, end - start), [], [], []
            cuts_of = part.column(2) if part.num_columns > 2 else pa.nulls(len(part))
            for value, spans_of in zip(part.column(1), cuts_of, strict=True):
                own = value.as_buffer().to_pybytes().split() if value.is_valid else []
                n.append(len(own))
                if spans_of.is_valid:
                    stays = np.ones(len(own), bool)
                    for span in spans_of.as_py():
                        stays[span["start"] : span["end"]] = False
                    own = [own[i] for i in np.flatnonzero(stays)]
                left.append(len(own))
                kept.append(b" ".join(own))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(n, pa.int64()), pa.array(np.array(n, np.int64) - np.array(left, np.int64)), pa.array(kept, pa.binary()).cast(pa.string())],
                ["key", "n_words", "n_removed", "kept"],
            )

    def keep_moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from keep(batch)

    def keep_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from keep(batch.filter(pa.array(~touched.has_keys(batch.column(0)))))

    # Only texts that may be cut move to their cuts; the others are done where they are read, in one pass.
    moved = with_keys(source, "key", touched).join(cuts, F.col("key") == F.col("__key"), "left").select("key", "text", "spans")
    result = "key long, n_words long, n_removed long, kept string"
    return moved.mapInArrow(keep_moved, result).unionByName(source.mapInArrow(keep_others, result)).withColumnRenamed("key", key)
