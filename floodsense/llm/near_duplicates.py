"""Exact Jaccard join of documents on their word shingles, as a join in a metric space.

Screening.  A set can only have a neighbour if most of its shingles occur in other
sets too, which few documents fulfil.  Two sets within the distance also differ in
few shingles.  The shingle space is cut into more slices than that, so both agree in
some slice as a whole.  Documents that share such a slice are tied together; all
links lie inside the connected candidates.  In a large corpus, passages that many
texts have tie most candidates into one group.  Short parity prints, which differ in
no more bits than the sets do in shingles, take that group apart before texts move.

Joining.  A group of candidates is cut into Voronoi regions around pivots.  By the
triangle inequality, a document whose distance to another region's pivot exceeds
the one to its own by no more than twice the threshold can have a neighbour there
and is replicated to it.  Regions are cut again until they are small or no longer
shrink, and then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from floodsense.llm.buffers import (
    ascii_lower, counts_per_row, distinct_per_row, mix, shingles, slices, span_hashes, text_bytes, words,
)
from floodsense.llm.components import connected_components, tiles
from floodsense.llm.frames import checkpointed
from floodsense.llm.tallies import BitTable, with_keys

_PART = np.uint64(0xD6E8FEB86659FD93)
#: Shingles that one task compares at most (twice as many where two parts of a group meet).
MOST_SHINGLES = 2_000_000
#: Parity prints that one task compares at most (twice as many where two parts of a group meet).
MOST_PRINTS = 20_000
PRINT_BITS = 1024


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows and values of the distinct shingles, the size of each set, and an id made from its content."""
    data, rows = text_bytes(texts)
    data = ascii_lower(data)
    start, end = words(data, rows)
    row, value = distinct_per_row(*shingles(span_hashes(data, start, end), counts_per_row(start, rows), size))
    n = np.bincount(row, minlength=len(texts))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value))])
    last = np.cumsum(n)
    return row, value, n, mix(total[last] - total[last - n] + n.astype(np.uint64)).view(np.int64)


def covered_sets(source: DataFrame, size: int, percent: int) -> DataFrame:
    """(content) of the sets that have percent or more of their shingles in common with other sets.

    source has a column text.  A block of documents sends a 24-bit print of each
    shingle to the task that owns its bucket, once however many of its documents have
    it, and gets back how many of each set's shingles others have.  Prints that
    collide can only let more sets pass.
    """
    buckets = 4 * int(source.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(0)):
                row, value, n, content = shingle_sets(batch.column(0).slice(start, end - start), size)
                sets, first = np.unique(content, return_index=True)
                mine = np.isin(np.arange(len(n)), first)[row]
                row, value = row[mine], value[mine]
                order = np.argsort(value, kind="stable")
                row, value = row[order], value[order]
                again = np.zeros(len(value), bool)
                again[1:] = value[1:] == value[:-1]
                several = again | np.append(again[1:], False)
                here = np.bincount(row[several], minlength=len(n))
                block = int(mix(np.add.reduce(mix(sets.view(np.uint64)), keepdims=True)).view(np.int64)[0])
                owner = np.where(several, len(n), row)[~again]  # what several sets have is asked for the others' sake
                value = value[~again]
                bucket = (value % np.uint64(buckets)).astype(np.int64)
                order = np.lexsort((owner, bucket))
                used, cut = np.unique(bucket[order], return_index=True)
                prints = (value >> np.uint64(40)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
                asked = np.split(order, cut[1:]) if len(used) else []
                nothing = [None] * len(used)
                need = np.ceil(n * percent / 100 - 1e-9).astype(np.int64) - here
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block] * (len(used) + 1)), pa.array([*used.tolist(), block % buckets]),
                        pa.array([*nothing, content[n > 0].tobytes()], pa.binary()),
                        pa.array([*[owner[a].astype("<u4").tobytes() for a in asked], np.where(n > 0, need, 0)[n > 0].tobytes()], pa.binary()),
                        pa.array([*[prints[a].tobytes() for a in asked], np.flatnonzero(n > 0).tobytes()], pa.binary()),
                    ],
                    ["block", "bucket", "sets", "owners", "prints"],
                )

    def answer(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        asked = [r for r in rows if r["sets"] is None]
        out = [(r["block"], r["sets"], r["owners"], r["prints"]) for r in rows if r["sets"] is not None]
        planes = [np.frombuffer(r["prints"], np.uint8).reshape(-1, 3).astype(np.int32) for r in asked]
        prints = np.concatenate([np.zeros(0, np.int32), *[x[:, 0] | x[:, 1] << 8 | x[:, 2] << 16 for x in planes]])
        _, number, times_seen = np.unique(prints, return_inverse=True, return_counts=True)
        common = np.split(times_seen[number] > 1, np.cumsum([len(x) for x in planes], dtype=np.int64))[:-1]
        for r, own in zip(asked, common, strict=True):
            found, times = np.unique(np.frombuffer(r["owners"], "<u4")[own], return_counts=True)
            out.append((r["block"], None, found.astype("<u4").tobytes(), times.astype("<u4").tobytes()))
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), (pa.int64(), *[pa.binary()] * 3), strict=True)], ["block", "sets", "owners", "prints"])

    def finish(group: pa.Table) -> pa.Table:
        rows, passed = group.to_pylist(), [np.zeros(0, np.int64)]
        owner = np.concatenate([np.zeros(0, "<u4"), *[np.frombuffer(r["owners"], "<u4") for r in rows if r["sets"] is None]])
        times = np.concatenate([np.zeros(0, "<u4"), *[np.frombuffer(r["prints"], "<u4") for r in rows if r["sets"] is None]])
        shared = np.bincount(owner, times)
        for r in rows:
            if r["sets"] is not None:
                content, need, at = (np.frombuffer(r[c], np.int64) for c in ("sets", "owners", "prints"))
                have = np.append(shared, np.zeros(int(at.max(initial=0)) + 1))[at]
                passed.append(content[have >= need])
        return pa.table({"content": np.unique(np.concatenate(passed))})

    asked = source.select("text").mapInArrow(ask, "block long, bucket long, sets binary, owners binary, prints binary")
    answered = asked.groupBy("bucket").applyInArrow(answer, "block long, sets binary, owners binary, prints binary")
    return answered.groupBy("block").applyInArrow(finish, "content long").distinct()


class Slices:
    """How many slices sets of each size use.

    Sizes fall into classes, each as wide as the similarity allows linked sets to
    differ, so a pair is in one class or in two adjacent ones.  A set is cut once for
    its own class and once for the class below.
    """

    def __init__(self, percent: int, largest: int):
        self.starts = [1]
        while self.starts[-1] <= largest:
            last = self.starts[-1] - 1
            self.starts.append(max(last + 2, floor(last * 100 / percent) + 1))
        self.starts.append(floor((self.starts[-1] - 1) * 100 / percent) + 1)
        # Linked sets of which the smaller has n shingles differ in at most n * (100 - percent) / percent.
        self.differ = np.array([floor((s - 1) * (100 - percent) / percent + 1e-9) for s in self.starts[1:]])
        self.spare = (self.differ + 1) // 16
        self.count = self.differ + 1 + self.spare

    def keys(self, row: np.ndarray, value: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(row, key) of the slices that sets have to share one of.

        Slices with fewer than two shingles say little.  There are spare slices, so a
        set needs these only if it has more of them than spare ones.
        """
        own = np.searchsorted(self.starts, n, "right") - 1
        for level in (own, own - 1):
            count = np.where((level >= 0) & (n > 0), self.count[np.maximum(level, 0)], 0)
            count[(count > 0) & (self.differ[np.maximum(level, 0)] == 0)] = 0  # only equal sets are linked
            first = np.cumsum(count) - count
            mine = count[row] > 0
            at = first[row[mine]] + ((value[mine] >> np.uint64(32)) * count[row[mine]].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            held = np.bincount(at, minlength=int(count.sum()))
            used = np.flatnonzero(held)
            total = np.zeros(len(held), np.uint64)
            if len(used):
                total[used] = np.add.reduceat(mix(value[mine]), np.cumsum(held[used]) - held[used])
            of = np.repeat(np.arange(len(n)), count)
            weak = np.bincount(of[held < 2], minlength=len(n))
            emit = (held >= 2) | (weak > self.spare[np.maximum(level, 0)])[of]
            place = (np.arange(len(of)) - first[of]).astype(np.uint64) + (level[of].astype(np.uint64) << np.uint64(32))
            yield of[emit], mix(total[emit] + mix(place[emit] * _PART + np.uint64(1)))


def parity_prints(row: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """PRINT_BITS bits for each of n sets: whether an odd number of its shingles falls on the bit."""
    at = row * PRINT_BITS + (value >> np.uint64(20)).astype(np.int64) % PRINT_BITS
    return np.packbits((np.bincount(at, minlength=n * PRINT_BITS) & 1).astype(bool)).reshape(n, PRINT_BITS // 8)


def may_be_linked(prints: np.ndarray, n: np.ndarray, part: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest over the sets whose prints and sizes n allow a similarity of percent: each tied set and its root.

    part: only sets of different parts are compared, if there are two.
    """
    words_of, root = np.ascontiguousarray(prints).view(np.uint64), np.arange(len(n))
    order = np.argsort(n, kind="stable")
    sides = [order[part[order] == p] for p in np.unique(part)]
    pairs = [(sides[0], sides[0])] if len(sides) == 1 else [(sides[0], sides[1]), (sides[1], sides[0])]
    for left, right in pairs:
        for start in range(0, len(left), 256):
            some = left[start : start + 256]
            # Each pair is met from its smaller set; linked sets are alike in size.
            first = np.searchsorted(n[right], n[some[0]])
            last = np.searchsorted(n[right], n[some[-1]] * 100 // percent, "right")
            for at in range(first, last, 2048):
                others = right[at : min(at + 2048, last)]
                differ = np.zeros((len(some), len(others)), np.uint16)
                for k in range(words_of.shape[1]):
                    differ += np.bitwise_count(words_of[some, k][:, None] ^ words_of[others, k])
                i, j = np.nonzero((100 + percent) * differ.astype(np.int64) <= (100 - percent) * (n[some][:, None] + n[others]))
                root = _united(root, some[i], others[j])
    tied = np.flatnonzero(root != np.arange(len(root)))
    return tied, root[tied]


def _united(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each set's group after linking a and b; root has those before."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def _dense(rows: np.ndarray, values: np.ndarray, vocabulary: np.ndarray, n: int) -> np.ndarray:
    at = np.searchsorted(vocabulary, values)
    at[at == len(vocabulary)] = 0
    known = vocabulary[at] == values
    out = np.zeros((n, len(vocabulary)), np.float32)
    out[rows[known], at[known]] = 1
    return out


class LocalJoin:
    """Links among sets that one task holds.  part: only sets of different parts are compared, if there are two."""

    def __init__(self, sets: list[np.ndarray], part: np.ndarray, percent: int, region: int = 512, pivots: int = 8):
        self.sets, self.part, self.percent, self.region, self.pivots = sets, part, percent, region, pivots
        self.n = np.array([len(s) for s in sets])
        self.across = len(np.unique(part)) > 1
        self.links: list[np.ndarray] = []

    def _flat(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(members)), self.n[members]), np.concatenate([self.sets[m] for m in members])

    def _compare(self, left: np.ndarray, right: np.ndarray) -> None:
        (a_row, a), (b_row, b) = self._flat(left), self._flat(right)
        shared = np.intersect1d(a, b)
        if left is right:
            found, count = np.unique(a, return_counts=True)
            shared = found[count > 1]
        common = np.zeros((len(left), len(right)))
        for start in range(0, len(shared), 4096):
            some = shared[start : start + 4096]
            common += _dense(a_row, a, some, len(left)) @ _dense(b_row, b, some, len(right)).T
        union = self.n[left][:, None] + self.n[right] - common
        i, j = np.nonzero(100 * common >= self.percent * union)
        i, j = left[i], right[j]
        keep = (i != j) & (not self.across or self.part[i] != self.part[j])
        self.links.append(np.stack([i[keep], j[keep]], 1))

    def _compare_all(self, members: np.ndarray) -> None:
        members = members[np.argsort(self.n[members], kind="stable")]
        blocks = [members[i : i + self.region] for i in range(0, len(members), self.region)]
        for i, left in enumerate(blocks):
            for right in blocks[i:]:
                if 100 * self.n[left[-1]] < self.percent * self.n[right[0]]:
                    break
                self._compare(left, right)

    def join(self, members: np.ndarray) -> None:
        if len(members) <= self.region:
            return self._compare_all(members)
        row, value = self._flat(members)
        distance = np.empty((len(members), self.pivots))
        for k, pivot in enumerate(members[np.linspace(0, len(members) - 1, self.pivots).astype(int)]):
            common = np.bincount(row, np.isin(value, self.sets[pivot]), len(members))
            distance[:, k] = 1 - common / (self.n[members] + self.n[pivot] - common)
        window = distance.min(1) + 2 * (1 - self.percent / 100) + 1e-9
        regions = [members[distance[:, k] <= window] for k in range(self.pivots)]
        if sum(len(r) ** 2 for r in regions) > 0.7 * len(members) ** 2:
            return self._compare_all(members)
        for region in regions:
            self.join(region)
        return None

    def forest(self) -> tuple[np.ndarray, np.ndarray]:
        """Each linked set and the first one that it is connected with."""
        self.join(np.arange(len(self.sets)))
        links = np.concatenate([np.zeros((0, 2), np.int64), *self.links])
        root, before = np.arange(len(self.sets)), None
        while before is None or (root != before).any():
            before = root.copy()
            np.minimum.at(root, links[:, 0], before[links[:, 1]])
            np.minimum.at(root, links[:, 1], before[links[:, 0]])
            root = root[root]
        tied = np.flatnonzero(root != np.arange(len(root)))
        return tied, root[tied]


def components(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """(key, n_shingles, component_id) for every document; component_id is the smallest key reachable by links.

    A column content follows, equal for equal sets of shingles.  Words are lower-cased (A-Z) and lie between ASCII white space.  Two documents
    are linked when their sets of size-word shingles have a Jaccard similarity of
    percent or more.  A text with fewer words is one shingle; one without words is
    linked with nothing.  Keys are integers; rows that repeat a key are compared
    each with its own text, and rows without a key have no component.  Shingles are
    compared by 64-bit hashes.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1)):
                _, _, n, content = shingle_sets(batch.column(1).slice(start, end - start), size)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), pa.array(n), pa.array(content)], ["key", "n", "content"])

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for start, end in slices(batch.column(1)):
                row, value, n, content = shingle_sets(batch.column(1).slice(start, end - start), size)
                new = np.zeros(len(n), bool)
                for i, c in enumerate(content.tolist()):  # copies within a task are screened once
                    new[i] = c not in seen
                    seen.add(c)
                n = np.where(new, n, 0)
                mine = new[row]
                for of, found in Slices(percent, int(n.max(initial=1))).keys(row[mine], value[mine], n):
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(content[of])], ["slice", "content"])

    def join(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        content, part, sets = group["content"].to_numpy(), group["part"].to_numpy(), []
        texts, keep = group["text"].chunk(0), []
        for start, end in slices(texts):
            row, value, n, own = shingle_sets(texts.slice(start, end - start), size)
            keep.append(own == content[start:end])  # a repeated key can bring another text along
            sets += np.split(value, np.cumsum(n)[:-1])
        keep = np.flatnonzero(np.concatenate(keep))
        keep = keep[np.unique(content[keep], return_index=True)[1]]
        node, root = LocalJoin([sets[i] for i in keep], part[keep], percent).forest()
        return pa.table({"a": content[keep][node], "b": content[keep][root]})

    def imprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(0)):
                row, value, n, content = shingle_sets(batch.column(0).slice(start, end - start), size)
                prints = [p.tobytes() for p in parity_prints(row, value, len(n))]
                yield pa.RecordBatch.from_arrays([pa.array(content), pa.array(n), pa.array(prints, pa.binary())], ["content", "n", "print"])

    def sift(group: pa.Table) -> pa.Table:
        content = group["content"].to_numpy()
        prints = np.frombuffer(b"".join(group["print"].to_pylist()), np.uint8).reshape(len(content), -1)
        node, root = may_be_linked(prints, group["n"].to_numpy(), group["part"].to_numpy(), percent)
        return pa.table({"a": content[node], "b": content[root]})

    described = source.mapInArrow(describe, "key long, n long, content long")
    first = described.where("n > 0").groupBy("content").agg(F.min("key").alias("key"), F.max("n").alias("n"))
    # Few sets get this far, so their texts are stored once and read for the slices and for the comparison.
    reached = checkpointed(first.join(covered_sets(source, size, percent), "content"))
    texts = checkpointed(reached.join(with_keys(source, "key", BitTable.of(reached.select(F.col("key").alias("hash")))), "key"))
    shared = texts.select("key", "text").mapInArrow(screen, "slice long, content long").selectExpr(
        "content AS a", "lag(content) OVER (PARTITION BY slice ORDER BY content) AS b"
    )
    tied = connected_components(shared.where("a != b")).selectExpr("node AS content", "component AS candidates")
    prints = texts.select("text").mapInArrow(imprint, "content long, n long, print binary").dropDuplicates(["content"])
    sifted = tiles(prints.join(tied, "content").withColumn("one", F.lit(1)), ["candidates"], "content", "one", MOST_PRINTS)
    alike = sifted.select("content", "candidates", "tile", "part", "n", "print").groupBy("candidates", "tile").applyInArrow(sift, "a long, b long")
    candidates = connected_components(alike).selectExpr("node AS content", "component AS candidates")
    grouped = tiles(texts.select("content", "n").distinct().join(candidates, "content"), ["candidates"], "content", "n", MOST_SHINGLES)
    compared = grouped.select("content", "candidates", "tile", "part").join(texts, "content").select("content", "candidates", "tile", "part", "text")
    links = compared.groupBy("candidates", "tile").applyInArrow(join, "a long, b long")
    linked = connected_components(links).selectExpr("node AS content", "component")
    classes = first.join(linked, "content", "left").withColumn("component", F.coalesce("component", "content"))
    smallest = classes.groupBy("component").agg(F.min("key").alias("component_id"))
    named = classes.join(smallest, "component").select("content", "component_id")
    return described.join(named, "content", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("key").isNotNull(), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key"))).alias("component_id"),
        "content",
    )


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with the columns of docs.

    The smallest key stays, once if its row is repeated.  Texts without words are no
    duplicates of each other, and rows without a key all stay.
    """
    found = checkpointed(components(docs, key, text, size, percent).where(F.col(key).isNotNull()).select(F.col(key).alias("key"), "component_id", "content"))
    groups = checkpointed(found.groupBy("component_id").agg(F.min(F.struct("key", "content")).alias("first"), F.count("*").alias("rows")))
    # Documents alone in their group stay where they are read; only the others move to the choice.
    several = BitTable.of(found.join(groups.where("rows > 1"), "component_id").select(F.col("key").alias("hash")))
    chosen = groups.select(F.col("first.key").alias("__key"), F.col("first.content").alias("__chosen"))
    names = docs.columns

    def address(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moved = batch.filter(pa.array(several.has_keys(batch.column(names.index(key)))))
            for start, end in slices(moved.column(names.index(text))):
                part = moved.slice(start, end - start)
                content = shingle_sets(part.column(names.index(text)), size)[3]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(content)], [*names, "__content"])

    addressed = docs.mapInArrow(address, StructType([*docs.schema.fields, StructField("__content", LongType())]))
    same = (F.col(key) == F.col("__key")) & (F.col("__content") == F.col("__chosen"))
    kept = addressed.join(chosen, same, "left_semi").dropDuplicates([key, "__content"]).drop("__content")
    return kept.unionByName(with_keys(docs, key, several, inside=False))
