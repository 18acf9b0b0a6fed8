"""Exact near-duplicate join of embedding vectors by the pigeonhole principle on subspaces.

Unit vectors are rotated and cut into blocks of a few dimensions.  If two vectors
lie within a squared distance, some block lies within its proportional share of
it.  Each block is joined by range: a grid over its first coordinates brings close
blocks together and their distance is measured in full.  The union of what the
blocks find is verified by the cosine of the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodsense.llm.components import connected_components, tiles
from floodsense.llm.frames import checkpointed

GRID = 2
#: Vectors of one grid cell that one task compares at most (twice as many where two parts meet).
MOST_VECTORS = 8_192


def rotation(dimensions: int, seed: int = 0) -> np.ndarray:
    """A random rotation, the same for every run."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))[0]


def _blocks(batch: pa.RecordBatch, cosine: float, width: int) -> pa.RecordBatch | None:
    """Each block of each vector, once for every grid cell that its surroundings touch."""
    out = []
    size = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
    for dimensions in np.unique(size):
        rows = np.flatnonzero(size == dimensions)
        vectors = np.stack([batch.column(2)[int(i)].values.to_numpy(zero_copy_only=False) for i in rows]).astype(np.float64)
        vectors /= np.abs(vectors).max(1, keepdims=True)  # neither tiny nor huge components lose their square
        turned = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation(int(dimensions))
        for number, start in enumerate(range(0, dimensions, width)):
            block = turned[:, start : start + width]
            reach = np.sqrt(2 * (1 - cosine) * block.shape[1] / dimensions) + 1e-9
            low, high = (np.floor((block[:, :GRID] + sign * reach / 2) / (2 * reach)).astype(np.int64) for sign in (-1, 1))
            for corner in range(1 << min(GRID, block.shape[1])):
                pick = np.array([corner >> k & 1 for k in range(low.shape[1])], bool)
                new = ~((low == high) & pick).any(1)
                cell = np.where(pick, high, low)[new]
                name = ((dimensions * 4096 + number) * 4096 + cell[:, 0] + 2048) * 4096 + (cell[:, 1] + 2048 if cell.shape[1] > 1 else 0)
                coordinates = [b.tobytes() for b in block[new]]
                out.append((rows[new], name, coordinates, np.full(len(name), reach)))
    if not out:
        return None
    rows = np.concatenate([o[0] for o in out])
    return pa.RecordBatch.from_arrays(
        [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), pa.array(np.concatenate([o[1] for o in out])),
         pa.array([c for o in out for c in o[2]], pa.binary()), pa.array(np.concatenate([o[3] for o in out]))],
        ["content", "label", "cell", "block", "reach"],
    )


def _close_blocks(group: pa.Table) -> pa.Table:
    group = group.combine_chunks()
    content, part, reach = group["content"].to_numpy(), group["part"].to_numpy(), group["reach"][0].as_py()
    x = np.stack([np.frombuffer(b, np.float64) for b in group["block"].to_pylist()])
    square, across, pairs = (x**2).sum(1), len(np.unique(part)) > 1, [np.zeros((0, 2), np.int64)]
    for i in range(0, len(x), 1024):
        for j in range(i, len(x), 1024):
            distance = square[i : i + 1024, None] + square[j : j + 1024] - 2 * x[i : i + 1024] @ x[j : j + 1024].T
            a, b = np.nonzero(distance <= reach**2 + 1e-9)
            a, b = a + i, b + j
            keep = (a < b) & (not across or part[a] != part[b])
            pairs.append(np.stack([content[a[keep]], content[b[keep]]], 1))
    pair = np.concatenate(pairs)
    return pa.table({"a": pair.min(1), "b": pair.max(1)})


def _cosine(x: str, y: str) -> Column:
    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    def scaled(name: str) -> Column:
        return F.transform(name, lambda v: v.cast("double"))

    return dot(scaled(x), scaled(y)) / F.sqrt(dot(scaled(x), scaled(x))) / F.sqrt(dot(scaled(y), scaled(y)))


def near_duplicates(
    vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", label: str = "label",
    cosine: float = 0.93, width: int = 8,
) -> DataFrame:
    """(key, n_links, component_id, kept) for every row.

    Vectors are linked when their labels are equal and their cosine is at least
    cosine.  n_links counts the other vectors linked directly, component_id is the
    smallest key reachable, and kept marks the row that has it.  Vectors that are
    null, empty, zero, or hold a null or non-finite component, and those without a
    label, are linked with nothing, nor are vectors of different lengths.  Equal
    vectors are compared once.  A row without a key counts as a link of others and
    is never kept.
    """
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(embedding).alias("vector"), F.col(label).cast("string").alias("label"))
    finite = F.forall("vector", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    valid = F.coalesce(finite & F.exists("vector", lambda v: v != 0) & F.col("label").isNotNull(), F.lit(False))
    rows = rows.withColumn("content", F.when(valid, F.xxhash64("label", "vector")))
    classes = (
        rows.where(F.col("content").isNotNull()).groupBy("content", "label", "vector").agg(F.min("key").alias("key"), F.count("*").alias("copies"))
    )

    def cut(batches):
        for batch in batches:
            if len(batch) and (found := _blocks(batch, cosine, width)) is not None:
                yield found

    blocks = classes.select("content", "label", "vector").mapInArrow(cut, "content long, label string, cell long, block binary, reach double")
    dealt = tiles(blocks.withColumn("one", F.lit(1)), ["label", "cell"], "content", "one", MOST_VECTORS)
    close = dealt.groupBy("label", "cell", "tile").applyInArrow(_close_blocks, "a long, b long").distinct()
    one, other = (classes.select(F.col("content").alias(n), F.col("vector").alias(f"{n}_vector")) for n in "ab")
    links = checkpointed(close.join(one, "a").join(other, "b").where(_cosine("a_vector", "b_vector") >= cosine).select("a", "b"))
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = both.join(classes.select(F.col("content").alias("b"), "copies"), "b").groupBy(F.col("a").alias("content")).agg(F.sum("copies").alias("others"))
    grouped = connected_components(links).selectExpr("node AS content", "component")
    named = classes.select("content", "key", "copies").join(grouped, "content", "left").withColumn("component", F.coalesce("component", "content"))
    smallest = named.groupBy("component").agg(F.min("key").alias("component_id"))
    found = named.join(smallest, "component").join(linked, "content", "left").select(
        "content", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")
    )
    component = F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key"))
    return rows.select("key", "content").join(found, "content", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("key") == component, F.lit(False)).alias("kept"),
    )
