"""Connected components of large graphs, and even tasks for comparing large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodsense.llm.frames import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is the smallest node reachable.

    Nodes are integers.  Every round ties the neighbours of each node to the smallest
    of them, first the larger ones, then the smaller ones, until only stars are left.
    The rounds grow with the logarithm of the longest path, and each is stored in the
    checkpoint folder.  Repeated edges and loops are allowed.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = checkpointed(edges.where("a != b").select(larger, smaller).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = up.groupBy("a").agg(F.min("b").alias("least"))
        tied = up.join(down, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = checkpointed(tied.unionByName(down.select("a", F.col("least").alias("b"))).distinct())


def tiles(rows: DataFrame, group: list[str], key: str, weight: str, most: float) -> DataFrame:
    """rows with tile and part, so that every two rows of a group share exactly one pair of parts in a tile.

    A group that weighs at most most is one tile with part 0.  A heavier one is dealt
    into parts, and each pair of parts is a tile of its own: rows of different parts
    meet in one tile, those of the same part in the tile that has only this part.
    """
    sizes = rows.groupBy(*group).agg(F.ceil(F.sum(weight) / most).cast("int").alias("__parts"))
    parts = F.greatest(F.lit(1), F.col("__parts"))
    dealt = rows.join(sizes, group).withColumn("part", F.pmod(F.xxhash64(key), parts).cast("int"))
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    paired = dealt.select("*", other.alias("__other"))
    tile = F.least("part", "__other") * parts.cast("long") + F.greatest("part", "__other")
    return paired.withColumn("tile", tile).drop("__parts", "__other")
