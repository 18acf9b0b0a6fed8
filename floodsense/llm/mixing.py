"""Mixing the sources of a corpus to target weights by Poisson replication.

A source's rate is its target number of documents over the number it has.  Each
document is repeated as often as a Poisson variable with that mean says; the
variable comes from inverting the distribution at a value hashed from the
document's key and a seed, so a repeated run draws the same corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rates up to this one are inverted term by term; a larger rate is split into equal parts.
_LARGEST_PART = 16.0
_TERMS = 80


def unit_hash(seed: int, *keys: Column) -> Column:
    """An even value above 0 and below 1 from the keys."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12)
    return (bits.cast("double") + 0.5) / F.lit(float(1 << 52))


def source_rates(
    docs: DataFrame, weights: dict[str, float] | None, source: str = "source",
    temperature: float = 1.0, repeats: float = 1.0,
) -> DataFrame:
    """One row (source, documents, rate) for each source of docs.

    weights gives each source's share of the mixed corpus; they are scaled to sum
    to 1 and a source that they lack is left out (rate 0).  Without weights the
    shares follow the sources' sizes to the power 1 / temperature: above 1 small
    sources gain.  repeats is the size of the mixed corpus over that of docs.  A
    null source is a source of its own, and weights can name it "".
    """
    counts = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("documents"))
    if weights is None:
        share = F.pow(F.col("documents"), F.lit(1.0 / temperature))
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None
        name = F.coalesce(F.col("source").cast("string"), F.lit(""))
        share = F.lit(0.0) if named is None else F.coalesce(F.try_element_at(named, name).cast("double"), F.lit(0.0))
    sized = counts.withColumn("share", share)
    documents, shares = sized.agg(F.sum("documents"), F.sum("share")).first()
    scale = repeats * documents / shares if shares else 0.0
    return sized.select("source", "documents", (F.lit(scale) * F.col("share") / F.col("documents")).alias("rate"))


def poisson_thresholds(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... for one part of the rate."""
    part = rate / F.greatest(F.lit(1.0), F.ceil(rate / _LARGEST_PART))
    state = F.struct(
        F.exp(-part).alias("term"), F.exp(-part).alias("total"), F.array(F.exp(-part)).alias("thresholds")
    )
    grown = F.aggregate(
        F.sequence(F.lit(1), F.lit(_TERMS)),
        state,
        lambda s, k: F.struct(
            (s["term"] * part / k).alias("term"),
            (s["total"] + s["term"] * part / k).alias("total"),
            F.concat(s["thresholds"], F.array(s["total"] + s["term"] * part / k)).alias("thresholds"),
        ),
    )
    return grown["thresholds"]


def mix(
    docs: DataFrame, weights: dict[str, float] | None = None, key: str = "doc_id", source: str = "source",
    temperature: float = 1.0, repeats: float = 1.0, seed: int = 0, most_broadcast: int = 50_000,
) -> DataFrame:
    """docs repeated to the target weights and shuffled as a whole, with the columns of docs.

    Every copy goes to a partition and a place in it that are hashed from the key and
    the copy's number.  Rows with the same key draw the same number; a row without a key
    draws by its texts.  The table of
    rates is broadcast while it has at most most_broadcast sources; beyond that it is
    joined by key, where Spark splits a hot source.
    """
    names = {n: f"__{n}" for n in ("source", "parts", "thresholds", "copies", "copy", "order")}
    rates = source_rates(docs, weights, source, temperature, repeats).where("rate > 0").select(
        F.col("source").alias(names["source"]),
        F.greatest(F.lit(1), F.ceil(F.col("rate") / _LARGEST_PART).cast("int")).alias(names["parts"]),
        poisson_thresholds(F.col("rate")).alias(names["thresholds"]),
    )
    if rates.limit(most_broadcast + 1).count() <= most_broadcast:
        rates = F.broadcast(rates)
    joined = docs.join(rates, F.col(source).eqNullSafe(F.col(names["source"])))
    # A null leaves a hash as it was, so this only tells rows without a key apart.
    unkeyed = F.when(F.col(key).isNull(), F.xxhash64(*[F.col(f"`{c}`") for c, kind in docs.dtypes if kind == "string"]))
    draws = F.transform(
        F.sequence(F.lit(1), F.col(names["parts"])),
        lambda part: F.size(
            F.filter(F.col(names["thresholds"]), lambda t: t < unit_hash(seed, F.col(key), unkeyed, part))
        ),
    )
    copies = F.aggregate(draws, F.lit(0), lambda total, n: total + n)
    order = F.xxhash64(F.lit(seed), F.col(key), unkeyed, F.col(names["copy"])).alias(names["order"])
    columns = [F.col(f"`{c}`") for c in docs.columns]
    repeated = joined.withColumn(names["copies"], copies).where(F.col(names["copies"]) > 0)
    repeated = repeated.withColumn(names["copy"], F.explode(F.sequence(F.lit(1), F.col(names["copies"]))))
    dealt = repeated.select(*columns, order).repartition(names["order"])
    return dealt.sortWithinPartitions(names["order"]).select(*columns)


def copies_per_source(mixed: DataFrame, source: str = "source") -> DataFrame:
    """Documents and share of each source, to compare a mixed corpus with its targets."""
    counts = mixed.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("documents"))
    everything = Window.partitionBy()
    return counts.withColumn("share", F.col("documents") / F.sum("documents").over(everything))
