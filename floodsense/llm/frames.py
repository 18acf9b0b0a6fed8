"""Helpers that apply array functions to DataFrames and draw bounded training samples."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from floodsense.config import session_conf
from floodsense.llm.buffers import slices


def append_columns(
    df: DataFrame, text: str, fields: str, compute: Callable[[pa.Array], list[pa.Array]]
) -> DataFrame:
    """df with new columns computed from its text column, a bounded slice of rows at a time.

    compute gets the text column and returns one array for each of fields (a DDL
    string).  A column of df that has the name of a new one is replaced.
    """
    added: StructType = _parse_datatype_string(fields)
    kept = [f for f in df.schema.fields if f.name not in added.names]
    read = kept if text not in added.names else [*kept, df.schema[text]]
    source = df.select(*[F.col(f"`{f.name}`") for f in read])
    at = [f.name for f in read].index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(at)):
                part = batch.slice(start, end - start)
                arrays = [*part.columns[: len(kept)], *compute(part.column(at))]
                yield pa.RecordBatch.from_arrays(arrays, [*[f.name for f in kept], *added.names])

    return source.mapInArrow(run, StructType([*kept, *added.fields]))


def held_out(key: Column) -> Column:
    """Whether a row is kept for evaluation: a third of the keys, by a checksum of the key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About per_label rows (key, label) of each label, chosen by a hash of the key; all rows of a rarer one.

    Rows that are held out or lack a key or a label are left out.  Hashes are even,
    so the odds that a label gets over per_label + 6 * sqrt(per_label) rows are one in
    a billion.  Rows are chosen where they are read: only one count for each label,
    of which a model has few, goes to all tasks.
    """
    known = rows.select(F.col(key).alias("key"), F.col(label).alias("label")).where(
        F.col("key").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("key"))
    )
    shares = known.groupBy("label").agg((per_label / F.count("*")).alias("share"))
    place = F.shiftrightunsigned(F.xxhash64("key"), 11) / float(1 << 53)
    return known.join(F.broadcast(shares), "label").where(place < F.col("share")).select("key", "label")


def sampled_texts(docs: DataFrame, key: str, text: str, sample: DataFrame) -> DataFrame:
    """(label, text) of the sampled documents.

    The sample is bounded by its per_label, so it is broadcast and the texts stay
    where they are read.
    """
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return source.join(F.broadcast(sample), "key").select("label", "text")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share.

    Only a session on one machine gets a temporary one if it has none, as in tests.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="floodsense-checkpoints-"))
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """df computed once and stored in the shared folder.

    Nothing reads its shuffles after that, so their files go at once.  A job with many
    such steps would otherwise keep them all until the JVM next collects its garbage.
    """
    shared_folder(df.sparkSession)
    with session_conf(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        return df.select("*").checkpoint()  # the setting holds for tables defined under it
