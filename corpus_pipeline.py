"""Prepares the documents of a folder for training, from raw texts to shuffled token ids.

Each stage takes (spark, docs, folder) and returns the documents that go on, in the
columns of the documents table; the last one returns tokens.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodsense.llm import bpe, language, mixing, near_duplicates, secrets
from floodsense.llm.frames import shared_folder


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a main language; texts without letters or with an even jumble of languages go."""
    return language.keep_clear(docs, language.train(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % or more of its five-word shingles."""
    return near_duplicates.keep_one(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    found = secrets.join_findings(docs, secrets.scan_unseen(docs), to="__findings")
    clean = found.withColumn("text", secrets.redact(F.col("text"), F.col("__findings")))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources weigh as the square root of their size, shuffled."""
    return mixing.mix(docs, temperature=2.0)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    tokens = bpe.encode(docs, bpe.read_ranks())
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language ID", identify_languages),
    ("near duplicates", remove_near_duplicates),
    ("secret scans", redact_secrets),
    ("source mixing", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared folder and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
