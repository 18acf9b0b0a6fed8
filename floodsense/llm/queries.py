"""Each corpus operator with production settings over the tables of one folder."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodsense.llm import (
    bpe, collocations, embeddings, language, licenses, mixing, near_duplicates, periodic, quality_model, quality_rules, repeats, secrets, toxicity,
)
from floodsense.llm.frames import held_out, shared_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, _table(spark, folder, "labels"))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and whether it is more likely good than low quality."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality_model.train(docs, quality_model.ratings_from_labels(_table(spark, folder, "labels")))
    good = F.coalesce(F.get("at_least", F.lit(1)), F.lit(1.0))
    graded = quality_model.grade(docs, model)
    return graded.select("doc_id", "expected_grade", good.alias("good"), (good >= 0.5).alias("kept"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document and its proportion, learned from the languages that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language.predict(docs.select("doc_id", "text"), language.train(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "languages")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with large sources damped to the square root of their size, shuffled."""
    return mixing.mix(_table(spark, folder, "documents"), temperature=2.0)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and places, each distinct text scanned once.

    The scans of each table folder are kept in the session's shared folder, so a later
    run over it in the session scans only texts that are new.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    ledger = secrets.bring_up_to_date(docs, f"{shared_folder(spark)}/secret-ledger-{sha256(folder.encode()).hexdigest()}")
    found = secrets.join_findings(docs, ledger).select("doc_id", "findings")

    def joined(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda f: F.concat_ws(":", f["rule"], f["start"], f["end"])), ",")

    base = F.filter("findings", lambda f: f["rule"].isin("assign", "access", "hex"))

    def number(rule: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["rule"] == rule)).cast("long").alias(f"n_{rule}")

    digest = F.sha2(joined(base), 256).alias("base_sha256")
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"), digest, joined(F.col("findings")).alias("spans")
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    ranks = bpe.read_ranks()
    tokens = bpe.decode(bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), ranks), ranks)
    return tokens.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    judged = quality_rules.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and statements in every document."""
    found = licenses.scan(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their four-word shingles."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates.components(docs, size=4, percent=85).drop("content")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of the embeddings with a cosine of 0.93 or more within a label."""
    return embeddings.near_duplicates(_table(spark, folder, "embeddings"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one with most periods, and digests of all and of the collapsed text."""
    found = periodic.collapse(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("strongest")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def collocated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best collocations of each language."""
    return collocations.mine(_table(spark, folder, "documents"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 20 words or more that occur earlier, as a digest."""
    kept = repeats.remove(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
