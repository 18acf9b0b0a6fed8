"""License statements found by an exact set-similarity join of runs of words with templates.

A run of words, twice as long as the template and across line breaks, matches when
it has at least the threshold share of the template's distinct words.  Template
words are ordered by their frequency in the whole corpus, rarest first: a match must
have one of the template's first words (prefix filter), and enough template words
must stand around that one (length filter).  What passes is counted exactly.

Related licenses differ in a word or two, such as the version.  Their templates list
the phrases that tell them apart, and a run must have one of these in full.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words: ASCII other than digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def _versions(number: str, *names: str) -> tuple[str, ...]:
    """Phrases by which a license of one of the names and this version goes."""
    return tuple(f"{name} {version}" for name in names for version in (number, f"v{number}", f"v {number}", f"version {number}"))


_APACHE = ("apache", "apache license", "apache software license")
_GPL = ("gpl", "gnu general public license", "the general public license")
_GPL_NOTICE = "under the terms of the GNU General Public License as published by the Free Software Foundation; either version"
_PUBLISHED = ("gnu general public license as published by the free software foundation", "gnu general public license as published by the free software foundation either")
_CC = ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")
#: Wordings by which texts and files name their license: the label, which may have
#: several, the wording, and phrases (lower-case words) of which a match must have one.
TEMPLATES = (
    ("mit", "Released under the MIT License", "mit license", "under the mit"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", *_versions("2", *_APACHE)),
    ("gpl-2.0", "This work is licensed under the GNU General Public License, version 2", *_versions("2", *_GPL)),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3", *_versions("3", *_GPL)),
    ("gpl-2.0", f"{_GPL_NOTICE} 2 of the License", *_versions("2", *_PUBLISHED)),
    ("gpl-3.0", f"{_GPL_NOTICE} 3 of the License", *_versions("3", *_PUBLISHED)),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Released under the BSD License", "bsd license", "under the bsd"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", *_versions("2", "mozilla public license")),
    *((f"cc-{kind}-4.0", f"Licensed under CC {kind} 4.0", *_versions("4", f"cc {kind.replace('-', ' ')}")) for kind in _CC),
)


def words(text: Column) -> Column:
    """Lower-case words of a text."""
    # lower() also changes other letters, which stay letters; only the Kelvin sign would turn into an ASCII one.
    lower = F.lower(F.replace(text, F.lit("K"), F.lit("é")))
    return F.array_remove(F.split(lower, SEPARATORS), "")


def _template_words(text: str) -> set[str]:
    return set(filter(None, re.split(SEPARATORS, text.lower())))


def phrase_places(docs_words: str, joined: str, phrase: str) -> Column:
    """Word numbers (from 0) where the phrase's words stand one after the other."""
    parts = phrase.split(" ")

    def here(i: Column) -> Column:
        found = F.get(docs_words, i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            found = found & (F.get(docs_words, i + k) == part)
        return found

    places = F.filter(F.sequence(F.lit(0), F.size(docs_words) - len(parts)), here)
    return F.when(F.contains(joined, F.lit(f" {phrase} ")), places).otherwise(F.array().cast("array<int>"))


def matching_runs(
    docs: DataFrame, keys: list[str], text: str = "text", templates: tuple[tuple[str, ...], ...] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """(keys, label, containment) of runs of words that meet the threshold for a template.

    Each place of a template's rare word gives the best run around it.  The index of
    the templates is as small as their text and is broadcast.
    """
    sets = [(label, _template_words(wording), phrases) for label, wording, *phrases in templates]
    vocabulary = sorted(set().union(*(own for _, own, _ in sets)))
    known = docs.select(F.explode(F.filter(words(F.coalesce(F.col(text), F.lit(""))), lambda w: w.isin(vocabulary))).alias("word"))
    counts = {row.word: row["count"] for row in known.groupBy("word").count().collect()}
    index = []
    for label, own, phrases in sets:
        ranked, need = sorted(own, key=lambda w: (counts.get(w, 0), w)), math.ceil(threshold * len(own) - 1e-9)
        index += [(word, label, need, 2 * len(own), ranked, phrases) for word in ranked[: len(own) - need + 1]]
    columns = "word string, label string, need int, length int, own array<string>, phrases array<string>"
    templates_by_word = docs.sparkSession.createDataFrame(index, columns)
    starters, reach = sorted({row[0] for row in index}), max(row[3] for row in index) - 1

    def around(word: Column, i: Column) -> Column:
        first = F.greatest(i - reach, F.lit(0))
        near = F.slice("words", first + 1, i - first + reach + 1)
        return F.when(word.isin(starters), F.struct(word.alias("word"), (i - first).alias("at"), near.alias("near")))

    places = (
        docs.select(*keys, words(F.coalesce(F.col(text), F.lit(""))).alias("words"))
        .select(*keys, F.explode(F.array_compact(F.transform("words", around))).alias("place"))
        .select(*keys, "place.*")
    )

    def common(run: Column) -> Column:
        """Number of template words in a run; 0 if it has none of the phrases."""
        joined = F.concat(F.lit(" "), F.array_join(run, " "), F.lit(" "))
        named = F.exists("phrases", lambda phrase: F.contains(joined, F.concat(F.lit(" "), phrase, F.lit(" "))))
        return F.when((F.size("phrases") == 0) | named, F.size(F.array_intersect(run, F.col("own")))).otherwise(0)

    candidates = places.join(F.broadcast(templates_by_word), "word").where(common(F.col("near")) >= F.col("need"))
    starts = F.sequence(F.greatest(F.col("at") - F.col("length") + 1, F.lit(0)), F.col("at"))
    best = F.array_max(F.transform(starts, lambda i: common(F.slice("near", i + 1, F.col("length")))))
    return (
        candidates.select(*keys, "label", "need", F.size("own").alias("size"), best.alias("common"))
        .where(F.col("common") >= F.col("need"))
        .select(*keys, "label", (F.col("common") / F.col("size")).alias("containment"))
    )


def scan(
    docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES,
    templates: tuple[tuple[str, ...], ...] = TEMPLATES, threshold: float = 0.8,
) -> DataFrame:
    """One row for each document: places of license phrases, and labels of phrases and matching runs.

    (key, n_words, n_phrases, first_word, last_word, phrase_labels, labels, score);
    labels are sorted arrays, score is the largest containment, or 1 with a phrase
    and 0 with nothing.  A null or empty text has no words and no labels.
    """
    # Documents are told apart by key and text, as keys may repeat.
    addressed = docs.select(F.col(key).alias("__key"), F.coalesce(F.col(text), F.lit("")).alias("__text"))
    addressed = addressed.withColumn("__hash", F.xxhash64("__text"))
    matches = (
        matching_runs(addressed, ["__key", "__hash"], "__text", templates, threshold)
        .groupBy(F.col("__key").alias("__of"), F.col("__hash").alias("__same"))
        .agg(F.collect_set("label").alias("__found"), F.max("containment").alias("__containment"))
    )
    places = {label: phrase_places("__words", "__joined", phrase) for phrase, label in phrases.items()}
    found = F.filter(F.array(*[F.when(F.size(label) > 0, F.lit(label)) for label in places]), lambda x: x.isNotNull())
    counted = (
        addressed.select("__key", "__hash", words(F.col("__text")).alias("__words"))
        .withColumn("__joined", F.concat(F.lit(" "), F.array_join("__words", " "), F.lit(" ")))
        .select("__key", "__hash", F.size("__words").cast("long").alias("n_words"), *[p.alias(label) for label, p in places.items()])
        .select("__key", "__hash", "n_words", F.concat(*places).alias("__places"), F.array_sort(found).alias("phrase_labels"))
    )
    joined = counted.join(matches, F.col("__key").eqNullSafe(F.col("__of")) & (F.col("__hash") == F.col("__same")), "left")
    others = F.coalesce("__found", F.array().cast("array<string>"))
    score = F.when(F.size("phrase_labels") > 0, 1.0).otherwise(F.coalesce("__containment", F.lit(0.0)))
    return joined.select(
        F.col("__key").alias(key), "n_words", F.size("__places").cast("long").alias("n_phrases"),
        F.array_min("__places").cast("long").alias("first_word"), F.array_max("__places").cast("long").alias("last_word"),
        "phrase_labels", F.array_sort(F.array_union("phrase_labels", others)).alias("labels"), score.alias("score"),
    )
