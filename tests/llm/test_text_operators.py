"""Tokens, secrets, licenses, quality counts and language against plain Python on small tables."""

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken

from floodsense.llm import bpe, language, licenses, quality_model, quality_rules, secrets, toxicity

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The credentials in these texts are made up for the test.
TEXTS = [
    None, "", " ", "\n\n", "a", "don't stop, we'll see ''s '' 's", "Ünïcode naïve 北京 ١٢٣ ²½ 😀 x", "tab\tand  two  spaces \r\n end ",
    "Released under the MIT License.", "mit\nlicense and General public LICENSE", "Licensed under the Apache License, Version 2.0.",
    'password = "hunter22x" and token: abc', "AKIA" + "Q" * 16 + " AKIA123 " + "0f" * 14, "secret:token:abcdefgh password=päss",
    "one two three four one two three four\none two three\none two three\n#$% | <>", "word " * 60, "long text " * 30_000, "z" * 70_000,
]
SCHEMA = "doc_id long, text string, lang string, score string"


def table(spark, texts):
    rows = [(i, t, "en", "an extra column") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "no key", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, TEXTS).cache()


def test_tokens_equal_the_tokenizer_and_decode_to_the_text(docs):
    ranks = bpe.read_ranks()
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    found = sorted((r.doc_id if r.doc_id is not None else -1, bytes(r.ids), bytes(r.decoded)) for r in got)
    expected = sorted(
        (r.doc_id if r.doc_id is not None else -1, np.array(plain.encode_ordinary(r.text or ""), "<u4").tobytes(), (r.text or "").encode())
        for r in docs.collect()
    )
    assert found == expected


def test_tokens_of_random_texts(spark):
    draw = random.Random(3)
    parts = [*"'strevlmd 1²é北!?\t\n ", "'s", " '", "  ", "'ll", "\r\n"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(400)]
    ranks = bpe.read_ranks()
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in bpe.encode(table(spark, texts).where("doc_id IS NOT NULL"), ranks).collect()}
    assert got == {i: plain.encode_ordinary(t) for i, t in enumerate(texts)}


def test_secrets_are_found_once_and_joined_to_every_version(spark, docs):
    first = secrets.scan_unseen(docs).cache()
    assert first.count() == len({t or "" for t in TEXTS}) + 1
    assert secrets.scan_unseen(docs, first).count() == 0
    raised = tuple(secrets.Rule(r.name, r.pattern, r.hints, r.least, r.revision + (r.name == "hex")) for r in secrets.RULES)
    assert {tuple(r.rules) for r in secrets.scan_unseen(docs, first, rules=raised).collect()} == {("hex@2",)}
    found = {r.doc_id: [tuple(f) for f in r.findings] for r in secrets.join_findings(docs, first).collect()}
    assert found[11] == [("assign", 0, 21)]
    assert found[12] == [("access", 0, 20), ("hex", 29, 57)]
    assert found[13] == []  # "token" is the value of "secret:" and too short
    clean = secrets.join_findings(docs, first).select("doc_id", secrets.redact(docs["text"], secrets.F.col("findings")).alias("t"))
    assert {r.doc_id: r.t for r in clean.collect()}[11] == '[secret]" and token: abc'


def test_long_texts_and_mentions_of_keys_are_left_alone():
    # Made-up texts that look like credentials.
    for text in ("eyJ" * 350_000, "-----BEGIN PRIVATE KEY-----" * 40_000, "-----BEGIN PRIVATE KEY----- " + "abc " * 250_000):
        began = time.perf_counter()
        assert secrets.find(text) == [] and time.perf_counter() - began < 1
    key = "-----BEGIN PRIVATE KEY-----\n" + ("Qm9i" * 16 + "\n") * 3 + "Zz09\n-----END PRIVATE KEY-----"
    prose = "A file starts with -----BEGIN PRIVATE KEY----- and then has Base64. After it comes -----END PRIVATE KEY-----, " * 3
    assert secrets.find(prose + key + prose) == [("private_key", len(prose), len(prose) + len(key))]
    token = "eyJ" + "hbGci" * 3 + ".eyJ" + "zdWIi" * 3 + "." + "c2ln" * 5
    assert secrets.find(f"Bearer {token}.") == [("web_token", 7, 7 + len(token))]


def test_private_keys_are_found_whole():
    # These keys are made up for the test.
    begin, end, body = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "MIIEow+/Zz09" * 5
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B2C\n\n"
    rule = tuple(r for r in secrets.RULES if r.name == "private_key")
    whole = [f"{begin}\n{body}\n{end}", f"{begin}\\n{body}\\n{body}\\n{end}", f"{begin}\n{headers}{body}\n{end}", f'{begin}\\n" +\n  "{body}\\n" +\n "{end}']
    cut_off = [f"{begin}\n{body}", f"{begin}\\n{body}", f"{begin}\n{headers}{body}"]
    for key in whole + cut_off:
        assert secrets.find(f'"key": "{key}", more', rule) == [("private_key", 8, 8 + len(key))]
    # A key without an end does not reach into the text before the next one.
    text = f"{cut_off[0]}. Plain words. {whole[0]}"
    assert secrets.find(text, rule) == [("private_key", 0, len(cut_off[0])), ("private_key", len(text) - len(whole[0]), len(text))]


def test_ledger_is_kept_between_runs(spark, docs, tmp_path):
    path = f"{tmp_path}/ledger"
    half = docs.where("doc_id < 12")
    first = secrets.bring_up_to_date(half, path).count()
    assert first == half.selectExpr("coalesce(text, '')").distinct().count()
    whole = secrets.bring_up_to_date(docs, path)
    assert first < whole.count() == docs.selectExpr("coalesce(text, '')").distinct().count()
    assert secrets.bring_up_to_date(docs, path).count() == whole.count()
    key = lambda row: str(row)
    fresh = secrets.join_findings(docs, secrets.scan_unseen(docs)).select("doc_id", "findings").collect()
    assert sorted(secrets.join_findings(docs, whole).select("doc_id", "findings").collect(), key=key) == sorted(fresh, key=key)


def test_secrets_of_an_empty_table(docs):
    none = docs.limit(0)
    assert secrets.join_findings(none, secrets.scan_unseen(none)).count() == 0


def test_license_lines_and_phrases(docs):
    got = {r.doc_id: r for r in licenses.scan(docs).collect()}
    assert (got[8].phrase_labels, got[8].labels, got[8].first_word, got[8].score) == (["mit"], ["mit"], 3, 1.0)
    assert (got[9].n_phrases, got[9].first_word, got[9].last_word) == (2, 0, 3)
    assert got[10].labels == ["apache", "apache-2.0"]
    assert (got[0].n_words, got[0].labels, got[0].first_word, got[0].score) == (0, [], None, 0.0)


def test_license_join_equals_brute_force(spark):
    draw, templates = random.Random(5), (("x", "a b c d e f"), ("y", "c d g"), ("z", "h"))
    texts = ["\n".join(" ".join(draw.choices("abcdefghijk", k=draw.randint(0, 12))) for _ in range(3)) for _ in range(150)]
    found = licenses.matching_runs(table(spark, texts), ["doc_id"], templates=templates, threshold=0.6)
    got = {(r.doc_id, r.label): r.c for r in found.groupBy("doc_id", "label").agg(licenses.F.max("containment").alias("c")).collect()}
    expected = {}
    for i, text in enumerate(texts):
        words = text.split()
        for label, own in ((label, own.split()) for label, own in templates):
            best = max((len(set(words[k : k + 2 * len(own)]) & set(own)) for k in range(len(words))), default=0)
            if best >= 0.6 * len(own) - 1e-9:
                expected[i, label] = pytest.approx(best / len(own))
    assert {k: v for k, v in got.items() if k[0] is not None} == expected


def test_license_statements_wrapped_over_lines(spark):
    texts = [
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files",
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions\n# are met:",
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. */",
    ]
    got = {r.doc_id: r.labels for r in licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {0: ["mit"], 1: ["bsd"], 2: ["mpl-2.0"]}


def test_related_licenses_are_told_apart(spark):
    cases = {
        "This work is licensed under the GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
        "This work is licensed under the GNU General Public License, version 2.": ["gpl", "gpl-2.0"],
        "This work is licensed under the GNU General Public License, version 3.\nLicensed under the Apache License, Version 2.0": ["apache", "apache-2.0", "gpl", "gpl-3.0"],
        "under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License": ["gpl", "gpl-3.0"],
        "Licensed under CC BY 4.0": ["cc-by-4.0"],
        "Licensed under CC BY-NC 4.0": ["cc-by-nc-4.0"],
        "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa-4.0"],
        "Licensed under CC BY 4.0 or CC BY-SA 4.0": ["cc-by-4.0", "cc-by-sa-4.0"],
        "Released under the BSD License": ["bsd"],
        "Released under the MIT License": ["mit"],
    }
    docs = spark.createDataFrame([(text,) for text in cases], "text string").withColumn("doc_id", licenses.F.col("text"))
    assert {r.doc_id: r.labels for r in licenses.scan(docs).collect()} == cases


def test_quality_counts_equal_plain_python(docs):
    for r in quality_rules.signals(docs, keep=("doc_id", "text")).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        count = Counter(windows)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.n_repeat_words == len({i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)})


def test_binomial_tail_is_exact(spark):
    from math import comb, log

    cases = [(10, 0), (400, 3), (2000, 9), (50, 40)]
    tail = quality_rules.log_binomial_tail(quality_rules.F.col("n"), quality_rules.F.col("k"), 0.02).alias("p")
    for (n, k), row in zip(cases, spark.createDataFrame(cases, "n long, k long").select(tail).collect(), strict=True):
        exact = sum(comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1))
        assert row.p == pytest.approx(log(exact) if k < n * 0.02 else 0.0, abs=1e-9)


def test_cutoffs_need_enough_good_documents(spark):
    draw = random.Random(1)
    texts = [" ".join(str(draw.random()) for _ in range(55)) + (" ###" * 50 if i % 10 == 0 else "") for i in range(3000)]
    rows = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = rows.selectExpr("doc_id", "int(doc_id % 10 != 0) AS quality")
    kept = {r.doc_id: r.kept for r in quality_rules.judge(rows, labels, risk=0.04).collect()}
    assert not any(kept[i] for i in range(0, 3000, 10)) and all(kept[i] for i in range(3000) if i % 10)
    few = quality_rules.judge(rows, labels.limit(20), risk=0.04)
    assert few.where("kept").count() == 3000  # 20 documents prove nothing


def test_cutoffs_keep_the_promised_risk(spark):
    """400 trials with 1000 good documents each, of which slightly more than the allowed 1 % exceed the second step."""
    trials, size = 400, 1000
    share = quality_rules.F.when(quality_rules.F.rand(5) < 0.0101, 160).otherwise(0)
    good = spark.range(trials * size).selectExpr(
        f"id div {size} AS trial", "1000L AS word_chars", "0L AS n_capitals", "9L AS n_lines", "0L AS n_dup_lines", "99L AS n_words", "0L AS n_repeat_words",
    ).withColumn("n_symbols", share)
    found = [r.max_symbols for r in quality_rules.certified_cutoffs(good, "trial", error=0.05 * trials).collect()]
    wrong = sum(cutoff < 0.16 for cutoff in found)  # the first step, 0.2, rejects none of them
    assert len(found) == trials and None not in found and 0 < wrong <= 0.05 * trials


def language_rows(spark):
    draw = random.Random(2)
    words = {"en": "the and of to house river with under", "de": "der und ein haus fluss mit über nicht", "fr": "le et une maison rivière avec sous pas"}
    rows = [(i, " ".join(draw.choices(words[lang].split(), k=60)), lang) for i, lang in enumerate(list(words) * 60)]
    mixed = rows[0][1] + " " + rows[1][1][: len(rows[0][1]) // 2]
    odd = [(900, None, "en"), (901, "123 !!", "en"), (902, "", None), (903, mixed, None), (None, "der und ein haus", None)]
    return spark.createDataFrame([*rows, *odd, rows[0]], "doc_id long, text string, lang string")


def test_language_mixture(spark):
    rows = language_rows(spark)
    got = {r.doc_id: r for r in language.predict(rows, language.train(rows)).collect()}
    assert all(got[i].lang_pred == ("en", "de", "fr")[i % 3] and got[i].languages == [got[i].lang_pred] for i in range(180))
    assert [got[i].lang_pred for i in (900, 901, 902, None)] == ["und", "und", "und", "de"]
    assert got[903].languages == ["en", "de"] and 0.5 < got[903].score < 0.8
    assert language.predict(rows, language.train(rows.limit(0))).where("lang_pred != 'und'").count() == 0
    assert language.keep_clear(rows, language.train(rows)).columns == rows.columns


def test_without_known_languages_texts_with_letters_stay(spark):
    rows = language_rows(spark).withColumn("lang", language.F.lit(None).cast("string"))
    kept = {r.doc_id for r in language.keep_clear(rows, language.train(rows)).collect()}
    assert kept == {*range(180), 903, None}


def test_trained_scores_separate_held_out_documents(spark):
    draw = random.Random(4)
    plain = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for i in range(900):
        bad = i % 3 == 0
        text = " ".join(draw.choices(plain, k=40)) + (" rudeword" if bad else "") + (" ### $$$" * 5 if i % 5 == 0 else "")
        rows.append((i, text, int(bad), int(i % 5 != 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    model = toxicity.train(data, data)
    test = toxicity.score(data.where("crc32(string(doc_id)) % 3 = 1"), model)
    assert test.where("predicted != toxic").count() == 0
    assert toxicity.score(spark.createDataFrame([(None,), ("",)], "text string"), model).where("predicted = 1").count() == 0
    assert toxicity.score(data, toxicity.train(data.limit(0), data)).where("score > 0.01").count() == 0
    graded = quality_model.grade(data, quality_model.train(data, quality_model.ratings_from_labels(data)))
    assert graded.where("crc32(string(doc_id)) % 3 = 1 AND (at_least[1] >= 0.5) != (quality = 1)").count() == 0


def test_unknown_quality_has_no_grade(spark):
    labels = spark.createDataFrame([(1, None, 1), (2, None, None), (3, 0, 1), (4, 1, 1), (5, 1, 0), (6, 1, None)], "doc_id long, quality int, toxic int")
    assert [r.grade for r in quality_model.ratings_from_labels(labels).orderBy("doc_id").collect()] == [None, None, 0, 1, 2, 2]


def test_digest_of_ids_is_little_endian(spark):
    ids = bpe.encode(spark.createDataFrame([(1, "hello")], "doc_id long, text string"), bpe.read_ranks()).first().ids
    assert hashlib.sha256(ids).hexdigest() == hashlib.sha256(b"".join(int(i).to_bytes(4, "little") for i in np.frombuffer(ids, "<u4"))).hexdigest()
