"""Similarity joins against brute force, and source mixing against its targets."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from floodsense.llm import embeddings, mixing, near_duplicates
from floodsense.llm.components import connected_components


def smallest_reachable(n, linked):
    root = list(range(n))
    for _ in range(n):
        before = root[:]
        for i, j in linked:
            root[i] = root[j] = min(root[i], root[j])
        if root == before:
            return root
    return root


def edited_texts(seed, groups=12, copies=8):
    draw = random.Random(seed)

    def word():
        return "".join(draw.choices("abcdefghij", k=4))

    passage, texts = [word() for _ in range(50)], [None, "", " \n", "one", "One", "one two three", "a b c d e f", "A B C D E F"]
    for _ in range(groups):
        base = [word() for _ in range(draw.choice([8, 30, 90, 400]))]
        for _ in range(copies):
            edited = [word() if draw.random() < draw.choice([0, 0.01, 0.03]) else w for w in base]
            texts.append(" ".join(edited + (passage if draw.random() < 0.5 else [])))
    return texts + texts[-3:]


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (4, 85)])
def test_jaccard_join_equals_brute_force(spark, size, percent):
    texts = edited_texts(percent)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    linked = [
        (i, j) for i in range(len(sets)) for j in range(i)
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.components(rows, size=size, percent=percent).collect()}
    root = smallest_reachable(len(texts), linked)
    assert got == {i: (len(sets[i]), root[i]) for i in range(len(texts))}
    kept = near_duplicates.keep_one(rows.unionAll(rows), size=size, percent=percent)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))


def test_texts_that_share_passages_are_compared_in_small_groups(spark, monkeypatch):
    draw, compared = random.Random(3), []
    pool = [" ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(40)) for _ in range(12)]
    texts = [" ".join(draw.sample(pool, 4)) for _ in range(150)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    deal = near_duplicates.tiles

    def observed(rows, group, key, weight, most):
        if weight == "n":
            compared.append(rows)
        return deal(rows, group, key, weight, most)

    monkeypatch.setattr(near_duplicates, "tiles", observed)
    near_duplicates.components(rows).collect()
    sizes = [r["count"] for r in compared[0].groupBy("candidates").count().collect()]
    assert max(sizes, default=0) < 50


@pytest.mark.parametrize("parts", [1, 2])
def test_parity_prints_keep_every_link(parts):
    draw = np.random.default_rng(5)
    sets = []
    for _ in range(60):
        base = draw.integers(0, 2**63, draw.integers(1, 900)).astype(np.uint64)
        sets += [np.unique(base), np.unique(np.append(base[len(base) // 12 :], draw.integers(0, 2**63, len(base) // 12).astype(np.uint64)))]
    n, part = np.array([len(s) for s in sets]), draw.integers(0, parts, len(sets))
    prints = near_duplicates.parity_prints(np.repeat(np.arange(len(sets)), n), np.concatenate(sets), len(sets))
    node, tied = near_duplicates.may_be_linked(prints, n, part, 80)
    root = np.arange(len(sets))
    root[node] = tied
    for i, j in zip(range(0, len(sets), 2), range(1, len(sets), 2), strict=True):
        common = len(np.intersect1d(sets[i], sets[j]))
        if (parts == 1 or part[i] != part[j]) and 100 * common >= 80 * (n[i] + n[j] - common):
            assert root[i] == root[j]
    assert len(np.unique(root[n > 300])) > 5


def test_local_join_cuts_large_groups_into_regions():
    draw = np.random.default_rng(0)
    sets = []
    for _ in range(40):
        base = np.unique(draw.integers(0, 1 << 60, 60).astype(np.uint64))
        sets += [np.sort(np.append(base[draw.random(len(base)) > 0.03], draw.integers(0, 1 << 60, 1).astype(np.uint64))) for _ in range(10)]
    part = np.zeros(len(sets), int)
    small = near_duplicates.LocalJoin(sets, part, 80, region=32).forest()
    whole = near_duplicates.LocalJoin(sets, part, 80, region=1000).forest()
    assert all((a == b).all() for a, b in zip(small, whole, strict=True)) and len(whole[0]) > 300


def test_components_of_a_path_and_no_edges(spark):
    path = spark.range(60).select((F.col("id") + 1).alias("a"), F.col("id").alias("b"))
    assert {(r.node, r.component) for r in connected_components(path).collect()} == {(i, 0) for i in range(61)}
    assert connected_components(path.limit(0)).count() == 0


def test_embedding_join_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    base = draw.standard_normal((40, 16))
    vectors = [(base[i % 40] + draw.standard_normal(16) * draw.choice([0, 0.1, 0.25])).tolist() for i in range(200)]
    rows = [(i, v, i % 40 % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [None] + [1.0] * 15, 0), (903, [float("nan")] * 16, 0), (904, vectors[0], None), (905, [1.0], 0)]
    data = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    same = (unit @ unit.T >= 0.93) & (np.arange(200)[:, None] % 40 % 2 == np.arange(200) % 40 % 2) & ~np.eye(200, dtype=bool)
    root = smallest_reachable(200, np.argwhere(same).tolist())
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicates(data).collect()}
    expected = {i: (int(same[i].sum()), root[i], root[i] == i) for i in range(200)}
    assert got == expected | {i: (0, i, True) for i in range(900, 906)}


def test_mixing_meets_its_targets(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 7, "big").when(F.col("id") % 10 < 9, "small").alias("source"), F.lit("x").alias("copy")
    )
    mixed = mixing.mix(docs, {"big": 1, "small": 2, "": 1, "absent": 5}, repeats=2.0)
    assert mixed.columns == docs.columns
    shares = {r.source: r.share for r in mixing.copies_per_source(mixed).collect()}
    assert shares["big"] == pytest.approx(0.25, abs=0.02) and shares["small"] == pytest.approx(0.5, abs=0.02)
    assert mixed.count() == pytest.approx(40_000, rel=0.03)
    assert mixed.exceptAll(mixing.mix(docs, {"big": 1, "small": 2, "": 1}, repeats=2.0)).count() == 0  # the same draw again
    assert mixing.mix(docs.limit(0)).count() == 0 and mixing.mix(docs, {"absent": 1}).count() == 0


def test_rows_without_a_key_draw_for_themselves(spark):
    docs = spark.range(2000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("web").alias("source"), F.col("id").cast("string").alias("text"))
    mixed = mixing.mix(docs)
    assert mixed.count() == pytest.approx(2000, rel=0.1) and 1000 < mixed.distinct().count() < 1500


def test_poisson_thresholds_follow_the_distribution(spark):
    row = spark.range(1).select(mixing.poisson_thresholds(F.lit(2.5)).alias("t")).first().t
    assert row[:3] == pytest.approx([np.exp(-2.5), np.exp(-2.5) * 3.5, np.exp(-2.5) * 6.625]) and row[-1] == pytest.approx(1)
