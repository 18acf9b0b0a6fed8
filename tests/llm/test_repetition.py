"""Periodic runs, repeated passages and collocations against plain Python on small tables."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow as pa
import pytest

from floodsense.llm import collocations, periodic, repeats


def brute_runs(words, shortest, copies):
    found, n = {}, len(words)
    for q in range(1, n // copies + 1):
        start = 0
        while start < n - q:
            end = start
            while end < n - q and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if end > start and length >= max(shortest, copies * q) and (start, length) not in found:
                found[start, length] = q
            start = end + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def periodic_texts(seed, number=60):
    draw, texts = random.Random(seed), [None, "", " \t ", "a", "a " * 23, "a " * 24, "a\x0bb c " * 9, "x y " * 3000]
    for _ in range(number):
        words = []
        for _ in range(draw.randint(1, 5)):
            block = draw.choices("abc" if draw.random() < 0.5 else [f"w{i}" for i in range(500)], k=draw.choice([1, 2, 3, 5, 8, 13, 40, 90]))
            words += (block * draw.choice([1, 2, 3, 4, 9]))[: draw.choice([None, -1])]
            words += draw.choices("abcd", k=draw.randint(0, 9))
        texts.append(draw.choice([" ", "\n", " \r\n"]).join(words))
    return texts


@pytest.mark.parametrize(("shortest", "copies", "tile"), [(24, 3, 1 << 15), (6, 3, 16), (6, 4, 32)])
def test_parts_of_runs_make_up_all_runs(monkeypatch, shortest, copies, tile):
    monkeypatch.setattr(periodic, "TILE", tile)
    texts = [t for t in periodic_texts(tile, 150) if len(t or "") < 9000]
    found = [part for slice_ in periodic.runs_of(pa.array(texts), copies) for part in slice_.tolist()]
    for row, text in enumerate(texts):
        runs = []
        for q, start, end in sorted(x[1:] for x in found if x[0] == row):
            if runs and runs[-1][2] == q and start <= runs[-1][1]:
                runs[-1][1] = max(end, runs[-1][1])
            else:
                runs.append([start, end, q])
        got = sorted((s, e - s + q, q) for s, e, q in runs if e - s + q >= max(shortest, copies * q))
        assert got == brute_runs((text or "").encode().split(), shortest, copies)


def test_collapsed_texts_equal_brute_force(spark):
    texts = periodic_texts(5)
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[-1], (0, texts[-2], None), (None, texts[-1], None)], "doc_id long, text string, runs string")
    got = sorted((r.doc_id if r.doc_id is not None else -1, r.collapsed, [tuple(x) for x in r.runs], r.strongest and tuple(r.strongest)) for r in periodic.collapse(docs).collect())
    expected = []
    for r in docs.collect():
        words = (r.text or "").encode().split()
        runs = brute_runs(words, 24, 3)
        gone = {i for s, length, q in runs for i in range(s + q, s + length)}
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=None)
        expected.append((r.doc_id if r.doc_id is not None else -1, b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), runs, best))
    assert got == sorted(expected, key=lambda x: x[:2]) and sum(len(x[2]) for x in got) > 40
    assert periodic.collapse(docs.limit(0)).count() == 0


def brute_collocations(rows, least, most):
    f, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = [w for w in re.split("[ \t]+", piece) if w]
            n[lang or "und"] += len(words)
            for k in range(1, 5):
                f[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, count in f.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        covered = {
            p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
            if 100 * a >= 80 * count[p[i : i + k]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, cut = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        for rank, (score, a, phrase, left, rest) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, rest, n[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("share", [0.5, 0.02])
def test_collocations_equal_brute_force(spark, monkeypatch, share):
    draw, rows = random.Random(11), [(None, "en"), ("", None), (" ,. ", "en")]
    vocabulary = [*"abcdefgh", "Neue", "neue", "é", "北京"]
    for _ in range(500):
        words = []
        for _ in range(draw.randint(1, 12)):
            words += draw.choice([["New", "York", "City"], ["in", "spite", "of", "it"], ["of", "it"], draw.choices(vocabulary, k=3)])
            words[-1] += draw.choice(["", "", "", ".", ",x", "\n", " \t"])
        rows.append((" ".join(words), draw.choice(["en", "en", "de", None])))
    docs = spark.createDataFrame([(t, lang, "other") for t, lang in rows], "text string, lang string, hash string").repartition(7)
    whole = collocations.frequent_phrases
    monkeypatch.setattr(collocations, "frequent_phrases", lambda source, least: whole(source, least, share))
    got = sorted(map(tuple, collocations.mine(docs, least=6, most=40).collect()))
    assert got == brute_collocations(rows, 6, 40) and len(got) > 100
    assert collocations.mine(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [20, 5])
def test_texts_without_repeats_equal_brute_force(spark, size):
    draw = random.Random(size)

    def fresh(n):
        return [f"w{draw.randint(0, 10**9)}" for _ in range(n)]

    passages, texts = [fresh(draw.randint(15, 60)) for _ in range(6)], [None, "", " ", "a " * 90, "b a " * 40, " ".join(fresh(size))]
    for _ in range(120):
        words = fresh(draw.randint(0, 30))
        for _ in range(draw.randint(0, 4)):
            passage = draw.choice(passages)
            words += passage[draw.choice([0, 0, 5]) : draw.choice([None, None, -7])] + fresh(draw.choice([0, 0, 1, 25]))
        texts.append(draw.choice([" ", "\t", " \n"]).join(words))
    texts += texts[3:40]
    rows = [(7 * i % 1009, t, "other") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[-1], (None, texts[-1], None)], "doc_id long, text string, start string").repartition(5)
    seen, expected = set(), [(-1, len(texts[-1].split()), 0, " ".join(texts[-1].split()))]
    for key, text, _ in sorted(rows, key=lambda r: r[0]):
        words, gone = (text or "").split(), set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        expected += [(key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))] * (2 if key == rows[-1][0] else 1)
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept) for r in repeats.remove(docs, size=size).collect())
    assert got == sorted(expected) and sum(r[2] > 0 for r in got) > 60
    assert repeats.remove(docs.limit(0)).count() == 0


def test_no_task_passes_texts_through_two_python_workers(spark, capsys):
    rows = spark.createDataFrame([(1, "a b c " * 20), (2, "a b c " * 20), (3, "d")], "doc_id long, text string")
    removed = repeats.remove(rows)
    capsys.readouterr()
    removed.explain()
    above = []  # (depth, whether Python runs there or above, since the last shuffle)
    for line in capsys.readouterr().out.splitlines():
        depth = len(re.match(r"[ :+*\-]*", line)[0])
        above = [a for a in above if a[0] < depth]
        python = "MapInArrow" in line
        assert not (python and above and above[-1][1])
        above.append((depth, "Exchange" not in line and (python or bool(above and above[-1][1]))))
