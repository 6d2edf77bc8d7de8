"""Spelling variants, periodic runs and toxicity on small made-up rows."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftwise.llm import compression_toxicity, periodic_runs, spelling_variants


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


@pytest.mark.parametrize("cell_words", [2048, 8])
def test_spelling_variants_equal_a_search_of_all_pairs(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling_variants, "CELL_WORDS", cell_words)
    rng = random.Random(5)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(5, 8))): rng.choice([3, 4, 9, 30]) for _ in range(260)}
    counts |= {"x" * 3000: 5, "x" * 2999: 50}
    near = {w: [] for w in counts}
    for a, b in itertools.combinations(counts, 2):
        if abs(len(a) - len(b)) < 2 and one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    want = {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    got = spelling_variants.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(want)


def test_word_counts_take_latin_letters_of_whole_texts(spark):
    texts = [None, "", "Étude étude ÉTUDE, naïve-naïve naïve", "Words WORDS words " + "filler " * 30_000, "1234567", "кофейня " * 5]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, n string")
    got = {r.word: r.n for r in spelling_variants.word_counts(docs).collect()}
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    counts = Counter(w for t in lowered for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= 5)
    assert got == {w: n for w, n in counts.items() if n >= 3} and got["filler"] == 30_000


def test_no_words_have_no_variants(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def runs_by_brute_force(words):
    """All maximal runs of at least two smallest periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        equal = [words[i] == words[i + period] for i in range(len(words) - period)]
        start = 0
        for same, group in itertools.groupby(equal):
            length = len(list(group)) + period
            if same and length >= 2 * period:
                found.setdefault((start, length), period)
            start += length - period
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_equal_brute_force():
    rng = random.Random(6)
    for _ in range(400):
        words = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(0, 40))]
        words = words[:5] + words[: rng.randint(1, 7)] * rng.randint(1, 4) + words
        assert [tuple(r) for r in periodic_runs.runs(words).tolist()] == runs_by_brute_force(words)


def test_texts_collapse_to_one_period_of_each_run(spark):
    rng = random.Random(7)
    rows = [None, "", " \n ", "one", "again " * 40, ("a b\tc " * 9).strip() + " d", "x y " * 11, "no run here"]
    for _ in range(60):
        words = [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(1, 60))]
        rows.append(" ".join(words + words[: rng.randint(1, 12)] * rng.randint(1, 9) + words[:20]))
    rows.append(" ".join(["long", "text"] * 9000))
    docs = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(rows)], "doc_id long, text string, runs string")
    got = sorted((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs.with_runs(docs).collect())
    want = []
    for i, text in enumerate(rows):
        words = (text or "").split()
        runs = [(0, 18_000, 2)] if len(words) == 18_000 else runs_by_brute_force(words)
        runs = sorted((r for r in runs if r[1] >= max(24, 3 * r[2])), key=lambda r: (r[0], r[2]))
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        want.append((i // 2, tuple(runs), " ".join(w for k, w in enumerate(words) if k not in dropped)))
    assert got == sorted(want)


@pytest.fixture(scope="module")
def labelled():
    """Made-up texts; the toxic ones hold a few words that no other has."""
    rng = random.Random(8)
    plain = ["".join(rng.choice("aeioustnr") for _ in range(rng.randint(2, 8))) for _ in range(500)]
    insults = ["grobnik", "vazzle", "skumpf", "drekkish"]  # invented, not real insults
    rows = []
    for i in range(900):
        words = [rng.choice(plain) for _ in range(rng.randint(20, 200))]
        if i % 5 == 0:
            for _ in range(4):
                words[rng.randrange(len(words))] = rng.choice(insults) + rng.choice(["", "", ".", "en"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return rows


def test_toxic_texts_are_told_from_clean_ones(spark, labelled):
    docs = spark.createDataFrame(labelled, "doc_id long, text string, label int")
    model = compression_toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 600").select("doc_id", "label"))
    scored = docs.where("doc_id >= 600").withColumn("score", compression_toxicity.toxicity_score(model)("text")).collect()
    right = [(r.score >= 0.5) == bool(r.label) for r in scored]
    assert np.mean(right) > 0.97 and all(0 <= r.score <= 1 for r in scored)


def test_odd_texts_get_a_score_whatever_labels_there_are(spark, labelled):
    docs = spark.createDataFrame(labelled[:200], "doc_id long, text string, label int")
    odd = spark.createDataFrame([(None,), ("",), ("a",), ("z" * 300_000,), ("word " * 50_000,)], "text string")
    for labels in (docs, docs.where("label = 0"), docs.where(F.lit(False))):
        model = compression_toxicity.fit_toxicity(docs.select("doc_id", "text"), labels.select("doc_id", "label"))
        scores = [r[0] for r in odd.select(compression_toxicity.toxicity_score(model)("text")).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert odd.where(F.lit(False)).select(compression_toxicity.toxicity_score(model)("text")).count() == 0
