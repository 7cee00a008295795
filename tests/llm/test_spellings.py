"""Spelling variants, against a comparison of all pairs of words."""

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from feedhouse.llm import spellings


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(n, ratio=5):
    near = {a: [b for b in n if one_apart(a, b)] for a in n}
    best = {a: min(near[a], key=lambda b: (-n[b], b)) for a in n if near[a]}
    form = {a: b for a, b in best.items() if n[b] >= ratio * n[a]}
    out = []
    for a in n:
        root = a
        while root in form:
            root = form[root]
        out.append((a, form.get(a), root, n[a], len(near[a]), n[form[a]] if a in form else None))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def made_up():
    """Made-up words: close families, repeated letters, accents, chains of forms, and very long ones."""
    rng = random.Random(9)
    words = {"".join(rng.choice("aabéxÿ") for _ in range(rng.randrange(6, 10))) for _ in range(500)}
    words |= {"aaaaaa", "aaaaaaa", "aaaaaaaa", "bananas", "banana", "ananas", "x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1499}
    counts = {w: rng.choice([5, 6, 25, 30, 150, 800]) for w in sorted(words)}
    return counts | {"chained": 5, "chaineds": 25, "chainedst": 125, "chainedsto": 625, "chainedston": 3125}


@pytest.mark.parametrize("passing", [5000, 3])
def test_matches_all_pairs(spark, made_up, monkeypatch, passing):
    monkeypatch.setattr(spellings, "PASSING", passing)
    counts = spark.createDataFrame(list(made_up.items()), "word string, n long")
    got = spellings.variants(counts).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert sorted(map(tuple, got), key=repr) == brute(made_up)


def test_no_join_collects_the_words_in_the_driver(spark, made_up, monkeypatch):
    plans, settled = [], spellings.settled

    def planned(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return settled(df, name)

    monkeypatch.setattr(spellings, "settled", planned)
    counts = settled(spark.createDataFrame(list(made_up.items()), "word string, n long"), "spellings")
    planned(spellings.variants(counts), "spellings")
    assert sum("SortMergeJoin" in p for p in plans) > 5
    assert not [p for p in plans if "Broadcast" in p]


def test_counts_words_of_texts(spark):
    texts = ["Éclair ÉCLAIR × a÷b", "Don't naïve_naïve", None, "", "123 東京Tokyo東京", "Don't naïve_naïve", "z" * 100_000]
    want = Counter(w for t in texts if t for w in
                   re.findall("[a-zÀ-ÿ]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t)))
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.word: r.n for r in spellings.word_counts(docs).collect()} == want


def test_texts_and_empty_table(spark):
    docs = spark.createDataFrame([("Letters lettres " * 5 + "letters " * 30 + "lettets " * 5 + "letterz",)] * 1, "text string")
    got = {r.word: (r.form, r.n_near) for r in spellings.spelling_variants(docs).collect()}
    assert got == {"letters": (None, 1), "lettres": (None, 0), "lettets": ("letters", 1)}
    assert spellings.spelling_variants(docs.limit(0)).count() == 0


def test_arrays_made_from_a_batch_of_texts_stay_small():
    texts = pa.record_batch([pa.array([f"word{'abcdefgh'[i % 8]} Some words of text " * 200 for i in range(4000)])], ["text"])
    assert texts.nbytes > 16 << 20
    tracemalloc.start()
    words = sum(pa.compute.sum(found.column("n")).as_py() for found in spellings.runs_counted([texts]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words == 4000 * 200 * 5
    assert peak < 30 << 20
