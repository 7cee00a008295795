"""Leaked test passages, against a search of every window in every document."""

import hashlib
import random
import re

import pytest

from feedhouse.llm import testleaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items, window=10):
    out = []
    for key, text in docs:
        seen = words(text)
        hit, found = set(), set()
        for item, body in items:
            own = words(body)
            size = min(window, len(own))
            for a in range(len(own) - size + 1 if size else 0):
                for b in range(len(seen) - size + 1):
                    if seen[b:b + size] == own[a:a + size]:
                        hit.update(range(b, b + size))
                        found |= {str(item)} - {"None"}
        out.append((key, len(seen), len(hit), sorted(found)))
    return sorted(out, key=repr)


def rows(df):
    got = df.select("doc_id", "leak.*").collect()
    return sorted(((r.doc_id, r.n_words, sum(s.end - s.first for s in r.spans), list(r["items"])) for r in got), key=repr)


@pytest.fixture(scope="module")
def made_up():
    """Documents and items made up of few words, so that long runs are shared; with odd rows."""
    rng = random.Random(5)
    vocabulary = ["the", "Of", "42", "naïve", "über", "a", "b", "東京", "end"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 9, 10, 11, 14]))) for i in range(12)] + [(3, text(12)), (None, text(12)), (50, ""), (51, None), (52, "?!")]
    docs = [(i, text(rng.randrange(60))) for i in range(40)] + [(100, None), (101, ""), (102, "..."), (None, text(20))]
    docs += [(200 + i, text(15) + items[i][1] + text(15)) for i in range(12)] + [(200, text(3) + items[4][1])] * 2
    docs.append((300, " ".join([text(4000), items[5][1], text(4000)])))
    return docs, items


@pytest.mark.parametrize("item_bytes", [1 << 20, 300])
def test_matches_brute_force(spark, made_up, item_bytes):
    docs, items = made_up
    df = spark.createDataFrame(docs, "doc_id long, text string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    assert rows(testleaks.with_leaks(df, tests, item_bytes=item_bytes)) == brute(docs, items)


def test_long_patterns_only(spark, made_up):
    docs, items = made_up
    items = [(i, t) for i, t in items if len(words(t)) >= 9]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert rows(testleaks.with_leaks(df, spark.createDataFrame(items, "item_id long, text string"))) == brute(docs, items)


def test_filter_keeps_columns_and_clean_rows(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, "so: " + item, "x"), (2, item[:40], "y"), (2, item[:40], "y"), (3, None, None)],
                                 "doc_id long, text string, leak string")
    tests = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert sorted(testleaks.without_leaks(docs, tests).collect()) == [(2, item[:40], "y"), (2, item[:40], "y"), (3, None, None)]
    assert testleaks.without_leaks(docs, tests.limit(0)).count() == 4
    assert testleaks.with_leaks(docs.drop("leak").limit(0), tests).count() == 0


def test_report(spark, data_dir):
    got = testleaks.benchmark_leaks(spark, f"{data_dir}/sf0.001").collect()
    assert len(got) == spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").count()
    leaked = [r for r in got if r.contaminated]
    assert leaked and all(r.n_items and r.n_hit for r in leaked)
    assert {r.items_sha256 for r in got if not r.contaminated} == {hashlib.sha256(b"").hexdigest()}
