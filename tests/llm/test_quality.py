"""The quality classifier: its words, its sample of labels, and posteriors against plain Python."""

import math
import random
from collections import defaultdict
from itertools import islice, product

import pytest

from feedhouse.llm import quality


def test_letter_words_follow_texts(spark):
    docs = spark.createDataFrame([("One two, ONE",), (None,), ("",), ("zwei-drei zwei",)], "text string")
    assert [len(r[0]) for r in docs.select(quality.distinct_words("text")).collect()] == [2, 0, 0, 2]


def test_every_clear_word_is_evidence(spark):
    """The words are made up for this test."""
    words = ["".join(w) for w in islice(product("abcdefghijklmnop", repeat=4), 24_000)]
    rows = [(" ".join(words[:12_000]), True), (" ".join(words[12_000:]), False)] * 30
    model = quality.fit(spark.createDataFrame(rows, "text string, poor boolean"))
    assert len(model.evidence.words) == 24_000


def strength(rows):
    """rows: (documents, rate, prior rate) of each site."""
    chance = sum(p * (1 - p) for _, _, p in rows)
    beyond = sum(n * (r - p) ** 2 for n, r, p in rows) - chance
    return min(max(sum(n * p * (1 - p) for n, _, p in rows) / max(beyond, 1e-9), 1.0), 1e6)


def brute(docs):
    paths, hosts = defaultdict(list), defaultdict(list)
    for _, host, path, e in docs:
        paths[host, path].append(e)
        hosts[host].append(e)
    rate = sum(d[3] for d in docs) / len(docs)
    mean = lambda x: sum(x) / len(x)
    of_host = strength([(len(x), mean(x), rate) for x in hosts.values()])
    of_path = strength([(len(x), mean(x), mean(hosts[h])) for (h, _), x in paths.items()])
    odds = lambda p: math.log(max(p, 1e-9) / max(1 - p, 1e-9))
    out = {}
    for key, host, path, e in docs:
        prior = (sum(hosts[host]) - e + of_host * rate) / (len(hosts[host]) - 1 + of_host)
        prior = (sum(paths[host, path]) - e + of_path * prior) / (len(paths[host, path]) - 1 + of_path)
        out[key] = 1 / (1 + math.exp(-(odds(e) + odds(prior) - odds(rate))))
    return out


def test_posteriors_match_plain_python(spark):
    """Made-up sites: a large poor one, a large good one, sparse ones, and null names; columns clash with the method's."""
    rng = random.Random(2)
    sites = [("bad", "a", 0.9)] * 40 + [("good", "a", 0.05)] * 40 + [("good", "b", 0.6)] * 9 + [(None, None, 0.5), ("one", None, 0.5), (None, "x", 0.2)]
    docs = [(i, h, p, min(max(rng.gauss(m, 0.1), 0.01), 0.99)) for i, (h, p, m) in enumerate(sites)]
    df = spark.createDataFrame([(*d, "mine") for d in docs], "doc_id long, host string, path string, evidence double, site_rate string")
    got = quality.with_posterior(df, "host", "path", "evidence", "chance").collect()
    assert {r.doc_id: r.chance for r in got} == pytest.approx(brute(docs))
    assert {r.site_rate for r in got} == {"mine"}
    assert quality.with_posterior(df.limit(0), "host", "path", "evidence", "chance").count() == 0


def test_sample_of_labels(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(2000)] + [(5, "again"), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(1000)] + [(1500, None, None), (1600, 1, 1), (None, 0, 0)],
                                   "doc_id long, quality int, toxic int")
    every = {r.text: r.poor for r in quality.labelled_documents(docs, labels).collect()}
    assert len(every) == 1002 and every["text 1600"] and every["text 4"] and not every["text 7"] and not every["again"]
    some = quality.labelled_documents(docs, labels, most=200).collect()
    assert 120 < len(some) < 280 and all(every[r.text] == r.poor for r in some)


def test_without_labels_nothing_goes(spark):
    docs = spark.createDataFrame([(1, "a", "s", "en"), (2, None, None, None), (2, None, None, None)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.without_poor(docs, quality.fit(quality.labelled_documents(docs, labels))).count() == 3
