"""Mixing against a plain-Python reshare, and its defined edge cases."""

from collections import Counter

import pytest

from feedhouse.llm.mixing import mixed_documents, mixture, source_targets


def reshare(sizes, weights=(1, 2, 3), limit=3.0):
    """Share by weight, cap, and share the excess again until no source is above its cap."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        per = left / sum(weight[s] for s in free)
        above = {s for s in free if per * weight[s] >= limit * sizes[s]}
        if not above:
            return target | {s: per * weight[s] for s in free}
        for s in above:
            target[s] = limit * sizes[s]
            left -= target[s]
        free -= above
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 10, "c": 10}, {"a": 1000, "b": 1, "c": 1, "d": 30, None: 2}, {"a": 5}, {"a": 0, "b": 0},
    {"a": 0, "b": 7}, {"é": 4, "z": 90, "Z": 1, "zz": 1, "": 3, None: 500}])
def test_targets_match_repeated_resharing(spark, sizes):
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long"))
    assert {r.source: r.target for r in got.collect()} == pytest.approx(reshare(sizes))


def test_documents_follow_their_rate(spark):
    rows = [(i, "one two\tthree\x0bfour" if i % 2 else "one", "big" if i < 3000 else "small") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixture(docs)
    first = {r.doc_id: r for r in got.collect()}
    assert first == {r.doc_id: r for r in mixture(docs.repartition(7)).collect()}
    assert {first[1].size, first[2].size} == {4, 1}
    for source in (range(3000), range(3000, 4000)):
        taken = sum(first[i].size * first[i].copies for i in source)
        assert taken == pytest.approx(first[source[0]].target, rel=0.1)
        rate = first[source[0]].target / first[source[0]].source_size
        assert {first[i].copies for i in source} <= {int(rate), int(rate) + 1}


def test_mix_has_each_document_as_often_as_it_is_drawn(spark):
    rows = [(i, "" if i < 50 else "one two three", "-abc"[(i + 350) // 400]) for i in range(1250)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = {r.doc_id: r.copies for r in mixture(docs).collect()}
    emitted = Counter(r.doc_id for r in mixed_documents(docs).collect())
    assert {drawn[i] for i in range(50)} == {0} and {drawn[i] for i in range(850, 1250)} == {0, 1}
    assert {k: emitted[k] for k in drawn} == drawn


def test_mix_keeps_columns_and_handles_odd_rows(spark):
    schema = "doc_id long, text string, source string, size string, rate string, n int, `of` int"
    rows = [(1, None, None, "s", "r", 1, 2), (2, "", "a", None, None, None, None), (3, "x y", "a", "s", "r", 1, 2),
            (3, "x y", "a", "s", "r", 1, 2), (None, "z", "b", "s", "r", 1, 2)]
    docs = spark.createDataFrame(rows, schema)
    mixed = mixed_documents(docs)
    assert mixed.schema == docs.schema
    assert {tuple(r) for r in mixed.collect()} <= set(rows)
    assert {r.doc_id: r.size for r in mixture(docs).collect()} == {1: 0, 2: 0, 3: 2, None: 1}
    assert mixed_documents(docs.limit(0)).count() == 0 == mixture(docs.limit(0)).count()
