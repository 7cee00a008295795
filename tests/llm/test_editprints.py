"""Edit fingerprints: likeness follows the edits, whatever stands beside a text; rows follow their definition."""

import hashlib
import os
import random
from statistics import median

import numpy as np
import pytest

from feedhouse.llm import editprints
from feedhouse.llm.editprints import Prints, copies, document_fingerprints, fingerprinted, fingerprints, likeness


def invented(rng, n):
    return "".join(rng.choice("abcdefgh ijklé日\n") for _ in range(n))


def test_likeness_follows_the_share_that_is_equal():
    rng = random.Random(1)
    for n in (60, 900, 5000, 40000):
        text, other = invented(rng, n), invented(rng, n)
        half = text[:n - n // 2] + other[:n // 2]
        shifted = text[:n // 5] + "xyz" + text[n // 5:]
        a, b, c, d = fingerprints([text, half, other, shifted])
        assert likeness(a, a) == 1.0
        assert abs(likeness(a, b) - 0.5) < 0.25
        assert likeness(a, c) < 0.35
        assert likeness(a, d) > 0.6 > likeness(a, c) + 0.2
        assert fingerprints([other * 3, text, "", "b"])[1] == a
    empty, one = fingerprints(["", "a"])
    assert likeness(empty, one) == 0 and likeness(empty, empty) == 1


def test_rows_follow_their_definition(spark):
    rng = random.Random(2)
    rows = [(i * 3 % 101, invented(rng, rng.choice([0, 1, 2, 30, 700]))) for i in range(100)] + [(None, "last one"), (200, None)]
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], "doc_id long, text string, part int, key string")
    got = {r.doc_id: r for r in fingerprinted(docs).collect()}
    rows.sort(key=lambda r: (r[0] is None, r[0] or 0))
    assert len(got) == len(rows)
    for (k, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        text, after = text or "", after or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        own, changed, following = fingerprints([text, edited, after])
        assert tuple(got[k]) == (k, len(text), hashlib.sha256(edited.encode()).hexdigest(), own, changed,
                                 likeness(own, changed), likeness(own, following))


def test_repeated_keys_one_row_and_none(spark):
    schema = "doc_id long, text string"
    assert fingerprinted(spark.createDataFrame([(4, "a"), (4, "a"), (4, "bc"), (None, "a")] * 3, schema)).count() == 12
    (row,) = fingerprinted(spark.createDataFrame([(4, "some text")], schema)).collect()
    assert row.near_next == 1.0
    assert fingerprinted(spark.createDataFrame([], schema)).count() == 0


def test_copies_name_the_earliest(spark):
    rng = random.Random(3)
    texts = [invented(rng, 1500) for _ in range(12)]
    rows = list(enumerate(texts)) + [(20 + i, t[:700] + "!" + t[700:]) for i, t in enumerate(texts)] + [(40, texts[5]), (41, ""), (42, "")]
    prints = fingerprinted(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r.copy_of for r in copies(prints).collect()}
    assert got.items() >= {40: 5, 42: 41}.items()
    assert all(k - 20 == v for k, v in got.items() if k < 40)
    assert len(got) >= 12


def test_most_long_texts_stay_alike_after_a_header():
    rng = random.Random(4)
    texts = [invented(rng, 100_000) for _ in range(31)]
    own = fingerprints(texts)
    for header in (20, 60, 100):
        changed = fingerprints([invented(rng, header) + t for t in texts])
        assert median(likeness(a, b) for a, b in zip(own, changed, strict=True)) > 0.8


def test_copies_are_found_among_texts_that_share_an_opening(spark, scratch_dir):
    rng = random.Random(6)
    opening = invented(rng, 5000)
    texts = [opening + invented(rng, 3000) for _ in range(8)]
    rows = list(enumerate(texts)) + [(20 + i, t[:7900] + "!" + t[7900:]) for i, t in enumerate(texts)] + [(None, texts[3])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id: r.copy_of for r in document_fingerprints(spark, scratch_dir).collect()}
    assert got == {i: None for i in range(8)} | {20 + i: i for i in range(8)} | {None: 3}


def test_one_compared_with_many_equals_pairs():
    rng = random.Random(8)
    texts = [invented(rng, rng.choice([1, 30, 33, 500, 3000, 9000])) for _ in range(30)]
    own = fingerprints(texts + [t[:len(t) // 2] + "!" + t[len(t) // 2:] for t in texts])
    side_by_side = Prints(own)
    for i in range(0, len(own), 7):
        others = np.array([j for j in range(len(own)) if own[j] != own[i]])
        assert np.allclose(side_by_side.likeness(i, others), [likeness(own[i], own[j]) for j in others])


@pytest.mark.parametrize("crowd", [3, 16384])
def test_crowded_bands_give_the_same_copies(spark, monkeypatch, crowd):
    monkeypatch.setattr(editprints, "CROWD", crowd)
    rng = random.Random(9)
    opening = invented(rng, 4000)
    rows = [(i, opening + invented(rng, 3000)) for i in range(20)]
    rows += [(100 + i, t[:6900] + "?" + t[6900:]) for i, t in rows]
    prints = fingerprinted(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.copy_of for r in copies(prints).collect()} == {100 + i: i for i in range(20)}


def test_most_alike_documents_share_a_band(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    prints = fingerprinted(docs).select("doc_id", "fingerprint").toPandas().sort_values("doc_id")
    first = prints.drop_duplicates("fingerprint")
    first = first[first.fingerprint.str.split("-").str[1].str.len() > 0]
    keys, side_by_side = first.doc_id.to_numpy(), Prints(first.fingerprint.tolist())
    alike = {int(keys[j]) for i in range(len(keys) - 1) for j in i + 1 + np.flatnonzero(side_by_side.likeness(i, np.arange(i + 1, len(keys))) >= 0.8)}
    found = {r.doc_id for r in copies(spark.createDataFrame(first)).collect()}
    assert found <= alike and len(found) >= 0.9 * len(alike)


def test_order_of_input_rows_does_not_matter(spark):
    rng = random.Random(10)
    rows = [(i // 3, invented(rng, 50)) for i in range(30)]
    results = set()
    for _ in range(3):
        rng.shuffle(rows)
        got = fingerprinted(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
        results.add(tuple(sorted((r.doc_id, r.fingerprint, r.edited_sha256) for r in got.collect())))
    assert len(results) == 1
