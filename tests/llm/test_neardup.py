"""Near-duplicate groups against comparing all pairs of full sets."""

import random
import re

from feedhouse.llm.neardup import near_groups, without_near_copies


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def groups_of(rows, words, percent):
    """Smallest key reachable from each key, by comparing all pairs."""
    sets = {k: shingles(t, words) for k, t in rows}
    label = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[a] < label[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[a]:
                    label[b], changed = label[a], True
    return label


def edited(text, share, rng):
    return " ".join(f"x{rng.random()}" if rng.random() < share else w for w in text.split(" "))


def made_up(seed=3, large=90):
    """Invented texts: one large group of copies edited more and less, many small groups, and short texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    texts = [" ".join(word() for _ in range(60))] * 1
    texts += [edited(texts[0], rng.choice([0.01, 0.03, 0.06, 0.1]), rng) for _ in range(large)]
    for _ in range(25):
        base = " ".join(word() for _ in range(rng.choice([3, 6, 12, 40])))
        texts += [edited(base, 0.04, rng) for _ in range(rng.randint(1, 5))] + [base.upper().replace("É", "é")]
    texts += [None, "", " \t", "one", "One", "one two", "ONE\x0btwo", "one\xa0two"]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_all_pairs(spark):
    rows = made_up()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for words in (2, 5):
        got = {r.doc_id: (r.n_shingles, r.group_key) for r in near_groups(docs, words=words).collect()}
        want = groups_of(rows, words, 80)
        assert got == {k: (len(shingles(t, words)), want[k]) for k, t in rows}


def test_one_document_of_each_group_stays(spark):
    schema = "doc_id long, text string, node string, `group` int, digest string, copies int"
    rows = [(1, "a b c d e f", None, 1, "d", None), (2, "A b c d e f", "n", None, None, 2), (3, "other words", "n", 1, "d", 2),
            (3, "other words", "n", 1, "d", 2), (3, "same key, more words", "n", 1, "d", 2), (None, "a b c d e f", "n", 1, "d", 2),
            (None, "alone", "n", 1, "d", 2), (7, None, "n", 1, "d", 2), (8, None, "n", 1, "d", 2), (9, "", None, None, None, None)]
    docs = spark.createDataFrame(rows, schema)
    kept = without_near_copies(docs)
    assert kept.schema == docs.schema
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame([rows[i] for i in (0, 2, 4, 6, 7, 8, 9)], schema).collect()))
    assert without_near_copies(docs.limit(0)).count() == 0
