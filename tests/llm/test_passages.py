"""Removal of repeated passages against looking up every window."""

import hashlib
import random
import re

from feedhouse.llm.passages import COVER, PERIOD, without_repeats


def brute(rows, length):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, (_, t) in enumerate(rows)}
    rank = lambda i: (rows[i][0] is None, rows[i][0] or 0)
    first = {}
    for i, w in words.items():
        for s in range(len(w) - length + 1):
            window = tuple(w[s:s + length])
            first[window] = min(first.get(window, rank(i)), rank(i))
    out = []
    for i, w in words.items():
        gone, seen = set(), set()
        for s in range(len(w) - length + 1):
            window = tuple(w[s:s + length])
            if first[window] < rank(i) or window in seen:
                gone |= set(range(s, s + length))
            seen.add(window)
        kept = " ".join(x for p, x in enumerate(w) if p not in gone)
        out.append((rows[i][0], len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    return sorted(out, key=str)


def test_cover_reaches_every_pair_of_places():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_removal_matches_looking_up_every_window(spark):
    """Invented texts: passages of many lengths, shared at shifted places, within one text too."""
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "bé", "c,", "日本", "dd"]) + str(rng.randint(0, 60))
    shared = [[word() for _ in range(n)] for n in (19, 20, 21, 25, 40, 70)]
    rows = []
    for i in range(70):
        parts = []
        for _ in range(rng.randint(0, 6)):
            parts += [word() for _ in range(rng.randint(0, 30))] + rng.choice(shared)
        rows.append((rng.choice([i, i, i, 3, None]), rng.choice([" ", "\n", " \t"]).join(parts)))
    rows += [(100, "same " * 60), (101, None), (102, ""), (103, " \n "), (104, "few words"), rows[5], rows[5], (105, rows[6][1])]
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], "doc_id long, text string, rank int, anchors string")
    assert sorted(map(tuple, without_repeats(docs).collect()), key=str) == brute(rows, 20)
    assert without_repeats(docs.limit(0)).count() == 0
