"""Nearest neighbours against comparing all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedhouse.llm.neighbours import nearest


def brute(rows, k):
    """For each id divisible by 5 its k nearest others, ties to the smaller id."""
    usable = [(i, np.array(v, float)) for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    out = {}
    for own, a in usable:
        if own % 5 == 0:
            scored = sorted((-float(b @ a / np.linalg.norm(a) / np.linalg.norm(b)), i) for i, b in usable if i != own and len(a) == len(b))
            out[own] = [(i, -s) for s, i in scored[:k]]
    return {q: near for q, near in out.items() if near}


def answers(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_recall_in_clusters_and_with_many_copies(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 32))
    points = (centres[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 32)) * 0.6).astype(np.float32)
    points[::3] = points[0]
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    got = answers(nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 5 == 0, shard=700))
    want = brute(rows, 5)
    assert got.keys() == want.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * 5 * len(want)
    assert [i for i, _ in got[0]] == [3, 6, 9, 12, 15]
    exact = {(q, i): s for q in want for i, s in want[q]}
    assert all(s == pytest.approx(exact[q, i], abs=1e-12) for q in got for i, s in got[q] if (q, i) in exact)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, [nan, 1.0]), (3, [inf, 1.0]), (4, None), (5, [1.0, 1.0]), (5, [1.0, 1.0]), (6, [None, 1.0]),
            (7, [0.5, 0.5]), (None, [1.0, 0.0]), (10, [1.0, 0.0, 0.0]), (15, [0.0, 2.0, 0.0]), (8, []), (20, [2.0**90, 2.0**90])]
    docs = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, ids string, part int")
    got = answers(nearest(docs, F.col("vec_id") % 5 == 0, k=3))
    want = brute([r for i, r in enumerate(rows) if i != 6], 3)
    assert {q: [i for i, _ in v] for q, v in got.items()} == {q: [i for i, _ in v] for q, v in want.items()}
    assert nearest(docs.limit(0), F.col("vec_id") % 5 == 0).count() == 0
