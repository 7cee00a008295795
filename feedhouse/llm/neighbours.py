"""Approximate nearest neighbours by cosine, with a pruned graph for each shard of the vectors.

Every vector is a node of the graph of its shard. Nodes are added in growing groups: a
greedy search through the graph so far proposes neighbours, and pruning keeps the nearest
one, drops those that are clearly nearer to a kept one than to the node, and goes on, so
that the edges lead in different directions. A query walks the graph of each shard with a
beam of candidates. The best of all shards are ranked by their exact cosine.

Equal vectors are one node with the smallest ids that can be asked for, so copies can't
crowd a graph. Shards hold about `shard` nodes, so a task's memory doesn't grow with the
data; queries reach the shards as a stream.

Defined cases: a vector that is null, zero, empty, or holds a null or a number that isn't
finite takes no part, nor does one with a null id; vectors of different length are not
compared; rows that repeat an id and vector count once, and of an id with several vectors
the nearest counts; ties go to the smaller id; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.llm.frames import settled
from feedhouse.shipping import ship_by_value

EDGES, BEAM, EXPAND, RELAX = 32, 64, 4, 1.2
GROUP = 1024


def unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return (wide / np.linalg.norm(wide, axis=1, keepdims=True)).astype(np.float32)


class Graph:
    """Unit vectors and, for each, up to EDGES others; -1 where there are fewer."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        order = np.random.default_rng(seed).permutation(len(vectors))
        self.names, self.points = order, vectors[order]
        self.edges = np.full((len(order), EDGES), -1, np.int64)
        first = min(len(order), 4 * EDGES)
        self.size = first
        everyone = np.tile(np.arange(first), (first, 1))
        self.edges[:first] = self.pruned(np.arange(first), everyone)
        while self.size < len(order):
            new = np.arange(self.size, min(len(order), self.size + min(self.size, GROUP)))
            found, _ = self.search(self.points[new])
            self.edges[new] = self.pruned(new, found)
            self.size = int(new[-1]) + 1
            self.link_back(new)

    def pruned(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """For each node the diverse ones among its candidates."""
        there = (candidates >= 0) & (candidates != nodes[:, None])
        held = self.points[candidates]
        far = np.where(there, 2 - 2 * np.einsum("nd,ncd->nc", self.points[nodes], held), np.inf)
        apart = 2 - 2 * held @ held.transpose(0, 2, 1)
        out, rows = np.full((len(nodes), EDGES), -1, np.int64), np.arange(len(nodes))
        left = far.copy()
        for k in range(EDGES):
            best = left.argmin(axis=1)
            usable = np.isfinite(left[rows, best])
            if not usable.any():
                break
            out[usable, k] = candidates[rows, best][usable]
            left[(RELAX**2 * apart[rows, best] <= far) | (candidates == candidates[rows, best][:, None])] = np.inf
        return out

    def link_back(self, new: np.ndarray) -> None:
        """Let the neighbours of new nodes know them; a node with too many is pruned again."""
        source, target = np.repeat(new, EDGES), self.edges[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        near = np.einsum("nd,nd->n", self.points[source], self.points[target])
        order = np.lexsort((-near, target))
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        incoming = np.full((len(nodes), 2 * EDGES), -1, np.int64)
        kept = place < 2 * EDGES
        incoming[np.repeat(np.arange(len(nodes)), count)[kept], place[kept]] = source[kept]
        for at in range(0, len(nodes), GROUP):
            part = slice(at, at + GROUP)
            self.edges[nodes[part]] = self.pruned(nodes[part], np.hstack([self.edges[nodes[part]], incoming[part]]))

    def search(self, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """The nodes in each query's last beam, nearest first, and their distance; -1 where there are fewer."""
        n = len(queries)
        start = np.arange(min(self.size, 8))
        found = np.full((n, beam), -1, np.int64)
        far = np.full((n, beam), np.inf, np.float32)
        found[:, :len(start)], far[:, :len(start)] = start, 1 - queries @ self.points[start].T
        done = found < 0
        rows = np.arange(n)
        while len(rows):
            open_ = np.where(done[rows], np.inf, far[rows])
            chosen = np.argpartition(open_, EXPAND, axis=1)[:, :EXPAND]
            fresh = np.isfinite(np.take_along_axis(open_, chosen, axis=1))
            rows, chosen, fresh = rows[fresh.any(axis=1)], chosen[fresh.any(axis=1)], fresh[fresh.any(axis=1)]
            if not len(rows):
                break
            done[rows[:, None], chosen] = True
            near = np.where(fresh[:, :, None], self.edges[found[rows[:, None], chosen]], -1).reshape(len(rows), -1)
            near.sort(axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            known = (near[:, :, None] == found[rows][:, None, :]).any(axis=2)
            distance = 1 - np.einsum("nd,ncd->nc", queries[rows], self.points[near])
            distance[known | (near < 0)] = np.inf
            every = np.hstack([far[rows], distance])
            best = np.argsort(every, axis=1, kind="stable")[:, :beam]
            far[rows] = np.take_along_axis(every, best, axis=1)
            found[rows] = np.take_along_axis(np.hstack([found[rows], near]), best, axis=1)
            done[rows] = np.take_along_axis(np.hstack([done[rows], np.zeros_like(known)]), best, axis=1) | ~np.isfinite(far[rows])
        return np.where(np.isfinite(far), found, -1), far


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of b with a, in double precision."""
    return b @ a / (np.linalg.norm(b, axis=1) * np.linalg.norm(a))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _answers(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rows of one shard and length: first the nodes (ids is not null), then the queries."""
    nodes, ids, graph = [], [], None
    for batch in batches:
        asked = batch.column("ids").is_null()
        held = batch.filter(pa.compute.invert(asked))
        if held.num_rows:
            nodes.append(_matrix(held.column("vector")))
            ids += held.column("ids").to_pylist()
        queries = batch.filter(asked)
        if not queries.num_rows or not nodes:
            continue
        if graph is None:
            nodes = [np.concatenate(nodes)]
            graph = Graph(unit(nodes[0]))
        for at in range(0, queries.num_rows, GROUP):
            part = queries.slice(at, GROUP)
            wanted = _matrix(part.column("vector"))
            found, _ = graph.search(unit(wanted))
            out = []
            for own, vector, near in zip(part.column("query_id").to_pylist(), wanted, found[:, :3 * k + 3], strict=True):
                near = graph.names[near[near >= 0]]
                scored = [(-s, i) for s, n in zip(cosine(vector, nodes[0][near]).tolist(), near.tolist(), strict=True)
                          for i in ids[n] if i != own]
                out += [(own, i, -s) for s, i in sorted(scored)[:k]]
            columns = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                                             ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
            shard: int = 8192) -> DataFrame:
    """The k nearest other vectors of each query found: query_id, rank from 1, vec_id, score (cosine)."""
    numbers = F.col(vector).cast("array<double>")
    good = (F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(numbers, lambda x: x != 0) & F.col(key).isNotNull())
    rows = settled(vectors.filter(good).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"),
                                               F.coalesce(is_query, F.lit(False)).alias("asks")).distinct(), "neighbours")
    by_id = Window.partitionBy("vector").orderBy("id")
    nodes = settled(rows.withColumn("place", F.row_number().over(by_id)).filter(F.col("place") <= k + 1)
                    .groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")), "neighbours")
    shards = nodes.groupBy(F.size("vector").alias("length")).agg(F.ceil(F.count("*") / shard).cast("int").alias("shards")).collect()
    found = None
    for length, parts in sorted(shards):
        own = nodes.filter(F.size("vector") == length).select(
            F.pmod(F.xxhash64("vector"), F.lit(parts)).cast("int").alias("part"), F.lit(None).cast("long").alias("query_id"), "ids", "vector")
        asked = rows.filter(F.col("asks") & (F.size("vector") == length)).select(
            F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.col("id").alias("query_id"),
            F.lit(None).cast("array<long>").alias("ids"), "vector")
        dealt = own.unionByName(asked).repartitionById(parts, "part").sortWithinPartitions(F.col("ids").isNull())
        answers = dealt.drop("part").mapInArrow(lambda batches: _answers(batches, k), "query_id long, vec_id long, score double")
        found = answers if found is None else found.unionByName(answers)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark, root: str) -> DataFrame:
    """The 5 nearest vectors of every 50th one, by id: query_id, rank, vec_id, score."""
    return nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


ship_by_value(__name__)
