"""Connected components on DataFrames with the large-star / small-star method.

The graph is an edge list; each round rewrites edges so that every node ends
up linked directly to the smallest node of its component (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014). Rounds are joins and
aggregates keyed by node, so no component is ever gathered into one group,
and the number of rounds grows with the logarithm of the component size,
not with its diameter. Each round's edges are checkpointed to the shared
checkpoint folder to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.session import shared_dir


def _sym(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _norm(edges: DataFrame) -> DataFrame:
    return (edges.filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _sym(edges)
    m = sym.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = sym.join(m, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _norm(out)


def _small_star(edges: DataFrame) -> DataFrame:
    sym = _sym(edges).filter(F.col("v") < F.col("u"))
    m = sym.groupBy("u").agg(F.min("v").alias("m"))
    joined = sym.join(m, "u")
    out = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
        m.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return _norm(out)


def _all_stars(edges: DataFrame) -> bool:
    """Whether every edge's greater end has no other edge, so that the smaller end names its component."""
    ends = (edges.select(F.col("a").alias("u"), F.lit(False).alias("greater"))
            .unionByName(edges.select(F.col("b").alias("u"), F.lit(True).alias("greater"))))
    return (ends.groupBy("u").agg(F.count(F.lit(1)).alias("n"), F.max("greater").alias("greater"))
            .filter("greater and n > 1").isEmpty())


def smallest_linked(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(node, component) of each node that edges link, directly or not, to a smaller one; component is the smallest.

    ``edges`` has columns ``a`` and ``b`` of the same type.
    """
    shared_dir(edges.sparkSession)
    current = _norm(edges).checkpoint()
    for _ in range(max_rounds):
        if _all_stars(current):
            return current.select(F.col("b").alias("node"), F.col("a").alias("component"))
        current = _small_star(_large_star(current)).checkpoint()
    raise RuntimeError("connected components did not converge")


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(node, component) where component is the smallest node of the node's component.

    ``nodes`` has a column ``node``; ``edges`` has columns ``a`` and ``b`` of
    the same type. Isolated nodes form their own component.
    """
    return (nodes.select("node").distinct()
            .join(smallest_linked(edges, max_rounds), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
