"""Approximate summaries that stay cheap at any scale: distinct counts, heavy hitters,
set similarity and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.functions.columns import domain_of


def approx_distinct_addresses(clean: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct addresses per day over all feeds.

    Sketches merge on the map side, so only one small register array per day
    and task is shuffled; repeated listings by several feeds do not inflate it.
    """
    return (clean.groupBy("dt")
            .agg(F.approx_count_distinct("address", rsd).cast("double").alias("estimate")))


def approx_top_domains(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Domains holding at least ``min_share`` of all clean rows, with their share.

    One aggregation by domain (combined per task before the shuffle) gives
    the counts; the total is a scalar subquery summing those counts, which
    reads the same shuffle output, so the rows are aggregated once and
    nothing is cached or collected.
    """
    counts = clean.groupBy(domain_of(F.col("address")).alias("domain")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    share = (F.col("n") / total).cast("double")
    return counts.select("domain", share.alias("share")).filter(F.col("share") >= min_share)


def bottom_k_sketches(rows: DataFrame, k: int) -> DataFrame:
    """The k smallest 64-bit address hashes of each feed's set (its whole set when smaller).

    ``row_number() <= k`` is planned as a group limit that trims each task's
    rows before the shuffle, so a feed of any size contributes at most k rows
    per task.
    """
    hashed = rows.select("feed", F.xxhash64("address").alias("h")).distinct()
    w = Window.partitionBy("feed").orderBy("h")
    return hashed.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")


def approx_feed_similarity(rows: DataFrame, k: int = 1024) -> DataFrame:
    """Jaccard estimates between feeds' address sets from bottom-k sketches.

    Candidate pairs are feeds whose sketches share a hash (an equi-join on the
    hash, never a pairwise join of addresses). For a pair, the k smallest hashes
    of the union of both sketches are a uniform sample of the union; the share
    of them present in both sketches estimates the Jaccard similarity (exact
    when the union has at most k addresses). The three uses of the sketches
    share one plan, so its exchanges are reused rather than cached.
    """
    sk = bottom_k_sketches(rows, k)
    a = sk.select(F.col("feed").alias("feed_a"), "h")
    b = sk.select(F.col("feed").alias("feed_b"), "h")
    pairs = a.join(b, "h").filter(F.col("feed_a") < F.col("feed_b")).select("feed_a", "feed_b").distinct()
    arrays = sk.groupBy("feed").agg(F.collect_list("h").alias("s"))
    d = (pairs.join(arrays.select(F.col("feed").alias("feed_a"), F.col("s").alias("sa")), "feed_a")
         .join(arrays.select(F.col("feed").alias("feed_b"), F.col("s").alias("sb")), "feed_b"))
    union_k = F.slice(F.array_sort(F.array_union("sa", "sb")), 1, k)
    both = F.array_intersect(union_k, F.array_intersect("sa", "sb"))
    return d.select("feed_a", "feed_b", (F.size(both) / F.size(union_k)).cast("double").alias("estimate"))


def approx_listing_age_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of listing age (dt - source_date, in days) per snapshot.

    percentile_approx keeps a bounded quantile summary per group and merges
    summaries across tasks; rank error is about n / accuracy.
    """
    aged = clean.filter(F.col("source_date").isNotNull()) \
        .withColumn("age", F.datediff("dt", "source_date"))
    q = F.percentile_approx("age", [0.5, 0.9], accuracy)
    agg = aged.groupBy("feed", "dt").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("feed", "dt", F.col("n").cast("bigint").alias("n"),
                      F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"))
