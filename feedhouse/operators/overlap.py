"""Cross-feed views of the clean snapshots: consensus, overlaps and domain roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.functions.columns import domain_of


def cross_feed_consensus(clean: DataFrame, k: int = 2) -> DataFrame:
    """(dt, address) pairs listed by at least k feeds that day, with the sorted feed names.

    Clean rows are unique per (feed, dt, address), so a group holds at most
    one row per configured feed.
    """
    agg = (clean.groupBy("dt", "address")
           .agg(F.count(F.lit(1)).alias("n_feeds"), F.array_sort(F.collect_list("feed")).alias("feeds")))
    return (agg.filter(F.col("n_feeds") >= k)
            .select("dt", "address", F.col("n_feeds").cast("bigint").alias("n_feeds"), "feeds"))


def feed_sets(clean: DataFrame, by: list[str]) -> DataFrame:
    """Addresses grouped by the exact set of feeds listing them, counted.

    First the sorted feed list of every (by..., address) is built (bounded by
    the number of feeds), then addresses with the same list are counted. The
    number of distinct lists is small, so pair counts computed from them never
    emit one row per address and feed pair.
    """
    per_address = (clean.groupBy(*by, "address")
                   .agg(F.array_sort(F.collect_list("feed")).alias("feeds")))
    return per_address.groupBy(*by, "feeds").agg(F.count(F.lit(1)).alias("n"))


def pair_counts(sets: DataFrame, by: list[str]) -> DataFrame:
    """Shared-address counts for every feed pair (feed_a < feed_b) from :func:`feed_sets`."""
    multi = sets.filter(F.size("feeds") >= 2)
    a = multi.select(*by, "feeds", "n", F.posexplode("feeds").alias("ia", "feed_a"))
    pairs = a.select(*by, "n", "feed_a",
                     F.explode(F.slice("feeds", F.col("ia") + 2, F.size("feeds"))).alias("feed_b"))
    return pairs.groupBy(*by, "feed_a", "feed_b").agg(F.sum("n").alias("shared"))


def feed_overlap_pairs(clean: DataFrame) -> DataFrame:
    """Shared addresses, snapshot sizes and Jaccard of every feed pair per day."""
    shared = pair_counts(feed_sets(clean, ["dt"]), ["dt"])
    sizes = clean.groupBy("feed", "dt").agg(F.count(F.lit(1)).alias("rows"))
    out = (shared.join(sizes.select(F.col("feed").alias("feed_a"), "dt", F.col("rows").alias("a_rows")),
                       ["feed_a", "dt"])
           .join(sizes.select(F.col("feed").alias("feed_b"), "dt", F.col("rows").alias("b_rows")),
                 ["feed_b", "dt"]))
    return out.select("dt", "feed_a", "feed_b", F.col("shared").cast("bigint").alias("shared"),
                      F.col("a_rows").cast("bigint").alias("a_rows"), F.col("b_rows").cast("bigint").alias("b_rows"),
                      (F.col("shared") / (F.col("a_rows") + F.col("b_rows") - F.col("shared"))).alias("jaccard"))


def domain_rollup(clean: DataFrame) -> DataFrame:
    """Distinct addresses and feeds per (dt, domain)."""
    rows = clean.select("dt", "feed", "address", domain_of(F.col("address")).alias("domain"))
    addrs = rows.groupBy("dt", "domain").agg(F.countDistinct("address").alias("n_addresses"))
    feeds = rows.select("dt", "domain", "feed").distinct().groupBy("dt", "domain").agg(
        F.count(F.lit(1)).alias("n_feeds"))
    return (addrs.join(feeds, ["dt", "domain"])
            .select("dt", "domain", F.col("n_addresses").cast("bigint").alias("n_addresses"),
                    F.col("n_feeds").cast("bigint").alias("n_feeds")))


def top_domains_daily(rollup: DataFrame, k: int = 10) -> DataFrame:
    """The k domains with most addresses per day (ties by domain), ranked from 1."""
    w = Window.partitionBy("dt").orderBy(F.desc("n_addresses"), F.asc("domain"))
    return (rollup.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("dt", F.col("rank").cast("int").alias("rank"), "domain", "n_addresses", "n_feeds"))


def type_mix_daily(clean: DataFrame) -> DataFrame:
    """Clean rows per (feed, dt, type); a null type is its own group."""
    return (clean.groupBy("feed", "dt", "type").agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def stale_listings(clean: DataFrame, max_age_days: int = 1825) -> DataFrame:
    age = F.datediff("dt", "source_date")
    return (clean.filter(F.col("source_date").isNotNull() & (age > max_age_days))
            .select("feed", "dt", "address", "source_date", age.cast("int").alias("age_days")))


def future_dated_listings(clean: DataFrame) -> DataFrame:
    ahead = F.datediff("source_date", "dt")
    return (clean.filter(F.col("source_date") > F.col("dt"))
            .select("feed", "dt", "address", "source_date", ahead.cast("int").alias("days_ahead")))


def duplicate_conflicts(parsed_lower: DataFrame) -> DataFrame:
    """Addresses listed at least twice in a snapshot and whether the copies disagree.

    Null counts as a value of its own in the distinct counts. These counts multiply the
    rows that they shuffle, so addresses that are listed once are left out before.
    """
    copies = F.count(F.lit(1)).over(Window.partitionBy("feed", "dt", "address"))
    repeated = parsed_lower.select("feed", "dt", "address", "type", "source_date").withColumn("copies", copies).filter("copies >= 2")
    agg = (repeated.groupBy("feed", "dt", "address")
           .agg(F.count(F.lit(1)).alias("records"),
                (F.countDistinct("type") + F.max(F.col("type").isNull().cast("int"))).alias("types"),
                (F.countDistinct("source_date") + F.max(F.col("source_date").isNull().cast("int"))).alias("dates")))
    return (agg
            .select("feed", "dt", "address", F.col("records").cast("bigint").alias("records"),
                    F.col("types").cast("bigint").alias("types"), F.col("dates").cast("bigint").alias("dates"),
                    ((F.col("types") > 1) | (F.col("dates") > 1)).alias("conflicting")))


def address_case_variants(clean: DataFrame) -> DataFrame:
    """Groups of distinct clean addresses equal once leading and trailing spaces are trimmed."""
    trimmed = F.trim(F.col("address"))
    agg = (clean.groupBy("feed", "dt", trimmed.alias("trimmed"))
           .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("address")).alias("variants")))
    return agg.filter(F.col("n") >= 2).select("feed", "dt", "trimmed", F.col("n").cast("int").alias("n"),
                                              "variants")


def hash_collisions(hashed: DataFrame) -> DataFrame:
    """record_hash values shared by distinct (address, type) pairs (null type is a value)."""
    pairs = hashed.select("record_hash", "address", "type").distinct()
    agg = pairs.groupBy("record_hash").agg(F.count(F.lit(1)).alias("n"), F.min("address").alias("sample"))
    return agg.filter(F.col("n") >= 2).select("record_hash", F.col("n").cast("bigint").alias("n"), "sample")
