"""Comparisons of a feed's consecutive accepted snapshots and listing histories."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIFF_COLS = ["feed", "dt", "prev_dt", "address", "change", "old_type", "new_type",
             "old_source_date", "new_source_date"]


def snapshot_diff(clean: DataFrame, accepted: DataFrame) -> DataFrame:
    """Added, removed and changed addresses between consecutive accepted snapshots.

    ``accepted`` holds (feed, dt, prev_dt). Both snapshots are keyed by
    (feed, dt, address) after a join that attaches the successor date, so the
    full outer join is an equi-join on unique keys: no group grows with an
    address's popularity.
    """
    pairs = accepted.filter(F.col("prev_dt").isNotNull()).select("feed", "dt", "prev_dt")
    new = (clean.select("feed", "dt", "address", F.col("type").alias("new_type"),
                        F.col("source_date").alias("new_source_date"))
           .join(pairs, ["feed", "dt"]))
    old = (clean.select("feed", F.col("dt").alias("prev_dt"), "address", F.col("type").alias("old_type"),
                        F.col("source_date").alias("old_source_date"))
           .join(pairs, ["feed", "prev_dt"]))
    return _diff_rows(new, old)


def _diff_rows(new: DataFrame, old: DataFrame) -> DataFrame:
    new = new.withColumn("_in_new", F.lit(True))
    old = old.withColumn("_in_old", F.lit(True))
    both = new.join(old, ["feed", "dt", "prev_dt", "address"], "full")
    change = (F.when(F.col("_in_old").isNull(), "added")
              .when(F.col("_in_new").isNull(), "removed")
              .when(~F.col("old_type").eqNullSafe(F.col("new_type")) |
                    ~F.col("old_source_date").eqNullSafe(F.col("new_source_date")), "changed"))
    return (both.withColumn("change", change).filter(F.col("change").isNotNull())
            .select(DIFF_COLS))


def daily_churn(diff: DataFrame, accepted: DataFrame) -> DataFrame:
    """Counts of the diff per accepted landing with a predecessor; zeros when nothing moved."""
    counts = (diff.groupBy("feed", "dt")
              .agg(F.count_if(F.col("change") == "added").alias("added"),
                   F.count_if(F.col("change") == "removed").alias("removed"),
                   F.count_if(F.col("change") == "changed").alias("changed")))
    base = accepted.filter(F.col("prev_dt").isNotNull()).select("feed", "dt", "prev_dt", "rows")
    out = base.join(counts, ["feed", "dt"], "left")
    z = F.lit(0).cast("bigint")
    return out.select("feed", "dt", "prev_dt",
                      F.coalesce("added", z).cast("bigint").alias("added"),
                      F.coalesce("removed", z).cast("bigint").alias("removed"),
                      F.coalesce("changed", z).cast("bigint").alias("changed"),
                      F.col("rows").cast("bigint").alias("rows"))


def change_anomalies(churn: DataFrame, window: int = 14, min_history: int = 7,
                     z_limit: float = 3.0) -> DataFrame:
    """Flag days whose churn is far above the feed's recent churn.

    The window is per feed and holds one row per accepted day, so its
    partitions are bounded by the number of days, not by data volume.
    """
    w = Window.partitionBy("feed").orderBy("dt").rowsBetween(-window, -1)
    c = (F.col("added") + F.col("removed") + F.col("changed")).cast("bigint")
    d = (churn.withColumn("churn", c)
         .withColumn("_n", F.count("churn").over(w))
         .withColumn("_mean", F.avg(F.col("churn").cast("double")).over(w))
         .withColumn("_std", F.stddev_pop(F.col("churn").cast("double")).over(w)))
    enough = F.col("_n") >= min_history
    mean = F.when(enough, F.col("_mean"))
    std = F.when(enough, F.col("_std"))
    z = F.when(std.isNotNull() & (std != 0), (F.col("churn") - mean) / std)
    return d.select("feed", "dt", "churn", mean.alias("mean14"), std.alias("std14"), z.alias("z"),
                    F.coalesce(z > z_limit, F.lit(False)).alias("flagged"))


def address_history(clean: DataFrame) -> DataFrame:
    """First and last listing day, days listed and the last row's type and date per (feed, address)."""
    agg = (clean.groupBy("feed", "address")
           .agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
                F.count(F.lit(1)).alias("days_listed"),
                F.max(F.struct("dt", "type", "source_date")).alias("m")))
    return agg.select("feed", "address", "first_dt", "last_dt",
                      F.col("days_listed").cast("bigint").alias("days_listed"),
                      F.col("m.type").alias("last_type"), F.col("m.source_date").alias("last_source_date"))


def validity_intervals(clean: DataFrame, accepted: DataFrame) -> DataFrame:
    """Runs of consecutive accepted landings with the same (type, source_date) per address.

    Landings are numbered per feed; a run continues while the landing number
    grows by one and the values are equal (null equal to null). The per-address
    window holds at most one row per landing day.
    """
    idx_w = Window.partitionBy("feed").orderBy("dt")
    idx = accepted.select("feed", "dt").withColumn("idx", F.row_number().over(idx_w))
    rows = clean.select("feed", "dt", "address", "type", "source_date").join(idx, ["feed", "dt"])
    w = Window.partitionBy("feed", "address").orderBy("idx")
    prev_idx = F.lag("idx").over(w)
    same = ((prev_idx == F.col("idx") - 1)
            & F.lag("type").over(w).eqNullSafe(F.col("type"))
            & F.lag("source_date").over(w).eqNullSafe(F.col("source_date")))
    runs = (rows.withColumn("_start", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
            .withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    spans = (runs.groupBy("feed", "address", "_run")
             .agg(F.min("dt").alias("valid_from"), F.max("idx").alias("_last"),
                  F.first("type").alias("type"), F.first("source_date").alias("source_date")))
    nxt = idx.select("feed", (F.col("idx") - 1).alias("_last"), F.col("dt").alias("valid_to"))
    return (spans.join(nxt, ["feed", "_last"], "left")
            .select("feed", "address", "valid_from", "valid_to", "type", "source_date"))


def _choice_key(*extra):
    """Sort key: latest source_date (null last), smallest type (null last), then ``extra``."""
    return [F.col("source_date").isNull(), F.negate(F.unix_date("source_date")),
            F.col("type").isNull(), F.col("type"), *extra]


def latest_accepted_until(accepted: DataFrame, as_of: _dt.date) -> DataFrame:
    """(feed, dt) of each feed's latest accepted landing on or before ``as_of``."""
    return (accepted.filter(F.col("dt") <= F.lit(as_of))
            .groupBy("feed").agg(F.max("dt").alias("dt")))


def blocklist_export(clean: DataFrame, accepted: DataFrame, as_of: _dt.date) -> DataFrame:
    """One row per address on any feed's latest accepted snapshot up to ``as_of``."""
    rows = clean.join(latest_accepted_until(accepted, as_of), ["feed", "dt"])
    key = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(_choice_key(F.col("feed")))],
                   F.col("source_date").alias("sd"), F.col("type").alias("ty"))
    agg = (rows.groupBy("address")
           .agg(F.array_sort(F.collect_set("feed")).alias("feeds"), F.min(key).alias("m")))
    return agg.select("address", "feeds", F.size("feeds").cast("int").alias("n_feeds"),
                      F.col("m.ty").alias("type"), F.col("m.sd").alias("source_date"))


def relistings(clean: DataFrame, accepted: DataFrame) -> DataFrame:
    """Addresses a feed dropped and listed again later, with the landings they missed.

    Accepted landings are numbered per feed; an address's consecutive
    listings whose numbers differ by more than one bracket a gap. The window
    per (feed, address) holds at most one row per landing day.
    """
    idx_w = Window.partitionBy("feed").orderBy("dt")
    idx = accepted.select("feed", "dt").withColumn("idx", F.row_number().over(idx_w))
    rows = clean.select("feed", "dt", "address").join(idx, ["feed", "dt"])
    w = Window.partitionBy("feed", "address").orderBy("idx")
    d = (rows.withColumn("_prev_idx", F.lag("idx").over(w))
         .withColumn("_prev_dt", F.lag("dt").over(w)))
    return (d.filter(F.col("idx") - F.col("_prev_idx") > 1)
            .select("feed", "address", F.col("_prev_dt").alias("last_listed"), F.col("dt").alias("relisted_on"),
                    (F.col("idx") - F.col("_prev_idx") - 1).cast("int").alias("missed_landings")))
