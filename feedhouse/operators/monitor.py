"""Health and timeline views over fetch attempts, landings and the replayed publishing."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.functions.columns import is_blank

# Header line a preamble feed's layout expects right after its preamble.
HEADER_LINE = "ADDRESS,TYPE,DATE"
# A generation stamp comment: '# generated ' and a UTC time, nothing else.
GENERATED_STAMP = r"^# generated (\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})Z\z"


def preamble_drift(chosen: DataFrame, lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """Where the column header sits in each preamble landing, against the configured skip."""
    cfg = feeds.filter(F.col("layout") == "preamble").select("feed", F.col("skip_rows").cast("int").alias("skip_rows"))
    headers = (lines.filter(F.col("value") == HEADER_LINE)
               .groupBy("fetch_id").agg(F.min("line_no").alias("header_line")))
    out = chosen.select("feed", "dt", "fetch_id").join(cfg, "feed").join(headers, "fetch_id", "left")
    drift = F.col("header_line") - F.col("skip_rows")
    return out.select("feed", "dt", "skip_rows", F.col("header_line").cast("bigint").alias("header_line"),
                      drift.cast("bigint").alias("drift"), F.coalesce(drift == 0, F.lit(False)).alias("aligned"))


def feed_freshness(chosen: DataFrame, lines: DataFrame) -> DataFrame:
    """Age in hours of each landed body at fetch time, from its generation stamp."""
    stamps = (lines.filter(F.col("value").rlike(GENERATED_STAMP))
              .groupBy("fetch_id").agg(F.min(F.struct("line_no", "value")).alias("m"))
              .select("fetch_id", F.try_to_timestamp(F.regexp_extract("m.value", GENERATED_STAMP, 1),
                                                     F.lit("yyyy-MM-dd'T'HH:mm:ss"))
                      .cast("timestamp_ntz").alias("generated_at")))
    out = chosen.select("feed", "dt", "fetch_id", "fetched_at").join(stamps, "fetch_id", "left")
    secs = F.unix_micros(F.col("fetched_at").cast("timestamp")) - F.unix_micros(F.col("generated_at").cast("timestamp"))
    return out.select("feed", "dt", "fetch_id", "generated_at", (secs / F.lit(3600e6)).alias("age_hours"))


def duplicate_landings(feed_lines: DataFrame) -> DataFrame:
    """Attempts with some line landed more than once, with the count of extra rows."""
    per_line = feed_lines.groupBy("fetch_id", "line_no").agg(
        F.count(F.lit(1)).alias("c"), F.first("feed").alias("feed"), F.first("dt").alias("dt"))
    agg = per_line.groupBy("fetch_id").agg(
        F.first("feed").alias("feed"), F.first("dt").alias("dt"),
        F.count(F.lit(1)).alias("distinct_lines"), F.sum(F.col("c") - 1).alias("extra_rows"))
    return agg.filter(F.col("extra_rows") > 0).select(
        "fetch_id", "feed", "dt", F.col("distinct_lines").cast("bigint").alias("distinct_lines"),
        F.col("extra_rows").cast("bigint").alias("extra_rows"))


def snapshot_sizes(chosen: DataFrame, lines: DataFrame, feeds: DataFrame, records: DataFrame,
                   rejected: DataFrame, clean: DataFrame) -> DataFrame:
    """Line, comment, blank, record and clean-row counts of every landing."""
    cfg = feeds.select("feed", "layout", F.col("skip_rows").cast("bigint").alias("skip_rows"))
    lined = lines.join(cfg, "feed")
    commented = F.col("layout") == "commented"
    in_preamble = F.col("line_no") <= F.coalesce("skip_rows", F.lit(0))
    comment = F.when(commented, F.col("value").startswith("#")).otherwise(in_preamble)
    blank = F.when(commented, is_blank(F.col("value")) & ~F.col("value").startswith("#")) \
        .otherwise(~in_preamble & is_blank(F.col("value")))
    line_stats = lined.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(comment).alias("comment_lines"),
        F.count_if(blank).alias("blank_lines"))
    rec_stats = records.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("address").isNull()).alias("null_addresses"))
    clean_stats = clean.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("clean_rows"))
    rej = rejected.select("fetch_id").withColumn("rejected", F.lit(True))
    out = (chosen.select("feed", "dt", "fetch_id")
           .join(line_stats, "fetch_id", "left").join(rec_stats, "fetch_id", "left")
           .join(clean_stats, "fetch_id", "left").join(rej, "fetch_id", "left"))
    z = F.lit(0).cast("bigint")
    rejected_c = F.coalesce("rejected", F.lit(False))
    records_c = F.coalesce("records", z)
    nulls_c = F.coalesce("null_addresses", z)
    clean_c = F.when(rejected_c, z).otherwise(F.coalesce("clean_rows", z))
    return out.select(
        "feed", "dt", F.coalesce("lines", z).cast("bigint").alias("lines"),
        F.coalesce("comment_lines", z).cast("bigint").alias("comment_lines"),
        F.coalesce("blank_lines", z).cast("bigint").alias("blank_lines"),
        records_c.cast("bigint").alias("records"), nulls_c.cast("bigint").alias("null_addresses"),
        rejected_c.alias("rejected"), clean_c.cast("bigint").alias("clean_rows"),
        F.when(rejected_c, z).otherwise(records_c - nulls_c - clean_c).cast("bigint").alias("duplicates_removed"))


def fetch_retry_stats(verdicts: DataFrame) -> DataFrame:
    """Attempts per (feed, dt), failures before the first usable one and minutes it took."""
    order = F.struct("fetched_at", "fetch_id")
    firsts = verdicts.groupBy("feed", "dt").agg(
        F.min(order).alias("first"), F.min(F.when(F.col("ok"), order)).alias("first_ok"))
    joined = verdicts.select("feed", "dt", order.alias("o")).join(firsts, ["feed", "dt"])
    agg = joined.groupBy("feed", "dt").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("first_ok").isNull() | (F.col("o") < F.col("first_ok"))).alias("failed_before"),
        F.first("first").alias("first"), F.first("first_ok").alias("first_ok"))
    mins = F.floor((F.unix_micros(F.col("first_ok.fetched_at").cast("timestamp"))
                    - F.unix_micros(F.col("first.fetched_at").cast("timestamp"))) / F.lit(60e6))
    return agg.select("feed", "dt", F.col("attempts").cast("bigint").alias("attempts"),
                      F.col("failed_before").cast("bigint").alias("failed_before"),
                      F.col("first_ok").isNotNull().alias("succeeded"),
                      mins.cast("bigint").alias("minutes_to_ok"))


def late_landings(verdicts: DataFrame) -> DataFrame:
    """Usable attempts fetched after a usable attempt for a later day of the same feed.

    A running maximum of dt over the feed's strictly earlier usable attempts
    (window ordered by fetch time) replaces a pairwise self-join.
    """
    ok = verdicts.filter("ok").withColumn("_t", F.unix_micros(F.col("fetched_at").cast("timestamp")))
    w = Window.partitionBy("feed").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    d = ok.withColumn("newer_dt", F.max("dt").over(w))
    return (d.filter(F.col("newer_dt") > F.col("dt"))
            .select("fetch_id", "feed", "dt", "fetched_at", "newer_dt",
                    F.datediff(F.to_date("fetched_at"), F.col("dt")).cast("int").alias("lag_days")))


def replay_outcomes(accepted: DataFrame) -> DataFrame:
    """published / unchanged per accepted landing under the daily replay rules.

    A landing is published when it is the feed's first or its fingerprint
    differs from the previous accepted landing's: after an unchanged day the
    last published set equals the previous landing's set, so this lag is the
    replay's state.
    """
    published = F.col("prev_fingerprint").isNull() | (F.col("fingerprint") != F.col("prev_fingerprint"))
    return accepted.withColumn("outcome", F.when(published, "published").otherwise("unchanged"))


def publish_calendar(feeds: DataFrame, verdicts: DataFrame, chosen: DataFrame, outcomes: DataFrame,
                     first_day: _dt.date, last_day: _dt.date) -> DataFrame:
    """Outcome of every configured feed on every date of the fetch log's range."""
    days = feeds.select("feed", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("dt"))
    attempted = verdicts.groupBy("feed", "dt").agg(F.lit(True).alias("_tried"))
    acc = outcomes.select("feed", "dt", F.col("outcome").alias("_acc"))
    land = chosen.select("feed", "dt", "fetch_id")
    out = days.join(attempted, ["feed", "dt"], "left").join(land, ["feed", "dt"], "left") \
        .join(acc, ["feed", "dt"], "left")
    outcome = (F.when(F.col("_acc").isNotNull(), F.col("_acc"))
               .when(F.col("fetch_id").isNotNull(), "rejected")
               .when(F.col("_tried").isNotNull(), "fetch_failed")
               .otherwise("no_attempt"))
    return out.select("feed", "dt", outcome.alias("outcome"), F.col("fetch_id").cast("bigint").alias("fetch_id"))


def daily_summary(calendar: DataFrame, replay_rows: DataFrame, clean: DataFrame) -> DataFrame:
    counts = calendar.groupBy("dt").agg(
        *[F.count_if(F.col("outcome") == o).cast("bigint").alias(o)
          for o in ("published", "unchanged", "rejected", "fetch_failed", "no_attempt")])
    pub = replay_rows.groupBy("dt").agg(F.count(F.lit(1)).alias("published_rows"))
    distinct = clean.groupBy("dt").agg(F.countDistinct("address").alias("distinct_addresses"))
    z = F.lit(0).cast("bigint")
    return (counts.join(pub, "dt", "left").join(distinct, "dt", "left")
            .select("dt", "published", "unchanged", "rejected", "fetch_failed", "no_attempt",
                    F.coalesce("published_rows", z).cast("bigint").alias("published_rows"),
                    F.coalesce("distinct_addresses", z).cast("bigint").alias("distinct_addresses")))


def feed_health(feeds: DataFrame, verdicts: DataFrame, chosen: DataFrame, rejected: DataFrame,
                first_day: _dt.date, last_day: _dt.date) -> DataFrame:
    """Fetching and parsing counts per configured feed over the whole log."""
    v = verdicts.groupBy("feed").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("verdict") == "ok").alias("ok"),
        F.count_if(F.col("verdict") == "bad_status").alias("bad_status"),
        F.count_if(F.col("status") == 206).alias("partial"),
        F.count_if(F.col("verdict") == "timeout").alias("timeouts"),
        F.count_if(F.col("verdict") == "empty_body").alias("empty_bodies"),
        F.count_if(F.col("run_id").startswith("manual__")).alias("manual_refetches"),
        F.countDistinct("dt").alias("_days_tried"))
    landed = chosen.groupBy("feed").agg(F.count(F.lit(1)).alias("days_landed"))
    rej = rejected.groupBy("feed").agg(F.count(F.lit(1)).alias("rejected"))
    n_days = (last_day - first_day).days + 1
    z = F.lit(0).cast("bigint")
    out = feeds.select("feed").join(v, "feed", "left").join(landed, "feed", "left").join(rej, "feed", "left")

    def c(name):
        return F.coalesce(name, z).cast("bigint").alias(name)

    return out.select("feed", c("attempts"), c("ok"), c("bad_status"), c("partial"), c("timeouts"),
                      c("empty_bodies"), c("days_landed"),
                      (F.lit(n_days) - F.coalesce("_days_tried", z)).cast("bigint").alias("days_without_attempt"),
                      c("rejected"), c("manual_refetches"))


def raw_vs_clean(accepted: DataFrame, raw: DataFrame) -> DataFrame:
    """Raw-checksum change against clean-content change between consecutive accepted landings."""
    w = Window.partitionBy("feed").orderBy("dt")
    d = (accepted.join(raw.select("feed", "dt", "sha256"), ["feed", "dt"], "left")
         .withColumn("_prev_sha", F.lag("sha256").over(w)))
    return (d.filter(F.col("prev_dt").isNotNull())
            .select("feed", "dt", "prev_dt", (F.col("sha256") != F.col("_prev_sha")).alias("raw_changed"),
                    (F.col("fingerprint") != F.col("prev_fingerprint")).alias("clean_changed")))


def quarantine_report(rejects: DataFrame) -> DataFrame:
    """Rejected landings per feed, day and reason, with how many lines broke the format.

    ``rejects`` is the output of :func:`feedhouse.operators.clean.parse_rejects`
    (one row per distinct offending line). The first offending line is kept as
    an example for whoever fixes the publisher. The fold is an aggregate that
    combines partially, so a landing with many bad lines moves one row per task.
    """
    agg = rejects.groupBy("feed", "dt", "fetch_id", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.min(F.struct("line_no", "value")).alias("first"))
    return agg.select("feed", "dt", "fetch_id", "reason", F.col("lines").cast("bigint").alias("lines"),
                      F.col("first.line_no").cast("bigint").alias("first_line_no"),
                      F.col("first.value").alias("first_value"))


def schedule_gaps(feeds: DataFrame, accepted: DataFrame, first_day: _dt.date, last_day: _dt.date) -> DataFrame:
    """Maximal runs of days in [first_day, last_day] on which a configured feed has no accepted landing.

    Gaps and islands without expanding the calendar: each feed's accepted days
    are framed by the day before the range and the day after it, and a gap is
    any step between neighbouring days larger than one. The window holds one
    row per feed and accepted day, so its partitions grow with the number of
    days, not with the size of the bodies.
    """
    before = first_day - _dt.timedelta(days=1)
    after = last_day + _dt.timedelta(days=1)
    configured = feeds.select("feed").distinct()
    days = (accepted.filter((F.col("dt") >= F.lit(first_day)) & (F.col("dt") <= F.lit(last_day)))
            .join(configured, "feed", "left_semi").select("feed", "dt"))
    frame = configured.select("feed", F.explode(F.array(F.lit(before), F.lit(after))).alias("dt"))
    w = Window.partitionBy("feed").orderBy("dt")
    steps = days.unionByName(frame).withColumn("prev", F.lag("dt").over(w))
    gaps = steps.filter(F.datediff("dt", "prev") > 1)
    start = F.date_add("prev", 1)
    end = F.date_sub("dt", 1)
    return gaps.select("feed", start.alias("gap_start"), end.alias("gap_end"),
                       (F.datediff(end, start) + 1).cast("int").alias("days"))
