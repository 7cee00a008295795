"""Fetch validation and landing of raw feed bodies.

A fetch attempt is one ``fetch_log`` row; its body is the ``feed_lines`` rows
with its ``fetch_id``. Rows landed twice are copies (equal in fetch_id and
line_no), so every count here is over distinct line numbers.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.columns import has_text

VERDICTS = ("ok", "bad_status", "timeout", "empty_body")
# Lines that one task holds in memory to find copies among them, about 1 KB each; more in very large tables.
LINES_AT_ONCE = 250_000


def attempt_line_stats(feed_lines: DataFrame) -> DataFrame:
    """Per fetch_id: distinct line count and whether any line holds text.

    Counting distinct lines shuffles a row per line. Where line_count isn't used
    Spark drops it, and one small row per attempt and task crosses the shuffle.
    """
    return (feed_lines
            .groupBy("fetch_id")
            .agg(F.countDistinct("line_no").alias("line_count"),
                 F.max(has_text(F.col("value"))).alias("has_text")))


def verdict_column(status, any_text) -> F.Column:
    return (F.when(status.isNull(), F.lit("timeout"))
            .when(status != 200, F.lit("bad_status"))
            .when(~F.coalesce(any_text, F.lit(False)), F.lit("empty_body"))
            .otherwise(F.lit("ok")))


def validate_fetches(fetch_log: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """One verdict per attempt: timeout, bad_status (206 included), empty_body or ok."""
    stats = attempt_line_stats(feed_lines)
    joined = fetch_log.join(stats, "fetch_id", "left")
    verdict = verdict_column(F.col("status"), F.col("has_text"))
    return joined.select(
        "fetch_id", "feed", "dt", F.col("status").cast("int").alias("status"),
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
        verdict.alias("verdict"), (verdict == "ok").alias("ok"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        "run_id")


def choose_landings(verdicts: DataFrame, first: bool = False) -> DataFrame:
    """The landing of each (feed, dt): its ok attempt fetched last (ties: larger fetch_id), or the first one.

    A max over a struct aggregates partially before the shuffle, so a day with
    many retries costs one row per task, not one row per attempt.
    """
    best = (verdicts.filter("ok")
            .groupBy("feed", "dt")
            .agg((F.min if first else F.max)(F.struct("fetched_at", "fetch_id", "run_id")).alias("m")))
    return best.select("feed", "dt", "m.fetch_id", "m.fetched_at", "m.run_id")


def landings(fetch_log: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """(feed, dt, fetch_id, fetched_at, run_id) of every landing."""
    return choose_landings(validate_fetches(fetch_log, feed_lines))


def each_once(lines: DataFrame, most: int) -> DataFrame:
    """Rows without the copies that were landed again; there are ``most`` rows or fewer.

    Copies arrive apart, so the tasks that read the files would hold all of their rows in
    memory to find hardly any. The rows are dealt out by attempt and line first. More rows
    make more partitions, not larger ones, up to the number that Spark writes straight to
    files. With more than that, the tasks that read the files would hold all of their rows
    in memory to sort them by partition.
    """
    context = lines.sparkSession.sparkContext
    unsorted = int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    parts = max(context.defaultParallelism, min(unsorted, -(-most // LINES_AT_ONCE)))
    return lines.repartition(parts, "fetch_id", "line_no").distinct()


def landing_lines(feed_lines: DataFrame, chosen: DataFrame, distinct: bool = True) -> DataFrame:
    """The lines of the chosen attempts, each line number once when ``distinct``.

    The landing table has one number per (feed, dt) here, so it is broadcast. Otherwise
    all lines would be shuffled before its size is known.
    """
    lines = (feed_lines.join(F.broadcast(chosen.select("fetch_id")), "fetch_id", "left_semi")
             .select("feed", "dt", "fetch_id", "line_no", "value"))
    # Rows equal in (fetch_id, line_no) are whole copies, so a plain distinct is exact.
    return each_once(lines, feed_lines.count()) if distinct else lines


def land_raw_lines(fetch_log: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Lines of every landing: one row per distinct line of the chosen attempt."""
    return landing_lines(feed_lines, landings(fetch_log, feed_lines))


def fetch_responses(fetch_log: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Every attempt as numbered body lines; one null marker row when it has none."""
    attempts = fetch_log.select("fetch_id", "feed", "dt", F.col("status").cast("int").alias("status"),
                                "error")
    lines = each_once(feed_lines.select("fetch_id", "line_no", "value"), feed_lines.count()).join(attempts, "fetch_id")
    empty = (attempts.join(feed_lines.select("fetch_id").distinct(), "fetch_id", "left_anti")
             .withColumn("line_no", F.lit(None).cast("bigint"))
             .withColumn("value", F.lit(None).cast("string")))
    cols = ["fetch_id", "feed", "dt", "status", "error", "line_no", "value"]
    return lines.select(cols).unionByName(empty.select(cols))


def fetch_and_land(feeds: DataFrame, fetch_log: DataFrame, feed_lines: DataFrame,
                   ds: _dt.date) -> DataFrame:
    """Outcome of the daily download step for ``ds``: one row per configured feed."""
    day_log = fetch_log.filter(F.col("dt") == F.lit(ds))
    day_lines = feed_lines.filter(F.col("dt") == F.lit(ds))
    verdicts = validate_fetches(day_log, day_lines)
    chosen = choose_landings(verdicts).join(verdicts.select("fetch_id", "line_count"), "fetch_id")
    latest = (verdicts.groupBy("feed")
              .agg(F.max(F.struct("fetched_at", "fetch_id", "verdict")).alias("m"))
              .select("feed", F.col("m.fetch_id").alias("last_id"), F.col("m.verdict").alias("last_verdict")))
    out = (feeds.select("feed")
           .join(chosen.select("feed", "fetch_id", "line_count"), "feed", "left")
           .join(latest, "feed", "left"))
    landed = F.col("fetch_id").isNotNull()
    return out.select(
        "feed", F.lit(ds).cast("date").alias("dt"),
        F.when(landed, "landed").otherwise("failed").alias("status"),
        F.when(landed, F.col("fetch_id")).otherwise(F.col("last_id")).cast("bigint").alias("fetch_id"),
        F.when(landed, F.col("line_count")).otherwise(F.lit(0)).cast("bigint").alias("lines"),
        F.when(landed, F.lit(None).cast("string"))
         .otherwise(F.coalesce(F.col("last_verdict"), F.lit("no_attempt"))).alias("reason"))


def write_landing_text(lines: DataFrame, root: str) -> None:
    """Land bodies as text files under ``root/feed=<feed>/dt=<dt>/``.

    Dynamic partition overwrite replaces a re-landed (feed, dt) whole and
    leaves other days alone. Range partitioning on (feed, dt, line_no) keeps
    each file a contiguous, ordered slice of its body, so a very large body is
    split over several tasks instead of landing in one.
    """
    (lines.repartitionByRange("feed", "dt", "line_no")
     .sortWithinPartitions("feed", "dt", "line_no")
     .select("feed", "dt", "value")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("feed", "dt").text(root))
