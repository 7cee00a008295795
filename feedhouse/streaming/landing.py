"""Continuous landing of fetched bodies and a streaming monitor of fetch failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.session import fresh_dir
from feedhouse.sources.landing import choose_landings, validate_fetches
from feedhouse.sources.tables import FeedTables
from feedhouse.streaming import runner as R

INDEX_SCHEMA = "feed string, dt date, fetch_id bigint, fetched_at timestamp_ntz"
INDEX_SCHEMA_COLS = ["feed", "dt", "fetch_id", "fetched_at"]
LANDED_SCHEMA = "fetch_id bigint, line_no bigint, value string, feed string, dt date"
VERDICT_SCHEMA = "fetch_id bigint, feed string, window_start timestamp_ntz, verdict string"


def stream_land_raw_run(spark: SparkSession, root: str, source: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Land each (feed, dt) from its latest usable attempt, in any arrival order.

    The index of landed attempts decides whether a newly arrived usable
    attempt beats the one already landed (later fetched_at, then larger
    fetch_id); a winner replaces its (feed, dt) partition whole through
    dynamic partition overwrite, so two attempts are never merged. An attempt
    that gets further lines later is landed again with all of them.
    """
    tables = FeedTables(spark, root)
    landed = f"{out.rstrip('/')}/landed"

    def handle(arrived: DataFrame, batch_id: int) -> None:
        attempts, _ = R.touched_attempts(arrived, out, batch_id)
        if attempts.isEmpty():
            return
        lines = R.lines_of(tables.feed_lines, attempts)
        best = choose_landings(validate_fetches(attempts, lines)).select("feed", "dt", "fetch_id", "fetched_at")
        index = R.read_before(spark, out, "index", INDEX_SCHEMA, batch_id)
        current = index.groupBy("feed", "dt").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("cur"))
        winners = (best.join(current, ["feed", "dt"], "left")
                   .filter(F.col("cur").isNull() | (F.struct("fetched_at", "fetch_id") >= F.col("cur")))
                   .select(*INDEX_SCHEMA_COLS).cache())
        body = (lines.join(winners.select("fetch_id"), "fetch_id", "left_semi")
                .select("fetch_id", "line_no", "value", "feed", "dt").distinct())
        (body.repartitionByRange("feed", "dt", "line_no")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("feed", "dt").parquet(landed))
        R.write_batch(winners, out, "index", batch_id)
        winners.unpersist()

    R.run_available(R.arrivals(spark, source, tables.path("feed_lines"), max_files_per_trigger), handle, checkpoint)
    if not R.exists(spark, landed):
        return spark.createDataFrame([], "feed string, dt date, fetch_id bigint, line_no bigint, value string")
    return spark.read.schema(LANDED_SCHEMA).parquet(landed).select("feed", "dt", "fetch_id", "line_no", "value")


def fetch_failure_windows_run(spark: SparkSession, root: str, source: str, out: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Attempts, failures and timeouts per feed and UTC day of fetching, late attempts included.

    Each batch writes the verdicts on the attempts it has touched; the result counts each
    attempt's last verdict. No window state is kept in the stream, so late attempts and
    lines are never dropped and the state never grows with the number of days.
    """
    tables = FeedTables(spark, root)

    def handle(arrived: DataFrame, batch_id: int) -> None:
        attempts, _ = R.touched_attempts(arrived, out, batch_id)
        if not attempts.isEmpty():
            verdicts = validate_fetches(attempts, R.lines_of(tables.feed_lines, attempts))
            day = F.date_trunc("day", "fetched_at").cast("timestamp_ntz").alias("window_start")
            R.write_batch(verdicts.select("fetch_id", "feed", day, "verdict"), out, "verdicts", batch_id)

    R.run_available(R.arrivals(spark, source, tables.path("feed_lines"), max_files_per_trigger), handle, checkpoint)
    last = (R.read_all(spark, out, "verdicts", VERDICT_SCHEMA).groupBy("fetch_id", "feed", "window_start")
            .agg(F.max_by("verdict", "batch_id").alias("verdict")))
    return last.groupBy("feed", "window_start").agg(
        F.count("*").alias("attempts"), F.count_if(F.col("verdict") != "ok").alias("failures"), F.count_if(F.col("verdict") == "timeout").alias("timeouts"))


def stream_land_raw(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_dir(spark, "stream_landing")
    return stream_land_raw_run(spark, root, FeedTables(spark, root).path("fetch_log"), f"{base}/out", f"{base}/checkpoint")


def fetch_failure_windows(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_dir(spark, "failure_windows")
    return fetch_failure_windows_run(spark, root, FeedTables(spark, root).path("fetch_log"), f"{base}/out", f"{base}/checkpoint")
