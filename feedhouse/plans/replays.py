"""Replays of the daily publishing over all days: with failed uploads, and after late corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedhouse.operators import clean as C
from feedhouse.operators.deliveries import delivery_schedule
from feedhouse.operators.monitor import replay_outcomes
from feedhouse.plans.common import Pipeline, day_range
from feedhouse.plans.daily import ARCHIVE_CODEC
from feedhouse.session import fresh_dir
from feedhouse.sources import snapshots as S
from feedhouse.sources.landing import choose_landings
from feedhouse.sources.tables import FeedTables


def publish_retry_replay(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay the daily publishing with its upload failures: feed, dt, artifact, run_dt, rows.

    ``out`` gets ``written/`` (this table), ``published/`` and ``archive/`` with the days whose
    file was uploaded, ``manifest/`` (URI, size and SHA-256 of the published files) and
    ``state/``: a checksum for each day whose last file is written, in the order of the runs.
    """
    out = (out or fresh_dir(spark, "publish_retries")).rstrip("/")
    p = Pipeline(FeedTables(spark, root)).staged()
    published = S.write_and_read(replay_outcomes(p.accepted).filter("outcome = 'published'")
                                 .select("feed", "dt", "fetch_id", "fingerprint", "rows"), f"{out}/due")
    schedule = delivery_schedule(published, p.tables.publish_faults, *day_range(p.tables))
    written = S.write_and_read(schedule.join(published.select("feed", "dt", F.col("rows").cast("bigint").alias("rows")), ["feed", "dt"]),
                               f"{out}/written")
    rows = C.enrich(p.clean.join(published.select("fetch_id"), "fetch_id", "left_semi"), p.landed, p.run_ts)
    uploaded = lambda artifact: written.filter((F.col("artifact") == artifact) & F.col("run_dt").isNotNull())
    for artifact, folder, codec in (("data", "published", "zstd"), ("archive", "archive", ARCHIVE_CODEC)):
        S.write_partitioned(rows.join(uploaded(artifact).select("feed", "dt"), ["feed", "dt"], "left_semi"), f"{out}/{folder}", codec)
    S.manifest_of(spark, f"{out}/published").join(uploaded("manifest").select("feed", "dt"), ["feed", "dt"], "left_semi") \
        .write.json(f"{out}/manifest")
    last = uploaded("manifest").join(published, ["feed", "dt"]).orderBy("run_dt", "dt", "feed")
    last.select(F.monotonically_increasing_id().alias("commit_seq"), "feed", "dt", "fingerprint", "run_dt").write.parquet(f"{out}/state")
    return written


class CorrectedHistory:
    """Published days by the first usable answer of each day, and by the last one, which replaced it."""

    def __init__(self, tables: FeedTables):
        self.pipe = Pipeline(tables)
        verdicts = self.pipe.verdicts
        self.old, self.new = choose_landings(verdicts, first=True), self.pipe.chosen
        # One cleaning pass covers the attempts of both histories.
        self.pipe.landed.chosen = self.old.unionByName(self.new).distinct()
        self.pipe.staged()

    def history(self, landings: DataFrame) -> DataFrame:
        """Published days: feed, dt, fetch_id, fingerprint, rows."""
        by_day = Window.partitionBy("feed").orderBy("dt")
        accepted = (self.pipe.fingerprints.join(landings.select("fetch_id"), "fetch_id", "left_semi")
                    .withColumn("prev_fingerprint", F.lag("fingerprint").over(by_day)))
        return replay_outcomes(accepted).filter("outcome = 'published'").select("feed", "dt", "fetch_id", "fingerprint", "rows")

    def rows(self, days: DataFrame) -> DataFrame:
        clean = self.pipe.clean.join(days.select("fetch_id"), "fetch_id", "left_semi")
        return C.enrich(clean, self.pipe.landed, self.pipe.run_ts)


def correct_published(spark: SparkSession, path: str, actions: DataFrame, rows: DataFrame) -> None:
    """Carry out actions (feed, dt, action) on the published dataset at path, taking new content from rows.

    Only the days named are written, and carrying the actions out again changes nothing.
    """
    S.write_partitioned(rows.join(actions.filter("action != 'withdraw'").select("feed", "dt"), ["feed", "dt"], "left_semi"), path)
    S.empty_days(spark, path, actions.filter("action = 'withdraw' or rows_after = 0").select("feed", "dt"))


def published_history_correction(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Correct the published history after late answers replaced earlier ones: feed, dt, action, rows_before, rows_after.

    ``path`` holds the history as published so far; without it, the days published from
    the first usable answers are written first.
    """
    base = fresh_dir(spark, "history_correction")
    both = CorrectedHistory(FeedTables(spark, root))
    old = S.write_and_read(both.history(both.old), f"{base}/old")
    new = S.write_and_read(both.history(both.new), f"{base}/new")
    if path is None:
        path = f"{base}/published"
        S.write_partitioned(both.rows(old), path)
    before = old.select("feed", "dt", F.col("fingerprint").alias("was"), F.col("rows").alias("rows_before"))
    after = new.select("feed", "dt", F.col("fingerprint").alias("is"), F.col("rows").alias("rows_after"))
    action = F.when(F.col("was").isNull(), "add").when(F.col("is").isNull(), "withdraw").when(F.col("was") != F.col("is"), "replace")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    actions = S.write_and_read(before.join(after, ["feed", "dt"], "full").withColumn("action", action).filter("action is not null")
                               .select("feed", "dt", "action", count("rows_before"), count("rows_after")), f"{base}/actions")
    correct_published(spark, path, actions, both.rows(new))
    return actions
