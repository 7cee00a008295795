"""Shared pieces of the jobs: table access, default run dates and the clean pipeline."""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.operators.change import raw_file_checksums, snapshot_fingerprints
from feedhouse.operators.clean import (DEFAULT_RUN_TS, Landed, address_groups, clean_from_groups, enrich,
                                       parse_source_dates, rejected_landings)
from feedhouse.session import fresh_dir
from feedhouse.sources import snapshots as S
from feedhouse.sources.landing import validate_fetches
from feedhouse.sources.tables import FeedTables


def latest_day(tables: FeedTables) -> _dt.date:
    """The newest logical date in fetch_log: the default day of a daily run."""
    return tables.fetch_log.agg(F.max("dt")).first()[0]


def day_range(tables: FeedTables) -> tuple[_dt.date, _dt.date]:
    row = tables.fetch_log.agg(F.min("dt"), F.max("dt")).first()
    return row[0], row[1]


class DayTables(FeedTables):
    """Tables restricted to some logical dates.

    Every landing-level result depends only on its own (feed, dt), so the
    restriction is applied at the scans, where Parquet statistics can skip
    row groups of other days.
    """

    def __init__(self, spark: SparkSession, root: str, predicate):
        super().__init__(spark, root)
        self.predicate = predicate

    @property
    def fetch_log(self) -> DataFrame:
        return self.table("fetch_log").filter(self.predicate(F.col("dt")))

    @property
    def feed_lines(self) -> DataFrame:
        return self.table("feed_lines").filter(self.predicate(F.col("dt")))


def tables_for_day(spark: SparkSession, root: str, ds: _dt.date) -> DayTables:
    return DayTables(spark, root, lambda c: c == F.lit(ds))


class Pipeline:
    """The clean pipeline over a set of tables, built once and shared by jobs."""

    def __init__(self, tables: FeedTables, run_ts: _dt.datetime = DEFAULT_RUN_TS):
        self.tables = tables
        self.run_ts = run_ts
        self.landed = Landed(tables)

    def decided(self) -> Pipeline:
        """This pipeline with its landings and rejections written once.

        Both are small tables that several steps use. Spark knows the size of what is
        written, so it joins the clean rows with them without a shuffle.
        """
        base = fresh_dir(self.tables.spark, "decided")
        self.landed.chosen = S.write_and_read(self.chosen, f"{base}/landings")
        self.rejected = S.write_and_read(self.rejected, f"{base}/rejected")
        return self

    def staged(self) -> Pipeline:
        """This pipeline with its clean rows written once, too.

        For jobs that use the clean rows several times: they read them back instead of
        scanning and splitting all lines for each use.
        """
        self.decided()
        self.clean = S.write_and_read(self.clean, fresh_dir(self.tables.spark, "clean"))
        return self

    @property
    def chosen(self) -> DataFrame:
        return self.landed.chosen

    @cached_property
    def verdicts(self) -> DataFrame:
        return validate_fetches(self.tables.fetch_log, self.tables.feed_lines)

    def records(self, distinct: bool = True, layout: str | None = None) -> DataFrame:
        return self.landed.records(distinct=distinct, layout=layout)

    @cached_property
    def groups(self) -> DataFrame:
        """All records folded per (feed, dt, fetch_id, address)."""
        return address_groups(self.landed.records(distinct=False))

    @cached_property
    def rejected(self) -> DataFrame:
        """(feed, dt, fetch_id) of rejected landings."""
        return rejected_landings(self.landed.records(distinct=False))

    @cached_property
    def parsed(self) -> DataFrame:
        return parse_source_dates(self.landed.records(distinct=False), self.rejected)

    @cached_property
    def clean(self) -> DataFrame:
        """dedup_by_address rows (feed, dt, fetch_id, address, type, source_date)."""
        return clean_from_groups(self.groups, self.rejected)

    @cached_property
    def published_rows(self) -> DataFrame:
        """Clean rows with lineage and record hash, in published column order."""
        return enrich(self.clean, self.landed, self.run_ts)

    @cached_property
    def fingerprints(self) -> DataFrame:
        return snapshot_fingerprints(self.chosen, self.rejected, self.clean)

    @cached_property
    def accepted(self) -> DataFrame:
        """Accepted landings with their fingerprint and the previous accepted landing of the feed."""
        from pyspark.sql import Window
        w = Window.partitionBy("feed").orderBy("dt")
        return (self.fingerprints
                .withColumn("prev_dt", F.lag("dt").over(w))
                .withColumn("prev_fingerprint", F.lag("fingerprint").over(w)))

    def raw_checksums(self) -> DataFrame:
        return raw_file_checksums(self.landed.lines(distinct=False))
