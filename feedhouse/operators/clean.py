"""Cleaning of scanned records into per-landing clean snapshots.

Order of steps, as the daily transform runs them: drop records without an
address, lower-case the address (no trimming), parse the yyyyMMdd date (a
malformed date or a fourth field rejects the whole landing), keep one row per
address, then add lineage columns and a record hash.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.columns import is_strict_yyyymmdd, parse_yyyymmdd, record_hash
from feedhouse.sources.csvscan import scan_lines
from feedhouse.sources.landing import landing_lines, landings
from feedhouse.sources.tables import FeedTables

# Run time written into ingested_at when the caller gives none.
DEFAULT_RUN_TS = _dt.datetime(2026, 1, 1, 0, 0, 0)
# Letters that mark an active tactic in the type field, matched anywhere, case-sensitive.
ACTIVE_TYPE_PATTERN = "[ABC]"
# Lines that can't reject their landing: three fields without quotes, the last one a date up to the 28th.
PLAIN_RECORD = r'^[^",]*,[^",]*,(19|20)[0-9]{2}(0[1-9]|1[0-2])(0[1-9]|1[0-9]|2[0-8])\z'

RECORD_COLS = ["feed", "dt", "line_no", "address", "type", "source_date"]
CLEAN_COLS = ["feed", "dt", "address", "type", "source_date"]
PUBLISHED_COLS = ["feed", "dt", "address", "type", "source_date", "source_name",
                  "ingested_at", "dag_run_id", "record_hash"]


class Landed:
    """The landings of a set of tables and their scanned records.

    ``distinct=False`` skips removing repeated landed rows; the clean snapshot
    does not depend on them (repeats are identical records), which saves a
    shuffle of the largest table.
    """

    def __init__(self, tables: FeedTables):
        self.tables = tables
        self.chosen = landings(tables.fetch_log, tables.feed_lines)

    def lines(self, distinct: bool = True) -> DataFrame:
        return landing_lines(self.tables.feed_lines, self.chosen, distinct)

    def records(self, distinct: bool = True, layout: str | None = None) -> DataFrame:
        return scan_lines(self.lines(distinct), self.tables.feeds, layout)


def bad_record(has_extra=None, source_date=None) -> F.Column:
    has_extra = F.col("has_extra") if has_extra is None else has_extra
    source_date = F.col("source_date") if source_date is None else source_date
    return has_extra | (source_date.isNotNull() & ~is_strict_yyyymmdd(source_date))


def drop_empty_addresses(records: DataFrame) -> DataFrame:
    """Records with an address; a null type or date does not drop a record."""
    return records.filter(F.col("address").isNotNull())


def lowercase_addresses(records: DataFrame) -> DataFrame:
    """Address lower-cased in place (locale-independent mapping), never trimmed."""
    return records.withColumn("address", F.lower("address"))


def parse_rejects(records: DataFrame) -> DataFrame:
    """Records that reject their landing: a fourth field or a malformed date.

    Needs records from :func:`feedhouse.sources.csvscan.scan_lines` (with ``value``).
    """
    bad = records.filter(bad_record())
    return (bad.select("feed", "dt", "fetch_id", "line_no", "value", "has_extra").distinct()
            .select("feed", "dt", "fetch_id", "line_no", "value",
                    F.when(F.col("has_extra"), "extra_field").otherwise("bad_date").alias("reason")))


def rejected_landings(records: DataFrame) -> DataFrame:
    """(feed, dt, fetch_id) of landings with at least one rejecting record.

    Most lines are plain records, which one pattern tells; only the others are split.
    Rejecting records are rare, so this result is small and the anti joins
    against it are broadcast by adaptive execution.
    """
    return records.filter(~F.col("value").rlike(PLAIN_RECORD)).filter(bad_record()).select("feed", "dt", "fetch_id").distinct()


def parse_source_dates(records: DataFrame, rejected: DataFrame) -> DataFrame:
    """Records with an address from accepted landings, source_date as a date."""
    kept = drop_empty_addresses(records).join(rejected.select("fetch_id"), "fetch_id", "left_anti")
    return kept.withColumn("source_date", parse_yyyymmdd(F.col("source_date")))


def _choice_key() -> F.Column:
    # Latest source_date first (null last), then smallest type (null last).
    return F.struct(
        F.col("source_date").isNull().alias("k1"),
        F.negate(F.unix_date("source_date")).alias("k2"),
        F.col("type").isNull().alias("k3"),
        F.col("type").alias("type"),
        F.col("source_date").alias("source_date"))


def dedup_by_address(parsed: DataFrame) -> DataFrame:
    """One row per (feed, dt, lower-cased address).

    Among duplicates the latest source_date wins (null loses to any date), then
    the smallest type in code-point order (null loses). The choice is a min over
    a struct of sort keys, an aggregate that combines partially before the
    shuffle: a hot address costs one row per task, never one huge group.
    Output keeps ``fetch_id``, which is constant within a (feed, dt).
    """
    lowered = lowercase_addresses(parsed)
    best = lowered.groupBy("feed", "dt", "fetch_id", "address").agg(F.min(_choice_key()).alias("m"))
    return best.select("feed", "dt", "fetch_id", "address", "m.type", "m.source_date")


def address_groups(records: DataFrame) -> DataFrame:
    """Every record of every landing folded to one row per (feed, dt, fetch_id, lower-cased address).

    Each row carries the winning (type, source_date) as in
    :func:`dedup_by_address`. Null addresses form their own group. The rows are sorted
    to be grouped, by address first: few rows share one, so one comparison tells most apart.
    """
    rows = records.select(
        "feed", "dt", "fetch_id", F.lower("address").alias("address"), "type",
        parse_yyyymmdd(F.col("source_date")).alias("source_date"))
    agg = rows.groupBy("address", "fetch_id", "feed", "dt").agg(F.min(_choice_key()).alias("m"))
    return agg.select("feed", "dt", "fetch_id", "address", "m.type", "m.source_date")


def clean_from_groups(groups: DataFrame, rejected: DataFrame) -> DataFrame:
    """dedup_by_address rows from :func:`address_groups`, rejected landings removed."""
    return (groups.filter(F.col("address").isNotNull())
            .join(rejected.select("fetch_id"), "fetch_id", "left_anti")
            .select("feed", "dt", "fetch_id", "address", "type", "source_date"))


def add_lineage(clean: DataFrame, feeds: DataFrame, chosen: DataFrame,
                run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Add source_name (from the feed), ingested_at (run_ts) and dag_run_id (the landing's run)."""
    names = feeds.select("feed", "source_name")
    runs = chosen.select("fetch_id", F.col("run_id").alias("dag_run_id"))
    return (clean.join(names, "feed", "left").join(runs, "fetch_id", "left")
            .withColumn("ingested_at", F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz")))


def add_record_hash(clean: DataFrame) -> DataFrame:
    """record_hash: 64-bit hash of (address, type), independent of the date."""
    return clean.withColumn("record_hash", record_hash(F.col("address"), F.col("type")))


def clean_rows(landed: Landed) -> DataFrame:
    """dedup_by_address rows of every accepted landing (with fetch_id)."""
    records = landed.records(distinct=False)
    return clean_from_groups(address_groups(records), rejected_landings(records))


def enrich(clean: DataFrame, landed: Landed, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Lineage and record hash on clean rows, in published column order."""
    rows = add_record_hash(add_lineage(clean, landed.tables.feeds, landed.chosen, run_ts))
    return rows.select(PUBLISHED_COLS)


def clean_snapshots(tables: FeedTables, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The clean, enriched snapshot of every accepted landing."""
    landed = Landed(tables)
    return enrich(clean_rows(landed), landed, run_ts)


def filter_active_types(records: DataFrame) -> DataFrame:
    """Records whose type holds A, B or C anywhere (case-sensitive); null types fail."""
    return records.filter(F.col("type").rlike(ACTIVE_TYPE_PATTERN))


def sort_newest_first(records: DataFrame) -> DataFrame:
    """Active records of preamble landings, date as an integer, newest first.

    Landings with a fourth field, or with a date that isn't all digits or is too
    long for a number, are left out. Null dates sort before all others. Records of
    one date are ordered by feed, day and line, which also lets the sort spread
    a date that makes up much of the data.
    """
    excluded = (records.filter(F.col("has_extra") |
                               (F.col("source_date").isNotNull() & ~(F.col("source_date").rlike(r"^[0-9]+\z") & F.expr("try_cast(source_date as bigint)").isNotNull())))
                .select("fetch_id").distinct())
    active = filter_active_types(records).join(excluded, "fetch_id", "left_anti")
    return (active.select("feed", "dt", "line_no", "address", "type",
                          F.expr("try_cast(source_date as bigint)").alias("date"))
            .orderBy(F.desc_nulls_first("date"), "feed", "dt", "line_no"))


def snapshot_preview(clean: DataFrame, n: int = 5) -> DataFrame:
    """The n rows with the smallest addresses of each snapshot, ranked 1..n.

    ``row_number() <= n`` is planned as a group limit that trims each
    partition before the shuffle, so large snapshots never move whole.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("feed", "dt").orderBy("address")
    return (clean.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("feed", "dt", F.col("rank").cast("int").alias("rank"), "address", "type", "source_date"))
