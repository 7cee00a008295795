"""Jobs of the ingest path: validation, landing, scanning, cleaning and change state."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.operators import clean as C
from feedhouse.operators.change import change_gate as _gate
from feedhouse.operators.change import commit_state as _commit
from feedhouse.operators.change import latest_state as _latest
from feedhouse.plans.common import Pipeline, latest_day, tables_for_day
from feedhouse.sources import landing as L
from feedhouse.sources.tables import FeedTables

RECORD_OUT = ["feed", "dt", "fetch_id", "line_no", "address", "type", "source_date", "has_extra"]


def validate_fetches(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return L.validate_fetches(t.fetch_log, t.feed_lines).drop("run_id")


def fetch_responses(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return L.fetch_responses(t.fetch_log, t.feed_lines)


def land_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return L.land_raw_lines(t.fetch_log, t.feed_lines)


def fetch_and_land(spark: SparkSession, root: str, ds: _dt.date | None = None) -> DataFrame:
    t = FeedTables(spark, root)
    ds = ds or latest_day(t)
    return L.fetch_and_land(t.feeds, t.fetch_log, t.feed_lines, ds)


def scan_commented_csv(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(FeedTables(spark, root)).records(layout="commented").select(RECORD_OUT)


def scan_preamble_csv(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(FeedTables(spark, root)).records(layout="preamble").select(RECORD_OUT)


def parse_rejects(spark: SparkSession, root: str) -> DataFrame:
    return C.parse_rejects(Pipeline(FeedTables(spark, root)).records(distinct=False))


def drop_empty_addresses(spark: SparkSession, root: str) -> DataFrame:
    recs = Pipeline(FeedTables(spark, root)).records()
    return C.drop_empty_addresses(recs).select(C.RECORD_COLS)


def lowercase_addresses(spark: SparkSession, root: str) -> DataFrame:
    recs = Pipeline(FeedTables(spark, root)).records()
    return C.lowercase_addresses(recs).select(C.RECORD_COLS)


def parse_source_dates(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(FeedTables(spark, root))
    return C.parse_source_dates(p.records(), p.rejected).select(C.RECORD_COLS)


def dedup_by_address(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(FeedTables(spark, root)).clean.select(C.CLEAN_COLS)


def add_lineage(spark: SparkSession, root: str, run_ts: _dt.datetime = C.DEFAULT_RUN_TS) -> DataFrame:
    p = Pipeline(FeedTables(spark, root), run_ts)
    rows = C.add_lineage(p.clean, p.tables.feeds, p.chosen, run_ts)
    return rows.select(*C.CLEAN_COLS, "source_name", "ingested_at", "dag_run_id")


def record_hashes(spark: SparkSession, root: str) -> DataFrame:
    return C.add_record_hash(Pipeline(FeedTables(spark, root)).clean).select(*C.CLEAN_COLS, "record_hash")


def clean_snapshots(spark: SparkSession, root: str, run_ts: _dt.datetime = C.DEFAULT_RUN_TS) -> DataFrame:
    return Pipeline(FeedTables(spark, root), run_ts).published_rows


def filter_active_types(spark: SparkSession, root: str) -> DataFrame:
    return C.filter_active_types(Pipeline(FeedTables(spark, root)).records()).select(C.RECORD_COLS)


def sort_newest_first(spark: SparkSession, root: str) -> DataFrame:
    return C.sort_newest_first(Pipeline(FeedTables(spark, root)).records(layout="preamble"))


def snapshot_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return C.snapshot_preview(Pipeline(FeedTables(spark, root)).clean, n)


def raw_file_checksums(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(FeedTables(spark, root)).raw_checksums()


def snapshot_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(FeedTables(spark, root)).fingerprints.select("feed", "dt", "rows", "fingerprint")


def latest_state(spark: SparkSession, root: str) -> DataFrame:
    return _latest(FeedTables(spark, root).check_state)


def _day_gate(spark: SparkSession, root: str, ds: _dt.date | None) -> tuple[DataFrame, DataFrame, _dt.date]:
    full = FeedTables(spark, root)
    ds = ds or latest_day(full)
    p = Pipeline(tables_for_day(spark, root, ds))
    day = p.fingerprints.join(p.chosen.select("fetch_id", "run_id"), "fetch_id")
    return _gate(day, full.check_state), full.check_state, ds


def change_gate(spark: SparkSession, root: str, ds: _dt.date | None = None) -> DataFrame:
    gate, _, _ = _day_gate(spark, root, ds)
    return gate.select("feed", "dt", "fingerprint", "previous", "changed")


def commit_state(spark: SparkSession, root: str, ds: _dt.date | None = None) -> DataFrame:
    gate, state, ds = _day_gate(spark, root, ds)
    return _commit(gate, state, ds)


def fetch_feeds_http(spark: SparkSession, root: str) -> DataFrame:
    """Fetch every configured feed URL over HTTP from the executors (30 s timeout).

    Without network access every row reports the connection error; the
    result is computed once per action, so write it before reusing it.
    """
    from feedhouse.sources.fetch import fetch_feeds
    return fetch_feeds(FeedTables(spark, root).feeds)
