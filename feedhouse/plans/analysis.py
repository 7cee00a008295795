"""Jobs over the clean snapshots and the fetch log: history, overlap, health and replay."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.operators import history as H
from feedhouse.operators import monitor as M
from feedhouse.operators import overlap as O
from feedhouse.operators.clean import CLEAN_COLS, DEFAULT_RUN_TS, add_record_hash, lowercase_addresses
from feedhouse.functions.columns import domain_of
from feedhouse.operators.master import MasterTable, master_report
from feedhouse.plans.common import DayTables, Pipeline, day_range, latest_day, tables_for_day
from feedhouse.session import fresh_dir
from feedhouse.sources.snapshots import write_and_read
from feedhouse.sources.tables import FeedTables


def _p(spark: SparkSession, root: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> Pipeline:
    return Pipeline(FeedTables(spark, root), run_ts)


def feed_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    p = _p(spark, root)
    return H.snapshot_diff(p.clean, p.accepted)


def daily_churn(spark: SparkSession, root: str) -> DataFrame:
    p = _p(spark, root).staged()
    return H.daily_churn(H.snapshot_diff(p.clean, p.accepted), p.accepted)


def change_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return H.change_anomalies(daily_churn(spark, root))


def address_history(spark: SparkSession, root: str) -> DataFrame:
    return H.address_history(_p(spark, root).clean)


def address_validity_intervals(spark: SparkSession, root: str) -> DataFrame:
    p = _p(spark, root)
    return H.validity_intervals(p.clean, p.accepted)


def address_relistings(spark: SparkSession, root: str) -> DataFrame:
    """Addresses a feed dropped and listed again on a later accepted landing."""
    p = _p(spark, root)
    return H.relistings(p.clean, p.accepted)


def address_master_upsert(spark: SparkSession, root: str, path: str | None = None, days: int = 3) -> DataFrame:
    """Bring the master table of all addresses at path up to date and report it.

    A new table is loaded with all days but the last ones, which are then merged one by one,
    as every later run does with its own. Each merge scans its own day only.
    """
    p = _p(spark, root)
    table, (first, last) = MasterTable(spark, path or fresh_dir(spark, "address_master")), day_range(p.tables)
    begin = max(first, last - _dt.timedelta(days=days - 1))
    if table.head()[0] == 0:
        table.upsert(Pipeline(DayTables(spark, root, lambda dt: dt < F.lit(begin))).clean)
    for n in range((last - begin).days + 1):
        table.upsert(Pipeline(tables_for_day(spark, root, begin + _dt.timedelta(days=n))).clean)
    return master_report(table.read(), p.accepted)


def blocklist_export(spark: SparkSession, root: str, as_of: _dt.date | None = None) -> DataFrame:
    p = _p(spark, root)
    as_of = as_of or latest_day(p.tables)
    return H.blocklist_export(p.clean, p.accepted, as_of)


def reply_feed_replay(spark: SparkSession, root: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Clean rows of every (feed, dt) the day-by-day replay publishes."""
    p = _p(spark, root, run_ts)
    published = M.replay_outcomes(p.accepted).filter(F.col("outcome") == "published").select("fetch_id")
    return replay_rows(p, published)


def replay_rows(p: Pipeline, published: DataFrame) -> DataFrame:
    rows = p.clean.join(published, "fetch_id", "left_semi")
    from feedhouse.operators.clean import enrich
    return enrich(rows, p.landed, p.run_ts)


def snapshot_as_of(spark: SparkSession, root: str, as_of: _dt.date | None = None) -> DataFrame:
    """Each feed's latest published snapshot on or before ``as_of``."""
    p = _p(spark, root)
    as_of = as_of or latest_day(p.tables)
    return snapshot_as_of_rows(p, as_of)


def snapshot_as_of_rows(p: Pipeline, as_of: _dt.date) -> DataFrame:
    outcomes = M.replay_outcomes(p.accepted).filter((F.col("outcome") == "published") & (F.col("dt") <= F.lit(as_of)))
    last = outcomes.groupBy("feed").agg(F.max(F.struct("dt", "fetch_id")).alias("m")).select("m.fetch_id")
    return p.clean.join(last, "fetch_id", "left_semi").select(CLEAN_COLS)


def address_lookup(probes: DataFrame, spark: SparkSession, root: str,
                   as_of: _dt.date | None = None) -> DataFrame:
    """Match probe addresses (column ``probe``) against every feed's snapshot as of a date.

    Probes are lower-cased, never trimmed, and matched exactly; a probe with
    no match yields one row with nulls.
    """
    p = _p(spark, root).staged()
    as_of = as_of or latest_day(p.tables)
    snap = snapshot_as_of_rows(p, as_of)
    keys = probes.select("probe").distinct().withColumn("address", F.lower("probe"))
    out = keys.join(snap, "address", "left")
    return out.select("probe", "feed", "dt", "type", "source_date")


def cross_feed_consensus(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    return O.cross_feed_consensus(_p(spark, root).clean, k)


def feed_overlap_pairs(spark: SparkSession, root: str) -> DataFrame:
    return O.feed_overlap_pairs(_p(spark, root).clean)


def domain_rollup(spark: SparkSession, root: str) -> DataFrame:
    return O.domain_rollup(_p(spark, root).clean)


def top_domains_daily(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return O.top_domains_daily(domain_rollup(spark, root), k)


def type_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    return O.type_mix_daily(_p(spark, root).clean)


def stale_listings(spark: SparkSession, root: str, max_age_days: int = 1825) -> DataFrame:
    return O.stale_listings(_p(spark, root).clean, max_age_days)


def future_dated_listings(spark: SparkSession, root: str) -> DataFrame:
    return O.future_dated_listings(_p(spark, root).clean)


def duplicate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    p = _p(spark, root)
    from feedhouse.operators.clean import parse_source_dates
    parsed = parse_source_dates(p.records(distinct=True), p.rejected)
    return O.duplicate_conflicts(lowercase_addresses(parsed))


def address_case_variants(spark: SparkSession, root: str) -> DataFrame:
    return O.address_case_variants(_p(spark, root).clean)


def hash_collision_check(spark: SparkSession, root: str) -> DataFrame:
    return O.hash_collisions(add_record_hash(_p(spark, root).clean))


def preamble_drift_check(spark: SparkSession, root: str) -> DataFrame:
    p = _p(spark, root)
    return M.preamble_drift(p.chosen, p.landed.lines(distinct=False), p.tables.feeds)


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    p = _p(spark, root)
    return M.feed_freshness(p.chosen, p.landed.lines(distinct=False))


def duplicate_landings(spark: SparkSession, root: str) -> DataFrame:
    return M.duplicate_landings(FeedTables(spark, root).feed_lines)


def snapshot_size_series(spark: SparkSession, root: str) -> DataFrame:
    p = _p(spark, root)
    return M.snapshot_sizes(p.chosen, p.landed.lines(), p.tables.feeds, p.records(), p.rejected, p.clean)


def fetch_retry_stats(spark: SparkSession, root: str) -> DataFrame:
    return M.fetch_retry_stats(_p(spark, root).verdicts)


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    return M.late_landings(_p(spark, root).verdicts)


def feed_health_report(spark: SparkSession, root: str) -> DataFrame:
    p = _p(spark, root)
    first, last = day_range(p.tables)
    return M.feed_health(p.tables.feeds, p.verdicts, p.chosen, p.rejected, first, last)


def publish_calendar(spark: SparkSession, root: str) -> DataFrame:
    p = _p(spark, root)
    first, last = day_range(p.tables)
    return M.publish_calendar(p.tables.feeds, p.verdicts, p.chosen, M.replay_outcomes(p.accepted), first, last)


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    p = _p(spark, root).staged()
    first, last = day_range(p.tables)
    outcomes = M.replay_outcomes(p.accepted)
    calendar = M.publish_calendar(p.tables.feeds, p.verdicts, p.chosen, outcomes, first, last)
    published = outcomes.filter(F.col("outcome") == "published").select("fetch_id")
    rows = p.clean.join(published, "fetch_id", "left_semi")
    return M.daily_summary(calendar, rows, p.clean)


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected landings per feed, day and reason: which publishers break the format and how often."""
    from feedhouse.operators.clean import parse_rejects
    return M.quarantine_report(parse_rejects(_p(spark, root).records(distinct=False)))


def feed_schedule_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive days without an accepted landing per feed, over the fetch log's date range."""
    p = _p(spark, root)
    first, last = day_range(p.tables)
    return M.schedule_gaps(p.tables.feeds, p.accepted, first, last)


def raw_vs_clean_change(spark: SparkSession, root: str) -> DataFrame:
    p = _p(spark, root)
    return M.raw_vs_clean(p.accepted, p.raw_checksums())


def _latest_rows(p: Pipeline) -> DataFrame:
    """Clean rows of each feed's latest accepted landing."""
    latest = p.accepted.groupBy("feed").agg(F.max("dt").alias("dt"))
    return p.clean.join(latest, ["feed", "dt"], "left_semi")


def approx_distinct_addresses(spark: SparkSession, root: str) -> DataFrame:
    from feedhouse.operators.sketches import approx_distinct_addresses as f
    return f(_p(spark, root).clean)


def approx_top_domains(spark: SparkSession, root: str) -> DataFrame:
    from feedhouse.operators.sketches import approx_top_domains as f
    return f(_p(spark, root).clean)


def approx_feed_similarity(spark: SparkSession, root: str, k: int = 1024) -> DataFrame:
    from feedhouse.operators.sketches import approx_feed_similarity as f
    return f(_latest_rows(_p(spark, root)), k)


def approx_listing_age_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from feedhouse.operators.sketches import approx_listing_age_quantiles as f
    return f(_p(spark, root).clean)


def feed_mirror_components(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Components of feeds linked by exact Jaccard >= threshold of their latest accepted snapshots."""
    from feedhouse.operators.graph import connected_components
    p = _p(spark, root)
    rows = _latest_rows(p)
    shared = O.pair_counts(O.feed_sets(rows, []), [])
    sizes = rows.groupBy("feed").agg(F.count(F.lit(1)).alias("n"))
    j = (shared.join(sizes.select(F.col("feed").alias("feed_a"), F.col("n").alias("na")), "feed_a")
         .join(sizes.select(F.col("feed").alias("feed_b"), F.col("n").alias("nb")), "feed_b")
         .withColumn("j", F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))))
    edges = j.filter(F.col("j") >= threshold).select(F.col("feed_a").alias("a"), F.col("feed_b").alias("b"))
    cc = connected_components(p.tables.feeds.select(F.col("feed").alias("node")), edges)
    size = cc.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return cc.join(size, "component").select(F.col("node").alias("feed"), "component", "size")


def address_domain_components(spark: SparkSession, root: str, min_local: int = 6) -> DataFrame:
    """Campaign clusters: addresses linked by a shared domain or a shared local part of min_local+ characters.

    Instead of linking every pair of addresses that share a domain, each
    address links to one node for its domain and one for its local part; the
    components are the same and the edge count stays linear in the addresses.
    Address nodes sort before domain and local-part nodes, so a component's
    label is its smallest address.
    """
    from feedhouse.functions.columns import local_part_of
    from feedhouse.operators.graph import connected_components
    # Nodes and both kinds of edges come from these rows, so they are made once.
    addrs = write_and_read(_p(spark, root).decided().clean.select("address").distinct(), fresh_dir(spark, "addresses"))
    node = F.concat(F.lit("0"), F.col("address"))
    local = local_part_of(F.col("address"))
    by_domain = addrs.select(node.alias("a"), F.concat(F.lit("1"), domain_of(F.col("address"))).alias("b"))
    by_local = (addrs.filter(F.length(local) >= min_local)
                .select(node.alias("a"), F.concat(F.lit("2"), local).alias("b")))
    cc = connected_components(addrs.select(node.alias("node")), by_domain.unionByName(by_local))
    size = cc.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return cc.join(size, "component").select(F.expr("substring(node, 2)").alias("address"),
                                              F.expr("substring(component, 2)").alias("component"), "size")
