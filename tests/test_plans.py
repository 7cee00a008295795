"""Plan shapes the jobs rely on at scale: pushdown, pruning and no Python in the hot path."""

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from feedhouse.plans import analysis, ingest, replays
from feedhouse.sources import landing, snapshots

D = dt.date(2026, 1, 1)


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scans(plan: str, table: str) -> list[str]:
    """The formatted scan nodes that read ``table``."""
    blocks = re.split(r"\n\(\d+\) ", plan)
    return [b for b in blocks if b.startswith("Scan parquet") and f"{table}.parquet" in b]


def read_schema(block: str) -> str:
    return re.search(r"ReadSchema: (.*)", block).group(1)


def test_day_filter_reaches_the_line_and_log_scans(spark, data_dir):
    plan = plan_of(ingest.change_gate(spark, f"{data_dir}/sf0.001", ds=D))
    for table in ("feed_lines", "fetch_log"):
        found = scans(plan, table)
        assert found
        assert all(re.search(r"PushedFilters: \[.*EqualTo\(dt,", b) for b in found), table


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = plan_of(ingest.clean_snapshots(spark, f"{data_dir}/sf0.001"))
    for block in scans(plan, "fetch_log"):
        schema = read_schema(block)
        assert "url" not in schema and "error" not in schema
    for block in scans(plan, "feeds"):
        assert "added_at" not in read_schema(block) and "bucket" not in read_schema(block)


def test_cleaning_stays_in_the_jvm(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for df in (ingest.clean_snapshots(spark, root), analysis.daily_churn(spark, root),
               analysis.feed_overlap_pairs(spark, root), analysis.blocklist_export(spark, root)):
        plan = plan_of(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert node not in plan


def test_cleaning_never_shuffles_by_line(spark, data_dir):
    plan = plan_of(ingest.dedup_by_address(spark, f"{data_dir}/sf0.001"))
    assert not re.search(r"hashpartitioning\([^)]*line_no", plan)


def test_cleaning_sorts_by_address_first(spark, data_dir):
    plan = plan_of(ingest.clean_snapshots(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"Sort\b.*\n.*\nArguments: \[address#\d+ ASC NULLS FIRST, fetch_id#", plan)


@pytest.mark.parametrize("job", ["fetch_responses", "land_raw_lines", "drop_empty_addresses", "lowercase_addresses",
                                 "scan_preamble_csv", "scan_commented_csv"])
def test_copies_of_lines_meet_before_they_are_removed(spark, data_dir, job):
    plan = plan_of(getattr(ingest, job)(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"hashpartitioning\(fetch_id#\d+L, line_no#\d+L, \d+\), REPARTITION_BY_NUM", plan)


@pytest.mark.parametrize("job", ["land_raw_lines", "drop_empty_addresses", "lowercase_addresses", "scan_preamble_csv", "scan_commented_csv"])
def test_more_lines_make_more_partitions_not_larger_ones(spark, data_dir, monkeypatch, job):
    root = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(f"{root}/feed_lines.parquet").count()
    monkeypatch.setattr(landing, "LINES_AT_ONCE", 100)
    plan = plan_of(getattr(ingest, job)(spark, root))
    assert re.search(rf"hashpartitioning\(fetch_id#\d+L, line_no#\d+L, {-(-lines // 100)}\), REPARTITION_BY_NUM", plan)


@pytest.mark.parametrize("job", ["land_raw_lines", "drop_empty_addresses", "lowercase_addresses", "scan_preamble_csv", "scan_commented_csv"])
def test_lines_are_dealt_out_without_sorting_them_in_memory(spark, data_dir, monkeypatch, job):
    monkeypatch.setattr(landing, "LINES_AT_ONCE", 1)
    plan = plan_of(getattr(ingest, job)(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"hashpartitioning\(fetch_id#\d+L, line_no#\d+L, 200\), REPARTITION_BY_NUM", plan)


def test_lines_are_not_collected_to_find_attempts_without_any(spark, data_dir):
    plan = ingest.fetch_responses(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join LeftAnti.*\n(.*\n)+?.*Aggregate \[fetch_id#\d+L\]", plan)


def test_writing_snapshots_makes_each_row_once(spark, scratch_dir):
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def address(n):
        made.add(1)
        return f"a{n}@x.example"

    rows = spark.range(1000).select(address("id").alias("address"), (F.col("id") % 3).cast("string").alias("feed"), F.lit(D).alias("dt"))
    snapshots.write_partitioned(rows, f"{scratch_dir}/snapshots")
    assert made.value == 1000
    assert spark.read.parquet(f"{scratch_dir}/snapshots").distinct().count() == 1000


@pytest.mark.parametrize("job", ["daily_churn", "address_domain_components"])
def test_lines_are_not_split_again_for_each_use(spark, data_dir, job):
    assert not scans(plan_of(getattr(analysis, job)(spark, f"{data_dir}/sf0.001")), "feed_lines")


def test_lookup_reads_staged_rows(spark, data_dir):
    probes = spark.createDataFrame([("a@x.example",)], "probe string")
    assert not scans(plan_of(analysis.address_lookup(probes, spark, f"{data_dir}/sf0.001")), "feed_lines")


def test_summary_reads_staged_rows(spark, data_dir):
    found = scans(plan_of(analysis.daily_summary(spark, f"{data_dir}/sf0.001")), "feed_lines")
    assert len(found) <= 1  # for the verdicts


def test_conflicts_are_counted_among_repeated_addresses_only(spark, data_dir):
    plan = analysis.duplicate_conflicts(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Expand(.*\n)+.*Filter \(copies#\d+L >= 2\)", plan)


@pytest.mark.parametrize("job", [replays.publish_retry_replay, replays.published_history_correction,
                                 ])
def test_histories_are_written_from_staged_rows(spark, data_dir, monkeypatch, job):
    plans, write = [], snapshots.write_partitioned

    def planned(rows, *args, **named):
        plans.append(plan_of(rows))
        write(rows, *args, **named)

    monkeypatch.setattr(snapshots, "write_partitioned", planned)
    job(spark, f"{data_dir}/sf0.001")
    assert plans and not [p for p in plans if scans(p, "feed_lines")]


def snapshots_dir(spark):
    from feedhouse.session import fresh_dir
    return fresh_dir(spark, "history")
