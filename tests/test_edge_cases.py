"""Hand-built bodies with the awkward cases of the feed format."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedhouse.functions.columns import csv_fields, record_hash
from feedhouse.plans import ingest

from .tables import TableBuilder

D = dt.date(2026, 1, 1)

# Made-up feed bodies for the tests; the addresses use reserved example names.
EDGE_BODY = "\n".join([
    "# edge cases",
    "Dup@X.example,A,20240101",
    "dup@x.example,E,20240301",
    "DUP@x.example,B,20240301",
    "",
    ",B,20240102",
    '"",B,20240102',
    "multi@x.example,BE,20240229",
    "# comment in the middle",
    "lower@x.example,a,20240101",
    "notype@x.example,,20240101",
    "nodate@x.example,C,",
    "short@x.example,A",
    "hash#1@x.example,D,20240101",
    '"quo,""ted@x.example",A,20240101',
    " spaced@x.example ,B,20240101",
    "   ",
    "\t",
])


@pytest.fixture()
def edge_root(scratch_dir):
    b = TableBuilder()
    b.feed("edge")
    b.attempt("edge", D, EDGE_BODY)
    return b.write(scratch_dir)


def test_edge_clean_rows(spark, edge_root):
    rows = {(r.feed, r.address): (r.type, r.source_date)
            for r in ingest.dedup_by_address(spark, edge_root).collect()}
    assert rows == {
        ("edge", "dup@x.example"): ("B", dt.date(2024, 3, 1)),
        ("edge", "hash#1@x.example"): ("D", dt.date(2024, 1, 1)),
        ("edge", "lower@x.example"): ("a", dt.date(2024, 1, 1)),
        ("edge", "multi@x.example"): ("BE", dt.date(2024, 2, 29)),
        ("edge", "nodate@x.example"): ("C", None),
        ("edge", "notype@x.example"): (None, dt.date(2024, 1, 1)),
        ("edge", "short@x.example"): ("A", None),
        ("edge", 'quo,"ted@x.example'): ("A", dt.date(2024, 1, 1)),
        ("edge", " spaced@x.example "): ("B", dt.date(2024, 1, 1)),
    }


def test_edge_active_types(spark, edge_root):
    types = sorted(r.type for r in ingest.filter_active_types(spark, edge_root).collect() if r.feed == "edge")
    assert types == ["A", "A", "A", "B", "B", "B", "B", "BE", "C"]


@pytest.mark.parametrize("bad", ["20230229", "2024-03-01", "2024011", " 20240101"])
def test_bad_date_rejects_landing(spark, scratch_dir, bad):
    b = TableBuilder()
    b.feed("f")
    b.feed("g")
    b.attempt("f", D, f"ok@x.example,A,20240101\nbad@x.example,A,{bad}")
    b.attempt("g", D, "ok@x.example,A,20240101")
    root = b.write(scratch_dir)
    rejects = ingest.parse_rejects(spark, root).collect()
    assert [(r.feed, r.line_no, r.reason) for r in rejects] == [("f", 2, "bad_date")]
    assert {r.feed for r in ingest.dedup_by_address(spark, root).collect()} == {"g"}
    assert {r.feed for r in ingest.snapshot_fingerprints(spark, root).collect()} == {"g"}


def test_extra_field_and_leap_day(spark, scratch_dir):
    b = TableBuilder()
    b.feed("f")
    b.feed("g")
    b.attempt("f", D, "a@x.example,A,20240101,extra")
    b.attempt("g", D, "a@x.example,A,20240229\nb@x.example,A,20240101,")
    root = b.write(scratch_dir)
    got = sorted((r.feed, r.reason) for r in ingest.parse_rejects(spark, root).collect())
    assert got == [("f", "extra_field"), ("g", "extra_field")]


def test_csv_fields_split(spark):
    df = spark.createDataFrame([('a,"b,c",""',), ('"x""y",,z',), ("solo",), ('a,b,c,',)], "v string")
    got = [r.f for r in df.select(csv_fields(F.col("v")).alias("f")).collect()]
    assert got == [["a", "b,c", None], ['x"y', None, "z"], ["solo"], ["a", "b", "c", None]]


def test_record_hash_encoding_separates_nulls(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", ""), ("a", "b"), ("a", "b")], "x string, y string")
    hashes = [r.h for r in df.select(record_hash(F.col("x"), F.col("y")).alias("h")).collect()]
    assert len(set(hashes[:4])) == 4 and hashes[3] == hashes[4]


def test_verdicts_and_landing_choice(spark, scratch_dir):
    b = TableBuilder()
    b.feed("f")
    t0 = dt.datetime(2026, 1, 2, 1, 0)
    b.attempt("f", D, "x@x.example,A,20240101", status=206, fetched_at=t0)
    b.attempt("f", D, None, status=None, fetched_at=t0 + dt.timedelta(minutes=1), error="timeout")
    b.attempt("f", D, " \t\r", fetched_at=t0 + dt.timedelta(minutes=2))
    b.attempt("f", D, "# only a comment", fetched_at=t0 + dt.timedelta(minutes=3))
    late = b.attempt("f", D, "y@x.example,A,20240101", fetched_at=t0 + dt.timedelta(days=3),
                     run_id="manual__2026-01-05", twice=True)
    root = b.write(scratch_dir)
    verdicts = [r.verdict for r in ingest.validate_fetches(spark, root).orderBy("fetched_at").collect()]
    assert verdicts == ["bad_status", "timeout", "empty_body", "ok", "ok"]
    landed = ingest.land_raw_lines(spark, root).collect()
    assert [(r.fetch_id, r.line_no, r.value) for r in landed] == [(late, 1, "y@x.example,A,20240101")]
    lineage = ingest.add_lineage(spark, root).collect()
    assert [r.dag_run_id for r in lineage] == ["manual__2026-01-05"]


def test_comment_only_body_is_an_empty_snapshot(spark, scratch_dir):
    b = TableBuilder()
    b.feed("f")
    b.attempt("f", D, "# header\n# nothing today")
    root = b.write(scratch_dir)
    fps = ingest.snapshot_fingerprints(spark, root).collect()
    assert [(r.feed, r.rows) for r in fps] == [("f", 0)]
    assert ingest.clean_snapshots(spark, root).count() == 0


def test_fingerprint_ignores_order_comments_and_copies(spark, scratch_dir):
    b = TableBuilder()
    b.feed("f")
    b.attempt("f", D, "# v1\nA@x.example,A,20240101\nb@x.example,B,")
    b.attempt("f", D + dt.timedelta(days=1), "# v2 other comment\nb@x.example,B,\na@x.example,A,20240101\n"
              "a@x.example,A,20240101", twice=True)
    b.attempt("f", D + dt.timedelta(days=2), "a@x.example,A,20240102\nb@x.example,B,")
    root = b.write(scratch_dir)
    fps = [r.fingerprint for r in ingest.snapshot_fingerprints(spark, root).orderBy("dt").collect()]
    assert fps[0] == fps[1] != fps[2]
    raw = [r.sha256 for r in ingest.raw_file_checksums(spark, root).orderBy("dt").collect()]
    assert len(set(raw)) == 3


def test_preamble_skip_is_positional(spark, scratch_dir):
    b = TableBuilder()
    b.feed("p", layout="preamble", skip_rows=3)
    b.attempt("p", D, "junk, line\n# c\nADDRESS,TYPE,DATE\n# not a comment here,A,20240101\n\nv@x.example,C,")
    root = b.write(scratch_dir)
    recs = [(r.line_no, r.address, r.type) for r in ingest.scan_preamble_csv(spark, root).orderBy("line_no").collect()]
    assert recs == [(4, "# not a comment here", "A"), (6, "v@x.example", "C")]


def test_unicode_lowercase(spark, scratch_dir):
    b = TableBuilder()
    b.feed("f")
    b.attempt("f", D, "ÄBC@X.example,A,20240101\nЖУК@x.example,A,20240101")
    root = b.write(scratch_dir)
    assert sorted(r.address for r in ingest.dedup_by_address(spark, root).collect()) == \
        ["äbc@x.example", "жук@x.example"]


@pytest.mark.parametrize("bad", ["1" * 25, "20240101\r", "2024-01-01"])
def test_odd_number_excludes_only_its_landing(spark, scratch_dir, bad):
    """Made-up dates that can't be read as a number."""
    b = TableBuilder()
    for feed in ("f", "g"):
        b.feed(feed, layout="preamble")
    preamble = "x\n" * 25
    b.attempt("f", D, f"{preamble}ok@x.example,A,20240101\nbad@x.example,A,{bad}")
    b.attempt("g", D, f"{preamble}g@x.example,A,20240101\nlong@x.example,A,123456789012")
    got = ingest.sort_newest_first(spark, b.write(scratch_dir)).collect()
    assert [(r.feed, r.date) for r in got] == [("g", 123456789012), ("g", 20240101)]


def test_ingested_at_is_the_run_time_in_any_zone(spark, edge_root):
    zone, run_ts = spark.conf.get("spark.sql.session.timeZone"), dt.datetime(2026, 1, 2, 3, 4, 5)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert {r.ingested_at for r in ingest.clean_snapshots(spark, edge_root, run_ts).collect()} == {run_ts}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
