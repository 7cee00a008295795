"""Quarantine and schedule-gap reports against the plain-Python model and small built tables."""

import datetime as dt

import pytest

from feedhouse.plans import analysis

from . import bruteforce as bf
from .tables import TableBuilder

D = dt.date(2026, 1, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, bf.Model(root)


def model_quarantine(m):
    groups = {}
    seen = set()
    for r in m.recs:
        bad_date = r["source_date"] is not None and bf.strict_date(r["source_date"]) is None
        if not (r["has_extra"] or bad_date):
            continue
        if (r["fetch_id"], r["line_no"]) in seen:
            continue
        seen.add((r["fetch_id"], r["line_no"]))
        reason = "extra_field" if r["has_extra"] else "bad_date"
        key = (r["feed"], r["dt"], r["fetch_id"], reason)
        n, first = groups.get(key, (0, None))
        first = min(first, (r["line_no"], r["value"])) if first else (r["line_no"], r["value"])
        groups[key] = (n + 1, first)
    return {k: (n, f[0], f[1]) for k, (n, f) in groups.items()}


def model_gaps(m):
    days = m.t["fetch_log"].dt
    first, last = min(days), max(days)
    out = set()
    for feed in m.feeds:
        covered = set(m.accepted(feed))
        run = None
        d = first
        while d <= last + dt.timedelta(days=1):
            if d <= last and d not in covered:
                run = run or d
            elif run is not None:
                end = d - dt.timedelta(days=1)
                out.add((feed, run, end, (end - run).days + 1))
                run = None
            d += dt.timedelta(days=1)
    return out


def test_quarantine_report_matches_model(spark, case):
    root, m = case
    got = {(r.feed, r.dt, r.fetch_id, r.reason): (r.lines, r.first_line_no, r.first_value)
           for r in analysis.quarantine_report(spark, root).collect()}
    assert got == model_quarantine(m)
    assert {k[2] for k in got} == m.bad


def test_schedule_gaps_match_model(spark, case):
    root, m = case
    got = [(r.feed, r.gap_start, r.gap_end, r.days) for r in analysis.feed_schedule_gaps(spark, root).collect()]
    assert len(got) == len(set(got))
    assert set(got) == model_gaps(m)


def test_schedule_gaps_edges(spark, scratch_dir):
    b = TableBuilder()
    for name in ("always", "never", "ends", "rejected"):
        b.feed(name)
    days = [D + dt.timedelta(days=i) for i in range(5)]
    for day in days:
        b.attempt("always", day, "a@x.example,A,20240101")
    b.attempt("never", days[2], status=500)
    b.attempt("ends", days[0], "a@x.example,A,20240101")
    b.attempt("ends", days[4], "a@x.example,A,20240101")
    b.attempt("rejected", days[0], "a@x.example,A,20240101")
    b.attempt("rejected", days[1], "a@x.example,A,2024-01-01")
    b.attempt("rejected", days[2], "a@x.example,A,20240101")
    # A feed that is not configured gets no gap rows, even with attempts.
    b.attempt("unlisted", days[3], "a@x.example,A,20240101")
    root = b.write(scratch_dir)
    got = sorted((r.feed, r.gap_start, r.gap_end, r.days) for r in analysis.feed_schedule_gaps(spark, root).collect())
    assert got == [
        ("ends", days[1], days[3], 3),
        ("never", days[0], days[4], 5),
        ("rejected", days[1], days[1], 1),
        ("rejected", days[3], days[4], 2),
    ]


def test_quarantine_report_counts_each_line_once(spark, scratch_dir):
    b = TableBuilder()
    b.feed("f")
    b.feed("g", layout="preamble", skip_rows=1)
    b.attempt("f", D, "ok@x.example,A,20240101\nx@x.example,A,2024\ny@x.example,A,20241301\nz@x.example,A,1,4",
              twice=True)
    b.attempt("g", D, "x,y,z,w\nbad@x.example,A,20240101,extra")
    root = b.write(scratch_dir)
    got = sorted(tuple(r) for r in analysis.quarantine_report(spark, root).collect())
    assert got == [
        ("f", D, 1, "bad_date", 2, 2, "x@x.example,A,2024"),
        ("f", D, 1, "extra_field", 1, 4, "z@x.example,A,1,4"),
        ("g", D, 2, "extra_field", 1, 2, "bad@x.example,A,20240101,extra"),
    ]


def model_relistings(m):
    out = set()
    for feed in m.feeds:
        days = m.accepted(feed)
        last = {}
        for i, day in enumerate(days):
            for addr in m.snap[(feed, day)]:
                if addr in last and i - last[addr][0] > 1:
                    out.add((feed, addr, last[addr][1], day, i - last[addr][0] - 1))
                last[addr] = (i, day)
    return out


def test_relistings_match_model(spark, case):
    root, m = case
    got = [(r.feed, r.address, r.last_listed, r.relisted_on, r.missed_landings)
           for r in analysis.address_relistings(spark, root).collect()]
    assert len(got) == len(set(got))
    assert set(got) == model_relistings(m)


def test_relistings_skip_days_without_landing(spark, scratch_dir):
    b = TableBuilder()
    b.feed("f")
    days = [D + dt.timedelta(days=i) for i in range(5)]
    b.attempt("f", days[0], "a@x.example,A,20240101\nb@x.example,A,20240101")
    b.attempt("f", days[1], "b@x.example,A,20240101")
    # No attempt on days[2]: a day without a landing is not a missed landing.
    b.attempt("f", days[3], "a@x.example,A,20240101")
    b.attempt("f", days[4], "a@x.example,A,20240101\nb@x.example,A,20240101")
    root = b.write(scratch_dir)
    got = sorted(tuple(r) for r in analysis.address_relistings(spark, root).collect())
    assert got == [("f", "a@x.example", days[0], days[3], 1), ("f", "b@x.example", days[1], days[4], 1)]
