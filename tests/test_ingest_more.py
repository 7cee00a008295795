"""Remaining ingest jobs against the plain-Python model."""

import collections
import re

import pytest

from feedhouse.plans import analysis, ingest

from . import bruteforce as bf


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, bf.Model(root)


def test_fetch_responses(spark, case):
    root, m = case
    lines = m.t["feed_lines"].drop_duplicates(["fetch_id", "line_no"])
    per = collections.Counter(lines.fetch_id)
    got = collections.Counter(r.fetch_id for r in ingest.fetch_responses(spark, root).collect())
    assert got == {f: max(1, per.get(f, 0)) for f in m.t["fetch_log"].fetch_id}


def test_land_raw_lines(spark, case):
    root, m = case
    model = {(m.by_id[f].feed, m.by_id[f].dt, n): (f, v) for f, ls in bf.landed_lines(m.t).items() for n, v in ls}
    got = {(r.feed, r.dt, r.line_no): (r.fetch_id, r.value) for r in ingest.land_raw_lines(spark, root).collect()}
    assert got == model


def test_fetch_and_land_latest_day(spark, case):
    root, m = case
    ds = max(m.t["fetch_log"].dt)
    got = {r.feed: r for r in ingest.fetch_and_land(spark, root).collect()}
    v = m.verdicts[m.verdicts.dt == ds].sort_values(["fetched_at", "fetch_id"])
    for feed in m.feeds:
        r = got[feed]
        landing = m.landings[(m.landings.feed == feed) & (m.landings.dt == ds)]
        if len(landing):
            assert (r.status, r.fetch_id, r.reason) == ("landed", landing.fetch_id.iloc[0], None)
        else:
            g = v[v.feed == feed]
            assert r.status == "failed" and r.lines == 0
            assert r.reason == (g.verdict.iloc[-1] if len(g) else "no_attempt")


def test_record_level_filters(spark, case):
    root, m = case
    recs = {(r["feed"], r["dt"], r["line_no"]): r for r in m.recs}
    drop = {(r.feed, r.dt, r.line_no) for r in ingest.drop_empty_addresses(spark, root).collect()}
    assert drop == {k for k, r in recs.items() if r["address"] is not None}
    low = {(r.feed, r.dt, r.line_no): r.address for r in ingest.lowercase_addresses(spark, root).collect()}
    assert low == {k: (r["address"].lower() if r["address"] is not None else None) for k, r in recs.items()}
    act = {(r.feed, r.dt, r.line_no) for r in ingest.filter_active_types(spark, root).collect()}
    assert act == {k for k, r in recs.items() if r["type"] and re.search("[ABC]", r["type"])}
    parsed = {(r.feed, r.dt, r.line_no): r.source_date for r in ingest.parse_source_dates(spark, root).collect()}
    assert parsed == {k: (bf.strict_date(r["source_date"]) if r["source_date"] else None)
                      for k, r in recs.items() if r["address"] is not None and r["fetch_id"] not in m.bad}


def test_sort_newest_first(spark, case):
    root, m = case
    rows = ingest.sort_newest_first(spark, root).collect()
    dates = [r.date for r in rows]
    nulls = [d for d in dates if d is None]
    assert dates[:len(nulls)] == nulls
    rest = dates[len(nulls):]
    assert rest == sorted(rest, reverse=True)
    excluded = {r["fetch_id"] for r in m.recs if r["has_extra"] or
                (r["source_date"] is not None and not re.fullmatch("[0-9]+", r["source_date"]))}
    model = {(r["feed"], r["dt"], r["line_no"]) for r in m.recs
             if m.layout[r["feed"]] == "preamble" and r["fetch_id"] not in excluded
             and r["type"] and re.search("[ABC]", r["type"])}
    assert {(r.feed, r.dt, r.line_no) for r in rows} == model


def test_snapshot_preview(spark, case):
    root, m = case
    got = {(r.feed, r.dt, r.rank): r.address for r in ingest.snapshot_preview(spark, root).collect()}
    model = {}
    for key, snap in m.snap.items():
        for i, a in enumerate(sorted(snap)[:5]):
            model[(*key, i + 1)] = a
    assert got == model


def test_state_and_gate(spark, case):
    root, m = case
    st = m.t["check_state"].sort_values("commit_seq")
    latest = st.groupby(["feed", "scope"]).last()
    got = {(r.feed, r.scope): (r.commit_seq, r.fingerprint) for r in ingest.latest_state(spark, root).collect()}
    assert got == {k: (r.commit_seq, None if r.fingerprint is None or r.fingerprint != r.fingerprint else r.fingerprint)
                   for k, r in latest.iterrows()}
    ds = max(m.t["fetch_log"].dt)
    gate = {r.feed: r for r in ingest.change_gate(spark, root).collect()}
    assert set(gate) == {f for (f, d) in m.snap if d == ds}
    fps = {(r.feed, r.dt): r.fingerprint for r in ingest.snapshot_fingerprints(spark, root).collect()}
    for feed, r in gate.items():
        assert r.fingerprint == fps[(feed, ds)]
        assert r.changed == (r.previous != r.fingerprint)
    committed = {(r.feed, r.scope): r for r in ingest.commit_state(spark, root).collect()}
    top = int(st.commit_seq.max())
    for feed, r in gate.items():
        c = committed[(feed, "clean")]
        if r.changed:
            assert c.fingerprint == r.fingerprint and c.commit_seq > top and c.dt == ds
        else:
            assert c.commit_seq == latest.loc[(feed, "clean")].commit_seq


def test_preamble_and_freshness(spark, case):
    root, m = case
    cfg = m.t["feeds"].set_index("feed")
    landed = bf.landed_lines(m.t)
    got = {(r.feed, r.dt): (r.header_line, r.aligned) for r in analysis.preamble_drift_check(spark, root).collect()}
    model = {}
    for fid, lines in landed.items():
        feed, day = m.by_id[fid].feed, m.by_id[fid].dt
        if cfg.loc[feed, "layout"] != "preamble":
            continue
        hdr = [n for n, v in lines if v == "ADDRESS,TYPE,DATE"]
        h = min(hdr) if hdr else None
        model[(feed, day)] = (h, h is not None and h == cfg.loc[feed, "skip_rows"])
    assert got == model
    fresh = {(r.feed, r.dt): r.age_hours for r in analysis.feed_freshness(spark, root).collect()}
    for fid, lines in landed.items():
        stamp = [v for n, v in lines if re.fullmatch(r"# generated \d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", v)]
        key = (m.by_id[fid].feed, m.by_id[fid].dt)
        if not stamp:
            assert fresh[key] is None
        else:
            import datetime as dt
            gen = dt.datetime.strptime(stamp[0], "# generated %Y-%m-%dT%H:%M:%SZ")
            assert abs(fresh[key] - (m.by_id[fid].fetched_at - gen).total_seconds() / 3600) < 1e-9
