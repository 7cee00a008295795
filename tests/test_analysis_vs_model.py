"""History, overlap, health and summary jobs against the plain-Python model."""

import collections
import math

import pytest

from feedhouse.plans import analysis, ingest

from . import bruteforce as bf


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, bf.Model(root)


def test_snapshot_fingerprints_follow_sets(spark, case):
    root, m = case
    got = {(r.feed, r.dt): (r.rows, r.fingerprint) for r in ingest.snapshot_fingerprints(spark, root).collect()}
    assert set(got) == set(m.snap)
    by_fp = collections.defaultdict(set)
    for key, (rows, fp) in got.items():
        assert rows == len(m.snap[key])
        by_fp[fp].add(m.as_set(*key))
    assert all(len(sets) == 1 for sets in by_fp.values())


def test_clean_snapshots_lineage_and_hash(spark, case):
    root, m = case
    names = dict(zip(m.t["feeds"].feed, m.t["feeds"].source_name))
    runs = {(r.feed, r.dt): r.run_id for r in m.landings.itertuples()}
    hashes = {}
    rows = ingest.clean_snapshots(spark, root).collect()
    assert len(rows) == sum(len(v) for v in m.snap.values())
    for r in rows:
        assert (r.type, r.source_date) == m.snap[(r.feed, r.dt)][r.address]
        assert r.source_name == names[r.feed] and r.dag_run_id == runs[(r.feed, r.dt)]
        assert r.record_hash is not None
        assert hashes.setdefault((r.address, r.type), r.record_hash) == r.record_hash


def test_replay_and_calendar(spark, case):
    root, m = case
    outcome = m.replay()
    published = {k for k, v in outcome.items() if v == "published"}
    got = collections.Counter((r.feed, r.dt) for r in analysis.reply_feed_replay(spark, root).collect())
    assert got == collections.Counter({k: len(m.snap[k]) for k in published if m.snap[k]})
    cal = {(r.feed, r.dt): r.outcome for r in analysis.publish_calendar(spark, root).collect()}
    for key, val in outcome.items():
        assert cal[key] == val
    tried = {(r.feed, r.dt) for r in m.verdicts.itertuples()}
    landed = {(r.feed, r.dt) for r in m.landings.itertuples()}
    for key, val in cal.items():
        if key in outcome:
            continue
        expected = "rejected" if key in landed else "fetch_failed" if key in tried else "no_attempt"
        assert val == expected, key


def test_diff_and_churn(spark, case):
    root, m = case
    model = m.diff()
    got = {(r.feed, r.dt, r.address): (r.change, r.prev_dt) for r in analysis.feed_snapshot_diff(spark, root).collect()}
    assert got == model
    churn = {(r.feed, r.dt): (r.added, r.removed, r.changed, r.rows) for r in analysis.daily_churn(spark, root).collect()}
    for feed in m.feeds:
        days = m.accepted(feed)
        for day in days[1:]:
            c = collections.Counter(v[0] for k, v in model.items() if k[:2] == (feed, day))
            assert churn[(feed, day)] == (c["added"], c["removed"], c["changed"], len(m.snap[(feed, day)]))


def test_history_and_intervals(spark, case):
    root, m = case
    hist = {(r.feed, r.address): r for r in analysis.address_history(spark, root).collect()}
    seen = collections.defaultdict(list)
    for feed, day, addr, typ, sd in m.clean_rows():
        seen[(feed, addr)].append((day, typ, sd))
    assert set(hist) == set(seen)
    for key, rows in seen.items():
        rows.sort()
        h = hist[key]
        assert (h.first_dt, h.last_dt, h.days_listed, h.last_type, h.last_source_date) == \
            (rows[0][0], rows[-1][0], len(rows), rows[-1][1], rows[-1][2])
    got = {(r.feed, r.address, r.valid_from): (r.valid_to, r.type, r.source_date)
           for r in analysis.address_validity_intervals(spark, root).collect()}
    model = {}
    for feed in m.feeds:
        days = m.accepted(feed)
        open_runs = {}
        for i, day in enumerate(days):
            snap = m.snap[(feed, day)]
            for addr, (start, val) in list(open_runs.items()):
                if snap.get(addr) != val:
                    model[(feed, addr, start)] = (day, *val)
                    del open_runs[addr]
            for addr, val in snap.items():
                if addr not in open_runs:
                    open_runs[addr] = (day, val)
        for addr, (start, val) in open_runs.items():
            model[(feed, addr, start)] = (None, *val)
    assert got == model


def _choose(cands):
    # latest date (null last), smallest type (null last), smallest feed
    return min(cands, key=lambda c: (c[2] is None, -(c[2].toordinal()) if c[2] else 0, c[1] is None, c[1] or "", c[0]))


def test_master_and_blocklist(spark, case):
    root, m = case
    rows = list(m.clean_rows())
    by_addr = collections.defaultdict(list)
    for feed, day, addr, typ, sd in rows:
        by_addr[addr].append((feed, day, typ, sd))
    latest = {f: m.accepted(f)[-1] for f in m.feeds if m.accepted(f)}
    got = {r.address: r for r in analysis.address_master_upsert(spark, root).collect()}
    assert set(got) == set(by_addr)
    for addr, lst in by_addr.items():
        top = max(d for _, d, _, _ in lst)
        feed, typ, sd = _choose([(f, t, s) for f, d, t, s in lst if d == top])
        r = got[addr]
        assert (r.first_seen, r.last_seen, r.n_feeds, r.type, r.source_date) == \
            (min(d for _, d, _, _ in lst), top, len({f for f, *_ in lst}), typ, sd)
        assert r.current == any(latest.get(f) == d for f, d, _, _ in lst)
    as_of = max(m.t["fetch_log"].dt)
    export = {r.address: r for r in analysis.blocklist_export(spark, root).collect()}
    cur = collections.defaultdict(list)
    for f, d in latest.items():
        ok = [x for x in m.accepted(f) if x <= as_of]
        if ok:
            for addr, (t, s) in m.snap[(f, ok[-1])].items():
                cur[addr].append((f, t, s))
    assert set(export) == set(cur)
    for addr, lst in cur.items():
        _, t, s = _choose(lst)
        assert (export[addr].feeds, export[addr].type, export[addr].source_date) == (sorted(f for f, *_ in lst), t, s)


def test_snapshot_as_of(spark, case):
    root, m = case
    outcome = m.replay()
    as_of = max(m.t["fetch_log"].dt)
    expected = set()
    for feed in m.feeds:
        pub = [d for (f, d), o in outcome.items() if f == feed and o == "published" and d <= as_of]
        if pub:
            expected |= {(feed, max(pub), a) for a in m.snap[(feed, max(pub))]}
    got = {(r.feed, r.dt, r.address) for r in analysis.snapshot_as_of(spark, root).collect()}
    assert got == expected


def test_overlaps_and_domains(spark, case):
    root, m = case
    per_day = collections.defaultdict(lambda: collections.defaultdict(set))
    for feed, day, addr, *_ in m.clean_rows():
        per_day[day][addr].add(feed)
    cons = {(r.dt, r.address): (r.n_feeds, r.feeds) for r in analysis.cross_feed_consensus(spark, root).collect()}
    assert cons == {(d, a): (len(fs), sorted(fs)) for d, x in per_day.items() for a, fs in x.items() if len(fs) >= 2}
    pairs = {(r.dt, r.feed_a, r.feed_b): (r.shared, r.a_rows, r.b_rows, r.jaccard)
             for r in analysis.feed_overlap_pairs(spark, root).collect()}
    model = {}
    for (fa, d) in m.snap:
        for (fb, d2) in m.snap:
            if d == d2 and fa < fb:
                sa, sb = set(m.snap[(fa, d)]), set(m.snap[(fb, d2)])
                if sa & sb:
                    s = len(sa & sb)
                    model[(d, fa, fb)] = (s, len(sa), len(sb), s / (len(sa) + len(sb) - s))
    assert set(pairs) == set(model)
    for k, v in model.items():
        assert pairs[k][:3] == v[:3] and math.isclose(pairs[k][3], v[3])
    roll = collections.defaultdict(lambda: (set(), set()))
    for feed, day, addr, *_ in m.clean_rows():
        roll[(day, bf.domain(addr))][0].add(addr)
        roll[(day, bf.domain(addr))][1].add(feed)
    got = {(r.dt, r.domain): (r.n_addresses, r.n_feeds) for r in analysis.domain_rollup(spark, root).collect()}
    assert got == {k: (len(a), len(f)) for k, (a, f) in roll.items()}
    top = {(r.dt, r.rank): r.domain for r in analysis.top_domains_daily(spark, root).collect()}
    for day in {d for d, _ in roll}:
        ranked = sorted((k for k in roll if k[0] == day), key=lambda k: (-len(roll[k][0]), k[1]))[:10]
        assert [top[(day, i + 1)] for i in range(len(ranked))] == [k[1] for k in ranked]


def test_listing_filters(spark, case):
    root, m = case
    rows = list(m.clean_rows())
    mix = collections.Counter((f, d, t) for f, d, _, t, _ in rows)
    assert {(r.feed, r.dt, r.type): r.rows for r in analysis.type_mix_daily(spark, root).collect()} == mix
    stale = {(r.feed, r.dt, r.address): r.age_days for r in analysis.stale_listings(spark, root).collect()}
    assert stale == {(f, d, a): (d - s).days for f, d, a, _, s in rows if s and (d - s).days > 1825}
    fut = {(r.feed, r.dt, r.address): r.days_ahead for r in analysis.future_dated_listings(spark, root).collect()}
    assert fut == {(f, d, a): (s - d).days for f, d, a, _, s in rows if s and s > d}
    var = {(r.feed, r.dt, r.trimmed): r.variants for r in analysis.address_case_variants(spark, root).collect()}
    groups = collections.defaultdict(set)
    for f, d, a, *_ in rows:
        groups[(f, d, a.strip(" "))].add(a)
    assert var == {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    assert analysis.hash_collision_check(spark, root).count() == 0


def test_duplicate_conflicts(spark, case):
    root, m = case
    groups = collections.defaultdict(list)
    for r in m.recs:
        if r["fetch_id"] in m.bad or r["address"] is None:
            continue
        d = bf.strict_date(r["source_date"]) if r["source_date"] else None
        groups[(r["feed"], r["dt"], r["address"].lower())].append((r["type"], d))
    model = {k: (len(v), len({t for t, _ in v}), len({d for _, d in v})) for k, v in groups.items() if len(v) >= 2}
    got = {(r.feed, r.dt, r.address): (r.records, r.types, r.dates)
           for r in analysis.duplicate_conflicts(spark, root).collect()}
    assert got == model


def test_landing_health(spark, case):
    root, m = case
    lines = m.t["feed_lines"]
    dup = {}
    for fid, g in lines.groupby("fetch_id"):
        extra = len(g) - g["line_no"].nunique()
        if extra:
            dup[fid] = (g["line_no"].nunique(), extra)
    assert {r.fetch_id: (r.distinct_lines, r.extra_rows) for r in analysis.duplicate_landings(spark, root).collect()} == dup
    sizes = {(r.feed, r.dt): r for r in analysis.snapshot_size_series(spark, root).collect()}
    by_landing = collections.defaultdict(list)
    for r in m.recs:
        by_landing[r["fetch_id"]].append(r)
    for r in m.landings.itertuples():
        s = sizes[(r.feed, r.dt)]
        recs = by_landing[r.fetch_id]
        assert s.records == len(recs) and s.null_addresses == sum(x["address"] is None for x in recs)
        assert s.rejected == (r.fetch_id in m.bad)
        clean = 0 if s.rejected else len(m.snap[(r.feed, r.dt)])
        assert s.clean_rows == clean
        assert s.duplicates_removed == (0 if s.rejected else s.records - s.null_addresses - clean)


def test_fetch_timelines(spark, case):
    root, m = case
    v = m.verdicts
    stats = {(r.feed, r.dt): r for r in analysis.fetch_retry_stats(spark, root).collect()}
    for (feed, day), g in v.groupby(["feed", "dt"]):
        g = g.sort_values(["fetched_at", "fetch_id"])
        oks = [i for i, x in enumerate(g.verdict) if x == "ok"]
        s = stats[(feed, day)]
        assert s.attempts == len(g) and s.succeeded == bool(oks)
        assert s.failed_before == (oks[0] if oks else len(g))
        if oks:
            delta = g.fetched_at.iloc[oks[0]] - g.fetched_at.iloc[0]
            assert s.minutes_to_ok == int(delta.total_seconds() // 60)
    ok = v[v.verdict == "ok"]
    late = {}
    for r in ok.itertuples():
        newer = ok[(ok.feed == r.feed) & (ok.dt > r.dt) & (ok.fetched_at < r.fetched_at)]
        if len(newer):
            late[r.fetch_id] = (newer.dt.max(), (r.fetched_at.date() - r.dt).days)
    got = {r.fetch_id: (r.newer_dt, r.lag_days) for r in analysis.late_landings(spark, root).collect()}
    assert got == late


def test_feed_health(spark, case):
    root, m = case
    v = m.verdicts
    lo, hi = v.dt.min(), v.dt.max()
    n_days = (hi - lo).days + 1
    log = m.t["fetch_log"]
    got = {r.feed: r for r in analysis.feed_health_report(spark, root).collect()}
    for feed in m.feeds:
        g = v[v.feed == feed]
        r = got[feed]
        assert (r.attempts, r.ok, r.bad_status, r.timeouts, r.empty_bodies) == (
            len(g), sum(g.verdict == "ok"), sum(g.verdict == "bad_status"), sum(g.verdict == "timeout"),
            sum(g.verdict == "empty_body"))
        lg = log[log.feed == feed]
        assert r.partial == int((lg.status == 206).sum())
        assert r.manual_refetches == int(lg.run_id.str.startswith("manual__").sum())
        assert r.days_without_attempt == n_days - g.dt.nunique()
        landed = m.landings[m.landings.feed == feed]
        assert r.days_landed == len(landed) and r.rejected == sum(f in m.bad for f in landed.fetch_id)


def test_raw_vs_clean(spark, case):
    root, m = case
    raw = bf.raw_checksums(m.t)
    got = {(r.feed, r.dt): (r.raw_changed, r.clean_changed) for r in analysis.raw_vs_clean_change(spark, root).collect()}
    model = {}
    for feed in m.feeds:
        days = m.accepted(feed)
        for prev, day in zip(days, days[1:]):
            model[(feed, day)] = (raw[(feed, day)][1] != raw[(feed, prev)][1], m.as_set(feed, day) != m.as_set(feed, prev))
    assert got == model


def test_daily_summary(spark, case):
    root, m = case
    cal = collections.Counter((r.dt, r.outcome) for r in analysis.publish_calendar(spark, root).collect())
    outcome = m.replay()
    for r in analysis.daily_summary(spark, root).collect():
        assert (r.published, r.unchanged, r.rejected, r.fetch_failed, r.no_attempt) == tuple(
            cal[(r.dt, o)] for o in ("published", "unchanged", "rejected", "fetch_failed", "no_attempt"))
        assert r.published_rows == sum(len(m.snap[k]) for k, o in outcome.items() if k[1] == r.dt and o == "published")
        assert r.distinct_addresses == len({a for (f, d), s in m.snap.items() if d == r.dt for a in s})


def test_components(spark, case):
    root, m = case
    addrs = sorted({a for *_, a, _, _ in [(f, d, a, t, s) for f, d, a, t, s in m.clean_rows()]})
    edges = [(a, "d:" + bf.domain(a)) for a in addrs]
    edges += [(a, "l:" + bf.local_part(a)) for a in addrs if bf.local_part(a) and len(bf.local_part(a)) >= 6]
    comp = bf.components(addrs, edges)
    # labels are the smallest address: recompute over address members only
    members = collections.defaultdict(list)
    for a in addrs:
        members[comp[a][0]].append(a)
    model = {a: (min(members[comp[a][0]]), len(members[comp[a][0]])) for a in addrs}
    got = {r.address: (r.component, r.size) for r in analysis.address_domain_components(spark, root).collect()}
    assert got == model
    latest = {f: set(m.snap[(f, m.accepted(f)[-1])]) for f in m.feeds if m.accepted(f)}
    fe = [(a, b) for a in latest for b in latest if a < b
          and len(latest[a] & latest[b]) / len(latest[a] | latest[b] or {1}) >= 0.5]
    fcomp = bf.components(m.feeds, fe)
    got = {r.feed: (r.component, r.size) for r in analysis.feed_mirror_components(spark, root).collect()}
    assert got == fcomp


def test_sketches_within_tolerance(spark, case):
    root, m = case
    per_day = collections.defaultdict(set)
    for f, d, a, *_ in m.clean_rows():
        per_day[d].add(a)
    for r in analysis.approx_distinct_addresses(spark, root).collect():
        assert abs(r.estimate - len(per_day[r.dt])) <= 0.02 * len(per_day[r.dt])
    latest = {f: set(m.snap[(f, m.accepted(f)[-1])]) for f in m.feeds if m.accepted(f)}
    est = {(r.feed_a, r.feed_b): r.estimate for r in analysis.approx_feed_similarity(spark, root).collect()}
    for a in latest:
        for b in latest:
            if a < b:
                j = len(latest[a] & latest[b]) / max(1, len(latest[a] | latest[b]))
                if j >= 0.2:
                    assert (a, b) in est
                if (a, b) in est:
                    assert abs(est[(a, b)] - j) <= 0.05
    counts = collections.Counter(bf.domain(a) for _, _, a, _, _ in m.clean_rows())
    total = sum(counts.values())
    shares = {r.domain: r.share for r in analysis.approx_top_domains(spark, root).collect()}
    for dom, c in counts.items():
        if c / total >= 0.01:
            assert abs(shares[dom] - c / total) <= 0.001
        if c / total < 0.005:
            assert dom not in shares
    for r in analysis.approx_listing_age_quantiles(spark, root).collect():
        ages = sorted((r.dt - s).days for a, (t, s) in m.snap[(r.feed, r.dt)].items() if s)
        n = len(ages)
        assert r.n == n
        for q, val in ((0.5, r.p50), (0.9, r.p90)):
            rank = math.ceil(q * n)
            tol = max(1, int(0.01 * n))
            window = ages[max(0, rank - 1 - tol): rank + tol]
            assert val in window
