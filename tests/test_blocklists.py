"""The combined block list over time, against sets of addresses kept day by day in plain Python."""

import datetime as dt
import itertools
import statistics

import pytest
from pyspark.sql import functions as F

from feedhouse.operators import blocklist
from feedhouse.plans import blocklists

from . import bruteforce as bf


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    root = f"{data_dir}/{request.param}"
    m = bf.Model(root)
    days = m.t["fetch_log"].dt
    day, lists, latest = min(days), {}, {}
    while day <= max(days):
        latest |= {f: set(rows) for (f, d), rows in m.snap.items() if d == day}
        lists[day] = set().union(*latest.values()) if latest else set()
        day += dt.timedelta(days=1)
    return root, m, lists, latest


def test_deltas(spark, case):
    root, _, lists, _ = case
    want, before = set(), set()
    for day, now in lists.items():
        want |= {(day, a, "add") for a in now - before} | {(day, a, "drop") for a in before - now}
        before = now
    got = [tuple(r) for r in blocklists.blocklist_deltas(spark, root).select("dt", "address", "change").collect()]
    assert len(got) == len(want) and set(got) == want


def test_exposure(spark, case):
    """Mails are made up: each address ever listed, in odd case too, gets some before, within and after its listings."""
    root, m, lists, _ = case
    days = list(lists)
    known = sorted({a for s in m.snap.values() for a in s})[:300]
    mails = [(i, a if i % 2 else a.upper() if a.upper().lower() == a else a, days[0] + dt.timedelta(days=(i * 7) % (len(days) + 9) - 5))
             for i, a in enumerate(known + known)] + [(-1, None, days[3]), (-2, "nobody@x.example", days[3])]
    want = set()
    for i, to, sent in mails:
        on = [d for d in days if to and to.lower() in lists[d]]
        if min(sent, days[-1]) in on:  # the last list still holds later
            start = min(sent, days[-1])
            while start - dt.timedelta(days=1) in on:
                start -= dt.timedelta(days=1)
            want.add((i, "listed", start))
        elif later := [d for d in on if d > sent]:
            want.add((i, "listed_later", min(later)))
    df = spark.createDataFrame(mails, "mail long, recipient string, sent_on date")
    got = [(r.mail, r.finding, r.listed_on) for r in blocklists.mail_log_exposure(df, spark, root).collect()]
    assert len(got) == len(want) and set(got) == want


def test_contribution(spark, case):
    root, m, _, latest = case
    first = {}
    for (feed, day), rows in m.snap.items():
        for a in rows:
            first[a, feed] = min(day, first.get((a, feed), day))
    feeds_of = {}
    for a, feed in first:
        feeds_of.setdefault(a, set()).add(feed)
    for row in blocklists.feed_contribution(spark, root).collect():
        own = {a: d for (a, f), d in first.items() if f == row.feed}
        leads = [(min(first[a, f] for f in feeds_of[a] - {row.feed}) - d).days for a, d in own.items() if len(feeds_of[a]) > 1]
        others = set().union(*(rows for f, rows in latest.items() if f != row.feed))
        assert (row.addresses, row.exclusive, row.reported_first, row.sole_now) == (
            len(own), len(own) - len(leads), sum(x > 0 for x in leads), len(latest.get(row.feed, set()) - others))
        assert row.mean_lead_days == (pytest.approx(statistics.mean(leads)) if leads else None)
    assert blocklists.feed_contribution(spark, root).agg(F.count("*")).first()[0] == len(m.feeds)


def compacted(entries):
    def covers(a, b):
        host = b.rpartition("@")[2]
        return a != b and "@" not in a and (host == a or host.endswith("." + a))
    domains = [a for a in entries if "@" not in a]
    kept = [b for b in entries if not any(covers(a, b) for a in domains)]
    return {a: sum(covers(a, b) for b in entries) for a in kept}


def test_compact_list(spark, case):
    root, _, _, latest = case
    got = [tuple(r) for r in blocklists.compact_blocklist(spark, root).collect()]
    want = compacted(set().union(*latest.values()))
    assert len(got) == len(want) and dict(got) == want


def test_compact_made_up_entries(spark):
    entries = ["x.test", "a@x.test", "a@mail.x.test", "mail.x.test", "b@mail.x.test", "ax.test", "a@ax.test ", "@", "a@b@y.test", "y.test",
               "c.", "a@.c.", " x.test", "a@ x.test", "..", "é.test", "q@w.é.test"]
    got = {r.address: r.covers for r in blocklist.compact_blocklist(spark.createDataFrame([(e,) for e in entries], "address string")).collect()}
    assert got == compacted(entries)


def one_slip(a, b):
    if len(a) == len(b):
        at = [i for i in range(len(a)) if a[i] != b[i]]
        return len(at) == 1 or len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]]
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def lookalikes(first):
    names = sorted(first)
    return {(a, b, first[a], first[b]) for i, a in enumerate(names) for b in names[i + 1:] if abs(len(a) - len(b)) < 2 and one_slip(a, b)}


def test_lookalikes(spark, case):
    root, m, _, _ = case
    first = {}
    for (_, day), rows in m.snap.items():
        for address in rows:
            domain = address.rpartition("@")[2].strip(" ")
            if domain:
                first[domain] = min(day, first.get(domain, day))
    got = [tuple(r) for r in blocklists.lookalike_domains(spark, root).collect()]
    want = lookalikes(first)
    assert len(got) == len(want) and set(got) == want


def test_lookalikes_among_made_up_domains(spark):
    names = {"".join(p) for n in (1, 2, 3) for p in itertools.product("ab.", repeat=n)} | {"é日x", "日éx", "éx", "é😀x", "😀éx"}
    first = {d: dt.date(2025, 1, 1 + len(d)) for d in names}
    got = [tuple(r) for r in blocklist.lookalike_domains(spark.createDataFrame(list(first.items()), "domain string, first date")).collect()]
    want = lookalikes(first)
    assert len(got) == len(want) and set(got) == want
