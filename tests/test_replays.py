"""Replays of the daily publishing: uploads that break off, and history corrected by late answers."""

import collections
import datetime as dt
import glob
import os
from urllib.parse import unquote

import pytest

from feedhouse.plans import replays
from feedhouse.plans.analysis import reply_feed_replay
from feedhouse.sources import snapshots as S

from . import bruteforce as bf
from .tables import TableBuilder

ARTIFACTS = ("data", "archive", "manifest")


def queue_model(m):
    """Run the days one after the other with a queue of due files per feed."""
    faults = {}
    for r in m.t["publish_faults"].itertuples():
        faults[r.feed, r.dt] = min(max(r.accepted, 0), faults.get((r.feed, r.dt), r.accepted if r.accepted > 0 else 0))
    published = {k for k, v in m.replay().items() if v == "published"}
    days = m.t["fetch_log"].dt
    out = {(f, d, a): None for f, d in published for a in ARTIFACTS}
    for feed in m.feeds:
        queue, day = collections.deque(), min(days)
        while day <= max(days):
            if (feed, day) in published:
                queue.extend((feed, day, a) for a in ARTIFACTS)
            for _ in range(min(len(queue), faults.get((feed, day), len(queue)))):
                out[queue.popleft()] = day
            day += dt.timedelta(days=1)
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_retries(spark, data_dir, scratch_dir, sf):
    m = bf.Model(f"{data_dir}/{sf}")
    want = queue_model(m)
    assert any(run is None or run > day for (_, day, _), run in want.items())
    out = f"{scratch_dir}/out"
    got = {(r.feed, r.dt, r.artifact): (r.run_dt, r.rows) for r in replays.publish_retry_replay(spark, f"{data_dir}/{sf}", out).collect()}
    assert got == {k: (run, len(m.snap[k[:2]])) for k, run in want.items()}
    commits = spark.read.parquet(f"{out}/state").orderBy("commit_seq").collect()
    assert {(c.feed, c.dt): c.run_dt for c in commits} == {k[:2]: run for k, run in want.items() if k[2] == "manifest" and run}
    assert [c.run_dt for c in commits] == sorted(c.run_dt for c in commits)
    published = S.read_snapshots(spark, f"{out}/published").groupBy("feed", "dt").count().collect()
    assert {(r.feed, r.dt): r["count"] for r in published} == {k[:2]: len(m.snap[k[:2]]) for k, run in want.items()
                                                               if k[2] == "data" and run and m.snap[k[:2]]}


def histories(root):
    """The replay with the first and with the last usable answer of each day."""
    out = []
    for keep in ("first", "last"):
        m = bf.Model.__new__(bf.Model)
        m.t = bf.load(root)
        v = bf.verdicts(m.t)
        ok = v[v.verdict == "ok"].sort_values(["fetched_at", "fetch_id"]).drop_duplicates(["feed", "dt"], keep=keep)
        recs = bf.records_for_ids(m.t, set(ok.fetch_id))
        m.feeds, m.snap = sorted(m.t["feeds"].feed), {}
        for r in ok.itertuples():
            if not bf.rejected_ids(recs.get(r.fetch_id, [])):
                m.snap[r.feed, r.dt] = {a: x for (_, _, a), x in bf.dedup(recs.get(r.fetch_id, [])).items()}
        out.append({k: m.as_set(*k) for k, v in m.replay().items() if v == "published"})
    return out


@pytest.fixture()
def refetched(scratch_dir):
    """Made-up feeds whose second answer for a day removes, adds, replaces or empties published days."""
    b, day = TableBuilder(), lambda n: dt.date(2026, 1, n)
    late = dt.datetime(2026, 2, 1)
    one, two = "a@x.example,A,20240101", "a@x.example,A,20240101\nb@x.example,B,"
    for feed in ("back", "re:placed", "emptied", "rejected", "same"):
        b.feed(feed)
        for n, body in ((1, one), (2, two), (3, two), (4, one)):
            b.attempt(feed, day(n), body)
    b.attempt("back", day(2), one, fetched_at=late)
    b.attempt("re:placed", day(1), one + "\nc@x.example,C,", fetched_at=late)
    b.attempt("emptied", day(2), "# nothing listed", fetched_at=late)
    b.attempt("rejected", day(1), "a@x.example,A,2024-01-01", fetched_at=late)
    b.attempt("same", day(2), two + "\n# a comment", fetched_at=late)
    os.makedirs(f"{scratch_dir}/tables")
    return b.write(f"{scratch_dir}/tables")


def test_correction(spark, scratch_dir, refetched):
    root, path = refetched, f"{scratch_dir}/published"
    old, new = histories(root)
    want = {k: ("add" if k not in old else "withdraw" if k not in new else "replace", len(old.get(k, ())), len(new.get(k, ())))
            for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    assert {v[0] for v in want.values()} == {"add", "withdraw", "replace"}
    both = replays.CorrectedHistory(replays.FeedTables(spark, root))
    S.write_partitioned(both.rows(both.history(both.old)), path)
    files = lambda: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/feed=*/dt=*/*.parquet")}
    before = files()
    for _ in range(2):  # carrying the actions out again changes nothing
        got = replays.published_history_correction(spark, root, path).collect()
        assert {(r.feed, r.dt): (r.action, r.rows_before, r.rows_after) for r in got} == want
        held, replay = S.read_snapshots(spark, path), reply_feed_replay(spark, root)
        assert held.exceptAll(replay).isEmpty() and replay.exceptAll(held).isEmpty()
    touched = {f for f, t in before.items() if files().get(f) != t}
    days = {tuple(unquote(part.partition("=")[2]) for part in f.split("/")[-3:-1]) for f in touched}
    assert days == {(feed, str(day)) for (feed, day), (_, rows, _) in want.items() if rows}
