"""A plain-Python model of the feed semantics, used to check the Spark jobs.

It reads the same Parquet tables with pandas and computes every result row by
row with the standard library (``csv``, ``hashlib``), independently of the
Spark expressions under test.
"""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import re

import pandas as pd

WS = " \t\r\n"


def load(root: str) -> dict[str, pd.DataFrame]:
    names = ["feeds", "fetch_log", "feed_lines", "check_state", "publish_requests", "publish_files", "publish_faults"]
    return {n: pd.read_parquet(f"{root}/{n}.parquet") for n in names}


def verdicts(t) -> pd.DataFrame:
    lines = t["feed_lines"]
    stats = {}
    for fid, grp in lines.groupby("fetch_id"):
        has_text = any(v.strip(WS) != "" for v in grp["value"])
        stats[fid] = (grp["line_no"].nunique(), has_text)
    rows = []
    for r in t["fetch_log"].itertuples():
        n, text = stats.get(r.fetch_id, (0, False))
        if pd.isna(r.status):
            v = "timeout"
        elif int(r.status) != 200:
            v = "bad_status"
        elif not text:
            v = "empty_body"
        else:
            v = "ok"
        rows.append((r.fetch_id, r.feed, r.dt, v, n, r.fetched_at, r.run_id))
    return pd.DataFrame(rows, columns=["fetch_id", "feed", "dt", "verdict", "line_count", "fetched_at", "run_id"])


def landings(t) -> pd.DataFrame:
    v = verdicts(t)
    ok = v[v.verdict == "ok"].sort_values(["fetched_at", "fetch_id"])
    return ok.groupby(["feed", "dt"], as_index=False).last()


def landed_lines(t) -> dict[int, list[tuple[int, str]]]:
    ids = set(landings(t).fetch_id)
    lines = t["feed_lines"]
    lines = lines[lines.fetch_id.isin(ids)].drop_duplicates(["fetch_id", "line_no"])
    out: dict[int, list[tuple[int, str]]] = {}
    for r in lines.sort_values(["fetch_id", "line_no"]).itertuples():
        out.setdefault(r.fetch_id, []).append((r.line_no, r.value))
    return out


def split_line(value: str) -> list[str | None]:
    fields = next(csv.reader([value]))
    return [f if f != "" else None for f in fields] or [None]


def records(t) -> list[dict]:
    feeds = t["feeds"].set_index("feed")
    land = landings(t).set_index("fetch_id")
    out = []
    for fid, lines in landed_lines(t).items():
        feed = land.loc[fid, "feed"]
        day = land.loc[fid, "dt"]
        layout = feeds.loc[feed, "layout"]
        skip = feeds.loc[feed, "skip_rows"]
        for line_no, value in lines:
            if value.strip(WS) == "":
                continue
            if layout == "commented" and value.startswith("#"):
                continue
            if layout == "preamble" and line_no <= skip:
                continue
            f = split_line(value)
            f = f + [None] * (3 - len(f))
            out.append(dict(feed=feed, dt=day, fetch_id=fid, line_no=line_no, value=value,
                            address=f[0], type=f[1], source_date=f[2], has_extra=len(f) > 3,
                            layout=layout))
    return out


def strict_date(text: str):
    if not re.fullmatch(r"[0-9]{8}", text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None


def rejected_ids(recs) -> set[int]:
    return {r["fetch_id"] for r in recs
            if r["has_extra"] or (r["source_date"] is not None and strict_date(r["source_date"]) is None)}


def dedup(recs) -> dict[tuple, tuple]:
    bad = rejected_ids(recs)
    best: dict[tuple, tuple] = {}
    for r in recs:
        if r["fetch_id"] in bad or r["address"] is None:
            continue
        key = (r["feed"], r["dt"], r["address"].lower())
        d = strict_date(r["source_date"]) if r["source_date"] is not None else None
        rank = (d is None, -(d.toordinal()) if d else 0, r["type"] is None, r["type"] or "")
        if key not in best or rank < best[key][0]:
            best[key] = (rank, r["type"], d)
    return {k: (v[1], v[2]) for k, v in best.items()}


def raw_checksums(t) -> dict[tuple, tuple[int, str]]:
    land = landings(t).set_index("fetch_id")
    out = {}
    for fid, lines in landed_lines(t).items():
        data = "\n".join(v for _, v in lines).encode("utf-8")
        out[(land.loc[fid, "feed"], land.loc[fid, "dt"])] = (len(data), hashlib.sha256(data).hexdigest())
    return out


class Model:
    """All landings of a table folder, cleaned row by row in plain Python."""

    def __init__(self, root: str):
        self.t = load(root)
        self.verdicts = verdicts(self.t)
        self.landings = landings(self.t)
        self.recs = records(self.t)
        self.bad = rejected_ids(self.recs)
        clean = dedup(self.recs)
        self.snap: dict[tuple, dict] = {}
        self.by_id = {r.fetch_id: r for r in self.landings.itertuples()}
        for r in self.landings.itertuples():
            if r.fetch_id not in self.bad:
                self.snap[(r.feed, r.dt)] = {}
        for (feed, day, addr), val in clean.items():
            self.snap[(feed, day)][addr] = val
        self.feeds = sorted(self.t["feeds"].feed)
        self.layout = dict(zip(self.t["feeds"].feed, self.t["feeds"].layout))

    def accepted(self, feed):
        return sorted(d for (f, d) in self.snap if f == feed)

    def clean_rows(self):
        for (feed, day), rows in self.snap.items():
            for addr, (typ, sd) in rows.items():
                yield feed, day, addr, typ, sd

    def as_set(self, feed, day):
        return frozenset((a, t, d) for a, (t, d) in self.snap[(feed, day)].items())

    def replay(self) -> dict[tuple, str]:
        out = {}
        for feed in self.feeds:
            last = None
            for day in self.accepted(feed):
                s = self.as_set(feed, day)
                out[(feed, day)] = "published" if last is None or s != last else "unchanged"
                if out[(feed, day)] == "published":
                    last = s
        return out

    def diff(self):
        rows = {}
        for feed in self.feeds:
            days = self.accepted(feed)
            for prev, day in zip(days, days[1:]):
                old, new = self.snap[(feed, prev)], self.snap[(feed, day)]
                for a in set(old) | set(new):
                    if a not in old:
                        rows[(feed, day, a)] = ("added", prev)
                    elif a not in new:
                        rows[(feed, day, a)] = ("removed", prev)
                    elif old[a] != new[a]:
                        rows[(feed, day, a)] = ("changed", prev)
        return rows


def domain(addr: str) -> str:
    return addr.rsplit("@", 1)[-1]


def local_part(addr: str):
    return addr.rsplit("@", 1)[0] if "@" in addr else None


def components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def records_for_ids(t, ids) -> dict[int, list[dict]]:
    """Scanned records of the given attempts, as if each were landed (keyed by fetch_id)."""
    feeds = t["feeds"].set_index("feed")
    lines = t["feed_lines"]
    lines = lines[lines.fetch_id.isin(ids)].drop_duplicates(["fetch_id", "line_no"]).sort_values(["fetch_id", "line_no"])
    out: dict[int, list[dict]] = {}
    for r in lines.itertuples():
        layout, skip = feeds.loc[r.feed, "layout"], feeds.loc[r.feed, "skip_rows"]
        v = r.value
        if v.strip(WS) == "" or (layout == "commented" and v.startswith("#")) or \
                (layout == "preamble" and r.line_no <= skip):
            continue
        f = split_line(v)
        f = f + [None] * (3 - len(f))
        out.setdefault(r.fetch_id, []).append(dict(
            feed=r.feed, dt=r.dt, fetch_id=r.fetch_id, line_no=r.line_no, value=v, address=f[0], type=f[1],
            source_date=f[2], has_extra=len(f) > 3, layout=layout))
    return out
