"""Incremental jobs: several micro-batches, a restart, and the batch model as reference."""

import os
import shutil
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedhouse.plans import ingest
from feedhouse.streaming import landing as LND

from . import bruteforce as bf
from .tables import SCHEMAS


def _split_log(root, target, parts):
    """Write fetch_log as several files in fetch order, with increasing modification times."""
    log = pd.read_parquet(f"{root}/fetch_log.parquet").sort_values(["fetched_at", "fetch_id"])
    size = -(-len(log) // parts)
    chunks = [log.iloc[i:i + size] for i in range(0, len(log), size)]
    paths = []
    for i, chunk in enumerate(chunks):
        os.makedirs(f"{target}/part={i:03d}", exist_ok=True)
        path = f"{target}/part={i:03d}/fetch_log.parquet"
        pq.write_table(pa.Table.from_pandas(chunk, schema=SCHEMAS["fetch_log"], preserve_index=False), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _incremental_model(m):
    used_rows = {}
    alerts = {}
    ok = m.verdicts[m.verdicts.verdict == "ok"].sort_values(["fetched_at", "fetch_id"])
    max_dt, last = {}, {}
    recs = bf.records_for_ids(m.t, set(ok.fetch_id))
    for r in ok.itertuples():
        if r.feed in max_dt and r.dt <= max_dt[r.feed]:
            continue
        max_dt[r.feed] = r.dt
        mine = recs.get(r.fetch_id, [])
        if bf.rejected_ids(mine):
            continue
        snap = {(feed, day, a): v for (feed, day, a), v in bf.dedup(mine).items()}
        s = frozenset((a, *v) for (_, _, a), v in snap.items())
        for (_, _, a) in snap:
            alerts.setdefault(a, (r.feed, r.dt, r.fetch_id))
        if r.feed not in last or last[r.feed] != s:
            used_rows.update({(r.feed, r.dt, a): v for (_, _, a), v in snap.items()})
        last[r.feed] = s
    return used_rows, alerts


@pytest.fixture(scope="module")
def stream_case(data_dir):
    root = f"{data_dir}/sf0.01"
    return root, bf.Model(root)


def test_stream_landing_matches_batch_in_any_order(spark, stream_case):
    root, m = stream_case
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = _split_log(root, f"{work}/src", 3)
    # reverse arrival order: newest files first
    for i, p in enumerate(reversed(paths)):
        os.utime(p, (1_800_000_000 + i, 1_800_000_000 + i))
    got = LND.stream_land_raw_run(spark, root, f"{work}/src", f"{work}/out", f"{work}/ckpt", max_files_per_trigger=1)
    want = ingest.land_raw_lines(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    win = LND.fetch_failure_windows_run(spark, root, f"{work}/src", f"{work}/wout", f"{work}/wckpt",
                                        max_files_per_trigger=1)
    v = m.verdicts.assign(day=m.verdicts.fetched_at.dt.floor("D"))
    model = {(f, d.to_pydatetime()): (len(g), int((g.verdict != "ok").sum()), int((g.verdict == "timeout").sum()))
             for (f, d), g in v.groupby(["feed", "day"])}
    assert {(r.feed, r.window_start): (r.attempts, r.failures, r.timeouts) for r in win.collect()} == model


@pytest.fixture(scope="module")
def pieces(spark):
    """Made-up feeds whose lines arrive in parts: (tables folder, fetch ids of each arrival, line filter of each arrival)."""
    import datetime as dt

    from .tables import TableBuilder

    b, day = TableBuilder(), lambda n: dt.date(2026, 1, n)
    for feed in ("c", "p"):
        b.feed(feed, *(("preamble", 1) if feed == "p" else ()))
        for n, rows in ((1, "ab"), (2, "abc"), (3, "ab"), (4, "bd")):
            b.attempt(feed, day(n), "\n".join(["#"] + [f"{x}@x.example,A,2024010{n if n < 3 else 1}" for x in rows]))
        b.attempt(feed, day(5), status=None)
    full = b.write(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    # A body in two parts; a body after its feed's next day, which has come in two parts too; the rest.
    logged = ["dt = '2026-01-01'", "dt in ('2026-01-02', '2026-01-03')", "dt = '2026-01-04'", "dt = '2026-01-05'"]
    landed = ["dt = '2026-01-01' and line_no < 3", "dt = '2026-01-03' and line_no < 3",
              "dt = '2026-01-02' or (dt = '2026-01-03' and line_no >= 3)", "dt = '2026-01-04' or (dt = '2026-01-01' and line_no >= 3)"]
    return full, logged, landed
