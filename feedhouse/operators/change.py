"""Change detection: raw file checksums, snapshot fingerprints and the stored state."""

from __future__ import annotations

import datetime as _dt
import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.columns import row_digest_parts, set_fingerprint
from feedhouse.shipping import ship_by_value

CHECKSUM_SCHEMA = "feed string, dt date, fetch_id bigint, length bigint, sha256 string"


def _hash_sorted_bodies(batches):
    """SHA-256 of bodies arriving sorted by (fetch_id, line_no), in constant memory.

    Lines are joined by LF with no final LF; a repeated line number (a row
    landed twice) is skipped. State carries across Arrow batches, so a body of
    any size streams through one incremental hash.
    """
    cur = None  # [fetch_id, feed, dt, hasher, length, last_line_no]
    for pdf in batches:
        if pdf.empty:
            continue
        fid = pdf["fetch_id"].to_numpy()
        ln = pdf["line_no"].to_numpy()
        prev_fid = np.empty_like(fid)
        prev_ln = np.empty_like(ln)
        prev_fid[1:], prev_ln[1:] = fid[:-1], ln[:-1]
        if cur is not None:
            prev_fid[0], prev_ln[0] = cur[0], cur[5]
        else:
            prev_fid[0], prev_ln[0] = fid[0] - 1, ln[0]
        keep = ~((fid == prev_fid) & (ln == prev_ln))
        pdf = pdf[keep]
        if pdf.empty:
            continue
        fid = pdf["fetch_id"].to_numpy()
        starts = np.concatenate(([0], np.flatnonzero(fid[1:] != fid[:-1]) + 1, [len(fid)]))
        values = pdf["value"].tolist()
        feeds = pdf["feed"].tolist()
        dts = pdf["dt"].tolist()
        lines = pdf["line_no"].to_numpy()
        out = []
        for s, e in zip(starts[:-1], starts[1:]):
            data = "\n".join(values[s:e]).encode("utf-8")
            if cur is not None and cur[0] == fid[s]:
                cur[3].update(b"\n" + data)
                cur[4] += len(data) + 1
            else:
                if cur is not None:
                    out.append((cur[1], cur[2], int(cur[0]), cur[4], cur[3].hexdigest()))
                cur = [fid[s], feeds[s], dts[s], hashlib.sha256(data), len(data), None]
            cur[5] = lines[e - 1]
        if out:
            yield pd.DataFrame(out, columns=["feed", "dt", "fetch_id", "length", "sha256"])
    if cur is not None:
        yield pd.DataFrame([(cur[1], cur[2], int(cur[0]), cur[4], cur[3].hexdigest())],
                           columns=["feed", "dt", "fetch_id", "length", "sha256"])


def raw_file_checksums(lines: DataFrame) -> DataFrame:
    """SHA-256 and byte length of each landed body (lines in order, LF-joined).

    A digest must see the bytes in order, so each body is hashed by one
    task: lines are hash-partitioned by fetch_id, sorted (spilling as needed)
    and streamed through an incremental hash in Arrow batches, which skips
    copies of a landed row.
    """
    ordered = (lines.select("feed", "dt", "fetch_id", "line_no", "value")
               .repartition("fetch_id").sortWithinPartitions("fetch_id", "line_no"))
    return ordered.mapInPandas(_hash_sorted_bodies, CHECKSUM_SCHEMA)


def snapshot_fingerprints(chosen: DataFrame, rejected: DataFrame, clean: DataFrame) -> DataFrame:
    """One order-independent fingerprint per accepted landing.

    Each clean row gets two 64-bit digests of (address, type, source_date);
    their sums with the row count are hashed. Sums are associative, so the
    aggregate combines partially before the shuffle and never holds a snapshot
    in memory. Lineage columns and record_hash are left out, so reruns of
    unchanged data match. An empty snapshot gets the fingerprint of (0, 0, 0).
    """
    a, b = row_digest_parts(F.col("address"), F.col("type"), F.col("source_date"))
    sums = (clean.groupBy("fetch_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(a).alias("sa"), F.sum(b).alias("sb")))
    accepted = chosen.join(rejected.select("fetch_id"), "fetch_id", "left_anti")
    joined = accepted.join(sums, "fetch_id", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return joined.select("feed", "dt", "fetch_id", rows.alias("rows"),
                         set_fingerprint(rows, F.col("sa"), F.col("sb")).alias("fingerprint"))


def latest_state(check_state: DataFrame) -> DataFrame:
    """The commit with the highest commit_seq per (feed, scope), values exactly as stored."""
    best = (check_state.groupBy("feed", "scope")
            .agg(F.max(F.struct("commit_seq", "fingerprint", "dt", "run_id")).alias("m")))
    return best.select("feed", "scope", "m.commit_seq", "m.fingerprint", "m.dt", "m.run_id")


def change_gate(day_fingerprints: DataFrame, check_state: DataFrame, scope: str = "clean",
                fingerprint_col: str = "fingerprint") -> DataFrame:
    """changed = the day's fingerprint differs, as exact text, from the latest stored one.

    A feed without stored state is changed; a null, empty, upper-case or
    newline-terminated stored value never matches.
    """
    prev = (latest_state(check_state).filter(F.col("scope") == scope)
            .select("feed", F.col("fingerprint").alias("previous")))
    out = day_fingerprints.join(prev, "feed", "left")
    same = F.coalesce(F.col(fingerprint_col) == F.col("previous"), F.lit(False))
    return out.withColumn("changed", ~same)


def new_commits(gate: DataFrame, check_state: DataFrame, ds: _dt.date, scope: str = "clean",
                fingerprint_col: str = "fingerprint") -> DataFrame:
    """State rows to append for the changed feeds of a gate.

    commit_seq continues after the table's largest value (one scalar read
    from the state table), numbering the changed feeds in name order, so every
    new commit is larger than all earlier ones and stays unique.
    """
    from pyspark.sql import Window
    top = check_state.agg(F.max("commit_seq")).first()[0] or 0
    order = Window.orderBy("feed")
    changed = gate.filter("changed")
    return changed.select(
        (F.lit(top) + F.row_number().over(order)).cast("bigint").alias("commit_seq"), "feed",
        F.col(fingerprint_col).alias("fingerprint"), F.lit(scope).alias("scope"),
        F.lit(ds).cast("date").alias("dt"), "run_id",
        F.current_timestamp().cast("timestamp_ntz").alias("committed_at"))


def commit_state(gate: DataFrame, check_state: DataFrame, ds: _dt.date, scope: str = "clean") -> DataFrame:
    """Latest state after appending the commits of the changed feeds of ``ds``."""
    cols = ["commit_seq", "feed", "fingerprint", "scope", "dt", "run_id", "committed_at"]
    appended = check_state.select(cols).unionByName(new_commits(gate, check_state, ds, scope).select(cols))
    return latest_state(appended)


ship_by_value(__name__)
