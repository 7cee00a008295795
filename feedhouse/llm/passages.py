"""Remove passages that repeat an earlier document or an earlier place of the same one.

A window is `length` consecutive words. All words covered by a window that also starts
earlier are removed; earlier is a smaller key, or the same key and an earlier word.

Counting every window of a corpus is what this avoids. COVER is a difference cover: for
any two places in texts there is a step below PERIOD that takes both to places whose
remainder modulo PERIOD is in COVER. So if only the short runs of words at such places are
hashed, the anchors, any two equal windows share one. Windows around anchors that occur
more than once are the only candidates; they are hashed in full and compared with the
first document that holds them. Anchors and windows in a large share of all documents are
counted before they are shuffled, and no pairs are formed.

Defined cases: a null text has no words; null keys come last; rows that share a key, or
have none, don't count as earlier than each other, so repeated rows are treated alike; a text with fewer
than `length` words is kept whole; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.frames import settled
from feedhouse.llm.wordarrays import Words, blocks, runs_hash
from feedhouse.shipping import ship_by_value

PERIOD, COVER = 13, (0, 1, 3, 9)
_COVERED = np.isin(np.arange(PERIOD), COVER)
RESULT = "struct<n_words:long,n_removed:long,kept_sha256:string,kept:string>"
STRETCHES = "array<struct<first:int,after:int>>"


def runs_at(words: Words, length: int, aligned: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the runs of `length` words, where in its text each starts, and where each text's begin.

    aligned: only runs that start at places of the difference cover.
    """
    n = np.diff(words.first)
    count = np.maximum(n - length + 1, 0)
    ends = np.cumsum(count)
    text = np.repeat(np.arange(len(n)), count)
    place = np.arange(len(text)) - (ends - count)[text]
    if aligned:
        keep = _COVERED[place % PERIOD]
        text, place = text[keep], place[keep]
    start = words.first[text] + place
    return (runs_hash(words.hashes(), start, start + length).view(np.int64), place,
            np.searchsorted(text, np.arange(len(n) + 1)))


def split(values: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    return np.split(values, first[1:-1]) if len(first) > 1 else []


def anchors_of(length: int):
    """A column function text -> its anchors, each at most twice; texts shorter than a window have none."""
    short = length - PERIOD + 1

    @F.arrow_udf("array<long>")
    def anchors(texts: pa.Array) -> pa.Array:
        out = []
        for part in blocks(pa.record_batch([texts], ["text"]), "text"):
            words = Words(part.column("text"))
            hashes, _, first = runs_at(words, short, aligned=True)
            for own, n in zip(split(hashes, first), np.diff(words.first), strict=True):
                found, times = np.unique(own if n >= length else own[:0], return_counts=True)
                out.append(np.concatenate([found, found[times > 1]]))
        return pa.array(out, pa.list_(pa.int64()))

    return anchors


def stretches_of(length: int):
    """A column function (text, repeated anchors) -> where the windows start that hold one of them, as (first, after)."""
    short = length - PERIOD + 1

    @F.arrow_udf(STRETCHES)
    def stretches(texts: pa.Array, marks: pa.Array) -> pa.Array:
        out, done = [], 0
        for part in blocks(pa.record_batch([texts], ["text"]), "text"):
            words = Words(part.column("text"))
            hashes, place, first = runs_at(words, short, aligned=True)
            for i, (own, where, n) in enumerate(zip(split(hashes, first), split(place, first), np.diff(words.first), strict=True)):
                hit = where[np.isin(own, marks[done + i].values.to_numpy())]
                near = np.zeros(max(0, n - length + 1) + 1, np.int64)
                np.add.at(near, np.clip(hit - PERIOD + 1, 0, len(near) - 1), 1)
                np.subtract.at(near, np.clip(hit + 1, 0, len(near) - 1), 1)
                turns = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(near[:-1]) > 0, [0]]).astype(np.int8)))
                out.append([{"first": a, "after": b} for a, b in turns.reshape(-1, 2).tolist()])
            done += part.num_rows
        return pa.array(out, pa.list_(pa.struct([("first", pa.int32()), ("after", pa.int32())])))

    return stretches


def windows_of(length: int):
    """A column function (text, stretches) -> the distinct windows that start in them."""
    @F.arrow_udf("array<long>")
    def windows(texts: pa.Array, stretches: pa.Array) -> pa.Array:
        out, done = [], 0
        for part in blocks(pa.record_batch([texts], ["text"]), "text"):
            hashes, _, first = runs_at(Words(part.column("text")), length)
            for own, parts in zip(split(hashes, first), stretches.slice(done, part.num_rows).to_pylist(), strict=True):
                out.append(np.unique(np.concatenate([own[:0], *[own[p["first"]:p["after"]] for p in parts]])))
            done += part.num_rows
        return pa.array(out, pa.list_(pa.int64()))

    return windows


def joined(words: Words, keep: np.ndarray) -> list[memoryview]:
    """The kept words of each text, joined by one space."""
    start, size = words.start[keep], words.end[keep] - words.start[keep] + 1
    ends = np.cumsum(size)
    padded = np.append(words.data, np.uint8(32))
    out = padded[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)]
    out[ends - 1] = 32
    first = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(keep)])[words.first]]
    return [out[a:max(a, b - 1)].data for a, b in zip(first[:-1], first[1:], strict=True)]


def remover(length: int, texts_too: bool):
    """A column function (text, windows that stand in an earlier document) -> n_words, n_removed, kept_sha256 and,
    if asked for, the kept text. Windows that repeat an earlier place of the text itself go as well."""
    @F.arrow_udf(RESULT)
    def remove(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        total, gone, digest, kept, done = [], [], [], [], 0
        for part in blocks(pa.record_batch([texts], ["text"]), "text"):
            words = Words(part.column("text"))
            covered = np.zeros(len(words.start) + 1, np.int64)
            hashes, _, first = runs_at(words, length)
            for i, own in enumerate(split(hashes, first)):
                if len(own):
                    again = np.ones(len(own), bool)
                    again[np.unique(own, return_index=True)[1]] = False
                    wanted = repeated[done + i]
                    if wanted.is_valid and len(wanted.values):
                        again |= np.isin(own, wanted.values.to_numpy())
                    place = words.first[i] + np.flatnonzero(again)
                    np.add.at(covered, place, 1)
                    np.subtract.at(covered, place + length, 1)
            keep = np.cumsum(covered[:-1]) == 0
            total += np.diff(words.first).tolist()
            gone += np.diff(np.concatenate([[0], np.cumsum(~keep)])[words.first]).tolist()
            texts_left = joined(words, keep)
            digest += [hashlib.sha256(t).hexdigest() for t in texts_left]
            kept += [bytes(t).decode() if texts_too else None for t in texts_left]
            done += part.num_rows
        return pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(digest, pa.string()),
                                           pa.array(kept, pa.string())], ["n_words", "n_removed", "kept_sha256", "kept"])

    return remove


def _earlier_elsewhere(candidates: DataFrame, length: int) -> DataFrame:
    """Per key the windows that stand in a document with a smaller key: rank, windows."""
    windows = candidates.select("rank", F.explode(windows_of(length)("text", "stretches")).alias("window"))
    first = windows.groupBy("window").agg(F.min("rank").alias("first"), F.max("rank").alias("last")).filter("first < last")
    return (windows.join(first.drop("last"), "window").filter("rank > first")
            .groupBy("rank").agg(F.collect_list("window").alias("windows")))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 20, texts: bool = True) -> DataFrame:
    """One row per row of docs: key, n_words, n_removed, kept_sha256, and kept, what is left of the text.

    length must be larger than PERIOD. Without texts, kept is null.
    """
    rank: Column = F.coalesce(F.col(key).cast("long"), F.lit(2**63 - 1))
    rows = docs.select(F.col(key).alias("key"), rank.alias("rank"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    digest = F.unhex(F.md5("text")).alias("digest")
    # A whole text that stands in an earlier document holds nothing new: its windows need no search.
    named = settled(rows.select("rank", digest).distinct(), "passages")
    original = named.groupBy("digest").agg(F.min("rank").alias("first"))
    later_copies = settled(named.join(original, "digest").filter("rank > first").select("rank", "digest"), "passages")

    anchors = rows.select("rank", F.explode(anchors_of(length)("text")).alias("anchor"))
    repeated = anchors.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    marks = settled(anchors.join(repeated, "anchor").groupBy("rank").agg(F.collect_set("anchor").alias("anchors")), "passages")
    copied = later_copies.groupBy("rank").agg(F.collect_set("digest").alias("copied"))
    candidates = settled(rows.select("rank", "text", digest).join(marks.join(copied, "rank", "left"), "rank")
                         .filter(~F.coalesce(F.array_contains("copied", F.col("digest")), F.lit(False)))
                         .select("rank", "digest", "text", stretches_of(length)("text", "anchors").alias("stretches"))
                         .filter(F.size("stretches") > 0), "passages")
    elsewhere = settled(_earlier_elsewhere(candidates, length), "passages")
    remove = remover(length, texts)
    changed = (candidates.select("rank", "digest", "text").join(elsewhere, "rank")
               .select("rank", "digest", remove("text", "windows").alias("changed")).dropDuplicates(["rank", "digest"])
               .unionByName(later_copies.withColumn("changed", F.lit(None).cast(RESULT)))
               .select(F.col("rank").alias("rank_"), F.col("digest").alias("digest_"), "changed"))
    plain = rows.select("key", "rank", digest, remove("text", F.lit(None).cast("array<long>")).alias("plain"))
    nothing = F.struct(F.col("plain.n_words").alias("n_words"), F.col("plain.n_words").alias("n_removed"),
                       F.sha2(F.lit(""), 256).alias("kept_sha256"), F.lit("" if texts else None).cast("string").alias("kept"))
    copied = F.col("rank_").isNotNull() & F.col("changed").isNull() & (F.col("plain.n_words") >= length)
    return (plain.join(changed, (F.col("rank") == F.col("rank_")) & (F.col("digest") == F.col("digest_")), "left")
            .select(F.col("key").alias(key), F.when(copied, nothing).otherwise(F.coalesce("changed", "plain")).alias("r"))
            .select(key, "r.*"))


def repeated_passages(spark, root: str) -> DataFrame:
    """Remove repeated passages of 20 words from all documents: doc_id, n_words, n_removed, kept_sha256."""
    return without_repeats(spark.read.parquet(f"{root}/documents.parquet"), texts=False).drop("kept")


ship_by_value(__name__)
