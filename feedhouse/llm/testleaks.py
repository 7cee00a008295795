"""Find passages of test sets in training documents with Wu-Manber multi-pattern search.

Texts are sequences of words: runs of digits, letters and characters beyond ASCII, A-Z
lower-cased. Every `window` consecutive words of a test item are one pattern; an item with
fewer words is one pattern whole. The shift table tells for each block of words how far the
search may jump, because no pattern ends before. Where it may not jump, the bucket of the
block's hash names the patterns that end in it, and their letters are compared with the
text's. Many stretches of the texts are searched side by side.

The tables travel with the tasks. They hold at most about `item_bytes` of test items; more
items are searched in further passes over the documents, so memory stays bounded.

Defined cases: a null or empty text has no words, hits nothing, and as an item is never
found; items that share an id count as one; an item without an id marks words, but is not
listed; without items nothing is hit; repeated documents are judged alike; an empty table
gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.byteruns import byte_set, runs_of, spread
from feedhouse.llm.frames import settled, spare
from feedhouse.llm.wordarrays import _CODES, _LOWER, blocks, mix, runs_hash, text_bytes
from feedhouse.shipping import ship_by_value

WORD = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
STRETCH = 512  # words between the starts of two searches
LEAK = "struct<n_words:long,spans:array<struct<first:long,end:long>>,items:array<string>>"
_WEIGHTS = np.random.default_rng(41).integers(0, 2**63, 1 << 10, np.uint64) * np.uint64(2) + np.uint64(1)


class Text:
    """The words of some texts, with their letters one after the other."""

    def __init__(self, texts: pa.Array):
        data, at = text_bytes(texts)
        data = _LOWER[data]
        inside = WORD[data]
        start, end, self.first = runs_of(inside, at)
        self.length = end - start
        self.hashes = runs_hash(_CODES[data], start, end)
        self.letters = data[inside]
        self.begin = np.concatenate([[0], np.cumsum(self.length)])


class Patterns:
    """Search tables of all patterns with the same number of words."""

    def __init__(self, items: Text, first: np.ndarray, owner: np.ndarray, size: int):
        """first: each pattern's first word in items; owner: the number of its item."""
        self.size, self.block = size, min(2, size)
        letters = [items.letters[items.begin[f]:items.begin[f + size]].tobytes() + items.length[f:f + size].tobytes() for f in first]
        distinct: dict[bytes, int] = {}
        which = np.array([distinct.setdefault(x, len(distinct)) for x in letters])
        one = np.zeros(len(distinct), np.int64)
        one[which] = first
        self.bits = max(16, int(np.ceil(np.log2(len(one) * size + 1))) + 3)
        keys = self.keys(items, one + size - 1)
        order = np.argsort(keys)
        self.sorted, one = keys[order], one[order]
        self.length = items.length[one[:, None] + np.arange(size)]
        self.letters = items.letters[spread(items.begin[one], self.length.sum(axis=1))]
        self.begin = np.concatenate([[0], np.cumsum(self.length.sum(axis=1))])
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.owned = np.unique(np.column_stack([place[which], owner]), axis=0)
        self.shift = np.full(1 << self.bits, size - self.block + 1, np.min_scalar_type(size))
        for back in range(size - self.block, -1, -1):
            self.shift[self.slots(items, one + size - 1 - back)] = back

    def slots(self, text: Text, last: np.ndarray) -> np.ndarray:
        """The place in the shift table of the block that ends with word `last`."""
        code = text.hashes[last] * _WEIGHTS[0]
        if self.block == 2:
            code = code + text.hashes[last - 1] * _WEIGHTS[1]
        return (code >> np.uint64(64 - self.bits)).astype(np.int64)

    def keys(self, text: Text, last: np.ndarray) -> np.ndarray:
        """Block bucket in the upper bits, a hash of the whole pattern below."""
        whole = np.zeros(len(last), np.uint64)
        for back in range(self.size):
            whole += text.hashes[last - back] * _WEIGHTS[back % len(_WEIGHTS)]
        return (self.slots(text, last).astype(np.uint64) << np.uint64(64 - self.bits)) | (mix(whole) >> np.uint64(self.bits))

    def ends(self, text: Text) -> np.ndarray:
        """Last words of the places where a pattern may end: those the shift table does not rule out."""
        n = len(text.hashes)
        at = np.arange(self.size - 1, n, STRETCH)
        stop, found = np.minimum(at + STRETCH, n), []
        while len(at):
            step = self.shift[self.slots(text, at)]
            found.append(at[step == 0])
            at = at + np.maximum(step, 1)
            live = at < stop
            at, stop = at[live], stop[live]
        return np.concatenate(found) if found else at

    def search(self, text: Text) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences: the first word of each, and the number of its pattern."""
        last = self.ends(text)
        last = last[np.searchsorted(text.first, last, "right") == np.searchsorted(text.first, last - self.size + 1, "right")]
        keys = self.keys(text, last)
        low, high = np.searchsorted(self.sorted, keys), np.searchsorted(self.sorted, keys, "right")
        starts, patterns = [], []
        while len(last := last[low < high]):
            low, high = low[low < high], high[low < high]
            same = self.equal(text, last - self.size + 1, low)
            starts.append(last[same] - self.size + 1)
            patterns.append(low[same])
            low = low + 1
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *starts]), np.concatenate([none, *patterns])

    def equal(self, text: Text, first: np.ndarray, pattern: np.ndarray) -> np.ndarray:
        """Whether the words from `first` on have the pattern's lengths and letters."""
        same = (text.length[first[:, None] + np.arange(self.size)] == self.length[pattern]).all(axis=1)
        likely = np.flatnonzero(same)
        count = self.begin[pattern[likely] + 1] - self.begin[pattern[likely]]
        if len(likely):
            letters = text.letters[spread(text.begin[first[likely]], count)] == self.letters[spread(self.begin[pattern[likely]], count)]
            same[likely] = np.logical_and.reduceat(letters, np.cumsum(count) - count)
        return same


class ItemPatterns:
    """Patterns of all lengths, and the ids of the items they come from."""

    def __init__(self, ids: list[str | None], texts: pa.Array, window: int):
        self.names = sorted({i for i in ids if i is not None})
        number = {name: k for k, name in enumerate(self.names)} | {None: -1}
        words = Text(texts)
        count = np.diff(words.first)
        sizes = np.minimum(count, window)
        owner = np.array([number[i] for i in ids], np.int64)
        self.groups = []
        for size in np.unique(sizes[sizes > 0]):
            of = np.flatnonzero(sizes == size)
            several = count[of] - size + 1
            self.groups.append(Patterns(words, spread(words.first[of], several), np.repeat(owner[of], several), int(size)))

    def search(self, texts: pa.Array, earlier: list) -> list[dict]:
        """For each text its number of words, the spans of words inside an item's pattern, and the items found.

        `earlier` holds each text's result from other items, or None; its spans are joined with the new ones.
        """
        text = Text(texts)
        change = np.zeros(len(text.hashes) + 1, np.int64)
        found = [np.zeros((0, 2), np.int64)]
        for group in self.groups:
            first, pattern = group.search(text)
            np.add.at(change, first, 1)
            np.subtract.at(change, first + group.size, 1)
            owner = np.searchsorted(text.first, first, "right") - 1
            low, high = np.searchsorted(group.owned[:, 0], pattern), np.searchsorted(group.owned[:, 0], pattern, "right")
            found.append(np.column_stack([np.repeat(owner, high - low), group.owned[spread(low, high - low), 1]]))
        for i, before in enumerate(earlier):
            for span in before["spans"] if before else []:
                change[text.first[i] + span["first"]] += 1
                change[text.first[i] + span["end"]] -= 1
        start, end, span = runs_of(np.cumsum(change[:-1]) > 0, text.first)
        pairs = np.unique(np.concatenate(found), axis=0)
        pairs = pairs[pairs[:, 1] >= 0]
        item = np.searchsorted(pairs[:, 0], np.arange(len(texts) + 1))
        out = []
        for i, before in enumerate(earlier):
            names = [self.names[k] for k in pairs[item[i]:item[i + 1], 1]]
            if before and before["items"]:
                names = sorted({*names, *before["items"]})
            base = text.first[i]
            spans = [{"first": a - base, "end": b - base} for a, b in
                     zip(start[span[i]:span[i + 1]].tolist(), end[span[i]:span[i + 1]].tolist(), strict=True)]
            out.append({"n_words": int(text.first[i + 1] - base), "spans": spans, "items": names})
        return out


def searcher(items: ItemPatterns):
    """A column function (text, earlier result or null) -> LEAK."""
    @F.arrow_udf(LEAK)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = []
        for part in blocks(pa.record_batch([texts, earlier], ["text", "earlier"]), "text", 4 << 20):
            rows += items.search(part.column("text"), part.column("earlier").to_pylist())
        span = pa.struct([("first", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]))

    return search


def with_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
               window: int = 10, out: str = "leak", item_bytes: int = 16 << 20) -> DataFrame:
    """The documents with column out: n_words, spans of leaked words (end exclusive), items found (sorted)."""
    tests = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).filter("text is not null")
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // item_bytes))
    for k in range(passes):
        chosen = tests.filter(F.pmod(F.xxhash64("text", "id"), F.lit(passes)) == k).toArrow()
        search = searcher(ItemPatterns(chosen.column("id").to_pylist(), chosen.column("text").combine_chunks(), window))
        docs = (settled(docs, "testleaks") if k else docs).withColumn(out, search(text, F.col(out) if k else F.lit(None).cast(LEAK)))
    return docs


def without_leaks(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents in which no passage of an item occurs."""
    leak, = spare(docs, "leak")
    return with_leaks(docs, items, text, out=leak, **options).filter(F.size(F.col(leak)["spans"]) == 0).drop(leak)


def benchmark_leaks(spark, root: str) -> DataFrame:
    """Judge every document by the benchmark's items: doc_id, n_words, n_hit, n_items, items_sha256, contaminated."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = with_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet")).select("doc_id", "leak.*")
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


ship_by_value(__name__)
