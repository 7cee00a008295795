"""Words of many texts at once, as flat arrays.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. These are single bytes in UTF-8, so words are found
and hashed on the bytes of a whole Arrow batch, without a Python object per word.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import chain
from types import ModuleType

import numpy as np
import pyarrow as pa

from feedhouse.shipping import ship_by_value

# Each byte of a block takes up to a few hundred in the arrays made from it.
BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2**64, and their inverses."""
    have = _tables.get(0)
    if have is None or len(have[0]) < n:
        size = max(n, 1 << 16)
        both = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        have = _tables[0] = (both[0], both[1])
    return have[0][:n], have[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values, so that any of their bits can be used as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each run values[start:end]; equal runs have equal hashes wherever they stand."""
    power, inverse = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:-1], dtype=np.uint64, out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batch with about `limit` bytes of text each; a longer text is a slice of its own."""
    if not batch.num_rows:
        return
    sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield batch.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text begins, with the end; null counts as empty."""
    texts = pa.compute.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return held, at - at[0]


class Words:
    """The words of some texts: where each begins and ends, and which belong to which text."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.data, at = text_bytes(texts)
        if lower:
            self.data = _LOWER[self.data]
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~_SPACE[self.data]
        begins = inside[1:] & ~inside[:-1]
        cut = at[(at > 0) & (at < len(self.data))]  # a text also ends the word before it
        begins[cut] = inside[cut + 1]
        ends = inside[:-1] & ~inside[1:]
        ends[cut] = inside[cut]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends)
        self.first = np.searchsorted(self.start, at)  # of each text, with the end

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return runs_hash(_CODES[self.data], self.start, self.end)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words, and the place of each word among them."""
        kept = np.zeros(len(self.data) + 1, np.int8)
        np.add.at(kept, self.start, 1)
        np.subtract.at(kept, self.end, 1)
        letters = self.data[np.cumsum(kept[:-1], dtype=np.int8).astype(bool)]
        offsets = np.zeros(len(self.start) + 1, np.int64)
        np.cumsum(self.end - self.start, out=offsets[1:])
        words = pa.Array.from_buffers(pa.large_string(), len(self.start), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        coded = words.dictionary_encode()
        return coded.dictionary, coded.indices.to_numpy()

    def join(self, keep: np.ndarray, text: int) -> bytes:
        """The kept words of one text, joined by one space."""
        a, b = self.first[text], self.first[text + 1]
        raw = self.data
        return b" ".join(raw[s:e].tobytes() for s, e in zip(self.start[a:b][keep], self.end[a:b][keep], strict=True))


def kept_in_worker(name: str, make, version: str = ""):
    """What make() returns, made once in each Python worker and then shared by all tasks it runs.

    Another version takes the place of the one kept under the same name.
    """
    store = sys.modules.setdefault("feedhouse_kept", ModuleType("feedhouse_kept"))
    if getattr(store, name, (None, None))[0] != version:
        setattr(store, name, (None, None))  # let go of the old one first
        setattr(store, name, (version, make()))
    return getattr(store, name)[1]


class PerWord:
    """Numbers that follow from each word alone, worked out once for equal words.

    compute: a list of words (bytes) -> one sequence of whole numbers for each. At most
    `most` words are remembered at a time, so memory stays bounded whatever the texts hold.
    """

    def __init__(self, compute, most: int = 600_000):
        self.compute, self.most = compute, most
        self.forget()

    def forget(self) -> None:
        self.place: dict[int, int] = {}
        self.flat, self.first, self.used = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int64), 0

    def numbers(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of new words, one after the other, and how many each word has."""
        learned = self.compute(words)
        count = np.fromiter(map(len, learned), np.int64, len(words))
        return np.fromiter(chain.from_iterable(learned), np.int32, count.sum()), count

    def _learn(self, hashes: list[int], words: list[bytes]) -> None:
        flat, count = self.numbers(words)
        k, ends = len(self.place), self.used + np.cumsum(count)
        while k + len(hashes) >= len(self.first):
            self.first = np.concatenate([self.first, np.zeros_like(self.first)])
        while ends[-1] > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        self.flat[self.used:ends[-1]] = flat
        self.first[k + 1:k + 1 + len(hashes)], self.used = ends, int(ends[-1])
        self.place.update(zip(hashes, range(k, k + len(hashes)), strict=True))

    def _places(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The places of the distinct words among those remembered, and which of them each word is."""
        coded = pa.array(words.hashes()).dictionary_encode()
        keys, which = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        if len(self.place) > self.most:
            self.forget()
        new = [i for i, h in enumerate(keys) if h not in self.place]
        if new:
            at = np.empty(len(keys), np.int64)
            at[which] = np.arange(len(which))
            data, start, end = words.data, words.start[at[new]], words.end[at[new]]
            self._learn([keys[i] for i in new], [data[a:b].tobytes() for a, b in zip(start, end, strict=True)])
        return np.array([self.place[h] for h in keys], np.int64), which

    def __call__(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words, one after the other, and how many each word has."""
        if not len(words.start):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        places, which = self._places(words)
        known = places[which]
        begin, count = self.first[known], self.first[known + 1] - self.first[known]
        ends = np.cumsum(count)
        return self.flat[np.arange(ends[-1]) + np.repeat(begin - (ends - count), count)], count

    def totals(self, words: Words, size: int) -> np.ndarray:
        """How often each number occurs over all words, for the numbers below size or more."""
        if not len(words.start):
            return np.zeros(size, np.int64)
        places, which = self._places(words)
        begin, count = self.first[places], self.first[places + 1] - self.first[places]
        ends = np.cumsum(count)
        numbers = self.flat[np.arange(ends[-1]) + np.repeat(begin - (ends - count), count)]
        return np.bincount(numbers, np.repeat(np.bincount(which), count), size).astype(np.int64)


ship_by_value(__name__)
