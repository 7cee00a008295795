"""Fingerprint documents so that texts a few edits apart differ in few bits.

A randomised edit embedding: a walk over a text repeats each character or steps on, as
random bits decide that depend on the step and the character but are the same for all
texts. After an insertion or deletion two walks soon fall into step again, so the edit
distance of the texts becomes a Hamming distance of what the walks read. A text is walked
in one go, however long it is, so that walks which have fallen into step stay so.

A walk over n characters takes 2 n steps. Of these, BITS are sampled from each range of
steps that begins at a power of two, and each gives one bit. So a fingerprint grows with
the logarithm of the length, and texts of different length can be compared where both
have steps. Likeness is 1 for equal texts and near 0 for unrelated ones.

To find near copies, runs of sampled bits name bands. A document is compared with those
before it that share a band, and is a copy of the earliest that is alike. Documents of a
band are compared where they meet, so that only links leave the task, and the documents of
a crowded band meet in blocks of bounded size.

Defined cases: a null text is empty; an empty text is like another empty text only; null
keys come last; rows that repeat a key follow each other in the order of their texts'
hashes; a single document is followed by itself; texts of less than 24 characters are
copies of equal ones only; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from feedhouse.llm.frames import settled, with_successors
from feedhouse.shipping import ship_by_value

PERIOD, BITS, BAND = 16384, 64, 48
CROWD = 16384  # documents of a band that meet in one block
BLOCK_CHARS, FEW = 8 << 20, 64
_tables: dict[str, np.ndarray] = {}
_rows: list[bytes] = []
_ranges: dict[int, list[int]] = {}


def range_start(k: int) -> int:
    return BITS << k - 1 if k else 0


def samples(k: int) -> list[int]:
    """The sampled steps of the k-th range, in order."""
    if k not in _ranges:
        low, high = range_start(k), range_start(k + 1)
        chosen = np.arange(low, high) if high - low == BITS else np.random.default_rng(100 + k).integers(low, high, BITS)
        _ranges[k] = sorted(chosen.tolist())
    return _ranges[k]


def random_bits() -> tuple[np.ndarray, np.ndarray]:
    """Whether to move on after reading a symbol at a step (never past symbol 0, the end), and a bit for each symbol.

    Both start over after PERIOD steps.
    """
    if not _tables:
        rng = np.random.default_rng(21)
        moves = rng.integers(0, 2, (PERIOD, 256), np.int8)
        moves[:, 0] = 0
        _tables["moves"], _tables["bits"] = moves, rng.integers(0, 2, (PERIOD, 256), np.uint64)
    return _tables["moves"], _tables["bits"]


def places_read(data: bytes, at: int, step: int, reads: list[int]) -> Iterator[int]:
    """Walk on alone from a place and step; yields the place at each step of reads, which rise."""
    if not _rows:
        _rows.extend(row.tobytes() for row in random_bits()[0])
    for read in reads:
        while step < read:
            low = step % PERIOD
            rows = _rows[low:low + read - step]
            for row in rows:
                at += row[data[at]]
            step += len(rows)
        yield at


def fingerprints(texts: list[str]) -> list[str]:
    """Length and sampled bits of each text, in hexadecimal digits.

    Texts are walked side by side, and the FEW longest on their own once the others have ended.
    """
    moves, bit = random_bits()
    size = np.array([len(t) for t in texts], np.int64)
    ranges = [next(k for k in range(99) if range_start(k) >= 2 * n) for n in size.tolist()]
    found = np.zeros((len(texts), max(ranges, default=0)), np.uint64)
    symbols = (np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32) % 255 + 1).astype(np.uint8)
    data = np.insert(symbols, np.cumsum(size), 0)  # an end after each text
    text = np.argsort(-size, kind="stable")
    at, steps = (np.cumsum(size) - size + np.arange(len(texts)))[text], 2 * size[text]

    reads: dict[int, list[tuple[int, int]]] = {}
    for k in range(found.shape[1]):
        for i, step in enumerate(samples(k)):
            reads.setdefault(step, []).append((k, i))
    together = int(steps[FEW]) if len(texts) > FEW else 0
    active = np.searchsorted(-steps, -np.arange(together), "left")  # how many still walk at each step
    for step in range(together):
        here = at[:active[step]]
        seen = data[here]
        for k, i in reads.get(step, ()):
            found[text[:len(here)], k] |= bit[step % PERIOD][seen] << np.uint64(i)
        here += moves[step % PERIOD][seen]

    symbols, later = data.tobytes(), sorted(step for step in reads if step >= together)
    for t, place, end in zip(text[:FEW].tolist(), at[:FEW].tolist(), steps[:FEW].tolist()):
        own = later[:bisect_left(later, end)]
        for step, place in zip(own, places_read(symbols, place, together, own)):
            for k, i in reads[step]:
                found[t, k] |= bit[step % PERIOD, symbols[place]] << np.uint64(i)
    return [f"{n:x}-" + "".join(f"{b:016x}" for b in row[:k]) for n, k, row in zip(size.tolist(), ranges, found.tolist(), strict=True)]


def likeness(a: str, b: str) -> float:
    """From 0 to 1: how much of the longer walk two fingerprints agree on, beyond chance."""
    if a == b:
        return 1.0
    (size_a, _, bits_a), (size_b, _, bits_b) = a.partition("-"), b.partition("-")
    short, long = sorted((2 * int(size_a, 16), 2 * int(size_b, 16)))
    lost = 0.0
    for k in range(99):
        low = range_start(k)
        if low >= long:
            break
        both, one = bisect_left(samples(k), short), bisect_left(samples(k), long)
        differ = 0
        if both:
            differ = (int(bits_a[16 * k:16 * k + 16], 16) ^ int(bits_b[16 * k:16 * k + 16], 16)) & (1 << both) - 1
            differ = differ.bit_count()
        lost += (min(range_start(k + 1), long) - low) * ((differ + 0.5 * (one - both)) / one if one else 0.5)
    return max(0.0, 1 - 2 * lost / long)


@F.arrow_udf(BinaryType())
def packed(texts: pa.Array) -> pa.Array:
    """Compressed texts, as they are exchanged whole."""
    import zstandard

    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([pack(t.encode()) for t in texts.to_pylist()], pa.binary())


def _described(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    keys, texts = zip(*rows, strict=True)
    edited = [t[:len(t) - len(t) // 2] + after[:len(t) // 2] for t, after in zip(texts, texts[1:])]
    prints, changed = fingerprints(list(texts)), fingerprints(edited)
    columns = [pa.array(keys[:-1], pa.int64()), [len(t) for t in texts[:-1]], [hashlib.sha256(e.encode()).hexdigest() for e in edited],
               prints[:-1], changed, [likeness(a, b) for a, b in zip(prints, changed)], [likeness(a, b) for a, b in zip(prints, prints[1:])]]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


def fingerprinted(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of docs: key, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.

    In the edited text the second half of the document is replaced by as much of the next document's beginning.
    """
    names = [key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    last = 2**63 - 1

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress
        held, size, ended = [], 0, False
        for batch in batches:
            for k, text_, after in zip(batch.column("key"), batch.column("text"), batch.column("after"), strict=True):
                if ended:
                    continue
                ended = after.as_py()
                held.append((None if k.as_py() == last else k.as_py(), unpack(text_.as_py()).decode()))
                size += len(held[-1][1])
                if len(held) > 1 and (ended or size >= BLOCK_CHARS):
                    yield _described(held, names)
                    held, size = held[-1:], len(held[-1][1])

    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(last)).alias("key"), packed(whole).alias("text"), F.xxhash64(whole).alias("hash"))
    return with_successors(rows, "key", "part", "after", "hash").select("key", "text", "after").mapInArrow(
        describe, f"`{key}` long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double")


@F.arrow_udf(ArrayType(LongType()))
def bands(values: pa.Array) -> pa.Array:
    """Names for runs of BAND sampled bits, in about the last five ranges of steps."""
    out = []
    for value in values.to_pylist():
        size, _, digits = value.partition("-")
        steps, words = 2 * int(size, 16), [int(digits[i:i + 16], 16) for i in range(0, len(digits), 16)]
        last = len(words) - 1
        filled = BITS * last + bisect_left(samples(last), steps) if words else 0
        bits = sum(word << BITS * k for k, word in enumerate(words))
        starts = range(-(-BITS * max(0, last - 4) // BAND) * BAND, filled - BAND + 1, BAND)
        out.append([i << BAND | bits >> i & (1 << BAND) - 1 for i in starts])
    return pa.array(out, pa.list_(pa.int64()))


class Prints:
    """Fingerprints side by side, to compare one with many."""

    def __init__(self, values: list[str]):
        sizes, digits = zip(*(v.split("-") for v in values), strict=True)
        n = max(len(d) for d in digits) // 16
        self.steps = np.array([2 * int(s, 16) for s in sizes])
        self.words = np.frombuffer(bytes.fromhex("".join(d.ljust(16 * n, "0") for d in digits)), ">u8").reshape(-1, n).astype(np.uint64)
        self.filled = np.stack([np.searchsorted(samples(k), self.steps) for k in range(n)], axis=1)
        self.low, self.high = (np.array([range_start(k + i) for k in range(n)]) for i in (0, 1))
        self.first_bits = np.array([(1 << i) - 1 for i in range(BITS + 1)], np.uint64)

    def likeness(self, one: int, many: np.ndarray) -> np.ndarray:
        """The likeness of one text to many others, as the function of this name gives it for two."""
        both, either = np.minimum(self.filled[one], self.filled[many]), np.maximum(self.filled[one], self.filled[many])
        differ = np.bitwise_count((self.words[one] ^ self.words[many]) & self.first_bits[both])
        long = np.maximum(self.steps[one], self.steps[many])
        span = np.maximum(np.minimum(self.high, long[:, None]) - self.low, 0)
        share = np.where(either > 0, (differ + 0.5 * (either - both)) / np.maximum(either, 1), 0.5)
        return np.maximum(0, 1 - 2 * (span * share).sum(axis=1) / long)


def links(values: list[str], block: np.ndarray, alike: float) -> Iterator[tuple[int, int]]:
    """Pairs (later, earliest before it that is alike). Texts of different blocks are compared, or all if there is one block."""
    prints, seeking, single = Prints(values), np.arange(len(values)), len(np.unique(block)) == 1
    for i in range(len(values) - 1):
        seeking = seeking[seeking > i]
        if not len(seeking):
            return
        met = seeking if single else seeking[block[seeking] != block[i]]
        found = met[prints.likeness(i, met) >= alike]
        yield from ((later, i) for later in found.tolist())
        if len(found):
            seeking = np.setdiff1d(seeking, found, assume_unique=True)


def linked(alike: float):
    """A function for mapInArrow: links among rows (band, meeting, block, least, hash, own) that come in this order by meeting."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: list[tuple]) -> pa.RecordBatch:
            pairs = list(links([r[5] for r in rows], np.array([r[2] for r in rows]), alike)) if len(rows) > 1 else []
            columns = [[rows[pair[side]][c] for pair in pairs] for side in (0, 1) for c in (3, 4)]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["least", "hash", "earlier_least", "earlier_hash"])

        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and row[:2] != held[0][:2]:
                    yield found(held)
                    held = []
                held.append(row)
        yield found(held)

    return link


def with_copies(prints: DataFrame, key: str = "doc_id", fingerprint: str = "fingerprint", alike: float = 0.8) -> DataFrame:
    """The fingerprinted documents with copy_of: the smallest key, below their own, found alike; null if there is none.

    Equal fingerprints are compared once. The documents of a band are dealt into blocks of
    about CROWD, and each two blocks meet in a task, so that every two documents do.
    """
    last = F.lit(2**63 - 1)
    distinct = settled(prints.groupBy(F.col(fingerprint).alias("own")).agg(F.coalesce(F.min(key), last).alias("least"))
                       .select("least", F.xxhash64("own").alias("hash"), "own"), "editprints")
    placed = settled(distinct.select("least", "hash", F.explode(bands("own")).alias("band")), "editprints")
    shared = placed.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / CROWD).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    meeting = (placed.join(shared, "band").join(distinct, ["least", "hash"]).withColumn("blocks", blocks)
               .withColumn("block", F.pmod("hash", "blocks").cast("int")).withColumn("other", other)
               .select("band", (F.least("block", "other") * F.col("blocks").cast("long") + F.greatest("block", "other")).alias("meeting"),
                       "block", "least", "hash", "own"))
    pairs = (meeting.repartition("band", "meeting").sortWithinPartitions("band", "meeting", "least", "hash")
             .mapInArrow(linked(float(alike)), "least long, hash long, earlier_least long, earlier_hash long"))
    earliest = pairs.groupBy("least", "hash").agg(F.min(F.struct("earlier_least", "earlier_hash"))["earlier_least"].alias("earlier"))
    known = distinct.join(earliest, ["least", "hash"], "left").select("own", F.coalesce("earlier", "least").alias("copy"))
    return (prints.join(known, prints[fingerprint] == known["own"])
            .select(*[prints[c] for c in prints.columns], F.when(F.coalesce(prints[key], last) > F.col("copy"), F.col("copy")).alias("copy_of")))


def copies(prints: DataFrame, key: str = "doc_id", fingerprint: str = "fingerprint", alike: float = 0.8) -> DataFrame:
    """The near copies among fingerprinted documents: key and copy_of, the smallest key found alike."""
    return with_copies(prints, key, fingerprint, alike).filter("copy_of is not null").select(key, "copy_of")


def document_fingerprints(spark, root: str) -> DataFrame:
    """Fingerprint all documents, compare each with its edited text and the next document, and name what it is a near copy of."""
    return with_copies(settled(fingerprinted(spark.read.parquet(f"{root}/documents.parquet")), "editprints"))


ship_by_value(__name__)
