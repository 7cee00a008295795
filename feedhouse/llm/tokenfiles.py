"""Write token ids to binary files with compact document boundaries, and read them back.

Documents go to files in ascending key order, one file per partition. A file holds the
ids of its documents one after the other, then two sorted lists in Elias-Fano form: where
each document ends, and the documents' keys. A list of n numbers up to u takes about
2 + log2(u / n) bits a number: the low bits are packed as they are, the high bits are
written in unary. A sample of every 256th one in the unary part lets a reader find any
document by looking at a few bytes, without a table of 64-bit offsets.

A file is written by one task under a name of its own; the table of files is written last
and names those of the attempts that counted. A task that runs again leaves at worst a
file that nothing refers to.

With tokenizers that drop white space and never join words across it, texts are encoded
word by word, and equal words once. That gives the ids of the whole text. New words go to
the tokenizer many at a time, as one text with a mark between them. All other tokenizers get
whole texts.

Defined cases: a null text is empty and has only the end id; null keys come first; repeated
rows are written as often as they occur; an empty table gives no files.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.llm.frames import cut_points, part_of, settled
from feedhouse.llm.wordarrays import PerWord, Words, blocks, kept_in_worker
from feedhouse.session import fresh_dir
from feedhouse.shipping import ship_by_value

MAGIC = b"ids+ef01"
SAMPLE = 256
REMEMBERED = 1_500_000  # words whose ids a worker keeps, about 300 MB
TOGETHER = 1000  # new words encoded as one text
MARK = "\x01"  # stands between them
HEAD = "<QQB"  # numbers, bytes of the unary part, low bits
TAIL = "<QQQqQB8s"  # ids, documents, bytes of the list of ends, least key, null keys, bytes per id, magic


def pack_sorted(values: np.ndarray) -> bytes:
    """Elias-Fano form of numbers from 0 that never fall."""
    n = len(values)
    values = values.astype(np.uint64)
    low = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
    ones = (values >> np.uint64(low)).astype(np.int64) + np.arange(n)
    unary = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
    unary[ones] = 1
    bits = ((values[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    high = np.packbits(unary, bitorder="little").tobytes()
    return struct.pack(HEAD, n, len(high), low) + ones[::SAMPLE].astype("<u4").tobytes() + high + np.packbits(bits, bitorder="little").tobytes()


class SortedList:
    """Reads the form that pack_sorted writes."""

    def __init__(self, data: bytes):
        self.n, size, self.low = struct.unpack_from(HEAD, data)
        samples = -(-self.n // SAMPLE)
        self.samples = np.frombuffer(data, "<u4", samples, struct.calcsize(HEAD))
        self.high = np.frombuffer(data, np.uint8, size, struct.calcsize(HEAD) + 4 * samples)
        self.rest = np.frombuffer(data, np.uint8, -1, struct.calcsize(HEAD) + 4 * samples + size)

    def __getitem__(self, i: int) -> int:
        """The i-th number, from the bytes around it."""
        at = int(self.samples[i // SAMPLE])
        missing, byte = i % SAMPLE + 1, at // 8
        held = int(self.high[byte]) >> at % 8 << at % 8
        while held.bit_count() < missing:
            missing -= held.bit_count()
            byte += 1
            held = int(self.high[byte])
        for _ in range(missing - 1):
            held &= held - 1
        one = byte * 8 + (held & -held).bit_length() - 1
        first = i * self.low
        piece = int.from_bytes(self.rest[first // 8:(first + self.low + 7) // 8].tobytes(), "little") >> first % 8
        return one - i << self.low | piece & (1 << self.low) - 1

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        bits = np.unpackbits(self.rest, count=self.n * self.low, bitorder="little").reshape(self.n, self.low).astype(np.uint64)
        low = (bits << np.arange(self.low, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return ((ones - np.arange(self.n)).astype(np.uint64) << np.uint64(self.low)) | low


class TokenFile:
    """One file: its documents' keys and ids."""

    def __init__(self, handle):
        """handle: a seekable binary file; only the lists are read at once."""
        self.handle = handle
        size = handle.seek(0, 2)
        handle.seek(size - struct.calcsize(TAIL))
        self.n_ids, self.n, ends, self.least, self.nulls, self.width, magic = struct.unpack(TAIL, handle.read(struct.calcsize(TAIL)))
        if magic != MAGIC:
            raise ValueError("not a token file")
        handle.seek(self.n_ids * self.width)
        lists = handle.read(size - struct.calcsize(TAIL) - self.n_ids * self.width)
        self.ends, self.keys = SortedList(lists[:ends]), SortedList(lists[ends:])

    def key(self, i: int) -> int | None:
        return None if i < self.nulls else self.keys[i - self.nulls] + self.least

    def ids(self, i: int, last: int | None = None) -> np.ndarray:
        """The ids of document i, or of the documents from i to last."""
        start, end = (self.ends[i - 1] if i else 0), self.ends[i if last is None else last]
        self.handle.seek(start * self.width)
        return np.frombuffer(self.handle.read((end - start) * self.width), f"<u{self.width}")


def drops_space(encode) -> bool:
    """Whether a text's ids are those of its words, one after the other."""
    text = " a  house\nof\tWords ,\r\n and 12 more \x0b\x0c"
    return encode([text])[0] == [i for ids in encode(text.split()) for i in ids]


class WordIds(PerWord):
    """The ids of each word, for tokenizers that drop white space.

    Where the mark's id turns up among those of the words, they are encoded one by one.
    """

    def __init__(self, encode):
        super().__init__(lambda words: encode([w.decode() for w in words]), most=REMEMBERED)
        self.encode, mark = encode, encode([MARK])[0]
        self.mark = mark[0] if len(mark) == 1 else -1

    def numbers(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        parts = [words[i:i + TOGETHER] for i in range(0, len(words), TOGETHER)]
        texts = [f" {MARK} ".encode().join(part).decode() for part in parts]
        found = [self._parted(part, np.array(ids, np.int32)) for part, ids in zip(parts, self.encode(texts), strict=True)]
        return np.concatenate([ids for ids, _ in found]), np.concatenate([count for _, count in found])

    def _parted(self, words: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = np.flatnonzero(ids == self.mark)
        if len(marks) != len(words) - 1:
            return super().numbers(words)
        return np.delete(ids, marks), np.diff(marks, prepend=-1, append=len(ids)) - 1


def text_encoder(tokenizer: str, end_id: int):
    """A function from texts to ids with end_id after each text, and the number of ids of each text."""
    def learner():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(tokenizer)
        listed = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
        return listed, WordIds(listed) if drops_space(listed) else None

    whole, per_word = kept_in_worker(f"words_{zlib.crc32(tokenizer.encode()):x}", learner)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if per_word is None:
            found = [[*ids, end_id] for ids in whole([t or "" for t in texts.to_pylist()])]
            return np.array([i for ids in found for i in ids], np.int32), np.array([len(ids) for ids in found], np.int64)
        words = Words(texts)
        ids, count = per_word(words)
        before = np.concatenate([[0], np.cumsum(count)])[words.first]
        return np.insert(ids, before[1:], end_id), np.diff(before) + 1

    return encode


def file_writer(folder: str, tokenizer: str, end_id: int, width: int):
    """A function for mapInArrow: writes the rows (key, text, part) of one partition, in order, and returns what it wrote."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        encode, counts, keys, part, out = text_encoder(tokenizer, end_id), [], [], None, None
        for batch in batches:
            for rows in blocks(batch, "text"):
                if out is None:
                    part = rows.column("part")[0].as_py()
                    store, root = fs.FileSystem.from_uri(folder)
                    store.create_dir(root, recursive=True)
                    name = f"{part:06d}-{uuid.uuid4().hex}.ids"
                    out = store.open_output_stream(f"{root}/{name}")
                ids, count = encode(rows.column("text"))
                out.write(ids.astype(f"<u{width}").tobytes())
                counts.append(count)
                keys.append(rows.column("key"))
        if out is None:
            return
        every = pa.chunked_array(keys)
        known = every.drop_null().to_numpy()
        least = int(known[0]) if len(known) else 0
        ends = np.cumsum(np.concatenate(counts))
        packed = pack_sorted(ends)
        out.write(packed + pack_sorted(known.view(np.uint64) - np.uint64(least % 2**64)))
        out.write(struct.pack(TAIL, int(ends[-1]), len(ends), len(packed), least, every.null_count, width, MAGIC))
        out.close()
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "name": [name], "n_ids": [int(ends[-1])], "n_docs": [len(ends)]})

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Encode all texts into files below folder, and return one row per file: part, name, n_ids, n_docs, start.

    start counts the ids of all files before. tokenizer is the path of a tokenizers file.
    """
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer)
    width = 2 if max(model.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    cuts = cut_points(docs, key)
    placed = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), part_of(cuts)(F.col(key).cast("long")).alias("part"))
    files = settled(placed.repartitionById(len(cuts) + 1, "part").sortWithinPartitions("key")
                    .mapInArrow(file_writer(folder, model.to_str(), end_id, width), "part int, name string, n_ids long, n_docs long"),
                    "tokenfiles")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """One row per document in the files: key, start (ids of all documents before it), n_tokens, ids_crc32."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch.column("name").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with store.open_input_file(f"{root}/{name}") as handle:
                    file = TokenFile(handle)
                    ends = file.ends.all().astype(np.int64)
                    keys = [None] * file.nulls + (file.keys.all() + np.uint64(file.least % 2**64)).view(np.int64).tolist()
                    first = 0
                    while first < file.n:  # about 4 million ids at a time
                        begin = int(ends[first - 1]) if first else 0
                        last = max(first, int(np.searchsorted(ends, begin + (4 << 20), "right")) - 1)
                        ids = file.ids(first, last).astype("<u4").view(np.uint8).data
                        edges = np.concatenate([[begin], ends[first:last + 1]])
                        yield pa.RecordBatch.from_pydict({
                            key: pa.array(keys[first:last + 1], pa.int64()), "start": edges[:-1] + start, "n_tokens": np.diff(edges),
                            "ids_crc32": [zlib.crc32(ids[4 * (a - begin):4 * (b - begin)]) for a, b in zip(edges[:-1], edges[1:], strict=True)]})
                        first = last + 1

    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (files.select("name", "start").repartition(parts, "name")
            .mapInArrow(read, f"`{key}` long, start long, n_tokens long, ids_crc32 long"))


def document_tokens(spark, root: str) -> DataFrame:
    """Encode all documents into token files and read them back: doc_id, start, n_tokens, ids_crc32."""
    folder = fresh_dir(spark, "tokenfiles")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(spark.read.parquet(f"{root}/documents.parquet"), folder, tokenizer), folder)


ship_by_value(__name__)
