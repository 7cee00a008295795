"""Mine collocations: phrases whose words stand together more often than their parts suggest.

Only the longest windows are counted. Each word leads one window of `longest` columns, the
word and those that follow it in its piece of text, padded with 0 at the piece's end. A
shorter phrase occurs once for each window that begins with it, so Spark's ROLLUP over the
columns sums the counts of all phrases from one table.

Words are counted first. They are named by hashes of language and word, so that windows are
short rows of numbers; should two words share a hash, others are tried. No phrase occurs more
often than its words, so a window ends before a word that is too rare. Which words are
frequent is told by a table of BITS bits, of the same size for every corpus: words that share
a bit only cost time. Tasks count equal windows before they exchange them, and then windows
too rare to be phrases give up their last words before the ROLLUP.

Defined cases: a null text is empty; a null language is `und`; a text without words counts
for nothing; repeated rows count each time; an empty table gives no rows.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.llm.byteruns import byte_set, runs_of
from feedhouse.llm.frames import settled
from feedhouse.llm.wordarrays import _LOWER, blocks, mix, runs_hash, text_bytes
from feedhouse.shipping import ship_by_value

BREAK = byte_set(*[(ord(c), ord(c)) for c in ".,;:!?"], (0x0A, 0x0D))
SPACE = byte_set((0x20, 0x20), (0x09, 0x09))
BLOCK_BYTES = 1 << 20  # of text taken at once; the arrays made from it are many times its size
BITS = 1 << 26


class Pieces:
    """The words of some texts, A-Z lower-cased, named by hashes, and the piece of text that each stands in."""

    def __init__(self, batch: pa.RecordBatch, seed: int):
        codes = np.random.default_rng(seed).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        tongues, tongue = text_bytes(batch.column("lang"))
        tongue = runs_hash(codes[tongues], tongue[:-1], tongue[1:])
        data, at = text_bytes(batch.column("text"))
        self.data = _LOWER[data]
        self.start, self.end, first = runs_of(~(BREAK | SPACE)[data], at)
        self.owner = np.repeat(np.arange(batch.num_rows, dtype=np.int32), np.diff(first))
        self.piece = np.cumsum(BREAK[data], dtype=np.int32)[self.start] + self.owner
        self.word = np.maximum(mix(runs_hash(codes[self.data], self.start, self.end) + mix(tongue)[self.owner]), np.uint64(1))


def each_block(df: DataFrame, schema: str, make) -> DataFrame:
    """What make(batch) returns as columns, for blocks of texts."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches):
        for batch in batches:
            for part in blocks(batch, "text", BLOCK_BYTES):
                yield pa.RecordBatch.from_arrays(make(part), names)

    return df.mapInArrow(run, schema)


def word_table(texts: DataFrame, seed: int) -> DataFrame:
    """All words: id (their hash), low and high (the first and last word with that hash: lang, word), n."""
    def distinct(batch: pa.RecordBatch) -> list[pa.Array]:
        found = Pieces(batch, seed)
        ids, one, n = np.unique(found.word, return_index=True, return_counts=True)
        words = [found.data[a:b].tobytes().decode() for a, b in zip(found.start[one], found.end[one], strict=True)]
        return [pa.array(ids.view(np.int64)), batch.column("lang").take(pa.array(found.owner[one])), pa.array(words, pa.string()), pa.array(n)]

    return (each_block(texts, "id long, lang string, word string, n long", distinct).groupBy("id")
            .agg(F.min(F.struct("lang", "word")).alias("low"), F.max(F.struct("lang", "word")).alias("high"), F.sum("n").alias("n")))


def frequent_bits(words: DataFrame, least: int) -> np.ndarray:
    """A packed table with a bit for every word that occurs `least` times."""
    place = F.pmod("id", F.lit(BITS)) + 1  # Spark's bitmaps number their bits from 1
    maps = (words.filter(F.col("n") >= least).groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    table = np.zeros(BITS // 8, np.uint8)
    for row in maps:
        table[(row.bucket - 1) * len(row.bits):row.bucket * len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return table


def windows(texts: DataFrame, heads: list[str], seed: int, frequent: np.ndarray) -> DataFrame:
    """Counted windows of word ids, one column for each of heads, and n; several rows may hold one window."""
    def distinct(batch: pa.RecordBatch) -> list[pa.Array]:
        found = Pieces(batch, seed)
        bit = found.word.view(np.int64) % BITS
        known = np.flatnonzero(frequent[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
        names, rank = np.unique(found.word[known], return_inverse=True)
        place = np.zeros((len(heads), len(known)), np.int32)  # of each window's words among names, from 1; 0 is padding
        place[:1] = rank + 1
        for k in range(1, min(len(heads), len(known))):
            joined = (known[k:] == known[:-k] + k) & (found.piece[known[k:]] == found.piece[known[:-k]])
            place[k, :-k] = np.where(joined, place[0, k:], 0)
        code, most = np.zeros(len(known), np.int64), 1
        for row in place:
            if most * (len(names) + 1) >= 2**62:
                different, code = np.unique(code, return_inverse=True)
                most = len(different)
            code, most = code * (len(names) + 1) + row, most * (len(names) + 1)
        _, one, n = np.unique(code, return_index=True, return_counts=True)
        names = np.concatenate([[0], names.view(np.int64)])
        return [*[pa.array(names[row[one]]) for row in place], pa.array(n)]

    return each_block(texts, ", ".join(f"{c} long" for c in [*heads, "n"]), distinct)


def phrase_counts(rows: DataFrame, heads: list[str], least: int) -> DataFrame:
    """Occurrences of every phrase that has `least`: words (ids), f."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(parts, *heads[:2]).groupBy(*heads).agg(F.sum("n").alias("n"))
    for k in range(len(heads), 1, -1):
        if k < len(heads):
            rows = rows.withColumn("all", F.sum("n").over(Window.partitionBy(*heads[:k])))
        rare = F.col("n" if k == len(heads) else "all") < least
        rows = (rows.select(*heads[:k - 1], *[F.when(rare, 0).otherwise(F.col(h)).alias(h) for h in heads[k - 1:]], "n")
                .groupBy(*heads).agg(F.sum("n").alias("n")))
    words = F.array_compact(F.array(*heads))  # columns that the ROLLUP has summed over are null
    return (rows.rollup(*heads).agg(F.sum("n").alias("f")).select(words.alias("words"), "f")
            .filter((F.col("f") >= least) & (F.size("words") > 0)).filter(F.element_at("words", -1) != 0))


def scored(counts: DataFrame, absorbed: int) -> DataFrame:
    """The phrases of several words that no longer one absorbs: words, a, l, r, score (see collocations)."""
    found = counts.filter(F.size("words") > 1).withColumnRenamed("f", "a")
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("left"),
                       F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    cuts = cuts.join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right")
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    cuts = cuts.withColumns({"above": exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"), "below": exact["l"] * exact["r"]})
    weakest = (cuts.withColumn("score", F.expr("above div below")).groupBy("words", "a")
               .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = (found.filter(F.size("words") > 2).withColumn("size", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
             .withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
             .groupBy(F.slice("words", F.col("at"), F.col("size")).alias("words")).agg(F.max("a").alias("around")))
    return (weakest.join(inner, "words", "left").filter(f"around is null or 100 * around < {absorbed} * a")
            .select("words", "a", "cut.l", "cut.r", "cut.score"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3, least: int = 10,
                 absorbed: int = 50) -> DataFrame:
    """Phrases of 2 to `longest` words that occur `least` times: lang, phrase, a, l, r, n, score.

    a counts the phrase, l and r the two parts of its weakest cut, n all words of the language;
    score is a * a / (l * r) in millionths. Left out are phrases inside a longer one that
    makes up `absorbed` percent of their occurrences.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    for seed in count():
        words = settled(word_table(texts, seed), "collocations")
        if words.filter("low != high").isEmpty():
            break
    heads = [f"w{k + 1}" for k in range(longest)]
    counts = settled(phrase_counts(windows(texts, heads, seed, frequent_bits(words, least)), heads, least), "collocations")
    named = scored(counts, absorbed)
    known = words.filter(F.col("n") >= least)
    for k in range(longest):
        name = known.select(F.col("id").alias(f"id{k}"), F.col("low.word").alias(f"word{k}"), *[F.col("low.lang")][k:])
        named = named.join(name, F.get("words", F.lit(k)) == F.col(f"id{k}"), "left")
    total = words.groupBy(F.col("low.lang").alias("lang")).agg(F.sum("n").alias("n"))
    return (named.withColumn("phrase", F.concat_ws(" ", *[f"word{k}" for k in range(longest)])).join(total, "lang")
            .select("lang", "phrase", "a", "l", "r", "n", "score"))


def top_collocations(spark, root: str, top: int = 2000) -> DataFrame:
    """The strongest phrases of two or three words in each language: lang, rank, phrase, a, l, r, n, score."""
    found = collocations(spark.read.parquet(f"{root}/documents.parquet"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


ship_by_value(__name__)
