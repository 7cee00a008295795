"""Group spelling variants: words that one inserted, deleted or replaced letter turns into each other.

All words are stored in one trie, whose edges are a table: each node names the letters to the
next node where words part or end. A search is a frontier of states (word, position, node)
that a join with the edges moves on, level by level. A word's own path is known, so it starts
at the nodes where other words leave it: there one letter is replaced or left out, and from
then on the letters must match until a word ends. Inserted letters are found from the other side.

Two words one letter apart share at least half of their letters before or after it. The trie
therefore holds each word forwards and backwards, and edits start in the far half only: few
words pass there, while near the root a node would meet all words. The edges of a node that
many words pass are dealt to several tasks.

Spark judges a table by its files. The words' files are small, but each word becomes many
beginnings, edges and states, too many to collect in the driver and broadcast. All joins
therefore ask for a sort-merge join.

Defined cases: a null text has no words; repeated rows count each time; ties go to the word
that comes first in code-point order; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from feedhouse.llm.byteruns import byte_set, runs_of, spread
from feedhouse.llm.frames import settled
from feedhouse.llm.wordarrays import _CODES, _LOWER, blocks, runs_hash, text_bytes
from feedhouse.shipping import ship_by_value

ASCII_LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A))
LATIN = 0xC3  # first of the two bytes of U+00C0 to U+00FF, and of no other character
PASSING = 5000  # words for which one task keeps a node's edges
BLOCK_BYTES = 1 << 20  # of text taken at once; the arrays made from it are many times its size


def letters(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to A-Z, a-z or U+00C0 to U+00FF."""
    inside = ASCII_LETTERS[data] | (data == LATIN)
    inside[1:] |= data[:-1] == LATIN
    return inside


def runs_counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of letters in each block of texts, A-Z lower-cased, and how often they occur there: word, n."""
    for batch in batches:
        for part in blocks(batch, "text", BLOCK_BYTES):
            data, at = text_bytes(part.column("text"))
            inside = letters(data)
            start, end, _ = runs_of(inside, at)
            offsets = np.concatenate([[0], np.cumsum(end - start)])
            words = pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[inside]])])
            found = words.value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")], ["word", "n"])


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each run of letters occurs, A-Z lower-cased: word, n."""
    counted = docs.select(F.col(text).alias("text")).mapInArrow(runs_counted, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


@F.arrow_udf(ArrayType(StructType().add("at", IntegerType()).add("node", LongType())))
def far_nodes(texts: pa.Array) -> pa.Array:
    """The beginnings of each text that hold its first character and half of the others, named by a hash."""
    data, at = text_bytes(texts)
    start = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.searchsorted(start, at)
    size = np.diff(first)
    least = (size - 1) // 2 + 1
    many = size - least + 1
    ends = np.append(start, len(data))[spread(first[:-1] + least, many)]
    node = runs_hash(_CODES[data], np.repeat(at[:-1], many), ends).view(np.int64)
    rows = pa.StructArray.from_arrays([pa.array(spread(least, many).astype(np.int32)), pa.array(node)], ["at", "node"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(many)]).astype(np.int32)), rows)


def trie(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes on each word's own path, and the edges between nodes, of words forwards (>) and backwards (<)."""
    texts = words.select(F.explode(F.array(F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word")))).alias("text"))
    begun = (texts.select("text", F.explode(far_nodes("text")).alias("begun")).select("text", "begun.*")
             .withColumn("next", F.substring("text", F.col("at") + 1, F.lit(1))))
    parted = (begun.groupBy("node").agg(F.min("next").alias("low"), F.max("next").alias("high"), F.count("*").alias("passing"))
              .filter("low = '' or low < high").select("node", (F.col("low") == "").alias("ends"), "passing"))
    paths = settled(begun.drop("next").join(parted.hint("merge"), "node").groupBy("text")
                    .agg(F.sort_array(F.collect_list(F.struct("at", "node", "ends", "passing"))).alias("path")), "spellings")
    steps = F.transform(F.sequence(F.lit(2), F.size("path")), lambda i: F.struct(
        F.element_at("path", i - 1).alias("a"), F.element_at("path", i).alias("b")))
    edges = (paths.filter(F.size("path") > 1).select("text", F.explode(steps).alias("s"))
             .select(F.col("s.a.node").alias("node"), F.col("s.a.passing").alias("passing"), F.col("s.b.node").alias("child"),
                     F.substring("text", F.col("s.a.at") + 1, F.col("s.b.at") - F.col("s.a.at")).alias("label"),
                     F.when(F.col("s.b.at") == F.length("text"), F.col("text")).alias("found"))
             .groupBy("node", "passing", "child", "label").agg(F.max("found").alias("found")))
    return paths, settled(edges.withColumn("mark", F.left("label", F.lit(1))), "spellings")


def edited(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """States (text, at, child, found) after one letter of the text was replaced or left out."""
    shares = lambda: F.ceil(F.col("passing") / PASSING).cast("int")
    own = (paths.select("text", F.explode("path").alias("p")).select("text", "p.at", "p.node", "p.passing")
           .filter(F.col("at") < F.length("text")).withColumn("share", F.pmod(F.hash("text"), shares())).drop("passing"))
    dealt = edges.withColumn("share", F.explode(F.sequence(F.lit(0), shares() - 1)))
    rest, size = F.substring("text", F.col("at") + 2, F.length("label")), F.length("label")
    replaced = F.when(F.substring("label", F.lit(2), size) == F.left(rest, size - 1), F.col("at") + size)
    left_out = F.when(F.col("label") == rest, F.col("at") + size + 1)
    return (own.join(dealt.hint("merge"), ["node", "share"]).filter(F.substring("text", F.col("at") + 1, F.lit(1)) != F.col("mark"))
            .withColumn("at", F.explode(F.array_compact(F.array(replaced, left_out)))).select("text", "at", "child", "found"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words one letter apart, in both orders: word, near."""
    paths, edges = trie(words)
    shorter = (paths.select("text", F.explode("path").alias("p")).filter(F.col("p.ends") & (F.col("p.at") == F.length("text") - 1))
               .select("text", F.left("text", F.length("text") - 1).alias("found")))
    states, pairs = settled(edited(paths, edges), "spellings"), shorter
    while not states.isEmpty():
        pairs = pairs.unionByName(states.filter((F.col("at") == F.length("text")) & F.col("found").isNotNull()).select("text", "found"))
        open_ = (states.filter(F.col("at") < F.length("text"))
                 .select("text", "at", F.col("child").alias("node"), F.substring("text", F.col("at") + 1, F.lit(1)).alias("mark")))
        states = settled(open_.join(edges.select("node", "mark", "label", "child", "found").hint("merge"), ["node", "mark"])
                         .filter(F.substring("text", F.col("at") + 1, F.length("label")) == F.col("label"))
                         .select("text", (F.col("at") + F.length("label")).alias("at"), "child", "found"), "spellings")
    word = lambda c: F.when(F.col(c).startswith(">"), F.substring(c, 2, 2**31 - 1)).otherwise(F.reverse(F.substring(c, 2, 2**31 - 1)))
    one = pairs.select(word("text").alias("word"), word("found").alias("near"))
    return one.unionByName(one.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def followed(forms: DataFrame, ratio: int) -> DataFrame:
    """The last word that is reached from each word by following forms: word, root.

    Each form is `ratio` times as frequent, so no way has more than 63 / log2(ratio) steps;
    every round doubles the steps taken.
    """
    links = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(63 / math.log2(ratio)))):
        links = settled(links, "spellings")
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return links


def variants(counts: DataFrame, ratio: int = 5) -> DataFrame:
    """Name for each word its more frequent form: word, form, root, n, n_near, form_n.

    The form is the most frequent word one letter away, if it is at least `ratio` times as
    frequent; root is where following forms ends. counts holds distinct words and their n.
    """
    near = near_words(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge"), "near")
    best = settled(near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
                   .select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.rank")).alias("form_n")), "spellings")
    judged = counts.select("word", "n").join(best.hint("merge"), "word", "left")
    frequent = F.col("form_n") >= ratio * F.col("n")
    judged = settled(judged.select("word", F.when(frequent, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                   F.when(frequent, F.col("form_n")).alias("form_n")), "spellings")
    return (judged.join(followed(judged.filter("form is not null"), ratio).hint("merge"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_variants(docs: DataFrame, text: str = "text", letters: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """Variants among the words of all documents that have at least `letters` letters and occur `least` times."""
    words = word_counts(docs, text).filter((F.length("word") >= letters) & (F.col("n") >= least))
    return variants(settled(words, "spellings"), ratio)


ship_by_value(__name__)
