"""Mix sources to target weights by repeating and thinning documents.

Every source gets a share of the corpus by its weight, but at most `limit` times
its own size; what a capped source leaves over goes to the others by weight. A
source's rate is its target over its size. A document is emitted floor(rate)
times, and once more if a hash of its key and the seed, as a number from 0 to 1,
is below the rate's fraction. The choice depends on the key alone, so reruns and
retried tasks agree, and documents are never moved to one place to be drawn.

Defined cases: a null text has size 0; null is a source of its own, ordered last;
a source without words has target 0; repeated rows are drawn alike; an empty table
gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.llm.frames import settled, spare

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, source: str = "source", size: str = "size",
                   weights: Sequence[float] = (1, 2, 3), limit: float = 3.0) -> DataFrame:
    """One row per source: source, source_size, target.

    Weights go to the sources in code point order, starting over when they run out.
    The targets add up to the size of all sources. Capped sources are those whose
    limit per weight is below what the others get per weight. Sorted by that ratio, the
    share per weight rises while sources before are capped, and falls from then on, so
    its largest value is the right one. The windows without a key see one row per source.
    """
    totals = sized.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = totals.select(
        "source", "source_size",
        F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)).alias("weight"),
        (F.col("source_size") * F.lit(float(limit))).alias("most"))
    by_ratio = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    shared = F.max("level").over(everything)
    return (weighted.withColumn("level", level)
            .select("source", "source_size", F.least("most", shared * F.col("weight")).alias("target")))


def copies(key: Column, rate: Column, seed: int = 0) -> Column:
    """How often a document is emitted: floor(rate), and once more with the fraction as probability."""
    draw = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / F.lit(float(2**53))
    whole = F.floor(rate)
    return (whole + (draw < rate - whole).cast("long")).cast("int")


def mixture(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
            weights: Sequence[float] = (1, 2, 3), limit: float = 3.0, seed: int = 0) -> DataFrame:
    """Per document: key, size, source_size, target (both of its source) and copies."""
    sized = settled(docs.select(F.col(key).alias("key"), F.col(source).alias("of"), word_count(F.col(text)).alias("size")),
                    "mixing")
    targets = settled(source_targets(sized, "of", "size", weights, limit), "mixing")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return (sized.join(targets, sized["of"].eqNullSafe(targets["source"]))
            .select(F.col("key").alias(key), "size", "source_size", "target", copies(F.col("key"), rate, seed).alias("copies")))


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                    weights: Sequence[float] = (1, 2, 3), limit: float = 3.0, seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as it is drawn, with all of its columns.

    Only one small row per source joins the documents, so texts aren't shuffled.
    """
    sized = docs.select(F.col(source).alias("of"), word_count(F.col(text)).alias("size"))
    of, rate, n = spare(docs, "of", "rate", "n")
    targets = settled(source_targets(sized, "of", "size", weights, limit)
                      .select(F.col("source").alias(of), F.try_divide("target", "source_size").alias(rate)), "mixing")
    return (docs.join(targets, docs[source].eqNullSafe(targets[of]))
            .withColumn(n, F.explode(F.array_repeat(F.lit(1), copies(F.col(key), F.coalesce(rate, F.lit(0.0)), seed))))
            .select(*[docs[c] for c in docs.columns]))


def mix_by_weight(spark, root: str) -> DataFrame:
    """Mix all documents: doc_id, size, source_size, target, taken (words the mix takes, repeats counted)."""
    drawn = mixture(spark.read.parquet(f"{root}/documents.parquet"))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
