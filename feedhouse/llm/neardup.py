"""Find near-duplicate documents: min-max hashing proposes, the full word shingles decide.

A document is the set of its distinct runs of `words` words, A-Z lower-cased. Each random
permutation of all shingles yields two signature values, the smallest and the largest of
the set, so half the permutations do. Bands of BAND values name buckets; with BANDS bands,
two sets of similarity 0.8 miss each other about once in seven million times.

Documents with equal sets are one node. Linking every pair in a bucket would square the
large groups, and only the groups are wanted. So each node is first compared with the one
of its bucket neighbours that shares most buckets with others, the centre of its group,
and once more with the best one outside its component. Then what is left is compared in
full: all pairs of one bucket from different components. Small buckets name their pairs.
In large ones the sets travel along and are compared inside the join, which thus returns
links only, and which Spark splits where a bucket is hot. No link is lost on the way.

Defined cases: a null text and a text without words have an empty set, are linked with
nothing, and form a group alone; a text with fewer than `words` words is one shingle; a
null key comes last when a group's smallest key is chosen; repeated rows share a group; an
empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.frames import settled, spare
from feedhouse.llm.wordarrays import Words, blocks, mix, runs_hash
from feedhouse.operators.graph import smallest_linked
from feedhouse.shipping import ship_by_value

BANDS, BAND = 52, 6
LARGE = 64  # nodes in a bucket from which sets travel with it
_MULTIPLY = np.random.default_rng(11).integers(0, 2**31, BANDS * BAND // 2, np.uint32) * np.uint32(2) + np.uint32(1)
_WEIGH = np.random.default_rng(12).integers(0, 2**63, (BANDS, BAND), np.uint64) * np.uint64(2) + np.uint64(1)
SIGNATURE = "struct<n:long,digest:binary,bands:array<long>>"


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    found = Words(texts, lower=True)
    hashes, first = found.hashes(), found.first
    n = np.diff(first)
    count = np.where(n >= words, n - words + 1, np.minimum(n, 1))
    ends = np.cumsum(count)
    start = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[:-1] - (ends - count), count)
    runs = runs_hash(hashes, start, np.minimum(start + words, np.repeat(first[1:], count)))
    return [np.unique(runs[e - c:e]) for e, c in zip(ends, count, strict=True)]


def minmax_bands(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bucket names per set; all sets hold something."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    signature = np.empty((len(sets), BANDS * BAND), np.uint64)
    for k, factor in enumerate(_MULTIPLY):
        permuted = values * factor
        signature[:, 2 * k] = np.minimum.reduceat(permuted, first)
        signature[:, 2 * k + 1] = np.maximum.reduceat(permuted, first)
    return mix((signature.reshape(-1, BANDS, BAND) * _WEIGH).sum(axis=2, dtype=np.uint64)).view(np.int64)


def signer(words: int):
    """A column function text -> set size, digest of the set, bucket names."""
    @F.arrow_udf(SIGNATURE)
    def sign(texts: pa.Array) -> pa.Array:
        sizes, digests, bands = [], [], []
        for part in blocks(pa.record_batch([texts], ["text"]), "text"):
            sets = shingle_sets(part.column("text"), words)
            full = [s for s in sets if len(s)]
            rows = iter(minmax_bands(full) if full else [])
            for s in sets:
                sizes.append(len(s))
                two = np.array([mix(s).sum(dtype=np.uint64), mix(s * np.uint64(0xD6E8FEB86659FD93)).sum(dtype=np.uint64)])
                digests.append(two.tobytes())
                bands.append(next(rows) if len(s) else None)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["n", "digest", "bands"])

    return sign


def set_maker(words: int):
    """A column function text -> its distinct shingle hashes."""
    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        out = []
        for part in blocks(pa.record_batch([texts], ["text"]), "text"):
            out += [s.view(np.int64) for s in shingle_sets(part.column("text"), words)]
        return pa.array(out, pa.list_(pa.int64()))

    return shingles


def _alike(percent: int):
    """SQL for: sets x and y of sizes nx and ny share at least percent of their union."""
    return (f"100 * least(nx, ny) >= {percent} * greatest(nx, ny) and "
            f"{100 + percent} * size(array_intersect(x, y)) >= {percent} * (nx + ny)")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are alike."""
    x = sets.select(F.col("node").alias("a"), F.col("n").alias("nx"), F.col("shingles").alias("x"))
    y = sets.select(F.col("node").alias("b"), F.col("n").alias("ny"), F.col("shingles").alias("y"))
    return pairs.join(x, "a").join(y, "b").filter(_alike(percent)).select("a", "b")


def _central_pairs(members: DataFrame) -> DataFrame:
    """Each node with one neighbour from another component, the one that shares most buckets with others."""
    buckets = members.groupBy("bucket").agg(F.count("*").alias("together"))
    shared = members.join(buckets, "bucket").groupBy("node", "component").agg(F.sum("together").alias("weight"))
    rated = members.join(shared.drop("component"), "node")
    best = (rated.groupBy("bucket", "component").agg(F.max(F.struct("weight", "node")).alias("best")).groupBy("bucket")
            .agg(F.max(F.struct("best", "component")).alias("one"), F.min(F.struct("best", "component")).alias("other")))
    partner = F.when(F.col("one.component") != F.col("component"), F.col("one.best")).otherwise(F.col("other.best"))
    return (members.join(best, "bucket").groupBy("node").agg(F.max(partner).alias("partner"))
            .select(F.col("node").alias("a"), F.col("partner.node").alias("b")).filter("a != b"))


def _unsettled(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Members (bucket, node, component) of the buckets that several components share."""
    members = buckets.join(labels, "node")
    several = (members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                             F.count("*").alias("size")).filter("low != high"))
    return settled(members.join(several, "bucket").select("bucket", "node", "component", "size"), "neardup")


def _remaining_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All links between members of one bucket from different components."""
    left = members.filter(F.col("size") <= LARGE).select("bucket", F.col("node").alias("a"), F.col("component").alias("ca"))
    right = left.toDF("bucket", "b", "cb")
    pairs = left.join(right, "bucket").filter("a < b and ca != cb").select("a", "b").distinct()
    carried = members.filter(F.col("size") > LARGE).join(sets, "node")
    x = carried.select("bucket", F.col("node").alias("a"), F.col("component").alias("ca"), F.col("n").alias("nx"), F.col("shingles").alias("x"))
    y = carried.select("bucket", F.col("node").alias("b"), F.col("component").alias("cb"), F.col("n").alias("ny"), F.col("shingles").alias("y"))
    large = x.join(y, "bucket").filter(f"a < b and ca != cb and {_alike(percent)}").select("a", "b")
    return _verified(pairs, sets, percent).unionByName(large)


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The labels (node, component) once links have made one component of those that they connect.

    Only components and new links are followed, not all nodes and links again.
    """
    ends = links.join(labels.toDF("a", "ca"), "a").join(labels.toDF("b", "cb"), "b").select(F.col("ca").alias("a"), F.col("cb").alias("b"))
    return (labels.join(smallest_linked(ends).toDF("component", "smallest"), "component", "left")
            .select("node", F.coalesce("smallest", "component").alias("component")))


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80,
                rounds: int = 2) -> DataFrame:
    """One row per row of docs: key, n_shingles, text_digest (md5, null for null), group and group_key.

    Documents are linked if their shingle sets share at least `percent` of their union;
    group names all that links connect; group_key is the smallest key among them.
    """
    signed = settled(docs.select(F.col(key).alias("key"), F.unhex(F.md5(text)).alias("text_digest"),
                                 signer(words)(text).alias("s")).select("key", "text_digest", "s.*"), "neardup")
    nodes = settled(signed.filter("n > 0").groupBy("digest")
                    .agg(F.min("key").alias("least"), F.min("text_digest").alias("text_digest"), F.first("bands").alias("bands"))
                    .withColumn("node", F.monotonically_increasing_id()), "neardup")
    every = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = every.groupBy("bucket").agg(F.count("*").alias("many")).filter("many > 1").select("bucket")
    buckets = settled(every.join(shared, "bucket"), "neardup")
    wanted = settled(buckets.select("node").distinct().join(nodes.select("node", "text_digest"), "node"), "neardup")
    texts = docs.select(F.unhex(F.md5(text)).alias("text_digest"), F.col(text).alias("body")).dropDuplicates(["text_digest"])
    sets = settled(wanted.join(texts, "text_digest").select("node", set_maker(words)("body").alias("shingles"))
                   .withColumn("n", F.size("shingles")), "neardup")

    labels = wanted.select("node", F.col("node").alias("component"))
    for last in [False] * rounds + [True]:
        members = _unsettled(buckets, labels)
        found = _remaining_links(members, sets, percent) if last else _verified(_central_pairs(members), sets, percent)
        found = settled(found, "neardup")
        if not found.isEmpty():
            labels = settled(_joined(labels, found), "neardup")

    named = nodes.join(labels, "node", "left").select("digest", "least", F.coalesce("component", "node").alias("group"))
    least = named.groupBy("group").agg(F.min("least").alias("group_key"))
    groups = named.join(least, "group").select(F.col("digest").alias("of"), "group", "group_key")
    return (signed.join(groups, (signed["digest"] == groups["of"]) & (signed["n"] > 0), "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), "text_digest", "group",
                    F.when(F.col("n") > 0, F.col("group_key")).otherwise(F.col("key")).alias("group_key")))


def without_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The documents, of each group of near copies only the one with the smallest key.

    Documents without words all stay. If the chosen row occurs several times, one stays.
    """
    key_, digest, copies = spare(docs, "key", "digest", "copies")
    rows = (near_groups(docs, key, text, words, percent)
            .select("group", F.col(key).alias("key"), F.col("text_digest").alias("digest")))
    rows = settled(rows.groupBy("group", "key", "digest").agg(F.count("*").alias("copies")), "neardup")
    chosen = (rows.filter("group is not null").groupBy("group")
              .agg(F.min(F.struct(F.col("key").isNull().alias("last"), "key", "digest", "copies")).alias("best")).select("best.*"))
    wordless = rows.filter("group is null").withColumn("copies", F.lit(1).cast("long"))
    kept = settled(chosen.drop("last").unionByName(wordless.drop("group")).toDF(key_, f"{digest}_of", copies), "neardup")
    found = (docs.withColumn(digest, F.unhex(F.md5(text)))
             .join(kept, F.col(key).eqNullSafe(F.col(key_)) & F.col(digest).eqNullSafe(F.col(f"{digest}_of"))))
    return (found.filter(F.col(copies) == 1)
            .unionByName(found.filter(F.col(copies) > 1).dropDuplicates([key_, f"{digest}_of"])).select(*docs.columns))


def near_duplicate_groups(spark, root: str) -> DataFrame:
    """Group all documents by shared word pairs: doc_id, n_shingles, component_id (the group's smallest doc_id), kept."""
    groups = near_groups(spark.read.parquet(f"{root}/documents.parquet"), words=2)
    return groups.select("doc_id", "n_shingles", F.col("group_key").alias("component_id"),
                         F.col("doc_id").eqNullSafe(F.col("group_key")).alias("kept"))


ship_by_value(__name__)
