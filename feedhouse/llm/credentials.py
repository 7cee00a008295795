"""Find secrets in documents, and tell live credentials from widely copied examples.

Patterns propose candidates in the whole text. A secret that works belongs to one
owner, while the sample keys of manuals and tutorials turn up everywhere, so the
hashes of all candidates are counted over the whole corpus by distinct owner and
repository. A candidate is live if fewer than `widespread` owners hold it and it
isn't a placeholder of a few repeated characters. Spans of the kinds in BASE are
reported in any case, those of the kinds in TELLTALE only when live.

Hashes leave the scanning tasks instead of the secrets themselves. A value held in a
large share of all documents is one row per task before the shuffle.

Defined cases: a null text is empty; a null owner or repository counts as one more;
repeated rows are reported alike; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, StructField, StructType

from feedhouse.llm.frames import settled, spare
from feedhouse.shipping import ship_by_value

# By kind: the pattern, the group that holds the secret, and its least length.
BASE = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
TELLTALE = {
    "issued": (re.compile(r"(?:gh[opsur]_|github_pat_|glpat-|xox[abeprs]-|[rs]k_live_|AIza|eyJ)[A-Za-z0-9_.-]+"), 0, 24),
    "login": (re.compile(r"://[^\s:/@]+:([^\s:/@]+)@"), 1, 8),
    "private": (re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+)"), 1, 64),
}
KINDS = [*BASE, *TELLTALE]
# Texts without any of these hold no candidate.
HINT = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{16}|gh[opsur]_|github_pat_|glpat-|xox[abeprs]-|[rs]k_live_|AIza|eyJ|://[^\s:/@]+:[^\s:/@]+@|PRIVATE KEY-----"
MARK = "[secret]"
SPAN = StructType([*[StructField(c, IntegerType()) for c in ("start", "kind", "end", "secret_start", "secret_end")],
                   StructField("value", BinaryType()), StructField("varied", BooleanType())])


def spans_of(text: str) -> list[dict]:
    """All candidates in a text, in code points: leftmost and not overlapping within a kind."""
    found = []
    for kind, name in enumerate(KINDS):
        pattern, group, least = (BASE | TELLTALE)[name]
        for m in pattern.finditer(text):
            secret = m[group]
            if len(secret) >= least:
                found.append({"start": m.start(), "kind": kind, "end": m.end(), "secret_start": m.start(group),
                              "secret_end": m.end(group), "value": hashlib.blake2b(secret.encode(), digest_size=16).digest(),
                              "varied": len(set(secret)) >= 6})
    return sorted(found, key=lambda s: (s["start"], s["kind"]))


@F.arrow_udf(ArrayType(SPAN))
def candidates(texts: pa.Array) -> pa.Array:
    """The candidates of each text; only texts with a hint are searched in Python."""
    hinted = pc.fill_null(pc.match_substring_regex(texts, HINT), False).to_pylist()
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("secret_start", pa.int32()),
                      ("secret_end", pa.int32()), ("value", pa.binary()), ("varied", pa.bool_())])
    return pa.array([spans_of(texts[i].as_py()) if hit else [] for i, hit in enumerate(hinted)], pa.list_(span))


def judged_spans(docs: DataFrame, key: list[str], text: str = "text", owner: str = "source",
                 repository: str | Column = "source", widespread: int = 3) -> DataFrame:
    """One row per row of docs: the key columns and spans, an array of
    (start, kind, end, secret_start, secret_end, live) in order."""
    no_owner = F.lit("")
    scanned = settled(
        docs.select(F.struct(*key).alias("key"), F.coalesce(F.col(owner).cast("string"), no_owner).alias("owner"),
                    F.coalesce((F.col(repository) if isinstance(repository, str) else repository).cast("string"),
                               no_owner).alias("repository"),
                    candidates(F.col(text)).alias("spans"))
        .withColumn("row", F.monotonically_increasing_id()), "credentials")
    each = scanned.select("row", "owner", "repository", F.explode("spans").alias("span"))
    spread = (each.groupBy(F.col("span.value").alias("value"))
              .agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
              .filter((F.col("owners") >= widespread) | (F.col("repositories") >= 2 * widespread)))
    judged = (each.join(spread, F.col("span.value") == spread["value"], "left")
              .withColumn("live", F.col("value").isNull() & F.col("span.varied"))
              .filter((F.col("span.kind") < len(BASE)) | F.col("live"))
              .groupBy("row")
              .agg(F.sort_array(F.collect_list(F.struct("span.start", "span.kind", "span.end", "span.secret_start",
                                                        "span.secret_end", "live"))).alias("found")))
    return (scanned.select("row", "key").join(judged, "row", "left")
            .select("key.*", F.coalesce("found", F.array().cast(judged.schema["found"].dataType)).alias("spans")))


def redacted(text: Column, spans: Column) -> Column:
    """The text with the secret of each live span replaced by a mark; overlapping secrets get one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        fresh = s["secret_start"] >= done["at"]
        before = F.substring(text, done["at"] + 1, F.greatest(s["secret_start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], s["secret_end"]).alias("at"),
                        F.when(fresh, F.concat(done["out"], before, F.lit(MARK))).otherwise(done["out"]).alias("out"))

    return F.aggregate(F.array_sort(F.transform(F.filter(spans, lambda s: s["live"]), lambda s: F.struct(
        s["secret_start"].alias("secret_start"), s["secret_end"].alias("secret_end")))), start, step,
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def without_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source",
                    repository: str | Column = "source", widespread: int = 3) -> DataFrame:
    """The documents with live secrets replaced by a mark; all other texts and columns stay as they are.

    A document is found again by its key and text, so keys may repeat.
    """
    id_, digest, spans = spare(docs, "id", "digest", "spans")
    marked = docs.withColumn(digest, F.xxhash64(text))
    live = (judged_spans(marked, [key, digest], text, owner, repository, widespread)
            .filter(F.exists("spans", lambda s: s["live"])).dropDuplicates([key, digest])
            .select(F.col(key).alias(id_), F.col(digest).alias(digest), F.col("spans").alias(spans)))
    live = settled(live, "credentials").withColumnRenamed(digest, f"{digest}_of")
    return (marked.join(live, marked[key].eqNullSafe(live[id_]) & (marked[digest] == live[f"{digest}_of"]), "left")
            .select(*[F.when(live[spans].isNull(), marked[c]).otherwise(redacted(marked[c], live[spans])).alias(c)
                      if c == text else marked[c] for c in docs.columns]))


def secrets_by_document(spark, root: str) -> DataFrame:
    """Secrets in every document: doc_id, counts by base kind, a digest of the base spans,
    all spans as kind:start:end, and how many of them are live.

    A source is an owner; its documents in one language are a repository.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = judged_spans(docs, ["doc_id"], repository=F.concat_ws("/", "source", "lang"))
    names = F.array(*[F.lit(k) for k in KINDS])
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(BASE)],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < len(BASE))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


ship_by_value(__name__)
