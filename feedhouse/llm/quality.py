"""Reject poor documents: a document classifier, corrected by what is known of its site.

A logistic regression scores each document from its words and its shape. Sites differ in
how much poor text they carry, so the score's base rate is replaced by the document's own
host and path: the expected number of poor documents is summed by host and by path over
the whole corpus, and each path's rate is shrunk towards its host's, each host's towards
the global rate. How strongly is estimated from how much the rates differ beyond chance,
so a sparse site keeps the prior while a large one is judged by its record. A document's
own score is left out of its site's record.

The classifier is fitted on a bounded number of labelled documents (`most` of
labelled_documents, of which the regression sees `sample`); site records cover all rows.

Defined cases: a null or empty text has no words and is judged by its shape; a null host
or path is a site of its own; repeated rows are judged alike; without labels of both
kinds nothing is rejected; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from feedhouse.llm.frames import settled, spare
from feedhouse.llm.wordarrays import _CODES, _LOWER, Words, blocks, runs_hash, text_bytes
from feedhouse.shipping import ship_by_value

_CLASSES = ["0123456789", "|", "#$%&*@~^_=+<>{}[]\\/`", ".,;:!?", "\n", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
_CLASS = np.zeros(256, np.int64)
for _i, _chars in enumerate(_CLASSES):
    _CLASS[[ord(c) for c in _chars]] = _i + 1
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True


def letter_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased runs of letters, and where each text's begin."""
    data, at = text_bytes(texts)
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _LETTER[data]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cut = at[(at > 0) & (at < len(data))]
    begins[cut], ends[cut] = inside[cut + 1], inside[cut]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return runs_hash(_CODES[data], start, end).view(np.int64), np.searchsorted(start, at)


@F.arrow_udf(ArrayType(LongType()))
def distinct_words(texts: pa.Array) -> pa.Array:
    out = []
    for part in blocks(pa.record_batch([texts], ["text"]), "text"):
        words, first = letter_words(part.column("text"))
        out += [np.unique(words[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    return pa.array(out, pa.list_(pa.int64()))


def by_text(values: np.ndarray, first: np.ndarray, how=np.add) -> np.ndarray:
    """values combined over each text's stretch; 0 where it is empty."""
    out = np.zeros(len(first) - 1)
    full = first[1:] > first[:-1]
    if full.any():
        out[full] = how.reduceat(values, first[:-1][full])
    return out


class WordEvidence:
    """Log-odds of words that are clearly more frequent in poor or in good documents."""

    def __init__(self, words: np.ndarray, odds: np.ndarray):
        order = np.argsort(words)
        self.words, self.odds = words[order], odds[order].astype(np.float32)
        self.hint = np.zeros(1 << 20, bool)
        self.hint[self.words & 0xFFFFF] = True

    def features(self, texts: pa.Array) -> np.ndarray:
        """One row of numbers per text: word evidence, then shape."""
        words, first = letter_words(texts)
        odds = np.zeros(len(words), np.float32)
        likely = np.flatnonzero(self.hint[words & 0xFFFFF])
        if len(likely):
            place = np.minimum(np.searchsorted(self.words, words[likely]), len(self.words) - 1)
            known = self.words[place] == words[likely]
            odds[likely[known]] = self.odds[place[known]]
        every = Words(texts)
        data, at = text_bytes(texts)
        size = np.maximum(np.diff(at), 1)
        n = np.maximum(np.diff(every.first), 1)
        kinds = np.bincount(np.repeat(np.arange(len(texts)), np.diff(at)) * 8 + _CLASS[data], minlength=8 * len(texts)).reshape(-1, 8)
        length = (every.end - every.start).astype(float)
        line_ends = np.flatnonzero(data == 10)
        starts = np.union1d(at[:-1][np.diff(at) > 0], line_ends[np.isin(line_ends + 1, at, invert=True)] + 1)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        owner = np.searchsorted(at, starts, "right") - 1
        lines = runs_hash(_CODES[data], starts, ends) ^ (owner.astype(np.uint64) << np.uint64(40))
        _, once = np.unique(lines, return_index=True)
        distinct_lines = np.bincount(owner[once], minlength=len(texts))
        all_lines = np.bincount(owner, minlength=len(texts))
        return np.column_stack([
            np.clip(by_text(odds, first), -30, 30), np.clip(by_text(np.maximum(odds, 0), first), 0, 30),
            by_text(odds, first, np.maximum), np.sqrt(kinds[:, 1:1 + len(_CLASSES)] / size[:, None]),
            by_text(length, every.first) / n, np.log1p(np.diff(every.first)), 1 - distinct_lines / np.maximum(all_lines, 1)])


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a ridge logistic regression; the last is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w, keep = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    keep[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(keep), x.T @ (y - p) - keep * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


class Classifier:
    """Probability that a document is poor, from its text alone."""

    def __init__(self, evidence: WordEvidence, features: np.ndarray, poor: np.ndarray):
        self.evidence = evidence
        self.rate = float(np.mean(poor)) if len(poor) else 0.0
        self.able = 0 < self.rate < 1
        if self.able:
            self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-9
            self.weights = logistic((features - self.mean) / self.scale, poor)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        if not self.able:
            return np.zeros(len(texts))
        parts = [self.evidence.features(p.column("text")) for p in blocks(pa.record_batch([texts], ["text"]), "text")]
        x = (np.concatenate(parts) - self.mean) / self.scale
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit(labelled: DataFrame, text: str = "text", poor: str = "poor", sample: int = 20_000,
        clear: float = 5.0) -> Classifier:
    """Fit on labelled documents; poor is true for those to reject.

    All documents given count towards the word evidence: every word whose document
    frequency differs between the classes by `clear` standard deviations. The regression
    sees `sample` documents, chosen by their text's hash.
    """
    rows = labelled.filter(F.col(poor).isNotNull()).select(F.col(text).alias("text"), F.col(poor).cast("boolean").alias("poor"))
    sizes = {r["poor"]: r["count"] for r in rows.groupBy("poor").count().collect()}
    bad, good = sizes.get(True, 0), sizes.get(False, 0)
    if not bad or not good:
        return Classifier(WordEvidence(np.zeros(0, np.int64), np.zeros(0)), np.zeros((0, 1)), np.zeros(0))
    counted = (rows.select("poor", F.explode(distinct_words("text")).alias("word")).groupBy("word")
               .agg(F.count_if("poor").alias("b"), F.count_if(~F.col("poor")).alias("g")).filter(F.col("b") + F.col("g") >= 5))
    both = (F.col("b") + F.col("g")) / F.lit(float(bad + good))
    distance = F.abs(F.col("b") / bad - F.col("g") / good) / F.sqrt(both * (1 - both) * (1 / bad + 1 / good) + 1e-12)
    chosen = (counted.filter(distance >= clear)
              .select("word", F.log((F.col("b") + 0.5) / (bad + 1) / ((F.col("g") + 0.5) / (good + 1))).alias("odds")).toArrow())
    evidence = WordEvidence(chosen.column("word").to_numpy().astype(np.int64), chosen.column("odds").to_numpy())
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        parts = [evidence.features(p.column("text")) for p in blocks(pa.record_batch([texts], ["text"]), "text")]
        return pa.array(list(np.concatenate(parts)) if parts else [], pa.list_(pa.float64()))

    share = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(2**53)) < F.lit(sample / (bad + good))
    got = (rows.filter(share) if bad + good > sample else rows).select("poor", features("text").alias("x")).toArrow()
    return Classifier(evidence, np.array(got.column("x").to_pylist()), got.column("poor").to_numpy().astype(float))


def scorer(model: Classifier):
    """A column function text -> probability of being poor. The model, 12 bytes a word, travels with the tasks."""
    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array(model(texts))

    return evidence


def strength(n: str, rate: str, prior: str) -> Column:
    """How many documents a prior counts for: chance variance over the variance beyond chance."""
    chance = F.sum(F.col(prior) * (1 - F.col(prior)))
    beyond = F.sum(F.col(n) * (F.col(rate) - F.col(prior)) ** 2) - chance
    within = F.sum(F.col(n) * F.col(prior) * (1 - F.col(prior)))
    ratio = F.try_divide(within, F.greatest(beyond, F.lit(1e-9)))
    return F.least(F.greatest(ratio, F.lit(1.0)), F.lit(1e6))


def site_records(scored: DataFrame, host: str, path: str, evidence: str) -> DataFrame:
    """One row per host and path: path_n, path_poor, host_n, host_poor, rate, host_strength, path_strength."""
    paths = settled(scored.groupBy(F.col(host).alias("host"), F.col(path).alias("path"))
                    .agg(F.count("*").alias("path_n"), F.sum(evidence).alias("path_poor")), "quality")
    rate = paths.agg(F.try_divide(F.sum("path_poor"), F.sum("path_n"))).first()[0] or 0.0
    hosts = (paths.groupBy(F.col("host").alias("of"))
             .agg(F.sum("path_n").alias("host_n"), F.sum("path_poor").alias("host_poor"))
             .withColumns({"rate": F.lit(rate), "host_rate": F.col("host_poor") / F.col("host_n")}))
    within = (paths.join(hosts, F.col("host").eqNullSafe(F.col("of")))
              .withColumn("path_rate", F.col("path_poor") / F.col("path_n")))
    host_strength = hosts.agg(strength("host_n", "host_rate", "rate")).first()[0]
    path_strength = within.agg(strength("path_n", "path_rate", "host_rate")).first()[0]
    return settled(within.select("host", "path", "path_n", "path_poor", "host_n", "host_poor", "rate",
                                 F.lit(host_strength or 1.0).alias("host_strength"),
                                 F.lit(path_strength or 1.0).alias("path_strength")), "quality")


def with_posterior(docs: DataFrame, host: str, path: str, evidence: str, out: str) -> DataFrame:
    """The documents with column out: the probability of being poor, given text, path and host."""
    records = site_records(docs, host, path, evidence)
    names = dict(zip(records.columns, spare(docs, *[f"site_{c}" for c in records.columns]), strict=True))
    records = records.withColumnsRenamed(names)
    at = {k: F.col(v) for k, v in names.items()}
    own = F.col(evidence)
    host_prior = ((at["host_poor"] - own + at["host_strength"] * at["rate"]) / (at["host_n"] - 1 + at["host_strength"]))
    prior = (at["path_poor"] - own + at["path_strength"] * host_prior) / (at["path_n"] - 1 + at["path_strength"])
    odds = lambda p: F.log(F.greatest(p, F.lit(1e-9)) / F.greatest(1 - p, F.lit(1e-9)))
    posterior = 1 / (1 + F.exp(-(odds(own) + odds(prior) - odds(at["rate"]))))
    return (docs.join(records, F.col(host).eqNullSafe(at["host"]) & F.col(path).eqNullSafe(at["path"]))
            .withColumn(out, posterior).select(*docs.columns, out))


def labelled_documents(docs: DataFrame, labels: DataFrame, most: int = 40_000) -> DataFrame:
    """Documents with a label, as text and poor: of low quality, or toxic.

    Of more labels than `most`, about so many are drawn by their document's hash before the
    join. This bounded table of ids goes to all tasks, so no text is shuffled, and the texts
    found are written once for all steps of the fit.
    """
    known = labels.filter("doc_id is not null and (quality is not null or toxic is not null)")
    size = known.count()
    if size > most:
        known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(size)) < most)
    known = known.select(
        F.col("doc_id").alias("labelled"),
        (F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("is_poor"))
    found = docs.join(F.broadcast(known), docs["doc_id"] == known["labelled"])
    return settled(found.select(docs["text"].alias("text"), F.col("is_poor").alias("poor")), "quality")


def without_poor(docs: DataFrame, model: Classifier, text: str = "text", host: str = "source", path: str = "lang",
                 limit: float = 0.5) -> DataFrame:
    """The documents whose probability of being poor is at most limit."""
    own, chance = spare(docs, "own", "chance")
    scored = docs.withColumn(own, scorer(model)(text))
    return with_posterior(scored, host, path, own, chance).filter(F.col(chance) <= limit).select(*docs.columns)


def document_quality(spark, root: str) -> DataFrame:
    """Judge every document: doc_id, evidence (from its text), poor (with its site's record), kept.

    A source is a host, and its documents in one language are a path.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit(labelled_documents(docs, spark.read.parquet(f"{root}/labels.parquet")))
    scored = settled(docs.select("doc_id", "source", "lang", scorer(model)("text").alias("evidence")), "quality")
    return (with_posterior(scored, "source", "lang", "evidence", "poor")
            .select("doc_id", "evidence", "poor", (F.col("poor") <= 0.5).alias("kept")))


ship_by_value(__name__)
