"""Filter URLs with two character language models, one of accepted and one of rejected URLs.

A URL's host and path are read as symbols of a small alphabet (letters, one symbol for
all digits, some punctuation, one for the rest). Spark counts the runs of DEPTH symbols
in all labelled URLs. Each class becomes a Markov model of variable order: a symbol's
probability after the longest context mixes with that after the shorter ones, the
better a context is known the more (Witten-Bell weights). A URL's score is the mean
log-likelihood ratio per symbol, rejected over accepted. The threshold is calibrated on
the labelled URLs themselves, each scored by models of the half it isn't in.

The model can't outgrow ALPHABET ** DEPTH numbers whatever the corpus, so it may be
collected and broadcast.

Defined cases: a null URL, or one without "://", has an empty host and path; an empty
URL scores 0; with no labelled URLs of one class every URL is allowed; repeated rows are
judged alike and count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from feedhouse.llm.wordarrays import text_bytes
from feedhouse.llm.frames import spare
from feedhouse.shipping import ship_by_value

LETTERS = "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = LETTERS + "0-._/~%+=,;:@!"  # 0 stands for every digit
EDGE, OTHER = len(SYMBOLS), len(SYMBOLS) + 1
ALPHABET = len(SYMBOLS) + 2
DEPTH = 4

_CODE = np.full(256, OTHER, np.int64)
for _i, _c in enumerate(SYMBOLS):
    _CODE[ord(_c)] = _CODE[ord(_c.upper())] = _i
_CODE[48:58] = SYMBOLS.index("0")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: after the first :// up to / ? # or the end, A-Z lower-cased; path: from there up to ? # or the end."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return (F.coalesce(F.translate(host, LETTERS.upper(), LETTERS), F.lit("")), F.coalesce(path, F.lit("")))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the rules (like example.com/docs/) that fits the host or one above it and begins the path."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, below = rule.partition("/")
        on_host = (host == name) | host.endswith("." + name)
        fits = F.when(on_host & path.startswith(slash + below), F.lit(rule)).otherwise(fits)
    return fits


def runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The runs of DEPTH symbols that end at each symbol of each text, as numbers, and where each text begins.

    A text is led by DEPTH - 1 edges and followed by one.
    """
    data, at = text_bytes(texts)
    n = np.diff(at)
    first = np.concatenate([[0], np.cumsum(n + DEPTH)])
    symbols = np.full(first[-1], EDGE, np.int64)
    symbols[np.arange(len(data)) + np.repeat(first[:-1] + DEPTH - 1 - at[:-1], n)] = _CODE[data]
    ends = np.ones(len(symbols), bool)
    for lead in range(DEPTH - 1):
        ends[first[:-1] + lead] = False
    codes = np.zeros(len(symbols), np.int64)
    for back in range(DEPTH):
        codes[DEPTH:] += symbols[DEPTH - back:len(symbols) - back] * ALPHABET**back
    codes[DEPTH - 1:DEPTH] = sum(symbols[DEPTH - 1 - b] * ALPHABET**b for b in range(DEPTH)) if len(symbols) else 0
    return codes[ends], np.concatenate([[0], np.cumsum(n + 1)])


@F.arrow_udf(ArrayType(IntegerType()))
def run_codes(texts: pa.Array) -> pa.Array:
    codes, first = runs(texts)
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(codes, pa.int32()))


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Log-probability of the last symbol of each run after the ones before it."""
    table = counts.reshape((ALPHABET,) * DEPTH).astype(np.float64)
    shorter = np.full(ALPHABET, 1 / ALPHABET)
    for order in range(DEPTH):
        seen = table.sum(axis=tuple(range(DEPTH - 1 - order)))
        total = seen.sum(axis=-1, keepdims=True)
        kinds = (seen > 0).sum(axis=-1, keepdims=True)
        shorter = np.where(total > 0, (seen + kinds * shorter) / np.maximum(total + kinds, 1), shorter)
    return np.log(shorter).reshape(-1).astype(np.float32)


class UrlModel:
    """Log-likelihood ratios by run, for all labelled URLs and for each half, and the threshold."""

    def __init__(self, counts: np.ndarray):
        """counts[half, rejected, run]"""
        self.able = bool(counts.sum(axis=(0, 2)).all())
        ratio = lambda c: log_probabilities(c[1]) - log_probabilities(c[0])
        self.ratios = np.stack([ratio(counts[1]), ratio(counts[0]), ratio(counts.sum(axis=0))])
        self.threshold = 0.0


def mean_ratio(ratios: np.ndarray, texts: pa.Array, judges: np.ndarray) -> np.ndarray:
    """Mean log-likelihood ratio per symbol, by the model that judges names for each text."""
    codes, first = runs(texts)
    n = np.diff(first)
    total = np.add.reduceat(ratios[np.repeat(judges, n), codes], first[:-1]) if len(n) else np.zeros(0)
    return np.where(n > 1, total / n, 0.0).astype(np.float64)


def scorer(spark, model: UrlModel):
    """A column function (text, judge) -> score. judge: 0 or 1 for the model without that half, 2 for the one of all."""
    sent = spark.sparkContext.broadcast(model.ratios)

    @F.arrow_udf("double")
    def score(texts: pa.Array, judges: pa.Array) -> pa.Array:
        return pa.array(mean_ratio(sent.value, texts, judges.to_numpy(zero_copy_only=False)))

    return score


def fit(labelled: DataFrame, bins: int = 2000, widest: float = 10.0) -> UrlModel:
    """Fit on rows (text, rejected): the text to model and whether such a URL is unwanted.

    Every row is counted. The calibration looks at a histogram of `bins` steps from
    -widest to widest and takes the threshold with the best mean accuracy of both classes.
    """
    half = F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half")
    rows = labelled.select("text", F.col("rejected").cast("int").alias("rejected"), half)
    counted = (rows.select("half", "rejected", F.explode(run_codes("text")).alias("run"))
               .groupBy("half", "rejected", "run").count().toArrow())
    counts = np.zeros((2, 2, ALPHABET**DEPTH), np.float32)
    counts[tuple(counted.column(c).to_numpy() for c in ("half", "rejected", "run"))] = counted.column("count").to_numpy()
    model = UrlModel(counts)
    if model.able:
        score = scorer(labelled.sparkSession, model)
        place = F.floor((F.least(F.greatest(score("text", "half"), F.lit(-widest)), F.lit(widest)) + widest) * (bins / 2 / widest))
        tally = np.zeros((2, bins + 1))
        for r in rows.groupBy("rejected", place.alias("place")).count().collect():
            tally[r["rejected"], r["place"]] += r["count"]
        below = np.cumsum(tally, axis=1) / np.maximum(tally.sum(axis=1, keepdims=True), 1)
        gain = below[0] - below[1]
        best = np.flatnonzero(gain >= gain.max() - 1e-12)
        model.threshold = float((best[len(best) // 2] + 1) * 2 * widest / bins - widest)
    return model


def judged(urls: DataFrame, url: str, model: UrlModel, rules: dict[str, str]) -> DataFrame:
    """The rows with host, path, rule, verdict and score. A rule's verdict stands; the model judges the rest.

    The new columns get underscores at the end where urls has columns of these names.
    """
    host, path, rule, verdict, score = spare(urls, "host", "path", "rule", "verdict", "score")
    of_host, of_path = host_and_path(F.col(url))
    ruled = F.lit(None).cast("string")
    for text, decision in rules.items():
        ruled = F.when(F.col(rule) == text, decision).otherwise(ruled)
    unwanted = F.lit(model.able) & (F.col(score) >= model.threshold)
    return (urls.withColumns({host: of_host, path: of_path})
            .withColumns({rule: matching_rule(F.col(host), F.col(path), list(rules)),
                          score: scorer(urls.sparkSession, model)(F.concat(host, path), F.lit(2))})
            .withColumn(verdict, F.coalesce(ruled, F.when(unwanted, "block").otherwise("allow"))))


PAGE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_verdicts(spark, root: str) -> DataFrame:
    """Judge every page's URL: page_id, host, path, rule, verdict, score.

    URLs that a rule decides are the labelled examples from which the models learn
    to judge the others.
    """
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    host, path = host_and_path(F.col("url"))
    ruled = pages.select(host.alias("host"), path.alias("path")).withColumn(
        "rule", matching_rule(F.col("host"), F.col("path"), list(PAGE_RULES))).filter("rule is not null")
    blocking = [r for r, v in PAGE_RULES.items() if v == "block"]
    model = fit(ruled.select(F.concat("host", "path").alias("text"), F.col("rule").isin(blocking).alias("rejected")))
    return judged(pages, "url", model, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


ship_by_value(__name__)
