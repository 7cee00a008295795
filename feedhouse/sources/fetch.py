"""Fetching configured feed URLs from the executors, once for each run.

The feeds are spread over tasks, and each task requests its feeds with a 30-second timeout.
Bodies are read and handed on slice by slice, so a task holds one slice of one body however
large that is. A request has effects outside Spark, and an action that fetched again could
get other answers. So a run writes all answers to its journal first and works from there,
also when a later step is retried.
"""

from __future__ import annotations

import datetime as _dt
import io

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.functions.columns import has_text
from feedhouse.shipping import ship_by_value
from feedhouse.sources.landing import verdict_column
from feedhouse.sources.snapshots import exists

FETCH_SCHEMA = "feed string, url string, status int, error string, line_no bigint, value string"
JOURNAL_SCHEMA = "fetch_id bigint, requested_at timestamp_ntz, " + FETCH_SCHEMA
TIMEOUT_SECONDS = 30
SLICE_BYTES = 1 << 20


def http_open(url: str, timeout: float):
    """Default opener: returns (status, body to read from); raises on network errors or timeouts."""
    import urllib.error
    import urllib.request
    try:
        answer = urllib.request.urlopen(url, timeout=timeout)
        return answer.status, answer
    except urllib.error.HTTPError as err:
        return err.code, err.fp or b""


def _slices(body):
    """Lists of a body's lines, each list made from one slice read; line breaks are LF or CR LF."""
    if isinstance(body, (str, bytes)):
        body = io.BytesIO(body.encode() if isinstance(body, str) else body)
    with body:
        rest = b""
        while piece := body.read(SLICE_BYTES):
            *lines, rest = (rest + piece).split(b"\n")
            yield lines
        if rest:
            yield [rest]


def _answer(opener, timeout, feed, url):
    """Frames of one feed's answer: its lines, or one row without a line for an empty or broken answer."""
    columns = ["feed", "url", "status", "error", "line_no", "value"]
    n = 0
    try:
        status, body = opener(url, timeout)
        error = None if status == 200 else f"HTTP {status}"
        for lines in _slices(body):
            text = [line.removesuffix(b"\r").decode("utf-8", errors="replace") for line in lines]
            yield pd.DataFrame([(feed, url, status, error, n + i, v) for i, v in enumerate(text, start=1)], columns=columns)
            n += len(text)
        closing = None if n else (status, error)
    except Exception as err:  # timeouts and network errors become rows
        closing = (None, f"{type(err).__name__}: {err}")
    if closing:
        yield pd.DataFrame([(feed, url, *closing, None, None)], columns=columns)


def _fetch_batches(opener, timeout):
    def run(batches):
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                for frame in _answer(opener, timeout, row.feed, row.url):
                    yield frame.astype({"status": "Int32", "line_no": "Int64"})
    return run


def fetch_feeds(feeds: DataFrame, opener=http_open, timeout: float = TIMEOUT_SECONDS) -> DataFrame:
    """Fetch every feed's URL on the executors: a row for each line, or one without a line.

    An answer that breaks off ends with a row without line and status that names the error.
    opener takes (url, timeout) and returns the status and the body, as text, bytes or a
    binary stream. Each action on the result requests all feeds again; see record_answers.
    """
    spread = feeds.select("feed", "url").repartition(max(1, min(feeds.count(), 1024)))
    return spread.mapInPandas(_fetch_batches(opener, timeout), FETCH_SCHEMA)


def attempts(fetched: DataFrame) -> DataFrame:
    """One row per feed: url, status, error, and whether a line holds text. A row without line decides, if there is one."""
    last = F.max(F.struct(F.col("line_no").isNull(), "url", "status", "error")).alias("last")
    any_text = F.max(F.coalesce(has_text(F.col("value")), F.lit(False))).alias("has_text")
    return fetched.groupBy("feed").agg(last, any_text).select("feed", "last.url", "last.status", "last.error", "has_text")


def fetch_verdicts(fetched: DataFrame) -> DataFrame:
    """Per feed: usable when status is 200 and some line holds text; else the reason."""
    return attempts(fetched).select("feed", "status", verdict_column(F.col("status"), F.col("has_text")).alias("verdict"))


def record_answers(feeds: DataFrame, path: str, opener=http_open, timeout: float = TIMEOUT_SECONDS) -> DataFrame:
    """Request every feed once and write all answers to path; read them back.

    A journal that an earlier run of the day has finished is used as it is.
    """
    spark = feeds.sparkSession
    if not exists(spark, f"{path}/_SUCCESS"):
        rows = fetch_feeds(feeds, opener, timeout).select(
            F.xxhash64("feed").alias("fetch_id"), F.localtimestamp().alias("requested_at"), *[c.split()[0] for c in FETCH_SCHEMA.split(", ")])
        rows.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.schema(JOURNAL_SCHEMA).parquet(path)


class FetchedTables:
    """The input tables of a daily run, made from nothing but the configured feeds and the run's journal."""

    def __init__(self, spark: SparkSession, feeds: DataFrame, journal: DataFrame, ds: _dt.date, run_id: str):
        self.spark, self.feeds = spark, feeds
        day = F.lit(ds).cast("date").alias("dt")
        asked = journal.groupBy("feed").agg(F.max("fetch_id").alias("fetch_id"), F.max("requested_at").alias("fetched_at"))
        self.fetch_log = attempts(journal).join(asked, "feed").select(
            "fetch_id", "feed", day, "url", "status", "error", "fetched_at", F.lit(run_id).alias("run_id"))
        self.feed_lines = journal.filter("line_no is not null").select("fetch_id", "feed", day, "line_no", "value")
        self.check_state = spark.createDataFrame([], "commit_seq bigint, feed string, fingerprint string, scope string, "
                                                     "dt date, run_id string, committed_at timestamp_ntz")


ship_by_value(__name__)
