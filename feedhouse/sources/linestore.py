"""A store of landed bodies that keeps each line text of a feed once.

``texts/`` holds every distinct line text of a feed, named by the attempt and line that
brought it first. ``bodies/`` describes each landed body as runs: lines that follow each
other as they did in the attempt that brought them take one row together, so a body that
repeats the day before takes a few rows whatever its length. Both only ever grow by new files.

Defined cases: rows landed twice count once; a text repeated in a body is stored once and
comes back in every place; attempts already stored are skipped, so a run that was cut short
can be repeated. When a later attempt replaces a stored day, both stay and the later one is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.operators.change import raw_file_checksums
from feedhouse.shipping import ship_by_value
from feedhouse.sources.landing import landing_lines
from feedhouse.sources.snapshots import exists

TEXTS = "feed string, text_fetch bigint, text_line bigint, value string"
RUNS = "fetch_id bigint, line_no bigint, text_fetch bigint, text_line bigint, lines bigint"
BODIES = f"{RUNS}, feed string, dt date, fetched_at timestamp_ntz"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join lines sorted by attempt and number into runs."""
    for batch in batches:
        fetch, line, text_fetch, text_line = (batch.column(n).to_numpy() for n in ("fetch_id", "line_no", "text_fetch", "text_line"))
        breaks = (np.diff(fetch) != 0) | (np.diff(line) != 1) | (np.diff(text_fetch) != 0) | (np.diff(text_line) != 1)
        first = np.concatenate([[0], np.flatnonzero(breaks) + 1]) if len(line) else np.zeros(0, int)
        yield pa.RecordBatch.from_pydict({"fetch_id": fetch[first], "line_no": line[first], "text_fetch": text_fetch[first],
                                          "text_line": text_line[first], "lines": np.diff(np.append(first, len(line)))})


class LineStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        place = f"{self.path}/{name}"
        return self.spark.read.schema(schema).parquet(place) if exists(self.spark, place) else self.spark.createDataFrame([], schema)

    @property
    def texts(self) -> DataFrame:
        return self._read("texts", TEXTS)

    @property
    def bodies(self) -> DataFrame:
        """The runs of the body that counts for each day: the one fetched last."""
        runs = self._read("bodies", BODIES)
        last = runs.groupBy("feed", "dt").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("m")).select("m.fetch_id")
        return runs.join(last, "fetch_id", "left_semi")

    def add(self, feed_lines: DataFrame, landings: DataFrame) -> None:
        """Store the bodies of the landings (feed, dt, fetch_id, fetched_at) that are not stored yet."""
        fresh = landings.join(self._read("bodies", BODIES).select("fetch_id"), "fetch_id", "left_anti")
        lines = landing_lines(feed_lines, fresh)
        first = lines.groupBy("feed", "value").agg(F.min(F.struct("dt", "fetch_id", "line_no")).alias("m"))
        (first.join(self.texts, ["feed", "value"], "left_anti")
         .select("feed", F.col("m.fetch_id").alias("text_fetch"), F.col("m.line_no").alias("text_line"), "value")
         .repartitionByRange("text_fetch", "text_line").sortWithinPartitions("text_fetch", "text_line")
         .write.mode("append").option("compression", "zstd").parquet(f"{self.path}/texts"))
        # The texts are read back, so both sides of this join are plain shuffles, whose hot texts Spark can split.
        placed = lines.join(self.texts, ["feed", "value"]).select("fetch_id", "line_no", "text_fetch", "text_line")
        runs = placed.repartitionByRange("fetch_id", "line_no").sortWithinPartitions("fetch_id", "line_no").mapInArrow(_runs, RUNS)
        (runs.join(fresh.select("fetch_id", "feed", "dt", "fetched_at"), "fetch_id")
         .write.mode("append").option("compression", "zstd").parquet(f"{self.path}/bodies"))

    def places(self) -> DataFrame:
        """Every line of every day with the name of its text: feed, dt, fetch_id, line_no, text_fetch, text_line."""
        step = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("lines") - 1)).alias("step")
        return (self.bodies.select("*", step)
                .select("feed", "dt", "fetch_id", *[(F.col(c) + F.col("step")).alias(c) for c in ("line_no", "text_line")], "text_fetch"))

    def lines(self) -> DataFrame:
        """The stored bodies line by line: feed, dt, fetch_id, line_no, value."""
        return (self.places().join(self.texts.drop("feed"), ["text_fetch", "text_line"])
                .select("feed", "dt", "fetch_id", "line_no", "value"))

    def report(self) -> DataFrame:
        """Per day: lines, new_lines (texts that no earlier day of the feed holds), length and sha256 of the file."""
        sizes = self.bodies.groupBy("feed", "dt").agg(F.sum("lines").alias("lines"))
        new = (self.places().groupBy("feed", "text_fetch", "text_line").agg(F.min("dt").alias("dt"))
               .groupBy("feed", "dt").agg(F.count(F.lit(1)).alias("new_lines")))
        return (raw_file_checksums(self.lines()).join(sizes, ["feed", "dt"]).join(new, ["feed", "dt"], "left")
                .select("feed", "dt", "lines", F.coalesce("new_lines", F.lit(0).cast("bigint")).alias("new_lines"), "length", "sha256"))


ship_by_value(__name__)
