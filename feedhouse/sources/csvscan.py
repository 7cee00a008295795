"""Headerless three-column CSV scans of landed lines.

Two layouts exist. ``commented`` feeds mark comments with '#' in the first
position; ``preamble`` feeds start with a fixed number of lines (the feed's
``skip_rows``) that are dropped whatever they hold. Blank lines are skipped in
both. Records are split by :func:`feedhouse.functions.columns.csv_fields`.
Because lines are already numbered, the preamble skip is a plain filter on
``line_no``: no per-file row numbering or shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.columns import csv_fields, is_blank

RECORD_COLUMNS = ["feed", "dt", "fetch_id", "line_no", "address", "type", "source_date", "has_extra"]


def _split(lines: DataFrame) -> DataFrame:
    fields = csv_fields(F.col("value"))
    return (lines.withColumn("_f", fields)
            .withColumn("address", F.try_element_at("_f", F.lit(1)))
            .withColumn("type", F.try_element_at("_f", F.lit(2)))
            .withColumn("source_date", F.try_element_at("_f", F.lit(3)))
            .withColumn("has_extra", F.size("_f") > 3)
            .drop("_f"))


def scan_lines(lines: DataFrame, feeds: DataFrame, layout: str | None = None) -> DataFrame:
    """Records of landed lines, keeping the raw ``value`` and the feed ``layout``.

    ``layout`` limits the scan to one layout; ``None`` scans both.
    """
    cfg = feeds.select("feed", "layout", F.col("skip_rows").cast("bigint").alias("skip_rows"))
    if layout is not None:
        cfg = cfg.filter(F.col("layout") == layout)
    joined = lines.join(cfg, "feed")
    commented = (F.col("layout") == "commented") & ~F.col("value").startswith("#")
    preamble = (F.col("layout") == "preamble") & (F.col("line_no") > F.coalesce("skip_rows", F.lit(0)))
    kept = joined.filter((commented | preamble) & ~is_blank(F.col("value")))
    return _split(kept)


def scan_csv(lines: DataFrame, feeds: DataFrame, layout: str | None = None) -> DataFrame:
    """The record columns only (see :func:`scan_lines`)."""
    return scan_lines(lines, feeds, layout).select(RECORD_COLUMNS)
