"""Prepare documents for training: filter, de-duplicate, redact, mix and split into pieces.

Each stage takes all that the one before kept. Its result is written as Parquet below the
shared folder and read again, so that an executor lost later costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm import credentials, mixing, neardup, pieces, quality
from feedhouse.llm.frames import settled


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality and toxic ones, judged by their text and the record of their source."""
    labelled = quality.labelled_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.without_poor(docs, quality.fit(labelled))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word runs."""
    return neardup.without_near_copies(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets that look live by a mark; widely copied examples stay."""
    return credentials.without_secrets(docs, repository=F.concat_ws("/", "source", "lang"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin documents so that sources reach their target shares."""
    return mixing.mixed_documents(docs)


def split_into_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's piece ids, with the next best ways to split it."""
    return pieces.with_pieces(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_sources),
    ("piece segmentation", split_into_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), "pipeline")
    return docs
