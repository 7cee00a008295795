"""Access to the job's input tables, stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("feeds", "fetch_log", "feed_lines", "check_state",
          "publish_requests", "publish_files", "publish_faults")


class FeedTables:
    """Lazy readers for the tables below one folder (``<root>/<name>.parquet``).

    Every reader is a plain Parquet scan, so column pruning and filter pushdown
    reach the files; nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def feeds(self) -> DataFrame:
        return self.table("feeds")

    @property
    def fetch_log(self) -> DataFrame:
        return self.table("fetch_log")

    @property
    def feed_lines(self) -> DataFrame:
        return self.table("feed_lines")

    @property
    def check_state(self) -> DataFrame:
        return self.table("check_state")

    @property
    def publish_requests(self) -> DataFrame:
        return self.table("publish_requests")

    @property
    def publish_files(self) -> DataFrame:
        return self.table("publish_files")

    @property
    def publish_faults(self) -> DataFrame:
        return self.table("publish_faults")
