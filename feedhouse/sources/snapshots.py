"""Parquet sinks and scans of clean snapshot datasets."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.operators.clean import PUBLISHED_COLS

SNAPSHOT_SCHEMA = ("address string, type string, source_date date, source_name string, "
                   "ingested_at timestamp_ntz, dag_run_id string, record_hash bigint, feed string, dt date")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever file system its path names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def write_partitioned(rows: DataFrame, path: str, codec: str = "zstd",
                      partition_by: tuple[str, ...] = ("feed", "dt"), gathered: bool = False) -> None:
    """Write rows partitioned by ``partition_by``, replacing only the partitions present.

    The rows of a snapshot meet in one task, unless they are many: adaptive execution
    splits large partitions, so a large snapshot is spread over several tasks and files.
    A range partitioning would make all rows twice, the first time to sample them.
    Rows that are ``gathered``, as they come from files of one snapshot each, stay where they are.
    """
    ((rows if gathered else rows.hint("rebalance", *map(F.col, partition_by)))
     .sortWithinPartitions(*partition_by, "address")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", codec).partitionBy(*partition_by).parquet(path))


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot dataset with its stored types; feed and dt come from the paths."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path).select(PUBLISHED_COLS)


def replace_feeds(rows: DataFrame, path: str, feeds: list[str], ds, codec: str = "zstd",
                  partition_by: tuple[str, ...] = ("feed", "dt")) -> None:
    """Replace the day ds of the named feeds below path with rows, also where a feed has none now."""
    write_partitioned(rows, path, codec, partition_by)
    present = {r[0] for r in rows.select("feed").distinct().collect()}
    emptied = [(f, ds) for f in feeds if f not in present]
    if emptied:
        empty_days(rows.sparkSession, path, rows.sparkSession.createDataFrame(emptied, "feed string, dt date"), codec)


def empty_days(spark: SparkSession, path: str, days: DataFrame, codec: str = "zstd", schema: str = SNAPSHOT_SCHEMA) -> None:
    """Leave no rows for the given (feed, dt), or other partition columns, of the dataset at path.

    Spark chose the folders' names; they are looked up in the dataset, because special
    characters in a feed's name are escaped.
    """
    if not exists(spark, path):
        return
    held = (spark.read.schema(schema).parquet(path).select(*days.columns, F.col("_metadata.file_path").alias("file"))
            .join(days, days.columns, "left_semi").select("file").distinct().collect())
    stored = ", ".join(c for c in schema.split(", ") if c.split()[0] not in days.columns)
    for folder in {unquote(r.file).rpartition("/")[0] for r in held}:
        overwrite_location(spark.createDataFrame([], stored), folder, codec)


def manifest_of(spark: SparkSession, path: str) -> DataFrame:
    """Every file of a published dataset: feed, dt, uri, length, sha256."""
    part = lambda name: F.url_decode(F.replace(F.regexp_extract("path", f"{name}=([^/]+)/", 1), F.lit("+"), F.lit("%2B")))
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select(part("feed").alias("feed"), part("dt").cast("date").alias("dt"), F.col("path").alias("uri"), "length",
                    F.sha2("content", 256).alias("sha256")))


def overwrite_location(rows: DataFrame, path: str, codec: str = "zstd") -> None:
    """Replace one location whole with ``rows``, even when there are none."""
    rows.write.mode("overwrite").option("compression", codec).parquet(path)


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a location of their own and read them back with the same schema.

    For small decision tables, such as a change gate, that later steps must
    see exactly as they were decided: a re-read never re-runs the plan, so a
    lost executor or an evicted cache block cannot change the decision after
    the stored state has moved on.
    """
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_day(spark: SparkSession, path: str, ds) -> DataFrame:
    """Rows of one logical day; the filter on the partition column prunes other days."""
    return read_snapshots(spark, path).filter(F.col("dt") == F.lit(ds))
