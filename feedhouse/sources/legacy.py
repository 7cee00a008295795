"""Bring snapshot files of earlier jobs, whose column types differ, into one dataset."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.operators.clean import PUBLISHED_COLS, add_record_hash
from feedhouse.operators.upload import _fs_and_path
from feedhouse.shipping import ship_by_value
from feedhouse.sources import snapshots as S

# What the files hold beside record_hash, which is an unsigned number there and computed anew here.
STORED = "address string, type string, source_date date, source_name string, dag_run_id string, feed string, dt date"
READ_AS = {"timestamp": "timestamp_ntz", "string": "string", "large_string": "string"}


def _stored_types(batches):
    import pyarrow.parquet as pq
    for pdf in batches:
        kinds = []
        for place in pdf["path"]:
            filesystem, path = _fs_and_path(place)
            kinds.append(str(pq.read_schema(path, filesystem=filesystem).field("ingested_at").type).partition("[")[0])
        yield pd.DataFrame({"path": pdf["path"], "kind": kinds})


def import_snapshots(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write all rows of ``source/feed=<feed>/dt=<dt>/*.parquet`` to target with today's types, and read them back.

    ingested_at is a timestamp without zone in some files and ISO 8601 text in others. Tasks
    read the files' footers, and files of one type are read together. An unknown type fails
    the import before anything is written.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(source)
    groups = (files.select("path").mapInPandas(_stored_types, "path string, kind string")
              .groupBy("kind").agg(F.collect_list("path").alias("paths")).collect())
    if unknown := {g.kind for g in groups} - READ_AS.keys():
        raise TypeError(f"ingested_at is stored as {sorted(unknown)}")
    rows = spark.createDataFrame([], f"{STORED}, ingested_at timestamp_ntz")
    for group in groups:
        part = spark.read.option("basePath", source).schema(f"{STORED}, ingested_at {READ_AS[group.kind]}").parquet(*group.paths)
        rows = rows.unionByName(part.withColumn("ingested_at", F.col("ingested_at").cast("timestamp_ntz")))
    S.write_partitioned(add_record_hash(rows).select(PUBLISHED_COLS), target, gathered=True)
    return S.read_snapshots(spark, target)


ship_by_value(__name__)
