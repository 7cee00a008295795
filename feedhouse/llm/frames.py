"""Small helpers for DataFrames that keep a caller's own columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.session import fresh_dir
from feedhouse.shipping import ship_by_value


def settled(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written below the shared folder and read back.

    Later steps then start from files that outlive any executor, plan joins by
    the files' real size, and don't repeat the work that made the rows. What was
    shuffled to make them isn't needed any more; Spark deletes it once the driver
    has collected its garbage, so that is asked for.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)


def spare(df: DataFrame, *names: str) -> list[str]:
    """The names, each with underscores added until no column of df is called so."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def cut_points(df: DataFrame, key: str) -> list[int]:
    """Values of a whole-number key that cut the rows into as many equal parts as shuffles have partitions.

    One number per partition comes to the driver, as when Spark sorts.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)]
    found = df.agg(F.percentile_approx(F.col(key).cast("long"), shares, 20 * parts)).first()[0] if shares else []
    return sorted(set(found or []))


def part_of(cuts: list[int]):
    """A column function key -> number of its part, from 0; keys rise from part to part, null is in the first."""
    edges = np.array(cuts, np.int64)

    @F.arrow_udf("int")
    def part(keys: pa.Array) -> pa.Array:
        known = pa.compute.fill_null(keys, -2**63).to_numpy(zero_copy_only=False)
        return pa.array(np.searchsorted(edges, known, "right").astype(np.int32))

    return part


def with_successors(df: DataFrame, key: str, part: str, after: str, *ties: str) -> DataFrame:
    """Deal rows to partitions in ascending order of a whole-number key, each followed by its successor.

    Column part numbers the partition. The last rows of a partition have after = true: they
    are the first ones of the next partition (after the last one, of the first) once more.
    Rows that share a key at a cut are all dealt twice; the columns of ties put rows of one
    key in order. No key may be null.
    """
    cuts = cut_points(df, key)
    least = df.agg(F.min(key)).first()[0]
    edges = np.array(cuts, np.int64)

    @F.arrow_udf("array<int>")
    def places(keys: pa.Array) -> pa.Array:
        known = keys.to_numpy(zero_copy_only=False)
        own = np.searchsorted(edges, known, "right")
        out = [[int(p)] for p in own]
        for i in np.flatnonzero((known == least) | (np.isin(known, edges))):
            if known[i] == least:
                out[i].append(-len(edges) - 1)
            if own[i] and known[i] == edges[own[i] - 1] and known[i] != least:
                out[i].append(-int(own[i]))
        return pa.array(out, pa.list_(pa.int32()))

    dealt = df.withColumn(part, F.explode(places(key)))
    dealt = dealt.withColumn(after, F.col(part) < 0).withColumn(part, F.when(F.col(part) < 0, -F.col(part) - 1).otherwise(F.col(part)))
    return dealt.repartitionById(len(cuts) + 1, part).sortWithinPartitions(after, key, *ties)


ship_by_value(__name__)
