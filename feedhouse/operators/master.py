"""A master table of all addresses, kept up to date by merging one day after the other.

Rows lie in buckets by a hash of the address. A merge rewrites only the buckets in which the
day lists an address, beside the old ones. Then one small file, the head, names the version
to read for every bucket: readers see the table before the merge or after it, and a merge
that fails leaves no trace for them. Merging a day again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.sources.snapshots import exists

BUCKETS = 64
ENTRY = "struct<feed:string,last:date>"
ROWS = (f"address string, first_seen date, feeds array<{ENTRY}>, "
        "newest struct<age:int,undated:boolean,date_age:int,untyped:boolean,type:string,feed:string,source_date:date,dt:date>")


def entries(rows: DataFrame) -> DataFrame:
    """Clean rows of any days as rows of the master table.

    ``feeds`` tells when each feed listed the address last; ``newest`` holds the values of the
    newest row, by latest source_date (null last), smallest type (null last) and feed.
    """
    newest = F.struct(F.negate(F.unix_date("dt")).alias("age"), F.col("source_date").isNull().alias("undated"),
                      F.negate(F.unix_date("source_date")).alias("date_age"), F.col("type").isNull().alias("untyped"), "type", "feed", "source_date", "dt")
    each = rows.groupBy("address", "feed").agg(F.min("dt").alias("first"), F.max("dt").alias("last"), F.min(newest).alias("newest"))
    return each.groupBy("address").agg(F.min("first").alias("first_seen"), F.collect_list(F.struct("feed", "last")).alias("feeds"),
                                       F.min("newest").alias("newest"))


def merged(both: DataFrame) -> DataFrame:
    """Master rows of which several may hold one address, as one row each."""
    every = F.flatten(F.collect_list("feeds"))
    rows = both.groupBy("address").agg(F.min("first_seen").alias("first_seen"), F.array_distinct(every).alias("feeds"), F.min("newest").alias("newest"))
    last = F.filter("feeds", lambda x: ~F.exists("feeds", lambda y: (y["feed"] == x["feed"]) & (y["last"] > x["last"])))
    return rows.withColumn("feeds", F.array_sort(last))


class MasterTable:
    """The table below one folder: ``data/version=<n>/bucket=<b>`` and ``heads/version=<n>``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def head(self) -> tuple[int, dict[int, int]]:
        """The newest version, and the version to read for each bucket that holds rows."""
        if not exists(self.spark, f"{self.path}/heads"):
            return 0, {}
        heads = self.spark.read.schema("bucket int, of int, version int").parquet(f"{self.path}/heads")
        top = heads.agg(F.max("version")).first()[0]
        return top or 0, {r.bucket: r.of for r in heads.filter(F.col("version") == top).collect()} if top else {}

    def _read(self, buckets: dict[int, int]) -> DataFrame:
        places = [f"{self.path}/data/version={v}/bucket={b}" for b, v in buckets.items()]
        return self.spark.read.schema(ROWS).parquet(*places) if places else self.spark.createDataFrame([], ROWS)

    def read(self) -> DataFrame:
        return self._read(self.head()[1])

    def upsert(self, rows: DataFrame) -> None:
        """Merge clean rows (feed, dt, address, type, source_date), as a rule those of one day."""
        bucket = F.pmod(F.xxhash64("address"), F.lit(BUCKETS)).cast("int")
        version, buckets = self.head()
        day = entries(rows).withColumn("bucket", bucket).cache()
        touched = [r.bucket for r in day.select("bucket").distinct().collect()]
        if touched:
            held = self._read({b: v for b, v in buckets.items() if b in touched})
            (merged(held.unionByName(day.drop("bucket"))).withColumn("bucket", bucket).repartition("bucket")
             .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket")
             .parquet(f"{self.path}/data/version={version + 1}"))
            now = buckets | dict.fromkeys(touched, version + 1)
            (self.spark.createDataFrame(list(now.items()), "bucket int, of int").coalesce(1)
             .write.mode("overwrite").parquet(f"{self.path}/heads/version={version + 1}"))
        day.unpersist()


def master_report(master: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per address ever listed: address, first_seen, last_seen, n_feeds, type, source_date, current.

    An address is current if a feed's latest accepted landing lists it.
    """
    latest = accepted.groupBy("feed").agg(F.max("dt").alias("last")).agg(F.collect_set(F.struct("feed", "last"))).scalar()
    return master.select(
        "address", "first_seen", F.col("newest.dt").alias("last_seen"), F.size("feeds").cast("bigint").alias("n_feeds"),
        F.col("newest.type").alias("type"), F.col("newest.source_date").alias("source_date"), F.coalesce(F.arrays_overlap("feeds", latest), F.lit(False)).alias("current"))
