"""When the files of a feed's published days are uploaded, if some uploads break off."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARTIFACTS = ("data", "archive", "manifest")


def delivery_schedule(published: DataFrame, faults: DataFrame, first_day: _dt.date, last_day: _dt.date) -> DataFrame:
    """The run that writes each due file: feed, dt, artifact, run_dt (null if none does).

    ``published`` holds (feed, dt), each due as one file per artifact. The run of a day
    writes what is due up to that day, oldest first; a fault (feed, dt, accepted) lets it
    write only so many files. Of several faults of a run the smallest counts, and a
    negative one counts as 0.

    Files written up to a day are min(files due, files written the day before + files
    accepted). Unrolled, that is a running minimum over running sums, so windows over a
    feed's days give the answer for all runs at once.
    """
    days = published.select("feed").distinct().withColumn("dt", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
    limits = faults.groupBy("feed", "dt").agg(F.greatest(F.min("accepted"), F.lit(0)).cast("bigint").alias("accepted"))
    due = published.select("feed", "dt", F.lit(len(ARTIFACTS)).cast("bigint").alias("new"))
    until = Window.partitionBy("feed").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    runs = (days.join(due, ["feed", "dt"], "left").join(limits, ["feed", "dt"], "left")
            .withColumn("due", F.sum(F.coalesce("new", F.lit(0))).over(until))
            .withColumn("taken", F.sum(F.least(F.coalesce("accepted", "due"), F.col("due"))).over(until))
            .withColumn("written", F.col("taken") + F.least(F.lit(0), F.min(F.col("due") - F.col("taken")).over(until)))
            .withColumn("before", F.lag("written", 1, 0).over(Window.partitionBy("feed").orderBy("dt"))))
    uploads = (runs.filter("written > before")
               .select("feed", F.col("dt").alias("run_dt"), F.explode(F.sequence(F.col("before") + 1, F.col("written"))).alias("number")))
    rank = F.row_number().over(Window.partitionBy("feed").orderBy("dt"))
    files = (published.select("feed", "dt", rank.alias("rank"))
             .select("feed", "dt", "rank", F.posexplode(F.array(*map(F.lit, ARTIFACTS))).alias("place", "artifact"))
             .withColumn("number", ((F.col("rank") - 1) * len(ARTIFACTS) + F.col("place") + 1).cast("bigint")))
    return files.join(uploads, ["feed", "number"], "left").select("feed", "dt", "artifact", "run_dt")
