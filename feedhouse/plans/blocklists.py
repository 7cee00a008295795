"""Jobs on the combined block list of all feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.functions.columns import domain_of
from feedhouse.operators import blocklist as B
from feedhouse.operators import history as H
from feedhouse.plans.common import Pipeline, latest_day
from feedhouse.sources.tables import FeedTables


def blocklist_deltas(spark: SparkSession, root: str) -> DataFrame:
    """What mail filters add to and drop from their copy of the combined block list each day."""
    p = Pipeline(FeedTables(spark, root))
    return B.blocklist_deltas(p.clean, p.accepted)


def mail_log_exposure(mails: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    """Mails (recipient, sent_on and any other columns) sent to addresses on the combined list, then or later."""
    return B.mail_exposure(mails, B.listed_intervals(blocklist_deltas(spark, root)))


def feed_contribution(spark: SparkSession, root: str) -> DataFrame:
    """What each feed adds to the combined block list, and how early it reports."""
    p = Pipeline(FeedTables(spark, root))
    exported = H.blocklist_export(p.clean, p.accepted, latest_day(p.tables))
    return B.feed_contribution(p.tables.feeds, H.address_history(p.clean), exported)


def compact_blocklist(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The combined block list as of a date, by default the latest, without entries that a listed domain covers."""
    p = Pipeline(FeedTables(spark, root))
    return B.compact_blocklist(H.blocklist_export(p.clean, p.accepted, as_of or latest_day(p.tables)))


def lookalike_domains(spark: SparkSession, root: str) -> DataFrame:
    """Listed domains that are one typing slip away from another, and when each was first listed."""
    domains = (Pipeline(FeedTables(spark, root)).clean.groupBy(F.trim(domain_of(F.col("address"))).alias("domain"))
               .agg(F.min("dt").alias("first")).filter("domain != ''"))
    return B.lookalike_domains(domains)
