"""The combined block list: what changes each day, who was exposed, what each feed adds, what a domain covers, look-alikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.functions.columns import domain_of


def blocklist_deltas(clean: DataFrame, accepted: DataFrame) -> DataFrame:
    """Addresses that come onto the combined list ('add') or leave it ('drop'): dt, address, change.

    A snapshot holds until the feed's next accepted one. It counts +1 for each of its
    addresses on its own day and -1 on the next one's; an address that stays adds up to 0.
    The running sum per address is the number of feeds listing it, and only days on which
    that leaves or reaches 0 give rows. An address has at most one row per day in the window.
    """
    until = accepted.select("fetch_id", F.lead("dt").over(Window.partitionBy("feed").orderBy("dt")).alias("until"))
    steps = F.array(F.struct(F.col("dt").alias("dt"), F.lit(1).alias("step")), F.struct(F.col("until").alias("dt"), F.lit(-1).alias("step")))
    events = (clean.select("fetch_id", "dt", "address").join(until, "fetch_id").select("address", F.inline(steps))
              .filter("dt is not null").groupBy("address", "dt").agg(F.sum("step").alias("step")).filter("step != 0"))
    listing = F.sum("step").over(Window.partitionBy("address").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0))
    counted = events.withColumn("feeds", listing)
    change = F.when(F.col("feeds") == 0, "drop").when(F.col("feeds") == F.col("step"), "add")
    return counted.select("dt", "address", change.alias("change")).filter("change is not null")


def listed_intervals(deltas: DataFrame) -> DataFrame:
    """Unbroken runs of dates on the combined list: address, listed_from, listed_until (exclusive; null while listed)."""
    after = F.lead("dt").over(Window.partitionBy("address").orderBy("dt"))
    return (deltas.withColumn("listed_until", after).filter("change = 'add'")
            .select("address", F.col("dt").alias("listed_from"), "listed_until"))


def mail_exposure(mails: DataFrame, intervals: DataFrame) -> DataFrame:
    """Mails to addresses that were listed when sent, or later: the columns of mails, finding, listed_on.

    ``mails`` has recipient and sent_on. The few intervals of an address travel as one
    array, so that each mail meets one row; adaptive execution splits an address that
    gets much of the mail.
    """
    spans = intervals.groupBy("address").agg(F.collect_list(F.struct("listed_from", "listed_until")).alias("spans"))
    met = mails.join(spans, F.lower("recipient") == F.col("address"))
    now = F.filter("spans", lambda s: (s["listed_from"] <= F.col("sent_on")) &
                   (s["listed_until"].isNull() | (F.col("sent_on") < s["listed_until"])))
    later = F.array_min(F.transform(F.filter("spans", lambda s: s["listed_from"] > F.col("sent_on")), lambda s: s["listed_from"]))
    listed = F.get(now, F.lit(0))["listed_from"]
    return (met.withColumn("finding", F.when(listed.isNotNull(), "listed").when(later.isNotNull(), "listed_later"))
            .withColumn("listed_on", F.coalesce(listed, later)).filter("finding is not null")
            .select(*mails.columns, "finding", "listed_on"))


def feed_contribution(feeds: DataFrame, history: DataFrame, exported: DataFrame) -> DataFrame:
    """What each feed adds: addresses, exclusive, reported_first, mean_lead_days, sole_now.

    ``history`` has one row per feed and address with first_dt, ``exported`` one per
    address now listed with its feeds. The first date in all other feeds follows from an
    address's dates in order: it is the first, or for the feed that holds it, the second.
    """
    dates = history.groupBy("address").agg(F.array_sort(F.collect_list(F.struct("first_dt", "feed"))).alias("dates"))
    each = dates.select("dates", F.posexplode("dates").alias("place", "own")).select(
        F.col("own.feed").alias("feed"), F.col("own.first_dt").alias("first_dt"),
        F.get("dates", F.when(F.col("place") == 0, 1).otherwise(0))["first_dt"].alias("others"))
    lead = F.date_diff("others", "first_dt")
    sums = each.groupBy("feed").agg(F.count("*").alias("addresses"), F.count_if(F.col("others").isNull()).alias("exclusive"),
                                    F.count_if(lead > 0).alias("reported_first"), F.avg(lead).alias("mean_lead_days"))
    sole = exported.filter("size(feeds) = 1").groupBy(F.element_at("feeds", 1).alias("feed")).agg(F.count("*").alias("sole_now"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return (feeds.select("feed").join(sums, "feed", "left").join(sole, "feed", "left")
            .select("feed", count("addresses"), count("exclusive"), count("reported_first"), "mean_lead_days", count("sole_now")))


def compact_blocklist(entries: DataFrame) -> DataFrame:
    """Entries (address) that no listed domain covers, with the number of entries each one covers.

    A domain, an entry without '@', covers addresses at it and below it, and the domains below
    it. An entry meets the domains above it as equal keys: its host, and what follows each of
    the host's dots. The shortest one listed covers all the others, so it stands for the entry.
    """
    labels = F.split(domain_of(F.col("address")), r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    covered = (entries.select("address", F.explode(above).alias("domain")).filter("domain != address")
               .join(entries.filter("not contains(address, '@')").select(F.col("address").alias("domain")), "domain")
               .groupBy("address").agg(F.min_by("domain", F.length("domain")).alias("cover")))
    return (entries.select("address").join(covered, "address", "left").groupBy(F.coalesce("cover", "address").alias("address"))
            .agg((F.count("*") - 1).alias("covers")))


def lookalike_domains(domains: DataFrame) -> DataFrame:
    """Pairs of domains (domain, first) one typing slip apart: domain_a, domain_b, first_a, first_b.

    Each slip has a key of its own that only such pairs share, so a pair meets once, and a
    key has no more domains than there are characters to type: for a replaced character, the
    domain without it and its place; for a swap, the domain with the two in order and their
    place. A domain with a character removed meets the one that is written like the rest.
    """
    d, size = F.col("domain"), F.length("domain")
    without = lambda i: F.concat(F.substring(d, F.lit(1), i - 1), F.substring(d, i + 1, size))
    letter = lambda i: F.substring(d, i, F.lit(1))
    in_order = lambda i: F.concat(F.substring(d, F.lit(1), i - 1), F.least(letter(i), letter(i + 1)),
                                  F.greatest(letter(i), letter(i + 1)), F.substring(d, i + 2, size))
    places = F.sequence(F.lit(1), size)
    slip = lambda kind, text: lambda i: F.struct(F.lit(kind).alias("kind"), i.alias("place"), F.xxhash64(text(i)).alias("hash"))
    swaps = F.transform(F.filter(places, lambda i: (i < size) & (letter(i) != letter(i + 1))), slip("swap", in_order))
    slips = domains.select("domain", "first", F.inline(F.concat(F.transform(places, slip("replace", without)), swaps)))
    cut = domains.select("domain", "first", F.explode(F.array_distinct(F.transform(places, lambda i: F.xxhash64(without(i))))).alias("hash"))

    keys = [c for c in slips.columns if c not in domains.columns]
    side = lambda rows, end: rows.withColumnsRenamed({"domain": f"domain_{end}", "first": f"first_{end}"})
    equal = side(slips, "a").join(side(slips, "b"), keys).filter("domain_a < domain_b")
    longer = side(cut, "a").join(side(domains.withColumn("hash", F.xxhash64("domain")), "b"), "hash")
    # Different texts can have equal hashes, so the texts decide.
    swapped = F.concat(F.expr("substring(domain_a, 1, place - 1)"), F.expr("substring(domain_a, place + 1, 1)"),
                       F.expr("substring(domain_a, place, 1)"), F.expr("substring(domain_a, place + 2)"))
    one_edit = F.levenshtein("domain_a", "domain_b") == 1
    both = [F.struct(F.col(f"domain_{e}").alias("domain"), F.col(f"first_{e}").alias("first")) for e in "ab"]
    ordered = longer.filter(one_edit).select(F.least(*both).alias("a"), F.greatest(*both).alias("b"))
    return (equal.filter(F.when(F.col("kind") == "swap", swapped == F.col("domain_b")).otherwise(one_edit))
            .select("domain_a", "domain_b", "first_a", "first_b")
            .unionByName(ordered.select(*[F.col(f"{e}.{c}").alias(f"{c}_{e}") for c in ("domain", "first") for e in "ab"])))
