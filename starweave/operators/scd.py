"""Slowly changing product dimensions (Type 1 and Type 2).

A Type 2 dimension holds one row per version: surrogate key, natural key
``product_id``, the tracked attributes, a ``Y``/``N`` current flag and an
inclusive validity range with open versions ending 9999-12-31.

Feeds are applied without a driver loop over dates. A product's versions
depend only on its own feed rows, so one window pass per product finds, for
every feed day, the values that were open just before it: the previous feed
row of the same product if there is one, else the dimension's open version.
Version-creating rows then get keys from one global dense numbering ordered
by (feed date, new before changed, product_id), which is exactly the order
of applying the days one after another.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.columns import utc_date
from starweave.operators.keys import dense_keys, next_key

KEY = "product_id"
SKEY = "product_skey"
TRACKED = ["product", "price", "location"]
OPEN_END = dt.date(9999, 12, 31)
DIM_COLUMNS = [SKEY, KEY, "product", "price", "location", "current_flag", "start_date", "end_date"]



def _same(left: list[Column], right: list[Column]) -> Column:
    """Null-safe equality of tracked values, compared as text."""
    return reduce(lambda a, b: a & b,
                  [l.cast("string").eqNullSafe(r.cast("string")) for l, r in zip(left, right)])


def current_versions(dim: DataFrame) -> DataFrame:
    """Rows whose current_flag is exactly ``Y``."""
    return dim.where(F.col("current_flag") == "Y")


def versions_valid_between(dim: DataFrame, first_day, last_day=None) -> DataFrame:
    """Versions valid on any day of [first_day, last_day] (both inclusive);
    with one day, the versions valid on it. The flag plays no part."""
    last_day = first_day if last_day is None else last_day
    return dim.where((F.col("start_date") <= F.lit(last_day)) & (F.col("end_date") >= F.lit(first_day)))


def open_version_per_member(dim: DataFrame) -> DataFrame:
    """One open version per member (the latest-starting if several):
    product_id, o_skey, o_start and the tracked values as o_<name>."""
    best = F.max(F.struct("start_date", SKEY, *TRACKED))
    return (current_versions(dim).groupBy(KEY).agg(best.alias("_o"))
            .select(KEY, F.col(f"_o.{SKEY}").alias("o_skey"), F.col("_o.start_date").alias("o_start"),
                    *[F.col(f"_o.{c}").alias(f"o_{c}") for c in TRACKED]))


def feed_winners(feed: DataFrame) -> DataFrame:
    """The counting row per (feed_date, product_id): latest received_at,
    ties by the largest (product, price, location)."""
    best = F.max(F.struct("received_at", *TRACKED))
    return (feed.groupBy("feed_date", KEY).agg(best.alias("_w"))
            .select("feed_date", KEY, *[F.col(f"_w.{c}").alias(c) for c in TRACKED],
                    F.col("_w.received_at").alias("received_at")))


def quarantine_conflicts(feed: DataFrame) -> DataFrame:
    """Feed rows that differ in a tracked value from the counting row of
    their (feed_date, product_id); exact repeats of it are not conflicts."""
    w = feed_winners(feed).select("feed_date", KEY, *[F.col(c).alias(f"w_{c}") for c in TRACKED])
    joined = feed.join(w, ["feed_date", KEY])
    same = _same([F.col(c) for c in TRACKED], [F.col(f"w_{c}") for c in TRACKED])
    return joined.where(~same).select(*feed.columns)


def detect_changes(dim: DataFrame, feed_day: DataFrame) -> DataFrame:
    """Label each product of one day's feed ``new``, ``changed`` or
    ``unchanged`` against its open version."""
    rows = feed_winners(feed_day).join(open_version_per_member(dim), KEY, "left")
    same = _same([F.col(c) for c in TRACKED], [F.col(f"o_{c}") for c in TRACKED])
    change = (F.when(F.col("o_skey").isNull(), "new").when(same, "unchanged").otherwise("changed"))
    return rows.select("feed_date", KEY, change.alias("change"))


def classify_feed_history(dim: DataFrame, feed: DataFrame) -> DataFrame:
    """Every counting feed row, labelled as if the feed days were applied in
    ascending order: feed_date, product_id, tracked values, change, and the
    open version's key (o_skey).

    Rows on or before the start of a member's open version were already
    applied and are left out, so applying a feed again changes nothing.
    """
    rows = feed_winners(feed).join(open_version_per_member(dim), KEY, "left")
    rows = rows.where(F.col("o_start").isNull() | (F.col("feed_date") > F.col("o_start")))
    w = Window.partitionBy(KEY).orderBy("feed_date")
    had_prev = F.lag("feed_date").over(w).isNotNull()
    base = [F.when(had_prev, F.lag(c).over(w)).otherwise(F.col(f"o_{c}")) for c in TRACKED]
    has_base = had_prev | F.col("o_skey").isNotNull()
    same = _same([F.col(c) for c in TRACKED], base)
    change = F.when(~has_base, "new").when(same, "unchanged").otherwise("changed")
    return rows.select("feed_date", KEY, *TRACKED, "o_skey", change.alias("change"))


def apply_type2(dim: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply all feed days to a Type 2 dimension.

    Returns (new dimension, classified feed rows). Changed members' open
    versions close the day before the change; new and changed members get an
    open version from the feed day with keys after the largest existing key.
    """
    history = classify_feed_history(dim, feed)
    creating = history.where(F.col("change") != "unchanged").select(
        "feed_date", KEY, *TRACKED, "o_skey",
        F.when(F.col("change") == "new", 0).otherwise(1).alias("_kind"))
    keyed = dense_keys(creating, ["feed_date", "_kind", KEY], SKEY, start=next_key(dim, SKEY))
    w = Window.partitionBy(KEY).orderBy("feed_date")
    next_start = F.lead("feed_date").over(w)
    new_versions = keyed.select(
        SKEY, KEY, *TRACKED,
        F.when(next_start.isNull(), "Y").otherwise("N").alias("current_flag"),
        F.col("feed_date").alias("start_date"),
        F.coalesce(F.date_sub(next_start, 1), F.lit(OPEN_END)).alias("end_date"))
    closes = (creating.where(F.col("o_skey").isNotNull()).groupBy("o_skey")
              .agg(F.min("feed_date").alias("_first_change")))
    closed = dim.join(closes, dim[SKEY] == closes["o_skey"], "left")
    is_closed = F.col("_first_change").isNotNull()
    updated = closed.select(
        SKEY, KEY, *TRACKED,
        F.when(is_closed, "N").otherwise(F.col("current_flag")).alias("current_flag"),
        "start_date",
        F.when(is_closed, F.date_sub("_first_change", 1)).otherwise(F.col("end_date")).alias("end_date"))
    return updated.select(*DIM_COLUMNS).unionByName(new_versions.select(*DIM_COLUMNS)), history


def changes_per_day(feed: DataFrame, history: DataFrame) -> DataFrame:
    """New, changed and unchanged products per feed date (zeros included)."""
    counts = history.groupBy("feed_date").agg(
        F.count_distinct(F.when(F.col("change") == "new", F.col(KEY))).alias("new_members"),
        F.count_distinct(F.when(F.col("change") == "changed", F.col(KEY))).alias("changed"),
        F.count_distinct(F.when(F.col("change") == "unchanged", F.col(KEY))).alias("unchanged"))
    days = feed.select("feed_date").distinct()
    return days.join(counts, "feed_date", "left").select(
        "feed_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                       for c in ("new_members", "changed", "unchanged")])


def upsert_type1(dim: DataFrame, feed: DataFrame) -> DataFrame:
    """Type 1: the latest feed values overwrite each member's attributes
    (nulls included); ids new to the dimension get keys after its largest
    key, in id order; members absent from the feed keep their values."""
    start = open_version_per_member(dim).select(KEY, F.col("o_skey").alias(SKEY),
                                                *[F.col(f"o_{c}").alias(c) for c in TRACKED])
    best = F.max(F.struct("feed_date", "received_at", *TRACKED))
    latest = (feed.groupBy(KEY).agg(best.alias("_l"))
              .select(KEY, F.lit(True).alias("_in_feed"),
                      *[F.col(f"_l.{c}").alias(f"f_{c}") for c in TRACKED]))
    merged = start.join(latest, KEY, "full_outer")
    in_feed = F.coalesce(F.col("_in_feed"), F.lit(False))
    known = merged.where(F.col(SKEY).isNotNull()).select(
        SKEY, KEY, *[F.when(in_feed, F.col(f"f_{c}")).otherwise(F.col(c)).alias(c) for c in TRACKED])
    fresh = merged.where(F.col(SKEY).isNull()).select(
        KEY, *[F.col(f"f_{c}").alias(c) for c in TRACKED])
    fresh = dense_keys(fresh, [KEY], SKEY, start=next_key(dim, SKEY))
    return known.unionByName(fresh.select(SKEY, KEY, *TRACKED))


def point_in_time(lookups: DataFrame, dim: DataFrame) -> DataFrame:
    """For each lookup, the version valid on asked_at's UTC date (both ends
    inclusive; the latest-starting if several); nulls when none."""
    asked = lookups.select("lookup_id", KEY, utc_date("asked_at").alias("_day"))
    versions = dim.select(F.col(KEY).alias("_id"), SKEY, "price", "location", "start_date", "end_date")
    joined = asked.join(versions, (asked[KEY] == versions["_id"])
                        & asked["_day"].between(versions["start_date"], versions["end_date"]), "left")
    best = F.max(F.struct("start_date", SKEY, "price", "location"))
    return (joined.groupBy("lookup_id", KEY).agg(best.alias("_v"))
            .select("lookup_id", KEY, F.col(f"_v.{SKEY}").alias(SKEY),
                    F.col("_v.price").alias("price"), F.col("_v.location").alias("location")))


def restated_prices(lookups: DataFrame, feed: DataFrame, dim: DataFrame) -> DataFrame:
    """For each lookup the price known when it was asked and the price the
    history gives now: ``lookup_id, product_id, price_then, price_now,
    feed_date_then, feed_date_now, restated``.

    A price comes from the latest feed date up to the day asked about (then the
    latest received row), or from the dimension if no feed row applies. ``feed``
    has ``landed_at``; what landed after the question was not known then.
    """
    asked = lookups.select("lookup_id", KEY, "asked_at", utc_date("asked_at").alias("_day"))
    rows = feed.select(F.col(KEY).alias("_id"), "landed_at",
                       F.struct("feed_date", "received_at", "product", "price", "location").alias("_row"))
    known = F.when(F.col("landed_at") <= F.col("asked_at"), F.col("_row"))
    found = (asked.join(rows, (asked[KEY] == F.col("_id")) & (F.col("_row.feed_date") <= F.col("_day")), "left")
             .groupBy("lookup_id", KEY).agg(F.max(known).alias("_then"), F.max("_row").alias("_now"))
             .join(point_in_time(lookups, dim).select("lookup_id", "price"), "lookup_id"))
    price = lambda row: F.when(F.col(row).isNull(), F.col("price")).otherwise(F.col(f"{row}.price"))
    return found.select("lookup_id", KEY, price("_then").alias("price_then"), price("_now").alias("price_now"),
                        F.col("_then.feed_date").alias("feed_date_then"), F.col("_now.feed_date").alias("feed_date_now"),
                        (~price("_then").eqNullSafe(price("_now"))).alias("restated"))


def current_key(lookups: DataFrame, dim: DataFrame) -> DataFrame:
    """Each lookup with the key of its product's open version."""
    open_ = open_version_per_member(dim).select(KEY, F.col("o_skey").alias(SKEY))
    return lookups.join(open_, KEY, "left").select("lookup_id", KEY, SKEY)


def integrity_problems(dim: DataFrame) -> DataFrame:
    """Members breaking the Type 2 rules: open version count other than one,
    overlapping versions (pairs), end before start, flag/end mismatches.

    Overlapping pairs are counted with a sweep over start and end events per
    member rather than by pairing versions.
    """
    per_member = dim.groupBy(KEY).agg(
        F.count_if(F.col("current_flag") == "Y").alias("open_versions"),
        F.count_if(F.col("end_date") < F.col("start_date")).alias("bad_ranges"),
        F.count_if(((F.col("current_flag") == "Y") & (F.col("end_date") != F.lit(OPEN_END)))
                   | ((F.col("current_flag") == "N") & (F.col("end_date") == F.lit(OPEN_END))))
        .alias("flag_mismatches"))
    valid = dim.where(F.col("end_date") >= F.col("start_date"))
    events = valid.select(KEY, F.col("start_date").alias("d"), F.lit(1).alias("_t"),
                          F.col(SKEY).alias("_s")).unionByName(
        valid.select(KEY, F.date_add("end_date", 1).alias("d"), F.lit(-1).alias("_t"),
                     F.col(SKEY).alias("_s")))
    # Ends sort before starts on the same day: a version ending the day before
    # another starts does not overlap it.
    w = (Window.partitionBy(KEY).orderBy("d", "_t", "_s")
         .rowsBetween(Window.unboundedPreceding, -1))
    active = F.coalesce(F.sum("_t").over(w), F.lit(0))
    overlaps = (events.select(KEY, "_t", active.alias("_active"))
                .where(F.col("_t") == 1).groupBy(KEY)
                .agg(F.sum("_active").cast("bigint").alias("overlaps")))
    out = per_member.join(overlaps, KEY, "left").select(
        KEY, "open_versions", F.coalesce(F.col("overlaps"), F.lit(0)).alias("overlaps"),
        "bad_ranges", "flag_mismatches")
    return out.where((F.col("open_versions") != 1) | (F.col("overlaps") > 0)
                     | (F.col("bad_ranges") > 0) | (F.col("flag_mismatches") > 0))


def backdated_rows(feed_files: DataFrame) -> DataFrame:
    """Feed rows that landed after data of a later feed date for the same
    product, with the latest such date (``newer_feed_date``).

    The running maximum is taken over one row per product and landing time,
    so a product with very many rows needs no large window.
    """
    landings = (feed_files.where(F.col(KEY).isNotNull() & F.col("landed_at").isNotNull())
                .groupBy(KEY, "landed_at").agg(F.max("feed_date").alias("_latest")))
    earlier = Window.partitionBy(KEY).orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    newer = (landings.withColumn("newer_feed_date", F.max("_latest").over(earlier))
             .where(F.col("newer_feed_date").isNotNull()).drop("_latest"))
    return (feed_files.join(newer, [KEY, "landed_at"])
            .where(F.col("newer_feed_date") > F.col("feed_date"))
            .select(*feed_files.columns, "newer_feed_date"))
