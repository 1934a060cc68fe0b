"""Reports over the kept rows and the raw log.

Every report is a grouped aggregation with map-side partial aggregation, so
a hot key (one title may hold a tenth of all rows) is reduced to one row per
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.columns import (
    EVENT_CODE, channel_of, contains_code, hour_key, octet_over, parse_utc, utc_day,
)
from starweave.operators.incremental import with_arrival_day
from starweave.operators.star import derive_columns, kept_rows



def platform_site_counts(raw: DataFrame, code: str = EVENT_CODE) -> DataFrame:
    """Kept rows per (platform, site); a null platform is its own group."""
    return (kept_rows(raw, code).groupBy("platform_type", "site")
            .agg(F.count(F.lit(1)).alias("event_count")))


def events_per_minute_by_site(raw: DataFrame, code: str = EVENT_CODE) -> DataFrame:
    """Kept rows per UTC minute and site."""
    return (kept_rows(raw, code).where(F.col("datetime_skey").isNotNull())
            .groupBy("datetime_skey", "site").agg(F.count(F.lit(1)).alias("event_count")))


def top_videos_per_day(raw: DataFrame, k: int = 10, code: str = EVENT_CODE) -> DataFrame:
    """The ``k`` titles with most kept rows on each UTC day (ties by title).

    The rank filter lets Spark keep only the top ``k`` per day in every task
    before the shuffle by day (a partial window group limit), so a day's
    task never receives all of that day's titles.
    """
    counts = (kept_rows(raw, code)
              .where(F.col("datetime_skey").isNotNull() & F.col("video_title").isNotNull())
              .groupBy(utc_day("datetime_skey").alias("day"), "video_title")
              .agg(F.count(F.lit(1)).alias("event_count")))
    order = [F.col("event_count").desc(), F.col("video_title").asc()]
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "day", F.col("rank").cast("int").alias("rank"), "video_title", "event_count")


def hourly_channel_volume(raw: DataFrame) -> DataFrame:
    """Raw rows with a readable time per UTC hour and channel."""
    instant = parse_utc("date_time")
    return (raw.select(hour_key(instant).alias("hour"), channel_of("title_path").alias("channel"))
            .where(F.col("hour").isNotNull())
            .groupBy("hour", "channel").agg(F.count(F.lit(1)).alias("rows")))


def _day_site_titles(raw: DataFrame, code: str) -> DataFrame:
    return (kept_rows(raw, code)
            .where(F.col("datetime_skey").isNotNull() & F.col("video_title").isNotNull())
            .select(utc_day("datetime_skey").alias("day"), "site", "video_title"))


def daily_distinct_titles(raw: DataFrame, code: str = EVENT_CODE) -> DataFrame:
    """Exact distinct titles per UTC day and site."""
    return (_day_site_titles(raw, code).groupBy("day", "site")
            .agg(F.count_distinct("video_title").alias("distinct_titles")))


def daily_distinct_titles_approx(raw: DataFrame, code: str = EVENT_CODE,
                                 rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct titles per UTC day and site
    (relative standard deviation ``rsd``); one small sketch per group."""
    return (_day_site_titles(raw, code).groupBy("day", "site")
            .agg(F.approx_count_distinct("video_title", rsd).cast("double").alias("approx_titles")))


def platform_daily_share(raw: DataFrame, code: str = EVENT_CODE) -> DataFrame:
    """Each platform label's share of a UTC day's kept rows."""
    counts = (kept_rows(raw, code).where(F.col("datetime_skey").isNotNull())
              .groupBy(utc_day("datetime_skey").alias("day"), "platform_type")
              .agg(F.count(F.lit(1)).alias("event_count")))
    # At most a few labels per day, so the per-day window is tiny.
    day_total = F.sum("event_count").over(Window.partitionBy("day"))
    return counts.select("day", "platform_type", "event_count",
                         (F.col("event_count") / day_total).alias("share"))


def unknown_channels(raw: DataFrame, code: str = EVENT_CODE) -> DataFrame:
    """Channels of kept rows that match no platform rule."""
    return (kept_rows(raw, code)
            .where(F.col("title_path").isNotNull() & F.col("platform_type").isNull())
            .groupBy("channel", "site").agg(F.count(F.lit(1)).alias("rows"))
            .select("channel", "rows", "site"))


def file_quality(raw: DataFrame, code: str = EVENT_CODE, events_bytes: int = 150) -> DataFrame:
    """Per raw file: rows, kept rows and the kinds of bad values met."""
    d = derive_columns(raw)
    kept = contains_code("events", code)
    kept = F.coalesce(kept, F.lit(False))
    instant = parse_utc("date_time")
    return d.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(kept).alias("kept_rows"),
        F.count_if(F.col("date_time").isNull()).alias("null_time"),
        F.count_if(F.col("date_time").isNotNull() & instant.isNull()).alias("bad_time"),
        F.count_if(F.col("title_path").isNull()).alias("null_title"),
        F.count_if(kept & F.col("title_path").isNotNull() & F.col("platform_type").isNull())
        .alias("unknown_platform"),
        F.count_if(octet_over("events", events_bytes)).alias("long_events"),
    )


def late_rows(raw: DataFrame, arrivals: DataFrame, late_minutes: int = 60,
              raw_folder: str = "raw") -> DataFrame:
    """Per raw file, rows whose time is more than ``late_minutes`` before the
    file's first arrival notice."""
    first_seen = (arrivals.where(F.col("folder") == raw_folder)
                  .groupBy("file_path").agg(F.min("arrived_at").alias("arrived_at")))
    timed = (raw.select("file_name", parse_utc("date_time").alias("at"))
             .where(F.col("at").isNotNull()))
    lag_us = F.unix_micros("arrived_at") - F.unix_micros("at")
    joined = timed.join(first_seen, timed.file_name == first_seen.file_path)
    return (joined.where(lag_us > F.lit(late_minutes * 60 * 1_000_000))
            .groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.max(F.floor(lag_us / F.lit(60 * 1_000_000))).cast("bigint")
                 .alias("max_late_minutes")))


def title_channel_spread(raw: DataFrame, code: str = EVENT_CODE) -> DataFrame:
    """Titles of kept rows that appear under two or more channels (still one
    video member each): channels, sites and rows per title."""
    return (kept_rows(raw, code).where(F.col("video_title").isNotNull())
            .groupBy("video_title")
            .agg(F.count_distinct("channel").alias("channels"), F.count_distinct("site").alias("sites"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.col("channels") > 1))


def minute_coverage(raw: DataFrame, code: str = EVENT_CODE) -> DataFrame:
    """Per UTC hour and site with kept events: minutes with events, minutes
    without, and how many hours without any event came before it (null for the
    site's first hour), to spot missing or late raw files."""
    rows = kept_rows(raw, code).where(F.col("datetime_skey").isNotNull())
    m = F.col("datetime_skey")
    hour = F.make_timestamp_ntz(F.year(m), F.month(m), F.dayofmonth(m), F.hour(m), F.lit(0), F.lit(0))
    before = F.lag("hour").over(Window.partitionBy("site").orderBy("hour"))
    hours_since = 24 * F.datediff("hour", before) + F.hour("hour") - F.hour(before)
    return (rows.select(hour.alias("hour"), "site", "datetime_skey")
            .groupBy("hour", "site").agg(F.count_distinct("datetime_skey").alias("active_minutes"))
            .select("hour", "site", "active_minutes",
                    (F.lit(60) - F.col("active_minutes")).alias("missing_minutes"),
                    (hours_since - 1).cast("long").alias("empty_hours_before")))


def title_variants(raw: DataFrame, code: str = EVENT_CODE) -> DataFrame:
    """Titles of kept rows that equal another one but for letter case and
    spaces at the ends, with their rows. The titles stay distinct members."""
    titles = (kept_rows(raw, code).where(F.col("video_title").isNotNull())
              .groupBy("video_title").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("folded_title", F.lower(F.trim("video_title"))))
    variants = F.count(F.lit(1)).over(Window.partitionBy("folded_title"))
    return (titles.withColumn("_variants", variants).where(F.col("_variants") > 1)
            .select("folded_title", "video_title", "rows"))


def video_lifecycle(raw: DataFrame, code: str = EVENT_CODE) -> DataFrame:
    """Each title's first and last minute, active days and events by platform.

    Rows are counted per title and day first, so distinct days need no
    second pass over the log.
    """
    platform = F.col("platform_type")
    per_day = (kept_rows(raw, code).where(F.col("video_title").isNotNull())
               .groupBy("video_title", utc_day("datetime_skey").alias("day"))
               .agg(F.count(F.lit(1)).alias("events"), F.min("datetime_skey").alias("first"),
                    F.max("datetime_skey").alias("last"), F.count_if(platform == "Desktop").alias("desktop"),
                    F.count_if(platform == "Platform").alias("mobile"),
                    F.count_if(platform.isNull()).alias("other")))
    return per_day.groupBy("video_title").agg(
        F.sum("events").alias("event_count"), F.min("first").alias("first_minute"),
        F.max("last").alias("last_minute"), F.count("day").alias("active_days"),
        F.sum("desktop").alias("desktop_events"), F.sum("mobile").alias("mobile_events"),
        F.sum("other").alias("other_events"))


def completeness_by_delay(raw: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``day, days_after, event_count, complete_share``: the kept events of each UTC
    day by how many days later their file arrived, and the share of the day's
    events there by then. Rows of unannounced files and rows without a minute
    are left out; ``days_after`` is negative for a file that came before the event."""
    day = F.to_date("datetime_skey")
    counts = (kept_rows(with_arrival_day(raw, arrivals)).where("datetime_skey IS NOT NULL")
              .groupBy(day.alias("day"), F.date_diff("arrival_date", day).alias("days_after"))
              .agg(F.count(F.lit(1)).alias("event_count")))
    of_day = Window.partitionBy("day")
    return counts.withColumn("complete_share", F.sum("event_count").over(of_day.orderBy("days_after"))
                             / F.sum("event_count").over(of_day))
