"""Jobs that profile the raw video log and report on its kept events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starweave.operators import profile, redelivery, reports
from starweave.session import read_table, work_dir


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "video_log")


def event_code_filter(spark: SparkSession, tables_dir: str, code: str = "206") -> DataFrame:
    """Raw rows whose events contain the code anywhere, unchanged."""
    return profile.filter_event_code(_raw(spark, tables_dir), code)


def utc_timestamp_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct timestamp texts with their UTC instants."""
    return profile.parsed_timestamps(_raw(spark, tables_dir))


def minute_key_derive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct timestamp texts with their UTC minute keys."""
    return profile.minute_keys(_raw(spark, tables_dir))


def title_split_bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct title paths cut into at most five parts."""
    return profile.bounded_splits(_raw(spark, tables_dir))


def title_split_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct title paths split at every delimiter."""
    return profile.full_splits(_raw(spark, tables_dir))


def video_title_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct title paths with their video titles."""
    return profile.video_titles(_raw(spark, tables_dir))


def platform_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct channels with their platform labels."""
    return profile.platform_labels(_raw(spark, tables_dir))


def site_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct channels with their site labels."""
    return profile.site_labels(_raw(spark, tables_dir))


def dense_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct titles of the whole log numbered densely in binary order."""
    return profile.title_keys(_raw(spark, tables_dir))


def raw_distinct_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per channel over the whole log."""
    return profile.distinct_channels(_raw(spark, tables_dir))


def raw_max_length_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest value of each raw column in characters and bytes."""
    return profile.max_lengths(_raw(spark, tables_dir))


def raw_length_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate length percentiles of the raw text columns."""
    return profile.length_quantiles(_raw(spark, tables_dir), ["date_time", "title_path", "events"])


def event_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and rows of every event code."""
    return profile.code_counts(_raw(spark, tables_dir))


def raw_repeated_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows occurring more than once."""
    return profile.repeated_rows(_raw(spark, tables_dir))


def platform_site_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept events per platform and site."""
    return reports.platform_site_counts(_raw(spark, tables_dir))


def events_per_minute_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept events per UTC minute and site."""
    return reports.events_per_minute_by_site(_raw(spark, tables_dir))


def top_videos_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most watched titles of each UTC day."""
    return reports.top_videos_per_day(_raw(spark, tables_dir))


def hourly_channel_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per UTC hour and channel."""
    return reports.hourly_channel_volume(_raw(spark, tables_dir))


def daily_distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct titles with kept events per UTC day and site."""
    return reports.daily_distinct_titles(_raw(spark, tables_dir))


def daily_distinct_titles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct titles per UTC day and site."""
    return reports.daily_distinct_titles_approx(_raw(spark, tables_dir))


def platform_daily_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each platform's share of a day's kept events."""
    return reports.platform_daily_share(_raw(spark, tables_dir))


def unknown_channel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels of kept rows that match no platform rule."""
    return reports.unknown_channels(_raw(spark, tables_dir))


def raw_file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw file, kept rows and bad values."""
    return reports.file_quality(_raw(spark, tables_dir))


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw file, rows more than an hour older than the file's arrival."""
    return reports.late_rows(_raw(spark, tables_dir), read_table(spark, tables_dir, "file_arrivals"))


def title_channel_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles of kept rows shared by several channels."""
    return reports.title_channel_spread(_raw(spark, tables_dir))


def minute_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes with and without kept events per UTC hour and site, and the
    empty hours before each."""
    return reports.minute_coverage(_raw(spark, tables_dir))


def title_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles of both raw logs that differ only in case or outer spaces."""
    return reports.title_variants(_raw(spark, tables_dir).unionByName(read_table(spark, tables_dir, "wh_raw_log")))


def video_lifecycle_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last minute, active days and events by platform per title."""
    return reports.video_lifecycle(_raw(spark, tables_dir))


def raw_redelivery_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw log with one delivery of every file, and the list of files
    delivered more than once; return the cleaned log."""
    out = work_dir(spark, "raw_redelivery_removal", fresh=True)
    redelivery.counted_deliveries(_raw(spark, tables_dir)).write.parquet(f"{out}/counted")
    counted = spark.read.parquet(f"{out}/counted")
    redelivery.redelivered_files(counted).write.parquet(f"{out}/redelivered_files")
    redelivery.one_delivery(counted).write.parquet(f"{out}/video_log")
    return spark.read.parquet(f"{out}/video_log")


def daily_count_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How complete each day's event count is after how many days."""
    return reports.completeness_by_delay(_raw(spark, tables_dir), read_table(spark, tables_dir, "file_arrivals"))
