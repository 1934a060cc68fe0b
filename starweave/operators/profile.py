"""Profiling of the raw log: channels, splits, lengths, timestamps, codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.columns import (
    EVENT_CODE, channel_of, classify_platform, classify_site, contains_code,
    event_codes, minute_key, minute_text, parse_utc, split_all, split_bounded,
    video_title,
)
from starweave.operators.keys import dense_keys
from starweave.operators.redelivery import counted_rows


def filter_event_code(raw: DataFrame, code: str = EVENT_CODE) -> DataFrame:
    """Raw rows whose events contain ``code`` as a substring, unchanged."""
    return raw.where(contains_code("events", code))


def _distinct_non_null(raw: DataFrame, column: str) -> DataFrame:
    return raw.where(F.col(column).isNotNull()).select(column).distinct()


def parsed_timestamps(raw: DataFrame) -> DataFrame:
    """Each distinct timestamp text with its UTC instant (null when unreadable)."""
    return _distinct_non_null(raw, "date_time").select(
        "date_time", parse_utc("date_time").alias("parsed_at"))


def minute_keys(raw: DataFrame) -> DataFrame:
    """Each distinct timestamp text with its UTC minute key and its text form."""
    minute = minute_key(parse_utc("date_time"))
    return _distinct_non_null(raw, "date_time").select(
        "date_time", minute.alias("minute_skey"), minute_text(minute).alias("minute_text"))


def bounded_splits(raw: DataFrame, parts: int = 5) -> DataFrame:
    """Each distinct title path cut into at most ``parts`` parts."""
    arr = split_bounded("title_path", parts=parts)
    return _distinct_non_null(raw, "title_path").select(
        "title_path", *[F.get(arr, i).alias(f"part{i + 1}") for i in range(parts)])


def full_splits(raw: DataFrame) -> DataFrame:
    """Each distinct title path split at every delimiter."""
    arr = split_all("title_path")
    return _distinct_non_null(raw, "title_path").select(
        "title_path", arr.alias("segments"), F.size(arr).alias("segment_count"))


def video_titles(raw: DataFrame) -> DataFrame:
    """Each distinct title path with its video title."""
    return _distinct_non_null(raw, "title_path").select(
        "title_path", video_title("title_path").alias("video_title"))


def _channels(raw: DataFrame) -> DataFrame:
    return (raw.where(F.col("title_path").isNotNull())
            .select(channel_of("title_path").alias("channel")).distinct())


def platform_labels(raw: DataFrame) -> DataFrame:
    """Each distinct non-null channel with its platform label."""
    return _channels(raw).select("channel", classify_platform("channel").alias("platform_type"))


def site_labels(raw: DataFrame) -> DataFrame:
    """Each distinct non-null channel with its site label."""
    return _channels(raw).select("channel", classify_site("channel").alias("site"))


def title_keys(raw: DataFrame) -> DataFrame:
    """Distinct non-null titles of all rows, numbered densely in binary order."""
    titles = (raw.select(video_title("title_path").alias("video_title"))
              .where(F.col("video_title").isNotNull()).distinct())
    return dense_keys(titles, ["video_title"], "skey").select("video_title", "skey")


def distinct_channels(raw: DataFrame) -> DataFrame:
    """Rows per channel over the whole log, null channel included."""
    return (raw.groupBy(channel_of("title_path").alias("channel"))
            .agg(F.count(F.lit(1)).alias("rows")))


def max_lengths(df: DataFrame) -> DataFrame:
    """Longest value of every column in characters and UTF-8 bytes, from one
    aggregation pass; one row per column."""
    cols = df.columns
    aggs = []
    for c in cols:
        text = F.col(c).cast("string")
        aggs += [F.max(F.length(text)).alias(f"{c}__chars"),
                 F.max(F.octet_length(text)).alias(f"{c}__bytes")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col(f"{c}__chars").cast("int").alias("max_length"),
                              F.col(f"{c}__bytes").cast("int").alias("max_bytes"))
                     for c in cols])
    return wide.select(F.inline(rows))


def length_quantiles(df: DataFrame, columns: list[str],
                     quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate character-length percentiles of text columns (Greenwald-
    Khanna sketches; rank error at most 1/accuracy of the count)."""
    aggs = [F.percentile_approx(F.length(c), list(quantiles), accuracy).alias(c)
            for c in columns]
    wide = df.agg(*aggs)
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              *[F.col(c)[i].cast("int").alias(n) for i, n in enumerate(names)])
                     for c in columns])
    return wide.select(F.inline(rows))


def code_counts(raw: DataFrame) -> DataFrame:
    """Occurrences of every event code and the number of rows holding it."""
    codes = event_codes("events")
    per_row = (raw.where(F.col("events").isNotNull())
               .select(codes.alias("codes"))
               .select("codes", F.explode(F.array_distinct("codes")).alias("code")))
    return (per_row.groupBy("code")
            .agg(F.sum(F.size(F.filter("codes", lambda x: x == F.col("code")))).cast("bigint")
                 .alias("occurrences"),
                 F.count(F.lit(1)).alias("rows")))


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Rows that occur more than once (nulls equal to nulls), with copies."""
    return counted_rows(raw, "copies").where(F.col("copies") > 1)
