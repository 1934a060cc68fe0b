"""The star transform: kept rows -> four dimensions and a fact table.

Rows whose events contain the event code are kept. Each kept row yields a
UTC minute, a video title (last of at most five title parts), a platform
label and a site label. Dimensions number their distinct non-null labels
from 0 in ascending binary order; the fact table holds one row per kept row
with the keys of its members (null where the label is null).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.columns import (
    EVENT_CODE, channel_of, classify_platform, classify_site, contains_code,
    minute_key, parse_utc, video_title,
)
from starweave.operators.keys import dense_keys, small_dense_keys
from starweave.session import run_concurrently


@dataclass
class Star:
    dimdate: DataFrame
    dimvideo: DataFrame
    dimplatform: DataFrame
    dimsite: DataFrame
    facttable: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"dimdate": self.dimdate, "dimvideo": self.dimvideo,
                "dimplatform": self.dimplatform, "dimsite": self.dimsite,
                "facttable": self.facttable}


def derive_columns(raw: DataFrame) -> DataFrame:
    """Raw rows with their minute, channel, title, platform and site."""
    channel = channel_of("title_path")
    return raw.select(
        "*",
        minute_key(parse_utc("date_time")).alias("datetime_skey"),
        channel.alias("channel"),
        video_title("title_path").alias("video_title"),
        classify_platform(channel).alias("platform_type"),
        classify_site(channel).alias("site"),
    )


def kept_rows(raw: DataFrame, code: str = EVENT_CODE) -> DataFrame:
    """Rows whose events contain ``code``, with the derived star columns.

    The filter sits below the projection so that it reaches the scan.
    """
    return derive_columns(raw.where(contains_code("events", code)))


def dim_date(rows: DataFrame) -> DataFrame:
    """Distinct non-null minutes of the kept rows."""
    return rows.where(F.col("datetime_skey").isNotNull()).select("datetime_skey").distinct()


def dim_video(rows: DataFrame) -> DataFrame:
    """Distinct non-null titles, keyed by their rank in binary order."""
    members = rows.where(F.col("video_title").isNotNull()).select("video_title").distinct()
    return dense_keys(members, ["video_title"], "video_skey").select("video_skey", "video_title")


def dim_platform(rows: DataFrame) -> DataFrame:
    """Distinct non-null platform labels, keyed by rank."""
    labels = rows.where(F.col("platform_type").isNotNull()).select("platform_type").distinct()
    return small_dense_keys(labels, "platform_type", "platform_skey")


def dim_site(rows: DataFrame) -> DataFrame:
    """Distinct site labels, keyed by rank."""
    labels = rows.where(F.col("site").isNotNull()).select("site").distinct()
    return small_dense_keys(labels, "site", "site_skey")


def attach_keys(rows: DataFrame, dim: DataFrame, label: str, key: str) -> DataFrame:
    """Left-join rows to a dimension on its label, adding the member key;
    the row count is kept (a null or unknown label gets a null key)."""
    return rows.join(dim.select(label, key), label, "left")


def attach_video_keys(rows: DataFrame, dimvideo: DataFrame) -> DataFrame:
    """Left-join rows to the video dimension on the title."""
    return attach_keys(rows, dimvideo, "video_title", "video_skey")


def fact_table(rows: DataFrame, dimvideo: DataFrame, dimplatform: DataFrame,
               dimsite: DataFrame) -> DataFrame:
    """One fact per kept row: minute, the three member keys, events."""
    keyed = attach_video_keys(rows, dimvideo)
    # Platform and site labels come from a fixed set of rules: at most a few rows.
    keyed = keyed.join(F.broadcast(dimplatform), "platform_type", "left")
    keyed = keyed.join(F.broadcast(dimsite), "site", "left")
    return keyed.select("datetime_skey", "platform_skey", "site_skey", "video_skey", "events")


def build_star(raw: DataFrame, code: str = EVENT_CODE) -> Star:
    """The whole transform as lazy DataFrames (the video keys are
    materialized once, in the shared folder)."""
    rows = kept_rows(raw, code)
    video = dim_video(rows)
    platform = dim_platform(rows)
    site = dim_site(rows)
    return Star(dim_date(rows), video, platform, site,
                fact_table(rows, video, platform, site))


def dimension_labels(rows: DataFrame, first: str | None = None) -> DataFrame:
    """Every distinct non-null label of the four dimensions from one pass
    over the kept rows: ``dim`` (minute, video, platform or site), ``label``
    (text labels) and ``minute``, and with ``first`` the label's smallest value of
    that column. Each task reduces its rows to distinct labels before the
    shuffle, so the result is as small as the dimensions."""
    pairs = F.array(
        F.struct(F.lit("minute").alias("dim"), F.lit(None).cast("string").alias("label"),
                 F.col("datetime_skey").alias("minute")),
        *[F.struct(F.lit(d).alias("dim"), F.col(c).alias("label"),
                   F.lit(None).cast("timestamp_ntz").alias("minute"))
          for d, c in (("video", "video_title"), ("platform", "platform_type"), ("site", "site"))])
    labels = (rows.select(*[first] * bool(first), F.inline(pairs))
              .where(F.col("label").isNotNull() | F.col("minute").isNotNull()))
    return labels.groupBy("dim", "label", "minute").agg(F.min(first).alias(first)) if first else labels.distinct()


def emit_star(raw: DataFrame, sink: Callable[[DataFrame, str], None],
              code: str = EVENT_CODE) -> None:
    """Build the star and hand each table to ``sink(df, table)``,
    dimensions first, facts last.

    Two passes over the raw log: one collects every dimension's distinct
    labels in a single aggregation (kept in memory while the dimensions are
    numbered: it holds one row per label, not per event), the other builds
    the facts. Nothing of the size of the log is cached.
    """
    rows = kept_rows(raw, code)
    labels = dimension_labels(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        def of(dim: str, column: str, name: str) -> DataFrame:
            return labels.where(F.col("dim") == dim).select(F.col(column).alias(name))

        video = dim_video(of("video", "label", "video_title"))
        platform = dim_platform(of("platform", "label", "platform_type"))
        site = dim_site(of("site", "label", "site"))
        minutes = dim_date(of("minute", "minute", "datetime_skey"))
        # The four dimensions are independent jobs; facts come after all of them.
        run_concurrently([lambda: sink(minutes, "dimdate"),
                          lambda: sink(video, "dimvideo"),
                          lambda: sink(platform, "dimplatform"),
                          lambda: sink(site, "dimsite")])
        sink(fact_table(rows, video, platform, site), "facttable")
    finally:
        labels.unpersist()


def write_star(raw: DataFrame, out_dir: str, code: str = EVENT_CODE) -> Star:
    """Build the star and write its five tables as Parquet below ``out_dir``.

    Each table folder is replaced, so a rerun never duplicates rows.
    Returns the written tables.
    """
    root = out_dir.rstrip("/")

    def to_parquet(df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(f"{root}/{table}")

    emit_star(raw, to_parquet, code)
    return read_star(raw.sparkSession, root)


def read_star(spark, star_dir: str) -> Star:
    d = star_dir.rstrip("/")
    return Star(*(spark.read.parquet(f"{d}/{t}") for t in
                  ("dimdate", "dimvideo", "dimplatform", "dimsite", "facttable")))


def star_join(fact: DataFrame, dimvideo: DataFrame, dimplatform: DataFrame,
              dimsite: DataFrame) -> DataFrame:
    """Follow the fact keys back to their labels; unmatched or null keys give
    null labels and keep the row.

    Dimensions are reduced to one label per key first, so a repeated member
    cannot multiply facts.
    """
    def one_per_key(dim, key, label):
        return dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(label).alias(label))

    video = one_per_key(dimvideo, "video_skey", "video_title")
    platform = one_per_key(dimplatform, "platform_skey", "platform_type")
    site = one_per_key(dimsite, "site_skey", "site")
    return (fact.join(platform, "platform_skey", "left")
            .join(site, "site_skey", "left")
            .join(video, "video_skey", "left")
            .select("datetime_skey", "platform_type", "site", "video_title", "events"))


def merged_titles(rows: DataFrame, dimvideo: DataFrame) -> DataFrame:
    """``video_title, video_skey, fact_rows, member_title, member_skey``: for each
    title of the kept rows the member it belongs to once titles that differ
    only in case or outer spaces are one. The title with the most facts stays."""
    counted = (rows.where("video_title IS NOT NULL").groupBy("video_title").agg(F.count(F.lit(1)).alias("fact_rows"))
               .join(dimvideo, "video_title"))
    variants = Window.partitionBy(F.lower(F.trim("video_title")))
    stays = F.min(F.struct(-F.col("fact_rows"), "video_title", "video_skey")).over(variants)
    return (counted.withColumn("stays", stays)
            .select("video_title", "video_skey", "fact_rows", F.col("stays.video_title").alias("member_title"),
                    F.col("stays.video_skey").alias("member_skey")))
