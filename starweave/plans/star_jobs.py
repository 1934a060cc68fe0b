"""Jobs that build the star schema from the raw video log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators import star
from starweave.session import read_table, work_dir
from starweave.sources import csv_files


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.kept_rows(read_table(spark, tables_dir, "video_log"))


def star_batch_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the five star tables; return the written fact table.

    The star goes to a fixed folder in the shared folder, replaced on rerun.
    """
    out = work_dir(spark, "star_batch_build")
    built = star.write_star(read_table(spark, tables_dir, "video_log"), out)
    return built.facttable


def dim_video_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The video dimension of the kept rows."""
    return star.dim_video(_rows(spark, tables_dir))


def dim_platform_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The platform dimension of the kept rows."""
    return star.dim_platform(_rows(spark, tables_dir))


def dim_site_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site dimension of the kept rows."""
    return star.dim_site(_rows(spark, tables_dir))


def dim_date_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The minute dimension of the kept rows."""
    return star.dim_date(_rows(spark, tables_dir))


def star_join_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the star, then follow each fact's keys back to its labels."""
    built = star.write_star(read_table(spark, tables_dir, "video_log"),
                            work_dir(spark, "star_join_labels"))
    return star.star_join(built.facttable, built.dimvideo, built.dimplatform, built.dimsite)


def load_mixed_files(spark: SparkSession, landing: str) -> DataFrame:
    """Load raw CSV files with differing headers into one star.

    Writes the star tables and the list of files set aside (``set_aside``) to
    the shared folder; returns the kept rows with their labels and file.
    """
    out = work_dir(spark, "mixed_files", fresh=True)
    raw, aside = csv_files.read_mixed_csv(spark, landing)
    star.write_star(raw, out)
    aside.write.parquet(f"{out}/set_aside")
    return star.kept_rows(raw).select("file_name", "datetime_skey", "platform_type", "site", "video_title",
                                      "events")


def video_member_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge video members whose titles differ only in case or outer spaces.

    Writes ``dimvideo`` without the absorbed members and ``facttable`` with the
    moved keys; returns where every title went.
    """
    raw = read_table(spark, tables_dir, "video_log").unionByName(read_table(spark, tables_dir, "wh_raw_log"))
    out, rows = work_dir(spark, "video_member_merge", fresh=True), star.kept_rows(raw)
    star.merged_titles(rows, star.dim_video(rows)).write.parquet(f"{out}/titles")
    titles = spark.read.parquet(f"{out}/titles")
    (titles.where("video_skey = member_skey").select("video_skey", "video_title").write.parquet(f"{out}/dimvideo"))
    moved = titles.select("video_title", F.col("member_skey").alias("video_skey"))
    star.fact_table(rows, moved, star.dim_platform(rows), star.dim_site(rows)).write.parquet(f"{out}/facttable")
    return titles
