"""Jobs that load the raw log into a star file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators import incremental, profile_store
from starweave.session import read_table, work_dir


def star_incremental_load(spark: SparkSession, tables_dir: str, files_per_run: int = 1) -> DataFrame:
    """Load the raw files into an empty star in order of their first
    arrival notice, ``files_per_run`` files per run (one by default); return
    the final dimension members (dimension, skey, label).

    Keys do not depend on how files are grouped into runs: each run numbers
    its new labels by the arrival of the file they first appear in, exactly
    as one run per file would, so a backfill may take many files per run.
    """
    raw = read_table(spark, tables_dir, "video_log")
    ranked = incremental.file_arrival_order(raw, read_table(spark, tables_dir, "file_arrivals"))
    star_dir = work_dir(spark, "star_incremental", fresh=True)
    incremental.load_in_runs(ranked, star_dir, files_per_run=files_per_run)
    return incremental.dimension_members(spark, star_dir)


def star_version_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the star after each day's raw files as one version; return the
    rows of every published version and table."""
    dated = incremental.with_arrival_day(read_table(spark, tables_dir, "video_log"),
                                         read_table(spark, tables_dir, "file_arrivals"))
    star_dir = work_dir(spark, "star_versions", fresh=True)
    incremental.load_in_order(dated, F.col("arrival_date"), star_dir, ["arrival_date"], publish=True)
    return incremental.version_row_counts(spark, star_dir).select(
        F.col("version").cast("date").alias("version_date"), "table_name", "rows")


def raw_profile_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the raw log's column profile up to date from new files alone; return
    how it developed by arrival date. The files come in two updates, the second
    of which is offered all files and takes only the new ones."""
    dated = incremental.with_arrival_day(read_table(spark, tables_dir, "video_log"),
                                         read_table(spark, tables_dir, "file_arrivals"))
    store = work_dir(spark, "raw_profile", fresh=True)
    middle = dated.agg(F.percentile_approx(F.unix_date("arrival_date"), 0.5)).first()[0] or 0
    profile_store.update_profile(dated.where(F.unix_date("arrival_date") <= middle), store)
    profile_store.update_profile(dated, store)
    return profile_store.profile_by_day(spark, store)
