"""Jobs over the Type 2 product dimension, its daily feeds and lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starweave.operators import scd
from starweave.session import read_table, work_dir


def _dim(spark, d):
    return read_table(spark, d, "product_dim")


def _feed(spark, d):
    return read_table(spark, d, "product_feed")


def scd2_current_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The open version of each product."""
    return scd.current_versions(_dim(spark, tables_dir))


def scd2_versions_as_of(spark: SparkSession, tables_dir: str,
                        day: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Versions valid on ``day``."""
    return scd.versions_valid_between(_dim(spark, tables_dir), day)


def scd2_versions_in_period(spark: SparkSession, tables_dir: str,
                            first_day: dt.date = dt.date(2025, 1, 1),
                            last_day: dt.date = dt.date(2025, 3, 31)) -> DataFrame:
    """Versions valid at any time during [first_day, last_day]."""
    return scd.versions_valid_between(_dim(spark, tables_dir), first_day, last_day)


def scd2_point_in_time_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version valid on the day each lookup asks about."""
    return scd.point_in_time(read_table(spark, tables_dir, "product_lookups"), _dim(spark, tables_dir))


def lookup_price_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price known when each lookup was asked against the price known now."""
    return scd.restated_prices(read_table(spark, tables_dir, "product_lookups"),
                               read_table(spark, tables_dir, "product_feed_files"), _dim(spark, tables_dir))


def scd2_current_key_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The open version's key for each lookup's product."""
    return scd.current_key(read_table(spark, tables_dir, "product_lookups"), _dim(spark, tables_dir))


def scd2_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose version history breaks the Type 2 rules."""
    return scd.integrity_problems(_dim(spark, tables_dir))


def scd2_feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows conflicting with the counting row of their product and day.

    They are also written, with the reason ``conflict``, to the quarantine
    folder of the shared folder.
    """
    from pyspark.sql import functions as F

    rows = scd.quarantine_conflicts(_feed(spark, tables_dir))
    out = work_dir(spark, "product_feed_quarantine")
    rows.withColumn("reason", F.lit("conflict")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).drop("reason")


def scd2_change_detect(spark: SparkSession, tables_dir: str,
                       feed_date: dt.date = dt.date(2026, 3, 2)) -> DataFrame:
    """One feed day's products labelled new, changed or unchanged."""
    from pyspark.sql import functions as F

    feed = _feed(spark, tables_dir).where(F.col("feed_date") == F.lit(feed_date))
    return scd.detect_changes(_dim(spark, tables_dir), feed).select("product_id", "change")


def scd2_feed_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every feed day in order and write the new dimension snapshot."""
    new_dim, _ = scd.apply_type2(_dim(spark, tables_dir), _feed(spark, tables_dir))
    out = work_dir(spark, "product_dim_type2")
    new_dim.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def scd2_changes_per_feed_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, changed and unchanged products per feed day while applying."""
    feed = _feed(spark, tables_dir)
    history = scd.classify_feed_history(_dim(spark, tables_dir), feed)
    return scd.changes_per_day(feed, history)


def scd1_feed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 1 upsert of the latest feed values; writes the snapshot."""
    upserted = scd.upsert_type1(_dim(spark, tables_dir), _feed(spark, tables_dir))
    out = work_dir(spark, "product_dim_type1")
    upserted.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def backdated_feed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows that landed after newer data for the same product."""
    return scd.backdated_rows(read_table(spark, tables_dir, "product_feed_files").drop("received_at"))
