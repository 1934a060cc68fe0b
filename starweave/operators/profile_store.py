"""A profile of the raw log that new files extend.

The store keeps one small summary per raw file and column: rows, nulls, the
longest value and a sketch of the distinct values. Summaries can be merged, so
a profile of any set of files needs none of their rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators.incremental import _exists
from starweave.session import work_dir

PROFILED = ["date_time", "title_path", "events"]
#: Size of the distinct-value sketches as a power of two: about 0.8 % standard error.
SKETCH_BITS = 14
SUMMARY_SCHEMA = ("file_name string, arrival_date date, column_name string, rows long, null_rows long, "
                  "max_length int, sketch binary")


def stored_summaries(spark: SparkSession, store: str) -> DataFrame:
    if not _exists(spark, store):
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return spark.read.schema(SUMMARY_SCHEMA).option("recursiveFileLookup", True).parquet(store)


def update_profile(dated: DataFrame, store: str) -> None:
    """Add the files of ``dated`` (raw rows with ``file_name`` and
    ``arrival_date``) that the store does not know yet. One writer at a time."""
    spark = dated.sparkSession
    known = stored_summaries(spark, store).select("file_name").distinct()
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in PROFILED]))
    summaries = (dated.join(known, "file_name", "left_anti").select("file_name", "arrival_date", values.alias("of"))
                 .groupBy("file_name", "arrival_date", "of.column_name")
                 .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("of.value").isNull()).alias("null_rows"),
                      F.max(F.length("of.value")).alias("max_length"),
                      # Sketches pass over empty strings, which are values here.
                      F.hll_sketch_agg(F.concat(F.lit("="), "of.value"), F.lit(SKETCH_BITS)).alias("sketch")))
    # Written aside first, since the store is read to find the new files.
    aside = work_dir(spark, "new-summaries", fresh=True)
    summaries.write.parquet(aside)
    spark.read.parquet(aside).write.mode("append").parquet(store)


def profile_by_day(spark: SparkSession, store: str) -> DataFrame:
    """``arrival_date, column_name, rows, null_rows, max_length, distinct_values``
    of all files arrived up to and including each date."""
    merged = [F.sum("rows").alias("rows"), F.sum("null_rows").alias("null_rows"), F.max("max_length").alias("max_length"),
              F.hll_union_agg("sketch").alias("sketch")]
    days = stored_summaries(spark, store).groupBy("arrival_date", "column_name").agg(*merged)
    # One row per day and column is left, so a day can be handed on to all later days.
    dates = days.groupBy("column_name").agg(F.collect_set("arrival_date").alias("dates"))
    later = F.filter("dates", lambda d: d >= F.col("arrival_date"))
    return (days.join(dates, "column_name").withColumn("arrival_date", F.explode(later))
            .groupBy("arrival_date", "column_name").agg(*merged)
            .select("arrival_date", "column_name", "rows", "null_rows", "max_length",
                    F.hll_sketch_estimate("sketch").cast("double").alias("distinct_values")))
