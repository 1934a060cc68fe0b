"""Raw files that were delivered several times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.session import shuffle_partitions

ROW = ["file_name", "date_time", "title_path", "events"]
#: Rows that one task groups, which bounds its memory whatever the log's size.
ROWS_PER_TASK = 500_000


def counted_rows(raw: DataFrame, count: str) -> DataFrame:
    """Distinct raw rows (nulls equal to nulls) with ``count``, how often each
    occurs. Most rows occur once, so the number of tasks grows with the log."""
    tasks = max(shuffle_partitions(raw.sparkSession), -(-raw.count() // ROWS_PER_TASK))
    return raw.select(*ROW).repartition(tasks, *ROW).groupBy(*ROW).agg(F.count(F.lit(1)).alias(count))


def counted_deliveries(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with ``n``, how often each occurs, and ``deliveries`` of
    its file: the largest number that divides how often each of its rows occurs."""
    counted = counted_rows(raw, "n")
    divides = lambda d: F.forall("counts", lambda n: n % d == 0)
    per_file = (counted.groupBy("file_name").agg(F.collect_set("n").alias("counts"))
                .select("file_name", F.array_max(F.filter(F.sequence(F.lit(1).cast("long"), F.array_min("counts")), divides))
                        .alias("deliveries")))
    # One row per file, so the many rows need no sorting by file.
    return counted.join(F.broadcast(per_file), "file_name")


def redelivered_files(counted: DataFrame) -> DataFrame:
    """``file_name, deliveries, rows_removed`` of the files delivered more than once."""
    return (counted.where("deliveries > 1").groupBy("file_name", "deliveries")
            .agg(F.sum(F.col("n") - F.expr("n div deliveries")).alias("rows_removed")))


def one_delivery(counted: DataFrame) -> DataFrame:
    """The raw rows of a single delivery of every file; lines that repeat
    within one delivery stay."""
    return counted.select(*ROW, F.explode(F.sequence(F.lit(1).cast("long"), F.expr("n div deliveries")))).select(*ROW)
