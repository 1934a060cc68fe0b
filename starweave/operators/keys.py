"""Dense surrogate keys.

A key is ``start`` plus the 0-based rank of a member in ascending order of
its sort columns (binary string order for text). A window over all members
would put every member in one task, so members are range-partitioned and
written once to the shared folder with the number of their range. Ranges are
then counted, and each member gets its rank in its range plus the members of
all ranges before it. With a single range the window alone does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.session import shuffle_partitions, work_dir

_RANGE = "_key_range"
_OFFSET = "_key_offset"


def dense_keys(members: DataFrame, order_by: list[str], key: str, start: int = 0,
               num_ranges: int | None = None) -> DataFrame:
    """Add ``key`` = ``start`` + rank of each row in ascending ``order_by``.

    ``members`` must hold each member once (distinct on ``order_by``).
    ``num_ranges`` defaults to the session's shuffle partitions.
    """
    spark = members.sparkSession
    num_ranges = num_ranges or shuffle_partitions(spark)
    if num_ranges == 1:
        rank = F.row_number().over(Window.orderBy(*[F.col(c).asc() for c in order_by]))
        return members.withColumn(key, (F.lit(start) + rank - 1).cast("bigint"))
    path = work_dir(spark, "dense_keys", fresh=True)
    (members.repartitionByRange(num_ranges, *order_by)
     .withColumn(_RANGE, F.spark_partition_id()).write.parquet(path))
    placed = spark.read.parquet(path)
    before = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(_RANGE).agg(F.count(F.lit(1)).alias("_n")).select(
        _RANGE, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    within = Window.partitionBy(_RANGE).orderBy(*[F.col(c).asc() for c in order_by])
    # ``offsets`` holds one row per range, so broadcasting it is safe.
    return (placed.join(F.broadcast(offsets), _RANGE)
            .withColumn(key, (F.lit(start) + F.col(_OFFSET) + F.row_number().over(within) - 1)
                        .cast("bigint"))
            .drop(_RANGE, _OFFSET))


def small_dense_keys(labels: DataFrame, label: str, key: str, start: int | Column = 0,
                     order_by: list[str] | None = None, also: list[str] | None = None) -> DataFrame:
    """Dense keys for a dimension whose labels come from a fixed, small set
    (platform and site labels): a single ordered window is safe there.
    Members are ordered by ``order_by`` (default: the label) and keep the
    columns ``also``."""
    w = Window.orderBy(*[F.col(c).asc() for c in (order_by or [label])])
    start_col = start if isinstance(start, Column) else F.lit(start)
    return labels.select(
        (start_col + F.row_number().over(w) - 1).cast("bigint").alias(key),
        F.col(label), *(also or []))


def next_key(dim: DataFrame | None, key: str) -> int:
    """The first unused key after the largest in ``dim`` (0 when empty)."""
    if dim is None:
        return 0
    top = dim.agg(F.max(key)).first()[0]
    return 0 if top is None else int(top) + 1
