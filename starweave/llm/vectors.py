"""What operators on vectors have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def of_common_length(rows: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The rows whose vector has the most frequent length (of equally frequent
    ones the largest), and that length; empty vectors never count."""
    rows = rows.where(F.size(column) > 0)
    first = (rows.groupBy(F.size(column).alias("dim")).count()
             .orderBy(F.desc("count"), F.desc("dim")).first())
    dim = first["dim"] if first else 1
    return rows.where(F.size(column) == dim), dim
