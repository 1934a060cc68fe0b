"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.session import work_dir


#: Paths of the tables that the innermost ``saved_alone`` has seen saved.
_MADE: ContextVar[list[str]] = ContextVar("made")


def saved(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to the shared folder and read back."""
    path = work_dir(frame.sparkSession, name, fresh=True)
    _MADE.get([]).append(path)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def saved_alone(spark: SparkSession, name: str, make: Callable[[], DataFrame]) -> DataFrame:
    """What ``make`` returns, saved; the tables that it saved on the way are
    deleted then. Nothing else that ``make`` returned may depend on them."""
    token = _MADE.set([])
    try:
        path = work_dir(spark, name, fresh=True)
        make().write.parquet(path)
    finally:
        made = _MADE.get()
        _MADE.reset(token)
    _MADE.get([]).append(path)
    for own in made:
        folder = spark._jvm.org.apache.hadoop.fs.Path(own)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return spark.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node; the root is the smallest node of
    its component (roots themselves are listed only as ``root``).

    ``links`` has columns ``a, b``. Large-star and small-star steps alternate:
    each points nodes at the smallest neighbour they know, until nothing
    changes, which takes a number of rounds logarithmic in the graph's size.
    Every round is saved in the shared folder, which tells Spark how small it is.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                  .distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("low", "high"))
        lowest = both.groupBy(F.col("high").alias("centre")).agg(F.min("low").alias("least")) \
            .select("centre", F.least("centre", "least").alias("least"))
        large = (both.join(lowest, both["high"] == lowest["centre"]).where("low > centre")
                 .select(F.col("low").alias("high"), F.col("least").alias("low")))
        lowest = large.groupBy(F.col("high").alias("centre")).agg(F.min("low").alias("least"))
        small = large.join(lowest, large["high"] == lowest["centre"]).select(
            F.explode(F.array(F.struct(F.col("high"), F.col("least").alias("low")),
                              F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e"))
        edges = saved(small.select("e.*").where("high <> low").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = now
