"""Work on warehouse rows that carry the load they came from.

Such rows have ``load_no`` (later loads have larger numbers), ``staged_file``
and ``raw_file``. They show what an appended table alone cannot: which rows
came in twice, which raw rows never arrived, and which numbering a key
belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.operators import star
from starweave.operators.keys import dense_keys
from starweave.session import shared_dir


def split_repeated_loads(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of each staged file's first load, and the later loads of the same
    files with their row counts (``staged_file, load_no, rows``).

    Rows repeated within the first load stay. A null ``staged_file`` counts
    as one more file.
    """
    first = rows.groupBy(F.col("staged_file").alias("_file")).agg(F.min("load_no").alias("_first"))
    same_file = F.col("staged_file").eqNullSafe(F.col("_file"))
    first_load = F.col("load_no").eqNullSafe(F.col("_first"))
    kept = rows.join(first, same_file & first_load, "left_semi")
    loads = rows.groupBy("staged_file", "load_no").agg(F.count("*").alias("rows"))
    return kept, loads.join(first, same_file & first_load, "left_anti")


def reconcile_with_raw(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Per raw file, kept raw rows and loaded facts paired one to one by minute
    and events text, with what stays unpaired on either side.

    Both sides are counted together by (file, minute, events), so nothing is
    joined and a large file is counted before the shuffle.
    """
    def side(rows: DataFrame, file: str, kept: int) -> DataFrame:
        return rows.select(F.col(file).alias("raw_file"), "datetime_skey", "events",
                           F.lit(kept).alias("kept"), F.lit(1 - kept).alias("fact"))

    def total(column: Column | str) -> Column:
        return F.sum(column).cast("bigint")

    pairs = (side(star.kept_rows(raw), "file_name", 1).unionByName(side(facts, "raw_file", 0))
             .groupBy("raw_file", "datetime_skey", "events")
             .agg(total("kept").alias("kept"), total("fact").alias("fact"))
             .select("raw_file", "kept", "fact", F.least("kept", "fact").alias("paired"),
                     F.lit(0).alias("loads")))
    loads = (facts.where("load_no IS NOT NULL").select("raw_file", "load_no").distinct()
             .select("raw_file", F.lit(0).alias("kept"), F.lit(0).alias("fact"),
                     F.lit(0).alias("paired"), F.lit(1).alias("loads")))
    return pairs.unionByName(loads).groupBy("raw_file").agg(
        total("kept").alias("kept_rows"), total("fact").alias("fact_rows"), total("loads").alias("loads"),
        total(F.col("kept") - F.col("paired")).alias("missing_rows"),
        total(F.col("fact") - F.col("paired")).alias("extra_rows"))


def drifted_members(members: DataFrame, raw: DataFrame) -> DataFrame:
    """Loaded labels with a key other than the one a fresh build gives them.

    ``members`` has ``dimension, skey, label, raw_file``. The fresh build
    takes the rows of ``raw`` whose file occurs there. Labels that it lacks
    are listed with a null ``fresh_skey``.
    """
    shared_dir(raw.sparkSession)
    files = members.select(F.col("raw_file").alias("file_name")).distinct()
    labels = star.dimension_labels(star.kept_rows(raw.join(files, "file_name", "left_semi"))).checkpoint()
    fresh = None
    for dimension in ("video", "platform", "site"):
        numbered = (dense_keys(labels.where(F.col("dim") == dimension).select("label"), ["label"], "fresh_skey")
                    .select(F.lit(dimension).alias("dimension"), "label", "fresh_skey"))
        fresh = numbered if fresh is None else fresh.unionByName(numbered)
    loaded = members.groupBy("dimension", "label").agg(F.sort_array(F.collect_set("skey")).alias("loaded_skeys"))
    others = F.array_remove("loaded_skeys", F.col("fresh_skey"))
    return (loaded.join(fresh, ["dimension", "label"], "left")
            .where(F.col("fresh_skey").isNull() | (F.size(others) > 0))
            .select("dimension", "label", "fresh_skey", "loaded_skeys"))
