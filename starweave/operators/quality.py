"""Checks of the warehouse's declared constraints.

Spark does not enforce NOT NULL on Parquet tables, nor primary or foreign
keys at all, so each declared constraint becomes a query that returns its
violations. All checks aggregate before they join, so a key repeated on a
third of the rows still reaches the join as a single row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from starweave.schemas import FOREIGN_KEYS, PRIMARY_KEYS, STAR_SCHEMAS



def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_text(df: DataFrame, column: str) -> Column:
    """Key values as text: integers as decimal digits, minutes as
    ``yyyy-MM-dd HH:mm``."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.date_format(F.col(column), "yyyy-MM-dd HH:mm")
    return F.col(column).cast("string")


def required_columns(table: str) -> set[str]:
    return {f.name for f in STAR_SCHEMAS[table].fields if not f.nullable}


def null_counts(tables: dict[str, DataFrame], prefix: str = "") -> DataFrame:
    """One row per column of each star table: table_name (``prefix`` +
    table), column_name, required, null_count. One aggregation pass per
    table."""
    out = []
    for table, df in tables.items():
        req = required_columns(table)
        name = prefix + table
        wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        rows = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                                  F.lit(c in req).alias("required"),
                                  F.col(c).cast("bigint").alias("null_count"))
                         for c in df.columns])
        out.append(wide.select(F.inline(rows)))
    return union_all(out)


def _length(value: Column, unit: str) -> Column:
    return F.octet_length(value) if unit == "bytes" else F.length(value)


def over_limits(df: DataFrame, table: str, limits: dict[str, tuple[int, str]]) -> DataFrame:
    """Values over their declared limit in several columns, in a single pass:
    each row contributes only its over-limit values, which are then counted
    per distinct value."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                                 _length(F.col(c), unit).cast("int").alias("length"),
                                 F.lit(limit).alias("limit_value"), F.lit(unit).alias("unit"))
                        for c, (limit, unit) in limits.items()])
    violating = F.filter(entries, lambda e: e["length"] > e["limit_value"])
    return (df.select(F.inline(violating))
            .groupBy("column_name", "value", "length", "limit_value", "unit")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "length",
                    "limit_value", "unit", "rows"))


def primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values held by more than one row, and the null key: rows and
    distinct whole rows per key. Whole rows are grouped first (nulls equal),
    so the second aggregation sees one row per distinct row."""
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = (whole.groupBy(key)
               .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")))
    return (per_key.where(F.col(key).isNull() | (F.col("rows") > 1))
            .select(F.lit(table).alias("table_name"), key_text(per_key, key).alias("key_text"),
                    F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint")))


def _match_text(df: DataFrame, column: str) -> Column:
    """Key values as exact text for matching (full timestamp precision)."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.date_format(F.col(column), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.col(column).cast("string")


def star_foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Unmatched non-null keys of all four fact foreign keys from a single
    pass over the facts: each fact row yields one (column, key) pair per
    foreign key, pairs are counted map-side, and only the distinct pairs
    meet the dimension keys in one anti-join."""
    fact = tables["facttable"]
    pairs = F.array(*[F.struct(F.lit(col).alias("fk_column"), _match_text(fact, col).alias("_match"),
                               key_text(fact, col).alias("key_text"))
                      for col in FOREIGN_KEYS])
    counted = (fact.select(F.inline(pairs)).where(F.col("_match").isNotNull())
               .groupBy("fk_column", "_match", "key_text").agg(F.count(F.lit(1)).alias("fact_rows")))
    members = union_all([
        tables[dim].select(F.lit(col).alias("fk_column"), _match_text(tables[dim], col).alias("_match"))
        for col, dim in FOREIGN_KEYS.items()]).where(F.col("_match").isNotNull()).distinct()
    return (counted.join(members, ["fk_column", "_match"], "left_anti")
            .groupBy("fk_column", "key_text").agg(F.sum("fact_rows").cast("bigint").alias("fact_rows")))


def constraint_summary(tables: dict[str, DataFrame], length_limits: dict,
                       prefix: str = "") -> DataFrame:
    """One row per declared constraint with its number of violating rows,
    zeros included: not_null, length, primary_key and foreign_key."""
    parts = []
    for t in ("dimdate", "dimplatform", "dimsite", "dimvideo", "facttable"):
        df = tables[t]
        checks = [(("not_null", c), F.count_if(F.col(c).isNull()))
                  for c in sorted(required_columns(t), key=df.columns.index)]
        checks += [(("length", c), F.count_if(_length(F.col(c), unit) > F.lit(limit)))
                   for (tt, c), (limit, unit) in length_limits.items() if tt == t]
        if not checks:
            continue
        wide = df.agg(*[e.alias(f"c{i}") for i, (_, e) in enumerate(checks)])
        rows = F.array(*[F.struct(F.lit(prefix + t).alias("table_name"), F.lit(kind).alias("constraint_type"),
                                  F.lit(c).alias("column_name"),
                                  F.col(f"c{i}").cast("bigint").alias("violating_rows"))
                         for i, ((kind, c), _) in enumerate(checks)])
        parts.append(wide.select(F.inline(rows)))
    for t, key in PRIMARY_KEYS.items():
        per_key = tables[t].groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_key.agg(
            F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))), F.lit(0))
            .cast("bigint").alias("violating_rows"))
            .select(F.lit(prefix + t).alias("table_name"), F.lit("primary_key").alias("constraint_type"),
                    F.lit(key).alias("column_name"), "violating_rows"))
    fk = star_foreign_key_violations(tables)
    totals = fk.groupBy("fk_column").agg(F.sum("fact_rows").alias("v"))
    names = tables["facttable"].sparkSession.createDataFrame(
        [(c,) for c in FOREIGN_KEYS], "fk_column string")
    parts.append(names.join(totals, "fk_column", "left").select(
        F.lit(prefix + "facttable").alias("table_name"), F.lit("foreign_key").alias("constraint_type"),
        F.col("fk_column").alias("column_name"),
        F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violating_rows")))
    return union_all(parts)


def violations_per_load(facts: DataFrame, members: DataFrame, dimensions: tuple[str, ...] = ("video", "platform", "site")) -> DataFrame:
    """``load_no, dimension, repeated_key_rows, orphan_facts``: the key violations
    that the warehouse holds after each load.

    Every load only changes the counts: a member row may make its key a repeated
    one and ends the violations of facts that came before it; a fact is an
    orphan until its member arrives. The changes are found per key and summed
    up over the loads, so no load needs a check of the whole warehouse.
    """
    members = members.where(F.col("dimension").isin(*dimensions))
    loads = facts.select("load_no").union(members.select("load_no")).distinct()
    of_key = Window.partitionBy("dimension", "skey").orderBy("load_no")
    held = (members.groupBy("dimension", "skey", "load_no").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("after", F.sum("n").over(of_key)).withColumn("before", F.col("after") - F.col("n")))
    repeated = lambda c: F.when(F.col(c) > 1, F.col(c)).otherwise(0)
    repeats = held.select("load_no", "dimension", (repeated("after") - repeated("before")).alias("repeated"),
                          F.lit(0).cast("long").alias("orphans"))

    keys = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(f"{d}_skey").alias("skey")) for d in dimensions]))
    first = members.where("skey IS NOT NULL").groupBy("dimension", "skey").agg(F.min("load_no").alias("member_load"))
    waiting = (facts.select("load_no", keys.alias("of")).where("of.skey IS NOT NULL")
               .groupBy("load_no", "of.dimension", "of.skey").agg(F.count(F.lit(1)).alias("n"))
               .join(first, ["dimension", "skey"], "left").where("member_load IS NULL OR member_load > load_no"))
    change = lambda load, n: F.struct(F.col(load).alias("load_no"), n.alias("orphans"))
    orphans = (waiting.select("dimension", F.explode(F.array(change("load_no", F.col("n")), change("member_load", -F.col("n"))))
                              .alias("change")).where("change.load_no IS NOT NULL")
               .select("change.load_no", "dimension", F.lit(0).cast("long").alias("repeated"), "change.orphans"))

    so_far = Window.partitionBy("dimension").orderBy("load_no")  # one row per load
    every = loads.select("load_no", F.explode(F.array(*map(F.lit, dimensions))).alias("dimension"))
    changes = repeats.union(orphans).groupBy("load_no", "dimension").agg(F.sum("repeated").alias("r"), F.sum("orphans").alias("o"))
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(so_far)
    return every.join(changes, ["load_no", "dimension"], "left").select(
        "load_no", "dimension", total("r").alias("repeated_key_rows"), total("o").alias("orphan_facts"))
