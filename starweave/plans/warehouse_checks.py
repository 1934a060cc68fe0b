"""Jobs that check the warehouse star (tables ``wh_<table>``) against its
declared constraints, and create or tidy its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators import load_history, quality
from starweave.schemas import RAW_LENGTH_LIMITS, STAR_LENGTH_LIMITS, STAR_TABLES
from starweave.session import read_table

WAREHOUSE_PREFIX = "wh_"


def _warehouse(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, tables_dir, WAREHOUSE_PREFIX + t) for t in STAR_TABLES}


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count of every warehouse column, marking declared NOT NULL ones."""
    tables = _warehouse(spark, tables_dir)
    return quality.null_counts(tables, prefix=WAREHOUSE_PREFIX)


def check_length_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values over their declared limit in the warehouse and the raw log."""
    tables = _warehouse(spark, tables_dir)
    per_table: dict[str, dict] = {}
    for (t, c), limit in STAR_LENGTH_LIMITS.items():
        per_table.setdefault(t, {})[c] = limit
    parts = [quality.over_limits(tables[t], WAREHOUSE_PREFIX + t, limits)
             for t, limits in per_table.items()]
    parts.append(quality.over_limits(read_table(spark, tables_dir, "video_log"), "video_log",
                                     RAW_LENGTH_LIMITS))
    return quality.union_all(parts)


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated or null primary keys of the warehouse dimensions."""
    tables = _warehouse(spark, tables_dir)
    return quality.union_all([quality.primary_key_violations(tables[t], WAREHOUSE_PREFIX + t, k)
                           for t, k in quality.PRIMARY_KEYS.items()])


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys that name no dimension member."""
    return quality.star_foreign_key_violations(_warehouse(spark, tables_dir))


def warehouse_constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared constraint with its number of violating rows."""
    return quality.constraint_summary(_warehouse(spark, tables_dir), STAR_LENGTH_LIMITS,
                                      prefix=WAREHOUSE_PREFIX)


def constraint_status_per_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated member keys and facts without a member after each load."""
    return quality.violations_per_load(read_table(spark, tables_dir, "wh_fact_loads"),
                                       read_table(spark, tables_dir, "wh_member_loads"))


def dimension_member_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (key, title) pairs of the warehouse video dimension with the
    number of copies repeated appends left."""
    dim = read_table(spark, tables_dir, WAREHOUSE_PREFIX + "dimvideo")
    return dim.groupBy("video_skey", "video_title").agg(F.count(F.lit(1)).alias("copies"))


def create_star_schema(spark: SparkSession, tables_dir: str, database: str = "star") -> DataFrame:
    """Create the star database and replace its five tables with empty typed
    ones. The given warehouse tables are registered first as the existing
    star, so the job really replaces them (their data stays untouched)."""
    from starweave.operators import warehouse
    from starweave.session import work_dir

    location = work_dir(spark, "create_star_schema", fresh=True)
    warehouse.replace_database(spark, database, location)
    warehouse.register_tables(spark, database, {
        t: f"{tables_dir.rstrip('/')}/{WAREHOUSE_PREFIX}{t}.parquet" for t in STAR_TABLES})
    names = warehouse.create_star_tables(spark, database, location)
    return warehouse.describe_tables(spark, names)


def warehouse_key_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the warehouse star with one stable key per member and write
    it to the shared folder; return the repaired fact table.

    Every raw file numbered its members from 0, so a fact's old key is looked
    up among the members of its own raw file. The summary of resolved and
    unresolved fact keys is written next to the tables (``key_repair_report``).
    """
    from starweave.operators import warehouse
    from starweave.session import work_dir

    members = read_table(spark, tables_dir, "wh_member_loads")
    tables = {table: members.where(F.col("dimension") == table.removeprefix("dim"))
              .select("raw_file", F.col("skey").alias(key), F.col("label").alias(label))
              for table, key, label in warehouse.LABELLED_DIMENSIONS}
    tables["dimdate"] = read_table(spark, tables_dir, WAREHOUSE_PREFIX + "dimdate")
    tables["facttable"] = read_table(spark, tables_dir, "wh_fact_loads")
    repaired, report = warehouse.repair_keys(tables, numbered_by=("raw_file",))
    out = work_dir(spark, "warehouse_key_repair", fresh=True)
    for table, rows in {**repaired, "key_repair_report": report}.items():
        rows.write.parquet(f"{out}/{table}")
    return spark.read.parquet(f"{out}/facttable")


def repeated_load_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the first load of every staged file, for facts and members alike;
    return the facts that stay. Both cleaned tables and the list of removed
    loads (``removed_loads``) are written to the shared folder."""
    from starweave.session import work_dir

    out = work_dir(spark, "repeated_load_removal", fresh=True)
    for name in ("wh_fact_loads", "wh_member_loads"):
        kept, removed = load_history.split_repeated_loads(read_table(spark, tables_dir, name))
        kept.write.parquet(f"{out}/{name}")
        removed.write.parquet(f"{out}/removed_loads/table={name}")
    return spark.read.parquet(f"{out}/wh_fact_loads")


def warehouse_raw_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw file, kept rows missing from the loaded facts and facts too many."""
    return load_history.reconcile_with_raw(read_table(spark, tables_dir, "wh_raw_log"),
                                           read_table(spark, tables_dir, "wh_fact_loads"))


def dimension_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels whose loaded keys differ from those a fresh build gives."""
    return load_history.drifted_members(read_table(spark, tables_dir, "wh_member_loads"),
                                        read_table(spark, tables_dir, "wh_raw_log"))
