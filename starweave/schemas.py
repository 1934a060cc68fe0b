"""Schemas of the raw log, the star and the load ledger."""

from pyspark.sql.types import (
    LongType, StringType, StructField, StructType, TimestampNTZType,
    TimestampType,
)

# Raw file layout: header names of the three text columns and their column names.
RAW_COLUMNS = {"DateTime": "date_time", "VideoTitle": "title_path", "events": "events"}

STAR_TABLES = ["dimdate", "dimvideo", "dimplatform", "dimsite", "facttable"]

STAR_SCHEMAS = {
    "dimdate": StructType([StructField("datetime_skey", TimestampNTZType(), True)]),
    "dimplatform": StructType([StructField("platform_skey", LongType(), False),
                               StructField("platform_type", StringType(), False)]),
    "dimsite": StructType([StructField("site_skey", LongType(), False),
                           StructField("site", StringType(), False)]),
    "dimvideo": StructType([StructField("video_skey", LongType(), False),
                            StructField("video_title", StringType(), False)]),
    "facttable": StructType([StructField("datetime_skey", TimestampNTZType(), True),
                             StructField("platform_skey", LongType(), True),
                             StructField("site_skey", LongType(), True),
                             StructField("video_skey", LongType(), True),
                             StructField("events", StringType(), False)]),
}

# Declared limits: (table, column) -> (limit, unit).
STAR_LENGTH_LIMITS = {
    ("dimplatform", "platform_type"): (200, "characters"),
    ("dimsite", "site"): (200, "characters"),
    ("facttable", "events"): (150, "bytes"),
}
RAW_LENGTH_LIMITS = {
    "date_time": (30, "bytes"),
    "title_path": (200, "bytes"),
    "events": (150, "bytes"),
}

# Primary keys of the dimensions and the fact table's foreign keys.
PRIMARY_KEYS = {"dimdate": "datetime_skey", "dimplatform": "platform_skey",
                "dimsite": "site_skey", "dimvideo": "video_skey"}
FOREIGN_KEYS = {"datetime_skey": "dimdate", "platform_skey": "dimplatform",
                "site_skey": "dimsite", "video_skey": "dimvideo"}

# One row per load of a staged file. Tables are named in upper case and files by
# their path below the stage. ``batch_id`` is null for loads taken over from
# an earlier ledger; ``long_values`` counts values over their declared length.
LEDGER_SCHEMA = StructType([
    StructField("load_id", LongType(), False),
    StructField("table_name", StringType(), False),
    StructField("file_path", StringType(), False),
    StructField("status", StringType(), False),
    StructField("rows_parsed", LongType(), False),
    StructField("rows_loaded", LongType(), False),
    StructField("first_error", StringType(), True),
    StructField("loaded_at", TimestampType(), False),
    StructField("long_values", LongType(), True),
    StructField("file_size", LongType(), True),
    StructField("batch_id", LongType(), True),
])
