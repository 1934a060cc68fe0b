"""starweave: a dimensional ETL library on Apache Spark.

It turns raw video-event logs into a star schema (minute, platform, site and
video dimensions plus a fact table), stages the star as CSV, loads staged
files into warehouse tables with a load ledger, keeps Type 1 and Type 2
product dimensions, and checks the warehouse's declared constraints.

Every job is a declarative DataFrame plan: filters and projections reach the
Parquet scan, keys are assigned with a range-partitioned dense rank, and the
only driver-side work is planning.
"""

__version__ = "0.1.0"
