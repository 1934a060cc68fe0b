"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one ``<table>.parquet`` per input table. Jobs that
write (star builds, stages, loads, dimension snapshots) write below the
session's shared folder (``spark.checkpoint.dir``) and return what they
wrote, read back.
"""
