"""Plan shapes of every job, and recovery of loads stopped half way."""

import importlib
import inspect
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODULES = ["star_jobs", "raw_reports", "staging", "incremental_jobs", "warehouse_checks",
           "load_reports", "product_history"]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def test_raw_scans_push_the_code_filter_and_prune_columns(spark, data_root):
    from starweave.plans import raw_reports
    plan = raw_reports.platform_site_event_counts(spark, f"{data_root}/sf0.001") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(events,206)" in plan
    assert "date_time" not in plan.split("ReadSchema:")[1].split("\n")[0]
