"""Approximate reports within their stated error, the created star tables,
and the key repair of a warehouse whose loads numbered members per file."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from starweave.operators import profile, reports
from starweave.session import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_title_estimates_within_five_percent(spark, data_root, folder):
    raw = read_table(spark, f"{data_root}/{folder}", "video_log")
    exact = {(r.day, r.site): r.distinct_titles for r in reports.daily_distinct_titles(raw).collect()}
    approx = {(r.day, r.site): r.approx_titles for r in reports.daily_distinct_titles_approx(raw).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, n, approx[k])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_length_quantiles_within_one_percent_of_rank(spark, data_root, folder):
    raw = read_table(spark, f"{data_root}/{folder}", "video_log")
    got = {r.column_name: r for r in profile.length_quantiles(
        raw, ["date_time", "title_path", "events"]).collect()}
    for c in ["date_time", "title_path", "events"]:
        lengths = sorted(r[0] for r in raw.where(F.col(c).isNotNull()).select(F.length(c)).collect())
        n = len(lengths)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            value = getattr(got[c], name)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(lengths) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (c, name, value)
