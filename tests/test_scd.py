"""Type 1 and Type 2 product dimensions: the worked example, a brute-force
day-by-day application of the feeds, and the Type 2 rules on the result."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from starweave.operators import scd
from starweave.session import read_table

DIM_SCHEMA = ("product_skey bigint, product_id string, product string, price decimal(12,2), "
              "location string, current_flag string, start_date date, end_date date")
FEED_SCHEMA = ("feed_date date, product_id string, product string, price decimal(12,2), "
               "location string, received_at timestamp")
OPEN = dt.date(9999, 12, 31)


def _worked_example(spark):
    dim = spark.createDataFrame([
        (1, "P01", "iPhone 13", Decimal("1499"), "Noel Leeming", "Y", dt.date(2021, 12, 31), OPEN),
        (2, "P02", "iPhone 13 Pro", Decimal("1799"), "Noel Leeming", "Y", dt.date(2022, 1, 20), OPEN),
    ], DIM_SCHEMA)
    at = dt.datetime(2022, 3, 4, 1)
    feed = spark.createDataFrame([
        (dt.date(2022, 3, 4), "P01", "iPhone 13", Decimal("1399"), "Noel Leeming", at),
        (dt.date(2022, 3, 4), "P03", "iPhone 13 Pro Max", Decimal("1999"), "Noel Leeming", at),
    ], FEED_SCHEMA)
    return dim, feed


def test_type2_worked_example(spark):
    dim, feed = _worked_example(spark)
    after, _ = scd.apply_type2(dim, feed)
    got = sorted(tuple(r) for r in after.collect())
    assert got == [
        (1, "P01", "iPhone 13", Decimal("1499.00"), "Noel Leeming", "N", dt.date(2021, 12, 31), dt.date(2022, 3, 3)),
        (2, "P02", "iPhone 13 Pro", Decimal("1799.00"), "Noel Leeming", "Y", dt.date(2022, 1, 20), OPEN),
        (3, "P03", "iPhone 13 Pro Max", Decimal("1999.00"), "Noel Leeming", "Y", dt.date(2022, 3, 4), OPEN),
        (4, "P01", "iPhone 13", Decimal("1399.00"), "Noel Leeming", "Y", dt.date(2022, 3, 4), OPEN),
    ]


def test_point_in_time_boundaries(spark):
    dim, feed = _worked_example(spark)
    after, _ = scd.apply_type2(dim, feed)
    lookups = spark.createDataFrame([
        (1, "P01", dt.datetime(2022, 2, 1, 12)), (2, "P01", dt.datetime(2022, 3, 3, 23, 59)),
        (3, "P01", dt.datetime(2022, 3, 4, 0, 0)), (4, "P01", dt.datetime(2021, 12, 30, 8)),
        (5, None, dt.datetime(2022, 3, 4)), (6, "P99", dt.datetime(2022, 3, 4)),
    ], "lookup_id bigint, product_id string, asked_at timestamp")
    got = {r.lookup_id: (r.product_skey, r.price) for r in scd.point_in_time(lookups, after).collect()}
    assert got == {1: (1, Decimal("1499.00")), 2: (1, Decimal("1499.00")), 3: (4, Decimal("1399.00")),
                   4: (None, None), 5: (None, None), 6: (None, None)}
    current = {r.lookup_id: r.product_skey for r in scd.current_key(lookups, after).collect()}
    assert current[1] == 4 and current[5] is None and current[6] is None


def _text(v):
    return None if v is None else str(v)


def brute_force_type2(dim_rows, feed_rows):
    """Apply feed days one after another, in plain Python."""
    versions = [dict(r.asDict()) for r in dim_rows]
    by_day = defaultdict(dict)
    for r in feed_rows:
        best = by_day[r.feed_date].get(r.product_id)
        rank = (r.received_at, r.product is not None, r.product or "", r.price is not None,
                r.price or 0, r.location is not None, r.location or "")
        if best is None or rank > best[0]:
            by_day[r.feed_date][r.product_id] = (rank, r)
    counts = {}
    for day in sorted(by_day):
        top = max(v["product_skey"] for v in versions)
        opened = {}
        for v in versions:
            if v["current_flag"] == "Y":
                cur = opened.get(v["product_id"])
                if cur is None or v["start_date"] > cur["start_date"]:
                    opened[v["product_id"]] = v
        new, changed, same = [], [], []
        for pid, (_, r) in by_day[day].items():
            o = opened.get(pid)
            values = (r.product, _text(r.price), r.location)
            if o is None:
                new.append(pid)
            elif values != (o["product"], _text(o["price"]), o["location"]):
                changed.append(pid)
            else:
                same.append(pid)
        counts[day] = (len(new), len(changed), len(same))
        for pid in changed:
            o = opened[pid]
            o["current_flag"], o["end_date"] = "N", day - dt.timedelta(days=1)
        for pid in sorted(new) + sorted(changed):
            top += 1
            _, r = by_day[day][pid]
            versions.append(dict(product_skey=top, product_id=pid, product=r.product, price=r.price,
                                 location=r.location, current_flag="Y", start_date=day, end_date=OPEN))
    return versions, counts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_type2_matches_day_by_day_application(spark, data_root, folder):
    dim = read_table(spark, f"{data_root}/{folder}", "product_dim")
    feed = read_table(spark, f"{data_root}/{folder}", "product_feed")
    expected, expected_counts = brute_force_type2(dim.collect(), feed.collect())
    after, history = scd.apply_type2(dim, feed)
    got = sorted(tuple(r) for r in after.select(*scd.DIM_COLUMNS).collect())
    want = sorted(tuple(v[c] for c in scd.DIM_COLUMNS) for v in expected)
    assert got == want
    per_day = {r.feed_date: (r.new_members, r.changed, r.unchanged)
               for r in scd.changes_per_day(feed, history).collect()}
    assert per_day == expected_counts
    assert scd.integrity_problems(after).count() == scd.integrity_problems(dim).count()


def test_applying_the_same_feed_again_changes_nothing(spark, data_root):
    dim = read_table(spark, f"{data_root}/sf0.001", "product_dim")
    feed = read_table(spark, f"{data_root}/sf0.001", "product_feed")
    once, _ = scd.apply_type2(dim, feed)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice, _ = scd.apply_type2(once, feed)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_type1_upsert_is_idempotent(spark, data_root):
    dim = read_table(spark, f"{data_root}/sf0.001", "product_dim")
    feed = read_table(spark, f"{data_root}/sf0.001", "product_feed")
    once = scd.upsert_type1(dim, feed)
    once_rows = sorted(map(tuple, once.collect()))
    ids = [r[1] for r in once_rows]
    assert len(ids) == len(set(ids))
    as_dim = spark.createDataFrame(
        [(k, p, n, pr, loc, "Y", dt.date(2000, 1, 1), OPEN) for k, p, n, pr, loc in once_rows], DIM_SCHEMA)
    twice = sorted(map(tuple, scd.upsert_type1(as_dim, feed).collect()))
    assert twice == once_rows


def test_integrity_audit_counts_overlapping_pairs(spark):
    rows = [  # made-up versions with three mutually overlapping ranges
        (1, "A", "a", Decimal(1), "x", "N", dt.date(2020, 1, 1), dt.date(2020, 12, 31)),
        (2, "A", "a", Decimal(1), "x", "N", dt.date(2020, 6, 1), dt.date(2020, 6, 30)),
        (3, "A", "a", Decimal(1), "x", "Y", dt.date(2020, 6, 15), OPEN),
        (4, "B", "b", Decimal(1), "x", "N", dt.date(2020, 1, 1), dt.date(2020, 1, 31)),
        (5, "B", "b", Decimal(1), "x", "Y", dt.date(2020, 2, 1), OPEN),
        (6, "C", "c", Decimal(1), "x", "Y", dt.date(2020, 2, 1), dt.date(2020, 1, 1)),
    ]
    got = {r.product_id: tuple(r)[1:] for r in scd.integrity_problems(
        spark.createDataFrame(rows, DIM_SCHEMA)).collect()}
    assert got == {"A": (1, 3, 0, 0), "C": (1, 0, 1, 1)}


def test_quarantine_keeps_repeats_of_the_counting_row(spark):
    at = dt.datetime(2026, 3, 2, 1)
    later = dt.datetime(2026, 3, 2, 2)
    feed = spark.createDataFrame([
        (dt.date(2026, 3, 2), "P1", "a", Decimal(1), "x", at),
        (dt.date(2026, 3, 2), "P1", "a", Decimal(2), "x", later),
        (dt.date(2026, 3, 2), "P1", "a", Decimal(2), "x", at),
        (dt.date(2026, 3, 2), "p1", "a", Decimal(1), "x", at),
    ], FEED_SCHEMA)
    got = [tuple(r) for r in scd.quarantine_conflicts(feed).collect()]
    assert got == [(dt.date(2026, 3, 2), "P1", "a", Decimal("1.00"), "x", at)]
