"""Gaps within and between the hours of a site."""

from datetime import datetime

from starweave.operators.reports import minute_coverage


def test_empty_hours_are_counted_before_the_next_event(spark):
    # Made-up events: the news site is silent from 23:00 to 02:00.
    raw = spark.createDataFrame([
        ("a.csv", "2026-03-01T22:05:10Z", "news|A", "206"),
        ("a.csv", "2026-03-01T22:05:50Z", "news|A", "206"),
        ("a.csv", "2026-03-01T22:07:00Z", "news|B", "206"),
        ("a.csv", "2026-03-01T23:10:00Z", "news|B", "101"),
        ("b.csv", "2026-03-02T02:00:00Z", "news|A", "206"),
        ("b.csv", "2026-03-02T03:59:00Z", "news|A", "206"),
        ("b.csv", "2026-03-02T00:00:00Z", "App Web|A", "206"),
        ("b.csv", "no time", "news|A", "206"),
    ], "file_name string, date_time string, title_path string, events string")
    assert sorted(map(tuple, minute_coverage(raw).collect())) == [
        (datetime(2026, 3, 1, 22), "news", 2, 58, None),
        (datetime(2026, 3, 2, 0), "App Web", 1, 59, None),
        (datetime(2026, 3, 2, 2), "news", 1, 59, 3),
        (datetime(2026, 3, 2, 3), "news", 1, 59, 0),
    ]
