"""The star transform on a small hand-checked log (made-up rows), including
odd ones: a shared minute, a six-segment path, doubled quotes, a path with
no delimiter, a leading space, a channel matching competing rules, rows
without the code and with null events."""

import datetime as dt

import pytest

from starweave.functions import columns as C
from starweave.operators import star

RAW = [
    ("f1", "2024-01-11T00:00:31.000Z", "news|Storm warning", "157,120,206"),
    ("f1", "2024-01-11T00:00:59.999Z", "App Web|Clips|world|2024|Storm warning", "206,101"),
    ("f1", "2024-01-11T00:01:00.000Z", "App iPhone|Clips|Cup final", "206"),
    ("f1", "2024-01-11T00:02:10.000Z", "App Android|a|b|c|d|e", "1206,104"),
    ("f1", "2024-01-11T00:03:00.000Z", 'App iPad|Clips|Say "go", twice', "127,206"),
    ("f1", "2024-01-11T00:04:00.000Z", "news", "206"),
    ("f1", "2024-01-11T00:05:00.000Z", "news| Storm warning", "206"),
    ("f1", "2024-01-11T00:06:00.000Z", "news iPad Web|apple pie", "206"),
    ("f1", "2024-01-11T00:07:00.000Z", "news|Dropped", "101,104"),
    ("f1", "2024-01-11T00:08:00.000Z", "news|No events", None),
]
SCHEMA = "file_name string, date_time string, title_path string, events string"


def _m(minute):
    return dt.datetime(2024, 1, 11, 0, minute)


@pytest.fixture(scope="module")
def built(spark):
    raw = spark.createDataFrame(RAW, SCHEMA)
    return star.build_star(raw)


def test_video_dimension(built):
    got = sorted(tuple(r) for r in built.dimvideo.collect())
    assert got == [(0, " Storm warning"), (1, "Cup final"), (2, 'Say "go", twice'),
                   (3, "Storm warning"), (4, "apple pie"), (5, "d|e"), (6, "news")]


def test_platform_and_site_dimensions(built):
    assert sorted(tuple(r) for r in built.dimplatform.collect()) == [(0, "Desktop"), (1, "Platform")]
    assert sorted(tuple(r) for r in built.dimsite.collect()) == [
        (0, "App Web"), (1, "Not Applicable"), (2, "news")]


def test_minute_dimension_has_distinct_minutes(built):
    assert sorted(r[0] for r in built.dimdate.collect()) == [_m(i) for i in range(7)]


def test_fact_table(built):
    got = sorted(tuple(r) for r in built.facttable.collect())
    expected = sorted([
        (_m(0), 0, 2, 3, "157,120,206"), (_m(0), 0, 0, 3, "206,101"), (_m(1), 1, 1, 1, "206"),
        (_m(2), 1, 1, 5, "1206,104"), (_m(3), 1, 1, 2, "127,206"), (_m(4), 0, 2, 6, "206"),
        (_m(5), 0, 2, 0, "206"), (_m(6), 0, 0, 4, "206"),
    ])
    assert got == expected


def test_star_join_recovers_labels(built):
    joined = star.star_join(built.facttable, built.dimvideo, built.dimplatform, built.dimsite)
    got = sorted((r.platform_type, r.site, r.video_title, r.events) for r in joined.collect())
    assert ("Desktop", "App Web", "apple pie", "206") in got
    assert len(got) == 8


EDGE = [
    # (title_path, date_time, expected title, platform, site, minute)
    ("Smart TV|X", "2024-01-11T00:30:10Z", "X", None, "Not Applicable", dt.datetime(2024, 1, 11, 0, 30)),
    ("news|", "2024-01-11T00:30:10Z", "", "Desktop", "news", dt.datetime(2024, 1, 11, 0, 30)),
    (None, "2024-01-11T00:30:10Z", None, None, "Not Applicable", dt.datetime(2024, 1, 11, 0, 30)),
    ("news|x", None, "x", "Desktop", "news", None),
    ("news|x", "junk", "x", "Desktop", "news", None),
    ("news|x", "2024-01-11T00:30:10+13:00", "x", "Desktop", "news", dt.datetime(2024, 1, 10, 11, 30)),
    ("news|x", "2024-01-11 00:30:10", "x", "Desktop", "news", dt.datetime(2024, 1, 11, 0, 30)),
    ("news|x", "2026-02-30T00:00:00Z", "x", "Desktop", "news", None),
    ("NA", "2024-01-11T00:00:59.999Z", "NA", None, "Not Applicable", dt.datetime(2024, 1, 11, 0, 0)),
    ("App WebView iPhone|t", "2024-01-11T00:00:00Z", "t", "Desktop", "App Web", dt.datetime(2024, 1, 11, 0, 0)),
    ("App web|t", "2024-01-11T00:00:00Z", "t", None, "Not Applicable", dt.datetime(2024, 1, 11, 0, 0)),
    (" news|t", "2024-01-11T00:00:00Z", "t", "Desktop", "news", dt.datetime(2024, 1, 11, 0, 0)),
]


@pytest.mark.parametrize("path,when,title,platform,site,minute", EDGE)
def test_row_rules(spark, path, when, title, platform, site, minute):
    raw = spark.createDataFrame([("f", when, path, "206")], SCHEMA)
    row = star.kept_rows(raw).first()
    assert (row.video_title, row.platform_type, row.site, row.datetime_skey) == (title, platform, site, minute)


def test_code_filter_is_a_substring_test(spark):
    raw = spark.createDataFrame([("f", None, "news|a", e) for e in
                                 ["206", "1206", "2060", "20 6", None, "", "101"]], SCHEMA)
    assert sorted(r.events for r in star.kept_rows(raw).collect()) == ["1206", "206", "2060"]


def test_split_bounded_keeps_the_remainder(spark):
    df = spark.createDataFrame([("a|b|c|d|e|f",), ("a",), ("a||b",)], "p string")
    got = [r[0] for r in df.select(C.split_bounded("p")).collect()]
    assert got == [["a", "b", "c", "d", "e|f"], ["a"], ["a", "", "b"]]
