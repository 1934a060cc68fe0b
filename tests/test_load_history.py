"""Warehouse rows with the load they came from, and the reports on raw titles
and late feeds. All rows are made up for the tests."""

import datetime as dt

from starweave.operators import load_history, reports, scd, star
from starweave.plans import warehouse_checks
from starweave.session import read_table

RAW = "file_name string, date_time string, title_path string, events string"
FACTS = ("load_no long, staged_file string, raw_file string, datetime_skey timestamp_ntz, "
         "platform_skey long, site_skey long, video_skey long, events string")
MEMBERS = "load_no long, staged_file string, raw_file string, dimension string, skey long, label string"
T0, T1 = dt.datetime(2026, 2, 1, 3, 50), dt.datetime(2026, 2, 2, 4, 0)


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_only_the_first_load_of_a_file_stays(spark):
    rows = spark.createDataFrame([
        (3, "f/a.csv", "a", T0, 0, 0, 0, "206"), (3, "f/a.csv", "a", T0, 0, 0, 0, "206"),
        (7, "f/a.csv", "a", T0, 0, 0, 0, "206"), (7, "f/a.csv", "a", T0, 0, 0, 0, "206"),
        (5, "f/A.csv", "a", None, None, None, None, "206")], FACTS)
    kept, removed = load_history.split_repeated_loads(rows)
    assert sorted(r.load_no for r in kept.collect()) == [3, 3, 5]
    assert rows_of(removed) == [("f/a.csv", 7, 2)]
    again, none = load_history.split_repeated_loads(kept)
    assert again.count() == 3 and none.count() == 0


def test_raw_rows_and_facts_pair_one_to_one(spark):
    raw = spark.createDataFrame([
        ("a", "2026-02-01T03:50:10Z", "news|x", "206"), ("a", "2026-02-01T03:50:59Z", "news|y", "206"),
        ("a", "junk", "news|x", "206"), ("a", "junk", "news|x", "157"),
        ("b", "2026-02-01T03:50:10Z", None, "1206")], RAW)
    facts = spark.createDataFrame([
        (1, "f/a", "a", T0, 0, 0, 0, "206"), (1, "f/a", "a", None, 0, 0, 0, "206"),
        (2, "f/a", "a", None, 0, 0, 0, "206"), (3, "f/c", "c", T0, 0, 0, 0, "206")], FACTS)
    assert rows_of(load_history.reconcile_with_raw(raw, facts)) == [
        ("a", 3, 3, 2, 1, 1), ("b", 1, 0, 0, 1, 0), ("c", 0, 1, 1, 0, 1)]


def test_members_with_other_keys_than_a_fresh_build(spark):
    raw = spark.createDataFrame([
        ("a", None, "news|b", "206"), ("a", None, "news|a", "206"), ("b", None, "Web|c", "206"),
        ("never loaded", None, "Web|0", "206")], RAW)
    members = spark.createDataFrame([
        (1, "v/a", "a", "video", 0, "a"), (1, "v/a", "a", "video", 1, "b"), (2, "v/b", "b", "video", 0, "c"),
        (3, "v/b", "b", "video", 2, "c"), (3, "v/b", "b", "video", 4, "gone"),
        (1, "s/a", "a", "site", 0, "news"), (1, "s/b", "b", "site", 0, "App Web"),
        (1, "p/a", "a", "platform", 0, "Desktop")], MEMBERS)
    assert rows_of(load_history.drifted_members(members, raw)) == [
        ("site", "news", 1, [0]), ("video", "c", 2, [0, 2]), ("video", "gone", None, [4])]


def test_titles_that_differ_in_case_or_outer_spaces(spark):
    raw = spark.createDataFrame([
        ("a", None, "news|ÉTÉ x", "206"), ("a", None, "news| été x", "206"), ("a", None, "news| été x", "206"),
        ("a", None, "news|été  x", "206"), ("a", None, "news|Été X", "157"), ("a", None, None, "206")], RAW)
    assert rows_of(reports.title_variants(raw)) == [("été x", " été x", 2), ("été x", "ÉTÉ x", 1)]


def test_video_lifecycle(spark):
    raw = spark.createDataFrame([
        ("a", "2026-02-01T03:50:10Z", "news|x", "206"), ("a", "2026-02-02T04:00:10Z", "iPad|x", "206"),
        ("a", "junk", "Smart TV|x", "206"), ("a", "2026-02-02T04:01:10Z", "iPad|x", "157"),
        ("a", None, "iPad|y", "206")], RAW)
    assert rows_of(reports.video_lifecycle(raw)) == [
        ("x", 3, T0, T1, 2, 1, 1, 1), ("y", 1, None, None, 0, 0, 1, 0)]


def test_feed_rows_that_landed_after_newer_data(spark):
    day, at = (lambda d: dt.date(2026, 3, d)), (lambda h: dt.datetime(2026, 3, 9, h))
    feed = spark.createDataFrame([
        ("f1", at(1), day(5), "P1"), ("f2", at(2), day(7), "P1"), ("f3", at(3), day(6), "P1"),
        ("f3", at(3), day(6), "P1"), ("f4", at(3), day(8), "P1"), ("f5", at(4), day(7), "P1"),
        ("f3", at(3), day(1), " P1"), ("f6", at(5), day(1), None)],
        "feed_file string, landed_at timestamp, feed_date date, product_id string")
    got = [(r.feed_file, r.newer_feed_date.day) for r in scd.backdated_rows(feed).collect()]
    assert sorted(got) == [("f3", 7), ("f3", 7), ("f5", 8)]


def test_repaired_warehouse_names_the_labels_of_the_raw_log(spark, data_root):
    """Facts of the repaired star carry only (site, title) pairs that their minute and
    events have in the raw log."""
    tables_dir = f"{data_root}/sf0.001"
    facts = warehouse_checks.warehouse_key_repair(spark, tables_dir)
    assert facts.count() == read_table(spark, tables_dir, "wh_fact_loads").count()
    folder = facts.inputFiles()[0].rsplit("/facttable/", 1)[0]
    repaired = star.read_star(spark, folder)
    labels = star.star_join(facts, repaired.dimvideo, repaired.dimplatform, repaired.dimsite)
    known = star.kept_rows(read_table(spark, tables_dir, "wh_raw_log"))
    columns = ["datetime_skey", "site", "video_title", "events"]
    resolved = labels.where("video_title IS NOT NULL AND site IS NOT NULL").select(columns)
    assert resolved.count() > 0.9 * facts.count()
    assert resolved.distinct().subtract(known.select(columns)).count() == 0
