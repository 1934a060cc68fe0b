"""Reports that new loads and files extend, on a few rows made up for the tests."""

from pyspark.sql import functions as F

from starweave.operators import profile, profile_store, quality, redelivery, star

RAW = "file_name string, date_time string, title_path string, events string"


def test_late_members_end_violations(spark):
    facts = spark.createDataFrame([(1, 7, 0, None), (1, 7, 0, 5), (3, 8, 0, 5)],
                                  "load_no long, video_skey long, platform_skey long, site_skey long")
    members = spark.createDataFrame([(1, "platform", 0), (2, "video", 7), (4, "video", 7), (4, "other", 1), (5, "video", 7)],
                                    "load_no long, dimension string, skey long")
    got = {(r.load_no, r.dimension): (r.repeated_key_rows, r.orphan_facts)
           for r in quality.violations_per_load(facts, members).collect()}
    assert [got[n, "video"] for n in (1, 2, 3, 4, 5)] == [(0, 2), (0, 0), (0, 1), (2, 1), (3, 1)]
    assert [got[n, "site"] for n in (1, 2, 3, 4, 5)] == [(0, 1), (0, 1), (0, 2), (0, 2), (0, 2)]
    assert {got[n, "platform"] for n in (1, 2, 3, 4, 5)} == {(0, 0)}


def test_profile_grows_by_new_files_alone(spark, scratch):
    rows = [("a", "2026-03-01", "x", None, ""), ("a", "2026-03-01", "x", "long title", None), ("b", "2026-03-02", None, "t", "206")]
    dated = (spark.createDataFrame(rows, "file_name string, day string, date_time string, title_path string, events string")
             .withColumn("arrival_date", F.col("day").cast("date")))
    store = f"{scratch}/profile"
    profile_store.update_profile(dated.where("file_name = 'a'"), store)
    for _ in range(2):
        profile_store.update_profile(dated, store)
    got = {(r.arrival_date.day, r.column_name): (r.rows, r.null_rows, r.max_length, round(r.distinct_values))
           for r in profile_store.profile_by_day(spark, store).collect()}
    assert got == {(1, "date_time"): (2, 0, 1, 1), (1, "title_path"): (2, 1, 10, 1), (1, "events"): (2, 1, 0, 1),
                   (2, "date_time"): (3, 1, 1, 1), (2, "title_path"): (3, 1, 10, 2), (2, "events"): (3, 1, 3, 2)}


def test_one_delivery_of_each_file_stays(spark):
    twice, thrice = [("a", "t", None, "1")] * 4 + [("a", "t", "x", "1")] * 2, [("b", None, None, None)] * 3
    once = [("c", "t", "x", "1")] * 2 + [("c", "t", "y", "1")] * 3
    counted = redelivery.counted_deliveries(spark.createDataFrame(twice + thrice + once, RAW))
    assert sorted(map(tuple, redelivery.redelivered_files(counted).collect())) == [("a", 2, 3), ("b", 3, 2)]
    kept = redelivery.one_delivery(counted)
    expected = [*twice[:2], twice[-1], thrice[0], *once]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, expected))
    assert redelivery.redelivered_files(redelivery.counted_deliveries(kept)).count() == 0


def test_rows_are_counted_in_more_tasks_as_the_log_grows(spark, monkeypatch):
    monkeypatch.setattr(redelivery, "ROWS_PER_TASK", 10)
    raw = spark.createDataFrame([("f", str(n % 990), None, "1") for n in range(1000)], RAW)
    for counted in (redelivery.counted_deliveries(raw), redelivery.counted_rows(raw, "n")):
        assert counted.rdd.getNumPartitions() >= 100
    assert profile.repeated_rows(raw).count() == 10


def test_title_with_most_facts_stays(spark):
    paths = ["news|Ärger"] * 2 + ["news| ärger "] * 3 + ["news|x", "news|X", "news|z"]
    rows = star.kept_rows(spark.createDataFrame([("f", "2026-03-01T00:00:00Z", p, "206") for p in paths], RAW))
    got = {r.video_title: (r.fact_rows, r.member_title) for r in star.merged_titles(rows, star.dim_video(rows)).collect()}
    assert got == {"Ärger": (2, " ärger "), " ärger ": (3, " ärger "), "x": (1, "X"), "X": (1, "X"), "z": (1, "z")}
