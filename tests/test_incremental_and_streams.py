"""Incremental star loads and the file streams: key laws, skipping loaded
files, and stream results equal to the batch transform after a restart."""

import os
from pathlib import Path

from starweave.operators import  star
from starweave.session import local_table

# Made-up raw files: (file name, arrival second, rows of DateTime, VideoTitle, events).
FILES = [
    ("raw/01/a.csv", 100, [("2026-03-01T00:00:01Z", "news|Zulu", "206"),
                           ("2026-03-01T00:00:02Z", "App Web|alpha", "206"),
                           ("2026-03-01T00:00:02Z", "App Web|alpha", "206"),
                           ("bad", "Smart TV|alpha", "1206")]),
    ("raw/01/b.csv", 200, [("2026-03-01T01:00:00+01:00", "App iPad|Beta", "206,101"),
                           ("2026-03-01T00:10:00Z", "news|Zulu", "101")]),
    ("raw/02/c.csv", 300, [("2026-03-01 00:20:00", "App Android|Aardvark", "206"),
                           ("2026-03-01T00:20:00Z", None, "206"),
                           ("2026-03-01T00:21:00Z", "news|", "2060")]),
    ("raw/02/d.csv", 300, [("2026-03-01T00:30:00Z", 'App Web|Say "hi", now', "206")]),
]


def _raw(spark):
    rows = [(name, when, dt_, path, ev) for name, when, rs in FILES for dt_, path, ev in rs]
    return spark.createDataFrame(rows, "file_name string, arrived bigint, date_time string, "
                                       "title_path string, events string")


def _labelled(spark, tables):
    joined = star.star_join(tables["facttable"], tables["dimvideo"], tables["dimplatform"], tables["dimsite"])
    return sorted(map(tuple, joined.collect()), key=str)


def _deliver(landing: Path, files) -> None:
    for name, second, rows in files:
        target = landing / name
        target.parent.mkdir(parents=True, exist_ok=True)
        lines = ["DateTime,VideoTitle,events"]
        for r in rows:
            lines.append(",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in r))
        target.write_text("\n".join(lines) + "\n")
        os.utime(target, (1_700_000_000 + second, 1_700_000_000 + second))


def _wait(queries):
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None


def test_local_table_keeps_every_value(spark):
    rows = [('a "b", c\\d é\n.csv', 1 << 60, ["x", None]), (None, None, []), ("", -1, None)]
    columns = {"path": "string", "arrived": "bigint", "missing": "array<string>"}
    assert list(map(tuple, local_table(spark, columns, rows).collect())) == rows
    assert local_table(spark, columns, []).count() == 0
