"""Row functions against plain-Python statements of the same rules, on
generated text (each example is a batch of values checked in one job)."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from starweave.functions import columns as C

SEGMENT = st.text(alphabet=st.sampled_from(list("ab |Wnewsi PadhoAndroidé ")), max_size=8)
PATHS = st.lists(st.one_of(st.none(), st.builds(lambda parts: "|".join(parts),
                                                st.lists(SEGMENT, min_size=1, max_size=8))),
                 min_size=1, max_size=40)


def python_title(path):
    if path is None:
        return None
    return path.split("|", 4)[-1]


def python_platform(channel):
    label = None
    for needle, value in [("Android", "Platform"), ("iPad", "Platform"), ("iPhone", "Platform"),
                          ("Web", "Desktop"), ("news", "Desktop")]:
        if channel is not None and needle in channel:
            label = value
    return label


def python_site(channel):
    label = None
    for needle, value in [("news", "news"), ("Web", "App Web")]:
        if channel is not None and needle in channel:
            label = value
    return label or "Not Applicable"


@settings(max_examples=15, deadline=None)
@given(PATHS)
def test_title_and_labels_follow_the_rules(spark, paths):
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = df.select("p", C.video_title("p").alias("t"), C.channel_of("p").alias("c"),
                    C.classify_platform(C.channel_of("p")).alias("pl"),
                    C.classify_site(C.channel_of("p")).alias("s"),
                    C.split_bounded("p").alias("parts"), C.split_all("p").alias("all")).collect()
    for r in got:
        channel = None if r.p is None else r.p.split("|", 1)[0]
        assert r.t == python_title(r.p)
        assert r.c == channel
        assert r.pl == python_platform(channel)
        assert r.s == python_site(channel)
        assert r.parts == (None if r.p is None else r.p.split("|", 4))
        assert r.all == (None if r.p is None else r.p.split("|"))


INSTANTS = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2090, 1, 1))
OFFSETS = st.sampled_from(["Z", "", "+13:00", "-10:00", "+05:30", "-04:00", "+00:00"])
FRACTIONS = st.sampled_from(["", ".9", ".999", ".123456"])
JUNK = st.sampled_from(["N/A", "", "31/03/2026 10:00", "1772400000", "2026-02-30T00:00:00Z",
                        "2026-03-01T05:40Z", " 2026-03-01T05:40:00Z", "2026-03-01", "2026-3-01 05:40:00",
                        "2026-03-01T05:40:00+0530", "2026-03-01T24:00:00Z"])
STAMPS = st.lists(st.one_of(st.tuples(INSTANTS, st.sampled_from(["T", " "]), FRACTIONS, OFFSETS), JUNK),
                  min_size=1, max_size=40)


def python_minute(text):
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?", text)
    if not m:
        return None
    try:
        local = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}")
    except ValueError:
        return None
    zone = m.group(4) or "Z"
    offset = dt.timedelta(0) if zone == "Z" else (1 if zone[0] == "+" else -1) * dt.timedelta(
        hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return (local - offset).replace(second=0)


@settings(max_examples=15, deadline=None)
@given(STAMPS)
def test_minute_keys_follow_the_layout_and_offsets(spark, stamps):
    texts = [s if isinstance(s, str) else s[0].strftime(f"%Y-%m-%d{s[1]}%H:%M:%S") + s[2] + s[3]
             for s in stamps]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", C.minute_key(C.parse_utc("t")).alias("m")).collect()
    for r in got:
        assert r.m == python_minute(r.t), r.t
