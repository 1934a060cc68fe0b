"""Column expressions for the raw video log.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and never calls Python per row.
None of the expressions depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rules of the star transform, as the source pipeline states them.
EVENT_CODE = "206"
TITLE_DELIMITER = "|"
TITLE_PARTS = 5
NOT_APPLICABLE = "Not Applicable"

# Platform rules: case-sensitive substring -> label; the LAST applicable rule
# in this list wins.
PLATFORM_RULES = [
    ("Android", "Platform"),
    ("iPad", "Platform"),
    ("iPhone", "Platform"),
    ("Web", "Desktop"),
    ("news", "Desktop"),
]

# Site rules: case-sensitive substring -> label; the last applicable wins,
# unmatched channels get NOT_APPLICABLE.
SITE_RULES = [
    ("news", "news"),
    ("Web", "App Web"),
]

# Accepted timestamp text: date, T or space, time, optional fraction, then
# Z, +hh:mm / -hh:mm or nothing (nothing means UTC).
TIMESTAMP_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
)

def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_code(events: Column | str, code: str = EVENT_CODE) -> Column:
    """True when the events text contains ``code`` anywhere (``1206`` passes
    for ``206``). Null events give null, which a filter drops."""
    return _col(events).contains(code)


def parse_utc(text: Column | str) -> Column:
    """Parse zoned timestamp text into an instant (``TimestampType``).

    Each value keeps its own offset; text without a zone is read as UTC;
    anything outside the accepted layout, and impossible dates, give null.
    """
    t = _col(text)
    # Once the layout matches, a zone is present exactly when the text ends
    # in Z or its sixth character from the end is the offset's sign.
    has_zone = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))


def _floor_units(instant: Column, seconds: int) -> Column:
    # Whole numbers throughout: a double cannot hold the microseconds of far dates.
    micros, unit = F.unix_micros(instant), F.lit(seconds * 1_000_000)
    return F.call_function("div", micros - F.pmod(micros, unit), unit)


def minute_key(instant: Column | str) -> Column:
    """UTC wall-clock minute of an instant as ``TIMESTAMP_NTZ``; seconds are
    dropped, never rounded."""
    return F.timestamp_add("MINUTE", _floor_units(_col(instant), 60), _epoch_ntz())


def hour_key(instant: Column | str) -> Column:
    """UTC wall-clock hour of an instant as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("HOUR", _floor_units(_col(instant), 3600), _epoch_ntz())


def utc_date(instant: Column | str) -> Column:
    """UTC calendar date of an instant (``TimestampType``)."""
    return F.date_from_unix_date(_floor_units(_col(instant), 86400).cast("int"))


def utc_day(minute: Column | str) -> Column:
    """Calendar date of a UTC wall-clock key (``TIMESTAMP_NTZ``)."""
    return _col(minute).cast("date")


def minute_text(minute: Column | str) -> Column:
    """A minute key as ``yyyy-MM-dd HH:mm`` text."""
    return F.date_format(_col(minute), "yyyy-MM-dd HH:mm")


def _escaped(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def split_bounded(text: Column | str, sep: str = TITLE_DELIMITER,
                  parts: int = TITLE_PARTS) -> Column:
    """Split at the first ``parts - 1`` delimiters; the last part keeps the
    remainder, delimiters included. Nothing is trimmed."""
    return F.split(_col(text), _escaped(sep), parts)


def split_all(text: Column | str, sep: str = TITLE_DELIMITER) -> Column:
    """Split at every delimiter; empty segments are kept."""
    return F.split(_col(text), _escaped(sep), -1)


def channel_of(title_path: Column | str, sep: str = TITLE_DELIMITER) -> Column:
    """Text before the first delimiter, the whole text when there is none."""
    return F.substring_index(_col(title_path), sep, 1)


def video_title(title_path: Column | str, sep: str = TITLE_DELIMITER,
                parts: int = TITLE_PARTS) -> Column:
    """The last of at most ``parts`` parts: the whole path without a
    delimiter, the empty string after a trailing delimiter."""
    return F.element_at(split_bounded(title_path, sep, parts), -1)


def _last_match_wins(channel: Column, rules: list[tuple[str, str]],
                     default: Column) -> Column:
    # ``when`` takes the first true branch, so walk the rules backwards.
    expr = None
    for needle, label in reversed(rules):
        cond = channel.contains(needle)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(default)


def classify_platform(channel: Column | str) -> Column:
    """Platform label of a channel, null when no rule applies."""
    return _last_match_wins(_col(channel), PLATFORM_RULES, F.lit(None).cast("string"))


def fill_default(value: Column | str, default: str) -> Column:
    """``value``, or the literal ``default`` where it is null."""
    return F.coalesce(_col(value), F.lit(default))


def classify_site(channel: Column | str) -> Column:
    """Site label of a channel, ``Not Applicable`` when no rule applies
    (including a null channel)."""
    c = _col(channel)
    return fill_default(_last_match_wins(c, SITE_RULES, F.lit(None).cast("string")), NOT_APPLICABLE)


def event_codes(events: Column | str) -> Column:
    """Event codes of an events text: split at commas, trimmed of spaces,
    empty pieces dropped."""
    pieces = F.transform(F.split(_col(events), ",", -1), lambda p: F.trim(p))
    return F.filter(pieces, lambda p: p != F.lit(""))


def octet_over(text: Column | str, limit: int) -> Column:
    """True when the UTF-8 text is longer than ``limit`` bytes."""
    return F.octet_length(_col(text)) > F.lit(limit)
