"""Column-level functions: parsing, splitting and classifying raw values."""

from starweave.functions.columns import (
    channel_of,
    classify_platform,
    classify_site,
    contains_code,
    event_codes,
    fill_default,
    hour_key,
    minute_key,
    minute_text,
    parse_utc,
    split_all,
    split_bounded,
    utc_date,
    utc_day,
    video_title,
)
