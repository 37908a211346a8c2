"""Scalar rules of the warehouse as native Column expressions (no UDFs)."""

from inkstone.functions.calendar import (
    LOCAL_ZONE,
    calendar_columns,
    date_key,
    floor_days_between,
    floor_seconds_between,
    hour_of_day,
    iso_weekday,
    local_date_key,
    week_of_year_monday,
    week_start,
)
from inkstone.functions.classify import (
    CATEGORIES,
    age_group,
    channel_category,
    device_class,
    edu_level,
    follower_tier,
)
from inkstone.functions.numeric import count_true, duration_minutes, rounded_ratio, sum_positive
from inkstone.functions.text import WS, clean_text, content_length, lower_words, strip_ws, word_count

__all__ = [
    "CATEGORIES",
    "LOCAL_ZONE",
    "WS",
    "age_group",
    "calendar_columns",
    "channel_category",
    "clean_text",
    "content_length",
    "count_true",
    "date_key",
    "device_class",
    "duration_minutes",
    "edu_level",
    "floor_days_between",
    "floor_seconds_between",
    "follower_tier",
    "hour_of_day",
    "iso_weekday",
    "local_date_key",
    "lower_words",
    "rounded_ratio",
    "strip_ws",
    "sum_positive",
    "week_of_year_monday",
    "week_start",
    "word_count",
]
