"""Calendar and clock rules.

Three clocks meet in the warehouse: article date keys use the newsroom's
local zone (Asia/Jakarta), hour and weekday of a read use UTC, and the
read date is an input column that is never derived. All functions assume
a UTC session clock, which ``inkstone.session.configure`` sets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Asia/Jakarta"
MICROS_PER_DAY = 86_400_000_000


def date_key(d: Column) -> Column:
    """``yyyyMMdd`` of a date as an int."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def local_date_key(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """``yyyyMMdd`` of an instant's calendar date in ``zone``; NULL stays NULL."""
    return date_key(F.to_date(F.from_utc_timestamp(ts, zone)))


def iso_weekday(d: Column) -> Column:
    """Monday = 1 .. Sunday = 7."""
    return (F.weekday(d) + 1).cast("int")


def week_of_year_monday(d: Column) -> Column:
    """Week number as C's ``%W``: weeks start on Monday, days before the
    year's first Monday are week 0."""
    return F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")


def week_start(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(d, F.weekday(d))


def floor_days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, floored (one second early is
    -1); NULL if either side is NULL. Integer arithmetic throughout."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return ((diff - F.pmod(diff, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def floor_seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, floored."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return ((diff - F.pmod(diff, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts).cast("int")


def calendar_columns(d: Column) -> dict[str, Column]:
    """The calendar dimension's columns for a date."""
    return {
        "date_key": date_key(d),
        "full_date": d,
        "day_of_week": iso_weekday(d),
        "day_name": F.date_format(d, "EEEE"),
        "day_of_month": F.dayofmonth(d),
        "day_of_year": F.dayofyear(d),
        "week_of_year": week_of_year_monday(d),
        "month_num": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "quarter": F.quarter(d),
        "year": F.year(d),
        "is_weekend": F.weekday(d) >= 5,
    }
