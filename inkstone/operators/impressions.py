"""The intermediate read layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstone.functions import device_class, duration_minutes, hour_of_day, iso_weekday
from inkstone.operators.dedup import earliest_landing
from inkstone.sources.schemas import IMPRESSION_COLUMNS

INT_IMPRESSION_COLUMNS = [
    "impression_id",
    "article_id",
    "reader_id",
    "author_id",
    "read_date",
    "read_at",
    "device_type",
    "device_class",
    "platform",
    "read_duration_sec",
    "read_duration_min",
    "is_completed",
    "hour_of_day",
    "day_of_week",
]


def enrich_impressions(reads: DataFrame) -> DataFrame:
    """Add device class, minutes read, and UTC hour and weekday of the read.
    ``read_date`` is kept as given, never derived from ``read_at``."""
    return reads.withColumns(
        {
            "device_class": device_class(F.col("device_type")),
            "read_duration_min": duration_minutes(F.col("read_duration_sec")),
            "hour_of_day": hour_of_day(F.col("read_at")),
            "day_of_week": iso_weekday(F.col("read_at")),
        }
    )


def intermediate_impressions(landings: DataFrame) -> DataFrame:
    """One enriched row per impression, from its earliest landing."""
    first = earliest_landing(landings.select(*IMPRESSION_COLUMNS, "landed_at"))
    return enrich_impressions(first).select(*INT_IMPRESSION_COLUMNS)
