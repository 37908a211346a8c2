"""Bucketing and lookup rules for people, devices and channels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The publisher's ten channel slugs; channel ids 1..10 map to them in order.
CATEGORIES = [
    "news",
    "entertainment",
    "woman",
    "mom",
    "bola-sports",
    "tekno-sains",
    "otomotif",
    "food-travel",
    "bolanita",
    "bisnis",
]

# Education codes and their levels; anything else (other case, spaces) is 0.
EDU_LEVELS = {"SMA": 1, "D3": 2, "S1": 3, "S2": 4, "S3": 5}


def age_group(age: Column) -> Column:
    return (
        F.when(age.isNull(), "Unknown")
        .when(age < 18, "<18")
        .when(age < 25, "18-24")
        .when(age < 35, "25-34")
        .when(age < 45, "35-44")
        .when(age < 55, "45-54")
        .otherwise("55+")
    )


def follower_tier(n: Column) -> Column:
    return (
        F.when(n.isNull() | (n < 10_000), "nano")
        .when(n < 100_000, "micro")
        .when(n < 500_000, "mid")
        .when(n < 1_000_000, "macro")
        .otherwise("mega")
    )


def edu_level(edu: Column) -> Column:
    lookup = F.create_map(*[x for k, v in EDU_LEVELS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, edu), F.lit(0)).cast("int")


def device_class(device: Column) -> Column:
    """'unknown' for NULL or empty; else 'mobile' / 'tablet' by substring of
    the lower-cased name; anything else is 'desktop' (a lone space too)."""
    low = F.lower(device)
    return (
        F.when(device.isNull() | (device == ""), "unknown")
        .when(low.contains("mobile"), "mobile")
        .when(low.contains("tablet"), "tablet")
        .otherwise("desktop")
    )


def channel_category(channel_id: Column, channel_slug: Column) -> Column:
    """A non-empty channel slug as given; else the channel id's slug; else
    'other'."""
    lookup = F.create_map(
        *[x for i, slug in enumerate(CATEGORIES, start=1) for x in (F.lit(str(i)), F.lit(slug))]
    )
    return F.coalesce(
        F.nullif(channel_slug, F.lit("")),
        F.try_element_at(lookup, channel_id),
        F.lit("other"),
    )
