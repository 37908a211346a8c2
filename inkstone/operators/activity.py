"""Distinct readers over sliding days, from sets that can be joined.

Counts of distinct readers can't be added up, but the sets themselves can be
united. Readers are numbered, and a day's readers are stored as bitmaps of 32,768
numbers each. A window of days is the bitwise OR of its days, so a new day or a late
read touches stored bitmaps only and never the older reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SET_KEYS = ["day", "membership_type", "bucket"]
WINDOWS = (1, 7, 28)


def reader_sets(reads: DataFrame) -> DataFrame:
    """Readers per day and membership type as bitmaps. ``reads`` has ``day``,
    ``membership_type`` and ``reader_key``, numbers from 1."""
    bucket, position = F.bitmap_bucket_number("reader_key"), F.bitmap_bit_position("reader_key")
    return reads.groupBy("day", "membership_type", bucket.alias("bucket")).agg(F.bitmap_construct_agg(position).alias("readers"))


def united(stored: DataFrame, more: DataFrame) -> DataFrame:
    """Stored sets with those of further reads, late ones included."""
    return stored.unionByName(more).groupBy(*SET_KEYS).agg(F.bitmap_or_agg("readers").alias("readers"))


def active_readers(sets: DataFrame) -> DataFrame:
    """Distinct readers in the 1, 7 and 28 days up to each day, per membership type,
    from the first day with reads to the last."""
    last = sets.agg(F.max("day").alias("last"))  # one row
    ago = F.explode(F.sequence(F.lit(0), F.lit(max(WINDOWS) - 1))).alias("ago")
    spread = sets.select(*SET_KEYS, "readers", ago).withColumn("day", F.date_add("day", F.col("ago")))
    spread = spread.join(F.broadcast(last), F.col("day") <= F.col("last"))
    unions = [F.bitmap_or_agg(F.when(F.col("ago") < n, F.col("readers"))).alias(f"in_{n}") for n in WINDOWS]
    counts = [F.sum(F.bitmap_count(f"in_{n}")).alias(f"readers_{n}d") for n in WINDOWS]
    return spread.groupBy(*SET_KEYS).agg(*unions).groupBy("day", "membership_type").agg(*counts)
