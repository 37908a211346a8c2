"""Reduce a table to one row per key by an explicit order.

Written as ``row_number() = 1`` over a window partitioned by the key: Spark
plans it with a partial group limit before the shuffle, so repeated rows
are dropped map-side, and the result is deterministic because every
remaining column takes part in the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], break_ties: bool = True
) -> DataFrame:
    """Keep, per ``keys``, the first row by ``order``. With ``break_ties``
    the other columns break remaining ties so equal orders still pick the
    same row; without it, ``order`` must leave only identical rows tied,
    and unused columns (such as long texts) can be pruned from the scan."""
    ordered = set(keys)
    tie_breakers = [F.col(c).asc_nulls_first() for c in df.columns if c not in ordered] if break_ties else []
    w = Window.partitionBy(*keys).orderBy(*order, *tie_breakers)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def earliest_landing(impressions: DataFrame) -> DataFrame:
    """One row per ``impression_id``: its earliest landing. Ties on
    ``landed_at`` keep the least ``device_type``, NULL first; landings that
    still tie but differ elsewhere are ordered by their remaining columns,
    so every run picks the same row."""
    return first_per_key(
        impressions,
        ["impression_id"],
        [F.col("landed_at").asc_nulls_last(), F.col("device_type").asc_nulls_first()],
    )
