"""Merges without MERGE: ``updated`` changes the listed columns of matched keys,
``unseen`` finds the new ones, to be inserted whole.

An incoming NULL overwrites (the choice is ``when(matched, new)``, never
``coalesce(new, old)``). A match refreshes the update stamp even when no
value changed and keeps the creation stamp and the surrogate key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def updated(
    target: DataFrame, batch: DataFrame, key: str, columns: Sequence[str], now: dt.datetime, stamp: str | None = "dw_updated_at"
) -> DataFrame:
    """``target`` with the listed columns taken from ``batch`` (one row per key)
    where it holds the row's ``key``, and ``stamp`` set to ``now`` there."""
    columns = [c for c in columns if c in batch.columns]
    incoming = batch.select(key, *(F.col(c).alias(f"_in_{c}") for c in columns), F.lit(True).alias("_in"))
    values = {c: F.when(F.col("_in"), F.col(f"_in_{c}")).otherwise(F.col(c)).alias(c) for c in columns}
    if stamp:
        values[stamp] = F.when(F.col("_in"), F.lit(now).cast("timestamp")).otherwise(F.col(stamp)).alias(stamp)
    # A small batch is broadcast, so the target isn't shuffled.
    return target.join(incoming, key, "left").select(*(values.get(c, F.col(c)) for c in target.columns))


def unseen(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """The rows of ``batch`` whose ``key`` is not in ``target``."""
    return batch.join(target.select(key), key, "left_anti")


def replace_rows(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Drop every target row whose key appears in ``rows``, then add
    ``rows``: reloaded rows are replaced, never duplicated."""
    return target.join(rows.select(key), key, "left_anti").unionByName(rows)


# Column defaults of the source tables: a column a writer omits takes its
# default; an explicit NULL stays NULL.
SOURCE_DEFAULTS = {
    "authors": {"is_verified": False, "follower_count": 0},
    "readers": {"membership_type": "free"},
    "article_impressions": {"is_completed": False},
}
# Timestamp columns that default to the load time.
NOW_DEFAULTS = {
    "authors": ["joined_at", "created_at", "updated_at"],
    "readers": ["registered_at", "created_at", "updated_at"],
    "articles": ["created_at", "updated_at"],
}


def conform_schema(df: DataFrame, schema, table: str, now: dt.datetime) -> DataFrame:
    """``df`` shaped to ``schema``: present columns cast to their declared
    types; omitted ones take the table's default (a constant or ``now``) or
    NULL."""
    defaults = SOURCE_DEFAULTS.get(table, {})
    stamped = set(NOW_DEFAULTS.get(table, []))
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        elif field.name in stamped:
            cols.append(F.lit(now).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
