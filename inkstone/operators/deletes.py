"""Hard deletes: finding articles gone from the source, marking them,
logging removals, and cascading to reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_from_source(active_ids: DataFrame, live_ids: DataFrame) -> DataFrame:
    """Active warehouse ids absent from the source list (``article_id``).

    An anti-join, not ``NOT IN``: a NULL in the source list must not hide
    every id. Ids compare exactly.
    """
    live = live_ids.select(F.col("id").alias("article_id")).filter(F.col("article_id").isNotNull())
    return active_ids.select("article_id").join(live, "article_id", "left_anti")


def _mark(df: DataFrame, gone: DataFrame, sets: dict[str, F.Column]) -> DataFrame:
    """Rows of ``df`` whose article_id is in ``gone`` and not yet deleted get
    ``sets``; every row is kept."""
    hit = gone.select("article_id").distinct().withColumn("_gone", F.lit(True))
    joined = df.join(hit, "article_id", "left")
    flip = F.col("_gone").isNotNull() & (F.col("is_deleted") == F.lit(False))
    return joined.select(*[F.when(flip, sets[c]).otherwise(F.col(c)).alias(c) if c in sets else F.col(c)
                           for c in df.columns])


def tombstone_articles(dim: DataFrame, gone: DataFrame, now: dt.datetime) -> DataFrame:
    """Mark gone articles deleted at ``now``; an article already deleted
    keeps its own time. Keys and rows stay; applying twice equals once."""
    stamp = F.lit(now).cast("timestamp")
    sets = {"is_deleted": F.lit(True), "deleted_at": stamp}
    if "dw_updated_at" in dim.columns:
        sets["dw_updated_at"] = stamp
    return _mark(dim, gone, sets)


def tombstone_activity(fact: DataFrame, gone: DataFrame, now: dt.datetime) -> DataFrame:
    """Mark the active activity facts of gone articles deleted."""
    sets = {"is_deleted": F.lit(True)}
    if "dw_updated_at" in fact.columns:
        sets["dw_updated_at"] = F.lit(now).cast("timestamp")
    return _mark(fact, gone, sets)


def removed_ids(before_ids: DataFrame, after_ids: DataFrame) -> DataFrame:
    """Ids (``id``) present before and not listed after."""
    return before_ids.select("id").distinct().join(after_ids.select("id"), "id", "left_anti")


def unlogged(log: DataFrame, removed: DataFrame, now: dt.datetime) -> DataFrame:
    """``(id, now)`` for each removed id whose exact pair the delete log lacks."""
    fresh = removed.select("id", F.lit(now).cast("timestamp").alias("deleted_at")).distinct()
    return fresh.join(log.select("id", "deleted_at"), ["id", "deleted_at"], "left_anti")


def cascade_reads(landings: DataFrame, removed: DataFrame) -> DataFrame:
    """Landing rows minus those of removed articles; rows with a NULL or
    unknown article id stay (an anti-join keeps NULL keys)."""
    gone = removed.select(F.col("id").alias("article_id"))
    return landings.join(gone, "article_id", "left_anti").select(*landings.columns)


def clear_references(df: DataFrame, column: str, removed: DataFrame) -> DataFrame:
    """Set ``column`` to NULL where it names a removed id (``id``), as the
    source does when an author or reader is deleted; rows are kept."""
    gone = removed.select(F.col("id").alias(column)).distinct().withColumn("_removed", F.lit(True))
    joined = df.join(gone, column, "left")
    return joined.select(
        *[F.when(F.col("_removed"), F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
          if c == column else F.col(c) for c in df.columns]
    )


def keep_references(df: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """Set ``column`` to NULL where it names no row of ``known``, whose column
    has the same name and no value twice; rows are kept."""
    joined = df.join(known.select(column, F.lit(True).alias("_known")), column, "left")
    return joined.select(*[F.when(F.col("_known"), F.col(c)).alias(c) if c == column else F.col(c) for c in df.columns])
