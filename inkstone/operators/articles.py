"""Current article state and the intermediate article layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkstone.functions import floor_days_between, word_count
from inkstone.operators.dedup import first_per_key
from inkstone.sources.schemas import ARTICLE_COLUMNS


def latest_article_versions(articles: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change log to the snapshot: one row per id, the newest write.

    Order: greatest ``updated_at`` (NULL lowest); on a tie a change-log row
    beats the snapshot row, then the greatest ``captured_at``, then the
    greatest title. A late-captured write that is older than the stored
    row loses. Exact repeats collapse. Hard-deleted articles stay.
    """
    return first_per_key(_writes(articles, changes), ["id"], _newest_first(), break_ties=False).select(*ARTICLE_COLUMNS)


def _newest_first() -> list[Column]:
    return [
        F.col("updated_at").desc_nulls_last(),
        F.col("_from_log").desc(),
        F.col("_captured_at").desc_nulls_last(),
        F.col("title").desc_nulls_last(),
    ]


def _writes(articles: DataFrame, changes: DataFrame) -> DataFrame:
    """Snapshot and change-log rows together, with what orders them."""
    snap = articles.select(*ARTICLE_COLUMNS).withColumns(
        {"_from_log": F.lit(0), "_captured_at": F.lit(None).cast("timestamp")}
    )
    log = changes.select(*ARTICLE_COLUMNS, F.lit(1).alias("_from_log"), F.col("captured_at").alias("_captured_at"))
    return snap.unionByName(log)


def article_versions(articles: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of an article and when it held.

    A write that changes none of title, category, author and deletion starts no
    version. The first version holds since ever and the last has no end. Of
    writes with the same time only the one that ``latest_article_versions``
    prefers counts.
    """
    tracked = ["title", "category", "author_id", "is_deleted"]
    writes = _writes(articles, changes).withColumns(
        {"_time": F.coalesce("updated_at", "created_at"), "is_deleted": F.col("deleted_at").isNotNull()}
    )
    by_time = Window.partitionBy("id").orderBy(F.col("_time").asc_nulls_first())
    state = F.struct(*tracked)
    starts = (
        first_per_key(writes, ["id", "_time"], _newest_first(), break_ties=False)
        .withColumn("_before", F.lag(state).over(by_time))
        .filter(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state))
    )
    return starts.select(
        F.col("id").alias("article_id"),
        F.row_number().over(by_time).alias("version"),
        *tracked,
        F.when(F.row_number().over(by_time) > 1, F.col("_time")).alias("valid_from"),
        F.lead("_time").over(by_time).alias("valid_to"),
    )


def credit_reads(versions: DataFrame, reads: DataFrame) -> DataFrame:
    """``versions`` with the number of ``reads`` made while each one held."""
    v, r = versions.alias("v"), reads.select("article_id", "read_at").alias("r")
    held = (
        (F.col("v.article_id") == F.col("r.article_id"))
        & (F.col("valid_from").isNull() | (F.col("read_at") >= F.col("valid_from")))
        & (F.col("valid_to").isNull() | (F.col("read_at") < F.col("valid_to")))
    )
    counts = r.join(v.select("v.article_id", "version", "valid_from", "valid_to").alias("v"), held).groupBy(
        "v.article_id", "version"
    ).agg(F.count(F.lit(1)).alias("reads"))
    return versions.join(counts, ["article_id", "version"], "left").fillna(0, ["reads"])


def latest_change_per_id(changes: DataFrame) -> DataFrame:
    """One row per id of a change-log batch: greatest ``updated_at``, then
    ``captured_at``, then title."""
    return first_per_key(
        changes,
        ["id"],
        [
            F.col("updated_at").desc_nulls_last(),
            F.col("captured_at").desc_nulls_last(),
            F.col("title").desc_nulls_last(),
        ],
        break_ties=False,
    )


def enrich_articles(current: DataFrame, *more: str) -> DataFrame:
    """Intermediate articles: word count, publish delay and lifecycle flags.
    Columns named in ``more`` are kept too.

    ``content`` stays as stored; ``is_published`` holds for a future date
    too.
    """
    return current.select(
        "id",
        "title",
        "content",
        "category",
        "slug",
        word_count(F.col("content")).alias("word_count"),
        "published_at",
        "author_id",
        "created_at",
        "updated_at",
        "deleted_at",
        F.col("deleted_at").isNotNull().alias("is_deleted"),
        F.col("published_at").isNotNull().alias("is_published"),
        floor_days_between(F.col("published_at"), F.col("created_at")).alias("days_to_publish"),
        *more,
    )
