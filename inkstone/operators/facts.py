"""Snapshot and event facts, and the reads that cannot become facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstone.functions import content_length, date_key

ACTIVITY_COLUMNS = [
    "activity_key",
    "article_id",
    "author_key",
    "published_date_key",
    "created_date_key",
    "updated_date_key",
    "content_length",
    "word_count",
    "days_to_publish",
    "like_count",
    "comment_count",
    "is_published",
    "is_deleted",
]

FACT_IMPRESSION_COLUMNS = [
    "impression_id",
    "article_key",
    "reader_key",
    "author_key",
    "read_date_key",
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


def activity_facts(keyed_articles: DataFrame) -> DataFrame:
    """One snapshot row per kept article; the activity key is the article
    key. Like and comment counts are not tracked and stay 0. Rows have the text
    as ``content``, or only its ``content_length``."""
    if "content_length" not in keyed_articles.columns:
        keyed_articles = keyed_articles.withColumn("content_length", content_length(F.col("content")))
    return keyed_articles.select(
        F.col("article_key").alias("activity_key"),
        "article_id",
        "author_key",
        "published_date_key",
        "created_date_key",
        "updated_date_key",
        "content_length",
        "word_count",
        "days_to_publish",
        F.lit(0).alias("like_count"),
        F.lit(0).alias("comment_count"),
        "is_published",
        "is_deleted",
    )


def known_reads(
    int_impressions: DataFrame, article_keys: DataFrame, reader_keys: DataFrame, author_keys: DataFrame
) -> DataFrame:
    """Reads whose article, reader and own author (not the article's) are all
    known, with whatever columns the three lookups carry. NULL ids fail.

    Each lookup is an equi-join; adaptive execution broadcasts a lookup that
    turns out small and splits the hot article's partition otherwise.
    """
    return (
        int_impressions.join(article_keys, "article_id", "inner")
        .join(reader_keys, "reader_id", "inner")
        .join(author_keys, "author_id", "inner")
    )


def impression_facts(
    int_impressions: DataFrame, dim_article: DataFrame, dim_reader: DataFrame, dim_author: DataFrame
) -> DataFrame:
    """fact_impression: natural keys swapped for surrogate keys."""
    reads = known_reads(
        int_impressions,
        dim_article.select("article_id", "article_key"),
        dim_reader.select("reader_id", "reader_key"),
        dim_author.select("author_id", "author_key"),
    )
    return reads.withColumn("read_date_key", date_key(F.col("read_date"))).select(*FACT_IMPRESSION_COLUMNS)


REASONS = ("unknown_article", "unknown_reader", "unknown_author")


def failed_lookups(article: str, reader: str, author: str) -> F.Column:
    """The lookups that failed, in a fixed order: those whose column is NULL."""
    named = [F.when(F.col(c).isNull(), F.lit(r)) for c, r in zip((article, reader, author), REASONS)]
    return F.filter(F.array(*named), lambda r: r.isNotNull())


def rejected_reads(
    int_impressions: DataFrame, article_ids: DataFrame, reader_ids: DataFrame, author_ids: DataFrame
) -> DataFrame:
    """Reads that cannot become facts, each naming every failed lookup in the
    order unknown_article, unknown_reader, unknown_author. The id tables hold
    each id once (they come from the dimensions)."""

    def flag(ids: DataFrame, key: str, name: str) -> DataFrame:
        return ids.select(key).withColumn(name, F.lit(True))

    flagged = (
        int_impressions.join(flag(article_ids, "article_id", "_a"), "article_id", "left")
        .join(flag(reader_ids, "reader_id", "_r"), "reader_id", "left")
        .join(flag(author_ids, "author_id", "_u"), "author_id", "left")
    )
    return (
        flagged.filter(F.col("_a").isNull() | F.col("_r").isNull() | F.col("_u").isNull())
        .select("impression_id", "article_id", "reader_id", "author_id", "read_date", failed_lookups("_a", "_r", "_u").alias("reasons"))
    )
