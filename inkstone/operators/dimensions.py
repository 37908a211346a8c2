"""Calendar, author, reader and article dimensions (SCD type 1)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.functions import age_group, calendar_columns, device_class, edu_level, follower_tier, local_date_key
from inkstone.operators.dedup import first_per_key
from inkstone.operators.keys import assign_dense_keys

AUTHOR_DIM_COLUMNS = [
    "author_key",
    "author_id",
    "author_name",
    "author_age",
    "age_group",
    "author_city",
    "author_province",
    "author_education",
    "edu_level",
    "specialty",
    "is_verified",
    "follower_count",
    "follower_tier",
    "joined_at",
]

READER_DIM_COLUMNS = [
    "reader_key",
    "reader_id",
    "reader_age",
    "age_group",
    "reader_city",
    "reader_province",
    "membership_type",
    "preferred_device",
    "device_class",
    "registered_at",
]

ARTICLE_DIM_COLUMNS = [
    "article_key",
    "article_id",
    "title",
    "category",
    "slug",
    "word_count",
    "author_key",
    "published_date_key",
    "created_date_key",
    "days_to_publish",
    "is_deleted",
    "deleted_at",
]


def calendar_dimension(spark: SparkSession, start: dt.date, end_exclusive: dt.date) -> DataFrame:
    """One row per day in ``[start, end_exclusive)``; 2016-01-01..2035-12-31
    is 7,305 rows. Generated with ``sequence`` on the executors."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.date_sub(F.lit(end_exclusive), 1))).alias("d")
    )
    return days.select(*[c.alias(n) for n, c in calendar_columns(F.col("d")).items()])


def one_per_person(df: DataFrame, key: str) -> DataFrame:
    """A people table reduced to one row per non-NULL id (the latest
    ``updated_at`` wins if an id repeats)."""
    return first_per_key(df.filter(F.col(key).isNotNull()), [key], [F.col("updated_at").desc_nulls_last()])


def author_attributes(authors: DataFrame) -> DataFrame:
    """Authors with age group, education level and follower tier."""
    return one_per_person(authors, "author_id").withColumns(
        {
            "age_group": age_group(F.col("author_age")),
            "edu_level": edu_level(F.col("author_education")),
            "follower_tier": follower_tier(F.col("follower_count")),
        }
    )


def reader_attributes(readers: DataFrame) -> DataFrame:
    """Readers with age group and the class of the preferred device."""
    return one_per_person(readers, "reader_id").withColumns(
        {
            "age_group": age_group(F.col("reader_age")),
            "device_class": device_class(F.col("preferred_device")),
        }
    )


def author_dimension(authors: DataFrame) -> DataFrame:
    """dim_author: author_key = rank of author_id in binary order, from 1."""
    attrs = author_attributes(authors)
    return assign_dense_keys(attrs, "author_id", "author_key").select(*AUTHOR_DIM_COLUMNS)


def reader_dimension(readers: DataFrame) -> DataFrame:
    """dim_reader: reader_key = rank of reader_id in binary order, from 1."""
    attrs = reader_attributes(readers)
    return assign_dense_keys(attrs, "reader_id", "reader_key").select(*READER_DIM_COLUMNS)


def articles_of_known_authors(int_articles: DataFrame, author_keys: DataFrame) -> DataFrame:
    """Intermediate articles whose author is in the author dimension, with
    the author's key. ``author_keys`` holds ``author_id`` (and optionally
    ``author_key``)."""
    return int_articles.join(author_keys, "author_id", "inner")


def articles_of_unknown_authors(int_articles: DataFrame, author_keys: DataFrame) -> DataFrame:
    """The articles the dimension drops: NULL or unknown author."""
    return int_articles.join(author_keys.select("author_id"), "author_id", "left_anti")


def keyed_articles(int_articles: DataFrame, dim_author: DataFrame) -> DataFrame:
    """Kept articles, every intermediate column plus author_key, article_key
    and the local-zone date keys. dim_article and the activity fact are
    projections of this one frame."""
    kept = articles_of_known_authors(int_articles, dim_author.select("author_id", "author_key"))
    kept = kept.withColumnRenamed("id", "article_id").withColumns(
        {
            "published_date_key": local_date_key(F.col("published_at")),
            "created_date_key": local_date_key(F.col("created_at")),
            "updated_date_key": local_date_key(F.col("updated_at")),
        }
    )
    return assign_dense_keys(kept, "article_id", "article_key")


def article_dimension(keyed: DataFrame) -> DataFrame:
    return keyed.select(*ARTICLE_DIM_COLUMNS)
