"""Declared schemas of the source tables and the feed pages. Nothing is
inferred: every reader passes one of these."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "STRING": StringType(),
    "INT": IntegerType(),
    "BIGINT": LongType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
}


def _flat(columns: str) -> StructType:
    """A flat schema from ``"name TYPE, name TYPE, ..."`` with simple types."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

AUTHORS = _flat(
    "author_id STRING, author_name STRING, author_age INT, author_city STRING, "
    "author_province STRING, author_education STRING, specialty STRING, is_verified BOOLEAN, "
    "follower_count INT, joined_at TIMESTAMP, created_at TIMESTAMP, updated_at TIMESTAMP"
)

READERS = _flat(
    "reader_id STRING, reader_age INT, reader_city STRING, reader_province STRING, "
    "membership_type STRING, preferred_device STRING, registered_at TIMESTAMP, "
    "created_at TIMESTAMP, updated_at TIMESTAMP"
)

ARTICLE_COLUMNS = [
    "id",
    "title",
    "content",
    "category",
    "slug",
    "published_at",
    "author_id",
    "created_at",
    "updated_at",
    "deleted_at",
]

ARTICLES = _flat(
    "id STRING, title STRING, content STRING, category STRING, slug STRING, "
    "published_at TIMESTAMP, author_id STRING, created_at TIMESTAMP, updated_at TIMESTAMP, "
    "deleted_at TIMESTAMP"
)

ARTICLE_CHANGES = _flat(
    "id STRING, title STRING, content STRING, category STRING, slug STRING, "
    "published_at TIMESTAMP, author_id STRING, created_at TIMESTAMP, updated_at TIMESTAMP, "
    "deleted_at TIMESTAMP, captured_at TIMESTAMP"
)

IMPRESSION_COLUMNS = [
    "impression_id",
    "article_id",
    "reader_id",
    "author_id",
    "read_date",
    "read_at",
    "device_type",
    "platform",
    "read_duration_sec",
    "is_completed",
]

ARTICLE_IMPRESSIONS = _flat(
    "impression_id STRING, article_id STRING, reader_id STRING, author_id STRING, "
    "read_date DATE, read_at TIMESTAMP, device_type STRING, platform STRING, "
    "read_duration_sec INT, is_completed BOOLEAN, landed_at TIMESTAMP"
)

ARTICLE_DELETED = _flat("id STRING, deleted_at TIMESTAMP")

LIVE_ARTICLE_IDS = _flat("id STRING, listed_at TIMESTAMP")

FEED_PAGES = _flat(
    "run_id STRING, page_no INT, scraped_at TIMESTAMP, body STRING"
)

APP_READS = _flat(
    "open_id BIGINT, reader_id STRING, article_id STRING, opened_at TIMESTAMP, "
    "device_type STRING, read_duration_sec INT"
)

# Page body: the story is kept as raw JSON text first, so that ``{}`` and
# ``null`` can be told apart from a real story object.
FEED_BODY = StructType(
    [
        StructField(
            "data",
            StructType(
                [
                    StructField(
                        "FindAllActiveHeadlines",
                        StructType([StructField("edges", ArrayType(_flat("story STRING")))]),
                    )
                ]
            ),
        )
    ]
)

# Story: every leaf is read as text, since ids, counts and flags arrive as
# JSON numbers, strings, booleans or null depending on the page.
FEED_STORY = StructType(
    _flat(
        "id STRING, title STRING, slug STRING, leadText STRING, metaDescription STRING, "
        "source STRING, publishedAt STRING, createdAt STRING, updatedAt STRING, deletedAt STRING, "
        "isPrivate STRING, isAgeRestrictedContent STRING"
    ).fields
    + [
        StructField("author", _flat("id STRING, name STRING, username STRING, isVerified STRING")),
        StructField("channel", _flat("id STRING, slug STRING")),
        StructField("publisher", _flat("id STRING, name STRING")),
        StructField("statistic", _flat("likeCount STRING, commentCount STRING")),
    ]
)

SOURCE_SCHEMAS = {
    "authors": AUTHORS,
    "readers": READERS,
    "articles": ARTICLES,
    "article_changes": ARTICLE_CHANGES,
    "article_impressions": ARTICLE_IMPRESSIONS,
    "article_deleted": ARTICLE_DELETED,
    "live_article_ids": LIVE_ARTICLE_IDS,
    "feed_pages": FEED_PAGES,
    "app_reads": APP_READS,
}
