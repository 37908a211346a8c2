"""Saved pages of the publisher's headline feed, parsed into stories.

Each page row holds one JSON response. The body and each story are parsed
with declared schemas on the executors (``from_json``), the edges are
exploded with their position, and every story field is cleaned with native
expressions. The story is first read as raw JSON text so that a ``null``,
``{}`` or non-object story is skipped rather than turned into a row of
NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkstone.functions import channel_category, clean_text
from inkstone.sources.schemas import FEED_BODY, FEED_STORY

MAX_PAGES = 50
ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"

STORY_COLUMNS = [
    "run_id",
    "page_no",
    "pos",
    "scraped_at",
    "id",
    "title",
    "content",
    "category",
    "slug",
    "published_at",
    "created_at",
    "updated_at",
    "deleted_at",
    "author_id",
    "author_name",
    "author_username",
    "is_verified_author",
    "publisher_id",
    "publisher_name",
    "like_count",
    "comment_count",
    "source",
    "is_private",
    "is_age_restricted",
]


def parse_iso_timestamp(s: Column) -> Column:
    """ISO 8601 text starting ``yyyy-mm-dd``; no zone means UTC (the session
    zone); anything else, including compact forms, is NULL."""
    return F.when(s.rlike(ISO_DATE_PREFIX), F.try_to_timestamp(s))


def json_flag(s: Column) -> Column:
    """A JSON boolean read as text; missing or null is false."""
    return F.coalesce(F.lower(s) == F.lit("true"), F.lit(False))


def json_count(s: Column) -> Column:
    """A count given as a JSON number or numeric text; anything else is 0."""
    return F.coalesce(s.try_cast("bigint"), F.lit(0)).cast("long")


def distinct_pages(pages: DataFrame) -> DataFrame:
    """A page saved twice counts once: copies share (run_id, page_no)."""
    return pages.dropDuplicates(["run_id", "page_no"])


def page_edges(pages: DataFrame) -> DataFrame:
    """Pages with their parsed edge list; ``edges`` is NULL when the body is
    not JSON or lacks ``data.FindAllActiveHeadlines.edges``."""
    body = F.from_json(F.col("body"), FEED_BODY)
    return pages.select(
        "run_id",
        "page_no",
        "scraped_at",
        body.getField("data").getField("FindAllActiveHeadlines").getField("edges").alias("edges"),
    )


def feed_stories(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """One cleaned row per story that is a non-empty JSON object, in feed
    order ``(run_id, page_no, pos)``; pages numbered ``max_pages`` or more
    are ignored."""
    edges = page_edges(distinct_pages(pages).filter(F.col("page_no") < max_pages))
    exploded = edges.select("run_id", "page_no", "scraped_at", F.posexplode("edges").alias("pos", "edge"))
    raw = F.col("edge").getField("story")
    stories = exploded.filter(F.size(F.json_object_keys(raw)) > 0).select(
        "run_id", "page_no", F.col("pos").cast("int").alias("pos"), "scraped_at", F.from_json(raw, FEED_STORY).alias("s")
    )
    def s(*path: str) -> Column:
        c = F.col("s")
        for p in path:
            c = c.getField(p)
        return c

    lead = clean_text(s("leadText"), 2000)
    meta = clean_text(s("metaDescription"), 1000)
    return stories.select(
        "run_id",
        "page_no",
        "pos",
        "scraped_at",
        clean_text(s("id")).alias("id"),
        clean_text(s("title"), 500).alias("title"),
        F.nullif(F.concat_ws("\n\n", lead, meta), F.lit("")).alias("content"),
        channel_category(s("channel", "id"), s("channel", "slug")).alias("category"),
        clean_text(s("slug"), 300).alias("slug"),
        parse_iso_timestamp(s("publishedAt")).alias("published_at"),
        parse_iso_timestamp(s("createdAt")).alias("created_at"),
        parse_iso_timestamp(s("updatedAt")).alias("updated_at"),
        parse_iso_timestamp(s("deletedAt")).alias("deleted_at"),
        clean_text(s("author", "id")).alias("author_id"),
        clean_text(s("author", "name"), 200).alias("author_name"),
        clean_text(s("author", "username"), 100).alias("author_username"),
        json_flag(s("author", "isVerified")).alias("is_verified_author"),
        clean_text(s("publisher", "id")).alias("publisher_id"),
        clean_text(s("publisher", "name"), 100).alias("publisher_name"),
        json_count(s("statistic", "likeCount")).alias("like_count"),
        json_count(s("statistic", "commentCount")).alias("comment_count"),
        clean_text(s("source"), 50).alias("source"),
        json_flag(s("isPrivate")).alias("is_private"),
        json_flag(s("isAgeRestrictedContent")).alias("is_age_restricted"),
    )


def page_status(pages: DataFrame) -> DataFrame:
    """One row per distinct saved page with ``bad`` = the body gives no
    edge list (not JSON, truncated, ``data: null`` or an error response)."""
    return page_edges(distinct_pages(pages)).select(
        "run_id", "page_no", "scraped_at", F.col("edges").isNull().alias("bad")
    )


def run_starts(pages: DataFrame) -> DataFrame:
    """Each run's start: its smallest ``scraped_at``."""
    return pages.groupBy("run_id").agg(F.min("scraped_at").alias("run_start"))
