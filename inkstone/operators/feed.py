"""Feed-order operators: first story per id, the cursor cutoff, the authors
a run names, and merging loaded runs into the source tables.

Feed order is ``(page_no, pos)`` within a ``run_id``. Every window is
partitioned by run (or by run and story id), so no window spans the whole
feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkstone.sources.feed import run_starts

FEED_ORDER = ["page_no", "pos"]


def _seq() -> F.Column:
    return F.struct(F.col("page_no"), F.col("pos"))


def first_story_per_id(stories: DataFrame) -> DataFrame:
    """Keep each id's first story within its run; all NULL ids count as one
    id (window partitions group NULLs together)."""
    w = Window.partitionBy("run_id", "id").orderBy(*FEED_ORDER)
    return stories.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def run_cursors(pages: DataFrame, first_cursor: dt.datetime) -> DataFrame:
    """Each run's start and its ``since``: the previous run's start, or
    ``first_cursor`` for the first run.

    The window is global but runs over one row per run (an hourly feed
    makes 8,760 a year), never over stories.
    """
    starts = run_starts(pages)
    prev = F.lag("run_start").over(Window.orderBy("run_start", "run_id"))
    return starts.withColumn("since", F.coalesce(prev, F.lit(first_cursor)))


def cut_at_cursor(stories: DataFrame, cursors: DataFrame) -> DataFrame:
    """Stop each run at its first story published before ``since``: that
    story and every later one are dropped, newer ones too. A NULL time never
    stops a run. ``cursors`` has one row per run."""
    joined = stories.join(F.broadcast(cursors.select("run_id", "run_start", "since")), "run_id", "inner")
    stop = F.min(F.when(F.col("published_at") < F.col("since"), _seq())).over(Window.partitionBy("run_id"))
    return (
        joined.withColumn("_stop", stop)
        .filter(F.col("_stop").isNull() | (_seq() < F.col("_stop")))
        .drop("_stop")
    )


def run_authors(clean: DataFrame) -> DataFrame:
    """One row per run and non-NULL author id: the last clean story in feed
    order gives the name and verification flag."""
    last = F.max_by(F.struct("author_name", "is_verified_author"), _seq())
    return (
        clean.filter(F.col("author_id").isNotNull())
        .groupBy("run_id", "author_id")
        .agg(last.alias("_last"))
        .select(
            "run_id",
            "author_id",
            F.col("_last.author_name").alias("author_name"),
            F.col("_last.is_verified_author").alias("is_verified"),
        )
    )


def merge_feed_authors(authors: DataFrame, loaded_authors: DataFrame) -> DataFrame:
    """Apply every loaded run's authors to the authors table, runs in start
    order, as one set operation instead of a loop over runs.

    The last run naming an author decides its name and flag (an incoming
    NULL name overwrites); other columns stay. A new author is inserted at
    the first run naming it: joined, created and updated then, 0 followers,
    NULL demographics. ``loaded_authors`` carries ``run_start``.
    """
    order = F.struct("run_start", "run_id")
    per_author = loaded_authors.groupBy("author_id").agg(
        F.max_by(F.struct("author_name", "is_verified"), order).alias("_last"),
        F.min("run_start").alias("_first_seen"),
        F.max("run_start").alias("_last_seen"),
    )
    merged = authors.withColumn("_in_source", F.lit(True)).join(per_author, "author_id", "full_outer")
    hit = F.col("_last").isNotNull()
    new = F.col("_in_source").isNull()
    return merged.select(
        "author_id",
        F.when(hit, F.col("_last.author_name")).otherwise(F.col("author_name")).alias("author_name"),
        "author_age",
        "author_city",
        "author_province",
        "author_education",
        "specialty",
        F.when(hit, F.col("_last.is_verified")).otherwise(F.col("is_verified")).alias("is_verified"),
        F.when(new, F.lit(0)).otherwise(F.col("follower_count")).alias("follower_count"),
        F.when(new, F.col("_first_seen")).otherwise(F.col("joined_at")).alias("joined_at"),
        F.when(new, F.col("_first_seen")).otherwise(F.col("created_at")).alias("created_at"),
        F.when(hit, F.col("_last_seen")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def merge_feed_articles(articles: DataFrame, loaded_stories: DataFrame) -> DataFrame:
    """Apply loaded stories to the articles table, runs in start order, as
    one set operation. Returns one row per id any loaded story touched.

    A known article takes title, content, category, published_at and
    deleted_at from the last story (NULL overwrites), and the update rule
    stamps ``updated_at`` with that run's time; slug, author and creation
    time stay. A new id is inserted from its first story, keeping the
    story's own ``updated_at``; a later run updating it stamps its time.
    """
    order = F.struct("run_start", "run_id")
    per_id = loaded_stories.groupBy("id").agg(
        F.max_by(F.struct("title", "content", "category", "published_at", "deleted_at", "run_start"), order).alias(
            "_last"
        ),
        F.min_by(F.struct("slug", "author_id", "created_at", "updated_at"), order).alias("_first"),
        F.count(F.lit(1)).alias("_writes"),
    )
    src = articles.select(
        "id",
        F.lit(True).alias("_known"),
        F.col("slug").alias("_slug"),
        F.col("author_id").alias("_author_id"),
        F.col("created_at").alias("_created_at"),
    )
    merged = per_id.join(src, "id", "left")
    known = F.col("_known").isNotNull()
    return merged.select(
        "id",
        F.col("_last.title").alias("title"),
        F.col("_last.content").alias("content"),
        F.col("_last.category").alias("category"),
        F.when(known, F.col("_slug")).otherwise(F.col("_first.slug")).alias("slug"),
        F.col("_last.published_at").alias("published_at"),
        F.when(known, F.col("_author_id")).otherwise(F.col("_first.author_id")).alias("author_id"),
        F.when(known, F.col("_created_at")).otherwise(F.col("_first.created_at")).alias("created_at"),
        F.when(known | (F.col("_writes") > 1), F.col("_last.run_start"))
        .otherwise(F.col("_first.updated_at"))
        .alias("updated_at"),
        F.col("_last.deleted_at").alias("deleted_at"),
    )
