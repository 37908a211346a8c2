"""Warehouse tables and readership reports, each as a job of
``(spark, source_dir)`` over a full build of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.operators.keywords import keywords
from inkstone.operators import activity
from inkstone.operators import reports as R
from inkstone.operators.activity import reader_sets, united
from inkstone.operators.articles import article_versions, credit_reads
from inkstone.operators.dedup import earliest_landing
from inkstone.operators.dimensions import calendar_dimension
from inkstone.operators.keys import assign_dense_keys
from inkstone.operators.marts import readership_mart
from inkstone.plans.model import active_flag, model_at
from inkstone.plans.schedule import DEFAULT_SCHEDULE
from inkstone.plans.warehouse import scratch_warehouse
from inkstone.sources.tables import Sources


# --------------------------------------------------------------- layers
def article_snapshot_merge(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every article: the change log applied to the snapshot."""
    return model_at(spark, root).current_articles


def int_articles(spark: SparkSession, root: str) -> DataFrame:
    return model_at(spark, root).int_articles


def int_impressions(spark: SparkSession, root: str) -> DataFrame:
    return model_at(spark, root).int_impressions


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The 7,305-day calendar, 2016-01-01 to 2035-12-31."""
    return calendar_dimension(spark, DEFAULT_SCHEDULE.calendar_start, DEFAULT_SCHEDULE.calendar_end)


def dim_author(spark: SparkSession, root: str) -> DataFrame:
    return model_at(spark, root).dim_author


def dim_reader(spark: SparkSession, root: str) -> DataFrame:
    return model_at(spark, root).dim_reader


def dim_article(spark: SparkSession, root: str) -> DataFrame:
    return model_at(spark, root).dim_article


def fact_activity(spark: SparkSession, root: str) -> DataFrame:
    return model_at(spark, root).fact_activity


def fact_impression(spark: SparkSession, root: str) -> DataFrame:
    return model_at(spark, root).fact_impression


def rejected_impressions(spark: SparkSession, root: str) -> DataFrame:
    return scratch_warehouse(spark, "rejected").replace("rejected_reads", model_at(spark, root).rejected_impressions)


# ------------------------------------------------------------------ marts
def mart_article(spark: SparkSession, root: str) -> DataFrame:
    """The flagship daily readership mart over every fact."""
    return readership_mart(model_at(spark, root).mart_reads())


def daily_category_reads(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_category_reads(model_at(spark, root).reads(["category"]))


# ---------------------------------------------------------------- reports
def article_performance(spark: SparkSession, root: str) -> DataFrame:
    return R.article_performance(model_at(spark, root).reads())


def author_readership_daily(spark: SparkSession, root: str) -> DataFrame:
    return R.author_readership_daily(model_at(spark, root).reads())


def reader_engagement(spark: SparkSession, root: str) -> DataFrame:
    return R.reader_engagement(model_at(spark, root).reads(["category"]))


def device_platform_mix(spark: SparkSession, root: str) -> DataFrame:
    return R.device_platform_mix(model_at(spark, root).reads())


def hourly_read_profile(spark: SparkSession, root: str) -> DataFrame:
    return R.hourly_read_profile(model_at(spark, root).reads())


def length_vs_completion(spark: SparkSession, root: str) -> DataFrame:
    return R.length_vs_completion(model_at(spark, root).reads(["word_count"]))


def province_flow(spark: SparkSession, root: str) -> DataFrame:
    return R.province_flow(model_at(spark, root).reads([], ["reader_province"], ["author_province"]))


def membership_reads(spark: SparkSession, root: str) -> DataFrame:
    return R.membership_reads(model_at(spark, root).reads([], ["membership_type"]))


def follower_tier_reads(spark: SparkSession, root: str) -> DataFrame:
    return R.follower_tier_reads(model_at(spark, root).reads([], [], ["follower_tier", "is_verified"]))


def deleted_article_reads(spark: SparkSession, root: str) -> DataFrame:
    m = model_at(spark, root)
    return R.deleted_article_reads(m.reads(), m.kept_articles)


def new_vs_returning_readers(spark: SparkSession, root: str) -> DataFrame:
    return R.new_vs_returning_readers(model_at(spark, root).reads())


def reader_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return R.reader_retention_cohorts(model_at(spark, root).reads())


def category_share_weekly(spark: SparkSession, root: str) -> DataFrame:
    return R.category_share_weekly(model_at(spark, root).reads(["category"]))


def article_age_at_read(spark: SparkSession, root: str) -> DataFrame:
    return R.article_age_at_read(model_at(spark, root).reads(["published_at"]))


def reader_device_mismatch(spark: SparkSession, root: str) -> DataFrame:
    m = model_at(spark, root)
    reads = m.reads([], [F.col("device_class").alias("preferred_class")])
    return R.reader_device_mismatch(reads)


def publish_delay_by_category(spark: SparkSession, root: str) -> DataFrame:
    return R.publish_delay_by_category(model_at(spark, root).kept_articles)


def articles_per_year(spark: SparkSession, root: str) -> DataFrame:
    m = model_at(spark, root)
    from inkstone.functions import local_date_key

    activity = m.kept_articles.select("is_deleted", local_date_key(F.col("created_at")).alias("created_date_key"))
    return R.articles_per_year(activity)


def top_authors(spark: SparkSession, root: str) -> DataFrame:
    m = model_at(spark, root)
    return R.top_authors(m.kept_articles.select("author_id", "is_deleted"), m.authors)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the five main warehouse tables. Counting needs no
    surrogate keys, so the natural-key forms of the same tables are counted."""
    m = model_at(spark, root)
    return R.table_counts(
        {
            "dim_author": m.authors,
            "dim_reader": m.readers,
            "dim_article": m.kept_articles,
            "fact_article_activity": m.kept_articles,
            "fact_article_impression": m.reads(),
        }
    )


def active_articles(spark: SparkSession, root: str) -> DataFrame:
    return active_flag(model_at(spark, root).kept_articles).select("article_id", "title", "category")


# ---------------------------------------------------------------- landings
def duplicate_landings(spark: SparkSession, root: str) -> DataFrame:
    return R.duplicate_landings(Sources.at(spark, root).impressions)


def late_reads(spark: SparkSession, root: str) -> DataFrame:
    s = DEFAULT_SCHEDULE
    first = earliest_landing(Sources.at(spark, root).impressions)
    return R.late_reads(first, s.increment_cursor, s.increment_now, lookback_days=7)


def article_edit_history(spark: SparkSession, root: str) -> DataFrame:
    src = Sources.at(spark, root)
    return R.article_edit_history(src.articles, src.article_changes)





# ---------------------------------------------------------------- sketches
def approx_daily_unique_readers(spark: SparkSession, root: str) -> DataFrame:
    from inkstone.operators.sketches import approx_daily_unique_readers as estimate

    return estimate(Sources.at(spark, root).impressions)


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from inkstone.operators.sketches import approx_duration_quantiles as estimate

    m = model_at(spark, root)
    categories = m.current_articles.select(F.col("id").alias("article_id"), "category")
    reads = earliest_landing(m.sources.impressions).join(categories, "article_id", "left")
    return estimate(reads)


def approx_heavy_articles(spark: SparkSession, root: str) -> DataFrame:
    from inkstone.operators.sketches import heavy_articles

    return heavy_articles(Sources.at(spark, root).impressions)


# ---------------------------------------------------------------- graph
def author_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    """Authors ranked by a random walk over readers' moves between them."""
    from inkstone.operators.graph import author_transitions, random_walk_rank

    m = model_at(spark, root)
    edges = author_transitions(m.reads()).checkpoint(eager=True)
    return random_walk_rank(m.authors.select("author_id"), edges)


def near_duplicate_articles(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of current articles whose texts are near copies."""
    from inkstone.operators.similarity import near_duplicates

    current = model_at(spark, root).current_articles
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("content", F.lit("")))
    return near_duplicates(current.select("id", text.alias("text")))


def readership_cube(spark: SparkSession, root: str) -> DataFrame:
    """Readership at every level of month, category, membership and device."""
    reads = model_at(spark, root).reads(["category"], ["membership_type"])
    thin = reads.select("read_date", "category", "membership_type", "device_class", "reader_id", "article_id", "is_completed")
    return R.readership_cube(thin.checkpoint(eager=True)).select(
        "grouped_by", *R.CUBE_LEVELS, "reads", "readers", "articles", "completed"
    )


def co_read_articles(spark: SparkSession, root: str) -> DataFrame:
    """What to read next: per article, the ten others that most share its readers."""
    src = Sources.at(spark, root)
    return R.co_read_articles(src.app_reads, src.articles)


def dim_article_history(spark: SparkSession, root: str) -> DataFrame:
    """Write every version of every article, with the reads made while it held."""
    m = model_at(spark, root)
    versions = article_versions(m.sources.articles, m.sources.article_changes).checkpoint(eager=True)
    return scratch_warehouse(spark, "history").replace("dim_article_history", credit_reads(versions, m.int_impressions))


def active_readers(spark: SparkSession, root: str) -> DataFrame:
    """How many readers were active in the last day, week and four weeks, on the site
    and in the app together. What each day adds is stored, so that later days and late
    reads need no older reads."""
    m, wh = model_at(spark, root), scratch_warehouse(spark, "active-readers")
    readers = m.dim_reader.select("reader_id", "reader_key", "membership_type")
    landed = m.int_impressions.select("reader_id", F.col("read_date").alias("day"))
    opened = m.sources.app_reads.select("reader_id", F.to_date("opened_at").alias("day"))
    wh.overwrite_partitions("reader_sets", reader_sets(landed.join(readers, "reader_id")), "day")
    both = united(wh.read("reader_sets"), reader_sets(opened.join(readers, "reader_id")))
    wh.overwrite_partitions("reader_sets", both, "day")
    return activity.active_readers(wh.read("reader_sets"))


def ordered_read_export(spark: SparkSession, root: str) -> DataFrame:
    """All reads in order of time with a running number, written as files that each
    hold one span of it, so that a consumer can resume anywhere."""
    columns = ["impression_id", "article_id", "reader_id", "author_id", "read_at", "device_class", "platform",
               "read_duration_sec", "is_completed"]
    reads = model_at(spark, root).int_impressions.select(*columns, F.struct("read_at", "impression_id").alias("_order"))
    # Numbering leaves the rows sorted, in one partition per span.
    numbered = assign_dense_keys(reads, "_order", "position")
    return scratch_warehouse(spark, "export").replace("ordered_reads", numbered.select("position", *columns))


def article_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that best tell each article from all others, for tags and links."""
    return keywords(model_at(spark, root).current_articles.where("deleted_at IS NULL"))
