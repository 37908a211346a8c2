"""Analyst reports over the warehouse's facts and dimensions.

Each function takes DataFrames and returns the report's DataFrame. Large
inputs are aggregated before anything is joined or windowed, so windows run
over small per-group results, never over raw reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkstone.functions import (
    count_true,
    floor_days_between,
    floor_seconds_between,
    rounded_ratio,
    sum_positive,
    week_start,
)
from inkstone.operators.keys import assign_dense_keys


def _rate(completed: str, total: str) -> Column:
    return rounded_ratio(F.col(completed), F.col(total), 4, 6)


def _avg2(total: str, n: str) -> Column:
    return rounded_ratio(F.col(total), F.col(n), 2, 10)


def _top_by_count(counts: DataFrame, key: str, value: str, count: str, out: str) -> DataFrame:
    """Per ``key``, the ``value`` with the highest ``count``; ties go to the
    smallest value in binary order."""
    best = F.min(F.struct((-F.col(count)).alias("_neg"), F.col(value).alias("_v")))
    return counts.groupBy(key).agg(best.getField("_v").alias(out))


# --------------------------------------------------------------------- reads
def daily_category_reads(reads: DataFrame) -> DataFrame:
    return reads.groupBy("read_date", "category").agg(
        F.count(F.lit(1)).alias("reads"),
        F.count_distinct("reader_id").alias("readers"),
        F.count_distinct("article_id").alias("articles"),
        count_true(F.col("is_completed")).alias("completed"),
    )


def article_performance(reads: DataFrame) -> DataFrame:
    agg = reads.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("reads"),
        F.count_distinct("reader_id").alias("readers"),
        count_true(F.col("is_completed")).alias("completed"),
        F.sum("read_duration_sec").alias("_dsum"),
        F.count("read_duration_sec").alias("_dn"),
        F.min("read_at").alias("first_read_at"),
        F.max("read_at").alias("last_read_at"),
    )
    return agg.select(
        "article_id",
        "reads",
        "readers",
        "completed",
        _rate("completed", "reads").alias("completion_rate"),
        _avg2("_dsum", "_dn").alias("avg_duration_sec"),
        "first_read_at",
        "last_read_at",
    )


def author_readership_daily(reads: DataFrame) -> DataFrame:
    return reads.groupBy("author_id", "read_date").agg(
        F.count(F.lit(1)).alias("reads"),
        F.count_distinct("reader_id").alias("readers"),
        F.count_distinct("article_id").alias("articles"),
        count_true(F.col("is_completed")).alias("completed"),
    )


def reader_engagement(reads: DataFrame) -> DataFrame:
    """Per reader; the favourite category comes from per-(reader, category)
    counts, a second, much smaller aggregate."""
    totals = reads.groupBy("reader_id").agg(
        F.count(F.lit(1)).alias("reads"),
        F.count_distinct("article_id").alias("articles"),
        F.count_distinct("category").alias("categories"),
        count_true(F.col("is_completed")).alias("completed"),
        sum_positive(F.col("read_duration_sec")).alias("seconds"),
        F.min("read_at").alias("first_read_at"),
        F.max("read_at").alias("last_read_at"),
    )
    per_cat = (
        reads.filter(F.col("category").isNotNull())
        .groupBy("reader_id", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = _top_by_count(per_cat, "reader_id", "category", "n", "top_category")
    return totals.join(top, "reader_id", "left").select(
        "reader_id",
        "reads",
        "articles",
        "categories",
        "completed",
        "seconds",
        "first_read_at",
        "last_read_at",
        "top_category",
    )


def device_platform_mix(reads: DataFrame) -> DataFrame:
    agg = reads.groupBy("read_date", "device_class", "platform").agg(F.count(F.lit(1)).alias("reads"))
    day = Window.partitionBy("read_date")
    return agg.withColumn("share", F.col("reads").cast("double") / F.sum("reads").over(day).cast("double"))


def hourly_read_profile(reads: DataFrame) -> DataFrame:
    agg = reads.groupBy("day_of_week", "hour_of_day").agg(
        F.count(F.lit(1)).alias("reads"), count_true(F.col("is_completed")).alias("completed")
    )
    return agg.withColumn("completion_rate", _rate("completed", "reads"))


def length_band(words: Column) -> Column:
    return (
        F.when(words <= 0, "0")
        .when(words < 100, "1-99")
        .when(words < 300, "100-299")
        .when(words < 1000, "300-999")
        .otherwise("1000+")
    )


def length_vs_completion(reads: DataFrame) -> DataFrame:
    """Reads carry the article's ``word_count``."""
    agg = reads.groupBy(length_band(F.col("word_count")).alias("length_band")).agg(
        F.count(F.lit(1)).alias("reads"),
        count_true(F.col("is_completed")).alias("completed"),
        F.sum("read_duration_sec").alias("_dsum"),
        F.count("read_duration_sec").alias("_dn"),
    )
    return agg.select(
        "length_band",
        "reads",
        "completed",
        _rate("completed", "reads").alias("completion_rate"),
        _avg2("_dsum", "_dn").alias("avg_duration_sec"),
    )


def province_flow(reads: DataFrame) -> DataFrame:
    return reads.groupBy("author_province", "reader_province").agg(
        F.count(F.lit(1)).alias("reads"),
        F.count_distinct("reader_id").alias("readers"),
        F.count_distinct("author_id").alias("authors"),
    )


def membership_reads(reads: DataFrame) -> DataFrame:
    return reads.groupBy(week_start(F.col("read_date")).alias("week_start"), "membership_type").agg(
        F.count(F.lit(1)).alias("reads"),
        F.count_distinct("reader_id").alias("readers"),
        count_true(F.col("is_completed")).alias("completed"),
        sum_positive(F.col("read_duration_sec")).alias("seconds"),
    )


def follower_tier_reads(reads: DataFrame) -> DataFrame:
    """Reads carry the read's author's ``follower_tier`` and ``is_verified``."""
    return reads.groupBy("follower_tier", "is_verified").agg(
        F.count_distinct("author_id").alias("authors"),
        F.count(F.lit(1)).alias("reads"),
        count_true(F.col("is_completed")).alias("completed"),
    )


def deleted_article_reads(reads: DataFrame, articles: DataFrame) -> DataFrame:
    """Reads at or after a soft deletion, per deleted article. ``articles``
    holds article_id, is_deleted and deleted_at."""
    deleted = articles.filter(F.col("is_deleted") & F.col("deleted_at").isNotNull()).select(
        "article_id", "deleted_at"
    )
    joined = reads.select("article_id", "reader_id", "read_at").join(deleted, "article_id", "inner")
    after = F.col("read_at") >= F.col("deleted_at")
    agg = joined.groupBy("article_id", "deleted_at").agg(
        F.count_if(after).alias("reads_after"),
        F.count_distinct(F.when(after, F.col("reader_id"))).alias("readers_after"),
        F.count(F.lit(1)).alias("reads_total"),
    )
    return agg.filter(F.col("reads_after") > 0)


def new_vs_returning_readers(reads: DataFrame) -> DataFrame:
    """A reader's first day is its smallest read date. Reads are first cut to
    one row per (reader, day), so the per-reader window stays small."""
    days = reads.select("reader_id", "read_date").distinct()
    first = F.min("read_date").over(Window.partitionBy("reader_id"))
    agg = (
        days.withColumn("_first", first)
        .groupBy("read_date")
        .agg(
            F.count(F.lit(1)).alias("readers"),
            F.count_if(F.col("read_date") == F.col("_first")).alias("new_readers"),
        )
    )
    return agg.withColumn("returning", F.col("readers") - F.col("new_readers"))


def reader_retention_cohorts(reads: DataFrame) -> DataFrame:
    weeks = reads.select("reader_id", week_start(F.col("read_date")).alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("reader_id"))
    active = (
        weeks.withColumn("cohort_week", cohort)
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_size", size)


def category_share_weekly(reads: DataFrame) -> DataFrame:
    agg = reads.groupBy(week_start(F.col("read_date")).alias("week_start"), "category").agg(
        F.count(F.lit(1)).alias("reads")
    )
    week = Window.partitionBy("week_start")
    return agg.withColumn("share", F.col("reads").cast("double") / F.sum("reads").over(week).cast("double"))


def age_band(days: Column) -> Column:
    return (
        F.when(days.isNull(), "unpublished")
        .when(days < 0, "before_publication")
        .when(days == 0, "0")
        .when(days == 1, "1")
        .when(days < 7, "2-6")
        .when(days < 30, "7-29")
        .when(days < 365, "30-364")
        .otherwise("365+")
    )


def article_age_at_read(reads: DataFrame) -> DataFrame:
    """Reads carry the article's ``published_at``."""
    band = age_band(floor_days_between(F.col("read_at"), F.col("published_at")))
    return reads.groupBy(band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("reads"), F.count_distinct("reader_id").alias("readers")
    )


def reader_device_mismatch(reads: DataFrame) -> DataFrame:
    """Reads carry the read's ``device_class`` and the reader's
    ``preferred_class``. Everything comes from per-(reader, class) counts."""
    per_class = reads.groupBy("reader_id", "preferred_class", "device_class").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("_neg"), F.col("device_class").alias("_v")))
    differs = ~F.col("device_class").eqNullSafe(F.col("preferred_class"))
    return per_class.groupBy("reader_id", "preferred_class").agg(
        F.sum("n").alias("reads"),
        F.coalesce(F.sum(F.when(differs, F.col("n"))), F.lit(0)).alias("other_class_reads"),
        best.getField("_v").alias("main_class"),
    )


# ------------------------------------------------------------------ articles
def publish_delay_by_category(articles: DataFrame) -> DataFrame:
    return articles.groupBy("category").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count("days_to_publish").alias("published"),
        F.avg(F.col("days_to_publish").cast("double")).alias("avg_days"),
        F.min("days_to_publish").alias("min_days"),
        F.max("days_to_publish").alias("max_days"),
        F.count_if(F.col("days_to_publish") < 0).alias("early"),
    )


def articles_per_year(activity: DataFrame) -> DataFrame:
    """Active activity facts by the year of their local creation date."""
    active = activity.filter(F.col("is_deleted") == F.lit(False))
    year = (F.col("created_date_key") / 10000).cast("int")
    return active.groupBy(year.alias("year")).agg(F.count(F.lit(1)).alias("articles")).orderBy("year")


def top_authors(activity: DataFrame, authors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` authors with most active articles; ties by author_id.
    ``activity`` holds author_id and is_deleted. The ordered limit is a
    top-k (no global sort); the rank window runs over those ``k`` rows."""
    counts = (
        activity.filter(F.col("is_deleted") == F.lit(False))
        .groupBy("author_id")
        .agg(F.count(F.lit(1)).alias("active_articles"))
    )
    top = counts.orderBy(F.col("active_articles").desc(), F.col("author_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("active_articles").desc(), F.col("author_id").asc())).cast("int"),
    )
    return ranked.join(authors.select("author_id", "author_name"), "author_id", "left").select(
        "rank", "author_id", "author_name", "active_articles"
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------- landings
def duplicate_landings(landings: DataFrame) -> DataFrame:
    """Impressions that landed more than once. Exact copies collapse in a
    first aggregate over whole rows; the second works per impression with
    min/max comparisons instead of collecting its rows."""
    cols = [c for c in landings.columns]
    others = [c for c in cols if c not in ("impression_id", "landed_at")]
    rows = landings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    body = F.struct(*[F.col(c) for c in others])
    agg = rows.groupBy("impression_id").agg(
        F.sum("_copies").alias("landings"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        (F.count_distinct("device_type") + F.max(F.col("device_type").isNull().cast("int"))).alias("device_types"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        (F.min(body) != F.max(body)).alias("changed"),
    )
    return agg.filter(F.col("landings") >= 2).select(
        "impression_id",
        "landings",
        (F.col("landings") - F.col("_distinct_rows")).alias("exact_copies"),
        F.col("device_types").cast("long"),
        "first_landed_at",
        "last_landed_at",
        "changed",
    )


def late_reads(first_landings: DataFrame, cursor, now, lookback_days: int = 7) -> DataFrame:
    """Reads that landed in [cursor, now) although read at or before the
    cursor: lost under strict ``read_at > cursor`` bounds, recovered by a
    lookback when read within ``lookback_days`` before the cursor."""
    late = first_landings.filter(
        (F.col("landed_at") >= F.lit(cursor)) & (F.col("landed_at") < F.lit(now)) & (F.col("read_at") <= F.lit(cursor))
    )
    recovered = F.col("read_at") >= F.lit(cursor) - F.expr(f"INTERVAL {int(lookback_days)} DAYS")
    return late.groupBy("read_date").agg(
        F.count(F.lit(1)).alias("late"),
        F.count_if(recovered).alias("recovered"),
        F.max(floor_seconds_between(F.col("landed_at"), F.col("read_at"))).alias("max_delay_sec"),
    )


def article_edit_history(articles: DataFrame, changes: DataFrame) -> DataFrame:
    """Per article in the change log: writes, title and category changes,
    publication and deletion within the window. Versions are the snapshot
    row, then the distinct change-log rows, by updated_at (NULL first), then
    captured_at, the snapshot first on ties; one window per article."""
    from inkstone.sources.schemas import ARTICLE_COLUMNS

    log = changes.distinct().withColumn("_src", F.lit(1))
    ids = log.select("id").distinct()
    snap = (
        articles.select(*ARTICLE_COLUMNS)
        .join(ids, "id", "left_semi")
        .withColumns({"captured_at": F.lit(None).cast("timestamp"), "_src": F.lit(0)})
    )
    versions = snap.unionByName(log)
    w = Window.partitionBy("id").orderBy(
        F.col("updated_at").asc_nulls_first(),
        F.col("captured_at").asc_nulls_first(),
        F.col("_src").asc(),
        *[F.col(c).asc_nulls_first() for c in ARTICLE_COLUMNS if c not in ("id", "updated_at")],
    )
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    v = versions.withColumns(
        {
            "_title_changed": ~F.col("title").eqNullSafe(F.lag("title").over(w)) & F.lag(F.lit(1)).over(w).isNotNull(),
            "_cat_changed": ~F.col("category").eqNullSafe(F.lag("category").over(w)) & F.lag(F.lit(1)).over(w).isNotNull(),
            "_first_pub": F.first("published_at", ignorenulls=False).over(whole),
            "_last_pub": F.last("published_at", ignorenulls=False).over(whole),
            "_first_del": F.first("deleted_at", ignorenulls=False).over(whole),
            "_last_del": F.last("deleted_at", ignorenulls=False).over(whole),
        }
    )
    return v.groupBy("id").agg(
        F.count_if(F.col("_src") == 1).alias("writes"),
        F.count_if(F.col("_title_changed")).alias("title_changes"),
        F.count_if(F.col("_cat_changed")).alias("category_changes"),
        (F.max(F.col("_src") == 0) == F.lit(False)).alias("is_new"),
        F.first(F.col("_first_pub").isNull() & F.col("_last_pub").isNotNull()).alias("published_in_window"),
        F.first(F.col("_last_del").isNotNull() & F.col("_first_del").isNull()).alias("deleted_in_window"),
        F.min(F.when(F.col("_src") == 1, F.col("updated_at"))).alias("first_change_at"),
        F.max(F.when(F.col("_src") == 1, F.col("updated_at"))).alias("last_change_at"),
    )


# ------------------------------------------------------- several levels at once
CUBE_LEVELS = ["month", "category", "membership_type", "device_class"]


def readership_cube(reads: DataFrame) -> DataFrame:
    """Totals for every subset of month, category, membership and device.

    ``grouped_by`` names the subset, which tells a NULL value from a total.
    Distinct readers and articles are counted apart, each over its distinct
    rows, so that the 16 levels multiply those and not the reads. ``reads`` is
    scanned three times and should be saved.
    """
    reads = reads.withColumn("month", F.trunc("read_date", "month").cast("date"))
    names = F.array(*[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_LEVELS])
    level = F.array_join(names, ",").alias("grouped_by")
    none = F.lit(0).cast("long")

    totals = reads.groupBy(*CUBE_LEVELS).agg(
        F.count(F.lit(1)).alias("reads"), count_true(F.col("is_completed")).alias("completed")
    )
    parts = [totals.cube(*CUBE_LEVELS).agg(
        level, F.sum("reads").alias("reads"), none.alias("readers"), none.alias("articles"), F.sum("completed").alias("completed")
    )]
    for id_col, name in (("reader_id", "readers"), ("article_id", "articles")):
        found = reads.select(*CUBE_LEVELS, id_col).distinct().cube(*CUBE_LEVELS)
        counts = {c: none for c in ("reads", "readers", "articles", "completed")} | {name: F.count_distinct(id_col)}
        parts.append(found.agg(level, *[v.alias(c) for c, v in counts.items()]))
    together = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return together.groupBy("grouped_by", *CUBE_LEVELS).agg(
        *[F.sum(c).alias(c) for c in ("reads", "readers", "articles", "completed")]
    ).filter("reads > 0")


def co_read_articles(opens: DataFrame, articles: DataFrame, top: int = 10) -> DataFrame:
    """Per article, the ``top`` others with the most similar readers: readers of
    both, divided by readers of at least one. Ties go to the smaller id.

    Each pair is counted once, from its smaller id, and then given to both
    articles. There are far more pairs than reads, so pairs hold numbers that
    stand for the ids in their order, and bring the counts of readers along.
    Quotients of counts below 2**26 are equal only if the fractions are.
    """
    public = articles.filter("deleted_at IS NULL AND published_at IS NOT NULL").select(F.col("id").alias("article_id"))
    read = (
        opens.filter("reader_id IS NOT NULL")
        .select("article_id", "reader_id")
        .join(public, "article_id", "left_semi")
        .distinct()
    )
    readers = assign_dense_keys(read.groupBy("article_id").agg(F.count(F.lit(1)).alias("n")), "article_id", "number")
    slim = read.join(readers, "article_id").select("reader_id", F.col("number").cast("int"), F.col("n").cast("int"))
    pairs = (
        slim.toDF("reader_id", "a", "n_a")
        .join(slim.toDF("reader_id", "b", "n_b"), "reader_id")
        .filter("a < b")
        .groupBy("a", "b", "n_a", "n_b")
        .agg(F.count(F.lit(1)).alias("shared_readers"))
        .withColumn("similarity", F.col("shared_readers") / (F.col("n_a") + F.col("n_b") - F.col("shared_readers")))
    )
    sides = F.explode(F.array(
        F.struct(F.col("a").alias("article"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("article"), F.col("a").alias("other")),
    ))
    order = Window.partitionBy("article").orderBy(F.col("similarity").desc(), "other")
    best = (
        pairs.select(sides.alias("_s"), "shared_readers", "similarity")
        .select("_s.*", "shared_readers", "similarity")
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= top)
    )
    ids = readers.select("number", "article_id")
    return (
        best.join(ids.toDF("article", "article_id"), "article")
        .join(ids.toDF("other", "other_id"), "other")
        .select("article_id", "rank", "other_id", "shared_readers", "similarity")
    )
