"""Load jobs of ``(spark, source_dir)``: extracts, staging, raw logs,
backfill batches, cursors, the warehouse loads and their accounting.

Jobs that must write do so into a fresh warehouse folder under the
session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.operators import loads as L
from inkstone.operators.articles import latest_article_versions
from inkstone.operators.dedup import earliest_landing, first_per_key
from inkstone.operators.deletes import keep_references
from inkstone.operators.marts import MART_COLUMNS, affected_read_dates, readership_mart
from inkstone.operators.merge import conform_schema
from inkstone.plans.loader import WarehouseLoader
from inkstone.plans.model import ReadershipModel
from inkstone.plans.schedule import DEFAULT_SCHEDULE, batch_id_hourly
from inkstone.plans.warehouse import scratch_warehouse
from inkstone.sources.schemas import ARTICLE_COLUMNS, IMPRESSION_COLUMNS, SOURCE_SCHEMAS
from inkstone.sources.tables import Sources

S = DEFAULT_SCHEDULE


def _loader(spark: SparkSession, root: str, purpose: str) -> WarehouseLoader:
    return WarehouseLoader(scratch_warehouse(spark, purpose), Sources.at(spark, root), S)


# ------------------------------------------------------------ extracts
def extract_article_changes(spark: SparkSession, root: str, lookback: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    src = Sources.at(spark, root)
    return L.extract_article_writes(src.article_changes, S.increment_cursor, S.increment_now, lookback)


def stage_article_batch(spark: SparkSession, root: str) -> DataFrame:
    """The staged batch, written over the previous staging table."""
    src = Sources.at(spark, root)
    staged = L.stage_article_batch(L.extract_article_writes(src.article_changes, S.increment_cursor, S.increment_now))
    wh = scratch_warehouse(spark, "staging")
    return wh.replace("stg_articles", staged)


def extract_impressions(spark: SparkSession, root: str, lookback: dt.timedelta | None = None) -> DataFrame:
    src = Sources.at(spark, root)
    return L.extract_reads(src.impressions, S.increment_cursor, S.increment_now, lookback)


def backfill_batches(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month of the backfill: how many articles and reads it holds."""
    src = Sources.at(spark, root)
    start, end = S.backfill_start, S.backfill_end
    arts = L.month_batches(src.articles, "updated_at", start, end).groupBy("_batch_id").agg(
        F.count(F.lit(1)).alias("articles")
    )
    first = earliest_landing(src.impressions.filter(F.col("landed_at") < F.lit(end)))
    reads = L.month_batches(first, "read_at", start, end).groupBy("_batch_id").agg(
        F.count(F.lit(1)).alias("impressions")
    )
    joined = arts.join(reads, "_batch_id", "full_outer")
    return joined.select(
        F.col("_batch_id").alias("batch_id"),
        F.coalesce("articles", F.lit(0)).cast("long").alias("articles"),
        F.coalesce("impressions", F.lit(0)).cast("long").alias("impressions"),
    )


def raw_article_log(spark: SparkSession, root: str) -> DataFrame:
    """The hourly batch's article versions appended to the raw layer."""
    src = Sources.at(spark, root)
    now = S.increment_now
    batch = L.extract_article_writes(src.article_changes, S.increment_cursor, now).drop("captured_at")
    wh = scratch_warehouse(spark, "raw")
    wh.overwrite_partitions("raw_articles", L.stamp_raw(batch, now, batch_id_hourly(now)), "_batch_id")
    return wh.read("raw_articles").select(
        "_row_id", *ARTICLE_COLUMNS, "_extracted_at", F.col("_batch_id").cast("string").alias("_batch_id")
    )


def raw_impression_log(spark: SparkSession, root: str) -> DataFrame:
    """The hourly batch's reads appended to the raw layer."""
    src = Sources.at(spark, root)
    now = S.increment_now
    batch = L.extract_reads(src.impressions, S.increment_cursor, now)
    wh = scratch_warehouse(spark, "raw")
    wh.overwrite_partitions("raw_article_impressions", L.stamp_raw(batch, now, batch_id_hourly(now)), "_batch_id")
    return wh.read("raw_article_impressions").select(
        "_row_id", *IMPRESSION_COLUMNS, "_extracted_at", F.col("_batch_id").cast("string").alias("_batch_id")
    )


def batch_members(spark: SparkSession, root: str) -> DataFrame:
    """Authors named by the article batch and readers named by the read
    batch: the members whose dimension rows the increment refreshes."""
    src = Sources.at(spark, root)
    staged = L.stage_article_batch(L.extract_article_writes(src.article_changes, S.increment_cursor, S.increment_now))
    reads = L.extract_reads(src.impressions, S.increment_cursor, S.increment_now)
    authors = src.authors.select("author_id").join(staged.select("author_id"), "author_id", "left_semi")
    readers = src.readers.select("reader_id").join(reads.select("reader_id"), "reader_id", "left_semi")
    return (
        authors.select(F.lit("author").alias("member_type"), F.col("author_id").alias("member_id"))
        .unionByName(readers.select(F.lit("reader").alias("member_type"), F.col("reader_id").alias("member_id")))
        .distinct()
    )


# ------------------------------------------------------------ marts
def _window_batch(spark: SparkSession, root: str) -> DataFrame:
    """Reads whose earliest landing lies in the increment window."""
    first = earliest_landing(Sources.at(spark, root).impressions)
    return first.filter(
        (F.col("landed_at") >= F.lit(S.increment_cursor)) & (F.col("landed_at") < F.lit(S.increment_now))
    )


def affected_dates(spark: SparkSession, root: str) -> DataFrame:
    return affected_read_dates(_window_batch(spark, root))


def mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the mart days the window's reads touch, each from all of
    its facts, and overwrite only those day partitions."""
    model = ReadershipModel(Sources.at(spark, root))
    dates = affected_read_dates(_window_batch(spark, root)).checkpoint(eager=True)
    refreshed = readership_mart(model.mart_reads().join(F.broadcast(dates), "read_date", "left_semi"))
    wh = scratch_warehouse(spark, "mart")
    wh.overwrite_partitions("mart_article", refreshed, "read_date")
    return wh.read("mart_article").select(*MART_COLUMNS)


# ------------------------------------------------------------ warehouse loads
def warehouse_backfill(spark: SparkSession, root: str) -> DataFrame:
    return _loader(spark, root, "backfill").backfill()


def warehouse_increment(spark: SparkSession, root: str) -> DataFrame:
    loader = _loader(spark, root, "increment")
    loader.backfill()
    return loader.increment()


def warehouse_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """After an increment, find and repair every article on which the warehouse and the
    source disagree."""
    loader = _loader(spark, root, "reconciliation")
    loader.backfill()
    loader.increment()
    return loader.reconcile()


def mart_attribute_refresh(spark: SparkSession, root: str) -> DataFrame:
    """After an increment, also recompute the older mart days whose reads belong
    to articles, readers or authors with changed attributes."""
    loader = _loader(spark, root, "attributes")
    loader.backfill()
    before = loader.mart_attributes()
    loader.increment()
    loader.refresh_changed_attributes(before, S.increment_now)
    return loader.mart()


def source_load(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the source tables from their exports, with unique keys and valid
    references, and return the reads.

    Deleting an article deletes its reads, so reads of articles that are gone go
    to ``rejected_reads``. Deleting an author or a reader only empties references.
    """
    src, now = Sources.at(spark, root), dt.datetime.now(dt.timezone.utc)
    wh = scratch_warehouse(spark, "source")

    def export(name: str, like: str | None = None) -> DataFrame:
        return conform_schema(src.export(name), SOURCE_SCHEMAS[name], like or name, now)

    for name, key in (("authors", "author_id"), ("readers", "reader_id")):
        people = export(name).filter(F.col(key).isNotNull())
        wh.replace(name, first_per_key(people, [key], [F.col("updated_at").desc_nulls_last()]))
    authors, readers = wh.read("authors").select("author_id"), wh.read("readers").select("reader_id")

    current = latest_article_versions(export("articles"), export("article_changes", "articles"))
    listed = current.join(src.live_article_ids.select("id"), "id", "left_semi")
    wh.replace("articles", keep_references(listed, "author_id", authors).select(*ARTICLE_COLUMNS))

    first = earliest_landing(export("article_impressions")).select(*IMPRESSION_COLUMNS).checkpoint(eager=True)
    ids = wh.read("articles").select(F.col("id").alias("article_id"))
    gone = first.filter("article_id IS NOT NULL").join(ids, "article_id", "left_anti")
    wh.replace("rejected_reads", gone.select(*IMPRESSION_COLUMNS, F.lit("unknown_article").alias("reason")))
    kept = first.join(ids, "article_id", "left_semi").unionByName(first.filter("article_id IS NULL"))
    kept = keep_references(keep_references(kept, "reader_id", readers), "author_id", authors)
    return wh.replace("article_impressions", kept.select(*IMPRESSION_COLUMNS))


def hard_delete_sync(spark: SparkSession, root: str) -> DataFrame:
    """Seed the warehouse from the current articles, then run the sync."""
    loader = _loader(spark, root, "sync")
    loader.seed_current(ReadershipModel(loader.src), S.backfill_end)
    return loader.delete_sync()


def daily_warehouse_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Backfill, then the week's 168 hourly increments, made up for in one pass, then
    the delete sync; returns the final mart."""
    loader = _loader(spark, root, "cycle")
    loader.backfill()
    loader.catch_up(S.increment_cursor, 7 * 24)
    loader.delete_sync()
    return loader.mart()


def backfill_month_rerun(spark: SparkSession, root: str, months: tuple[str, ...] = ("202504", "202505")) -> DataFrame:
    """A backfill stopped after its first months, then a complete run, then
    a rerun of ``months``: the warehouse equals one clean backfill. Returns
    the row counts of the tables a rerun could duplicate."""
    loader = _loader(spark, root, "rerun")
    loader.backfill(months=months[:1])
    loader.backfill()
    loader.backfill(months=months)
    wh = loader.wh
    counts = [
        ("raw_articles", wh.read("raw_articles")),
        ("raw_impressions", wh.read("raw_article_impressions")),
        ("dim_article", wh.read("dim_article")),
        ("fact_article_activity", wh.read("fact_article_activity")),
        ("fact_article_impression", wh.read("fact_article_impression")),
    ]
    out = None
    for name, df in counts:
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------ cursors
def _hourly_outcome(spark: SparkSession, root: str, hours: int) -> DataFrame:
    """Reads that land in the change window, with the hourly run that sees each first
    and whether any run loads it."""
    start = S.increment_cursor
    first = earliest_landing(Sources.at(spark, root).impressions).select("impression_id", "read_date", "read_at", "landed_at")
    reads, _ = L.replay_reads(first, start, start, dt.timedelta(hours=1), hours)
    in_window = reads.filter((F.col("landed_at") >= F.lit(start)) & (F.col("landed_at") < F.lit(S.increment_now)))
    run_now = F.timestamp_seconds(F.lit(int(start.timestamp())) + F.col("first_run") * 3600)
    return in_window.withColumns({"run_now": run_now, "loaded": F.col("last_run") >= F.col("first_run")})


def hourly_increments(spark: SparkSession, root: str, hours: int = 168) -> DataFrame:
    """Per read date, the reads that the hourly schedule loads, those it loses
    under its strict cursor bounds, and those loaded although read after the
    run that loads them."""
    loaded = F.col("loaded")
    return _hourly_outcome(spark, root, hours).groupBy("read_date").agg(
        F.count_if(loaded).alias("loaded"),
        F.count_if(~loaded).alias("lost"),
        F.count_if(loaded & (F.col("read_at") > F.col("run_now"))).alias("loaded_future"),
    )


def watermark_state(spark: SparkSession, root: str) -> DataFrame:
    """Cursor rows after the backfill, the increment and the feed runs, as these loads
    leave them: one per job and table."""
    from inkstone.plans.feed import feed_model, ingest

    loader = _loader(spark, root, "cursors")
    loader.backfill()
    loader.increment()
    cursors = loader.cursors().select("job_id", "table_name", "last_updated_at")
    ingest(feed_model(spark, root), loader.wh, raise_on_failure=False)
    return cursors.unionByName(loader.wh.read("feed_cursor")) if loader.wh.has("feed_cursor") else cursors


def rejected_read_retry(spark: SparkSession, root: str) -> DataFrame:
    """After the backfill and an increment, load the quarantined reads whose article
    has arrived since."""
    loader = _loader(spark, root, "retry")
    loader.backfill()
    loader.increment()
    return loader.retry_rejected()


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the article dimension after new members arrive: the existing
    dimension (articles of known authors updated before the backfill end)
    keeps keys 1..n; ids first seen in the window's change log (latest write
    by a known author) get n + their rank in id order. Computed with the
    partition-independent key assignment."""
    from inkstone.operators.articles import latest_change_per_id
    from inkstone.operators.keys import assign_dense_keys, max_key

    src = Sources.at(spark, root)
    authors = src.authors.select("author_id").filter(F.col("author_id").isNotNull()).distinct()
    existing = (
        src.articles.filter(F.col("updated_at") < F.lit(S.backfill_end))
        .join(authors, "author_id", "left_semi")
        .select(F.col("id").alias("article_id"))
    )
    dim = assign_dense_keys(existing, "article_id", "article_key").checkpoint(eager=True)
    window = L.extract_article_writes(src.article_changes, S.increment_cursor, S.increment_now)
    newcomers = (
        latest_change_per_id(window)
        .join(authors, "author_id", "left_semi")
        .select(F.col("id").alias("article_id"))
        .join(dim.select("article_id"), "article_id", "left_anti")
    )
    added = assign_dense_keys(newcomers, "article_id", "article_key", base=max_key(dim, "article_key"))
    return dim.unionByName(added)
