"""Feed ingestion jobs over saved feed pages, each ``(spark, source_dir)``.

``FeedModel`` chains the steps lazily: parse pages, keep the first story per
id in each run, cut each run at its cursor, flag quality, gate each run, and
merge the loaded runs into the source authors and articles.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkstone.operators import feed as FO
from inkstone.operators import quality as QO
from inkstone.plans.schedule import DEFAULT_SCHEDULE
from inkstone.sources.feed import STORY_COLUMNS, feed_stories, page_status, run_starts
from inkstone.sources.tables import Sources


class FeedModel:
    """The feed chain over saved pages (by default the ``feed_pages`` source
    table). ``only_runs`` limits parsing to some runs; run cursors always
    come from all pages."""

    def __init__(
        self,
        sources: Sources,
        first_cursor: dt.datetime = DEFAULT_SCHEDULE.default_cursor,
        pages: DataFrame | None = None,
        only_runs: DataFrame | None = None,
    ):
        self.sources = sources
        self.first_cursor = first_cursor
        self._pages = pages
        self.only_runs = only_runs

    @cached_property
    def pages(self) -> DataFrame:
        return self._pages if self._pages is not None else self.sources.feed_pages

    @cached_property
    def stories(self) -> DataFrame:
        pages = self.pages
        if self.only_runs is not None:
            pages = pages.join(F.broadcast(self.only_runs.select("run_id")), "run_id", "left_semi")
        return feed_stories(pages)

    @cached_property
    def runs(self) -> DataFrame:
        """One row per run with saved pages: start and cursor."""
        runs = FO.run_cursors(self.pages, self.first_cursor)
        if self.only_runs is not None:
            runs = runs.join(F.broadcast(self.only_runs.select("run_id")), "run_id", "left_semi")
        return runs

    @cached_property
    def first_stories(self) -> DataFrame:
        return FO.first_story_per_id(self.stories)

    @cached_property
    def survivors(self) -> DataFrame:
        return FO.cut_at_cursor(self.first_stories, self.runs)

    @cached_property
    def flagged(self) -> DataFrame:
        return QO.flag_stories(self.survivors)

    @cached_property
    def summary(self) -> DataFrame:
        return QO.run_summary(self.flagged, self.runs)

    @cached_property
    def gate(self) -> DataFrame:
        return QO.gate(self.summary)

    @cached_property
    def report(self) -> DataFrame:
        return QO.quality_report(self.flagged)

    @cached_property
    def clean(self) -> DataFrame:
        return self.flagged.filter(QO.is_clean())

    @cached_property
    def loaded(self) -> DataFrame:
        """Clean stories of runs that pass the gate (one row per run in the
        gate table, so the join broadcasts a small side)."""
        passing = self.gate.filter("passes").select("run_id")
        return self.clean.join(F.broadcast(passing), "run_id", "left_semi")

    @cached_property
    def run_authors(self) -> DataFrame:
        return FO.run_authors(self.clean)


def feed_model(spark: SparkSession, root: str) -> FeedModel:
    return FeedModel(Sources.at(spark, root))


def feed_stories_job(spark: SparkSession, root: str) -> DataFrame:
    """Saved pages parsed into one cleaned row per story, in feed order."""
    return feed_model(spark, root).stories.select(*STORY_COLUMNS)


def feed_dedup(spark: SparkSession, root: str) -> DataFrame:
    return feed_model(spark, root).first_stories.select("run_id", "page_no", "pos", "id", "title")


def feed_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return feed_model(spark, root).survivors.select("run_id", "page_no", "pos", "id", "published_at")


def story_quality_flags(spark: SparkSession, root: str) -> DataFrame:
    return feed_model(spark, root).flagged.select("run_id", "page_no", "pos", "id", "dq_ok", *QO.FLAGS)


def quality_split(spark: SparkSession, root: str) -> DataFrame:
    return QO.split_outcome(feed_model(spark, root).flagged).select(
        "run_id", "page_no", "pos", "id", "outcome", "reasons"
    )


def dq_report(spark: SparkSession, root: str) -> DataFrame:
    return feed_model(spark, root).report


def dq_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return feed_model(spark, root).summary


def dq_gate(spark: SparkSession, root: str) -> DataFrame:
    return feed_model(spark, root).gate


def dq_daily_report(spark: SparkSession, root: str) -> DataFrame:
    return QO.daily_report(feed_model(spark, root).report)


def mart_dq_daily(spark: SparkSession, root: str) -> DataFrame:
    return QO.daily_quality_mart(feed_model(spark, root).report)


def feed_authors(spark: SparkSession, root: str) -> DataFrame:
    return feed_model(spark, root).run_authors


def feed_author_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The authors table after every loaded run's authors are merged."""
    m = feed_model(spark, root)
    passing = m.gate.filter("passes").select("run_id")
    loaded = m.run_authors.join(F.broadcast(passing), "run_id", "left_semi").join(
        F.broadcast(m.runs.select("run_id", "run_start")), "run_id"
    )
    merged = FO.merge_feed_authors(m.sources.authors, loaded)
    return merged.select(
        "author_id",
        "author_name",
        "author_age",
        "author_city",
        "author_province",
        "author_education",
        "specialty",
        "is_verified",
        "follower_count",
        "joined_at",
    )


def feed_article_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The articles any loaded story touched, after the merge."""
    m = feed_model(spark, root)
    return FO.merge_feed_articles(m.sources.articles, m.loaded)


def feed_run_history(spark: SparkSession, root: str) -> DataFrame:
    """Per run, every story accounted for from page to load."""
    m = feed_model(spark, root)
    pages = page_status(m.pages).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if("bad").alias("bad_pages")
    )

    def per_run(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("run_id").agg(F.count(F.lit(1)).alias(name))

    clean = m.flagged.withColumn("_clean", QO.is_clean())
    outcome = clean.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("survivors"), F.count_if(~F.col("_clean")).alias("failed"),
        F.count_if("_clean").alias("clean"),
    )
    out = (
        m.runs.select("run_id")
        .join(pages, "run_id", "left")
        .join(per_run(m.stories, "stories"), "run_id", "left")
        .join(per_run(m.first_stories, "firsts"), "run_id", "left")
        .join(outcome, "run_id", "left")
        .join(m.gate.select("run_id", "passes"), "run_id", "left")
        .fillna(0, subset=["pages", "bad_pages", "stories", "firsts", "survivors", "failed", "clean"])
    )
    return out.select(
        "run_id",
        F.col("pages").cast("long"),
        F.col("bad_pages").cast("long"),
        F.col("stories").cast("long"),
        (F.col("stories") - F.col("firsts")).cast("long").alias("duplicates"),
        (F.col("firsts") - F.col("survivors")).cast("long").alias("cut_off"),
        F.col("failed").cast("long"),
        F.when(F.col("passes"), F.col("clean")).otherwise(F.lit(0)).cast("long").alias("loaded"),
    )


OUTCOME = (
    "run_id string, started_at timestamp, stories bigint, failed bigint, passes boolean, "
    "loaded_articles bigint, loaded_authors bigint"
)


class QualityGateError(RuntimeError):
    """A feed run failed the quality gate; its report was saved, nothing was
    loaded and its cursor did not move."""


def ingest(model: FeedModel, warehouse, raise_on_failure: bool = True) -> DataFrame:
    """The hourly feed load over the model's runs, in this order: save the
    quality report, the daily quality mart and the rejected stories (before any gate decision),
    gate each run, merge the passing runs' authors and then articles into
    the source tables (written as new versions), save each run's outcome, and finally move the feed
    cursor to the start of the last loaded run with stories. Returns one
    outcome row per run. A failing run raises after everything else was
    written when ``raise_on_failure`` is set."""
    with warehouse.transaction():
        outcome = _ingest(model, warehouse)
    failed = outcome.filter(~F.col("passes")).select("run_id").collect()
    if failed and raise_on_failure:
        raise QualityGateError(f"{len(failed)} feed run(s) failed the quality gate: {[r[0] for r in failed]}")
    return outcome.select("run_id", "run_start", "total", "failed", "passes")


def _ingest(model: FeedModel, warehouse) -> DataFrame:
    model.flagged = model.flagged.checkpoint(eager=True)  # pages are parsed once
    report = model.report
    if warehouse.has("dq_report"):
        earlier = warehouse.read("dq_report").join(report, ["article_id", "scraped_at"], "left_anti")
        report = earlier.select(report.columns).unionByName(report)
    warehouse.replace("dq_report", report)
    warehouse.overwrite_partitions("mart_dq_daily", QO.daily_quality_mart(warehouse.read("dq_report")), "scrape_date")
    rejected = QO.split_outcome(model.flagged).filter("outcome = 'rejected'").select(*STORY_COLUMNS, "reasons")
    warehouse.overwrite_partitions("rejected_stories", rejected, "run_id")
    outcome = model.gate.join(model.runs.select("run_id", "run_start"), "run_id").checkpoint(eager=True)

    # What earlier loads left, or the source tables as they were before the first.
    authors = warehouse.read("authors") if warehouse.has("authors") else model.sources.authors
    articles = warehouse.read("articles") if warehouse.has("articles") else model.sources.articles
    passing = outcome.filter("passes").select("run_id", "run_start")
    loaded_authors = model.run_authors.join(F.broadcast(passing), "run_id")
    warehouse.replace("authors", FO.merge_feed_authors(authors, loaded_authors))
    touched = FO.merge_feed_articles(articles, model.loaded)
    untouched = articles.join(touched.select("id"), "id", "left_anti")
    warehouse.replace("articles", untouched.unionByName(touched))

    counts = model.loaded.groupBy("run_id").agg(
        F.count_distinct("id").alias("loaded_articles"), F.count_distinct("author_id").alias("loaded_authors")
    )
    loads = outcome.join(counts, "run_id", "left").fillna(0, ["loaded_articles", "loaded_authors"])
    loads = loads.withColumnsRenamed({"run_start": "started_at", "total": "stories"})
    schema = warehouse.spark.createDataFrame([], OUTCOME).schema
    warehouse.overwrite_partitions("feed_outcomes", loads.select(*schema.names).to(schema), "run_id")

    last = (
        outcome.filter(F.col("passes") & (F.col("total") > 0))
        .orderBy(F.col("run_start").desc(), F.col("run_id").desc())
        .select("run_start")
        .first()
    )
    if last is not None:
        state = warehouse.spark.createDataFrame(
            [("feed_ingest", "feed_articles", last[0])], "job_id string, table_name string, last_updated_at timestamp"
        )
        warehouse.replace("feed_cursor", state)
    return outcome


def feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Replay the feed load over every saved run; failing runs are reported
    in the outcome rather than raised."""
    from inkstone.plans.warehouse import scratch_warehouse

    return ingest(feed_model(spark, root), scratch_warehouse(spark, "feed"), raise_on_failure=False)


def cursors_in_turn(model: FeedModel) -> DataFrame:
    """Each run's start and the cursor it finds if the model's runs load in turn, oldest
    first: the start of the last run before it that had stories and passed the gate.

    A cursor keeps the stories before the first older one. So a story is counted under
    the latest cursor that keeps it, and the loop over runs adds up these counts: a few
    rows per run, of which there is one an hour."""
    runs = run_starts(model.pages).select("run_id", F.unix_micros("run_start").alias("at")).orderBy("at", "run_id").collect()
    since = int(model.first_cursor.timestamp()) * 1_000_000
    cursors = np.unique([since, *(r["at"] for r in runs)])

    @F.arrow_udf("int")
    def cursors_until(times: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cursors, times.to_numpy(), side="right").astype(np.int32))

    so_far = Window.partitionBy("run_id").orderBy(*FO.FEED_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    oldest = F.coalesce(F.min(F.unix_micros("published_at")).over(so_far), F.lit(2**63 - 1))
    stories = QO.flag_stories(model.first_stories, "scraped_at").select("run_id", "dq_ok", oldest.alias("oldest"))
    counts = stories.groupBy("run_id", cursors_until("oldest").alias("kept_by")).agg(F.count("*").alias("total"), F.count_if(~F.col("dq_ok")).alias("failed"))
    of_run = defaultdict(list)
    for run_id, kept_by, total, failed in counts.where("kept_by > 0").collect():
        of_run[run_id].append((cursors[kept_by - 1], total, failed))

    found, (most, of) = [], QO.GATE_THRESHOLD
    for run_id, at in runs:
        found.append((run_id, at, since))
        kept = [(total, failed) for cursor, total, failed in of_run[run_id] if cursor >= since]
        if kept and sum(f for _, f in kept) * of <= sum(t for t, _ in kept) * most:
            since = at
    found = model.sources.spark.createDataFrame(found, "run_id string, run_start long, since long")
    return found.withColumns({c: F.timestamp_micros(c) for c in ("run_start", "since")})


def feed_ingest_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Load the saved runs, oldest first, each into the tables and from the cursor that
    the earlier ones left, and report per run what was checked, loaded or refused. All
    runs are made up for in one pass, which leaves the tables as ``load_run`` does when
    called for each in turn."""
    from inkstone.plans.warehouse import scratch_warehouse

    wh = scratch_warehouse(spark, "feed-runs")
    load_runs(Sources.at(spark, root), wh)
    schema = spark.createDataFrame([], OUTCOME).schema
    return wh.read_or_empty("feed_outcomes", schema).select(*schema.names)


def load_runs(src: Sources, warehouse) -> None:
    """Load all saved runs into a warehouse that holds none yet."""
    model = FeedModel(src)
    model.first_stories = model.first_stories.checkpoint(eager=True)  # pages are parsed once
    model.runs = cursors_in_turn(model)
    ingest(model, warehouse, raise_on_failure=False)


def load_run(src: Sources, warehouse, run_id: str) -> None:
    """Load one saved run from the stored cursor on and store its outcome. A
    session that starts later goes on from the same tables."""
    since = DEFAULT_SCHEDULE.default_cursor
    if warehouse.has("feed_cursor"):
        micros = warehouse.read("feed_cursor").select(F.unix_micros("last_updated_at")).first()[0]
        since = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
    model = FeedModel(src, since, src.feed_pages.filter(F.col("run_id") == run_id))
    ingest(model, warehouse, raise_on_failure=False)
