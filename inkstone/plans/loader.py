"""The warehouse loads: backfill, hourly increment, delete sync, retry of rejected
reads and reconciliation with the source.

Each load works out all its tables from the batch and the tables as they were, writes
them side by side, and commits them together with its cursors. A run that stops
leaves the warehouse as it was and is simply run again. Only counts, cursors, days
and a sample of ids reach the driver.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inkstone.functions import content_length, date_key, local_date_key
from inkstone.operators.articles import enrich_articles, latest_article_versions
from inkstone.operators.dedup import earliest_landing, first_per_key
from inkstone.operators.deletes import missing_from_source, tombstone_activity, tombstone_articles
from inkstone.operators.dimensions import (
    ARTICLE_DIM_COLUMNS,
    AUTHOR_DIM_COLUMNS,
    READER_DIM_COLUMNS,
    author_attributes,
    calendar_dimension,
    reader_attributes,
)
from inkstone.operators.facts import ACTIVITY_COLUMNS, FACT_IMPRESSION_COLUMNS, activity_facts, failed_lookups
from inkstone.operators.impressions import INT_IMPRESSION_COLUMNS, enrich_impressions
from inkstone.operators.keys import assign_dense_keys
from inkstone.operators.loads import (
    extract_article_writes,
    extract_reads,
    fold_versions,
    month_batches,
    replay_reads,
    stamp_raw,
)
from inkstone.operators.marts import MART_COLUMNS, readership_mart
from inkstone.operators.merge import replace_rows, unseen, updated
from inkstone.plans.schedule import DEFAULT_SCHEDULE, Schedule, batch_id_hourly
from inkstone.plans.warehouse import Warehouse
from inkstone.sources.schemas import ARTICLE_COLUMNS, IMPRESSION_COLUMNS
from inkstone.sources.tables import Sources

log = logging.getLogger(__name__)

HOURLY_JOB = "articles_etl_hourly"
ARTICLES_CURSOR = (HOURLY_JOB, "articles")
IMPRESSIONS_CURSOR = (HOURLY_JOB, "article_impressions")
WATERMARK_SCHEMA = "job_id string, table_name string, last_updated_at timestamp, updated_at timestamp"

# Columns a match may change, per load (the hourly and backfill presets).
HOURLY_UPDATES = {
    "int_articles": ["title", "content", "category", "word_count", "published_at", "updated_at", "deleted_at",
                     "days_to_publish", "is_deleted", "is_published"],
    "int_impressions": ["device_type", "device_class"],
    "dim_author": ["author_name", "author_age", "age_group", "follower_count", "follower_tier", "is_verified"],
    "dim_reader": ["reader_age", "age_group", "membership_type", "preferred_device", "device_class"],
    "dim_article": ["title", "category", "word_count", "days_to_publish", "is_deleted", "deleted_at"],
}
BACKFILL_UPDATES = {
    "int_articles": ["updated_at", "deleted_at", "is_deleted"],
    "int_impressions": [],
    "dim_author": ["author_name", "follower_count", "follower_tier"],
    "dim_reader": ["reader_age", "membership_type"],
    "dim_article": ["title", "category", "is_deleted", "deleted_at"],
}


class EmptySourceError(RuntimeError):
    """The source id list is empty; marking everything deleted is refused."""


# Each dimension's natural key, surrogate key and columns.
DIMENSIONS = {
    "dim_author": ("author_id", "author_key", AUTHOR_DIM_COLUMNS),
    "dim_reader": ("reader_id", "reader_key", READER_DIM_COLUMNS),
    "dim_article": ("article_id", "article_key", ARTICLE_DIM_COLUMNS),
}
STAMPS = ["dw_created_at", "dw_updated_at"]
# Up to this many new members are numbered in one task.
FEW = 100_000


def together(*jobs: Callable[[], object]) -> list:
    """Run Spark jobs that don't need each other side by side."""
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        return [f.result() for f in [pool.submit(job) for job in jobs]]


def _reasons() -> Column:
    """Why a looked-up read fails."""
    return failed_lookups("article_key", "reader_key", "author_key")


class WarehouseLoader:
    def __init__(self, warehouse: Warehouse, sources: Sources, schedule: Schedule = DEFAULT_SCHEDULE):
        self.wh = warehouse
        self.src = sources
        self.spark = warehouse.spark
        self.schedule = schedule
        self._held: list[DataFrame] = []

    # ------------------------------------------------------------ cursors
    def cursors(self) -> DataFrame:
        return self.wh.read_or_empty("etl_watermark", self._schema(WATERMARK_SCHEMA))

    def cursor(self, job: str, table: str) -> dt.datetime:
        """The stored cursor, or the default (2016-01-01 UTC) when none."""
        return self._all_cursors().get((job, table), self.schedule.default_cursor)

    def _all_cursors(self) -> dict[tuple[str, str], dt.datetime]:
        # Collected timestamps come in the local time of the machine; microseconds don't.
        start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        rows = self.cursors().select("job_id", "table_name", F.unix_micros("last_updated_at")).collect()
        return {(job, table): start + dt.timedelta(microseconds=at) for job, table, at in rows if at is not None}

    def advance(self, updates: Sequence[tuple[str, str, dt.datetime]], now: dt.datetime) -> None:
        """Set cursors, one per job and table. Within a load they become visible with
        its other tables."""
        if not updates:
            return
        kept = self._all_cursors() | {(job, table): at for job, table, at in updates}
        rows = self.spark.createDataFrame([(*k, at, now) for k, at in kept.items()], self._schema(WATERMARK_SCHEMA))
        self.wh.replace("etl_watermark", rows.coalesce(1))

    def _schema(self, ddl: str) -> StructType:
        return self.spark.createDataFrame([], ddl).schema

    # ------------------------------------------------------------ helpers
    def _hold(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Work ``df`` out once for all steps that use it: written under ``name``, or
        cached until the load ends."""
        if name:
            return self.wh.replace(name, df)
        self._held.append(df.persist())
        return self._held[-1]

    def _release(self) -> None:
        while self._held:
            self._held.pop().unpersist()

    def _stamp(self, df: DataFrame, now: dt.datetime, cols: Sequence[str] = STAMPS) -> DataFrame:
        return df.withColumns({c: F.lit(now).cast("timestamp") for c in cols})

    def _merge(self, name: str, rows: DataFrame, key: str, columns: Sequence[str], new: DataFrame, now: dt.datetime,
               stamp: str = "dw_updated_at", number: str | None = None) -> Callable[[], None]:
        """The job that updates the table's matched rows and adds ``new``."""

        def change(current: DataFrame) -> DataFrame:
            return updated(current, rows, key, columns, now, stamp).unionByName(new.select(*current.columns))

        return lambda: self.wh.merge(name, rows.select(key), key, change, number)

    def _grow(self, name: str, rows: DataFrame, presets: dict, now: dt.datetime, few: bool) -> tuple[DataFrame, Callable[[], None]]:
        """Keys of all members of a dimension after ``rows`` arrive, each with the run
        ``since`` which it is known, and the job that writes it. Members keep their
        keys; new ones get the next, in order of run and id."""
        key, number, columns = DIMENSIONS[name]
        since = F.col("since") if "since" in rows.columns else F.lit(0)
        rows = rows.select(*(c for c in columns if c != number), since.alias("since"))
        if not self.wh.has(name):
            empty = rows.limit(0).withColumn(number, F.lit(0).cast("long")).select(*columns)
            self.wh.create(name, self._stamp(empty, now).schema)
        current = self.wh.read(name)
        new = unseen(rows, current, key).withColumn("_order", F.struct("since", key))
        new = assign_dense_keys(new, "_order", number, self.wh.top(name), few)
        new = self._hold(self._stamp(new, now)) if few else self._stamp(new, now)
        keys = current.select(key, number, F.lit(0).alias("since")).unionByName(new.select(key, number, "since"))
        return keys, self._merge(name, rows, key, presets[name], new, now, number=number)

    def _keys(self, name: str) -> DataFrame:
        return self.wh.read(name).select(*DIMENSIONS[name][:2], F.lit(0).alias("since"))

    # ------------------------------------------------------------ articles
    def _article_jobs(self, versions: DataFrame, author_keys: DataFrame, presets: dict, now: dt.datetime, few: bool):
        """Article keys after a batch of intermediate articles (one row per article and
        ``run``), and the jobs that merge it into int_articles, dim_article and the
        activity fact."""
        stamp = "_dw_updated_at"
        rows = fold_versions(versions, "id", presets["int_articles"]).drop("since")
        if not self.wh.has("int_articles"):
            self.wh.create("int_articles", self._stamp(rows.limit(0), now, [stamp]).schema)
        new = self._stamp(unseen(rows, self.wh.read("int_articles"), "id"), now, [stamp])
        jobs = [self._merge("int_articles", rows, "id", presets["int_articles"], new, now, stamp)]

        known = versions.join(author_keys.drop("since"), "author_id").withColumnRenamed("id", "article_id")
        known = known.withColumns({f"{c}_date_key": local_date_key(F.col(f"{c}_at")) for c in ("published", "created", "updated")})
        # The dimension has no texts, so none are moved for it.
        slim = known.select("run", *(c for c in ARTICLE_DIM_COLUMNS if c in known.columns))
        keys, job = self._grow("dim_article", fold_versions(slim, "article_id", presets["dim_article"]), presets, now, few)
        jobs.append(job)
        # Activity facts hold the length of the text only.
        known = known.withColumn("content_length", content_length(F.col("content"))).drop("content")
        known = fold_versions(known, "article_id", None).drop("since")
        fresh = self._stamp(activity_facts(known.join(keys.drop("since"), "article_id")), now)
        if not self.wh.has("fact_article_activity"):
            self.wh.create("fact_article_activity", fresh.schema)
        jobs.append(
            lambda: self.wh.merge("fact_article_activity", known.select("article_id"), "article_id",
                                  lambda current: replace_rows(current, fresh.select(*current.columns), "article_id"))
        )
        return keys, jobs

    # ------------------------------------------------------------ reads
    def _with_history(self, reads: DataFrame) -> DataFrame:
        """Reads with ``stored_on``, the read date under which an earlier load stored
        the same impression, and ``was_fact``, whether it became a fact."""
        reads = reads.select(*(c for c in INT_IMPRESSION_COLUMNS if c in reads.columns), "last_run")
        index = self.wh.read_or_empty("read_index", self._schema("impression_id string, stored_on date, was_fact boolean, stored_month int"))
        seen = index.join(reads.select("impression_id"), "impression_id", "left_semi").groupBy("impression_id")
        return reads.join(seen.agg(F.min("stored_on").alias("stored_on"), F.max("was_fact").alias("was_fact")), "impression_id", "left")

    def _looked_up(self, reads: DataFrame, keys: dict[str, DataFrame]) -> DataFrame:
        """Reads with the keys of their article, reader and author, NULL for those not
        known to the last run that took the read, and the ``reasons`` why they fail."""
        for name, (key, number, _) in DIMENSIONS.items():
            in_time = F.when(F.col("since") <= F.col("last_run"), F.col(number)).alias(number)
            reads = reads.join(keys[name], key, "left").select(*reads.columns, in_time)
        return reads.withColumn("reasons", _reasons())

    def _read_jobs(self, found: DataFrame, now: dt.datetime, by_day: bool = False) -> list[Callable[[], None]]:
        """The jobs that store a batch of looked-up reads: unseen reads and facts are
        added, and reads that fail a lookup go to quarantine. ``by_day`` says that the
        batch is stored by read date, so that its parts need no shuffle."""
        found = found.withColumn("read_date_key", date_key(F.col("read_date")))
        is_new, loads = F.col("stored_on").isNull(), F.size("reasons") == 0
        new_fact = loads & ~F.coalesce("was_fact", F.lit(False))
        facts = self._stamp(found.where(new_fact).select(*FACT_IMPRESSION_COLUMNS), now)
        stored = self._stamp(found.where(is_new).select(*INT_IMPRESSION_COLUMNS), now, ["_dw_updated_at"])
        rejected = found.where(is_new & ~loads).select(*INT_IMPRESSION_COLUMNS, "reasons")
        day = F.coalesce("stored_on", "read_date")
        month = (F.year(day) * 100 + F.month(day)).alias("stored_month")
        index = found.where(is_new | new_fact).select("impression_id", day.alias("stored_on"), loads.alias("was_fact"), month)
        return [
            lambda: self.wh.append("int_impressions", stored, "read_date", gathered=by_day),
            lambda: self.wh.append("fact_article_impression", facts, "read_date_key", gathered=by_day),
            lambda: self.wh.append("rejected_reads", rejected),
            lambda: self.wh.append("read_index", index, "stored_month", gathered=by_day),
        ]

    def _update_stored_reads(self, reads: DataFrame, columns: Sequence[str], now: dt.datetime) -> None:
        """Update reads stored by earlier loads, on the days they were stored under."""
        again = reads.where("stored_on IS NOT NULL")
        days = [r[0] for r in again.select("stored_on").distinct().collect()]
        changed = updated(self.wh.read("int_impressions", days), again, "impression_id", columns, now, "_dw_updated_at")
        self.wh.overwrite_partitions("int_impressions", changed, "read_date")

    # ------------------------------------------------------------ mart
    def mart_attributes(self) -> dict[str, DataFrame]:
        """The mart's attributes by the key of their dimension, as they are now; the
        next load leaves these readable."""
        return {
            "article_key": self.wh.read("dim_article").select("article_key", "category"),
            "author_key": self.wh.read("dim_author").select("author_key", "author_province"),
            "reader_key": self.wh.read("dim_reader").select("reader_key", "reader_province", "membership_type"),
        }

    def refresh_mart(self, days: Sequence[int] | None, now: dt.datetime, replayed: tuple[DataFrame, DataFrame] | None = None) -> None:
        """Recompute the mart for days given as ``yyyymmdd`` (all days when None) from
        all of their facts, and replace only those days. ``replayed`` holds the last
        run that refreshed each day and the categories by run, where they differ from
        today's."""
        facts = self.wh.read("fact_article_impression", days)
        reads = facts.withColumn("read_date", F.to_date(F.col("read_date_key").cast("string"), "yyyyMMdd"))
        for key, attributes in self.mart_attributes().items():
            reads = reads.join(attributes, key)
        if replayed:
            refreshed, categories = replayed
            then = categories.join(self._keys("dim_article").drop("since"), "article_id").select("article_key", F.struct("category").alias("then"), "since", "until")
            held = "r.article_key = t.article_key AND refreshed >= since AND (until IS NULL OR refreshed < until)"
            category = F.when(F.col("then").isNotNull(), F.col("then.category")).otherwise(F.col("r.category")).alias("category")
            columns = [category if c == "category" else F.col(f"r.{c}") for c in reads.columns]
            reads = reads.join(refreshed, "read_date_key").alias("r").join(then.alias("t"), F.expr(held), "left").select(*columns)
        # One key per id, so keys can stand in for ids in the distinct counts.
        reads = reads.withColumnsRenamed({"article_key": "article_id", "reader_key": "reader_id"})
        self.wh.overwrite_partitions("mart_article", self._stamp(readership_mart(reads), now), "read_date")

    def refresh_changed_attributes(self, before: dict[str, DataFrame], now: dt.datetime) -> int:
        """Recompute the mart days that hold facts whose attributes differ from
        ``before``. Returns how many days that were."""
        facts, days = self.wh.read("fact_article_impression"), None
        for key, after in self.mart_attributes().items():
            attributes = [c for c in after.columns if c != key]
            old = before[key].select(key, F.struct(*attributes).alias("_old"))
            changed = after.join(old, key).filter(~F.col("_old").eqNullSafe(F.struct(*attributes)))
            found = facts.join(changed, key, "left_semi").select("read_date_key").distinct()
            days = found if days is None else days.unionByName(found)
        keys = [r[0] for r in days.distinct().collect()]  # at most one per calendar day
        if keys:
            self.refresh_mart(keys, now)
        return len(keys)

    def mart(self) -> DataFrame:
        return self.wh.read("mart_article").select(*MART_COLUMNS)

    # ------------------------------------------------------------ backfill
    def backfill(self, now: dt.datetime | None = None, months: Sequence[str] | None = None) -> DataFrame:
        """Build every layer from source history in [start, end).

        Months are only labels: each source is scanned once with one range
        filter. ``months`` restricts a rerun to chosen ``yyyyMM`` batches;
        their raw parts are replaced, activity facts of their articles too,
        and only unseen impression facts are added.
        """
        s = self.schedule
        start, end = s.backfill_start, s.backfill_end
        now = now or end
        articles = month_batches(self.src.articles.select(*ARTICLE_COLUMNS), "updated_at", start, end)
        landings = self.src.impressions.filter(F.col("landed_at") < F.lit(end))
        reads = month_batches(earliest_landing(landings).select(*IMPRESSION_COLUMNS), "read_at", start, end)
        if months is not None:
            chosen = [str(m) for m in months]
            articles = articles.filter(F.col("_batch_id").isin(chosen))
            reads = reads.filter(F.col("_batch_id").isin(chosen))

        with self.wh.transaction():
            if not self.wh.has("dim_date"):
                self.wh.replace("dim_date", calendar_dimension(self.spark, s.calendar_start, s.calendar_end))
            authors, write_authors = self._grow("dim_author", author_attributes(self.src.authors), BACKFILL_UPDATES, now, False)
            readers, write_readers = self._grow("dim_reader", reader_attributes(self.src.readers), BACKFILL_UPDATES, now, False)
            staged = self._hold(enrich_articles(articles.withColumn("run", F.lit(0)), "run"), "stg_articles")
            article_keys, jobs = self._article_jobs(staged, authors, BACKFILL_UPDATES, now, False)
            # Finding each read's first landing is the costliest step, so it is written once.
            keys = {"dim_author": authors, "dim_reader": readers, "dim_article": article_keys}
            # What follows from a row's other columns is added after the shuffles.
            found = self._looked_up(self._with_history(reads.withColumn("last_run", F.lit(0))), keys).drop("last_run", "reasons")
            staged = enrich_impressions(self.wh.replace("stg_impressions", found, by="read_date")).withColumn("reasons", _reasons())
            raw = staged.select(*IMPRESSION_COLUMNS, F.date_format("read_at", "yyyyMM").alias("_batch_id"))
            together(
                write_authors,
                write_readers,
                *jobs,
                *self._read_jobs(staged, now, by_day=True),
                lambda: self._log("raw_articles", articles, now),
                lambda: self._log("raw_article_impressions", raw, now, by_day=True),
            )
            self.refresh_mart(None, now)
            self.advance([(*ARTICLES_CURSOR, end), (*IMPRESSIONS_CURSOR, end)], now)
        return self.mart()

    def _log(self, name: str, rows: DataFrame, now: dt.datetime, by_day: bool = False) -> None:
        """Write backfilled rows to the raw log, one part per month."""
        self.wh.overwrite_partitions(name, stamp_raw(rows, now, None, self.wh.top(name)), "_batch_id", "_row_id", by_day)

    # ------------------------------------------------------------ increment
    def increment(self, now: dt.datetime | None = None, lookback: dt.timedelta = dt.timedelta(0)) -> DataFrame:
        """Apply one hourly batch: article writes with ``cursor <= updated_at
        < now`` and reads with ``read_at > cursor`` (or a lookback window).
        An empty branch writes nothing and leaves its cursor."""
        now = now or self.schedule.increment_now
        cursors, default = self._all_cursors(), self.schedule.default_cursor
        writes = extract_article_writes(self.src.article_changes, cursors.get(ARTICLES_CURSOR, default), now, lookback)
        reads = extract_reads(self.src.impressions, cursors.get(IMPRESSIONS_CURSOR, default), now, lookback)
        return self._apply(writes.withColumn("run", F.lit(1)), reads.withColumn("last_run", F.lit(1)), now, now)

    def catch_up(self, start: dt.datetime, runs: int, every: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
        """Make up for ``runs`` increments missed since ``start``, in one pass.

        The tables end as if each had run at its time: a read is lost if it landed
        behind the cursor, rejected if no run that took it knew its article yet, and a
        mart day shows the categories of the last run that refreshed it. Landings of
        one read must agree on its time.
        """
        now, cursors, default = start + runs * every, self._all_cursors(), self.schedule.default_cursor
        writes = extract_article_writes(self.src.article_changes, cursors.get(ARTICLES_CURSOR, default), now)
        since = (F.unix_micros("updated_at") - F.lit(int(start.timestamp() * 1_000_000))) / int(every.total_seconds() * 1_000_000)
        writes = writes.withColumn("run", F.greatest(F.lit(1), (F.floor(since) + 1).cast("int")))
        first = earliest_landing(self.src.impressions.where(F.col("landed_at") < F.lit(now)))
        reads, cursor = replay_reads(first, cursors.get(IMPRESSIONS_CURSOR, default), start, every, runs)
        taken = reads.where("last_run >= first_run").select(*IMPRESSION_COLUMNS, "last_run")
        last_write = writes.agg(F.max("run")).first()[0] or 0
        return self._apply(writes, taken, now, cursor, start + last_write * every, replayed=True)

    def _apply(self, extracted: DataFrame, taken: DataFrame, now: dt.datetime, reads_cursor: dt.datetime,
               writes_cursor: dt.datetime | None = None, replayed: bool = False) -> DataFrame:
        """Load article writes, each with the ``run`` that extracts it, and reads, each
        with the ``last_run`` that does."""
        try:
            with self.wh.transaction():
                self._load_batch(extracted, taken, now, reads_cursor, writes_cursor or now, replayed)
        finally:
            self._release()
        return self.mart()

    def _load_batch(self, extracted: DataFrame, taken: DataFrame, now: dt.datetime, reads_cursor: dt.datetime,
                    writes_cursor: dt.datetime, replayed: bool) -> None:
        extracted = self._hold(extracted)
        reads = self._hold(self._with_history(enrich_impressions(taken)))
        day = date_key(F.col("read_date"))
        writes, (total, again, days) = together(
            extracted.count, reads.agg(F.count("*"), F.count("stored_on"), F.collect_set(day)).first
        )
        batch_id, jobs, advanced, categories = batch_id_hourly(now), [], [], None
        keys = {name: self._keys(name) for name in DIMENSIONS}
        if writes:
            few = writes <= FEW
            versions = self._hold(self._staged_versions(extracted))
            named = self.src.authors.join(versions.select("author_id").distinct(), "author_id", "left_semi")
            keys["dim_author"], job = self._grow("dim_author", author_attributes(named), HOURLY_UPDATES, now, few)
            if replayed and total:
                last_refresh = reads.groupBy(day.alias("read_date_key")).agg(F.max("last_run").alias("refreshed"))
                categories = self._hold(last_refresh), self._categories_by_run(versions)
            keys["dim_article"], more = self._article_jobs(versions, keys["dim_author"], HOURLY_UPDATES, now, few)
            raw = stamp_raw(extracted.drop("captured_at", "run"), now, batch_id, self.wh.top("raw_articles"))
            jobs += [
                job,
                *more,
                lambda: self.wh.put("raw_articles", batch_id, raw, "_row_id"),
                lambda: self.wh.replace("stg_articles", fold_versions(versions, "id", None).drop("since")),
            ]
            advanced.append((*ARTICLES_CURSOR, writes_cursor))
        if total:
            named = self.src.readers.join(reads.select("reader_id").distinct(), "reader_id", "left_semi")
            keys["dim_reader"], job = self._grow("dim_reader", reader_attributes(named), HOURLY_UPDATES, now, total <= FEW)
            logged = stamp_raw(reads.select(*IMPRESSION_COLUMNS), now, batch_id, self.wh.top("raw_article_impressions"))
            found = self._hold(self._looked_up(reads, keys))
            jobs += [job, *self._read_jobs(found, now), lambda: self.wh.put("raw_article_impressions", batch_id, logged, "_row_id")]
            advanced.append((*IMPRESSIONS_CURSOR, reads_cursor))
        together(*jobs, lambda: self.advance(advanced, now))
        if again:
            self._update_stored_reads(reads, HOURLY_UPDATES["int_impressions"], now)
            held = self.wh.read("rejected_reads")
            self.wh.replace("rejected_reads", unseen(held, found.where(F.size("reasons") == 0), "impression_id").select(*held.columns))
        if total:
            self.wh.point("stg_impressions", "raw_article_impressions", batch_id)
            self.refresh_mart(days, now, categories)

    def _staged_versions(self, extracted: DataFrame) -> DataFrame:
        """One intermediate row per article and run, from its latest write then."""
        latest = [F.col(c).desc_nulls_last() for c in ("updated_at", "captured_at", "title")]
        staged = first_per_key(extracted, ["id", "run"], latest, break_ties=False)
        return enrich_articles(staged, "run")

    def _categories_by_run(self, versions: DataFrame) -> DataFrame:
        """``article_id``, ``category`` and the runs (``since`` to before ``until``)
        after which dim_article shows it, for articles that the batch changes."""
        authors = self.wh.read("dim_author").select("author_id")
        new = versions.join(authors, "author_id", "left_semi").select(F.col("id").alias("article_id"), "category", F.col("run").alias("since"))
        old = self.wh.read("dim_article").join(new.select("article_id"), "article_id", "left_semi")
        both = new.unionByName(old.select("article_id", "category", F.lit(0).alias("since")))
        return both.withColumn("until", F.lead("since").over(Window.partitionBy("article_id").orderBy("since")))

    # ------------------------------------------------------------ rejected reads
    def retry_rejected(self, now: dt.datetime | None = None) -> DataFrame:
        """Load the quarantined reads whose article, reader and author have become
        known, refresh their mart days, and take them out of quarantine. Returns one
        row per read that was in quarantine: ``impression_id``, ``article_id``,
        ``read_date``, ``loaded`` and the ``reasons`` that still hold."""
        now = now or self.schedule.increment_now
        held = self.wh.read("rejected_reads").drop("reasons").withColumns(
            {"stored_on": F.col("read_date"), "was_fact": F.lit(False), "last_run": F.lit(0)}
        )
        keys = {name: self._keys(name) for name in DIMENSIONS}
        with self.wh.transaction():
            tried = self.wh.replace("retried_reads", self._looked_up(held, keys))
            loaded = F.size("reasons") == 0
            reads = tried.where(loaded)
            days = [r[0] for r in reads.select(date_key(F.col("read_date"))).distinct().collect()]
            if days:
                together(*self._read_jobs(reads, now))
                self.wh.replace("rejected_reads", tried.where(~loaded).select(*INT_IMPRESSION_COLUMNS, "reasons"))
                self.refresh_mart(days, now)
        return tried.select("impression_id", "article_id", "read_date", loaded.alias("loaded"), "reasons")

    # ------------------------------------------------------------ delete sync
    def _live_ids(self, allow_empty_source: bool) -> DataFrame:
        if not allow_empty_source and self.src.live_article_ids.limit(1).count() == 0:
            raise EmptySourceError("the source id list is empty; refusing to mark every article deleted")
        return self.src.live_article_ids

    def _tombstone(self, gone: DataFrame, now: dt.datetime) -> list[Callable[[], None]]:
        return [
            lambda: self.wh.merge("dim_article", gone, "article_id", lambda dim: tombstone_articles(dim, gone, now), "article_key"),
            lambda: self.wh.merge("fact_article_activity", gone, "article_id", lambda fact: tombstone_activity(fact, gone, now)),
        ]

    def delete_sync(self, now: dt.datetime | None = None, allow_empty_source: bool = False) -> DataFrame:
        """Mark warehouse articles that vanished from the source deleted.

        The warehouse is read as last committed, whatever the source does meanwhile.
        An empty source list is refused unless allowed. Matching articles get
        ``is_deleted`` and ``deleted_at = now`` in dim_article (rows are kept), their
        active activity facts are marked with them, and the delete log gets a row for
        each. Impression facts and the mart are left as they are. Returns the ids
        marked in this run; a second run marks none.
        """
        now = now or self.schedule.sync_now
        live = self._live_ids(allow_empty_source)
        active = self.wh.read("dim_article").filter(F.col("is_deleted") == F.lit(False))
        gone = missing_from_source(active, live).checkpoint(eager=True)
        count, sample = gone.count(), [r[0] for r in gone.orderBy("article_id").limit(10).collect()]
        log.info("hard deletes: %d articles, e.g. %s", count, sample)
        stamp = F.lit(now).cast("timestamp").alias("deleted_at")
        if count:
            with self.wh.transaction():
                together(*self._tombstone(gone, now), lambda: self.wh.append("delete_log", gone.select(F.col("article_id").alias("id"), stamp)))
        return gone.select("article_id", F.lit(True).alias("is_deleted"), stamp)

    # ------------------------------------------------------------ reconciliation
    def _source_articles(self) -> DataFrame:
        """Articles that the source lists now, as dim_article should hold them, with
        what their activity facts need. An unknown author has no key."""
        live = self.src.live_article_ids.select("id").distinct()
        current = latest_article_versions(self.src.articles, self.src.article_changes).join(live, "id", "left_semi")
        rows = enrich_articles(current).join(self.wh.read("dim_author").select("author_id", "author_key"), "author_id", "left")
        keys = {f"{c}_date_key": local_date_key(F.col(f"{c}_at")) for c in ("published", "created", "updated")}
        return rows.withColumnRenamed("id", "article_id").withColumns(keys)

    def _differences(self, expected: DataFrame) -> DataFrame:
        """``article_id``, ``finding`` and ``columns`` of each article on which dim_article
        and the source disagree."""
        compared = [c for c in ARTICLE_DIM_COLUMNS if c not in ("article_id", "article_key")]

        def side(df: DataFrame, name: str) -> DataFrame:
            return df.select("article_id", F.struct(*compared).alias(name))

        both = side(self.wh.read("dim_article"), "stored").join(side(expected, "source"), "article_id", "full")
        unlike = F.array_compact(F.array(*(F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"source.{c}")), F.lit(c)) for c in compared)))
        in_both = F.col("stored").isNotNull() & F.col("source").isNotNull()
        finding = (
            F.when(F.col("stored").isNull() & F.col("source.author_key").isNotNull(), "missing")
            .when(F.col("source").isNull() & ~F.col("stored.is_deleted"), "vanished")
            .when(in_both & (F.size(unlike) > 0), "outdated")
        )
        columns = F.when(in_both, unlike).otherwise(F.array().cast("array<string>"))
        return both.select("article_id", finding.alias("finding"), columns.alias("columns")).where("finding IS NOT NULL")

    def reconcile(self, now: dt.datetime | None = None, allow_empty_source: bool = False) -> DataFrame:
        """Find every article on which the warehouse and the source disagree, and repair it.

        Missing articles are added, outdated ones corrected and vanished ones marked
        deleted, in dim_article and the activity facts, all at once. Articles keep their
        keys and rows. Returns what was found; a second run finds nothing.
        """
        now = now or self.schedule.sync_now
        self._live_ids(allow_empty_source)
        try:
            with self.wh.transaction():
                authors = unseen(author_attributes(self.src.authors), self.wh.read("dim_author"), "author_id")
                if authors.limit(1).count():
                    self._grow("dim_author", authors, HOURLY_UPDATES, now, False)[1]()
                expected = self._source_articles()
                found = self._differences(expected).checkpoint(eager=True)
                counts = dict(found.groupBy("finding").count().collect())
                log.info("articles that differ from the source: %s", counts)
                if counts.get("missing") or counts.get("outdated"):
                    wrong = expected.join(found.where("finding <> 'vanished'"), "article_id", "left_semi")
                    every = {"dim_article": [c for c in ARTICLE_DIM_COLUMNS if c not in ("article_id", "article_key")]}
                    keys, job = self._grow("dim_article", wrong, every, now, counts.get("missing", 0) <= FEW)
                    fresh = self._stamp(activity_facts(wrong.join(keys.drop("since"), "article_id")), now).checkpoint(eager=True)
                    together(job, lambda: self.wh.merge("fact_article_activity", fresh.select("article_id"), "article_id",
                                                        lambda current: replace_rows(current, fresh.select(*current.columns), "article_id")))
                if counts.get("vanished"):
                    together(*self._tombstone(found.where("finding = 'vanished'"), now))
        finally:
            self._release()
        return found

    # ------------------------------------------------------------ seeding
    def seed_current(self, model, now: dt.datetime) -> None:
        """Write dimensions and the activity fact from a full build of the
        current sources (every article of the snapshot and change log)."""
        with self.wh.transaction():
            for name in DIMENSIONS:
                self.wh.replace(name, self._stamp(getattr(model, name), now), DIMENSIONS[name][1])
            self.wh.replace("fact_article_activity", self._stamp(model.fact_activity.select(*ACTIVITY_COLUMNS), now))
