"""Streams over the landing log of reads.

* ``impression_stream``: reads become impression facts (first landing
  wins) and the mart days of each micro-batch are recomputed.
* ``trending_articles``: top ten articles per sliding hour (15-minute step).
* ``category_reads_5min``: reads and readers per category in 5-minute
  tumbling windows.
* ``reading_sessions``: each reader's reads split by 30 quiet minutes.

Exact distinct counts, top-k per window and late reads that still count
are beyond Spark's built-in streaming aggregations (which would need a
watermark and drop late reads), so each stream keeps its state as tables:
the distinct reads seen so far, and results recomputed only for the days,
windows or reader buckets a micro-batch touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkstone.functions import date_key
from inkstone.operators.dedup import earliest_landing
from inkstone.operators.facts import known_reads
from inkstone.operators.impressions import enrich_impressions
from inkstone.operators.marts import MART_COLUMNS, affected_read_dates, readership_mart
from inkstone.plans.model import ReadershipModel
from inkstone.plans.warehouse import Warehouse, scratch_warehouse
from inkstone.sources.schemas import IMPRESSION_COLUMNS
from inkstone.sources.tables import Sources
from inkstone.streaming.common import bucket_of, landing_stream, run_until_caught_up

STREAM_FACT_COLUMNS = [
    "impression_id",
    "article_id",
    "reader_id",
    "author_id",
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


def _remember_reads(wh: Warehouse, batch: DataFrame, slice_by: F.Column, slice_name: str, columns: list[str]) -> list:
    """Add the micro-batch's reads (one per impression, earliest landing) to
    the table of reads seen, stored in slices (``slice_by``) so a recompute
    reads only the slices it needs. A new table gets the ``columns`` named.
    Returns the slices of all landings in the micro-batch, known or not: a
    replay must redo their results, and redoing others changes nothing."""
    table = wh.table("reads_seen")
    first = earliest_landing(batch).withColumn(slice_name, slice_by)
    first = first.select(*(table.columns.names if table else [*columns, slice_name]))
    wh.insert_new("reads_seen", first, "impression_id", slice_name, return_rows=False)
    return [r[0] for r in batch.select(slice_by).distinct().collect()]


def _by_read_day() -> tuple[F.Column, str]:
    return F.to_date(F.col("read_at")), "read_day"


# ---------------------------------------------------------------- facts
class ImpressionStream:
    """Landing reads -> impression facts with natural keys -> daily mart."""

    def __init__(self, spark: SparkSession, root: str, warehouse: Warehouse):
        self.wh = warehouse
        self.model = ReadershipModel(Sources.at(spark, root))
        number = F.monotonically_increasing_id()
        self.articles = self.model.kept_articles.select("article_id", "category", number.alias("article")).checkpoint(eager=True)
        self.readers = self.model.readers.select(
            "reader_id", "reader_province", "membership_type", number.alias("reader")
        ).checkpoint(eager=True)
        self.authors = self.model.authors.select("author_id", "author_province").checkpoint(eager=True)

    def handle(self, batch: DataFrame, epoch_id: int) -> None:
        resumed = self.wh.has("reads_seen")
        _remember_reads(self.wh, batch, *_by_read_day(), IMPRESSION_COLUMNS)
        # The landing seen first decides, also where it was rejected.
        first = self.wh.read("reads_seen").where("impression_id IS NOT NULL")
        if resumed:  # otherwise all reads seen are of this micro-batch
            first = first.join(batch.select("impression_id"), "impression_id", "left_semi")
        reads = enrich_impressions(first.select(*IMPRESSION_COLUMNS))
        facts = known_reads(
            reads, self.articles.select("article_id"), self.readers.select("reader_id"),
            self.authors.select("author_id"),
        ).withColumn("read_date_key", date_key(F.col("read_date")))
        self.wh.insert_new(
            "stream_fact_impression", facts.select(*STREAM_FACT_COLUMNS, "read_date"), "impression_id", "read_date_key",
            return_rows=False,
        )
        self.refresh_mart(affected_read_dates(first))

    def refresh_mart(self, dates: DataFrame) -> None:
        days = [r[0] for r in dates.select(date_key(F.col("read_date"))).collect()]  # at most one per calendar day
        facts = self.wh.read("stream_fact_impression", days)
        reads = facts.join(self.authors, "author_id").join(self.articles, "article_id").join(self.readers, "reader_id")
        # One number per id, so numbers can stand in for ids in the distinct counts.
        reads = reads.withColumns({"article_id": F.col("article"), "reader_id": F.col("reader")})
        self.wh.overwrite_partitions("stream_mart_article", readership_mart(reads), "read_date")

    def facts(self) -> DataFrame:
        return self.wh.read("stream_fact_impression").select(*STREAM_FACT_COLUMNS)

    def mart(self) -> DataFrame:
        return self.wh.read("stream_mart_article").select(*MART_COLUMNS)


def impression_stream(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load reads continuously into impression facts and keep the mart
    current; run again with the same warehouse to resume."""
    wh = warehouse or scratch_warehouse(spark, "impression-stream")
    job = ImpressionStream(spark, root, wh)
    run_until_caught_up(landing_stream(spark, root, "article_impressions"), job.handle, wh,
                        "impression_stream")
    return job.facts()


# ---------------------------------------------------------------- windows
def _quarter_starts(ts: str) -> F.Column:
    """The four 15-minute-aligned starts of the hour-long windows holding
    ``ts``."""
    base = F.floor(F.unix_seconds(F.col(ts)) / 900) * 900
    return F.array(*[F.timestamp_seconds(base - 900 * k) for k in range(4)])


def top_articles_per_window(reads: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` articles by reads per sliding hour window; ties by id."""
    windows = reads.filter(F.col("article_id").isNotNull()).select(
        "article_id", F.explode(_quarter_starts("read_at")).alias("window_start")
    )
    counts = windows.groupBy("window_start", "article_id").agg(F.count(F.lit(1)).alias("reads"))
    w = Window.partitionBy("window_start").orderBy(F.col("reads").desc(), F.col("article_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "rank",
        "article_id",
        "reads",
    )


def _touched_days(new_reads: DataFrame, starts: F.Column) -> DataFrame:
    return new_reads.select(F.explode(starts).alias("s")).select(F.to_date("s").alias("window_day")).distinct()


class TrendingStream:
    def __init__(self, warehouse: Warehouse, k: int = 10):
        self.wh, self.k = warehouse, k

    def handle(self, batch: DataFrame, epoch_id: int) -> None:
        _remember_reads(self.wh, batch, *_by_read_day(), ["impression_id", "article_id", "read_at"])
        days = _touched_days(batch, _quarter_starts("read_at")).checkpoint(eager=True)
        # Windows of day d hold reads of day d and the first 45 minutes of d + 1.
        read_days = days.select(F.col("window_day").alias("read_day")).unionByName(
            days.select(F.date_add("window_day", 1).alias("read_day"))
        ).distinct()
        reads = self.wh.read("reads_seen", [r[0] for r in read_days.collect()])
        ranked = top_articles_per_window(reads, self.k).withColumn("window_day", F.to_date("window_start"))
        ranked = ranked.join(F.broadcast(days), "window_day", "left_semi")
        self.wh.overwrite_partitions("trending_articles", ranked, "window_day")


def trending_articles(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or scratch_warehouse(spark, "trending")
    job = TrendingStream(wh)
    run_until_caught_up(landing_stream(spark, root, "article_impressions"), job.handle, wh,
                        "trending_articles")
    return wh.read("trending_articles").select("window_start", "window_end", "rank", "article_id", "reads")


class CategoryWindowStream:
    def __init__(self, spark: SparkSession, root: str, warehouse: Warehouse):
        self.wh = warehouse
        model = ReadershipModel(Sources.at(spark, root))
        self.categories = model.current_articles.select(F.col("id").alias("article_id"), "category").checkpoint(
            eager=True
        )

    def handle(self, batch: DataFrame, epoch_id: int) -> None:
        columns = ["impression_id", "article_id", "reader_id", "read_at"]
        days = _remember_reads(self.wh, batch, *_by_read_day(), columns)
        reads = self.wh.read("reads_seen", days).where("read_at IS NOT NULL")
        start = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("read_at")) / 300) * 300)
        counted = (
            reads.join(self.categories, "article_id", "left")
            .groupBy(start.alias("window_start"), "category")
            .agg(F.count(F.lit(1)).alias("reads"), F.count_distinct("reader_id").alias("readers"))
            .withColumn("window_day", F.to_date("window_start"))
        )
        self.wh.overwrite_partitions("category_reads_5min", counted, "window_day")


def category_reads_5min(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or scratch_warehouse(spark, "category-5min")
    job = CategoryWindowStream(spark, root, wh)
    run_until_caught_up(landing_stream(spark, root, "article_impressions"), job.handle, wh,
                        "category_reads_5min")
    return wh.read("category_reads_5min").select("window_start", "category", "reads", "readers")


# ---------------------------------------------------------------- sessions
def sessions(reads: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Split each reader's reads into sessions at gaps longer than ``gap``, which is
    less than half a day.

    A busy reader may hold a large share of all reads, so no window spans a
    reader's whole history: reads are first split into sessions inside each
    (reader, day) slice. Only those that begin or end within ``gap`` of midnight
    can go on in another slice; at most two per reader and day, they are chained
    by a second window. Reads are thus shuffled once.
    """
    gap_us = int(gap.total_seconds() * 1_000_000)
    day = F.to_date("read_at")
    in_slice = Window.partitionBy("reader_id", "_slice").orderBy("read_at")
    time, before = F.unix_micros("read_at"), F.unix_micros(F.lag("read_at").over(in_slice))
    local = (
        reads.filter(F.col("reader_id").isNotNull())
        .select("reader_id", "article_id", "read_at", "read_duration_sec", day.alias("_slice"))
        .withColumn("_new", F.when(time - before > gap_us, 1).otherwise(0))
        .withColumn("_local", F.sum("_new").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
    )
    pieces = local.groupBy("reader_id", "_slice", "_local").agg(
        F.min("read_at").alias("session_start"),
        F.max("read_at").alias("session_end"),
        F.count(F.lit(1)).alias("reads"),
        F.collect_set("article_id").alias("_articles"),
        F.coalesce(F.sum(F.when(F.col("read_duration_sec") > 0, F.col("read_duration_sec"))), F.lit(0)).alias("seconds"),
    )
    midnight, next_midnight = (F.unix_micros(d.cast("timestamp")) for d in (F.col("_slice"), F.date_add("_slice", 1)))
    open_ended = (F.unix_micros("session_start") - midnight < gap_us) | (next_midnight - F.unix_micros("session_end") <= gap_us)
    pieces = pieces.withColumn("_open", F.coalesce(open_ended, F.lit(False)))
    whole = pieces.where(~F.col("_open")).withColumn("articles", F.size("_articles").cast("long"))
    columns = ["reader_id", "session_start", "session_end", "reads", "articles", "seconds"]
    return whole.select(*columns).unionByName(_chained(pieces.where("_open"), gap_us).select(*columns))


def _chained(pieces: DataFrame, gap_us: int) -> DataFrame:
    """Join a reader's pieces of sessions that follow each other within the gap."""
    chain = Window.partitionBy("reader_id").orderBy("session_start")
    before = F.lag("session_end").over(chain)
    opens = before.isNull() | (F.unix_micros("session_start") - F.unix_micros(before) > gap_us)
    upto = chain.rowsBetween(Window.unboundedPreceding, 0)
    started = pieces.withColumn("_start", F.when(opens, F.col("session_start"))).withColumn(
        "session_start", F.last("_start", ignorenulls=True).over(upto)
    )
    # One row per article, as a session may go on for many days; the first row counts the reads.
    each = started.select("reader_id", "session_start", "session_end", "reads", "seconds", F.posexplode_outer("_articles").alias("_n", "_article"))
    first = F.coalesce("_n", F.lit(0)) == 0
    return each.groupBy("reader_id", "session_start").agg(
        F.max("session_end").alias("session_end"),
        F.sum(F.when(first, F.col("reads"))).alias("reads"),
        F.count_distinct("_article").alias("articles"),
        F.sum(F.when(first, F.col("seconds"))).alias("seconds"),
    )


class SessionStream:
    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse

    def handle(self, batch: DataFrame, epoch_id: int) -> None:
        columns = ["impression_id", "article_id", "reader_id", "read_at", "read_duration_sec"]
        touched = _remember_reads(self.wh, batch, bucket_of("reader_id"), "_bucket", columns)
        reads = self.wh.read("reads_seen", touched)
        result = sessions(reads.drop("_bucket")).withColumn("_bucket", bucket_of("reader_id"))
        self.wh.overwrite_partitions("reading_sessions", result, "_bucket")


def reading_sessions(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or scratch_warehouse(spark, "sessions")
    job = SessionStream(wh)
    run_until_caught_up(landing_stream(spark, root, "article_impressions"), job.handle, wh,
                        "reading_sessions")
    return wh.read("reading_sessions").select("reader_id", "session_start", "session_end", "reads", "articles", "seconds")

