"""Data-quality checks of feed stories: flags, the clean/rejected split,
the report, per-run summaries, the load gate and the daily views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstone.functions import rounded_ratio

# The four checks that block a load; the other three are advisory.
BLOCKING_FLAGS = [
    "dq_missing_title",
    "dq_missing_content",
    "dq_missing_published_at",
    "dq_missing_author_id",
]
ADVISORY_FLAGS = ["dq_missing_category", "dq_future_published_at", "dq_is_deleted"]
FLAGS = BLOCKING_FLAGS + ADVISORY_FLAGS
GATE_THRESHOLD = (1, 5)  # a run fails when more than 1 in 5 stories fail


def flag_stories(stories: DataFrame, now_col: str = "run_start") -> DataFrame:
    """Add the seven flags and ``dq_ok``; no flag is ever NULL. A story is
    future-dated when published after ``now_col`` (the run's start)."""
    def nn(c: F.Column) -> F.Column:
        return F.coalesce(c, F.lit(False))

    flagged = stories.withColumns(
        {
            "dq_missing_title": F.col("title").isNull(),
            "dq_missing_content": F.col("content").isNull(),
            "dq_missing_published_at": F.col("published_at").isNull(),
            "dq_missing_author_id": F.col("author_id").isNull(),
            "dq_missing_category": nn(
                F.col("category").isNull() | (F.col("category") == "") | (F.col("category") == "other")
            ),
            "dq_future_published_at": nn(F.col("published_at") > F.col(now_col)),
            "dq_is_deleted": F.col("deleted_at").isNotNull(),
        }
    )
    blocked = F.lit(False)
    for f in BLOCKING_FLAGS:
        blocked = blocked | F.col(f)
    return flagged.withColumn("dq_ok", ~blocked)


def is_clean() -> F.Column:
    """May load: passes the blocking checks and has an id."""
    return F.col("dq_ok") & F.col("id").isNotNull()


def split_outcome(flagged: DataFrame) -> DataFrame:
    """Every story once, 'clean' or 'rejected', with the blocking flags it
    failed (in check order) and 'missing_id' last when it has no id."""
    reasons = F.filter(
        F.array(
            *[F.when(F.col(f), F.lit(f[len("dq_"):])) for f in BLOCKING_FLAGS],
            F.when(F.col("id").isNull(), F.lit("missing_id")),
        ),
        lambda r: r.isNotNull(),
    )
    return flagged.withColumns(
        {"outcome": F.when(is_clean(), F.lit("clean")).otherwise(F.lit("rejected")), "reasons": reasons}
    )


def quality_report(flagged: DataFrame) -> DataFrame:
    """One report row per (story id, run start) with all eight flags;
    stories without an id are left out; a later story with the same pair
    overwrites."""
    from inkstone.operators.dedup import first_per_key

    rows = flagged.filter(F.col("id").isNotNull()).select(
        F.col("id").alias("article_id"),
        F.col("run_start").alias("scraped_at"),
        "run_id",
        "page_no",
        "pos",
        "dq_ok",
        *FLAGS,
    )
    latest = first_per_key(
        rows,
        ["article_id", "scraped_at"],
        [F.col("run_id").desc(), F.col("page_no").desc(), F.col("pos").desc()],
    )
    return latest.select("article_id", "scraped_at", "dq_ok", *FLAGS)


def run_summary(flagged: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run with saved pages: totals, passes, failures, the failure rate
    (four places, 0 for no stories) and a count per flag."""
    counts = flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("dq_ok").alias("passed"),
        *[F.count_if(f).alias(f[len("dq_"):]) for f in FLAGS],
    )
    names = ["total", "passed"] + [f[len("dq_"):] for f in FLAGS]
    joined = runs.select("run_id").join(counts, "run_id", "left")
    filled = joined.select("run_id", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])
    failed = F.col("total") - F.col("passed")
    return filled.select(
        "run_id",
        "total",
        "passed",
        failed.alias("failed"),
        F.coalesce(rounded_ratio(failed, F.col("total"), 4, 5), F.lit(0).cast("decimal(5,4)")).alias("failure_rate"),
        *[f[len("dq_"):] for f in FLAGS],
    )


def gate(summary: DataFrame) -> DataFrame:
    """A run may load unless more than 20% of its stories fail, compared
    exactly in integers (exactly 20% passes; no stories passes)."""
    num, den = GATE_THRESHOLD
    return summary.select(
        "run_id", "total", "failed", (F.col("failed") * den <= F.col("total") * num).alias("passes")
    )


def daily_report(report: DataFrame) -> DataFrame:
    """Stories checked, passed and failed per UTC scrape date, newest first."""
    return (
        report.groupBy(F.to_date("scraped_at").alias("scrape_date"))
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("dq_ok")).alias("passed"),
            F.count_if(~F.col("dq_ok")).alias("failed"),
        )
        .orderBy(F.col("scrape_date").desc())
    )


def daily_quality_mart(report: DataFrame) -> DataFrame:
    """The daily data-quality mart: totals, failure rate and defect counts
    per UTC scrape date, recomputed whole for each date."""
    agg = report.groupBy(F.to_date("scraped_at").alias("scrape_date")).agg(
        F.count(F.lit(1)).alias("total_scraped"),
        F.count_if(F.col("dq_ok")).alias("total_passed"),
        F.count_if("dq_missing_title").alias("missing_title"),
        F.count_if("dq_missing_content").alias("missing_content"),
        F.count_if("dq_missing_author_id").alias("missing_author"),
        F.count_if("dq_future_published_at").alias("future_published"),
        F.count_if("dq_is_deleted").alias("already_deleted"),
    )
    failed = F.col("total_scraped") - F.col("total_passed")
    return agg.select(
        "scrape_date",
        F.col("total_scraped").cast("int").alias("total_scraped"),
        F.col("total_passed").cast("int").alias("total_passed"),
        failed.cast("int").alias("total_failed"),
        rounded_ratio(failed, F.col("total_scraped"), 4, 5).alias("failure_rate"),
        *[F.col(c).cast("int").alias(c) for c in
          ["missing_title", "missing_content", "missing_author", "future_published", "already_deleted"]],
    )
