"""Approximate reports for dashboards over all reads.

* Distinct readers: HyperLogLog++ (``approx_count_distinct``).
* Duration quantiles: Greenwald-Khanna summaries (``percentile_approx``).
* Heavy articles: a mergeable Misra-Gries summary. Each partition keeps at
  most ``k`` counters per day (exact counts, pruned by subtracting the
  (k+1)-th largest count whenever the table grows), so the shuffle moves at
  most ``k`` rows per partition and day however many articles there are.
  The day's summaries are then merged and pruned once more. Every article's
  count is underestimated by at most the summed pruning amounts (the
  slack), which is at most ``N / (k + 1)``; reporting ``count + slack``
  gives an estimate that never falls below the true count and exceeds it by
  at most ``N / (k + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "read_date date, article_id string, n long, slack long, total long"


def approx_daily_unique_readers(landings: DataFrame, rsd: float = 0.01) -> DataFrame:
    return landings.groupBy("read_date", "platform").agg(
        F.approx_count_distinct("reader_id", rsd).alias("readers"), F.count(F.lit(1)).alias("exact_reads")
    )


def approx_duration_quantiles(reads: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per category: exact read count and approximate 50/90/99th
    percentiles of positive durations (rank error about 1/accuracy)."""
    q = F.percentile_approx("read_duration_sec", [0.5, 0.9, 0.99], accuracy)
    agg = reads.filter(F.col("read_duration_sec") > 0).groupBy("category").agg(
        F.count(F.lit(1)).alias("reads"), q.alias("_q")
    )
    return agg.select(
        "category",
        "reads",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def _prune(counts: pd.Series, k: int) -> tuple[pd.Series, int]:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest count from
    all, drop those left at zero; returns the pruned counts and the amount
    subtracted."""
    if len(counts) <= k:
        return counts, 0
    cut = int(counts.nlargest(k + 1).iloc[-1])
    kept = counts - cut
    return kept[kept > 0], cut


def _partition_summaries(k: int):
    """Per partition and day: at most ``k`` (article, count) rows. The day's
    row total and pruning slack ride on the first row only, so they can be
    summed across partitions."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: dict = {}
        for pdf in batches:
            for day, part in pdf.groupby("read_date"):
                counts, slack, total = state.get(day, (pd.Series(dtype="int64"), 0, 0))
                counts = counts.add(part["article_id"].value_counts(), fill_value=0).astype("int64")
                total += len(part)
                if len(counts) > 4 * k:
                    counts, cut = _prune(counts, k)
                    slack += cut
                state[day] = (counts, slack, total)
        for day, (counts, slack, total) in state.items():
            counts, cut = _prune(counts, k)
            ids, ns = list(counts.index), [int(v) for v in counts.values]
            if not ids:  # keep a row to carry the day's total and slack
                ids, ns = [None], [0]
            m = len(ids)
            yield pd.DataFrame(
                {
                    "read_date": [day] * m,
                    "article_id": ids,
                    "n": ns,
                    "slack": [slack + cut] + [0] * (m - 1),
                    "total": [total] + [0] * (m - 1),
                }
            )

    return summarize


def heavy_articles(reads: DataFrame, share: float = 0.01, k: int = 1000) -> DataFrame:
    """Per day, articles holding at least ``share`` of the day's reads, with
    estimated counts (never below the truth, at most ``N/(k+1)`` above),
    from one pass over the reads."""
    rows = reads.filter(F.col("article_id").isNotNull()).select("read_date", "article_id")
    # At most k counters per partition and day, each with the article's count.
    summaries = rows.mapInPandas(_partition_summaries(k), SUMMARY_SCHEMA).checkpoint(eager=True)
    days = summaries.groupBy("read_date").agg(F.sum("slack").alias("slack"), F.sum("total").alias("day_reads"))
    counts = summaries.filter(F.col("article_id").isNotNull()).groupBy("read_date", "article_id").agg(F.sum("n").alias("n"))
    return (
        counts.join(F.broadcast(days), "read_date")
        .select("read_date", "article_id", (F.col("n") + F.col("slack")).alias("reads_est"), "day_reads")
        .filter(F.col("reads_est") >= share * F.col("day_reads"))
    )
