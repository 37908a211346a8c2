"""The daily readership mart and its incremental refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkstone.functions import count_true, date_key, rounded_ratio

MART_KEYS = [
    "read_date",
    "category",
    "author_province",
    "reader_province",
    "device_class",
    "platform",
    "membership_type",
]

MART_COLUMNS = [
    "read_date",
    "read_date_key",
    "category",
    "author_province",
    "reader_province",
    "device_class",
    "platform",
    "membership_type",
    "total_reads",
    "unique_articles",
    "unique_readers",
    "avg_read_duration_sec",
    "completed_reads",
    "completion_rate",
]


def readership_mart(reads: DataFrame) -> DataFrame:
    """Aggregate fact rows (with article category, the read's author
    province, the reader's province and membership) per day and six
    attributes. NULL is its own group.

    Ratios are computed once from exact sums and counts: the average is over
    non-NULL durations (zeros count), rounded half away from zero to two
    places; the completion rate to four. Distinct counts cannot be summed,
    so a day is always recomputed whole from its facts.

    Distinct ids are counted by marking the first of each in sorted groups. All
    steps need the rows grouped alike, so each read is shuffled once, where two
    ``count_distinct`` would shuffle three rows for it, twice.
    """

    def first(id_col: str) -> Column:
        before = F.lag(id_col).over(Window.partitionBy(*MART_KEYS).orderBy(F.col(id_col).asc_nulls_first()))
        return F.col(id_col).isNotNull() & ~F.col(id_col).eqNullSafe(before)

    marked = reads.withColumn("_new_article", first("article_id")).withColumn("_new_reader", first("reader_id"))
    agg = marked.groupBy(*MART_KEYS).agg(
        F.count(F.lit(1)).alias("total_reads"),
        F.count_if("_new_article").alias("unique_articles"),
        F.count_if("_new_reader").alias("unique_readers"),
        F.sum("read_duration_sec").alias("_duration_sum"),
        F.count("read_duration_sec").alias("_duration_n"),
        count_true(F.col("is_completed")).alias("completed_reads"),
    )
    return agg.select(
        "read_date",
        date_key(F.col("read_date")).alias("read_date_key"),
        *MART_KEYS[1:],
        "total_reads",
        "unique_articles",
        "unique_readers",
        rounded_ratio(F.col("_duration_sum"), F.col("_duration_n"), 2, 10).alias("avg_read_duration_sec"),
        "completed_reads",
        rounded_ratio(F.col("completed_reads"), F.col("total_reads"), 4, 6).alias("completion_rate"),
    )


def affected_read_dates(batch: DataFrame) -> DataFrame:
    """Distinct read dates of a batch of reads: the mart days to refresh."""
    return batch.select("read_date").filter(F.col("read_date").isNotNull()).distinct()
