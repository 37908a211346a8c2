"""The change log read as a stream and merged into the current articles.

The current table is stored in hash buckets of the article id; each
micro-batch is reduced to one row per id, merged with the buckets it
touches (the newer write wins by the same order as the batch merge), and
only those buckets are rewritten. Merging is a maximum under a fixed order,
so replaying a micro-batch, or a write arriving after a newer one, changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.operators.dedup import first_per_key
from inkstone.plans.warehouse import Warehouse, scratch_warehouse
from inkstone.sources.schemas import ARTICLE_COLUMNS
from inkstone.sources.tables import Sources
from inkstone.streaming.common import bucket_of, landing_stream, run_until_caught_up

def newest_first() -> list[F.Column]:
    """The order in which one write of an article beats another."""
    return [
        F.col("updated_at").desc_nulls_last(),
        F.col("_from_log").desc(),
        F.col("_captured_at").desc_nulls_last(),
        F.col("title").desc_nulls_last(),
    ]


class ChangeLogMerge:
    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse

    def seed(self, articles: DataFrame) -> None:
        """Start from the snapshot (only when the table does not exist)."""
        if self.wh.has("current_articles"):
            return
        snap = articles.select(*ARTICLE_COLUMNS).withColumns(
            {"_from_log": F.lit(0), "_captured_at": F.lit(None).cast("timestamp"), "_bucket": bucket_of("id")}
        )
        self.wh.overwrite_partitions("current_articles", first_per_key(snap, ["id"], newest_first()), "_bucket")

    def handle(self, batch: DataFrame, epoch_id: int) -> None:
        writes = batch.select(
            *ARTICLE_COLUMNS, F.lit(1).alias("_from_log"), F.col("captured_at").alias("_captured_at")
        ).withColumn("_bucket", bucket_of("id"))
        reduced = first_per_key(writes, ["id"], newest_first()).checkpoint(eager=True)
        touched = reduced.select("_bucket").distinct()
        current = self.wh.read("current_articles", [r[0] for r in touched.collect()])
        merged = first_per_key(current.unionByName(reduced), ["id"], newest_first())
        self.wh.overwrite_partitions("current_articles", merged, "_bucket")

    def current(self) -> DataFrame:
        return self.wh.read("current_articles").select(*ARTICLE_COLUMNS)


def change_log_stream_merge(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Keep the current articles up to date from the change log stream."""
    wh = warehouse or scratch_warehouse(spark, "change-log")
    job = ChangeLogMerge(wh)
    job.seed(Sources.at(spark, root).articles)
    run_until_caught_up(landing_stream(spark, root, "article_changes"), job.handle, wh,
                        "change_log_stream_merge")
    return job.current()
