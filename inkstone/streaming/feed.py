"""Quality checks of feed pages as they are saved.

Pages are remembered once per (run, page); each micro-batch recomputes the
summary and report rows of the runs it touched and of the run after each
(whose cursor is the touched run's start), overwriting only those runs'
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkstone.operators import quality as QO
from inkstone.plans.feed import FeedModel
from inkstone.plans.warehouse import Warehouse, scratch_warehouse
from inkstone.sources.tables import Sources
from inkstone.streaming.common import landing_stream, run_until_caught_up


class FeedQualityStream:
    def __init__(self, spark: SparkSession, root: str, warehouse: Warehouse):
        self.wh = warehouse
        self.sources = Sources.at(spark, root)

    def handle(self, batch: DataFrame, epoch_id: int) -> None:
        pages = batch.dropDuplicates(["run_id", "page_no"]).withColumn(
            "_page", F.concat_ws("/", F.col("run_id"), F.col("page_no").cast("string"))
        )
        self.wh.insert_new("pages_seen", pages, "_page", "run_id", return_rows=False)
        seen = self.wh.read("pages_seen").drop("_page")
        model = FeedModel(self.sources, pages=seen)
        runs = model.runs
        nxt = F.lead("run_id").over(Window.orderBy("run_start", "run_id"))
        touched = batch.select("run_id").distinct()
        affected = (
            runs.withColumn("_next", nxt)
            .join(touched, "run_id", "left_semi")
            .select(F.explode(F.array("run_id", "_next")).alias("run_id"))
            .filter(F.col("run_id").isNotNull())
            .distinct()
            .checkpoint(eager=True)
        )
        scoped = FeedModel(self.sources, pages=seen, only_runs=affected)
        summary = scoped.summary.join(F.broadcast(affected), "run_id", "left_semi")
        self.wh.overwrite_partitions("feed_run_summary", summary, "run_id")
        report = (
            scoped.flagged.filter(F.col("id").isNotNull())
            .select(F.col("id").alias("article_id"), F.col("run_start").alias("scraped_at"), "run_id", "dq_ok",
                    *QO.FLAGS)
        )
        self.wh.overwrite_partitions("feed_dq_report", report, "run_id")

    def summary(self) -> DataFrame:
        cols = ["run_id", "total", "passed", "failed", "failure_rate"] + [f[len("dq_"):] for f in QO.FLAGS]
        return self.wh.read("feed_run_summary").select(*cols)


def feed_stream_quality(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or scratch_warehouse(spark, "feed-stream")
    job = FeedQualityStream(spark, root, wh)
    run_until_caught_up(landing_stream(spark, root, "feed_pages"), job.handle, wh,
                        "feed_stream_quality")
    return job.summary()
