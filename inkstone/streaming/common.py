"""Shared pieces of the streaming loads.

Each stream reads a landing table with its declared schema and hands every
micro-batch to a function that writes idempotently: insert-only tables
keyed by the natural key, and derived tables recomputed for the partitions
the micro-batch touched. Progress lives in the query's checkpoint, so a
restart resumes after the last committed micro-batch and a replayed
micro-batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inkstone.plans.warehouse import Warehouse
from inkstone.session import configure
from inkstone.sources.schemas import SOURCE_SCHEMAS

BUCKETS = 64


def landing_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A source table read as a stream of its files (``{root}/{name}.parquet``
    as a file or a folder of files, and files landing next to it).

    All files that wait make one micro-batch. Each micro-batch rewrites what it
    touches, which may be everything, so cutting a backlog into pieces would make the
    work grow with its square."""
    configure(spark)
    schema: StructType = SOURCE_SCHEMAS[name]
    return spark.readStream.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet*")


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None], warehouse: Warehouse, name: str) -> None:
    """Process everything available now, micro-batch by micro-batch, and stop.
    What a micro-batch writes appears at once. Starting again with the same
    warehouse resumes where it ended."""

    def in_one_commit(batch: DataFrame, epoch_id: int) -> None:
        with warehouse.transaction():
            handle(batch, epoch_id)

    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(in_one_commit)
        .option("checkpointLocation", f"{warehouse.root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def bucket_of(col: str, buckets: int = BUCKETS) -> F.Column:
    """A stable hash bucket of a key, used to rewrite only the slices of a
    keyed table that a micro-batch touched."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")
