"""Saved intermediate tables and Arrow batch sizes shared by the jobs."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkstone.session import configure, scratch_dir


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings of these jobs: the library's own, and small Arrow
    batches, so that a batch of long texts stays within a worker's memory."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark


def saved(df: DataFrame, purpose: str, *folders: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back, with a folder
    for each value of the columns ``folders``.

    The table outlives lost executors, cuts the lineage, and gives the
    planner measured sizes to choose joins by.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path, partitionBy=list(folders) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def fold(id_col: str, parts: int) -> Column:
    """The fold of a row, from the CRC-32 of its id written as text. A null id
    counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % parts


def sampled(texts: DataFrame, rows: int, among: DataFrame | None = None, most_bytes: int | None = None) -> DataFrame:
    """At most ``rows`` rows of ``texts``, chosen by a hash of their ``id``, of those
    ``among`` some ids or of all. Ids are chosen first, so that only chosen texts are
    moved; null ids never are. The choice ends where texts add up to ``most_bytes``; a
    text that is larger than that alone is passed over."""
    ids = texts.where("id is not null").select("id", F.octet_length("text").alias("bytes"))
    if most_bytes is not None:
        ids = ids.where(F.col("bytes") <= most_bytes)
    if among is not None:
        ids = ids.join(among, "id", "left_semi")
    chosen = ids.orderBy(F.xxhash64("id"), "id").limit(rows)
    if most_bytes is not None:
        # One window over at most ``rows`` ids.
        total = F.sum("bytes").over(Window.orderBy(F.xxhash64("id"), "id"))
        chosen = chosen.withColumn("total", total).where(F.col("total") <= most_bytes)
    return texts.join(F.broadcast(chosen.select("id").distinct()), "id", "left_semi").limit(rows)


def unused(name: str, *tables: DataFrame) -> str:
    """A column name like ``name`` that none of the tables has, in any case."""
    taken = {c.lower() for t in tables for c in t.columns}
    while name.lower() in taken:
        name += "_"
    return name


def utf8(text_col: str) -> Column:
    """A text's bytes; null counts as empty."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def pieces(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of whole rows of about ``max_bytes`` of one
    binary column, so that work per run needs a bounded amount of memory. A
    single longer text makes a run of its own."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if total and total + (size or 0) > max_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size or 0
        if start < len(sizes):
            yield batch.slice(start)
