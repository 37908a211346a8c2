"""Surrogate keys that do not depend on partitioning.

A global ``row_number()`` would pull every row into one task, and
``monotonically_increasing_id`` alone leaves gaps that change with the
partition count. Instead: sort by the natural key (a range exchange plus a
sort inside each partition), tag each row with its partition and its
position inside the partition, and save that (a checkpoint fixes the
sampled range bounds and cuts the lineage). The per-partition row counts,
one small row per partition, give each partition its starting offset.
The result equals ``base + row_number() OVER (ORDER BY key)`` at any
partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkstone.session import checkpoint_root


def assign_dense_keys(df: DataFrame, natural_key: str, key_name: str, base: int = 0, few: bool = False) -> DataFrame:
    """Add ``key_name`` = ``base`` + rank of ``natural_key`` (unique, binary
    string order) from 1. ``base`` is the largest key already handed out.
    ``few`` says that the caller has counted the rows and one task can sort them,
    which saves the passes over them."""
    if few:
        together = Window.partitionBy(F.col(natural_key).isNull()).orderBy(natural_key)
        return df.withColumn(key_name, F.row_number().over(together) + F.lit(int(base)).cast("long"))
    checkpoint_root(df.sparkSession)
    ordered = (
        df.orderBy(F.col(natural_key).asc())
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ordered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("_part", "_offset")
    )
    offsets = offsets.withColumn("_base", F.lit(int(base)).cast("long"))
    position = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(key_name, (F.col("_base") + F.col("_offset") + position + 1).cast("long"))
        .drop("_part", "_pos", "_offset", "_base")
    )


def max_key(dim: DataFrame, key_name: str) -> int:
    """The largest key of a dimension, 0 when it is empty (one scalar)."""
    return int(dim.agg(F.coalesce(F.max(key_name), F.lit(0))).first()[0])
