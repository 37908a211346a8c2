"""A reproducible shuffle of rows into shards.

Rows are numbered in order of their id, and a keyed permutation of the numbers
gives each row its place in the shuffle. The permutation is a Feistel network: it
splits a number into two halves and mixes one into the other, round by round,
which can be undone whatever the mixing is. It permutes a power of four, so a
number that falls outside the rows is permuted again until it is inside (cycle
walking). Shard and slot of a row, and the row of a shard and slot, are thus
computed from the number of rows and the seed alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkstone.llm.storage import prepare, saved, unused
from inkstone.llm.words import mix

ROUNDS = 6


def _network(x: np.ndarray, half: int, seed: int, back: bool) -> np.ndarray:
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    left, right = x >> shift, x & mask
    for r in reversed(range(ROUNDS)) if back else range(ROUNDS):
        key = np.uint64((seed * 0x9E3779B97F4A7C15 + r * 0xD1B54A32D192ED03) % (1 << 64))
        if back:
            left, right = right ^ (mix(left + key) & mask), left
        else:
            left, right = right, left ^ (mix(right + key) & mask)
    return left << shift | right


def permute(numbers: np.ndarray, rows: int, seed: int, back: bool = False) -> np.ndarray:
    """The places of row numbers from 0 to ``rows`` - 1 in the shuffle, or with
    ``back`` the row numbers of places."""
    half = max(1, (max(rows - 1, 1).bit_length() + 1) // 2)
    out = _network(np.asarray(numbers, np.uint64), half, seed, back)
    while len(outside := np.flatnonzero(out >= np.uint64(max(rows, 1)))):
        out[outside] = _network(out[outside], half, seed, back)
    return out


def locate(number: int, rows: int, shards: int, seed: int = 0) -> tuple[int, int]:
    """The shard and slot of one row number."""
    place = int(permute(np.array([number]), rows, seed)[0])
    return place % shards, place // shards


def row_at(shard: int, slot: int, rows: int, shards: int, seed: int = 0) -> int:
    """The number of the row in a shard's slot."""
    return int(permute(np.array([slot * shards + shard]), rows, seed, back=True)[0])


def numbered(df: DataFrame, order: list[str | Column], name: str) -> DataFrame:
    """Add each row's number from 0 in the given order. Rows are sorted in many
    partitions; the number of rows in the partitions before gives each one its
    offset. Rows that tie must be alike for a rerun to number them alike."""
    part, at, offset = (unused(c, df.withColumn(name, F.lit(0))) for c in ("part", "at", "offset"))
    ordered = df.orderBy(*order).withColumns({part: F.spark_partition_id(), at: F.monotonically_increasing_id()})
    ordered = saved(ordered, "ordered")
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy(part).agg(F.count("*").alias("n"), F.min(at).alias("least"))
    offsets = offsets.select(part, (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("least")).alias(offset))
    # One row per partition of the sort, however many rows there are.
    return ordered.join(F.broadcast(offsets), part).withColumn(name, F.col(at) + F.col(offset)).drop(part, at, offset)


def shuffled_into_shards(df: DataFrame, shards: int, order: list[str | Column], seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0, without gaps) to each row.

    Shards differ by one row at most. ``order`` must fix the order of all rows
    but for equal ones. Columns of ``df`` named ``shard`` or ``slot`` are
    replaced. An empty table gives an empty one.
    """
    prepare(df.sparkSession)
    row, spot = unused("row", df), unused("place", df)
    rows_in_order = numbered(df, order, row)
    rows = rows_in_order.count()

    @F.arrow_udf("long")
    def place(numbers: pa.Array) -> pa.Array:
        return pa.array(permute(numbers.to_numpy(zero_copy_only=False), rows, seed).astype(np.int64))

    return (
        rows_in_order.withColumn(spot, place(row))
        .withColumns({"shard": (F.col(spot) % shards).cast("int"), "slot": F.floor(F.col(spot) / shards).cast("long")})
        .drop(row, spot)
    )


def shard_report(docs: DataFrame, shards: int = 40, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``size`` (UTF-8 bytes and 16 for the
    record), ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard``.

    The law is ``rows``: shards hold equally many rows, give or take one.
    ``grown_shard`` is null, as one more shard moves rows between all of them.
    Null texts count as empty and null ids come first. Other columns are not
    read.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    slim = docs.select(
        F.col(id_col),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("_hash"),
    )
    return shuffled_into_shards(slim, shards, [F.col(id_col), "_hash"], seed).select(
        id_col, "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, rows in slot order within each file."""
    # Rows of a shard can fill several tasks; each writes its range of slots.
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
