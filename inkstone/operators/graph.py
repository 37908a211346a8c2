"""Reading transitions between authors and a random-walk rank over them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def previous_in_sequence(
    rows: DataFrame, by: str, order: list[str], value: str, slice_col: F.Column
) -> DataFrame:
    """Add ``prev_<value>``: the value of the previous row of the same
    ``by`` key in ``order``.

    One key may hold a large share of all rows, so no window spans a key's
    whole history. Rows are ordered inside (key, slice) windows; each
    slice's first and last values (a few rows per key and slice) are chained
    by a second window; the first row of each slice then takes the last
    value of the key's previous slice.
    """
    sliced = rows.withColumn("_slice", slice_col)
    w = Window.partitionBy(by, "_slice").orderBy(*order)
    seq = F.struct(*[F.col(c) for c in order])
    local = sliced.withColumn("_prev", F.lag(value).over(w)).withColumn("_pos", F.row_number().over(w))
    ends = sliced.groupBy(by, "_slice").agg(F.max_by(F.col(value), seq).alias("_last"))
    chain = Window.partitionBy(by).orderBy("_slice")
    carried = ends.withColumn("_carry", F.lag("_last").over(chain)).select(by, "_slice", "_carry")
    joined = local.join(carried, [by, "_slice"], "left")
    prev = F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_prev"))
    return joined.withColumn(f"prev_{value}", prev).drop("_slice", "_prev", "_pos", "_carry")


def author_transitions(reads: DataFrame) -> DataFrame:
    """Weighted edges ``src -> dst``: per reader, reads in (read_at,
    impression_id) order, one unit per consecutive pair with different
    authors."""
    seq = previous_in_sequence(
        reads.select("reader_id", "read_at", "impression_id", "author_id"),
        "reader_id",
        ["read_at", "impression_id"],
        "author_id",
        F.date_trunc("hour", F.col("read_at")),
    )
    moves = seq.filter(F.col("prev_author_id").isNotNull() & (F.col("prev_author_id") != F.col("author_id")))
    return moves.groupBy(F.col("prev_author_id").alias("src"), F.col("author_id").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )


def random_walk_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_iter: int = 300
) -> DataFrame:
    """Stationary scores of the walk that follows an out-edge in proportion
    to its weight with probability ``damping`` (a node without out-edges
    jumps uniformly) and otherwise jumps to a uniform node; scores sum to 1.

    Power iteration as joins over one row per node. Each step's scores are
    checkpointed, so every plan has only two saved inputs (the links and the
    previous scores); one aggregate per step returns the two scalars the
    driver needs: the L1 change and the new dangling mass.
    """
    ids = nodes.select(F.col("author_id").alias("node")).distinct().checkpoint(eager=True)
    n = ids.count()
    if n == 0:
        return ids.select(F.col("node").alias("author_id"), F.lit(0.0).alias("score"))
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint(eager=True)
    has_out = out.select(F.col("src").alias("node"), F.lit(True).alias("_has_out"))
    scores = (
        ids.join(has_out, "node", "left")
        .select("node", F.col("_has_out").isNull().alias("_dangling"), F.lit(1.0 / n).alias("score"))
        .checkpoint(eager=True)
    )
    dangling = scores.agg(F.coalesce(F.sum(F.when(F.col("_dangling"), F.col("score"))), F.lit(0.0))).first()[0]
    for step in range(1, max_iter + 1):
        flow = (
            links.join(scores.select(F.col("node").alias("src"), "score"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("score") * F.col("p")).alias("_in"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = (
            scores.select("node", "_dangling", F.col("score").alias("_old"))
            .join(flow, "node", "left")
            .select("node", "_dangling", "_old",
                    (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("score"))
            .checkpoint(eager=True)
        )
        change, dangling = new.agg(
            F.sum(F.abs(F.col("score") - F.col("_old"))),
            F.coalesce(F.sum(F.when(F.col("_dangling"), F.col("score"))), F.lit(0.0)),
        ).first()
        scores = new.select("node", "_dangling", "score")
        if change < tol:
            log.info("random-walk rank converged after %d steps", step)
            break
    return scores.select(F.col("node").alias("author_id"), "score")
