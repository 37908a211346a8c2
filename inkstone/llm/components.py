"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstone.llm.storage import saved


def _outward(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to its smallest neighbour or itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _inward(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(least.hint("merge"), "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node that links lead to.

    ``links`` has columns ``a`` and ``b`` of one orderable type, in any
    direction; links of a node to itself are ignored. A node without links gets
    no row. Each round ties every node to a smaller one nearby, by aggregates
    and joins alone, until the graph is one star per component; the number of
    rounds grows with the logarithm of the longest path. Saved links take far less room
    in files than in memory, so no join may broadcast them through the driver.
    """
    links = saved(links.where("a <> b").select("a", "b").distinct(), "links")
    before = None
    while True:
        mark = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before or not mark[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = mark
        links = saved(_inward(_outward(links)), "links")
