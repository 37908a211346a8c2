"""Mixing document sources to target weights by repeating documents.

Each source has a target number of words. The repetition rate of a source is its
target over its size. A document is taken ``floor(rate)`` times, and once more
with a probability equal to the rest of the rate, drawn from a hash of the
document, so that a rerun takes the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkstone.llm.storage import prepare, saved

WORDS = r"[^\x20\x09-\x0D]+"


def _draw(key: Column, seed: Column) -> Column:
    """A number from 0 up to 1, fixed by the key and the seed."""
    return F.shiftrightunsigned(F.xxhash64(key, seed), 11) / float(1 << 53)


def _key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(id_col, text_col)


def targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of one row per source and its ``source_size``.

    Sources in code point order, null last, have the weights in turn, repeating.
    Together they get ``share`` times all words, by weight, but none gets more
    than ``most`` times its size; what is over goes to the others by weight. The
    result is one level of words per weight, below which no source is full.
    The windows see one row per source, not the documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    filled_first = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled_first.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum(F.col("source_size")).over(everything) * share - F.coalesce(F.sum("full").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    ranked = (
        sources.withColumn("weight", weight)
        .withColumn("full", F.col("source_size") * float(most))
        .withColumn("level", left / weight_left)
        .withColumn("place", F.row_number().over(filled_first))
    )
    open_place = F.when(F.col("full") > F.col("level") * F.col("weight"), F.col("place"))
    level = F.min_by("level", open_place).over(everything)
    return ranked.withColumn("target", F.coalesce(F.least(F.col("full"), level * F.col("weight")), "full")).select(*sources.columns, "target")


def mixing_plan(sizes: DataFrame, weights: Sequence[float], share: float, most: float, seeds: int = 16) -> DataFrame:
    """One row per source: ``source_size``, ``target``, ``times`` (whole copies),
    ``chance`` (of one more) and ``seed``.

    ``sizes`` has a row per document with ``source``, ``size`` and ``key``. A few
    long documents can move a source away from its target by chance, so of
    ``seeds`` seeds each source gets the one whose draws come nearest to it.
    """
    plan = targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    rate = F.coalesce(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size")), F.lit(0.0))
    plan = saved(plan.withColumn("times", F.floor(rate).cast("int")).withColumn("chance", rate - F.floor(rate)), "mixing-targets")
    drawn = sizes.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source")).select("p.*", "d.size", "d.key")
    taken = [F.sum(F.when(_draw(F.col("key"), F.lit(s)) < F.col("chance"), F.col("size")).otherwise(0)) for s in range(seeds)]
    misses = F.array(*(F.struct(F.abs(t - F.first("chance") * F.first("source_size")).alias("miss"), F.lit(s).alias("seed")) for s, t in enumerate(taken)))
    best = drawn.groupBy("source").agg(F.array_min(misses)["seed"].alias("seed"))
    return saved(plan.alias("p").join(best.alias("b"), F.expr("p.source <=> b.source")).select("p.*", "b.seed"), "mixing-plan")


def _copies() -> Column:
    return F.col("times") + (_draw(F.col("key"), F.col("seed")) < F.col("chance")).cast("int")


def _sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORDS)), F.lit(0)).cast("long")
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), _key(id_col, text_col).alias("key"))


def mixing_report(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per row of ``docs``: its id, ``size`` in words, the ``source_size``
    and ``target`` of its source, and ``taken``, the words the mix takes from it,
    repeats counted.

    Null texts have no words and take none. Documents without a source form a
    source of their own, the last in order. Repeated rows are drawn alike. Other
    columns are not read.
    """
    prepare(docs.sparkSession)
    sizes = saved(_sizes(docs, id_col, text_col, source_col), "document-sizes")
    plan = mixing_plan(sizes, weights, share, most)
    return (
        sizes.alias("d")
        .join(plan.alias("p"), F.expr("d.source <=> p.source"))
        .select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * _copies()).alias("taken"))
    )


def mixed(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it: some repeated,
    some left out. The columns stay as they are. Same rules as
    :func:`mixing_report`."""
    prepare(docs.sparkSession)
    plan = mixing_plan(saved(_sizes(docs, id_col, text_col, source_col), "document-sizes"), weights, share, most)
    plan = plan.select("source", F.struct("times", "chance", "seed").alias("rate"))
    rate = F.col("p.rate")
    again = _draw(_key(f"d.{id_col}", f"d.{text_col}"), rate["seed"]) < rate["chance"]
    copies = F.array_repeat(F.lit(0), rate["times"] + again.cast("int"))
    joined = docs.alias("d").join(plan.alias("p"), F.col(f"d.{source_col}").eqNullSafe(F.col("p.source")))
    return joined.select(F.struct("d.*").alias("row"), F.explode(copies)).select("row.*")
