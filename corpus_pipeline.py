"""From raw documents to a shuffled training corpus.

Toxic documents go, then near duplicates but one of each group, then documents
that hold a benchmark item. The rest is mixed to the sources' target weights, by
repeating or leaving out documents, and dealt to shards in random order.

Each stage takes the session, the documents the stage before has left and the
folder of the other tables. All stages but the last return documents with the
columns they came with; the last adds ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.llm.decontamination import without_contaminated
from inkstone.llm.mixing import mixed
from inkstone.llm.sharding import shuffled_into_shards
from inkstone.llm.simhash import without_near_duplicates
from inkstone.llm.storage import saved, table
from inkstone.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_toxic(docs, table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_contaminated(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixed(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return shuffled_into_shards(docs, 40, [F.col("doc_id"), F.xxhash64(*docs.columns)])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents. What a stage returns is written
    before the next one starts, so a lost executor costs one stage at most."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
