"""The operations of this package applied to a folder of tables.

Each job takes the session and the folder that holds ``documents.parquet`` and,
where needed, ``labels.parquet`` and ``benchmark.parquet``, and works on all rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from inkstone.llm import mixing, sharding, simhash, token_counts
from inkstone.llm.decontamination import contaminated
from inkstone.llm.exact_duplicates import exact_duplicates
from inkstone.llm.ngram_model import score_report
from inkstone.llm.quality_classifier import quality_report
from inkstone.llm.quality_rules import rules_report
from inkstone.llm.repeated_passages import removal_report
from inkstone.llm.storage import table
from inkstone.llm.toxicity import toxicity_report


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it is in."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, under the tokenizer in $TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.token_counts(table(spark, folder, "documents"), model)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    return mixing.mixing_report(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a shuffle over 40 shards."""
    return sharding.shard_report(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    return removal_report(table(spark, folder, "documents")).drop("removed")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its place."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic."""
    return toxicity_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is good text."""
    return quality_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, and what the rules measured."""
    return rules_report(table(spark, folder, "documents"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is under a model of the others."""
    return score_report(table(spark, folder, "documents"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, and which one of each group stays."""
    return exact_duplicates(table(spark, folder, "documents"), largest=True)
