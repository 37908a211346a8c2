"""The warehouse model derived from the source tables in one build.

``ReadershipModel`` wires the operators together lazily: every property is a
DataFrame plan over the sources, so a report pays only for the joins and
columns it uses (Catalyst prunes the rest down to the Parquet scans).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstone.operators.articles import enrich_articles, latest_article_versions
from inkstone.operators.dimensions import (
    article_dimension,
    articles_of_known_authors,
    articles_of_unknown_authors,
    author_attributes,
    author_dimension,
    keyed_articles,
    reader_attributes,
    reader_dimension,
)
from inkstone.operators.facts import activity_facts, impression_facts, known_reads, rejected_reads
from inkstone.operators.impressions import intermediate_impressions
from inkstone.sources.tables import Sources


class ReadershipModel:
    """Every warehouse layer of a full build over one set of source tables."""

    def __init__(self, sources: Sources):
        self.sources = sources
        self.spark = sources.spark

    # -- intermediate layer -------------------------------------------------
    @cached_property
    def current_articles(self) -> DataFrame:
        return latest_article_versions(self.sources.articles, self.sources.article_changes)

    @cached_property
    def int_articles(self) -> DataFrame:
        return enrich_articles(self.current_articles)

    @cached_property
    def int_impressions(self) -> DataFrame:
        return intermediate_impressions(self.sources.impressions)

    # -- people ---------------------------------------------------------------
    @cached_property
    def authors(self) -> DataFrame:
        """One enriched row per author id (natural keys only)."""
        return author_attributes(self.sources.authors)

    @cached_property
    def readers(self) -> DataFrame:
        return reader_attributes(self.sources.readers)

    @cached_property
    def dim_author(self) -> DataFrame:
        return author_dimension(self.sources.authors)

    @cached_property
    def dim_reader(self) -> DataFrame:
        return reader_dimension(self.sources.readers)

    # -- articles -------------------------------------------------------------
    @cached_property
    def kept_articles(self) -> DataFrame:
        """Intermediate articles of known authors, keyed by ``article_id``."""
        kept = articles_of_known_authors(self.int_articles, self.authors.select("author_id"))
        return kept.withColumnRenamed("id", "article_id")

    @cached_property
    def dropped_articles(self) -> DataFrame:
        return articles_of_unknown_authors(self.int_articles, self.authors.select("author_id"))

    @cached_property
    def keyed_articles(self) -> DataFrame:
        return keyed_articles(self.int_articles, self.dim_author)

    @cached_property
    def dim_article(self) -> DataFrame:
        return article_dimension(self.keyed_articles)

    @cached_property
    def fact_activity(self) -> DataFrame:
        return activity_facts(self.keyed_articles)

    # -- reads ----------------------------------------------------------------
    @cached_property
    def fact_impression(self) -> DataFrame:
        return impression_facts(self.int_impressions, self.dim_article, self.dim_reader, self.dim_author)

    @cached_property
    def rejected_impressions(self) -> DataFrame:
        return rejected_reads(
            self.int_impressions,
            self.kept_articles.select("article_id"),
            self.readers.select("reader_id"),
            self.authors.select("author_id"),
        )

    def reads(
        self,
        article_cols: Sequence[str] = (),
        reader_cols: Sequence[str] = (),
        author_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Fact rows with natural keys: reads whose article, reader and own
        author are known, with the requested attributes of each. Equal to
        fact_impression row for row, without building surrogate keys."""
        return known_reads(
            self.int_impressions,
            self.kept_articles.select("article_id", *article_cols),
            self.readers.select("reader_id", *reader_cols),
            self.authors.select("author_id", *author_cols),
        )

    def mart_reads(self) -> DataFrame:
        """Fact rows with the six mart attributes."""
        return self.reads(["category"], ["reader_province", "membership_type"], ["author_province"])


def model_at(spark, root: str) -> ReadershipModel:
    return ReadershipModel(Sources.at(spark, root))


def active_flag(df: DataFrame) -> DataFrame:
    """Rows whose ``is_deleted`` is false; a NULL flag is not active either."""
    return df.filter(F.col("is_deleted") == F.lit(False))
