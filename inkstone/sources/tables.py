"""Readers for the source tables, each with its declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from inkstone.session import configure
from inkstone.sources.schemas import SOURCE_SCHEMAS


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table stored as Parquet at ``{root}/{name}.parquet``.

    The schema is declared, never inferred, so a scan reads only the
    columns and row groups a query needs (pruning and filter pushdown).
    """
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Sources:
    """Lazy handles on the publisher's source tables under one folder."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Sources":
        configure(spark)
        return cls(spark, root)

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.root, name)

    def export(self, name: str) -> DataFrame:
        """A table with the columns its files have, which may lack some."""
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    @property
    def authors(self) -> DataFrame:
        return self.table("authors")

    @property
    def readers(self) -> DataFrame:
        return self.table("readers")

    @property
    def articles(self) -> DataFrame:
        return self.table("articles")

    @property
    def article_changes(self) -> DataFrame:
        return self.table("article_changes")

    @property
    def impressions(self) -> DataFrame:
        return self.table("article_impressions")

    @property
    def article_deleted(self) -> DataFrame:
        return self.table("article_deleted")

    @property
    def live_article_ids(self) -> DataFrame:
        return self.table("live_article_ids")

    @property
    def feed_pages(self) -> DataFrame:
        return self.table("feed_pages")

    @property
    def app_reads(self) -> DataFrame:
        return self.table("app_reads")
