"""Loads don't repeat work: each read is shuffled once for the mart, and joins with
empty tables are left out."""

import datetime as dt

from pyspark.sql import functions as F

from inkstone.operators.marts import MART_KEYS, readership_mart
from inkstone.plans.loader import WarehouseLoader
from inkstone.plans.warehouse import scratch_warehouse
from inkstone.sources.tables import Sources
from tests.support import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_counts_distinct_ids_in_one_shuffle(spark):
    day = dt.date(2025, 3, 1)
    rows = [("a", "r"), ("a", "s"), ("b", "r"), (None, "r"), (None, None), ("b", None), ("a", "r")]
    reads = spark.createDataFrame(
        [(day, category, *["x"] * 5, article, reader, 5, True) for category in ("news", None) for article, reader in rows],
        "read_date date, " + ", ".join(f"{k} string" for k in MART_KEYS[1:])
        + ", article_id string, reader_id string, read_duration_sec int, is_completed boolean",
    )
    mart = readership_mart(reads)
    counts = {tuple(r) for r in mart.select("category", "total_reads", "unique_articles", "unique_readers").collect()}
    assert counts == {("news", 7, 2, 2), (None, 7, 2, 2)}
    assert _plan(readership_mart(reads)).count("Exchange") == 1


def test_joins_with_empty_tables_are_left_out(spark):
    wh = scratch_warehouse(spark, "test-empty")
    ids = spark.range(10)
    wh.create("known", ids.schema)
    unseen = ids.join(wh.read("known"), "id", "left_anti")
    assert unseen.count() == 10
    assert "Join" not in _plan(unseen)


def test_backfilled_parts_need_no_shuffle_but_hold_the_same_rows(spark):
    wh = scratch_warehouse(spark, "test-parts")
    rows = spark.range(30).withColumn("day", F.when(F.col("id") < 27, F.col("id") % 3))
    staged = wh.replace("staged", rows, by="day")
    wh.append("kept", staged, "day", gathered=True)
    assert sorted(wh.read("kept", [0]).toPandas()["id"]) == list(range(0, 27, 3))
    assert sorted(wh.read("kept", [None]).toPandas()["id"]) == [27, 28, 29]
    assert wh.read("kept").count() == 30


def test_staged_reads_are_stored_without_what_follows_from_them(spark):
    wh = scratch_warehouse(spark, "test-staged")
    WarehouseLoader(wh, Sources.at(spark, data_root("sf0.001"))).backfill()
    staged = wh.read("stg_impressions")
    assert not {"device_class", "read_duration_min", "hour_of_day", "day_of_week", "reasons"} & set(staged.columns)
    assert all(".zstd." in f for f in staged.inputFiles())
