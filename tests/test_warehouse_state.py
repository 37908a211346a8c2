"""What the warehouse keeps between runs: empty tables, cursors, and the
results of feed loads that follow each other."""

import datetime as dt
import os
import time

import pytest

from inkstone.plans.feed import FeedModel, QualityGateError, ingest
from inkstone.plans.loader import ARTICLES_CURSOR, WarehouseLoader
from inkstone.plans.warehouse import scratch_warehouse
from inkstone.sources.tables import Sources
from tests.support import data_root


def test_tables_with_only_empty_writes_read_as_empty(spark):
    wh = scratch_warehouse(spark, "test-empty")
    nothing = spark.createDataFrame([], "id string, day int")
    wh.overwrite_partitions("by_day", nothing, "day")
    wh.insert_new("facts", nothing, "id", "day")
    assert wh.read("by_day").count() == 0 and wh.read("facts").columns == ["id", "day"]
    wh.insert_new("facts", spark.createDataFrame([("a", 1)], "id string, day int"), "id", "day")
    wh.insert_new("facts", spark.createDataFrame([("a", 2), ("b", 1)], "id string, day int"), "id", "day")
    assert sorted((r.id, r.day) for r in wh.read("facts").collect()) == [("a", 1), ("b", 1)]


def test_cursor_does_not_depend_on_the_local_time_zone(spark):
    loader = WarehouseLoader(scratch_warehouse(spark, "test-cursor"), Sources.at(spark, data_root("sf0.001")))
    at = dt.datetime(2025, 6, 1, 5, 30, tzinfo=dt.timezone.utc)
    before = os.environ.get("TZ")
    try:
        os.environ["TZ"] = "Asia/Jakarta"
        time.tzset()
        loader.advance([(*ARTICLES_CURSOR, at)], at)
        assert loader.cursor(*ARTICLES_CURSOR) == at
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()


def test_feed_runs_loaded_one_by_one_end_as_loaded_together(spark):
    sources = Sources.at(spark, data_root("sf0.1"))
    together, apart = scratch_warehouse(spark, "test-feed"), scratch_warehouse(spark, "test-feed")
    whole = FeedModel(sources)
    ingest(whole, together, raise_on_failure=False)
    runs = [r.run_id for r in whole.runs.orderBy("run_start", "run_id").collect()]
    half = len(runs) // 2
    for part in (runs[:half], runs[half:]):
        chosen = spark.createDataFrame([(r,) for r in part], "run_id string")
        ingest(FeedModel(sources, only_runs=chosen), apart, raise_on_failure=False)
    for table in ("authors", "articles", "dq_report", "mart_dq_daily"):
        a, b = together.read(table), apart.read(table)
        stamps = [c for c in a.columns if c.startswith("dw_")]
        a, b = a.drop(*stamps), b.drop(*stamps).select(a.drop(*stamps).columns)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_failing_run_raises_and_loads_nothing(spark):
    sources = Sources.at(spark, data_root("sf0.1"))
    gate = FeedModel(sources).gate.filter("NOT passes").select("run_id").limit(1).collect()
    wh = scratch_warehouse(spark, "test-gate")
    with pytest.raises(QualityGateError):
        ingest(FeedModel(sources, only_runs=spark.createDataFrame(gate, "run_id string")), wh)
    assert wh.read("authors").count() == sources.authors.count()
    assert not wh.has("feed_cursor") and wh.read("dq_report").count() > 0
