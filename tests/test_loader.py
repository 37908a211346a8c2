"""Warehouse loads: a replayed increment changes nothing, a second delete
sync marks nothing, an empty source id list is refused, and a rerun of
chosen months equals one clean backfill."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from inkstone.plans.loader import ARTICLES_CURSOR, IMPRESSIONS_CURSOR, EmptySourceError, WarehouseLoader
from inkstone.plans.model import ReadershipModel
from inkstone.plans.schedule import DEFAULT_SCHEDULE
from inkstone.plans.warehouse import scratch_warehouse
from inkstone.sources.tables import Sources
from tests.support import assert_same_rows, data_root

ROOT = "sf0.01"


def _counts(wh):
    names = ["raw_articles", "raw_article_impressions", "dim_article", "fact_article_activity", "fact_article_impression"]
    return {n: wh.read(n).count() for n in names}


@pytest.fixture(scope="module")
def loaded(spark):
    loader = WarehouseLoader(scratch_warehouse(spark, "test-loads"), Sources.at(spark, data_root(ROOT)))
    loader.backfill()
    return loader


def test_backfill_hands_over_its_end(loaded):
    end = DEFAULT_SCHEDULE.backfill_end
    assert loaded.cursor(*ARTICLES_CURSOR) == end
    assert loaded.cursor(*IMPRESSIONS_CURSOR) == end


def test_increment_replay_changes_nothing(loaded):
    now = DEFAULT_SCHEDULE.increment_now
    loaded.increment(now=now)
    first = _counts(loaded.wh)
    mart = loaded.mart().toPandas()
    assert loaded.cursor(*IMPRESSIONS_CURSOR) == now
    # Run the same batch again with the cursors it started from.
    loaded.advance([(*ARTICLES_CURSOR, DEFAULT_SCHEDULE.backfill_end),
                    (*IMPRESSIONS_CURSOR, DEFAULT_SCHEDULE.backfill_end)], now)
    loaded.increment(now=now)
    assert _counts(loaded.wh) == first
    assert_same_rows(loaded.mart(), mart)
    facts = loaded.wh.read("fact_article_impression")
    assert facts.count() == facts.select("impression_id").distinct().count()


def test_empty_batch_leaves_cursors(loaded):
    before = (loaded.cursor(*ARTICLES_CURSOR), loaded.cursor(*IMPRESSIONS_CURSOR))
    loaded.increment(now=before[0])
    assert (loaded.cursor(*ARTICLES_CURSOR), loaded.cursor(*IMPRESSIONS_CURSOR)) == before


def test_delete_sync_twice(loaded):
    keys_before = {r.article_id: r.article_key for r in loaded.wh.read("dim_article").collect()}
    first = loaded.delete_sync()
    marked = first.count()
    assert marked > 0
    dim = loaded.wh.read("dim_article")
    assert {r.article_id: r.article_key for r in dim.collect()} == keys_before
    gone = [r.article_id for r in first.collect()]
    assert dim.filter(F.col("article_id").isin(gone) & ~F.col("is_deleted")).count() == 0
    facts = loaded.wh.read("fact_article_activity")
    assert facts.filter(F.col("article_id").isin(gone) & ~F.col("is_deleted")).count() == 0
    assert loaded.delete_sync().count() == 0


def test_empty_source_is_refused(spark, tmp_path):
    root = data_root(ROOT)
    empty = str(tmp_path)
    for name in ["authors", "readers", "articles", "article_changes", "article_impressions"]:
        Sources.at(spark, root).table(name).limit(0).write.parquet(f"{empty}/{name}.parquet")
    Sources.at(spark, root).live_article_ids.limit(0).write.parquet(f"{empty}/live_article_ids.parquet")
    loader = WarehouseLoader(scratch_warehouse(spark, "test-empty"), Sources.at(spark, empty))
    loader.seed_current(ReadershipModel(Sources.at(spark, root)), dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc))
    with pytest.raises(EmptySourceError):
        loader.delete_sync()


def test_month_rerun_equals_clean_backfill(spark):
    src = Sources.at(spark, data_root(ROOT))
    clean = WarehouseLoader(scratch_warehouse(spark, "test-clean"), src)
    clean.backfill()
    rerun = WarehouseLoader(scratch_warehouse(spark, "test-rerun"), src)
    rerun.backfill(months=["202504"])
    rerun.backfill()
    rerun.backfill(months=["202504", "202505"])
    assert _counts(rerun.wh) == _counts(clean.wh)
    assert_same_rows(rerun.mart(), clean.mart().toPandas())
