"""Loads of missed hours in one pass, and loads that stop half-way."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from inkstone.plans.loader import WarehouseLoader
from inkstone.plans.schedule import DEFAULT_SCHEDULE
from inkstone.plans.warehouse import Warehouse, scratch_warehouse
from inkstone.sources.schemas import SOURCE_SCHEMAS
from inkstone.sources.tables import Sources

START = DEFAULT_SCHEDULE.increment_cursor


def at(hours):
    return START + dt.timedelta(hours=hours)


def article(id_, hours, category, author="w1", captured=None):
    row = {"id": id_, "title": f"{id_} at {hours}", "content": "two words", "category": category, "author_id": author}
    row |= {"created_at": at(hours), "updated_at": at(hours), "published_at": at(hours), "slug": str(hours)}
    return row if captured is None else row | {"captured_at": at(captured)}


def read(id_, article_id, made, landed, reader="r1", author="w1"):
    row = {"impression_id": id_, "article_id": article_id, "reader_id": reader, "author_id": author, "device_type": "mobile"}
    return row | {"read_date": at(made).date(), "read_at": at(made), "landed_at": at(landed), "read_duration_sec": 30}


# Made up for the test: an article changes category while it is read, reads land
# before their article, late or dated ahead, and an hour brings nothing.
TABLES = {
    "authors": [{"author_id": "w1", "updated_at": at(-99)}, {"author_id": "w2", "updated_at": at(-99)}],
    "readers": [{"reader_id": "r1", "updated_at": at(-99)}, {"reader_id": "r2", "updated_at": at(-99)}],
    "articles": [article("old", -50, "news"), article("odd", -50, None, "nobody")],
    "article_changes": [
        article("old", 0.5, "woman", captured=1),
        article("old", 3.2, "bisnis", captured=4),
        article("old", 3.4, "mom", captured=4),
        article("new", 2.5, "tekno-sains", captured=3),
        article("new", 3.5, "otomotif", captured=4),
        article("odd", 1.5, "news", "nobody", captured=2),
        article("b", 0.7, "news", captured=1),
        article("a", 3.7, "news", "nobody", captured=4),
    ],
    "article_impressions": [
        read("before", "old", -30, -29),
        read("unknown", "new", -30, -29),
        read("first", "old", 0.2, 0.3),
        read("early", "new", 1.1, 1.2),
        read("ahead", "new", 30, 1.3),
        read("late", "old", 0.1, 3.1),
        read("again", "old", 0.2, 3.3),
        read("good", "new", 3.3, 3.4, "r2", "w2"),
        read("nobody", "old", 3.4, 3.5, "r9"),
        read("odd", "odd", 3.6, 3.7),
    ],
    "live_article_ids": [{"id": "old", "listed_at": at(9)}],
}


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("sources"))
    for name, rows in TABLES.items():
        schema = SOURCE_SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{root}/{name}.parquet")
    return Sources.at(spark, root)


def contents(loader):
    """All tables but those of the last batch, without the times and ids of loads."""
    found = {}
    for name in ("int_articles", "dim_article", "fact_article_activity", "int_impressions", "fact_article_impression",
                 "rejected_reads", "mart_article", "dim_reader", "raw_articles"):
        rows = loader.wh.read(name)
        kept = [c for c in rows.columns if not c.startswith(("dw_", "_"))]
        found[name] = sorted(map(str, rows.select(*sorted(kept)).collect()))
    return found | {"cursors": sorted(map(str, loader.cursors().drop("updated_at").collect()))}


def test_missed_hours_in_one_pass_end_as_hour_by_hour(spark, sources):
    apart = WarehouseLoader(scratch_warehouse(spark, "test-hours"), sources)
    together = WarehouseLoader(scratch_warehouse(spark, "test-missed"), sources)
    apart.backfill()
    together.backfill()
    for hour in range(1, 6):
        apart.increment(now=at(hour))
    together.catch_up(START, 5)
    assert contents(together) == contents(apart)
    facts = {r[0] for r in apart.wh.read("fact_article_impression").select("impression_id").collect()}
    assert facts == {"before", "first", "ahead", "good"}
    # "early" was read before its article was loaded; "late" landed behind the cursor.
    assert {r[0] for r in apart.wh.read("rejected_reads").select("impression_id").collect()} == {"unknown", "early", "nobody", "odd"}

    tried = {r.impression_id: (r.loaded, r.reasons) for r in apart.retry_rejected().collect()}
    no = {"nobody": (False, ["unknown_reader"]), "odd": (False, ["unknown_article"])}
    assert tried == {"unknown": (True, []), "early": (True, []), **no}
    assert apart.wh.read("fact_article_impression").count() == apart.mart().agg(F.sum("total_reads")).first()[0] == 6
    assert not any(r.loaded for r in apart.retry_rejected().collect())


def test_a_load_that_stops_leaves_the_tables_as_they_were(spark, sources, monkeypatch):
    clean = WarehouseLoader(scratch_warehouse(spark, "test-clean"), sources)
    clean.backfill()
    stopped = WarehouseLoader(scratch_warehouse(spark, "test-stopped"), sources)
    stopped.backfill()
    before = contents(stopped)

    write = Warehouse._write
    for name in ("dim_article", "fact_article_impression", "mart_article", "etl_watermark"):
        def fail(self, table, *args, name=name):
            if table == name:
                raise OSError("the disk is gone")
            return write(self, table, *args)

        monkeypatch.setattr(Warehouse, "_write", fail)
        with pytest.raises(OSError):
            stopped.increment(now=at(4))
        monkeypatch.setattr(Warehouse, "_write", write)
        assert contents(stopped) == before
    # Another session sees the same, and a rerun ends like a run that never stopped.
    again = WarehouseLoader(Warehouse(spark, stopped.wh.root), sources)
    again.increment(now=at(4))
    clean.increment(now=at(4))
    assert contents(again) == contents(clean)

    monkeypatch.setattr(Warehouse, "_write", lambda self, t, *a: fail(self, t, *a, name="fact_article_activity"))
    with pytest.raises(OSError):
        again.delete_sync()
    monkeypatch.setattr(Warehouse, "_write", write)
    assert {r.article_id for r in again.delete_sync().collect()} == {"new", "b"}
    assert again.wh.read("fact_article_activity").where("is_deleted").count() == 2
    assert {r.id for r in again.wh.read("delete_log").collect()} == {"new", "b"}


def test_a_merge_rewrites_only_the_buckets_it_touches(spark):
    wh = Warehouse(spark, scratch_warehouse(spark, "test-buckets").root, rows_per_bucket=100)
    wh.replace("numbers", spark.range(2000).select(F.col("id").cast("string").alias("key"), F.lit(0).alias("value")))
    change = spark.createDataFrame([("7",), ("1500",)], "key string")

    def raise_values(rows):
        return rows.join(change.withColumn("more", F.lit(1)), "key", "left").select("key", F.expr("value + coalesce(more, 0)").alias("value"))

    wh.merge("numbers", change, "key", raise_values)
    before = wh.table("numbers").parts
    wh.merge("numbers", change, "key", raise_values)
    after = wh.table("numbers").parts
    assert len(after) >= 16 and sum(before[p] != after[p] for p in after) <= 2
    assert wh.read("numbers").count() == 2000
    assert {r.key for r in wh.read("numbers").where("value = 2").collect()} == {"7", "1500"}
