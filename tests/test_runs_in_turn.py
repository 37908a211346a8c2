"""Loads that follow each other: feed runs from a stored cursor, and the mart
after an increment that changed articles."""

import datetime as dt
import json
from types import SimpleNamespace

from inkstone.plans.feed import feed_ingest_outcome, load_run, load_runs
from inkstone.plans.loader import WarehouseLoader
from inkstone.plans.schedule import DEFAULT_SCHEDULE
from inkstone.plans.warehouse import scratch_warehouse
from inkstone.sources.tables import Sources
from tests.support import data_root


def test_one_pass_leaves_the_tables_of_runs_in_turn(spark):
    # Made up for the test: the second run fails the gate, the fourth has no stories, and
    # the third and fifth reach back to times before earlier runs.
    told = {"r1": [(1, 9, "x"), (2, 8, "y")], "r2": [(4, 10, None), (5, 10, "x")], "r3": [(1, 11, "z"), (6, 10, "y"), (7, 8, "x"), (8, 11, "x")],
            "r4": [], "r5": [(9, 13, "w"), (2, 12, "y"), (6, 11, "v")]}
    pages = []
    for at, (run, stories) in enumerate(told.items(), 10):
        edges = [{"story": {"id": f"s{i}", "title": f"{run} {i}", "leadText": "text", "publishedAt": f"2025-06-01T{hour:02}:30:00Z",
                            "author": {"id": author, "name": f"{author} in {run}"}}} for i, hour, author in stories]
        pages.append((run, 0, dt.datetime(2025, 6, 1, at, tzinfo=dt.timezone.utc), json.dumps({"data": {"FindAllActiveHeadlines": {"edges": edges}}})))
    tables = Sources.at(spark, data_root("sf0.001"))
    saved = spark.createDataFrame(pages, "run_id string, page_no int, scraped_at timestamp, body string")
    src = SimpleNamespace(spark=spark, feed_pages=saved, authors=tables.authors, articles=tables.articles)
    at_once, in_turn = scratch_warehouse(spark, "test-at-once"), scratch_warehouse(spark, "test-in-turn")
    load_runs(src, at_once)
    assert at_once._number == 1  # commits, however many runs there are
    starts = src.feed_pages.groupBy("run_id").agg({"scraped_at": "min"}).collect()
    for run_id, _ in sorted(starts, key=lambda r: (r[1], r[0])):
        load_run(src, in_turn, run_id)
    for name in ("feed_outcomes", "feed_cursor", "authors", "articles", "dq_report", "mart_dq_daily", "rejected_stories"):
        columns = sorted(in_turn.read(name).columns)
        one, other = (sorted(map(str, wh.read(name).select(*columns).collect())) for wh in (at_once, in_turn))
        assert one == other, name
    assert {r.run_id: (r.stories, r.passes) for r in at_once.read("feed_outcomes").collect()} == {"r1": (2, True), "r2": (2, False), "r3": (2, True), "r4": (0, True), "r5": (2, True)}


def test_mart_after_changed_attributes_equals_a_new_one(spark):
    loader = WarehouseLoader(scratch_warehouse(spark, "test-attributes"), Sources.at(spark, data_root("sf0.001")))
    now = DEFAULT_SCHEDULE.increment_now
    loader.backfill()
    before = loader.mart_attributes()
    loader.increment()
    assert loader.refresh_changed_attributes(before, now) > 0
    assert loader.refresh_changed_attributes(loader.mart_attributes(), now) == 0
    refreshed = sorted(map(str, loader.mart().collect()))
    loader.refresh_mart(None, now)
    assert refreshed == sorted(map(str, loader.mart().collect()))
