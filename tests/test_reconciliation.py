from inkstone.plans.loader import WarehouseLoader
from inkstone.plans.warehouse import scratch_warehouse
from inkstone.sources.tables import Sources
from tests.support import data_root, duck


def test_reconciled_warehouse_agrees_with_the_source(spark):
    root = data_root("sf0.001")
    loader = WarehouseLoader(scratch_warehouse(spark, "reconciled"), Sources.at(spark, root))
    loader.backfill()
    before = {r.article_id: r for r in loader.wh.read("dim_article").collect()}
    found = {r.article_id: r for r in loader.reconcile().collect()}
    after = {r.article_id: r for r in loader.wh.read("dim_article").collect()}
    facts = {r.article_id: r for r in loader.wh.read("fact_article_activity").collect()}

    con = duck(root)
    live = {i for i, in con.sql("SELECT id FROM live_article_ids").fetchall()}
    newest = con.sql("""
        SELECT id, arg_max(title, (updated_at, src)), arg_max(coalesce(author_id, ''), (updated_at, src))
        FROM (SELECT id, title, author_id, updated_at, 0 AS src FROM articles
              UNION ALL SELECT id, title, author_id, updated_at, 1 FROM article_changes) GROUP BY id""").fetchall()
    authors = {a for a, in con.sql("SELECT author_id FROM authors").fetchall()}
    titles = {i: t for i, t, _ in newest if i in live}
    missing = {i for i, _, a in newest if i in live and a in authors and i not in before}
    vanished = {i for i, r in before.items() if not r.is_deleted and i not in live}
    assert {i for i, r in found.items() if r.finding == "missing"} == missing
    assert {i for i, r in found.items() if r.finding == "vanished"} == vanished
    assert {i for i, r in found.items() if "title" in r.columns} == {i for i, t in titles.items() if i in before and before[i].title != t}
    assert missing and vanished and len(after) == len(before) + len(missing)
    assert all(after[i].title == t for i, t in titles.items() if i in after)
    assert all(after[i].article_key == r.article_key for i, r in before.items())
    assert len({r.article_key for r in after.values()}) == len(after) == len(facts)
    assert all((facts[i].activity_key, facts[i].is_deleted) == (r.article_key, r.is_deleted) for i, r in after.items())
    assert all(after[i].is_deleted for i in vanished)
    assert loader.reconcile().count() == 0
