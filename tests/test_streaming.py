"""Each stream ends equal to its batch definition, and a restart with the
same checkpoint neither loses nor doubles anything."""


import pandas as pd
from pyspark.sql import functions as F

from inkstone.plans import feed as feed_jobs
from inkstone.plans import readership
from inkstone.plans.warehouse import scratch_warehouse
from inkstone.streaming.articles import change_log_stream_merge
from inkstone.streaming.common import landing_stream, run_until_caught_up
from inkstone.streaming.feed import feed_stream_quality
from inkstone.streaming.reads import category_reads_5min, impression_stream, reading_sessions, trending_articles
from tests.support import assert_same_rows, data_root

ROOT_SCALE = "sf0.01"


def _first_landings(spark, root):
    from inkstone.operators.dedup import earliest_landing
    from inkstone.sources.tables import Sources

    return earliest_landing(Sources.at(spark, root).impressions).toPandas()


def test_impression_stream_equals_batch_facts_and_restarts(spark):
    root = data_root(ROOT_SCALE)
    wh = scratch_warehouse(spark, "test-stream")
    facts = impression_stream(spark, root, wh)
    batch = readership.fact_impression(spark, root)
    assert facts.count() == batch.count()
    ids = set(r[0] for r in facts.select("impression_id").collect())
    assert ids == set(r[0] for r in readership.int_impressions(spark, root)
                      .join(batch.select("impression_id"), "impression_id").select("impression_id").collect())
    again = impression_stream(spark, root, wh)
    assert again.count() == facts.count()
    mart = wh.read("stream_mart_article").drop("dw_created_at", "dw_updated_at")
    expected = readership.mart_article(spark, root).toPandas()
    assert_same_rows(mart.select(*expected.columns), expected)


def test_change_log_stream_equals_batch_merge(spark):
    root = data_root(ROOT_SCALE)
    wh = scratch_warehouse(spark, "test-changes")
    got = change_log_stream_merge(spark, root, wh)
    expected = readership.article_snapshot_merge(spark, root).toPandas()
    assert_same_rows(got, expected)
    assert_same_rows(change_log_stream_merge(spark, root, wh), expected)


def test_feed_stream_equals_run_summary(spark):
    root = data_root("sf0.1")
    got = feed_stream_quality(spark, root)
    assert_same_rows(got, feed_jobs.dq_run_summary(spark, root).toPandas())


def test_trending_matches_brute_force(spark):
    root = data_root(ROOT_SCALE)
    reads = _first_landings(spark, root)
    reads = reads[reads.article_id.notna()]
    rows = []
    for _, r in reads.iterrows():
        t = pd.Timestamp(r.read_at)
        base = t.floor("15min")
        for k in range(4):
            rows.append((base - pd.Timedelta(minutes=15 * k), r.article_id))
    counts = pd.DataFrame(rows, columns=["window_start", "article_id"]).value_counts().reset_index(name="reads")
    counts = counts.sort_values(["window_start", "reads", "article_id"], ascending=[True, False, True])
    counts["rank"] = counts.groupby("window_start").cumcount() + 1
    top = counts[counts["rank"] <= 10]
    top = top.assign(window_end=top.window_start + pd.Timedelta(hours=1))
    expected = top[["window_start", "window_end", "rank", "article_id", "reads"]].reset_index(drop=True)
    assert_same_rows(trending_articles(spark, root), expected)


def test_category_windows_match_brute_force(spark):
    root = data_root(ROOT_SCALE)
    reads = _first_landings(spark, root)
    cats = readership.article_snapshot_merge(spark, root).select("id", "category").toPandas()
    merged = reads.merge(cats.rename(columns={"id": "article_id"}), on="article_id", how="left")
    merged["window_start"] = pd.to_datetime(merged.read_at).dt.floor("5min")
    null = ("no category",)  # a key no string category can equal
    merged["category"] = [(null if v is None or v != v else v) for v in merged["category"].tolist()]
    g = merged.groupby(["window_start", "category"])
    expected = g.agg(reads=("impression_id", "size"), readers=("reader_id", "nunique")).reset_index()
    expected["category"] = [None if v == null else v for v in expected["category"].tolist()]
    assert_same_rows(category_reads_5min(spark, root), expected)


def test_sessions_match_brute_force(spark):
    root = data_root(ROOT_SCALE)
    reads = _first_landings(spark, root)
    reads = reads[reads.reader_id.notna()].sort_values(["reader_id", "read_at", "impression_id"])
    out = []
    for reader, g in reads.groupby("reader_id"):
        cur = None
        for _, r in g.iterrows():
            t = pd.Timestamp(r.read_at)
            if cur is None or t - cur["last"] > pd.Timedelta(minutes=30):
                if cur:
                    out.append(cur)
                cur = {"reader_id": reader, "session_start": t, "last": t, "reads": 0, "arts": set(), "seconds": 0}
            cur["last"] = t
            cur["reads"] += 1
            if isinstance(r.article_id, str):
                cur["arts"].add(r.article_id)
            if pd.notna(r.read_duration_sec) and r.read_duration_sec > 0:
                cur["seconds"] += int(r.read_duration_sec)
        out.append(cur)
    expected = pd.DataFrame(
        [(s["reader_id"], s["session_start"], s["last"], s["reads"], len(s["arts"]), s["seconds"]) for s in out],
        columns=["reader_id", "session_start", "session_end", "reads", "articles", "seconds"],
    )
    assert_same_rows(reading_sessions(spark, root), expected)


def test_all_waiting_files_make_one_micro_batch(spark, tmp_path):
    ids = spark.range(40).select(F.concat(F.lit("im_"), "id").alias("impression_id"))
    ids.repartition(20).write.parquet(f"{tmp_path}/article_impressions.parquet")
    sizes = []
    stream = landing_stream(spark, str(tmp_path), "article_impressions")
    run_until_caught_up(stream, lambda batch, _: sizes.append(batch.count()), scratch_warehouse(spark, "test-backlog"), "backlog")
    assert sizes == [40]
