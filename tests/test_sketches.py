"""Error bounds of the approximate reports, checked against exact counts.
A tiny counter budget forces the heavy-hitter summary to prune."""

import datetime as dt
import random

from pyspark.sql import functions as F

from inkstone.operators.sketches import approx_duration_quantiles, heavy_articles


def _reads(spark, n=6000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        day = dt.date(2025, 6, 1 + i % 3)
        r = rng.random()
        art = "hot" if r < 0.2 else ("warm" if r < 0.3 else f"a{rng.randrange(400)}")
        rows.append((day, art if i % 97 else None, rng.randrange(1, 500)))
    return spark.createDataFrame(rows, "read_date date, article_id string, read_duration_sec int")


def test_heavy_articles_bounds_with_pruning(spark):
    df = _reads(spark).repartition(4)
    k, share = 20, 0.01
    got = {(r.read_date, r.article_id): (r.reads_est, r.day_reads) for r in heavy_articles(df, share, k).collect()}
    exact = {}
    totals = {}
    for r in df.collect():
        if r.article_id is None:
            continue
        exact[(r.read_date, r.article_id)] = exact.get((r.read_date, r.article_id), 0) + 1
        totals[r.read_date] = totals.get(r.read_date, 0) + 1
    for (day, art), n in exact.items():
        total = totals[day]
        if n >= share * total:
            assert (day, art) in got
        if (day, art) in got:
            est, day_reads = got[(day, art)]
            assert day_reads == total
            assert n <= est <= n + total / (k + 1)


def test_quantile_ranks_within_one_percent(spark):
    df = _reads(spark).withColumn("category", F.lit("c"))
    row = approx_duration_quantiles(df).collect()[0]
    values = sorted(r.read_duration_sec for r in df.collect())
    n = len(values)
    for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        lo = sum(1 for v in values if v < got)
        hi = sum(1 for v in values if v <= got)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
    assert row.reads == n
