"""Dense surrogate keys do not depend on partitioning; the hourly replay
equals a plain loop over the schedule."""

import datetime as dt

import pyarrow.parquet as pq

from inkstone.operators.keys import assign_dense_keys
from inkstone.plans import loads
from tests.support import data_root


def test_dense_keys_same_at_any_partition_count(spark):
    ids = [f"id{(i * 7919) % 1000:04d}" for i in range(1000)] + ["", "Z", "a", "é"]
    expected = {v: i + 1 for i, v in enumerate(sorted(set(ids), key=lambda s: s.encode("utf-8")))}
    for parts in (1, 3, 17):
        df = spark.createDataFrame([(v,) for v in set(ids)], "k string").repartition(parts)
        got = {r.k: r.key for r in assign_dense_keys(df, "k", "key", base=0).collect()}
        assert got == expected
    base = {r.k: r.key for r in assign_dense_keys(spark.createDataFrame([("b",), ("a",)], "k string"), "k", "key",
                                                  base=41).collect()}
    assert base == {"a": 42, "b": 43}


def test_hourly_replay_matches_loop(spark):
    root = data_root("sf0.01")
    rows = pq.read_table(f"{root}/article_impressions.parquet").to_pylist()
    first = {}
    for r in sorted(rows, key=lambda r: (r["landed_at"], r["device_type"] is not None, r["device_type"] or "")):
        first.setdefault(r["impression_id"], r)
    utc = dt.timezone.utc
    t0 = dt.datetime(2025, 6, 1, tzinfo=utc)
    t_end = dt.datetime(2025, 6, 8, tzinfo=utc)
    cursor, loaded_at = t0, {}
    for h in range(1, 169):
        now = t0 + dt.timedelta(hours=h)
        batch = [r for r in first.values() if r["landed_at"] < now and r["read_at"] > cursor]
        for r in batch:
            loaded_at.setdefault(r["impression_id"], now)
        if batch:
            cursor = now
    expected = {}
    for iid, r in first.items():
        if not (t0 <= r["landed_at"] < t_end):
            continue
        row = expected.setdefault(r["read_date"], [0, 0, 0])
        if iid in loaded_at:
            row[0] += 1
            row[2] += r["read_at"] > loaded_at[iid]
        else:
            row[1] += 1
    got = {r.read_date: [r.loaded, r.lost, r.loaded_future] for r in loads.hourly_increments(spark, root).collect()}
    assert got == expected
