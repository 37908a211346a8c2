"""Recommendations never repeat a read article and fill ten places whenever
ten unread articles exist, even for a reader who has read almost all."""

from collections import Counter

import numpy as np
import pyarrow as pa

from inkstone.operators.models import _best_unread, recommend_unread


def test_unread_top_k(spark):
    articles = [f"a{i:02d}" for i in range(40)]
    rows = []
    for r in range(30):
        for j in range(3 + r % 5):
            rows.append((f"r{r}", articles[(r * 7 + j * 3) % 40], 1 + j % 2))
    rows += [("greedy", a, 1) for a in articles[:35]]  # has read 35 of 40
    rows += [("fan", a, 1) for a in articles[:5]]
    interactions = spark.createDataFrame(rows, "reader_id string, article_id string, weight long")
    active = spark.createDataFrame([("greedy",), ("fan",), ("r1",), ("r2",)], "reader_id string")
    recs = recommend_unread(interactions, active, k=10).collect()
    read = {(r, a) for r, a, _ in rows}
    assert not any((x.reader_id, x.article_id) in read for x in recs)
    per = Counter(x.reader_id for x in recs)
    assert per["greedy"] == 5 and per["fan"] == 10 and per["r1"] == 10 and per["r2"] == 10
    for reader in per:
        ranks = sorted(x.rank for x in recs if x.reader_id == reader)
        assert ranks == list(range(1, per[reader] + 1))


def test_best_articles_batch_by_batch():
    pick = np.random.default_rng(5)
    users, items = pick.normal(size=(1500, 4)).astype("f4"), pick.normal(size=(900, 4)).astype("f4")
    items *= pick.exponential(size=(900, 1)).astype("f4")
    read = [pick.choice(900, n, replace=False).tolist() for n in pick.choice([1, 5, 895], 1500, p=[0.5, 0.4, 0.1])]
    order = np.argsort(-np.linalg.norm(items, axis=1))
    rows = [(u, None, users[u].tolist(), read[u]) for u in range(1500)] + [(None, int(i), items[i].tolist(), None) for i in order]
    schema = pa.schema({"_u": pa.int32(), "_i": pa.int32(), "features": pa.list_(pa.float32()), "_read": pa.list_(pa.int32())})
    table = pa.table(dict(zip(schema.names, map(list, zip(*rows)))), schema=schema)
    found = pa.Table.from_batches(_best_unread(10)(iter(table.to_batches(max_chunksize=70)))).to_pandas()
    scores = users @ items.T
    for u in range(1500):
        scores[u, read[u]] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :10]
    wanted = [(u, place + 1, i) for u in range(1500) for place, i in enumerate(best[u]) if scores[u, i] > -np.inf]
    assert list(found[["_u", "rank", "_i"]].itertuples(index=False, name=None)) == wanted


def test_readers_and_articles_are_not_joined_pair_by_pair(spark):
    rows = [(f"r{i % 20}", f"a{i % 33}", 1) for i in range(200)]
    interactions = spark.createDataFrame(rows, "reader_id string, article_id string, weight long")
    plan = recommend_unread(interactions, interactions.select("reader_id"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Cross" not in plan and "Join Inner\n" not in plan
