"""Near-copy pairs agree with an all-pairs Jaccard computation over built
texts: exact copies, near copies, short texts, an empty text and unrelated
texts."""

import itertools
import random

from inkstone.operators.similarity import near_duplicates, shingle_set


def _texts():
    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choice(vocab) for _ in range(120)) for _ in range(8)]
    rows = []
    for i, b in enumerate(base):
        rows.append((f"a{i}", b))
        rows.append((f"b{i}", b + " extra words here"))
        rows.append((f"c{i}", b.upper()))  # same words, other case
    rows.append(("d0", "Two words"))
    rows.append(("d1", "two words"))
    rows.append(("e0", ""))
    rows.append(("e1", None))
    rows.append(("f0", " ".join(rng.choice(vocab) for _ in range(60))))
    return rows


def test_near_duplicates_match_all_pairs(spark):
    rows = _texts()
    df = spark.createDataFrame(rows, "id string, text string")
    got = {(r.id_a, r.id_b): r.similarity for r in near_duplicates(df).collect()}
    sets = {i: set(shingle_set(t)) for i, t in rows}
    expected = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.7:
                expected[(a, b)] = j
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-12
    assert ("d0", "d1") in got


def test_workers_get_small_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    near_duplicates(spark.createDataFrame([("a", "some text")], "id string, text string"))
    assert int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= 1000
