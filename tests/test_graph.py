"""The transition edges and the random-walk rank agree with a plain Python
computation (sorted sequences per reader, dense power iteration)."""

import datetime as dt

from inkstone.operators.graph import author_transitions, random_walk_rank


def _reads(spark):
    t0 = dt.datetime(2025, 6, 1, 23, 50)
    rows = []
    plan = {
        "r1": ["a", "b", "b", "c", "a"],
        "r2": ["c", "c", "a"],
        "r3": ["b"],
        "hot": ["a", "b"] * 40,  # one busy reader, crossing many hour slices
    }
    i = 0
    for reader, authors in plan.items():
        for j, a in enumerate(authors):
            rows.append((reader, t0 + dt.timedelta(minutes=7 * j), f"i{i:04d}", a))
            i += 1
    # two reads at the same instant: ordered by impression id
    rows.append(("r3", t0 + dt.timedelta(minutes=7), "i9998", "d"))
    rows.append(("r3", t0 + dt.timedelta(minutes=7), "i9999", "a"))
    return spark.createDataFrame(rows, "reader_id string, read_at timestamp, impression_id string, author_id string")


def _expected_edges(rows):
    by = {}
    for r in sorted(rows, key=lambda r: (r.reader_id, r.read_at, r.impression_id)):
        by.setdefault(r.reader_id, []).append(r.author_id)
    edges = {}
    for seq in by.values():
        for x, y in zip(seq, seq[1:]):
            if x != y:
                edges[(x, y)] = edges.get((x, y), 0) + 1
    return edges


def test_edges_and_rank(spark):
    reads = _reads(spark)
    expected = _expected_edges(reads.collect())
    got = {(r.src, r.dst): r.w for r in author_transitions(reads).collect()}
    assert got == expected

    nodes = spark.createDataFrame([(a,) for a in "abcde"], "author_id string")
    names = list("abcde")
    n = len(names)
    out = {a: sum(w for (s, _), w in expected.items() if s == a) for a in names}
    score = {a: 1 / n for a in names}
    for _ in range(500):
        dangling = sum(score[a] for a in names if out[a] == 0)
        new = {a: 0.15 / n + 0.85 * dangling / n for a in names}
        for (s, d), w in expected.items():
            new[d] += 0.85 * score[s] * w / out[s]
        score = new
    ranked = {r.author_id: r.score for r in random_walk_rank(nodes, author_transitions(reads)).collect()}
    assert abs(sum(ranked.values()) - 1) < 1e-9
    for a in names:
        assert abs(ranked[a] - score[a]) < 1e-8
