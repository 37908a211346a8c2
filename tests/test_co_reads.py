import re

from inkstone.operators.reports import co_read_articles


def test_ties_go_to_the_smaller_id_and_pairs_carry_their_counts(spark):
    opens = [(r, a) for a, readers in {"a10": "xy", "a9": "xy", "b": "xyz", "c": "z", "gone": "xyz"}.items() for r in readers]
    articles = [(a, None if a != "gone" else "2025-01-01", "2025-01-01") for a in ("a10", "a9", "b", "c", "gone", "unread")]
    found = co_read_articles(
        spark.createDataFrame([*opens, *opens, (None, "c")], "reader_id string, article_id string"),
        spark.createDataFrame(articles, "id string, deleted_at string, published_at string"), top=2,
    )
    assert sorted((r.article_id, r["rank"], r.other_id, r.shared_readers, round(r.similarity, 6)) for r in found.collect()) == [
        ("a10", 1, "a9", 2, 1.0), ("a10", 2, "b", 2, 0.666667), ("a9", 1, "a10", 2, 1.0), ("a9", 2, "b", 2, 0.666667),
        ("b", 1, "a10", 2, 0.666667), ("b", 2, "a9", 2, 0.666667), ("c", 1, "b", 1, 0.333333),
    ]
    # Pairs are far more than reads, so no join for the counts may move them once more.
    assert re.search(r"Aggregate \[a#\d+, b#\d+, n_a#\d+, n_b#\d+\]", found._jdf.queryExecution().optimizedPlan().toString())
