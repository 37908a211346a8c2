import math

from inkstone.operators.keywords import keywords, word_counts


def ranked(spark, rows):
    found = keywords(spark.createDataFrame(rows, "id string, title string, content string"), 3).collect()
    return sorted((r.article_id, r.rank, r.word, r.occurrences, r.articles, round(r.score, 9)) for r in found)


def test_rare_words_of_an_article_rank_first(spark):
    rows = [("a", "Tea, tea!", "the Tea​garden"), ("b", "the 北京 road", None), ("c", "the", "road"), ("d", "...", None)]
    one, two = round(math.log(3), 9), round(math.log(1.5), 9)
    expected = [("a", 1, "tea", 3, 1, round(3 * math.log(3), 9)), ("a", 2, "garden", 1, 1, one), ("b", 1, "北京", 1, 1, one), ("b", 2, "road", 1, 2, two), ("c", 1, "road", 1, 2, two)]
    assert ranked(spark, rows) == expected
    # Case and the choice of punctuation change nothing.
    assert ranked(spark, [(i, t.upper().replace(",", ";"), c and c.upper()) for i, t, c in rows]) == expected
    assert ranked(spark, []) == []


def test_words_are_counted_article_by_article(spark):
    rows = [("a", "b a B", "a b c"), ("d", "", None), ("e", "x", "")]
    counts = word_counts(spark.createDataFrame(rows, "id string, title string, content string"))
    assert sorted(map(tuple, counts.collect())) == [("a", "a", 2), ("a", "b", 3), ("a", "c", 1), ("e", "x", 1)]
    assert "Aggregate" not in counts._jdf.queryExecution().executedPlan().toString()
