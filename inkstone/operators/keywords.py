"""Words that tell one article from all others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}]+"


def word_counts(articles: DataFrame) -> DataFrame:
    """How often each word stands in each article: ``id``, ``word``, ``occurrences``.

    Equal words of an article follow each other once sorted, so a row is counted on its
    own; a table of the words of all articles in a task would outgrow its memory.
    """
    texts = F.array(*(F.coalesce(F.lower(c), F.lit("")) for c in ("title", "content")))
    words = F.flatten(F.transform(texts, lambda t: F.regexp_extract_all(t, F.lit(WORD), F.lit(0))))
    placed = F.transform(F.col("words"), lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    first = F.filter(placed, lambda p: (p["at"] == 0) | (p["word"] != F.get("words", p["at"] - 1)))
    upto = lambda i: F.coalesce(F.get("first", i + 1)["at"], F.size("words"))
    counts = F.transform(F.col("first"), lambda p, i: F.struct(p["word"].alias("word"), (upto(i) - p["at"]).cast("long").alias("occurrences")))
    sorted_words = articles.select("id", F.array_sort(words).alias("words"))
    return sorted_words.select("id", "words", first.alias("first")).select("id", F.inline(counts))


def keywords(articles: DataFrame, most: int = 10) -> DataFrame:
    """Up to ``most`` words per article (``id``, ``title``, ``content``; no id
    twice), best first.

    A word is a longest run of letters and digits, in lower case. Its score is how often
    it stands in the article times ln(articles / articles that hold it). Words that
    every article holds score nothing and are left out; equal scores go by the word.
    """
    # Written once: the counts below and the articles' own rows both start from it.
    counted = word_counts(articles).checkpoint(eager=True)
    total = counted.select("id").distinct().count()
    held = counted.groupBy("word").agg(F.count("*").alias("articles")).where(F.col("articles") < total)
    scored = counted.join(held, "word").withColumn("score", F.col("occurrences") * F.log(F.lit(float(total)) / F.col("articles")))
    # Rounding makes equal scores of different factors equal.
    best = Window.partitionBy("id").orderBy(F.round("score", 10).desc(), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select(F.col("id").alias("article_id"), "rank", "word", "occurrences", "articles", "score")
