"""Quality rules as a cascade that stops at the first rule a text breaks.

The order of rules doesn't change which texts pass, only how much work it takes.
On a sample, each rule is timed and its rejections are counted. Rules then run in
order of rejections per second, so that cheap rules that reject much spare the
costly ones most texts.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkstone.llm.storage import prepare, saved

SPACES = r"[\x20\x09-\x0D]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(word_list: Column, length: int = 8) -> Column:
    """Words in windows of ``length`` words that occur twice or more in the text,
    the first time included."""
    hashes = F.transform(word_list, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        starts = F.when(F.size(h) >= length, F.sequence(F.lit(0), F.size(h) - length)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(h, i + 1, length)))

    def covered(found: Column) -> Column:
        # Equal windows stand together once sorted; their places, sorted again, add
        # the words that the window before has not covered.
        def places(ranked: Column) -> Column:
            def twice(x: Column, i: Column) -> Column:
                before, after = F.get(ranked, i - 1)["window"], F.get(ranked, i + 1)["window"]
                return F.coalesce(x["window"] == before, F.lit(False)) | F.coalesce(x["window"] == after, F.lit(False))

            return F.array_sort(F.transform(F.filter(ranked, twice), lambda x: x["at"]))

        def length_of_union(at: Column) -> Column:
            steps = F.transform(at, lambda p, i: F.least(F.lit(length), F.coalesce(F.get(at, i + 1) - p, F.lit(length))))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

        ranked = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("window"), i.alias("at"))))
        return _let(_let(ranked, places), length_of_union)

    found = _let(hashes, windows)
    # Most texts repeat no window, and counting distinct ones is cheap.
    return _let(found, lambda x: F.when(F.size(F.array_distinct(x)) == F.size(x), F.lit(0).cast("long")).otherwise(covered(x)))


def stuttered_words(word_list: Column) -> Column:
    """Words equal to the word before."""
    return F.size(F.filter(word_list, lambda w, i: (i > 0) & (w == F.get(word_list, i - 1))))


def cascade(docs: DataFrame, rules: Mapping[str, Column], sample_rows: int = 2000) -> Column:
    """The name of the first rule that a row breaks, null if it breaks none.

    Each rule is a condition on columns of ``docs`` that holds for rows to reject;
    null counts as false. Cost and selectivity come from at most ``sample_rows``
    rows. They set the order only: which rows pass is the same in any order.
    """
    prepare(docs.sparkSession)
    sample = saved(docs.limit(sample_rows), "rule-sample")
    worth = {}
    for name, broken in rules.items():
        started = time.perf_counter()
        rejected = sample.select(F.count_if(broken)).first()[0]
        worth[name] = (rejected + 1) / (time.perf_counter() - started)
    verdict = F
    for name in sorted(rules, key=worth.get, reverse=True):
        verdict = verdict.when(rules[name], F.lit(name))
    return verdict if rules else F.lit(None).cast("string")


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A text's words and what the rules look at, one row per row of ``docs``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col), text.alias("text"), words(text).alias("words")).select(
        id_col,
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )


def rules_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the measures ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, ``base_failed`` (too few
    words, or too many in repeated windows), ``kept`` and ``broken_rule``.

    Beside the two base rules, texts are rejected in which symbols make up over 4%
    of the characters, a line repeats an earlier one for every ten words, or over a
    fifth of the words repeat the word before. Null texts have no words and fail. Repeated
    rows get equal results. Other columns are not read.
    """
    found = measured(docs, id_col, text_col)
    rules = {
        "too few words": F.col("n_words") < 20,
        "repeats itself": 100 * F.col("n_repeat_words") > 30 * F.col("n_words"),
        "symbols": 100 * F.col("n_symbols") > 4 * F.col("word_chars"),
        "repeated lines": 10 * F.col("n_dup_lines") > F.col("n_words"),
        "stutter": 5 * stuttered_words(F.col("words")) > F.col("n_words"),
    }
    base = rules["too few words"] | rules["repeats itself"]
    return found.withColumn("broken_rule", cascade(found, rules)).select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), F.col("broken_rule").isNull().alias("kept"), "broken_rule",
    )
