import math
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from inkstone.llm import toxicity
from inkstone.llm.ngram_model import filter_slice, fit, probabilities, read, read_levels, score_report
from inkstone.llm.quality_classifier import quality_report
from inkstone.llm.quality_rules import cascade, rules_report
from inkstone.llm.toxicity import toxicity_report, without_toxic
from inkstone.session import checkpoint_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fold(doc, parts):
    return zlib.crc32(("" if doc is None else str(doc)).encode()) % parts


def prose(pick, n):
    return " ".join(pick.choice(["the", "of", "and"]) if pick.random() < 0.4 else "".join(pick.choices("aeioubcdfglmnprst", k=pick.randint(3, 8))) for _ in range(n))


@pytest.mark.parametrize("frequent", [1 << 20, 50, 0])
def test_base_score_is_exact_and_the_model_better(documents, odd_rows, frequent):
    pick = random.Random(6)
    rows = list(odd_rows)
    passages = [prose(pick, 40) for _ in range(10)]
    rows += [(100 + i, prose(pick, 60) + " " + pick.choice(passages)) for i in range(300)]
    tokens = [(t or "").encode().lower().split() + [None] for _, t in rows]
    counts = Counter(t for (d, _), w in zip(rows, tokens) if fold(d, 10) for t in w)
    n, scale = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    expected = Counter((d, fold(d, 10) == 0, len(w), sum(t in counts for t in w), n, round(sum(math.log10((counts[t] + 0.1) / scale) for t in w), 6)) for (d, _), w in zip(rows, tokens))
    found = score_report(documents(rows), frequent=frequent).collect()
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    held = [r for r in found if r.held_out and r.n_tokens > 50]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)
    assert all(r.score <= 0 and r.score > r.base_score - 0.5 for r in found)


def mixture_by_hand(rows):
    """Log10 probability per row, from exact counts of all words and pairs."""
    tokens = [(t or "").encode().lower().split() + [None] for _, t in rows]
    words = Counter(t for (d, _), w in zip(rows, tokens) if fold(d, 10) for t in w)
    pairs = Counter(p for (d, _), w in zip(rows, tokens) if fold(d, 10) for p in zip([None, *w], w))
    scale = sum(words.values()) + 0.1 * (len(words) + 1)
    out = []
    for w in tokens:
        logs = [sum(math.log10(a * pairs[b, t] / max(words[b], 1) + (1 - a) * (words[t] + 0.1) / scale) for b, t in zip([None, *w], w)) for a in (0, 0.2, 0.8)]
        out.append(max(logs) + math.log10(sum(10 ** (x - max(logs)) for x in logs) / 3))
    return out


def test_pairs_seen_once_in_training_count(documents):
    pick = random.Random(16)
    held, seen = [i for i in range(900) if fold(i, 10) == 0], [i for i in range(900) if fold(i, 10)]
    rows = [(i, prose(pick, 60)) for i in seen]
    rows += [(i, text) for i, (_, text) in zip(held, rows)]  # each shares its text with one row
    found = {r.doc_id: r.score for r in score_report(documents(rows)).collect()}
    for (doc, _), score in zip(rows, mixture_by_hand(rows)):
        assert found[doc] == pytest.approx(score, rel=0.05)


@pytest.mark.parametrize("frequent", [1 << 20, 50])
def test_scores_hold_when_the_filter_takes_several_passes(documents, odd_rows, frequent):
    pick = random.Random(17)
    rows = [*odd_rows, *((100 + i, prose(pick, 60)) for i in range(400))]
    found = score_report(documents(rows), frequent=frequent, slice_bytes=20_000).collect()
    expected = mixture_by_hand(rows)
    assert sorted(r.doc_id or 0 for r in found) == sorted(d or 0 for d, _ in rows)
    scores = {r.doc_id: r.score for r in found}
    for (doc, _), score in zip(rows[len(odd_rows) :], expected[len(odd_rows) :]):
        assert scores[doc] == pytest.approx(score, rel=0.05)


def test_a_large_filter_needs_no_saved_texts_or_questions(spark, documents):
    pick = random.Random(18)
    words = prose(pick, 2000).split()
    rows = [(i, " ".join(pick.choices(words, k=500))) for i in range(300)]
    scratch = Path(checkpoint_root(spark))
    before = set(scratch.iterdir())
    assert score_report(documents(rows), slice_bytes=200_000).count() == len(rows)
    saved = sum(f.stat().st_size for made in set(scratch.iterdir()) - before for f in made.rglob("*") if f.is_file())
    assert 0 < saved < sum(len(text) for _, text in rows) / 4


@pytest.mark.parametrize("frequent", [1 << 20, 50])
def test_next_words_share_one_probability(spark, frequent):
    pick = random.Random(19)
    words = sorted({"".join(pick.choices("aeioubcdfglmnprst", k=6)) for _ in range(20_000)})
    # Every word once, and one between all of them.
    texts = [" often ".join(words[i : i + 50]) for i in range(0, len(words), 50)]
    fitted = fit(spark.createDataFrame([(t.encode(),) for t in texts], "text binary"), frequent)
    held = filter_slice(fitted.filter, *fitted.cuts, fitted.cuts[-1], fitted.probes)
    sums = {}
    for word in ["often", "unknown", *words[5::1000]]:
        asked = read(pa.array([f"{word} {after}".encode() for after in [*words, "often", "another"]] + [word.encode()], pa.binary()), fitted.model)
        _, mixtures = probabilities(asked, read_levels(held, asked.hashes), fitted.model)
        sums[word] = max(p[1::3].sum() for p in mixtures)
    # A rare word may have a single stray follower, but few have one.
    assert max(sums.pop("often"), sums.pop("unknown")) < 1.01
    assert sum(sums.values()) / len(sums) < 1.15


def test_scores_of_an_empty_table(documents):
    assert score_report(documents([])).count() == 0


@pytest.fixture(scope="module")
def labelled(spark, documents):
    # Made up for the test: insults with spellings of their own, and junk text.
    pick = random.Random(8)
    rows, labels = [], []
    for i in range(900):
        text, toxic, good = prose(pick, 60).split(), i % 5 == 0, i % 4 != 0
        if toxic:
            for _ in range(3):
                text[pick.randrange(60)] = pick.choice(["", "you"]) + "blockhead" + pick.choice(["", "s", "ed", "x", "zz"])
        if not good:
            text = [w + pick.choice(["###", "$$$", "%%%"]) for w in text]
        rows.append((1000 + i, " ".join(text)))
        if i % 3:
            labels.append((1000 + i, int(good), int(toxic)))
    labels += [(1, None, None), (None, 1, 0)]
    return rows, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), {r[0]: r for r in labels}


def share_right(found, truth, column):
    held = [r for r in found if r.held_out and truth.get(r.doc_id, (None,) * 3)[column] is not None]
    assert len(held) > 50
    return sum(r.predicted == truth[r.doc_id][column] for r in held) / len(held)


def test_toxicity_of_held_out_texts(documents, odd_rows, labelled):
    rows, labels, truth = labelled
    docs = documents([*odd_rows, *rows])
    found = toxicity_report(docs, labels).collect()
    assert len(found) == len(rows) + len(odd_rows)
    assert all(0 <= r.score <= 1 and r.held_out == (fold(r.doc_id, 5) == 0) for r in found)
    assert share_right(found, truth, 2) > 0.95
    left = without_toxic(docs, labels)
    assert left.columns == docs.columns and {r.score for r in left.collect()} == {0.5}
    assert left.count() == sum(not r.predicted for r in found)


def test_toxicity_is_learned_outside_the_driver(documents, labelled, monkeypatch):
    rows, labels, _ = labelled
    driver, train = os.getpid(), toxicity.train

    def watched(texts, toxic):
        assert len(texts) and os.getpid() != driver
        return train(texts, toxic)

    monkeypatch.setattr(toxicity, "train", watched)
    assert toxicity_report(documents(rows), labels).count() == len(rows)


def test_toxicity_is_learned_from_long_texts_too(documents):
    # Made up for the test: an insult somewhere in several hundred harmless words.
    pick = random.Random(18)
    rows = [(i, prose(pick, 700).split()) for i in range(300)]
    for i, text in rows[::2]:
        for _ in range(4):
            text[pick.randrange(700)] = "blockhead" + pick.choice(["", "s", "ed"])
    docs = documents([(i, " ".join(text)) for i, text in rows])
    labels = docs.selectExpr("doc_id", "int(doc_id % 2 = 0) AS toxic")
    held = [r for r in toxicity_report(docs, labels).collect() if r.held_out]
    assert sum(r.predicted == (r.doc_id % 2 == 0) for r in held) > 0.9 * len(held)


def test_quality_of_held_out_texts(documents, odd_rows, labelled):
    rows, labels, truth = labelled
    found = quality_report(documents([*odd_rows, *rows]), labels).collect()
    assert len(found) == len(rows) + len(odd_rows)
    assert all(0 <= r.score <= 1 for r in found)
    assert share_right(found, truth, 1) > 0.95


def test_classifiers_without_labels_or_rows(spark, documents, odd_rows):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for report in (toxicity_report, quality_report):
        assert report(documents(odd_rows), none).count() == len(odd_rows)
        assert report(documents([]), none).count() == 0


def measures_by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    seen, lines = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            lines += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    again = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(again)


def test_rules_measure_what_they_say(documents, odd_rows):
    pick = random.Random(9)
    rows = list(odd_rows)
    for i in range(200):
        words = pick.choices(["a", "b", "#c", "é|", "北京"], k=pick.randint(0, 60))
        rows.append((100 + i, "".join(w + pick.choice([" ", " ", "\n", "\n\n", "\t"]) for w in words)))
    rows += [(500 + i, prose(pick, 100)) for i in range(20)]
    found = rules_report(documents(rows)).collect()
    expected = Counter((d, *measures_by_hand(t)) for d, t in rows)
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == expected
    for r in found:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.kept and r.base_failed)
        assert r.kept == (r.broken_rule is None)
    assert all(r.kept for r in found if (r.doc_id or 0) >= 500)
    assert rules_report(documents([])).count() == 0


def test_cascade_names_a_broken_rule_in_any_order(spark):
    df = spark.range(100)
    rules = {"even": F.col("id") % 2 == 0, "small": F.col("id") < 10, "unknown": F.lit(None).cast("boolean")}
    for r in df.withColumn("broken", cascade(df, rules)).collect():
        fits = {n for n, broken in (("even", r.id % 2 == 0), ("small", r.id < 10)) if broken}
        assert r.broken in fits if fits else r.broken is None
