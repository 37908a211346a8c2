import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from inkstone.llm.decontamination import contaminated, without_contaminated
from inkstone.llm.repeated_passages import removal_report


def removal_by_hand(rows, length):
    texts = [(t or "").encode().split() for _, t in rows]
    seen = Counter(tuple(w[i : i + length]) for w in texts for i in range(len(w) - length + 1))
    out = []
    for (doc, _), words in zip(rows, texts):
        gone = set()
        for i in range(len(words) - length + 1):
            if seen[tuple(words[i : i + length])] > 1:
                gone.update(range(i, i + length))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((str(doc), len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("length, run", [(35, 8), (10, 3), (9, 8)])
def test_removal_matches_counting_every_window(documents, odd_rows, length, run):
    pick = random.Random(length)
    words = [f"w{i}" for i in range(50)]
    shared = [pick.choices(words, k=k) for k in (9, 10, 34, 35, 60)]
    rows = list(odd_rows)
    for i in range(60):
        text = pick.choices(words, k=pick.randint(0, 120))
        at = pick.randint(0, len(text))
        rows.append((100 + i, " ".join(text[:at] + pick.choice(shared) + text[at:])))
    rows += [(900, rows[-1][1]), (901, "a b " * 30)]
    found = removal_report(documents(rows), length, run).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_sha256) for r in found) == removal_by_hand(rows, length)
    for r in found:
        assert sum(s.end - s.start for s in r.removed) == r.n_removed


def test_texts_without_ids_keep_apart(documents, spark):
    # Two made-up texts with the same 32-bit hash, of which only the first occurs twice.
    words = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(12)), lambda k: F.concat_ws("x", "id", k)))
    hashed = spark.range(300_000).select(words.alias("text")).groupBy(F.hash("text")).agg(F.collect_list("text").alias("texts"))
    once, twice = hashed.where(F.size("texts") > 1).first().texts[:2]
    found = removal_report(documents([(None, once), (None, twice), (1, twice)]), 10, 3).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in found) == [("1", 12), ("None", 0), ("None", 12)]


def test_removal_from_an_empty_table(documents):
    assert removal_report(documents([])).count() == 0


def leaks_by_hand(rows, items):
    def shingles(words):
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4)) or Counter([tuple(words)])

    out = {}
    for doc, text in rows:
        words = (text or "").lower().split()
        for item, wanted in items:
            target = (wanted or "").lower().split()
            for i in range(max(1, len(words) - len(target) + 1)) if target else ():
                a, b = shingles(words[i : i + len(target)]), shingles(target)
                alike = sum((a & b).values()) / sum((a | b).values())
                if alike >= 0.8:
                    out[doc, item] = max(alike, out.get((doc, item), 0))
    return out


def test_leaks_match_comparing_every_window(spark, documents):
    pick = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(pick.choices(words, k=pick.choice([3, 5, 12, 30, 30, 60])))) for i in range(20)] + [(50, ""), (51, None)]
    rows = [(0, None), (1, "")]
    for i, (_, item) in enumerate(items[:20]):
        text = pick.choices(words, k=80)
        leaked = item.split()
        for _ in range(i % 3):
            leaked[pick.randrange(len(leaked))] = "edited"
        rows.append((10 + i, " ".join(text[:40] + leaked + text[40:]).upper()))
        rows.append((100 + i, " ".join(pick.choices(words, k=60))))
        rows.append((200 + i, " ".join(item.split()[: -1 - i % 3])))  # shorter than the item
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = leaks_by_hand(rows, items)
    for block in (20_000, 6):  # all items at once, and in several passes
        found = contaminated(documents(rows), benchmark, block=block).collect()
        assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found} == {k: round(v, 9) for k, v in expected.items()}
    left = without_contaminated(documents(rows), benchmark)
    assert {r.doc_id for r in left.collect()} == {r[0] for r in rows} - {d for d, _ in expected}
    assert left.columns == documents(rows).columns


def test_clean_rows_stay_beside_leaks_under_the_same_id(spark, documents):
    item = "what is the name of the largest city in the north"
    clean = "nothing of the kind is asked in this text here"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    left = without_contaminated(documents([(None, item), (None, clean), (None, None), (3, item), (3, clean)]), benchmark)
    assert sorted((str(r.doc_id), str(r.text)) for r in left.collect()) == [("3", clean), ("None", "None"), ("None", clean)]


def test_leaks_of_empty_tables(spark, documents, odd_rows):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert contaminated(documents(odd_rows), nothing).count() == 0
    assert contaminated(documents([]), spark.createDataFrame([(1, "a b c d e")], "item_id long, text string")).count() == 0
    assert without_contaminated(documents(odd_rows), nothing).count() == len(odd_rows)
