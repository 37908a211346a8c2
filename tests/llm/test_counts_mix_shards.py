import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F

from inkstone.llm.mixing import mixed, mixing_report
from inkstone.llm.sharding import locate, numbered, row_at, shard_report, shuffled_into_shards, write_shards
from inkstone.llm.token_counts import count_in_chunks, load, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_token_counts_equal_whole_texts(documents, odd_rows, model_path):
    pick = random.Random(2)
    alphabet = ["a", "bc", " ", "  ", "\n", "é", "北", "▁", "<s>", "<0x0A>", ".", "1", "tion", "🙂"]
    rows = [*odd_rows, *((100 + i, "".join(pick.choices(alphabet, k=pick.randint(0, 900)))) for i in range(60))]
    rows.append((200, "nospace" * 700))
    encoder = sentencepiece.SentencePieceProcessor(model_file=model_path)
    expected = Counter((d, len((t or "").encode()), len(encoder.encode(t or ""))) for d, t in rows)
    for chunk, overlap in ((1 << 16, 1 << 10), (200, 16), (64, 40)):
        found = token_counts(documents(rows), model_path, chunk=chunk, overlap=overlap, limit=100).collect()
        assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == expected
        assert all(r.over_limit == (r.n_tokens > 100) for r in found)
    assert token_counts(documents([]), model_path).count() == 0


def test_overlap_widens_where_no_boundary_is_stable(model_path):
    with open(model_path, "rb") as f:
        encoder, splits = load(f.read())
    assert splits
    text = ("x" * 500 + " word") * 4 + "y" * 900
    assert count_in_chunks(encoder, text.encode(), 120, 8) == len(encoder.encode(text))


def targets_by_hand(sizes, weights, share, most):
    """Share out words by weight; what a full source can't take goes round again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, still_open = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while left > 1e-9 and still_open:
        total = sum(weight[s] for s in still_open)
        given = {s: min(left * weight[s] / total, most * sizes[s] - target[s]) for s in still_open}
        for s, n in given.items():
            target[s] += n
        left -= sum(given.values())
        still_open = {s for s in still_open if target[s] < most * sizes[s] - 1e-9}
    return target


def test_mix_meets_its_targets(documents, odd_rows):
    pick = random.Random(4)
    names = ["b", "a", "ä", "Z", "", None, "hot"]
    rows = [(d, t, "odd") for d, t in odd_rows]
    for i in range(3000):
        source = "hot" if i % 3 == 0 else pick.choice(names)
        rows.append((1000 + i, "w " * int(pick.paretovariate(1.2) * 10), source))
    docs = documents(rows)
    found = mixing_report(docs).collect()
    assert len(found) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    source = {r[0]: r[2] for r in rows}
    for r in found:
        s = source[r.doc_id]
        sizes[s] += r.size
        taken[s] += r.taken
        target[s] = (r.source_size, r.target)
        assert r.taken <= 2 * r.size
    expected = targets_by_hand(sizes, (5, 2, 1), 1.5, 2.0)
    for s in sizes:
        assert target[s][0] == sizes[s] and abs(target[s][1] - expected[s]) < 1e-6 * max(1, expected[s])
        if s != "odd":
            assert abs(taken[s] - expected[s]) < 0.02 * expected[s]
    assert sorted(map(str, mixing_report(docs).collect())) == sorted(map(str, found))
    rows_out = mixed(docs)
    assert rows_out.columns == docs.columns
    words = sum(len(WORD.findall(r.text or "")) for r in rows_out.collect())
    assert words == sum(r.taken for r in found)


def test_mix_of_empty_tables(documents):
    assert mixing_report(documents([])).count() == 0
    assert mixed(documents([])).count() == 0
    assert {r.taken for r in mixing_report(documents([(1, None), (2, "")])).collect()} == {0}


@pytest.mark.parametrize("rows", [1, 2, 5, 64, 1000])
def test_shuffle_is_a_permutation_that_can_be_undone(rows):
    places = [locate(i, rows, 7, seed=3) for i in range(rows)]
    assert len(set(places)) == rows
    assert [row_at(*p, rows, 7, seed=3) for p in places] == list(range(rows))
    filled = Counter(s for s, _ in places)
    assert max(filled.values()) - min(filled[s] for s in range(min(7, rows))) <= 1


def test_shards_are_even_gapless_and_repeatable(spark, documents, odd_rows, tmp_path):
    docs = documents([*odd_rows, *((100 + i, f"text {i}") for i in range(500))])
    found = shard_report(docs, 40).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert len(slots) == 40 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    text = {100 + i: f"text {i}" for i in range(500)}
    assert all(r.text_crc32 == zlib.crc32(text[r.doc_id].encode()) and r["size"] == len(text[r.doc_id]) + 16 for r in found if r.doc_id in text)
    again = shard_report(docs.repartition(13), 40).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    sharded = shuffled_into_shards(docs, 4, ["doc_id", "text"])
    write_shards(sharded, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == 4
    assert shard_report(documents([])).count() == 0


@pytest.mark.parametrize("name", ["part", "at", "offset", "row"])
def test_numbers_keep_the_name_they_are_given(spark, name):
    found = numbered(spark.range(0, 50, numPartitions=7), [F.desc("id")], name)
    assert found.columns == ["id", name]
    assert {(r["id"], r[name]) for r in found.collect()} == {(i, 49 - i) for i in range(50)}
