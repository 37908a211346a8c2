import random

import xxhash

from inkstone.llm.components import _inward, _outward, components
from inkstone.llm.simhash import close_pairs, near_duplicates, without_near_duplicates


def by_hand(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(rows, max_bits=3):
    prints = [by_hand(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= max_bits and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted((str(r[0]), f"{p:016x}", str(least[g])) for r, p, g in zip(rows, prints, group))


def test_groups_match_all_pairs(spark, documents, odd_rows):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = list(odd_rows)
    for i in range(25):
        text = pick.choices(words, k=300)
        for copy in range(4):
            if copy:
                text = list(text)
                text[pick.randrange(300)] = "changed"
            rows.append((100 + 10 * i + copy, " ".join(text)))
    found = near_duplicates(documents(rows)).collect()
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in found) == groups_by_hand(rows)


def test_every_pair_within_the_radius_is_found(spark):
    pick = random.Random(5)
    values = set()
    for _ in range(60):
        x = pick.getrandbits(64)
        for _ in range(8):
            values.add(x)
            for b in pick.sample(range(64), pick.randint(0, 3)):
                x ^= 1 << b
    signed = [v - (v >> 63 << 64) for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for bits in (1, 2, 3, 5):
        expected = {frozenset((a, b)) for a in signed for b in signed if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= bits}
        assert {frozenset(r) for r in close_pairs(prints, bits).collect()} == expected


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 130)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (3, 2), (500, 400)], "a long, b long")
    roots = {r.node: r.root for r in components(links).collect()}
    assert roots == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}, 400: 400, 500: 400}


def test_one_document_of_each_group_stays(documents, odd_rows):
    docs = documents([*odd_rows, (20, "one"), (21, "something else altogether here")])
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    rows = left.collect()
    ids = [r.doc_id for r in rows]
    assert ids.count(None) == 2 and 4 in ids and 20 not in ids and 21 in ids
    named = [(r.doc_id, r.text) for r in rows if r.doc_id is not None]
    assert len(named) == len(set(named))


def test_an_id_on_two_texts_stays_in_both_groups(documents):
    texts = ["one two three four five", "quite another text under the same id"]
    docs = documents([(5, texts[0]), (5, texts[1]), (5, texts[1]), (6, texts[0]), (7, texts[1])])
    assert sorted((r.doc_id, r.text) for r in without_near_duplicates(docs).collect()) == [(5, t) for t in texts]


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0
    assert without_near_duplicates(documents([])).count() == 0


def test_links_are_not_broadcast(spark):
    links = spark.createDataFrame([(1, 2), (2, 3)], "a long, b long")
    prints = spark.createDataFrame([(1,), (3,)], "fingerprint long")
    for found in (_outward(links), _inward(links), close_pairs(prints, 3)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
