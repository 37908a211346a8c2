import hashlib
import random

import pytest

from inkstone.llm.exact_duplicates import Trie, _merger, exact_duplicates, without_copies


def copies_by_hand(rows, largest):
    groups = {}
    for doc, text in rows:
        groups.setdefault((text or "").encode().lower(), []).append(doc)
    out = []
    for text, ids in groups.items():
        keep = (max if largest else min)((i for i in ids if i is not None), default=None)
        seen = False
        for doc in ids:
            out.append((str(doc), str(keep), len(ids), doc == keep and not seen, hashlib.sha256(text).hexdigest()))
            seen |= doc == keep
    return sorted(out)


# Made up for the tests: copies that differ in case, texts that begin others.
COPIES = [(20 + i, t) for i, t in enumerate(["Same TEXT", "same text", "same text ", "same", "ÉTÉ", "été", "Été", "", "x" * 5000, "X" * 5000 + "y"])]


@pytest.mark.parametrize("largest, limit", [(False, 1 << 26), (True, 1 << 26), (True, 200)])
def test_copies_match_grouping_by_text(documents, odd_rows, largest, limit):
    rows = [*odd_rows, *COPIES, (40, None), (None, "no id here, but words there are"), *((100 + i, "copied often") for i in range(60))]
    docs = documents(rows)
    found = exact_duplicates(docs, largest=largest, limit=limit).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept, r.text_sha256) for r in found) == copies_by_hand(rows, largest)

    left = without_copies(docs, largest=largest, limit=limit)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted(r[0] for r in copies_by_hand(rows, largest) if r[3])


def test_copies_of_an_empty_table(documents):
    assert exact_duplicates(documents([])).count() == 0
    assert without_copies(documents([])).count() == 0


@pytest.mark.parametrize("limit", [1, 40, 400, 10**6])
def test_a_trie_loses_no_row_however_small_it_is(limit):
    pick = random.Random(limit)
    texts = ["".join(pick.choices("ab", k=pick.randint(0, 9))).encode() for _ in range(500)]
    left, settled, rounds = [(t, (i, 1, 1)) for i, t in enumerate(texts)], {}, 0
    while left:
        trie, out = Trie(limit, _merger(False)), []
        for text, owner in left:
            out += trie.add(text, owner)
        kept = dict(trie.texts())
        assert kept and not kept.keys() & settled.keys()
        settled |= kept
        left, rounds = out, rounds + 1
    assert settled == {t: (texts.index(t), 1, texts.count(t)) for t in texts}
    assert (rounds == 1) == (limit == 10**6)
