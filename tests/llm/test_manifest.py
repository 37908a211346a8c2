import hashlib

import pytest
from pyspark.sql import functions as F

from inkstone.llm.manifest import audited, row_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree_by_hand(digests, fanout):
    """The root, and per leaf the digests to its left and right on every level."""
    members, paths = [[i] for i in range(len(digests))], [[] for _ in digests]
    while len(digests) > 1:
        runs = [range(k, min(k + fanout, len(digests))) for k in range(0, len(digests), fanout)]
        for run in runs:
            for k in run:
                for i in members[k]:
                    paths[i].append(("".join(digests[run.start : k]), "".join(digests[k + 1 : run.stop])))
        members = [[i for k in run for i in members[k]] for run in runs]
        digests = [sha("".join(digests[run.start : run.stop])) for run in runs]
    return digests[0], paths


def audit_by_hand(rows, fanout):
    groups = {}
    for doc, source, digest, received in rows:
        groups.setdefault(source, []).append(((doc is not None, doc or 0, digest), received))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [(sorted(groups[s]), *tree_by_hand([g[0][2] for g in sorted(groups[s])], fanout)) for s in order]
    root, above = tree_by_hand([t[1] for t in trees], fanout)
    out = []
    for (leaves, subroot, paths), top in zip(trees, above):
        for ((known, doc, digest), received), path in zip(leaves, paths):
            folded = received or digest
            for left, right in path + top:
                folded = sha(left + folded + right)
            proof = sha("".join(left + right for left, right in path + top))
            out.append((str(doc if known else None), digest, subroot, root, proof, folded, folded == root))
    return sorted(out)


@pytest.mark.parametrize("fanout, groups", [(16, 3), (2, 1), (3, 40)])
def test_audit_matches_a_tree_built_by_hand(documents, odd_rows, fanout, groups):
    # Made up for the test: every seventh text arrives altered.
    rows = [(*r, None) for r in odd_rows] + [(100 + i, f"text {i}", f"source {i % groups}") for i in range(130)]
    rows.append((999, "alone", "é"))
    docs = documents(rows).select("*", row_digest("doc_id", "source", "text").alias("digest"))
    docs = docs.withColumn("received", F.when(F.col("doc_id") % 7 == 0, F.sha2("text", 256)))
    leaves = [tuple(r) for r in docs.select("doc_id", "source", "digest", "received").collect()]
    assert {r[2] for r in leaves if r[0] == 999} == {sha("3:9992:é5:alone")}
    found = audited(docs, received="received", fanout=fanout).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == audit_by_hand(leaves, fanout)


def test_audit_of_one_row_and_of_none(documents):
    docs = documents([(1, None)]).select("*", row_digest("doc_id", "text").alias("digest"))
    row = audited(docs).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == sha("1:1-") and row.verified and row.proof_sha256 == sha("")
    assert audited(docs.limit(0)).count() == 0
