"""A Merkle manifest of a table: one digest that vouches for every row.

Rows are leaves, ranked by id within their group (a source, say). Every
``fanout`` consecutive nodes become a parent that holds the digest of their
digests, level by level, until one node per group remains; the groups' roots, in
order, form a last tree of the same kind.

A node is labelled with the interval of leaf ranks that it covers. A parent is
thus the node one level up whose interval contains the child's. As all intervals
of a level start at multiples of one length, that containment is an equi-join on
the start divided by the length. The siblings of a node are what its parent's
interval holds outside its own. No step walks pointers or holds a whole group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkstone.llm.sharding import numbered
from inkstone.llm.storage import prepare, saved


def row_digest(*values: str | Column) -> Column:
    """SHA-256 in hex of the given values in turn: each its length in UTF-8
    bytes, a colon and the value as text, or ``-`` for a null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """The nodes above ``leaves`` (``tree``, ``size``, ``lo``, ``hi``, ``digest``),
    one table per level, each node with its ``children``. ``size`` is the number
    of leaves in the tree; a tree ends at the level where one node covers it."""
    levels, nodes, span = [], leaves, 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while span < largest:
        below, span = span, span * fanout
        grouped = nodes.where(F.col("size") > below).groupBy("tree", "size", F.floor(F.col("lo") / span).alias("bucket"))
        nodes = saved(
            grouped.agg(F.array_sort(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children")).select(
                "tree",
                "size",
                F.col("children")[0]["lo"].alias("lo"),
                F.element_at("children", -1)["hi"].alias("hi"),
                F.sha2(F.array_join("children.digest", ""), 256).alias("digest"),
                "children",
            ),
            "manifest",
        )
        levels.append(nodes)
    return levels


def _below(nodes: DataFrame, parents: DataFrame, span: int) -> DataFrame:
    """``nodes`` with the path of the parent that contains each one, preceded by
    the node's siblings to its left and right."""
    n, p = nodes.alias("n"), parents.alias("p")
    contained = (
        (F.col("n.tree") == F.col("p.tree"))
        & (F.floor(F.col("n.lo") / span) == F.floor(F.col("p.lo") / span))
        & (F.col("n.lo") >= F.col("p.lo"))
        & (F.col("n.hi") <= F.col("p.hi"))
    )
    left = F.filter("p.children", lambda c: c["hi"] <= F.col("n.lo"))
    right = F.filter("p.children", lambda c: c["lo"] >= F.col("n.hi"))
    step = F.struct(F.array_join(left["digest"], "").alias("left"), F.array_join(right["digest"], "").alias("right"))
    return n.join(p, contained).select("n.*", F.concat(F.array(step), "p.path").alias("path"), "p.top")


def _with_paths(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``leaves`` with ``path``, the siblings at every level up to the root, and
    ``top``, the digest of their tree. ``tops`` holds the path above each tree."""
    found = None
    for level in reversed(range(len(levels) + 1)):
        nodes, span = (levels[level - 1] if level else leaves), fanout**level
        roots = nodes.where(F.col("size") <= span).join(tops, "tree").select(*nodes.columns, "path", F.col("digest").alias("top"))
        found = roots if found is None else roots.unionByName(_below(nodes.where(F.col("size") > span), found, span * fanout))
    return found


def audited(
    rows: DataFrame, digest: str = "digest", received: str | None = None, group: str = "source", id_col: str = "doc_id", fanout: int = 16
) -> DataFrame:
    """Build the manifest of ``rows`` and check each row against it.

    ``digest`` names the column with each row's digest, as ``row_digest`` makes
    it, and ``received`` one with the digest of the row as it arrived, say after a
    copy; without it the rows are checked as they are. Returns one row per row:
    its id, ``leaf`` (its digest), ``subroot`` (of its group), ``root``,
    ``proof_sha256`` (digest of its siblings from leaf to root), ``folded_root``
    (what the received digest and the siblings give) and ``verified``.

    Null groups and null ids come first, each a group or id of its own. Rows that
    share an id are ordered by digest. An empty table has no rows and no root.
    """
    prepare(rows.sparkSession)
    arrived = F.coalesce(received, digest) if received else F.col(digest)
    slim = saved(rows.select(F.col(group).alias("group"), F.col(id_col).alias("id"), F.col(digest).alias("digest"), arrived.alias("received")), "leaves")
    ordered = numbered(slim, ["group", "id", "digest", "received"], "number")
    # A group's first number names its tree; the numbers keep the groups' order.
    trees = saved(ordered.groupBy("group").agg(F.min("number").alias("tree"), F.count("*").alias("size")), "trees")
    o, t = ordered.alias("o"), trees.alias("t")
    rank = F.col("number") - F.col("tree")
    leaves = o.join(t, F.expr("o.group <=> t.group")).select("tree", "size", rank.alias("lo"), (rank + 1).alias("hi"), "digest", "id", "received")
    levels = _levels(leaves, fanout)

    whole = [n.where(F.col("size") <= fanout**i).select("tree", "digest") for i, n in enumerate([leaves, *levels])]
    subroots = numbered(reduce(DataFrame.unionByName, whole), ["tree"], "lo")
    subroots = saved(subroots.select("tree", "lo", (F.col("lo") + 1).alias("hi"), "digest"), "subroots")
    crown = subroots.select(F.lit(0).alias("tree"), F.lit(subroots.count()).cast("long").alias("size"), "lo", "hi", "digest", F.col("tree").alias("subtree"))
    nothing = F.array().cast("array<struct<left: string, right: string>>")
    above = _with_paths(crown, _levels(crown, fanout), rows.sparkSession.range(1).select(F.lit(0).alias("tree"), nothing.alias("path")), fanout)
    tops = saved(above.select(F.col("subtree").alias("tree"), "path", F.col("top").alias("root")), "tops")

    proven = _with_paths(leaves, levels, tops.select("tree", "path"), fanout)
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    folded = F.aggregate("path", F.col("received"), lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))
    return proven.join(tops.select("tree", "root"), "tree").select(
        F.col("id").alias(id_col),
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded.alias("folded_root"),
        (folded == F.col("root")).alias("verified"),
    )
