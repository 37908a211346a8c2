"""Exact duplicates, found by storing whole texts in radix tries.

Texts are dealt to partitions by their length and a hash of their content, so equal
ones meet. Each partition inserts whole texts into a trie whose edges are labelled
with runs of bytes. Texts that end at the same node are equal in every byte, and
the node owns them: it counts them and keeps their smallest identifier.

Before texts move, each task merges its own copies in a trie of the same kind, so a
text that fills a third of the table moves once per task and not once per copy.

A trie holds a bounded number of bytes. When it is full, its largest subtree is put
out: its nodes become rows again, and texts that lead there later pass by. These
rows go through another round over more partitions, so what a trie can't hold
costs time, not memory, and no state lies on a machine that may be lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstone.llm.storage import prepare, saved, utf8


Owner = tuple[object, int, int]


class _Node:
    """Texts that start with ``text[:end]`` lead here; the edge from the node above
    is ``text[start:end]``. ``owner`` is set where texts end."""

    __slots__ = ("text", "start", "end", "below", "owner", "out")

    def __init__(self, text: bytes, start: int, end: int):
        self.text, self.start, self.end = text, start, end
        self.below: dict[int, _Node] = {}
        self.owner: Owner | None = None
        self.out = False


def _shared(node: _Node, text: bytes) -> int:
    """How many bytes of a node's edge the text shares."""
    n = min(node.end, len(text)) - node.start
    if node.text[node.start : node.start + n] == text[node.start : node.start + n]:
        return n
    edge, other = (np.frombuffer(t, np.uint8, n, node.start) for t in (node.text, text))
    return int(np.argmax(edge != other))


def _texts_below(top: _Node) -> list[tuple[bytes, Owner]]:
    found, nodes = [], [top]
    while nodes:
        node = nodes.pop()
        if node.owner:
            found.append((node.text[: node.end], node.owner))
        nodes += node.below.values()
    return found


class Trie:
    """A compressed radix trie of at most about ``limit`` bytes of distinct texts."""

    def __init__(self, limit: int, merge: Callable[[Owner, Owner], Owner]):
        self.root, self.size, self.limit, self.merge = _Node(b"", 0, 0), 0, limit, merge

    def add(self, text: bytes, owner: Owner) -> list[tuple[bytes, Owner]]:
        """Store a text, and return those that have no place here any more."""
        node = self.root
        while node.end < len(text):
            child = node.below.get(text[node.end])
            if child is None:
                child = node.below[text[node.end]] = _Node(text, node.end, len(text))
            elif child.out:
                return [(text, owner)]
            elif (split := child.start + _shared(child, text)) < child.end:
                middle = node.below[text[node.end]] = _Node(child.text, child.start, split)
                middle.below[child.text[split]] = child
                child.start, child = split, middle
            node = child
        if node.owner:
            node.owner = self.merge(node.owner, owner)
            return []
        node.owner = owner
        self.size += len(text)
        return self._put_out() if self.size > self.limit else []

    def _put_out(self) -> list[tuple[bytes, Owner]]:
        """Put out the largest subtree at the first fork. At least one text stays, so
        every round settles some."""
        node = self.root
        while True:
            below = [n for n in node.below.values() if not n.out]
            if node.owner or len(below) != 1:
                break
            node = below[0]
        if not below:
            return []
        texts = max((_texts_below(n) for n in below), key=lambda found: sum(len(t) for t, _ in found))
        # All texts that go on with the same byte pass by from now on.
        gone = node.below[texts[0][0][node.end]] = _Node(b"", node.end, node.end + 1)
        gone.out = True
        self.size -= sum(len(t) for t, _ in texts)
        return texts

    def texts(self) -> list[tuple[bytes, Owner]]:
        return _texts_below(self.root)


def _merger(largest: bool) -> Callable[[Owner, Owner], Owner]:
    """Merge two owners of a text: the identifier that comes first, the number of
    rows with it, and the number of all rows. Any identifier comes before null."""

    def merge(a: Owner, b: Owner) -> Owner:
        rows = a[2] + b[2]
        if a[0] == b[0]:
            return a[0], a[1] + b[1], rows
        if a[0] is None or (b[0] is not None and (b[0] > a[0]) == largest):
            a = b
        return a[0], a[1], rows

    return merge


def _normalised(texts: pa.Array, lower: bool) -> list[bytes]:
    return [t.lower() if lower else t for t in texts.to_pylist()]


def _rounds(docs: DataFrame, largest: bool, lower: bool, limit: int) -> DataFrame:
    """``digest``, ``keep_id``, ``ties`` and ``group_size`` of every distinct text."""
    merge = _merger(largest)
    kind = docs.schema["id"].dataType.simpleString()
    schema = f"text binary, settled boolean, digest binary, keep_id {kind}, ties long, group_size long"

    def rows(found: list[tuple[bytes, Owner]], settled: bool, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        start = size = 0
        for end, (text, _) in enumerate(found, 1):
            size += len(text)
            if size > 4 << 20 or end == len(found):
                texts, owners = zip(*found[start:end])
                digests = pa.array([hashlib.sha256(t).digest() for t in texts] if settled else [None] * len(texts), pa.binary())
                moved = pa.array([None] * len(texts) if settled else texts, pa.binary())
                ids, ties, sizes = zip(*owners)
                columns = [moved, pa.array([settled] * len(texts)), digests, pa.array(ids, id_type), pa.array(ties, pa.int64()), pa.array(sizes, pa.int64())]
                yield pa.record_batch(columns, ["text", "settled", "digest", "keep_id", "ties", "group_size"])
                start, size = end, 0

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge the copies within a task; all texts go on."""
        trie, id_type = Trie(limit, merge), None
        for batch in batches:
            id_type = batch.schema.field("id").type
            for text, id_ in zip(_normalised(batch.column("text"), lower), batch.column("id").to_pylist()):
                yield from rows(trie.add(text, (id_, 1, 1)), False, id_type)
        yield from rows(trie.texts(), False, id_type)

    def owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, id_type = Trie(limit, merge), None
        for batch in batches:
            id_type = batch.schema.field("keep_id").type
            owners = zip(*(batch.column(c).to_pylist() for c in ("keep_id", "ties", "group_size")))
            for text, owner in zip(batch.column("text").to_pylist(), owners):
                yield from rows(trie.add(text, owner), False, id_type)
        yield from rows(trie.texts(), True, id_type)

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts, settled = docs.mapInArrow(merged, schema), []
    while True:
        dealt = texts.repartition(partitions, F.octet_length("text"), F.xxhash64("text"))
        found = saved(dealt.mapInArrow(owned, schema), "owners")
        settled.append(found.where("settled").drop("text", "settled"))
        texts, partitions = found.where("not settled"), 4 * partitions
        if not texts.limit(1).count():
            return reduce(DataFrame.unionByName, settled)


def _digest(lower: bool):
    @F.arrow_udf("binary")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(t).digest() for t in _normalised(texts, lower)], pa.binary())

    return digest


def exact_duplicates(docs: DataFrame, largest: bool = False, lower: bool = True, id_col: str = "doc_id", text_col: str = "text", limit: int = 64 << 20) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the id of the row that stays
    of all with an equal text), ``group_size`` (how many those are), ``kept`` and
    ``text_sha256`` (of the text as compared).

    The smallest id stays, or the ``largest``. ``lower`` ignores the case of A to Z
    and of no other letter. Null texts equal empty ones. A null id stays only where
    all are null. Of rows that share id and text one is kept. Other columns are not
    read.
    """
    prepare(docs.sparkSession)
    slim = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    owners = _rounds(slim, largest, lower, limit)
    rows = saved(slim.select("id", _digest(lower)("text").alias("digest"), F.monotonically_increasing_id().alias("row")), "digests")

    tied = owners.where("ties > 1").select("digest", F.col("keep_id").alias("id"))
    if tied.limit(1).count():
        same = F.expr("r.digest = t.digest and r.id <=> t.id")
        first = rows.alias("r").join(tied.alias("t"), same, "left_semi").groupBy("digest").agg(F.min("row").alias("keep_row"))
        owners = owners.join(first, "digest", "left")
    else:
        owners = owners.withColumn("keep_row", F.lit(None).cast("long"))

    # At most a thousand texts can each hold over a thousandth of all rows.
    all_rows = rows.count()
    common = F.col("group_size") * 1000 > all_rows
    often = F.broadcast(owners.where(common))
    joined = rows.join(often, "digest").unionByName(rows.join(often, "digest", "left_anti").join(owners.where(~common), "digest"))
    kept = F.when(F.col("keep_row").isNull(), F.col("id").eqNullSafe(F.col("keep_id"))).otherwise(F.col("row") == F.col("keep_row"))
    return joined.select(F.col("id").alias(id_col), "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def without_copies(docs: DataFrame, largest: bool = False, lower: bool = True, id_col: str = "doc_id", text_col: str = "text", limit: int = 64 << 20) -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with their columns. Where
    rows share id and text but not other columns, any one of them stays."""
    prepare(docs.sparkSession)
    slim = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    owners = _rounds(slim, largest, lower, limit)
    # The digest gets a name that no column of the table has.
    name = max(docs.columns, key=len) + "_digest"
    hashed = docs.withColumn(name, _digest(lower)(utf8(text_col)))
    stays = (hashed[name] == owners["digest"]) & hashed[id_col].eqNullSafe(owners["keep_id"])
    return hashed.join(owners, stays, "left_semi").dropDuplicates([name]).drop(name)
