"""Finding benchmark items inside documents.

Each document is compared with an item through windows as long as the item; one
shorter than the item is a single window. The
SimHash fingerprints of the windows are looked up in a multi-index: fingerprints
are cut into 8 blocks, and of two that differ in at most ``RADIUS`` bits one block
differs in at most ``RADIUS // 8``, so looking up all near values of each block
finds every item within the radius. The shingles of the pairs found are then
compared exactly.

Two texts of similarity 0.8 differ in about 10 of 64 bits and very rarely in more
than the radius. A window can only be that similar if it holds most of an item's
shingles, so the others are not fingerprinted.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from inkstone.llm.storage import pieces, prepare, utf8
from inkstone.llm.words import runs, words_of

RADIUS = 23
BLOCKS = 8


class Items(NamedTuple):
    """Benchmark items of one length in words."""

    length: int
    numbers: np.ndarray  # of each item, within all items
    shingles: list[np.ndarray]
    prints: np.ndarray
    near: np.ndarray  # [block, byte, item]: whether the item's block is near


def _prints(shingles: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """SimHash of the ``width`` shingles from each start, repeats counted."""
    bits = np.unpackbits(shingles.view(np.uint8)).reshape(-1, 64)
    ones = np.zeros((len(bits) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=ones[1:])
    return np.packbits(2 * (ones[starts + width] - ones[starts]) > width, axis=1).view(np.uint64).ravel()


def _indexed(texts: list[bytes], shingle: int) -> list[Items]:
    words = words_of(pa.array(texts, pa.binary()), lower=True)
    sizes = np.diff(words.first)
    out = []
    for length in np.unique(sizes[sizes > 0]).tolist():
        numbers = np.flatnonzero(sizes == length)
        width = min(shingle, length)
        shingles = [runs(words.hashes[words.first[i] : words.first[i + 1]], width) for i in numbers]
        prints = np.concatenate([_prints(s, np.zeros(1, int), len(s)) for s in shingles])
        differ = np.bitwise_count(np.arange(256, dtype=np.uint8)[None, :, None] ^ prints.view(np.uint8).reshape(-1, BLOCKS).T[:, None, :])
        out.append(Items(length, numbers, shingles, prints, differ <= RADIUS // BLOCKS))
    return out


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over all shingles, each weighted by how often it occurs."""
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left = np.bincount(at[: len(a)], minlength=len(values))
    right = np.bincount(at[len(a) :], minlength=len(values))
    return float(np.minimum(left, right).sum() / np.maximum(left, right).sum())


def _matches(shingles: np.ndarray, held: np.ndarray, items: Items, least: float) -> Iterator[tuple[int, float, int]]:
    """For one text, each item that it holds: number, similarity and first word
    of the most similar window. ``held[i]`` of the first ``i`` shingles occur in
    some item."""
    count = min(len(items.shingles[0]), len(shingles))  # a shorter text is one window
    needed = ceil(least * len(items.shingles[0]) - 1e-9)
    if not count or held[-1] < needed:
        return
    starts = np.flatnonzero(held[count:] - held[:-count] >= needed)
    best: dict[int, tuple[float, int]] = {}
    for part in np.split(starts, np.flatnonzero(np.diff(starts) > count) + 1):
        for begin in range(0, len(part), 4096):
            some = part[begin : begin + 4096]
            region = shingles[some[0] : some[-1] + count]
            prints = _prints(region, some - some[0], count)
            blocks = prints.view(np.uint8).reshape(-1, BLOCKS)
            near = np.zeros((len(some), len(items.prints)), bool)
            for b in range(BLOCKS):
                near |= items.near[b, blocks[:, b]]
            for w, i in zip(*np.nonzero(near)):
                if np.bitwise_count(prints[w] ^ items.prints[i]) <= RADIUS:
                    found = similarity(shingles[some[w] : some[w] + count], items.shingles[i])
                    if found >= least and (found, -some[w]) > best.get(i, (0.0, 0)):
                        best[i] = (found, -int(some[w]))
    for i, (found, start) in best.items():
        yield int(items.numbers[i]), found, -start


def _search(docs: DataFrame, block: list[Row], shingle: int, least: float) -> DataFrame:
    """Search all documents for one block of items."""
    texts = docs.sparkSession.sparkContext.broadcast([bytes(r.text) for r in block])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _indexed(texts.value, shingle)
        # One sorted list of shingles for each shingle width: items shorter than a
        # shingle are a single one.
        known: dict[int, np.ndarray] = {}
        for items in index:
            width = min(shingle, items.length)
            known[width] = np.union1d(known.get(width, np.zeros(0, np.uint64)), np.concatenate(items.shingles))
        marks = {}
        for width, values in known.items():
            marks[width] = np.zeros(1 << 20, bool)
            marks[width][values & np.uint64((1 << 20) - 1)] = True
        for batch in pieces(batches, "text"):
            words = words_of(batch.column("text"), lower=True)
            rows, numbers, found, starts = [], [], [], []
            for width, values in known.items():
                shingles = runs(words.hashes, width)
                at = np.flatnonzero(marks[width][shingles & np.uint64((1 << 20) - 1)])
                at = at[np.isin(shingles[at], values)]
                for row in np.unique(np.searchsorted(words.first, at, side="right") - 1).tolist():
                    begin, end = words.first[row], max(words.first[row], words.first[row + 1] - width + 1)
                    own = at[np.searchsorted(at, begin) : np.searchsorted(at, end)]
                    held = np.searchsorted(own, np.arange(begin, end + 1))
                    for items in index:
                        if min(shingle, items.length) == width:
                            for number, similar, start in _matches(shingles[begin:end], held, items, least):
                                rows.append(row), numbers.append(number), found.append(similar), starts.append(start)
            yield pa.record_batch(
                [*(batch.column(c).take(pa.array(rows, pa.int64())) for c in ("id", "text_hash")), pa.array(numbers, pa.int32()), pa.array(found, pa.float64()), pa.array(starts, pa.int64())],
                ["id", "text_hash", "number", "similarity", "first_word"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    names = docs.sparkSession.createDataFrame([(i, r.id) for i, r in enumerate(block)], "number int, item_id long")
    found = docs.mapInArrow(find, f"id {kind}, text_hash long, number int, similarity double, first_word long")
    return found.join(F.broadcast(names), "number").drop("number")


def _found(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_col: str = "item_id", shingle: int = 5, least: float = 0.8, block: int = 20_000) -> DataFrame:
    """What ``contaminated`` returns, as ``id``, ``item_id``, ``similarity`` and
    ``first_word``, with the ``text_hash`` of the document."""
    spark = prepare(docs.sparkSession)
    # An id and a hash of the text name a row, or several equal ones.
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), utf8(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), utf8(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found, held = spark.createDataFrame([], f"id {kind}, text_hash long, similarity double, first_word long, item_id long"), []
    for item in items.toLocalIterator():
        held.append(item)
        if len(held) == block:
            found, held = found.unionByName(_search(texts, held, shingle, least)), []
    if held:
        found = found.unionByName(_search(texts, held, shingle, least))
    return found


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    shingle: int = 5,
    least: float = 0.8,
    block: int = 20_000,
) -> DataFrame:
    """One row per document and benchmark item found in it: the ids,
    ``similarity`` and ``first_word``, where the most similar window begins.

    Texts are compared in lower case (A to Z), by word shingles weighted by their
    number. Items of fewer words than a shingle are a single one; items without
    words and null texts match nothing. A text shorter than an item is compared as a
    whole. Repeated rows and repeated items each get
    rows of their own. Other columns are not read. Items are searched for in
    blocks of ``block``, each with a pass over the documents, so that what the
    workers hold has a fixed bound.
    """
    found = _found(docs, benchmark, id_col, text_col, item_col, shingle, least, block)
    return found.select(F.col("id").alias(id_col), F.col("item_id").alias(item_col), "similarity", "first_word")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, whatever other rows
    with the same id, or without one, hold."""
    found = _found(docs, benchmark, id_col, text_col, **options).select(F.col("id").alias("_found"), F.col("text_hash").alias("_found_hash")).distinct()
    return docs.join(found, docs[id_col].eqNullSafe(found["_found"]) & (F.xxhash64(docs[text_col]) == found["_found_hash"]), "left_anti")
