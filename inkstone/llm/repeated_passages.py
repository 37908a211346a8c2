"""Removal of passages that occur more than once in a corpus.

Every window of ``length`` consecutive words gets a Rabin-Karp hash. Spark counts
the hashes, and all words of windows whose hash occurs more than once are removed,
as maximal intervals.

Most windows occur once, and shipping a row for each would cost more than the
texts. So a first pass counts far fewer rows. Of the short runs of words within a
window, the one with the smallest hash is its anchor. Equal windows have equal
anchors, and neighbouring windows mostly share theirs. A window whose anchor
occurs once in the corpus can't occur twice and is passed over. The repeated
anchors go to the workers as a Bloom filter of fixed size; its false answers only
let some more windows be counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstone.llm.bitmap import filled, maybe_in
from inkstone.llm.storage import pieces, prepare, utf8
from inkstone.llm.words import Words, runs, whole_runs, word_lists, words_of


def _anchors(words: Words, length: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows that lie within one text, the position of each one's anchor,
    and the hashes of all short runs."""
    grams = runs(words.hashes, run)
    windows = np.flatnonzero(whole_runs(words.first, length))
    if not len(windows):
        return windows, windows, grams
    # The least of (hash, position) over a window, by doubling.
    low = np.uint64((1 << 28) - 1)
    least = (grams & ~low) | (np.arange(len(grams), dtype=np.uint64) & low)
    span, width = length - run + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: -(span - width)], least[span - width :])
    return windows, (least[windows] & low).astype(np.int64), grams


def _texts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    # An id and a hash of the text name a row, or several equal ones.
    return df.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), utf8(text_col).alias("text"))


def _repeated_anchors(texts: DataFrame, length: int, run: int) -> bytes:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            _, at, grams = _anchors(words_of(batch.column("text")), length, run)
            yield pa.record_batch([pa.array(grams[np.unique(at)].view(np.int64))], ["anchor"])

    found = texts.select("text").mapInArrow(find, "anchor long")
    return filled(found.groupBy("anchor").count().where("count > 1").select("anchor"))


def removable_positions(docs: DataFrame, length: int, id_col: str, text_col: str, anchors: bytes, run: int) -> DataFrame:
    """Columns ``id``, ``text_hash`` and ``positions``: the first words of the
    text's windows that occur more than once, in no order."""
    texts = _texts(docs, id_col, text_col)
    known = docs.sparkSession.sparkContext.broadcast(anchors)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = words_of(batch.column("text"))
            windows, at, grams = _anchors(words, length, run)
            chosen = windows[maybe_in(known.value, grams[at])]
            row = np.searchsorted(words.first, chosen, side="right") - 1
            yield pa.record_batch(
                [
                    batch.column("id").take(pa.array(row)),
                    batch.column("text_hash").take(pa.array(row)),
                    pa.array((chosen - words.first[row]).astype(np.int32)),
                    pa.array(runs(words.hashes, length)[chosen].view(np.int64)),
                ],
                ["id", "text_hash", "position", "window"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    windows = texts.mapInArrow(find, f"id {kind}, text_hash long, position int, window long")
    repeated = windows.groupBy("window").count().where("count > 1").select("window")
    return windows.join(repeated, "window").groupBy("id", "text_hash").agg(F.collect_list("position").alias("positions"))


def _covered(positions: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` words the windows at these positions cover."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, positions, 1)
    np.add.at(edges, positions + length, -1)
    return np.cumsum(edges)[:n] > 0


def _kept_digest(text: bytes, removed: np.ndarray | None) -> tuple[int, str]:
    """The number of words, and the SHA-256 of those kept, one space apart."""
    digest, n, gap = hashlib.sha256(), 0, b""
    for words in word_lists(text):
        kept = words if removed is None else list(compress(words, ~removed[n : n + len(words)]))
        if kept:
            digest.update(gap + b" ".join(kept))
            gap = b" "
        n += len(words)
    return n, digest.hexdigest()


def removal_report(docs: DataFrame, length: int = 35, run: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_removed``,
    ``kept_sha256`` and ``removed``, the removed intervals of words as structs of
    ``start`` and ``end``.

    A word goes if it lies in a window of ``length`` words whose words also start
    anywhere else in the table, the same text included. Windows are judged on the
    texts as they are, not on what is left. Null texts have no words. Repeated rows
    repeat each other's windows, so texts of ``length`` words or more vanish from
    both. Other columns are not read.
    """
    spark = prepare(docs.sparkSession)
    texts = _texts(docs, id_col, text_col)
    anchors = _repeated_anchors(texts, length, run)
    positions = removable_positions(docs, length, id_col, text_col, anchors, run)
    known = spark.sparkContext.broadcast(anchors)

    def digest_unshared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finish texts without repeated anchors; pass on the text of others."""
        for batch in pieces(batches, "text"):
            words = words_of(batch.column("text"))
            windows, at, grams = _anchors(words, length, run)
            shared = np.zeros(len(batch), bool)
            shared[np.searchsorted(words.first, windows[maybe_in(known.value, grams[at])], side="right") - 1] = True
            done = [None if s else _kept_digest(t.as_py(), None)[1] for s, t in zip(shared, batch.column("text"))]
            left = pc.if_else(pa.array(shared), batch.column("text"), None)
            n = pa.array(np.diff(words.first))
            yield pa.record_batch([batch.column("id"), batch.column("text_hash"), n, pa.array(done, pa.string()), left], ["id", "text_hash", "n_words", "whole", "text"])

    kind = texts.schema["id"].dataType.simpleString()
    seen = texts.mapInArrow(digest_unshared, f"id {kind}, text_hash long, n_words long, whole string, text binary")

    @F.arrow_udf("n_removed long, kept_sha256 string, removed array<struct<start: int, end: int>>")
    def finish(texts: pa.Array, counts: pa.Array, whole: pa.Array, positions: pa.Array) -> pa.Array:
        out = []
        for text, n, digest, at in zip(texts, counts.to_pylist(), whole.to_pylist(), positions):
            if digest is not None:
                out.append((0, digest, []))
                continue
            removed = _covered(np.array(at.values if at.is_valid else [], np.int64), length, n)
            edges = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(-1, 2).tolist()
            out.append((int(removed.sum()), _kept_digest(text.as_py(), removed)[1], [{"start": a, "end": b} for a, b in edges]))
        spans = pa.array([o[2] for o in out], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
        return pa.StructArray.from_arrays([pa.array([o[0] for o in out], pa.int64()), pa.array([o[1] for o in out], pa.string()), spans], ["n_removed", "kept_sha256", "removed"])

    s, p = seen.alias("s"), positions.alias("p")
    return (
        s.join(p, F.expr("s.id <=> p.id and s.text_hash = p.text_hash"), "left")
        .select(F.col("s.id").alias(id_col), "n_words", finish("text", "n_words", "whole", "positions").alias("found"))
        .select(id_col, "n_words", "found.*")
    )
