"""Text quality learned from trusted good texts and unlabelled web text.

Nobody has to collect bad examples. With ``p`` the share of good texts among the
unlabelled, the risk on bad texts is the risk of calling unlabelled texts bad, less
``p`` times that of calling good ones bad. This difference can't really be below
zero, so training stops gaining from it there (the non-negative unbiased risk).

The share itself is estimated first. A classifier that tells trusted texts from
unlabelled ones ranks good texts above bad ones. Among its upper ranks there are
only good texts, and the unlabelled reach these ranks ``p`` times as often as the
trusted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstone.llm.storage import fold, pieces, prepare, sampled, utf8
from inkstone.llm.words import mix, runs, whole_runs, words_of

# Kinds of bytes: lower case, capitals, digits, spaces, symbols, other signs, and
# parts of other characters.
KINDS = np.full(256, 5, np.uint8)
KINDS[97:123], KINDS[65:91], KINDS[48:58], KINDS[128:] = 0, 1, 2, 6
KINDS[[9, 10, 11, 12, 13, 32]] = 3
KINDS[list(b"#*$%&|<>")] = 4
FEATURES = 20  # of each text


def features(texts: pa.BinaryArray) -> np.ndarray:
    """What each text looks like: its length, kinds of characters, and how much it
    repeats itself. One row per text, ``FEATURES`` columns."""
    words = words_of(texts)
    n = np.diff(words.first)
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    kinds = np.bincount(np.repeat(np.arange(len(texts)), sizes) * 7 + KINDS[words.data], minlength=7 * len(texts)).reshape(-1, 7)
    row = np.repeat(np.arange(len(texts)), n)
    shares = [kinds[:, k] / np.maximum(sizes, 1) for k in (1, 2, 4, 5, 6)]
    for width in (1, 3, 8):
        at = np.flatnonzero(whole_runs(words.first, width))
        seen = runs(words.hashes, width)[at] ^ mix(row[at].astype(np.uint64))
        _, index, count = np.unique(seen, return_index=True, return_counts=True)
        again = np.bincount(row[at[index]], count - 1, len(texts))
        shares.append(again / np.maximum(n - width + 1, 1))
    same = (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])
    shares.append(np.bincount(row[1:][same], minlength=len(texts)) / np.maximum(n, 1))
    shares = np.stack(shares, 1)
    length = np.stack([np.log1p(n) / 10, np.minimum((sizes - kinds[:, 3]) / np.maximum(n, 1) / 10, 3)], 1)
    # Square roots tell a small share from none.
    return np.concatenate([shares, np.sqrt(shares), length], 1)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def _descend(gradient, size: int, steps: int = 1500, rate: float = 0.05) -> np.ndarray:
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        m += 0.1 * (g - m)
        v += 0.01 * (g * g - v)
        w = w - rate * (1 - t / steps) * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return w


def good_share(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the share of good texts among the unlabelled."""

    def gradient(w: np.ndarray) -> np.ndarray:
        return -good.T @ (1 - _sigmoid(good @ w)) / len(good) + unlabelled.T @ _sigmoid(unlabelled @ w) / len(unlabelled) + 1e-3 * w

    w = _descend(gradient, good.shape[1])
    reached = unlabelled @ w >= np.quantile(good @ w, 0.3)
    return float(np.clip(reached.mean() / 0.7, 0.05, 0.98))


def train(good: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Weights of a logistic model, the last one its bias."""
    if not len(good) or not len(unlabelled):
        return np.zeros(FEATURES + 1)
    good, unlabelled = (np.concatenate([x, np.ones((len(x), 1))], 1) for x in (good, unlabelled))
    share = good_share(good, unlabelled)

    def gradient(w: np.ndarray) -> np.ndarray:
        p, u = _sigmoid(good @ w), _sigmoid(unlabelled @ w)
        # The loss of a text is the probability of the wrong answer.
        called_good = good.T @ (p * (1 - p)) / len(good)
        as_bad = unlabelled.T @ (u * (1 - u)) / len(unlabelled) - share * called_good
        # Below zero the model has fitted chance: undo that part instead.
        return (as_bad - share * called_good if u.mean() >= share * p.mean() else -as_bad) + 1e-4 * w

    return _descend(gradient, good.shape[1])


def _sample(texts: DataFrame, rows: int, among: DataFrame | None = None) -> np.ndarray:
    @F.arrow_udf("array<double>")
    def look(batch: pa.Array) -> pa.Array:
        return pa.array(list(features(batch)), pa.list_(pa.float64()))

    return np.array([r[0] for r in sampled(texts, rows, among).select(look("text")).collect()], float).reshape(-1, FEATURES)


def quality_report(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows: int = 5000, longest: int = 20_000
) -> DataFrame:
    """One row per row of ``docs``: its id, ``held_out``, ``score`` (the probability
    that the text is good) and ``predicted`` (1 from a score of 0.3).

    Trusted texts are those labelled 1; other labels are not read. The model learns
    from at most ``rows`` trusted and ``rows`` unlabelled texts of at most
    ``longest`` bytes, outside the held-out fold (CRC-32 of the id, modulo 5, is 0).
    Every text is scored whole; null counts as empty. Without trusted texts every
    score is 0.5. Repeated rows get the same score. Other columns are not read.
    """
    spark = prepare(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    open_texts = texts.where((fold("id", 5) != 0) & (F.octet_length("text") <= longest))
    trusted = labels.where(F.col(label_col) == 1).select(F.col(id_col).alias("id")).distinct()
    model = spark.sparkContext.broadcast(train(_sample(open_texts, rows, trusted), _sample(open_texts, rows)).tolist())

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.array(model.value)
        for batch in batches:
            parts = pieces([pa.record_batch([batch], ["text"])], "text")
            found = [_sigmoid(features(p.column("text")) @ weights[:-1] + weights[-1]) for p in parts]
            yield pa.array(np.concatenate(found) if found else np.zeros(0))

    scored = texts.withColumn("score", score("text"))
    return scored.select(F.col("id").alias(id_col), (fold("id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
