"""Toxicity of texts from the averaged vectors of their subwords.

Each word is a bag of character n-grams, with its edges marked, and each n-gram
has a vector. A passage's vector is the mean over the n-grams of its words, and a
linear softmax turns it into probabilities. Vectors and softmax are trained
jointly. A misspelling never seen in training still shares most of its n-grams
with the word it hides. A text is as toxic as its most toxic passage, so that a few
words weigh as much in a long text as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstone.llm.storage import fold, pieces, prepare, sampled, unused, utf8
from inkstone.llm.words import Words, mix, runs, whole_runs, words_of

GRAMS = (3, 4, 5, 6)
BUCKETS = 1 << 17
PASSAGE = 6  # words
WARM = 4  # epochs over all passages
SCALE = 100  # mean vectors lie close together, so they are stretched


def _grams(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of the chosen words, and which of them each is of."""
    data = words.data.tobytes()
    marked = b"\n".join(b"<" + data[a:b] + b">" for a, b in zip(words.starts[chosen].tolist(), words.ends[chosen].tolist()))
    letters = np.frombuffer(marked.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    breaks = np.flatnonzero(letters == 10)
    first = np.concatenate([[0], breaks - np.arange(len(breaks)), [len(letters) - len(breaks)]])
    letters = letters[letters != 10].astype(np.uint64)
    buckets, owners = [], []
    for n in GRAMS:
        at = np.flatnonzero(whole_runs(first, n))
        buckets.append((runs(letters, n)[at] & np.uint64(BUCKETS - 1)).astype(np.int64))
        owners.append(np.searchsorted(first, at, side="right") - 1)
    return np.concatenate(buckets), np.concatenate(owners)


def _passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The passage of each word, and each text's first passage. A text is cut into
    equal passages of ``PASSAGE`` words or somewhat more; a shorter one is a single
    passage."""
    sizes = np.diff(words.first)
    cuts = np.maximum(sizes // PASSAGE, 1)
    first = np.concatenate([[0], np.cumsum(cuts)])
    text = np.repeat(np.arange(len(sizes)), sizes)
    return first[text] + (np.arange(len(text)) - words.first[text]) * cuts[text] // sizes[text], first


def _first_uses(words: Words, passage: np.ndarray) -> np.ndarray:
    """Where each passage uses a word for the first time. Only these uses count, or
    a word that fills a passage would decide alone, however little is known of it."""
    return np.unique(words.hashes ^ mix(passage.astype(np.uint64)), return_index=True)[1]


def _spans(first: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the chosen groups, where group ``i`` starts at ``first[i]``,
    and the place in ``chosen`` of the group that each is of."""
    sizes = first[chosen + 1] - first[chosen]
    group = np.repeat(np.arange(len(chosen)), sizes)
    return np.arange(len(group)) + (first[chosen] - np.cumsum(sizes) + sizes)[group], group


def train(texts: list[bytes], toxic: np.ndarray, size: int = 4, epochs: int = 12, rate: float = 0.02, decay: float = 3e-4, seed: int = 7) -> tuple[np.ndarray, float]:
    """Fit n-gram vectors and softmax. Returns what scoring needs of them: each
    bucket's part in the log odds of toxicity, and the log odds of a text without
    any n-gram. N-grams of few passages say nothing about others and get no part.

    Which passage makes a text toxic isn't known. The first epochs take a text's
    label for all its passages, which share one vote, so that long texts weigh no
    more than short ones. The others take the passage that now looks most toxic."""
    random = np.random.default_rng(seed)
    words = words_of(pa.array(texts, pa.binary()), lower=True)
    _, chosen, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    # Half a toxic text against a clean one, so that nothing looks toxic without evidence.
    votes = np.bincount(toxic, minlength=2) + np.array([1, 0.5])
    bias = np.log(votes / votes.sum()).astype(np.float32)
    if not len(chosen):
        return np.zeros(BUCKETS, np.float32), float(bias[1] - bias[0])
    grams, owners = _grams(words, chosen)
    of_word, begins = _passages(words)
    length = np.bincount(of_word, np.bincount(owners, minlength=len(chosen))[which], begins[-1])
    uses = np.sort(_first_uses(words, of_word))
    word, passage = which[uses], of_word[uses]
    share = (SCALE / np.maximum(length, 1))[passage]
    first_use = np.searchsorted(passage, np.arange(begins[-1] + 1))

    common = np.bincount(grams, np.bincount(word, minlength=len(chosen))[owners], BUCKETS) >= min(10, max(2, len(texts) // 300))
    used = np.flatnonzero(common)
    order = np.flatnonzero(common[grams])
    order = order[np.argsort(owners[order], kind="stable")]
    gram, first_gram = (np.cumsum(common) - 1)[grams[order]], np.searchsorted(owners[order], np.arange(len(chosen) + 1))

    vectors = random.normal(0, 0.1, (len(used), size)).astype(np.float32)
    softmax = random.normal(0, 0.1, (size, 2)).astype(np.float32)
    params = [vectors, softmax, bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    text = np.repeat(np.arange(len(texts)), np.diff(begins))
    label, vote = toxic[text], 1 / np.diff(begins)[text]
    step = 0
    for epoch in range(epochs):
        batch_of = np.arange(begins[-1])
        if epoch >= WARM:
            odds = np.bincount(owners[order], (vectors @ (softmax[:, 1] - softmax[:, 0]))[gram], len(chosen))
            odds = np.bincount(passage, odds[word] * share, begins[-1])
            batch_of, vote = np.lexsort((odds, text))[begins[1:] - 1], np.ones(begins[-1])
        batches = np.array_split(random.permutation(batch_of), max(1, len(texts) // 64))
        for b, batch in enumerate(batches):
            step += 1
            at, row = _spans(first_use, batch)
            needed, place = np.unique(word[at], return_inverse=True)
            parts, owner = _spans(first_gram, needed)
            parts = gram[parts]
            means = np.stack([np.bincount(row, np.bincount(owner, vectors[parts, k], len(needed))[place] * share[at], len(batch)) for k in range(size)], 1)
            logits = means @ softmax + bias
            wrong = np.exp(logits - logits.max(1, keepdims=True))
            wrong /= wrong.sum(1, keepdims=True)
            wrong[np.arange(len(batch)), label[batch]] -= 1
            wrong *= (vote[batch] / vote[batch].sum())[:, None]
            back = wrong @ softmax.T
            pull = np.stack([np.bincount(parts, np.bincount(place, back[row, k] * share[at], len(needed))[owner], len(used)) for k in range(size)], 1)
            for p, g, (m, v) in zip(params, [pull + decay * vectors, means.T @ wrong, wrong.sum(0)], moments):
                # Adam, with steps that shrink to nothing.
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (1 - (epoch + b / len(batches)) / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = SCALE * vectors @ (softmax[:, 1] - softmax[:, 0])
    return weights, float(bias[1] - bias[0])


def scores(texts: pa.BinaryArray, weights: np.ndarray, bias: float) -> np.ndarray:
    """The probability of toxicity of each text, that of its most toxic passage.
    Words that occur often in the batch are cut into n-grams once."""
    words = words_of(texts, lower=True)
    _, chosen, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    if not len(chosen):
        return np.full(len(texts), 1 / (1 + np.exp(-bias)))
    grams, owners = _grams(words, chosen)
    sums, counts = np.bincount(owners, weights[grams], len(chosen)), np.bincount(owners, minlength=len(chosen))
    passage, first = _passages(words)
    once = _first_uses(words, passage)
    total, n = np.bincount(passage[once], sums[which[once]], first[-1]), np.bincount(passage, counts[which], first[-1])
    odds = np.maximum.reduceat(total / np.maximum(n, 1), first[:-1])
    return 1 / (1 + np.exp(-np.clip(bias + odds, -700, 700)))


def training_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int, most_bytes: int) -> DataFrame:
    """Up to ``rows`` labelled texts with ``most_bytes`` in total, outside the held-out
    fold, chosen by a hash of their id: ``text`` and ``label``, in a fixed order."""
    known = labels.where(F.col(label_col).isin(0, 1) & (fold(id_col, 5) != 0)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    texts = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text")).where(F.octet_length("text") > 0)
    chosen = sampled(texts, rows, known.select("id").distinct(), most_bytes)
    return chosen.join(known, "id").orderBy(F.xxhash64("id"), "text", "label").limit(rows).select("text", "label")


def trained(sample: DataFrame) -> tuple[np.ndarray, float]:
    """``train`` on a sample of bounded size, in a task. Only the weights reach the
    driver, which needs no memory for texts or training."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += batch.column("text").to_pylist()
            labels += batch.column("label").to_pylist()
        weights, bias = train(texts, np.array(labels, np.int64))
        yield pa.record_batch([pa.array([weights.tobytes()], pa.binary()), pa.array([bias])], ["weights", "bias"])

    # An empty sample may have no partition, and so no task.
    found = sample.coalesce(1).mapInArrow(fit, "weights binary, bias double").first()
    return (np.frombuffer(found.weights, np.float32), found.bias) if found else train([], np.zeros(0, np.int64))


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", rows: int = 4000, most_bytes: int = 1 << 24, score_col: str = "score"
) -> DataFrame:
    """All columns of ``docs`` with ``score_col``, the probability that a text
    is toxic. A column of that name is replaced.

    The model learns from at most ``rows`` labelled texts, whole and of any length, of
    at most ``most_bytes`` together, so that training has a fixed size. Labels of the
    held-out fold (CRC-32 of the id, modulo 5, is 0) and null labels are not used.
    Every text is scored whole. Null and empty texts, and all texts if there are no
    labels, get the score of a text without words, which is 1/3 if there are no labels.
    """
    spark = prepare(docs.sparkSession)
    model = spark.sparkContext.broadcast(trained(training_sample(docs, labels, id_col, text_col, label_col, rows, most_bytes)))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, bias = model.value
        for texts in batches:
            parts = pieces([pa.record_batch([texts], ["text"])], "text")
            found = [scores(p.column("text"), weights, bias) for p in parts]
            yield pa.array(np.concatenate(found) if found else np.zeros(0))

    return docs.withColumn(score_col, score(utf8(text_col)))


def toxicity_report(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``held_out``, ``score`` and
    ``predicted`` (1 from a score of 0.5)."""
    scored = toxicity_scores(docs.select(id_col, text_col), labels, id_col, text_col)
    return scored.select(id_col, (fold(id_col, 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score is below 0.5, with their columns."""
    score = unused("toxicity", docs)
    return toxicity_scores(docs, labels, id_col, text_col, score_col=score).where(F.col(score) < 0.5).drop(score)
