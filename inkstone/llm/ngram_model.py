"""Scoring texts with a word-pair model kept in a log-frequency Bloom filter.

The filter holds quantised counts: a word or pair is put in once for every count
level that it reaches, and its count is read back by probing level after level
until one is missing. A word's probability after another mixes the share of that
pair among the pairs of the first word with the word's own share of all tokens.
Several mixing weights are tried at once, and the base model with them; a text's
probability is their mean, so it is a probability too.

A filter takes some absent pairs for present ones, and each of them would get a share
of its own. So the first level is probed more often the more words there are: all
absent pairs of a word together then get less than ``STRAY`` of a count on average.

A small filter goes to the workers whole. A large one is never put together: texts are
dealt into groups, and each group sends its pairs once to the parts of the filter they
belong to. A part is filled with the counts that came with them, and answers at once.

Exact counts of frequent words go to the workers as well. Words below that are
joined with the table of counts for the exact base score; none of them is frequent
enough to make such a join uneven.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, pairwise
from math import ceil, log, log2, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstone.llm.storage import fold, pieces, prepare, saved, utf8
from inkstone.llm.words import BASE, mix, words_of

END = np.uint64(0x656E64206F662E2E)  # stands for the end of a text
SMOOTHING = 0.1
# Count levels, a factor of at most 1.5 apart: 1, 2, 3, 4, 6, 8, 12, 16, ...
LEVELS = np.array(sorted({1, *(k << i for i in range(40) for k in (2, 3))}), np.int64)
PROBES = 6  # of each level but the first
STRAY = 1 / 16
WEIGHTS = (0.2, 0.8)  # of the pair's share
GROUP = 1 << 21  # tokens counted in one part of the filter


class Slice(NamedTuple):
    """Neighbouring parts of the filter, as plain values that a broadcast can hold.
    The filter has ``parts`` parts, and a key lies in one of them."""

    filter: bytes
    starts: bytes  # the first bit of each part held, and the end
    first: int
    parts: int
    probes: int  # of the first level


def _tokens(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text followed by an end, and the texts' lengths
    in tokens."""
    words = words_of(texts, lower=True)
    return np.insert(words.hashes, words.first[1:], END), np.diff(words.first) + 1


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before; the first follows an end."""
    return mix(np.concatenate([[END], tokens[:-1]]) * np.uint64(BASE) + tokens)


def _place(keys: np.ndarray, level: int, probe: int, bits: np.ndarray | np.uint64) -> np.ndarray:
    """The bit, within a part of so many bits, of keys at a level."""
    h = mix(keys + np.uint64((level << 8 | probe) * BASE & (1 << 64) - 1))
    return (h >> np.uint64(32)) * bits >> np.uint64(32)


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part that each hash belongs to."""
    return (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)


def _probes(distinct: int) -> int:
    """How often to probe the first level, so that among ``distinct`` absent keys less
    than ``STRAY`` seem present. Each probe halves their number."""
    return max(PROBES, ceil(log2((distinct + 1) / STRAY)))


def _filled(keys: np.ndarray, counts: np.ndarray, probes: int) -> bytes:
    """One part of the filter, large enough that about half of its bits stay empty."""
    reached = np.searchsorted(LEVELS, counts, side="right")
    set_bits = probes * len(keys) + PROBES * int((reached - 1).sum())
    bits = np.zeros(max(64, ceil(set_bits / log(2) / 8) * 8), bool)
    for level in range(reached.max(initial=0)):
        keys, reached = keys[reached > level], reached[reached > level]
        for probe in range(PROBES if level else probes):
            bits[_place(keys, level, probe, np.uint64(len(bits)))] = True
    return np.packbits(bits, bitorder="little").tobytes()


def read_levels(held: Slice, hashes: np.ndarray) -> np.ndarray:
    """How many count levels each hash reaches. All must belong to parts held."""
    filter_, starts = np.frombuffer(held.filter, np.uint8), np.frombuffer(held.starts, np.uint64)
    part = (_part(hashes, held.parts) - np.uint64(held.first)).astype(np.int64)
    start, bits = starts[part], np.diff(starts)[part]
    levels, alive = np.zeros(len(hashes), np.uint8), np.arange(len(hashes))
    for level in range(len(LEVELS)):
        for probe in range(PROBES if level else held.probes):
            # Most absent keys are gone after a probe or two.
            place = _place(hashes[alive], level, probe, bits[alive]) + start[alive]
            alive = alive[(filter_[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
        if not len(alive):
            break
        levels[alive] = level + 1
    return levels


class Model(NamedTuple):
    """What scoring needs besides the filter, as plain values."""

    frequent: bytes  # hashes in order, and their exact counts
    frequent_counts: bytes
    tokens: int
    distinct: int


class Fitted(NamedTuple):
    """A trained model: its totals, the counts of all words as a table, and the filter,
    one row per part, with its first part and the number of parts."""

    model: Model
    counts: DataFrame
    filter: DataFrame
    cuts: list[int]
    probes: int


def _counted(texts: DataFrame) -> DataFrame:
    """Exact count of every token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found, n = np.unique(_tokens(batch.column("text"))[0], return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(n)], ["token", "n"])

    return saved(texts.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")), "token-counts")


def _packed(hashes: np.ndarray, n: np.ndarray, parts: int) -> dict[str, pa.Array]:
    """Distinct keys in order and their counts, as one row for each part they belong to.

    Keys are written as steps from one to the next, all first bytes, then all second
    bytes and so on: the upper bytes of steps are nearly all zero, so they compress."""
    cuts = np.searchsorted(_part(hashes, parts), np.arange(parts + 1))  # parts are in order, as hashes are
    n = np.minimum(n, 2**32 - 1).astype(np.uint32)
    held = [(i, a, b) for i, (a, b) in enumerate(pairwise(cuts)) if b > a]
    steps = [np.diff(hashes[a:b], prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes() for _, a, b in held]
    return {
        "part": pa.array([i for i, _, _ in held], pa.int32()),
        "keys": pa.array(steps, pa.binary()),
        "counts": pa.array([n[a:b].tobytes() for _, a, b in held], pa.binary()),
    }


def _unpacked(keys: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(keys, np.uint8).reshape(8, -1).T)
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


def _words(counts: DataFrame, parts: int) -> DataFrame:
    """All words and their counts, packed for the parts of the filter."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("token").to_numpy().view(np.uint64)
            order = np.argsort(hashes)
            yield pa.record_batch(_packed(hashes[order], batch.column("n").to_numpy()[order], parts))

    return counts.mapInArrow(words, "part int, keys binary, counts binary")


def _summed(group: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """The keys of each row sent to a part; then all distinct keys, which of them each
    key is, and their counts in all."""
    sent = [_unpacked(k) for k in group["keys"].to_pylist()]
    found, at = np.unique(np.concatenate(sent), return_inverse=True)
    return sent, found, at, np.bincount(at, np.frombuffer(b"".join(group["counts"].to_pylist()), np.uint32)).astype(np.int64)


def _filter(texts: DataFrame, counts: DataFrame, parts: int, probes: int) -> DataFrame:
    """Count all pairs, and fill the filter with pairs and words, part by part.

    A task sends each pair once per 4 MB of text, as packed keys and counts, to the
    part it belongs to."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            yield pa.record_batch(_packed(*np.unique(_pairs(_tokens(batch.column("text"))[0]), return_counts=True), parts))

    def fill(group: pa.Table) -> pa.Table:
        _, found, _, n = _summed(group)
        return pa.table({"part": group["part"][:1], "bits": pa.array([_filled(found, n, probes)], pa.binary())})

    sent = texts.mapInArrow(pairs, "part int, keys binary, counts binary").unionByName(_words(counts, parts))
    return saved(sent.groupBy("part").applyInArrow(fill, "part int, bits binary"), "filter")


def filter_slice(filter_: DataFrame, first: int, last: int, parts: int, probes: int) -> Slice:
    """The parts from ``first`` up to ``last``. A part without keys has no row."""
    rows = filter_.where(F.col("part").between(first, last - 1)).toArrow()
    held = dict(zip(rows["part"].to_pylist(), rows["bits"].to_pylist()))
    bits = [held.pop(i, bytes(8)) for i in range(first, last)]
    starts = np.cumsum([0, *(8 * len(b) for b in bits)]).astype(np.uint64)
    return Slice(b"".join(bits), starts.tobytes(), first, parts, probes)


def train(counts: DataFrame, frequent: int) -> Model:
    """The totals, and the exact counts of up to ``frequent`` words."""
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The lowest count that at most ``frequent`` tokens reach, in steps of a quarter.
    steps = counts.groupBy(F.floor(4 * F.log2("n")).alias("step")).count().orderBy(F.desc("step")).collect()
    total, lowest = 0, None
    for step in steps:
        total += step["count"]
        if total > frequent:
            break
        lowest = step["step"]
    chosen = counts.where(F.floor(4 * F.log2("n")) >= (lowest if lowest is not None else 1000)).toArrow()
    hashes, n = chosen["token"].to_numpy().view(np.uint64), chosen["n"].to_numpy()
    order = np.argsort(hashes)
    return Model(hashes[order].tobytes(), n[order].astype(np.int64).tobytes(), tokens, distinct)


def _look_up(hashes: np.ndarray, table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each hash, or -1."""
    if not len(table):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    return np.where(table[at] == hashes, values[at], -1)


class Text(NamedTuple):
    """Tokens of several texts, and what the filter is asked about them."""

    tokens: np.ndarray
    sizes: np.ndarray  # of the texts, in tokens
    exact: np.ndarray  # count of each token, or -1 if it isn't a frequent word
    asked: np.ndarray  # for each token: whether its own count is asked for, and its pair's
    hashes: np.ndarray  # of all that is asked for, text by text


def read(texts: pa.BinaryArray, model: Model) -> Text:
    """The tokens of texts, and what to ask the filter about them."""
    tokens, sizes = _tokens(texts)
    words, at = np.unique(tokens, return_inverse=True)
    exact = _look_up(words, np.frombuffer(model.frequent, np.uint64), np.frombuffer(model.frequent_counts, np.int64))[at]
    asked = np.stack([exact < 0, np.ones(len(tokens), bool)], 1)
    return Text(tokens, sizes, exact, asked, np.stack([tokens, _pairs(tokens)], 1)[asked])


def probabilities(text: Text, levels: np.ndarray, model: Model) -> tuple[np.ndarray, list[np.ndarray]]:
    """Of each token, by the levels of all that was asked for: the probability by itself,
    and after the token before, one for each mixing weight."""
    exact = text.exact
    reached = np.zeros(text.asked.shape, np.uint8)
    reached[text.asked] = levels
    counts, pairs = np.concatenate([[0], LEVELS])[reached].T
    known = exact >= 0
    alone = (np.where(known, exact, counts) + SMOOTHING) / (model.tokens + SMOOTHING * (model.distinct + 1))
    # A rare word's count lies below the next level, which bounds the pair's share.
    most = np.where(known, exact, LEVELS[reached[:, 0]] - 1)
    before = np.roll(most, 1)  # the last token is an end, as is the one before the first
    pairs = np.minimum(pairs, np.minimum(before, most))  # no pair is more frequent than its words
    share = pairs / np.maximum(before, 1)
    return alone, [w * share + (1 - w) * alone for w in WEIGHTS]


def _score(text: Text, levels: np.ndarray, model: Model) -> dict[str, pa.Array]:
    """Score texts by the levels of all that was asked for."""
    n, known = len(text.sizes), text.exact >= 0
    row = np.repeat(np.arange(n), text.sizes)
    alone, mixtures = probabilities(text, levels, model)
    logs = [np.bincount(row, np.log10(p), n) for p in mixtures]
    lists = np.searchsorted(row[~known], np.arange(n + 1))
    return {
        "n_tokens": pa.array(text.sizes),
        "known": pa.array(np.bincount(row[known], minlength=n)),
        "base": pa.array(np.bincount(row[known], np.log10(alone)[known], n).astype(float)),
        "logs": pa.array(list(np.stack(logs, 1)), pa.list_(pa.float64())),
        "rare": pa.ListArray.from_arrays(pa.array(lists.astype(np.int32)), pa.array(text.tokens[~known].view(np.int64))),
    }


def _scored_in_groups(texts: DataFrame, counts: DataFrame, model: Broadcast, parts: int, probes: int, schema: str) -> DataFrame:
    """Score ``texts`` without ever holding more than one part of the filter.

    Texts are dealt into groups by a hash of the row, so that a group is the same when it
    asks and when it gets its answers; both read the same shuffled texts."""
    row = F.pmod(F.xxhash64("id", "text"), F.lit(4 * parts)).cast("int")
    groups = texts.select(row.alias("group"), "id", "text", (fold("id", 10) != 0).alias("learned")).groupBy("group")

    def ask(group: pa.Table) -> pa.Table:
        """All that a group wants to know, with the pairs' counts in its training texts."""
        group = group.combine_chunks()
        text = read(group["text"].chunk(0), Model(*model.value))
        hashes, at = np.unique(text.hashes, return_inverse=True)
        # A word's own count comes from the table of counts.
        is_pair = np.broadcast_to([False, True], text.asked.shape)[text.asked]
        learned = np.repeat(np.repeat(group["learned"].to_numpy(), text.sizes), text.asked.sum(1))
        sent = _packed(hashes, np.bincount(at, is_pair & learned), parts)
        return pa.table({"group": pa.array([group["group"][0].as_py()] * len(sent["part"]), pa.int32()), **sent})

    def answer(sent: pa.Table) -> pa.Table:
        keys, found, at, n = _summed(sent)
        bits = _filled(found[n > 0], n[n > 0], probes)
        part = sent["part"][0].as_py()
        held = Slice(bits, np.array([0, 8 * len(bits)], np.uint64).tobytes(), part, parts, probes)
        levels = read_levels(held, found)[at].tobytes()
        answers = [levels[a:b] for a, b in pairwise(accumulate(map(len, keys), initial=0))]
        asked = pa.table({"group": sent["group"], "part": sent["part"], "levels": pa.array(answers, pa.binary())})
        return asked.filter(asked["group"].is_valid())

    def score(group: pa.Table, answers: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        text = read(group["text"].chunk(0), Model(*model.value))
        levels = np.frombuffer(b"".join(answers.sort_by("part")["levels"].to_pylist()), np.uint8)
        found = _score(text, levels[np.unique(text.hashes, return_inverse=True)[1]], Model(*model.value))
        return pa.table({"id": group["id"], **found})

    asked = groups.applyInArrow(ask, "group int, part int, keys binary, counts binary")
    sent = asked.unionByName(_words(counts, parts), allowMissingColumns=True)
    answers = sent.groupBy("part").applyInArrow(answer, "group int, part int, levels binary")
    return groups.cogroup(answers.groupBy("group")).applyInArrow(score, schema)


def _learned(training: DataFrame, frequent: int, part_tokens: int = GROUP) -> tuple[DataFrame, Model, int, int]:
    """The counts of all words, the totals, and the filter's parts and probes."""
    prepare(training.sparkSession)
    counts = _counted(training)
    model = train(counts, frequent)
    return counts, model, max(1, ceil(model.tokens / part_tokens)), _probes(model.distinct)


def fit(training: DataFrame, frequent: int = 1 << 20) -> Fitted:
    """Learn from the column ``text`` (bytes, without nulls) of all rows."""
    counts, model, parts, probes = _learned(training, frequent)
    return Fitted(model, counts, _filter(training, counts, parts, probes), [0, parts], probes)


def score_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", frequent: int = 1 << 20, slice_bytes: int = 1 << 26) -> DataFrame:
    """One row per row of ``docs``: its id, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` and ``score``, both
    log10 probabilities of the whole text.

    Tokens are words in lower case (A to Z) and an end after each text; null texts
    are an end alone. The model learns from all texts outside the held-out fold
    (CRC-32 of the id, modulo 10, is 0). The base score adds 0.1 to the count of
    every token and of one unknown. Repeated rows count, and are scored, each time.
    Other columns are not read. The workers get 16 bytes for each of up to
    ``frequent`` words, and the filter if it takes at most ``slice_bytes``. Parts of a
    larger one answer where they are made, with the same scores.
    """
    spark = prepare(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    training = texts.where(fold("id", 10) != 0).select("text")
    counts, model, parts, probes = _learned(training, frequent, min(GROUP, max(1, slice_bytes // 8)))
    known = spark.sparkContext.broadcast(tuple(model))
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, known long, base double, logs array<double>, rare array<long>"
    # A token brings a word and a pair at most, each of under 8 bytes.
    if 16 * model.tokens > slice_bytes:
        scored = _scored_in_groups(texts, counts, known, parts, probes, schema)
    else:
        filter_ = _filter(training, counts, parts, probes)
        held = spark.sparkContext.broadcast(tuple(filter_slice(filter_, 0, parts, parts, probes)))

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = Model(*known.value)
            for batch in pieces(batches, "text", 1 << 20):
                text = read(batch.column("text"), model)
                found = _score(text, read_levels(Slice(*held.value), text.hashes), model)
                yield pa.record_batch([batch.column("id"), *found.values()], ["id", *found])

        scored = texts.mapInArrow(score, schema)
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    scale = model.tokens + SMOOTHING * (model.distinct + 1)
    rest = (
        scored.select("row", F.explode("rare").alias("token"))
        .join(counts, "token", "left")
        .groupBy("row")
        .agg(F.count("n").alias("more_known"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + SMOOTHING) / scale)).alias("more_base"))
    )
    base = F.col("base") + F.coalesce("more_base", F.lit(0.0))
    options = F.concat(F.array("base_score"), F.col("logs"))
    best = F.array_max(options)
    mean = best + F.log10(F.aggregate(options, F.lit(0.0), lambda total, x: total + F.pow(F.lit(10.0), x - best))) - log10(1 + len(WEIGHTS))
    return (
        scored.join(rest, "row", "left")
        .withColumn("base_score", base)
        .select(
            F.col("id").alias(id_col),
            (fold("id", 10) == 0).alias("held_out"),
            "n_tokens",
            (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
            F.lit(model.tokens).cast("long").alias("train_tokens"),
            "base_score",
            mean.alias("score"),
        )
    )
