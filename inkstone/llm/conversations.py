"""Repair of conversations whose turns were lost, repeated, cut or mislabelled.

A sound conversation is an optional system turn and then user and assistant in
turn, or nothing at all. Each turn can be kept, given the other role, or deleted,
and empty turns can be inserted. The cheapest edits are found as in Viterbi's
algorithm: going back from the end, every turn gets a vector of costs, one per
state of the conversation before it, and a walk from the start then follows the
least costs.

A conversation may be too long for one task to go through twice, so its turns are
cut into chunks that run at once. Each starts from a guess: the costs at the end of
a conversation. Fix-up passes then rerun the chunks whose guess differs from what
the next chunk found by more than a constant, as a constant changes no choice. Few
do, as most faults make the costs before them independent of those after. Each pass
also hands its costs on through longer runs of chunks, so the number of passes
grows with the logarithm of their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstone.llm.sharding import numbered
from inkstone.llm.storage import prepare, saved

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
SPACES = " \t\n\x0b\x0c\r"
# States: nothing yet, after a system turn, after a user's, after an assistant's.
FOLLOWS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "-": {}}
# The state after the one turn that can be made up or re-roled to in each state.
MADE = (2, 2, 3, 2)
NAMES = {2: "user", 3: "assistant"}
END = (0, 2 * INSERT, INSERT, 0)
# A turn's letter tells its role and fault: upper case if it must go, and for a
# truncated turn the next letter of the alphabet.
SOUND, GONE, CUT = "sua-", "SUA_", "tvb+"

Costs = tuple[int, int, int, int]

# What was worked out before. Plain dictionaries travel to workers with the code; the
# wrapper of functools.cache would need the package there.
_known_costs: dict[tuple[str, Costs], Costs] = {}
_known_edits: dict[tuple[str, Costs, int], tuple[str, int]] = {}


def _options(letter: str, after: Costs, state: int) -> dict[str, tuple[int, int]]:
    """Cost and next state of each edit of a turn but insertion."""
    options = {"D": (DELETE + after[state], state)}
    if letter not in GONE:
        extra = TRUNCATED if letter in CUT else 0
        role = SOUND[CUT.index(letter)] if extra else letter
        if state in FOLLOWS[role]:
            options["K"] = (KEEP + extra + after[FOLLOWS[role][state]], FOLLOWS[role][state])
        options["R"] = (REROLE + extra + after[MADE[state]], MADE[state])
    return options


def _before(letter: str, after: Costs) -> Costs:
    """The costs before a turn from those after it."""
    if (letter, after) not in _known_costs:
        costs = [min(_options(letter, after, s).values())[0] for s in range(4)]
        for s in (2, 3, 2, 1, 0):
            costs[s] = min(costs[s], INSERT + costs[MADE[s]])
        _known_costs[letter, after] = tuple(costs)
    return _known_costs[letter, after]


def _level(costs: Costs) -> Costs:
    """The costs less a constant."""
    return tuple(c - min(costs) for c in costs)


def _all_after(letters: str, end: Costs) -> list[Costs]:
    """The levelled costs before the first turn of a chunk, and after each one."""
    found = [_level(end)]
    for letter in reversed(letters):
        found.append(_level(_before(letter, found[-1])))
    return found[::-1]


def _edits(letter: str, after: Costs, state: int) -> tuple[str, int]:
    """The cheapest edits at a turn, with turns inserted before it, and the state
    they lead to. Of several, the first in alphabetical order."""
    if (letter, after, state) not in _known_edits:
        _known_edits[letter, after, state] = _cheapest(letter, after, state)
    return _known_edits[letter, after, state]


def _cheapest(letter: str, after: Costs, state: int) -> tuple[str, int]:
    options = _options(letter, after, state)
    before = _before(letter, after)
    options["I"] = (INSERT + before[MADE[state]], MADE[state])
    edit = min(e for e, (cost, _) in options.items() if cost == before[state])
    if edit != "I":
        return edit, options[edit][1]
    rest, last = _edits(letter, after, MADE[state])
    return "I" + rest, last


def _letters(rows: DataFrame) -> DataFrame:
    """``conv``, ``at`` and ``letter`` of every turn. A turn repeats an earlier
    one if it isn't the first of its conversation with that role and text."""
    last = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    marks = rows.select("conv", "at", "role", F.sha2("text", 256).alias("text"), last.alias("last"))
    first = marks.groupBy("conv", "role", "text").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    role = F.substring("role", 1, 1)
    role = F.when(role.isin("s", "u", "a"), role).otherwise("-")
    gone = (F.col("last") == "") | F.col("first").isNull()
    letter = F.when(gone, F.translate(role, SOUND, GONE)).when(F.col("last").isin(*".!?"), role).otherwise(F.translate(role, SOUND, CUT))
    return marks.join(first, "at", "left").select("conv", "at", letter.alias("letter"))


def _settled(chunks: DataFrame) -> DataFrame:
    """``chunks`` with ``end``, the costs after their last turn less a constant."""

    def rerun(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None
        for batch in batches:
            ends, starts = [], []
            for conv, chunk, letters, end, start, next_start in zip(*(batch.column(c).to_pylist() for c in ("conv", "chunk", "letters", "end", "start", "next_start"))):
                if known and known[:2] == (conv, chunk + 1):
                    next_start = known[2]
                wanted = next_start or list(_level(END))
                if wanted != end:
                    end, start = wanted, list(_all_after(letters, tuple(wanted))[0])
                known = conv, chunk, start
                ends.append(end)
                starts.append(start)
            kept = [batch.column(c) for c in ("conv", "chunk", "at", "letters")]
            yield pa.record_batch([*kept, pa.array(ends, pa.list_(pa.int32())), pa.array(starts, pa.list_(pa.int32()))], ["conv", "chunk", "at", "letters", "end", "start"])

    kind = chunks.schema["conv"].dataType.simpleString()
    nothing = F.lit(None).cast("array<int>")
    guessed, run = chunks.withColumns({"end": nothing, "start": nothing}), 1
    while True:
        after = guessed.select(F.col("conv").alias("next_conv"), (F.col("chunk") - 1).alias("next_chunk"), F.col("start").alias("next_start"))
        beside = guessed.join(after, F.expr("chunk = next_chunk and conv <=> next_conv"), "left").drop("next_conv", "next_chunk")
        if run > 1 and not beside.where("next_start <> end").limit(1).count():
            return guessed.drop("start")
        in_runs = beside.repartition("conv", F.floor(F.col("chunk") / run)).sortWithinPartitions("conv", F.desc("chunk"))
        guessed = saved(in_runs.mapInArrow(rerun, f"conv {kind}, chunk long, at long, letters string, end array<int>, start array<int>"), "chunks")
        run *= 16


class _Conversation:
    """What is known of a conversation up to some turn."""

    def __init__(self, conv):
        self.conv, self.state, self.cost = conv, 0, 0
        self.turns, self.low, self.high = 0, None, None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.role = 0, None
        self.audit, self.length, self.digest = [], 0, hashlib.sha256()

    def chunk(self, letters: str, end: list[int] | None) -> None:
        self.plan = zip(letters, _all_after(letters, tuple(end) if end else END)[1:])

    def add(self, role: str, text: str) -> tuple:
        line = f"{role}:{text}"
        self.digest.update((f"\n{line}" if self.length else line).encode())
        self.length += 1
        return self.conv, self.length - 1, role, text

    def inserted(self) -> tuple:
        self.audit.append("I")
        self.cost += INSERT
        self.state = MADE[self.state]
        return self.add(NAMES[self.state], "")

    def turn(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        """Take one turn and give the turns that stand in its place."""
        if turn is not None and turn != self.high:
            self.turns, self.high = self.turns + 1, turn
            self.low = turn if self.low is None else self.low
        self.illegal += self.role is not None and self.role + role[:1] not in ("su", "ua", "au")
        self.role = role[:1]
        letter, after = next(self.plan)
        fault = "blank" if not text.strip(SPACES) else "duplicate" if letter in GONE else "truncated" if letter in CUT else None
        if fault:
            self.faults[fault] += 1
        edits, state = _edits(letter, after, self.state)
        for _ in edits[:-1]:
            yield self.inserted()
        self.audit.append(edits[-1])
        self.state = state
        self.cost += {"K": KEEP, "R": REROLE, "D": DELETE}[edits[-1]]
        if edits[-1] != "D":
            self.cost += TRUNCATED if fault == "truncated" else 0
            yield self.add(role if edits[-1] == "K" else NAMES[state], text)

    def finish(self, as_turns: bool) -> list[tuple]:
        """The last turns to insert, or the report on the whole conversation."""
        made = []
        while END[self.state]:
            made.append(self.inserted())
        if as_turns:
            return made
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return [(self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())]


def _walk(kind: str, as_turns: bool):
    """Walk through conversations, each given as a row without anything but its id,
    then its turns, with the plan of a chunk before the first turn of each."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            out = []
            for conv, at, letters, end, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "at", "letters", "end", "turn", "role", "text"))):
                if at < 0:
                    out += now.finish(as_turns) if now else []
                    now = _Conversation(conv)
                elif letters:
                    now.chunk(letters, end)
                else:
                    made = list(now.turn(turn, role, text))
                    out += made if as_turns else []
            yield _batch(out, kind, batch.schema.field("conv").type)
        if now:
            yield _batch(now.finish(as_turns), kind, batch.schema.field("conv").type)

    return walk


def _batch(rows: list[tuple], kind: str, id_type: pa.DataType) -> pa.RecordBatch:
    names, types = zip(*(field.split() for field in kind.split(", ")))
    arrow = [id_type, *({"long": pa.int64(), "string": pa.string()}[t] for t in types[1:])]
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, arrow)], list(names))


def _repaired(turns: DataFrame, conversations: DataFrame | None, id_col: str, chunk: int, columns: str, as_turns: bool) -> DataFrame:
    prepare(turns.sparkSession)
    texts = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    slim = turns.select(F.col(id_col).alias("conv"), F.col("turn").cast("long").alias("turn"), *texts)
    rows = numbered(slim, ["conv", "turn", "role", "text"], "at")
    letters = F.array_sort(F.collect_list(F.struct("at", "letter")))
    found = saved(_letters(rows).groupBy("conv", F.floor(F.col("at") / chunk).alias("chunk")).agg(letters.alias("found")), "chunks")
    chunks = found.select("conv", "chunk", F.col("found")[0]["at"].alias("at"), F.array_join("found.letter", "").alias("letters"))
    # Only a chunk that reaches the edge of its cell can go on in the next.
    edge = (F.col("at") % chunk == 0) | ((F.col("at") + F.length("letters")) % chunk == 0)
    plans = chunks.where(~edge).drop("chunk").unionByName(_settled(chunks.where(edge)).drop("chunk"), allowMissingColumns=True)

    ids = turns.select(F.col(id_col).alias("conv"))
    if conversations is not None:
        ids = ids.union(conversations.select(id_col))
    stream = ids.distinct().withColumn("at", F.lit(-1).cast("long"))
    for part in (plans, rows):
        stream = stream.unionByName(part, allowMissingColumns=True)
    stream = stream.repartition("conv").sortWithinPartitions("conv", "at", F.col("letters").isNull())
    kind = f"{id_col} {turns.schema[id_col].dataType.simpleString()}, {columns}"
    return stream.mapInArrow(_walk(kind, as_turns), kind)


def repaired_turns(turns: DataFrame, id_col: str = "conv_id", chunk: int = 4096) -> DataFrame:
    """The turns of all conversations after repair: the id, ``position`` from 0,
    ``role`` and ``text``. Conversations that need no turn have none."""
    return _repaired(turns, None, id_col, chunk, "position long, role string, text string", True)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", chunk: int = 4096) -> DataFrame:
    """One row per conversation of ``turns`` (id, ``turn``, ``role``, ``text``), and
    per further id of ``conversations``, for conversations that lost every turn.

    ``gaps`` counts the turn numbers missing between the least and the largest.
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault: no
    text, a role and text seen before, no full stop, question or exclamation mark at
    the end. ``illegal`` counts neighbours whose roles can't follow each other.
    ``audit`` holds the initials of the cheapest edits in order (keep, re-role,
    delete, insert), ``cost`` what they cost, and ``repaired_sha256`` the digest of
    the repaired turns as lines of ``role:text``.

    Blank and repeated turns are always deleted. A truncated one costs extra unless
    it is deleted. Turns go by number, null first, and those that share a number by
    role and text. A null role or text counts as one space, and a null id is an id.
    Without turns all counts are zero and the audit is empty. One task writes a
    conversation's digest and audit, turn by turn, as a digest has only one order.
    """
    columns = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return _repaired(turns, conversations, id_col, chunk, columns, False)
