import hashlib
import heapq
import random
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from inkstone.llm.conversations import _walk, repair_report, repaired_turns
from inkstone.session import ship_code_by_value

NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
NAMES = {"u": "user", "a": "assistant"}


def repair_by_hand(turns):
    """The report on one conversation, its edits found by trying all, cheapest first."""
    turns = [(turn, *(" " if v is None else v for v in rest)) for turn, *rest in turns]
    turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, *(v.encode() for v in t[1:])))
    faults, seen = [], set()
    for _, role, text in turns:
        words = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not words else "repeated" if (role, text) in seen else "cut" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, i, state, made = heapq.heappop(heap)
        if i == len(turns) and state in (0, 3):
            break
        if (i, state) in done:
            continue
        done.add((i, state))
        other = "a" if state == 2 else "u"
        steps = [(5, "I", i, NEXT[state][other], ((NAMES[other], ""),))]
        if i < len(turns):
            _, role, text = turns[i]
            steps.append((2, "D", i + 1, state, ()))
            if faults[i] in (None, "cut"):
                extra = 5 if faults[i] else 0
                steps.append((1 + extra, "R", i + 1, NEXT[state][other], ((NAMES[other], text),)))
                if role[:1] in NEXT[state]:
                    steps.append((extra, "K", i + 1, NEXT[state][role[:1]], ((role, text),)))
        for more, edit, at, then, new in steps:
            heapq.heappush(heap, (cost + more, audit + edit, at, then, made + new))
    numbers = {t[0] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    digest = hashlib.sha256("\n".join(map(":".join, made)).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "repeated", "cut")), illegal, cost, audit, digest), list(made)


def made_up(seed):
    """Turns made up for the test, most of them sound, in conversations of all lengths."""
    pick, rows = random.Random(seed), []
    for conv in range(40):
        for turn in range(pick.choice([1, 2, 5, 9, 60])):
            role = ("user", "assistant")[turn % 2] if pick.random() < 0.8 else pick.choice(["system", "user", "assistant", "tool", "", None])
            text = pick.choice([f"Text {turn}.", f"Text {turn}.", "Yes.", "cut", " \n", None, "Well! \t"])
            rows.append((conv, pick.choice([turn, turn, turn, turn + 3, None]), role, text))
    # One conversation without an id, and a long sound one that a single fault ends.
    rows += [(None, t, "user", f"{t}?") for t in range(3)]
    rows += [(77, t, ("user", "assistant")[t % 2], f"{t}.") for t in range(301)]
    return rows


@pytest.mark.parametrize("seed, chunk", [(1, 4096), (2, 5), (3, 2)])
def test_repair_matches_trying_all_edits(spark, seed, chunk):
    rows = made_up(seed)
    turns = spark.createDataFrame([(*r, "kept", 1) for r in rows], "conv_id long, turn long, role string, text string, at string, conv int")
    by_id = {}
    for conv, *turn in rows:
        by_id.setdefault(conv, []).append(turn)
    wanted = {conv: repair_by_hand(found) for conv, found in by_id.items()}
    assert {r[0]: tuple(r[1:]) for r in repair_report(turns, chunk=chunk).collect()} == {c: w[0] for c, w in wanted.items()}
    made = {}
    for conv, position, role, text in sorted(repaired_turns(turns, chunk=chunk).collect(), key=lambda r: (str(r[0]), r[1])):
        assert position == len(made.setdefault(conv, []))
        made[conv].append((role, text))
    assert made == {c: w[1] for c, w in wanted.items() if w[1]}


def test_conversations_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(none).count() == 0
    lost = spark.createDataFrame([(5,), (5,), (None,)], "conv_id long")
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert {r[0]: tuple(r[1:]) for r in repair_report(none, lost).collect()} == {5: empty, None: empty}


def test_workers_need_no_installed_package(tmp_path):
    ship_code_by_value()
    sent = cloudpickle.dumps(_walk("conv_id long, audit string", False))
    # -I leaves out this folder and PYTHONPATH, as on an executor without the package.
    load = "import pickle, sys; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-I", "-c", load], input=sent, cwd=tmp_path, check=True)
