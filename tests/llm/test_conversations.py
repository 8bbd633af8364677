"""Repair of conversations, compared with trying all edits. All turns are made up for the tests."""

import hashlib
import itertools
import re

import numpy as np
import pytest

from spark_ledger.llm import conversation_repair as repair


def cheapest(turns):
    """(cost, audit, roles) over all edits with at most two insertions in a row."""
    gaps = [[("I", 5, r) for r in roles] for n in range(3) for roles in itertools.product("ua", repeat=n)]
    options = [[(tuple(gap),) for gap in gaps]]
    for turn in turns:
        extra = 5 * turn.isupper()
        edits = [("D", 2, "")] + (turn != "-") * [("R", 1 + extra, "u"), ("R", 1 + extra, "a"), ("K", extra, turn.lower())]
        options.append([((edit, *gap),) for edit in edits for gap in gaps])
    found = []
    for chosen in itertools.product(*options):
        edits = [edit for (part,) in chosen for edit in part]
        if re.fullmatch("(s?(ua)+)?", "".join(e[2] for e in edits)):
            found.append((sum(e[1] for e in edits), "".join(e[0] for e in edits)))
    return min(found)


@pytest.mark.parametrize("turns", ["", *"suaxSUAX-", "ua", "au", "sa", "uU", "xX", "-a", "us", "UA", "Su", "ss"])
def test_cheapest_edits(turns):
    assert min(cell for cell in (repair.parse(turns)[end] for end in repair.ENDS) if cell) == cheapest(turns)


def test_longer_conversations_and_any_split():
    rng = np.random.default_rng(5)
    for _ in range(12):
        turns = "".join(rng.choice(list("suaxUA-"), 3))
        assert min(cell for cell in (repair.parse(turns)[end] for end in repair.ENDS) if cell) == cheapest(turns)
    turns = "".join(rng.choice(list("suaxUA-"), 200))
    for cut in (1, 50, 199):
        assert repair.parse(turns) == repair.combine(repair.parse(turns[:cut]), repair.parse(turns[cut:]))


def test_faults_and_repaired_turns(spark):
    talks = {
        1: [(0, "user", "Hi."), (1, "assistant", "Yes?"), (1, "assistant", "Yes?"), (4, "user", "Hi."), (5, "user", "And"), (6, "assistant", "So!")],
        2: [(0, "system", "Be kind."), (1, "assistant", "Fine.")],
        3: [(None, None, None), (None, "user", " \n")],
        None: [(7, "tool", "a: b.\n"), (9, "assistant", "c.")],
    }
    rows = [(conv, *turn) for conv, turns in talks.items() for turn in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    repairs = repair.repair_conversations(frame)
    got = {r.conv_id: tuple(r)[1:] for r in repairs.collect()}
    assert got == {
        1: (2, 0, 2, 1, 2, 8, "KDDDDK"),
        2: (0, 0, 0, 0, 1, 1, "RK"),
        3: (0, 2, 0, 0, 1, 4, "DD"),
        None: (1, 0, 0, 0, 1, 1, "RK"),
    }
    turns = {}
    for r in repair.repaired_turns(frame, repairs).collect():
        turns.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    assert turns[None] == [("R", "user", "a: b.\n"), ("K", "assistant", "c.")] and 3 not in turns
    digests = {r.conv_id: r.sha256 for r in repair.conversation_digests(repair.repaired_turns(frame, repairs)).collect()}
    assert digests == {k: hashlib.sha256("\n".join(f"{r}:{t}" for _, r, t in v).encode()).hexdigest() for k, v in turns.items()}


def test_one_conversation_over_many_tasks(spark):
    """Its parts, parsed apart, give what one parse gives."""
    rng = np.random.default_rng(6)
    roles = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
    letters = rng.choice(list("suax"), 3000)
    rows = [(1, i, roles[x], f"Turn {i}" + "." * int(i % 7 > 0)) for i, x in enumerate(letters)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = repair.repair_conversations(frame).first()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    cells = repair.parse("".join(x if i % 7 else x.upper() for i, x in enumerate(letters)))
    assert (got.cost, got.audit) == min(cells[end] for end in repair.ENDS if cells[end])
    legal = sum(a + b in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))
    assert (got.gaps, got.blank, got.duplicate, got.illegal) == (0, 0, 0, 2999 - legal)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    repairs = repair.repair_conversations(none)
    assert repairs.count() == repair.conversation_digests(repair.repaired_turns(none, repairs)).count() == 0
