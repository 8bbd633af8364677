"""Cheapest repair of conversations whose turns are lost, doubled, cut short or out of order.

A sound conversation is empty, or an optional system turn and then pairs of a user's and an
assistant's turn. The grammar's symbols are pairs of states: ``(p, q)`` derives the turns that lead
from state p to state q, and has the rule ``(p, q) -> (p, r) (r, q)`` for every state r. A span of turns
has a cell for each symbol: the least (cost, edits) that makes the turns fit it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_ledger.llm.common import WHITE_SPACE

#: States by the last turn: none yet, system, user, assistant. A conversation may end in ``ENDS``.
STATES = "-sua"
ENDS = (0, 3)
#: The states that each role leads from, and the one it leads to.
STEPS = {"s": ((0,), 1), "u": ((0, 1, 3), 2), "a": ((2,), 3)}
#: Costs of edits, and of leaving a turn in that breaks off.
RENAME, DELETE, INSERT, BROKEN = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}

#: A cell for each pair of states; None where no edits fit.
Cells = tuple[tuple[int, str] | None, ...]
_PAIRS = [(p, q) for p in range(4) for q in range(4)]


def _least(options: list[tuple[int, str] | None]) -> tuple[int, str] | None:
    return min((x for x in options if x is not None), default=None)


def combine(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans together.

    Of equally cheap edits of a span none is the beginning of another, as more insertions cost more.
    So the least edits of the whole are made up of the least edits of its parts.
    """
    joined = lambda a, b: None if a is None or b is None else (a[0] + b[0], a[1] + b[1])
    return tuple(_least([joined(left[4 * p + r], right[4 * r + q]) for r in range(4)]) for p, q in _PAIRS)


def _step(cost: int, edit: str, roles: str) -> list[tuple[int, int, tuple[int, str]]]:
    return [(p, STEPS[role][1], (cost, edit)) for role in roles for p in STEPS[role][0]]


def _cells(steps: list[tuple[int, int, tuple[int, str]]]) -> Cells:
    return tuple(_least([cell for p, q, cell in steps if (p, q) == pair]) for pair in _PAIRS)


@lru_cache(1)
def insertions() -> Cells:
    """Cells of an empty span: nothing, or any number of inserted turns."""
    some = _cells([(p, p, (0, "")) for p in range(4)] + _step(INSERT, "I", "ua"))
    return combine(some, combine(some, some))


@lru_cache(1 << 16)
def _short_span(turns: str) -> Cells:
    if len(turns) > 1:
        return combine(*map(_short_span, _halves(turns)))
    steps = [(p, p, (DELETE, "D")) for p in range(4)]
    if turns != "-":
        extra = BROKEN * turns.isupper()
        steps += _step(RENAME + extra, "R", "ua")
        if turns.lower() in STEPS:
            steps += _step(extra, "K", turns.lower())
    return combine(insertions(), combine(_cells(steps), insertions()))


def _halves(turns: str) -> tuple[str, str]:
    half = 1 << ((len(turns) - 1).bit_length() - 1)
    return turns[:half], turns[half:]


def parse(turns: str) -> Cells:
    """Cells of a span, combined from those of shorter ones.

    ``turns`` has a character per turn: ``s``, ``u`` or ``a`` for its role, ``x`` for any other one, in
    upper case if the turn breaks off, and ``-`` for a turn that has to go. Any split of a span gives
    the same cells, so each span is split once.
    """
    if not turns:
        return insertions()
    return _short_span(turns) if len(turns) <= 16 else combine(*map(parse, _halves(turns)))


_SPAN = (
    "conv_id long, part int, blank long, duplicate long, truncated long, illegal long, numbers long, "
    "first_turn long, last_turn long, first_role string, last_role string, costs array<long>, edits array<string>"
)
_SPAN_NAMES = [c.split()[0] for c in _SPAN.split(", ")]
_LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}


class Span:
    """Neighbouring turns of one conversation: counts of faults, both ends, and their string."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns = conv_id, []
        self.blank = self.duplicate = self.truncated = self.illegal = self.numbers = 0
        self.first_turn = self.last_turn = self.first_role = self.last_role = None

    def add(self, turn: int | None, role: str, kind: str, is_blank: bool, n: int) -> None:
        """Take in ``n`` equal turns; ``kind`` is what ``parse`` reads for the first of them."""
        self.blank += n * is_blank
        self.duplicate += 0 if is_blank else n - (kind != "-")
        self.truncated += kind.isupper()
        self.illegal += n - 1 + (self.last_role is not None and (self.last_role, role) not in _LEGAL)
        self.first_role, self.last_role = role if self.first_role is None else self.first_role, role
        if turn is not None:
            self.numbers += turn != self.last_turn
            self.first_turn, self.last_turn = turn if self.first_turn is None else self.first_turn, turn
        self.turns.append(kind + "-" * (n - 1))

    def row(self, part: int) -> tuple:
        costs, edits = zip(*(cell or (None, None) for cell in parse("".join(self.turns))))
        ends = self.first_turn, self.last_turn, self.first_role, self.last_role
        return self.conv_id, part, self.blank, self.duplicate, self.truncated, self.illegal, self.numbers, *ends, costs, edits


def _batch(rows: list[tuple], names: list[str], schema: pa.Schema | None = None) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema)


_LONGS, _TEXTS = pa.int64(), pa.string()
_SPAN_SCHEMA = pa.schema(
    [("conv_id", _LONGS), ("part", pa.int32()), *((name, _LONGS) for name in _SPAN_NAMES[2:9])]
    + [("first_role", _TEXTS), ("last_role", _TEXTS), ("costs", pa.list_(_LONGS)), ("edits", pa.list_(_TEXTS))]
)


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each conversation that has turns in this task, from turns in order."""
    part, span = TaskContext.get().partitionId(), None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if span is None or span.conv_id != conv_id:
                done += [span.row(part)] if span else []
                span = Span(conv_id)
            span.add(*turn)
        yield _batch(done, _SPAN_NAMES, _SPAN_SCHEMA)
    if span:
        yield _batch([span.row(part)], _SPAN_NAMES, _SPAN_SCHEMA)


_REPAIR = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_REPAIR_NAMES = [c.split()[0] for c in _REPAIR.split(", ")]
_REPAIR_SCHEMA = pa.schema([(name, _TEXTS if name == "audit" else _LONGS) for name in _REPAIR_NAMES])


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the spans of each conversation together."""
    for batch in batches:
        rows = []
        for conversation in batch.to_pylist():
            spans = sorted(conversation["spans"], key=lambda span: span["part"])
            counts = [sum(span[name] for span in spans) for name in ("blank", "duplicate", "truncated", "illegal")]
            counts[3] += sum((a["last_role"], b["first_role"]) not in _LEGAL for a, b in zip(spans, spans[1:]))
            numbered = [span for span in spans if span["numbers"]]
            gaps = 0
            if numbered:
                shared = sum(a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:]))
                numbers = sum(span["numbers"] for span in numbered) - shared
                gaps = numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - numbers
            cells = insertions()
            for span in spans:
                cells = combine(cells, [None if cost is None else (cost, edit) for cost, edit in zip(span["costs"], span["edits"])])
            rows.append((conversation["conv_id"], gaps, *counts, *_least([cells[end] for end in ENDS])))
        yield _batch(rows, _REPAIR_NAMES, _REPAIR_SCHEMA)


def _normal(turns: DataFrame) -> DataFrame:
    """Turns without nulls in role and text, and what tells different ones apart."""
    turns = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    return turns.withColumn("said", F.unhex(F.md5(F.concat_ws(":", F.length("role").cast("string"), "role", "text"))))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults of each conversation of ``turns`` (conv_id, turn, role, text), and its cheapest repair.

    Turns go by their number, null first, and turns of one number by a hash of role and text. Each
    counts for its first fault: ``blank`` (no character but white space), ``duplicate`` (role and text as
    in an earlier turn) or ``truncated`` (no full stop, question or exclamation mark at the end).
    ``gaps`` counts missing numbers, ``illegal`` neighbours whose roles don't follow each other.

    ``audit`` has a letter per edit: K keeps a turn, R makes it the user's or the assistant's, D deletes
    it, I inserts an empty one. Blank and duplicate turns are always deleted. ``cost`` is the least there
    is; of equally cheap repairs the first in alphabetical order counts.

    A null role or text counts as a space, a null conv_id as one conversation. A role is known by its
    first letter. Turns are range-partitioned, so that a very long conversation is parsed in many
    tasks; only its cells meet, of which each is as long as the audit.
    """
    last = F.right(F.btrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    letter = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x")
    said = _normal(turns).select("conv_id", "turn", "said", letter.alias("role"), last.alias("last"))
    counted = said.groupBy("conv_id", "turn", "said", "role", "last").agg(F.count("*").alias("n"))
    # A null turn is smaller than any other, also as the field of a struct.
    first = said.groupBy("conv_id", "said").agg(F.min(F.struct("turn")).alias("first"))
    first = first.withColumnsRenamed({"conv_id": "same_conv", "said": "same_said"})
    counted = counted.join(first, F.col("conv_id").eqNullSafe(F.col("same_conv")) & (F.col("said") == F.col("same_said")))
    goes = (F.col("last") == "") | ~F.col("turn").eqNullSafe(F.col("first.turn"))
    kind = F.when(goes, "-").when(F.col("last").isin(".", "!", "?"), F.col("role")).otherwise(F.upper("role"))
    order = [F.asc_nulls_first(c) for c in ("conv_id", "turn", "said")]
    ranged = counted.withColumn("kind", kind).repartitionByRange(*order).sortWithinPartitions(*order)
    spans = ranged.select("conv_id", "turn", "role", "kind", (F.col("last") == "").alias("blank"), "n").mapInArrow(_spans, _SPAN)
    together = spans.groupBy("conv_id").agg(F.collect_list(F.struct(*_SPAN_NAMES[1:])).alias("spans"))
    return together.mapInArrow(_finish, _REPAIR)


_TURN_NAMES = ["conv_id", "turn", "edit", "role", "text"]


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each conversation's audit, which comes first, through its turns."""
    conv_id, audit, at, before = None, "", 0, None
    schema = pa.schema([(name, _LONGS if name in ("conv_id", "turn") else _TEXTS) for name in _TURN_NAMES])
    made = []

    def new_role() -> str:
        return ROLES["a" if before == "u" else "u"]

    def insert() -> None:
        nonlocal at, before
        while audit[at : at + 1] == "I":
            made.append((conv_id, None, "I", new_role(), ""))
            before, at = made[-1][3][0], at + 1

    for batch in batches:
        for own_id, own_audit, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if own_audit is not None:
                insert()
                conv_id, audit, at, before = own_id, own_audit, 0, None
                continue
            insert()
            edit = audit[at]
            at += 1
            if edit != "D":
                made.append((conv_id, turn, edit, role if edit == "K" else new_role(), text))
                before = made[-1][3][0]
        yield _batch(made, _TURN_NAMES, schema)
        made.clear()
    insert()
    yield _batch(made, _TURN_NAMES, schema)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns that remain or are inserted by ``repairs``, the result of ``repair_conversations(turns)``.

    Returns conv_id, turn (null if inserted), edit, role and text. The rows of a conversation lie
    together and in order. It is read as a stream in one task, which keeps its audit but no texts.
    """
    kept = _normal(turns).withColumn("audit", F.lit(None).cast("string"))
    none = {name: F.lit(None) for name in ("turn", "role", "text", "said")}
    both = repairs.select("conv_id", "audit").withColumns(none).unionByName(kept)
    order = [F.asc_nulls_first("conv_id"), F.desc_nulls_last("audit"), F.asc_nulls_first("turn"), F.asc("said")]
    streams = both.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "audit", "turn", "role", "text")
    return streams.mapInArrow(_apply, "conv_id long, turn long, edit string, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    state, conv_id = None, None
    result = lambda: pa.RecordBatch.from_arrays([pa.array([conv_id], _LONGS), pa.array([state.hexdigest()])], ["conv_id", "sha256"])
    for batch in batches:
        for own_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            line = f"{role}:{text}".encode()
            if state is None or own_id != conv_id:
                if state:
                    yield result()
                state, conv_id = hashlib.sha256(line), own_id
            else:
                state.update(b"\n" + line)
    if state:
        yield result()


def conversation_digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's lines ``role:text``, for rows as ``repaired_turns`` returns them."""
    return turns.select("conv_id", "role", "text").mapInArrow(_digest, "conv_id long, sha256 string")
