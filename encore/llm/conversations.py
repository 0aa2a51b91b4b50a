"""Repair of conversations: the cheapest edits that make their turns alternate.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Turns can be kept, given another role or deleted, and
empty ones inserted. Blank and repeated turns always go.

The cheapest edits come from a table of costs that is filled from the last turn
to the first. Only every sqrt(n)-th row of that table is stored; the walk forward,
which picks the edits, computes the rows in between again, one block at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import inf, isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Costs of the edits. A kept or renamed turn that breaks off costs CUT more.
DELETE, INSERT, RENAME, CUT = 3, 2, 2, 1

#: How far a conversation has come: nothing yet, a system turn, a question, an answer.
NOTHING, OPENED, ASKED, ANSWERED = range(4)
#: Where the next user or assistant turn leads to, and what a system turn is allowed after.
NEXT = (ASKED, ASKED, ANSWERED, ASKED)
ROLES = {ASKED: "user", ANSWERED: "assistant"}
KEPT = {("s", NOTHING): OPENED, ("u", NOTHING): ASKED, ("u", OPENED): ASKED, ("u", ANSWERED): ASKED,
        ("a", ASKED): ANSWERED}

BLANKS = " \t\n\x0b\x0c\r"
FAULTS = ("blank", "duplicate", "truncated")

#: A turn as the cost table needs it: the initial of its role, and its fault.
Turn = tuple[str, str | None]
Costs = tuple[float, float, float, float]


def with_inserts(costs: list[float]) -> Costs:
    """``costs`` of going on from each state, where turns may be inserted first."""
    asked = min(costs[ASKED], INSERT + costs[ANSWERED])
    answered = min(costs[ANSWERED], INSERT + costs[ASKED])
    return min(costs[NOTHING], INSERT + asked), min(costs[OPENED], INSERT + asked), asked, answered


AT_END = with_inserts([0, inf, inf, 0])


def choices(turn: Turn, state: int) -> list[tuple[str, int, int]]:
    """(letter, cost, next state) of what can be done with a turn, in order of the letters."""
    initial, fault = turn
    found = [("D", DELETE, state)]
    if fault in ("blank", "duplicate"):
        return found
    cut = CUT if fault else 0
    if (initial, state) in KEPT:
        found.append(("K", cut, KEPT[initial, state]))
    return [*found, ("R", RENAME + cut, NEXT[state])]


@lru_cache(maxsize=1 << 14)
def costs_before(turn: Turn, after: Costs) -> Costs:
    """The least cost from each state, for ``turn`` and all that follow it."""
    return with_inserts([min(cost + after[to] for _, cost, to in choices(turn, state)) for state in range(4)])


def cheapest_edits(turns: list[Turn]) -> Iterator[tuple[str, int]]:
    """The letters of the cheapest edits, each with the state it leads to.

    Of equally cheap ones, those whose letters come first in ASCII order.
    """
    block = isqrt(len(turns)) + 1
    stored, costs = {len(turns): AT_END}, AT_END
    for at in range(len(turns) - 1, -1, -1):
        costs = costs_before(turns[at], costs)
        if at % block == 0:
            stored[at] = costs
    state = NOTHING
    for start in range(0, len(turns), block):
        end = min(start + block, len(turns))
        table = [stored[end]]
        for at in range(end - 1, start - 1, -1):
            table.append(costs_before(turns[at], table[-1]))
        for at in range(start, end):
            here, after = table.pop(), table[-1]
            while True:
                options = [(letter, to) for letter, cost, to in choices(turns[at], state)
                           if cost + after[to] == here[state]]
                if INSERT + here[NEXT[state]] == here[state] and not (options and options[0][0] == "D"):
                    state = NEXT[state]
                    yield "I", state
                    continue
                letter, state = options[0]
                yield letter, state
                break
    while AT_END[state]:
        state = NEXT[state]
        yield "I", state


def marked(turns: DataFrame) -> DataFrame:
    """``turns`` with their place in the conversation and their first fault, all of one together.

    One shuffle: the two orders that find places and repeats are sorts within its parts.
    """
    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    said = F.coalesce(F.rtrim("text", F.lit(BLANKS)), F.lit(""))
    fault = (F.when(said == "", "blank").when(F.col("copy") > 1, "duplicate")
              .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (rows.withColumn("place", F.row_number().over(order))
                .withColumn("copy", F.row_number().over(copies))
                .withColumn("fault", fault).drop("copy"))


class Conversation:
    """One conversation as it streams by: first all its turns without texts, then with them."""

    def __init__(self, key):
        self.key = key
        self.turns: list[Turn] = []
        self.counts = dict.fromkeys(FAULTS, 0)
        self.first = self.last = None
        self.numbers = self.illegal = self.cost = 0
        self.edits: Iterator[tuple[str, int]] | None = None

    def look(self, turn: int | None, role: str | None, fault: str | None) -> None:
        initial = (role or "")[:1]
        if self.turns and self.turns[-1][0] + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.turns.append((initial, fault))
        if fault:
            self.counts[fault] += 1
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.numbers += 1

    @property
    def gaps(self) -> int:
        return self.last - self.first + 1 - self.numbers if self.numbers else 0

    def edit(self, turn: int | None, role: str | None, text: str | None, fault: str | None) -> Iterator[tuple]:
        """(letter, turn, role, text, fault) of the edits up to and with that of this turn."""
        if self.edits is None:
            self.edits = cheapest_edits(self.turns)
        for letter, state in self.edits:
            if letter == "I":
                self.cost += INSERT
                yield "I", None, ROLES[state], "", None
                continue
            self.cost += DELETE if letter == "D" else (RENAME if letter == "R" else 0) + (CUT if fault else 0)
            yield letter, turn, ROLES[state] if letter == "R" else role, text, fault
            return

    def rest(self) -> Iterator[tuple]:
        """The turns inserted after the last one."""
        for _, state in self.edits or ():
            self.cost += INSERT
            yield "I", None, ROLES[state], "", None


def streamed(turns: DataFrame, write: Callable[[], Callable], schema: StructType) -> DataFrame:
    """What ``write()`` makes of each conversation's edits.

    It is called once for each conversation and returns a function of (conversation,
    edits, whether they end it) that gives the rows to put out. Each turn comes by
    twice, so that no task holds more of a conversation than a few bytes a turn.
    """
    passes = marked(turns).withColumn("again", F.explode(F.array(F.lit(0), F.lit(1))))
    text = F.when((F.col("again") == 1) & (F.col("fault").isNull() | (F.col("fault") == "truncated")), F.col("text"))
    ordered = passes.withColumn("text", text).sortWithinPartitions("conv_id", "again", "place")
    arrow = to_arrow_schema(schema)

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        now, put = None, None
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("conv_id", "again", "turn", "role", "text", "fault")]
            for key, again, turn, role, text, fault in zip(*columns):
                if now is None or key != now.key:
                    if now is not None:
                        yield from put(now, now.rest(), True)
                    now, put = Conversation(key), write()
                if again:
                    yield from put(now, now.edit(turn, role, text, fault), False)
                else:
                    now.look(turn, role, fault)
        if now is not None:
            yield from put(now, now.rest(), True)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: list[tuple] = []

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*ready), arrow)], schema=arrow)

        for row in rows_of(batches):
            ready.append(row)
            if len(ready) == 1000:
                yield packed()
                ready.clear()
        if ready:
            yield packed()

    return ordered.mapInArrow(work, schema)


def repair_turns(turns: DataFrame) -> DataFrame:
    """Each edit of each conversation, in order of ``step``, from its turns (conv_id, turn, role, text).

    ``edit`` is K (kept), R (given another role), I (inserted) or D (deleted: no
    text); the repaired conversation is all but the deleted ones. ``fault`` tells
    what was wrong: blank, duplicate (role and text said before) or truncated (no
    mark at the end of the sentence). Turns are taken in order of ``turn``, nulls
    first, then of role and text. A null text is blank, a null role no valid one,
    and a null ``conv_id`` a conversation of its own. Other columns are not read.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    schema = StructType.fromDDL(f"conv_id {key}, step long, edit string, turn long, role string, text string, "
                                "fault string")

    def write():
        step = 0

        def put(conversation: Conversation, edits: Iterator[tuple], ended: bool) -> Iterator[tuple]:
            nonlocal step
            for letter, turn, role, text, fault in edits:
                step += 1
                yield conversation.key, step, letter, turn, role, text, fault
        return put

    return streamed(turns, write, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, its edits and their cost, and a digest of what is left.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles do not
    follow each other, ``audit`` lists the letters of the edits (see
    :func:`repair_turns`), and ``repaired_sha256`` is that of the repaired turns as
    lines of ``role:text``.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    schema = StructType.fromDDL(f"conv_id {key}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                "cost long, audit string, repaired_sha256 string")

    def write():
        letters, digest, between = bytearray(), hashlib.sha256(), b""

        def put(conversation: Conversation, edits: Iterator[tuple], ended: bool) -> Iterator[tuple]:
            nonlocal between
            for letter, _, role, text, _ in edits:
                letters.extend(letter.encode())
                if letter != "D":
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
            if ended:
                yield (conversation.key, conversation.gaps, *conversation.counts.values(), conversation.illegal,
                       conversation.cost, letters.decode(), digest.hexdigest())
        return put

    return streamed(turns, write, schema)
