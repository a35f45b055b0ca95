"""Repair of conversations whose turns got lost, doubled, cut or mislabelled.

A good conversation has an optional system turn and then user and assistant
turns in alternation, the assistant last. `repair` finds the cheapest edits that
lead there.

Turns stream through each task sorted by conversation and turn. Between Arrow
batches only the state of the search is carried: for each role a conversation can
have reached, the least cost, the rank of its edits in the alphabet and the running
hash of the repaired text. What was chosen at each turn takes four bytes, which go
to a scratch file once a conversation is long, so that memory does not grow with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import product
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
#: What the repaired roles so far end with. A conversation may stop at NOTHING or ASSISTANT.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The role that can be set or inserted next.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Which initials may follow, and where they lead.
KEEPS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
         (ASSISTANT, "u"): USER}
LEGAL = {"su", "ua", "au"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Choices of a long conversation beyond so many bytes lie in a scratch file.
HELD_BYTES = 1 << 20


class Reached(NamedTuple):
    """The best way to reach one state: its cost beyond the cheapest state's, and
    the place of its edits among those of all states in alphabetical order."""

    cost: int
    rank: int


class Choice(NamedTuple):
    """How a state is reached from the one before a turn: edits inserted first,
    then what became of the turn."""

    before: int
    edits: str


START = (Reached(0, 0), None, None, None)


def inserted(state: int, count: int) -> int:
    for _ in range(count):
        state = NEXT[state]
    return state


@cache
def advance(states: tuple, initial: str, truncated: bool, unusable: bool) -> tuple[int, tuple, tuple]:
    """The states after one more turn: by how much the least cost grew, the new
    states and the choice that leads to each.

    Of equally cheap edits the first in the alphabet win. Two states' edits are
    never a prefix of each other, as each has one letter for every turn besides
    insertions and ends with such a letter; so ranks alone compare them."""
    best: dict[int, tuple] = {}
    for state, count in product(range(4), range(3)):
        if states[state] is None:
            continue
        at = inserted(state, count)
        cost = states[state].cost + INSERT * count
        ways = [("D", at, DELETE)]
        if not unusable:
            if (at, initial) in KEEPS:
                ways.append(("K", KEEPS[at, initial], truncated * TRUNCATED))
            ways.append(("R", NEXT[at], REROLE + truncated * TRUNCATED))
        for letter, to, more in ways:
            new = (cost + more, states[state].rank, "I" * count + letter, state)
            best[to] = min(best.get(to, new), new)
    least = min(b[0] for b in best.values())
    order = sorted((b[1], b[2]) for b in best.values())
    return (least, tuple(Reached(best[s][0] - least, order.index(best[s][1:3])) if s in best else None for s in range(4)),
            tuple(Choice(best[s][3], best[s][2]) if s in best else None for s in range(4)))


#: Every choice as one byte, and back.
CODES = [Choice(s, "I" * n + letter) for s in range(4) for n in range(3) for letter in "DKR"]
CODE_OF = {choice: code for code, choice in enumerate(CODES)} | {None: 255}


class Repair:
    """The search over one conversation, fed turn by turn."""

    def __init__(self) -> None:
        self.states, self.cost, self.turns = START, 0, 0
        self.hashes = [hashlib.sha256(), None, None, None]
        self.choices = SpooledTemporaryFile(HELD_BYTES)
        self.counts = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.role, self.numbers, self.first, self.last = None, 0, None, None

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        if fault:
            self.counts[fault] += 1
        if self.role is not None and self.role + role[:1] not in LEGAL:
            self.counts["illegal"] += 1
        self.role = role[:1]
        more, self.states, choices = advance(self.states, role[:1] if role[:1] in ("s", "u", "a") else "",
                                             fault == "truncated", fault in ("blank", "duplicate"))
        self.cost += more
        self.choices.write(bytes(CODE_OF[c] for c in choices))
        self.hashes = [self.written(c, role, text) if c else None for c in choices]
        self.turns += 1

    def written(self, choice: Choice, role: str, text: str) -> "hashlib._Hash":
        """The hash of the repaired text up to this turn, if `choice` is taken."""
        out, state = self.hashes[choice.before].copy(), choice.before
        for letter in choice.edits:
            if letter != "D":
                out.update(b"\n" if state != NOTHING else b"")
                name = role if letter == "K" else ROLES[NEXT[state]]
                out.update(f"{name}:{'' if letter == 'I' else text}".encode())
                state = NEXT[state] if letter != "K" else KEEPS[state, role[:1]]
        return out

    def finish(self) -> dict:
        """Close the conversation: the edits in order, their cost and the hash."""
        ends = []
        for state, reached in enumerate(self.states):
            count = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}[state]
            if reached is not None:
                ends.append((reached.cost + INSERT * count, reached.rank, "I" * count, state))
        more, _, added, state = min(ends)
        out = self.written(Choice(state, added), "", "")
        edits = [added]
        block = HELD_BYTES // 4
        for start in reversed(range(0, self.turns, block)):
            self.choices.seek(4 * start)
            held = self.choices.read(4 * block)
            for at in reversed(range(0, len(held), 4)):
                choice = CODES[held[at + state]]
                edits.append(choice.edits)
                state = choice.before
        self.choices.close()
        if self.numbers:
            self.counts["gaps"] = self.last - self.first + 1 - self.numbers
        return self.counts | {"cost": self.cost + more, "audit": "".join(reversed(edits)),
                              "repaired_sha256": out.hexdigest()}


def with_faults(turns: DataFrame) -> DataFrame:
    """Add `nth`, counting the turns of a conversation with this role and text, and
    `fault`, the first that applies: `blank` (no visible character), `duplicate` (role
    and text occurred before), `truncated` (the last visible character ends no
    sentence) or null."""
    said = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    return turns.withColumn("nth", F.row_number().over(said)).withColumn(
        "fault", F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank").when(F.col("nth") > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated"))


def repair(turns: DataFrame) -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, text): its faults
    (`gaps` in the numbering, `blank`, `duplicate` and `truncated` turns,
    `illegal` neighbours), the `cost` of the repair, its `audit` and the
    `repaired_sha256` of the result, written as `role:text` lines.

    The audit has one letter per edit: K keeps a turn, R (cost 2) sets its role, D (3)
    deletes it, I (2) inserts an empty turn. Blank and duplicate turns are deleted;
    a truncated one that stays costs 1 more. Of equally cheap repairs the first in
    the alphabet is taken.

    A null role or text counts as one space. Turns without number come first;
    those with equal numbers are taken by role and text. Rows without conv_id are one
    conversation. An empty table gives no rows."""
    rows = with_faults(turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]))
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "nth").drop("nth")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, search = None, None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if search is None or conv_id != current:
                    if search is not None:
                        done.append({"conv_id": current} | search.finish())
                    current, search = conv_id, Repair()
                search.add(*turn)
            yield pa.RecordBatch.from_pylist(done, schema)
        if search is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": current} | search.finish()], schema)

    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", pa.int64()), *[(n, pa.int64()) for n in numbers],
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])
    return dealt.mapInArrow(run, "conv_id bigint, " + ", ".join(f"{n} bigint" for n in numbers)
                            + ", audit string, repaired_sha256 string")
