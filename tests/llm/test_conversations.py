"""The repair of conversations against a search over all edits. The turns are made up."""

import hashlib
import heapq
import random
import re

import pytest

from cafebook.llm import conversations
from cafebook.llm.conversations import repair

KEEPS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}
SCHEMA = "conv_id long, turn long, role string, text string, nth string, fault int"


def cheapest(rows):
    """Cost, edits and result of the cheapest repair, by best-first search; rows are
    (turn, role, text) in order."""
    faults, seen = [], set()
    for _, role, text in rows:
        visible = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen
                      else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, end, out = heapq.heappop(heap)
        if (at, end) in done:
            continue
        done.add((at, end))
        if at == len(rows) and end in ("", "a"):
            return faults, cost, audit, out
        role = NEXT[end]
        heapq.heappush(heap, (cost + 2, audit + "I", at, role[0], out + (f"{role}:",)))
        if at == len(rows):
            continue
        heapq.heappush(heap, (cost + 3, audit + "D", at + 1, end, out))
        if faults[at] in ("blank", "duplicate"):
            continue
        _, own, text = rows[at]
        more = faults[at] == "truncated"
        heapq.heappush(heap, (cost + 2 + more, audit + "R", at + 1, role[0], out + (f"{role}:{text}",)))
        if (end, own[:1]) in KEEPS:
            heapq.heappush(heap, (cost + more, audit + "K", at + 1, KEEPS[end, own[:1]], out + (f"{own}:{text}",)))


def expected(rows):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, cost, audit, out = cheapest(rows)
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


@pytest.mark.parametrize("held", [8, 1 << 20])
def test_repairs_are_the_cheapest(spark, monkeypatch, held):
    monkeypatch.setattr(conversations, "HELD_BYTES", held)
    rng = random.Random(4)
    made = {i: [(rng.choice([None, *range(9)]), rng.choice(["user", "user", "assistant", "assistant", "system", "tool", "", None]),
                 rng.choice(["", "\t ", "Yes.", "No", "Why? ", "é…", None, f"Turn {rng.random()}."]))
                for _ in range(rng.randrange(1, 12))] for i in range(300)}
    made[300] = [(i, ("user", "assistant")[i % 2], f"{i}.") for i in range(5000)]
    made[301] = [(None, "user", "a." * 200000), (None, "user", "a." * 200000)]
    turns = spark.createDataFrame([(i, *row, "x", 1) for i, rows in made.items() for row in rows], SCHEMA)
    got = {r["conv_id"]: tuple(r)[1:] for r in repair(turns.repartition(3)).collect()}
    assert got[300][5:7] == (0, "K" * 5000)
    del got[300], made[300]
    assert got == {i: expected(rows) for i, rows in made.items()}


def test_empty_table_and_missing_id(spark):
    assert repair(spark.createDataFrame([], SCHEMA)).count() == 0
    lone = repair(spark.createDataFrame([(None, 1, "user", "Hi.", "x", 1)], SCHEMA)).first()
    assert (lone["conv_id"], lone["cost"], lone["audit"]) == (None, 2, "KI")
