"""Conversation repair against a shortest-path search over all edits.  All turns are made up."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from footfall.llm import conversations
from footfall.llm.conversations import Repair, align_block, join_blocks

NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
SCHEMA = "conv_id long, turn long, role string, text string, block string, audit int"


def cheapest(roles, faults):
    """Cost and first audit of the cheapest edits, by Dijkstra over turns and grammar states."""
    heap, done = [(0, "", 0, 0)], set()
    while heap:
        cost, audit, i, state = heapq.heappop(heap)
        if i == len(roles) and state in (0, 3):
            return cost, audit
        if (i, state) in done:
            continue
        done.add((i, state))
        for role, after in NEXT[state].items():
            if role != "s":
                heapq.heappush(heap, (cost + 5, audit + "I", i, after))
            if i < len(roles) and faults[i] not in "bd" and (roles[i] == role or role != "s"):
                price = 5 * (faults[i] == "t") + (roles[i] != role)
                heapq.heappush(heap, (cost + price, audit + ("K" if roles[i] == role else "R"), i + 1, after))
        if i < len(roles):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, state))


def aligned(roles, faults, size):
    blocks = [(roles[i:i + size], faults[i:i + size]) for i in range(0, len(roles), size)]
    tables = [[{"enter": enter, "leave": leave, "cost": cost, "audit": audit} for enter in range(4 if n else 1)
               for leave, (cost, audit) in align_block(*block, enter).items()] for n, block in enumerate(blocks)]
    found = join_blocks(tables)
    return sum(cost for _, cost, _ in found), "".join(audit for _, _, audit in found)


@pytest.mark.parametrize("size", [1, 2, 5, 64])
def test_any_block_size_finds_the_cheapest_edits(size):
    rng = random.Random(size)
    for _ in range(400):
        n = rng.randrange(14)
        roles, faults = "".join(rng.choices("suax", (1, 5, 5, 1), k=n)), "".join(rng.choices("kbdt", (6, 1, 1, 2), k=n))
        assert aligned(roles, faults, size) == cheapest(roles, faults), (roles, faults)


def test_long_runs_of_one_role():
    for roles in ("u" * 200, "a" * 131, "su" + "a" * 90, "x" * 70, "ua" * 150):
        assert aligned(roles, "k" * len(roles), 64) == cheapest(roles, "k" * len(roles))


def expected(rows):
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn, " " if role is None else role, " " if text is None else text))
    found = {}
    for conv, own in turns.items():
        digest = lambda r, t: hashlib.sha256(f"{len(r)}:{r}:{t}".encode()).hexdigest()
        own.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1], digest(*x[1:])))
        seen, faults = set(), ""
        for _, role, text in own:
            end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
            faults += "b" if not end else "d" if (role, text) in seen else "k" if end in ".!?" else "t"
            seen.add((role, text))
        roles = "".join(r[:1] if r[:1] in ("s", "u", "a") else "x" for _, r, _ in own)
        cost, audit = cheapest(roles, faults)
        lines, rest, state = [], iter(own), 0
        for letter in audit:
            _, role, text = next(rest) if letter != "I" else (None, None, "")
            if letter != "D":
                state = " sua".index(role[0]) if letter == "K" else 3 if state == 2 else 2
                lines.append((role if letter == "K" else ("user", "assistant")[state - 2], text))
        known = [t for t, _, _ in own if t is not None]
        gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        found[conv] = (gaps, *(faults.count(x) for x in "bdt"), illegal, cost, audit), lines
    return found


@pytest.mark.parametrize("block", [3, 64])
def test_reports_and_repaired_turns(spark, monkeypatch, block):
    """Gaps, NULLs, repeated and blank turns, other roles, extra columns, and one long conversation."""
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block)
    rng = random.Random(3)
    text = lambda: rng.choice([None, "", " \t", "Yes.", "No!", "cut off", "Why?  ", "é…", f"Turn {rng.randrange(50)}."])
    role = lambda: rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
    rows = [(conv, rng.choice([None, *range(9)]), role(), text(), "b", 1) for conv in range(40) for _ in range(rng.randrange(1, 9))]
    rows += [(99, i, role(), text(), "b", 1) for i in range(150)] + [(None, 1, "user", "Hi.", None, None)]
    repair, want = Repair(spark.createDataFrame(rows, SCHEMA)), expected(rows)
    assert {r.conv_id: tuple(r)[1:] for r in repair.report().collect()} == {c: x[0] for c, x in want.items()}
    lines = defaultdict(list)
    for r in sorted(repair.turns().collect(), key=lambda r: (r.conv_id, r.block, r.place)):
        lines[r.conv_id].append((r.role, r.text))
    assert lines == {c: x[1] for c, x in want.items() if x[1]}


def test_empty_table(spark):
    repair = Repair(spark.createDataFrame([], SCHEMA))
    assert repair.report().count() == repair.turns().count() == 0
