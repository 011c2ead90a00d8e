"""Repair of conversations to strictly alternating turns.

A well-formed conversation has an optional system turn, then user and assistant turns by
turns, and ends with the assistant: ``s?(ua)+``, or nothing at all.  Faulty ones are aligned
to that grammar at the least cost.  Every feasible length of the alternating string is a
target of its own; a Wagner-Fischer table gives the cheapest edits to it, within a band that
the best cost so far allows.  The cheapest audits of all targets are then compared, and the
first in ASCII order wins.

Long conversations are cut into blocks of consecutive turns.  A block is aligned once for
each state of the grammar that it may begin in, and the blocks' results are joined along
matching states.  That gives the same audit as one table over all turns, in linear time, and
many tasks can share one conversation.  Only small codes and digests of the turns are sorted
and aligned; texts join the result at the end.

The turns of a conversation are ordered by ``turn`` (NULLs first), role and text digest.  A
NULL role or text counts as one space.  Turns without a conversation id are left out.  An
empty table has no conversations.  Extra columns are ignored.
"""

from __future__ import annotations

import math
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from footfall.llm.storage import stored
from footfall.operators.ordered import sequence_number

#: Turns that one alignment table covers.
BLOCK_TURNS = 64

DELETE, INSERT, TRUNCATED, REROLE = 2, 5, 5, 1

#: What may follow what: states are nothing yet, after s, after u and after a.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_ROLES = {"u": "user", "a": "assistant"}

_SPACE = " \t\n\x0b\x0c\r"
_TABLE = ArrayType(StructType().add("enter", "integer").add("leave", "integer").add("cost", "long").add("audit", "string"))
_CHOSEN = ArrayType(StructType().add("enter", "integer").add("cost", "long").add("audit", "string"))
_EDITS = ArrayType(StructType().add("edit", "string").add("row", "integer").add("role", "string"))


def _target(enter: int, size: int, system: bool) -> str:
    """The alternating string of ``size`` roles that continues from a state."""
    first = "au" if enter == _USER else "ua"
    return ("s" if system else "") + (first * (size // 2 + 1))[:size - system]


def _leave(enter: int, target: str) -> int:
    return " sua".index(target[-1]) if target else enter


def align(roles: str, faults: str, target: str, most: float) -> tuple[int, str] | None:
    """The cheapest edits that turn ``roles`` into ``target``, if they cost ``most`` or less.

    ``faults`` has a letter for each turn: ``b`` (blank) and ``d`` (duplicate) must go, ``t``
    (truncated) costs extra if it stays.  Among equal costs the first audit in ASCII order is
    taken.
    """
    n, m = len(roles), len(target)
    # j - i moves up with inserts and down with deletes, so their prices bound the band; a path
    # that strays has to pay for the way back as well
    back = INSERT * (m - n) if m > n else DELETE * (n - m)
    spare = most - back
    if spare < 0:
        return None
    stray = (DELETE + INSERT)
    wide = n + m if math.isinf(spare) else int(spare // stray)
    low, high = min(0, m - n) - wide, max(0, m - n) + wide
    rest = [[math.inf] * (m + 1) for _ in range(n + 1)]
    rest[n][m] = 0
    stay = [math.inf if f in "bd" else TRUNCATED if f == "t" else 0 for f in faults]

    def steps(i: int, j: int):
        """Moves out of a cell in ASCII order: letter, price, next cell."""
        if i < n:
            yield "D", DELETE, i + 1, j
        if j < m and target[j] != "s":
            yield "I", INSERT, i, j + 1
        if i < n and j < m:
            if roles[i] == target[j]:
                yield "K", stay[i], i + 1, j + 1
            elif target[j] != "s":
                yield "R", stay[i] + REROLE, i + 1, j + 1

    for i in range(n, -1, -1):
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            if (i, j) != (n, m):
                rest[i][j] = min((price + rest[a][b] for _, price, a, b in steps(i, j)), default=math.inf)
    if rest[0][0] > most or math.isinf(rest[0][0]):
        return None
    audit, i, j = [], 0, 0
    while (i, j) != (n, m):
        letter, i, j = next((x, a, b) for x, price, a, b in steps(i, j) if price + rest[a][b] == rest[i][j])
        audit.append(letter)
    return rest[0][0], "".join(audit)


def align_block(roles: str, faults: str, enter: int) -> dict[int, tuple[int, str]]:
    """The cheapest edits of a block that begins in a state, for each state it can end in."""
    n, found = len(roles), {}
    most = lambda state: found[state][0] if state in found else math.inf
    # lengths near the block's own come first, since they give low costs to beat
    sizes, far = [n], 1
    while sizes:
        for size in sizes:
            for system in (False, True) if enter == _START and size and "s" in roles else (False,):
                target = _target(enter, size, system)
                state = _leave(enter, target)
                if edits := align(roles, faults, target, most(state)):
                    found[state] = min(edits, found.get(state, edits))
        ends = [found[s][0] if s in found else math.inf for s in (_USER, _ASSISTANT)]
        longer = [n + far] if INSERT * far <= max(ends) else []
        sizes = longer + ([n - far] if far <= n else [])
        far += 1
    return found


def join_blocks(tables: list[list[dict]]) -> list[tuple[int, int, str]]:
    """The state in which each block begins, its cost and its audit, for the best edits of all blocks."""
    best = {_START: (0, "", ())}
    for table in tables:
        onward: dict[int, tuple] = {}
        for x in table:
            if x["enter"] in best:
                cost, audit, path = best[x["enter"]]
                edits = cost + x["cost"], audit + x["audit"], (path, x["enter"], x["cost"], x["audit"])
                if x["leave"] not in onward or edits[:2] < onward[x["leave"]][:2]:
                    onward[x["leave"]] = edits
        best = onward
    path, blocks = min(best[s] for s in (_START, _ASSISTANT) if s in best)[2], []
    while path:
        path, *block = path
        blocks.append(tuple(block))
    return blocks[::-1]


@F.pandas_udf(_TABLE)
def _aligned(roles: pd.Series, faults: pd.Series, first: pd.Series) -> pd.Series:
    known = lru_cache(maxsize=None)(align_block)  # short conversations are often alike
    return pd.Series([[{"enter": enter, "leave": leave, "cost": cost, "audit": audit} for enter in ((_START,) if alone else range(4))
                       for leave, (cost, audit) in known(r, f, enter).items()] for r, f, alone in zip(roles, faults, first)])


@F.arrow_udf(_CHOSEN)
def _joined(tables: pa.Array) -> pa.Array:
    found = [[{"enter": enter, "cost": cost, "audit": audit} for enter, cost, audit in join_blocks(x)] for x in tables.to_pylist()]
    return pa.array(found, pa.list_(pa.struct([("enter", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])))


@F.pandas_udf(_EDITS)
def _edits(audit: pd.Series, enter: pd.Series, roles: pd.Series) -> pd.Series:
    """A block's edits with the turn that each is about and the new role, if it gets one."""
    def listed(letters: str, state: int, own: str) -> list[dict]:
        row, edits = 0, []
        for letter in letters:
            role = None
            if letter == "K":
                state = " sua".index(own[row])
            elif letter in "IR":
                state = _ASSISTANT if state == _USER else _USER
                role = _ROLES[" sua"[state]]
            edits.append({"edit": letter, "row": None if letter == "I" else row, "role": role})
            row += letter != "I"
        return edits

    return pd.Series([listed(*x) for x in zip(audit, enter, roles)])


def _digest(role: Column, text: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.length(role), role, text), 256)


def _turns(turns: DataFrame) -> DataFrame:
    value = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    known = turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), value("role").alias("role"), value("text").alias("text"))
    return known.withColumn("digest", _digest(F.col("role"), F.col("text")))


def _blocks(turns: DataFrame) -> DataFrame:
    """Blocks of consecutive turns with their codes and digests."""
    end = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    initial = F.substring("role", 1, 1)
    codes = turns.select("conv_id", "turn", "role", "digest", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
                         F.when(end == "", "b").when(end.isin(".", "!", "?"), "k").otherwise("t").alias("fault"))
    numbered = sequence_number(codes, ["conv_id"], [F.col("turn").asc_nulls_first(), "role", "digest"], "n")
    again = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("n")) > 1
    marked = numbered.withColumn("fault", F.when(again & (F.col("fault") != "b"), "d").otherwise(F.col("fault")))
    block = F.floor((F.col("n") - 1) / BLOCK_TURNS).alias("block")
    rows = marked.groupBy("conv_id", block).agg(F.sort_array(F.collect_list(F.struct("n", "initial", "fault", "digest"))).alias("rows"))
    letters = lambda field: F.array_join(F.transform("rows", lambda r: r[field]), "")
    return rows.select("conv_id", "block", letters("initial").alias("roles"), letters("fault").alias("faults"),
                       F.transform("rows", lambda r: r["digest"]).alias("digests"))


class Repair:
    """The edits that repair all conversations of a table of turns, worked out once and stored."""

    def __init__(self, turns: DataFrame):
        self._turns = _turns(turns)
        blocks = stored(_blocks(self._turns), "conversation-blocks")
        tables = blocks.select("conv_id", "block", "roles", "faults", _aligned("roles", "faults", F.col("block") == 0).alias("table"))
        parts = F.sort_array(F.collect_list(F.struct("block", "roles", "faults", "table")))
        whole = tables.groupBy("conv_id").agg(parts.alias("parts"))
        chosen = whole.select("conv_id", "parts", _joined(F.transform("parts", lambda p: p["table"])).alias("chosen"))
        self._chosen = stored(chosen.select(
            "conv_id", F.arrays_zip(F.transform("parts", lambda p: p["block"]).alias("block"), F.transform("parts", lambda p: p["roles"]).alias("roles"),
                                    F.transform("parts", lambda p: p["faults"]).alias("faults"), F.transform("chosen", lambda c: c["enter"]).alias("enter"),
                                    F.transform("chosen", lambda c: c["cost"]).alias("cost"),
                                    F.transform("chosen", lambda c: c["audit"]).alias("audit")).alias("parts")), "conversation-audits")
        self._blocks = blocks

    def report(self) -> DataFrame:
        """One row per conversation: faults, illegal neighbours, missing turn numbers, and the
        audit with its cost."""
        joined = lambda field: F.array_join(F.transform("parts", lambda p: p[field]), "")
        count = lambda text, letter: F.regexp_count(text, F.lit(letter)).cast("long")
        cost = F.aggregate("parts", F.lit(0).cast("long"), lambda total, p: total + p["cost"]).alias("cost")
        found = self._chosen.select("conv_id", joined("roles").alias("roles"), joined("faults").alias("faults"), joined("audit").alias("audit"), cost)
        legal = count("roles", "(?=su|ua|au)")
        gaps = self._turns.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
        return found.join(gaps, "conv_id").select(
            "conv_id", "gaps", count("faults", "b").alias("blank"), count("faults", "d").alias("duplicate"), count("faults", "t").alias("truncated"),
            (F.length("roles") - 1 - legal).cast("long").alias("illegal"), "cost", "audit")

    def turns(self) -> DataFrame:
        """The repaired conversations: ``conv_id, block, place, edit, role, text``, in the order of
        ``block`` and ``place``."""
        parts = self._chosen.select("conv_id", F.inline("parts"))
        edits = parts.join(self._blocks.select("conv_id", "block", "digests"), ["conv_id", "block"]).select(
            "conv_id", "block", "digests", F.posexplode(_edits("audit", "enter", "roles")).alias("place", "_edit")).select(
                "conv_id", "block", "place", "_edit.edit", F.col("_edit.role").alias("_role"), F.get("digests", F.col("_edit.row")).alias("digest"))
        # kept turns are no duplicates, so a digest stands for one turn of its conversation
        texts = self._turns.select("conv_id", "digest", "role", "text").dropDuplicates(["conv_id", "digest"])
        return edits.where("edit != 'D'").join(texts, ["conv_id", "digest"], "left").select(
            "conv_id", "block", "place", "edit", F.coalesce("_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
