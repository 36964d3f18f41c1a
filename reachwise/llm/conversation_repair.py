"""Repair of conversations whose turns are missing, repeated, blank or given to the wrong role.

The cheapest edits that restore the order of roles are found by iterative-deepening A*: a
depth-first search that tries edits in alphabetical order, under a cost bound that rises until
a path fits. What has failed with some budget is remembered and not searched again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.llm.common import slices

#: Roles that may follow each other: an optional system turn, then pairs of user and assistant.
#: Conversations start at "" and may end there or after an assistant.
FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ROLES = {"u": "user", "a": "assistant"}
#: The one role that an edit can put after each state.
WANTED = {"": "u", "s": "u", "u": "a", "a": "u"}
#: Cost of still reaching an end after the last turn.
TO_END = {"": 0, "s": 4, "u": 2, "a": 0}
INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1
SPACE = " \t\n\v\f\r"


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate or truncated, or '' without one."""
    found, seen = [], set()
    for turn in turns:
        text = turn[1].rstrip(SPACE)
        found.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def lower_bounds(initials: list[str], found: list[str]) -> list[int]:
    """For each turn and the end: what the turns from there on cost at least.

    Blank and duplicate turns must go, and truncated ones cost a little. Besides, two neighbours
    among the rest that can't follow each other need an edit, and pairs without a common turn
    need one each.
    """
    bounds, pairs, after = [0], [0, 0], None
    for role, fault in zip(reversed(initials), reversed(found)):
        if fault in ("blank", "duplicate"):
            bounds.append(bounds[-1] + DELETE)
            continue
        clash = after is not None and after not in FOLLOWS.get(role, {})
        pairs.append(max(pairs[-1], pairs[-2] + INSERT if clash else 0))
        bounds.append(bounds[-1] + pairs[-1] - pairs[-2] + (TRUNCATED if fault else 0))
        after = role
    return bounds[::-1]


def cheapest_edits(initials: list[str], found: list[str]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits (Delete, Insert, Keep, Rerole), of equal ones the alphabetically first."""
    ahead, failed, end = lower_bounds(initials, found), {}, len(initials)

    def moves(at: int, state: str) -> Iterator[tuple[str, int, int, str]]:
        if at < end:
            yield "D", DELETE, at + 1, state
        yield "I", INSERT, at, WANTED[state]
        if at < end and found[at] not in ("blank", "duplicate"):
            extra = TRUNCATED if found[at] else 0
            if initials[at] in FOLLOWS[state]:
                yield "K", extra, at + 1, initials[at]
            yield "R", REROLE + extra, at + 1, WANTED[state]

    bound = ahead[0]
    while True:
        path = [("", 0, "", bound, moves(0, ""))]
        while path:
            _, at, state, budget, untried = path[-1]
            if at == end and not TO_END[state]:
                return bound - budget, "".join(step[0] for step in path)
            for edit, cost, then, role in untried:
                left = budget - cost
                needed = TO_END[role] if then == end else ahead[then]
                if left >= needed and left > failed.get((then, role), -1):
                    path.append((edit, then, role, left, moves(then, role)))
                    break
            else:
                failed[at, state] = max(budget, failed.get((at, state), -1))
                path.pop()
        bound += 1


def edited(turns: list[tuple[str, str]], edits: str) -> Iterator[tuple[str, str]]:
    """The turns after the edits."""
    state, left = "", iter(turns)
    for edit in edits:
        role, text = (ROLES[WANTED[state]], "") if edit == "I" else next(left)
        if edit != "D":
            role = ROLES[WANTED[state]] if edit == "R" else role
            state = role[:1]
            yield role, text


def repair(conversations: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it, its cheapest edits and its repaired turns.

    ``conversations`` has conv_id, turn, role and text; roles are told by their first letter.
    Turns come in order, null ones first, and rows of one turn by role and text. Returns conv_id;
    the number of gaps in the turn numbers and of blank, duplicate, truncated and
    illegal (neighbours that can't follow each other) turns; cost; ``audit``, the edits' initials;
    and ``repaired``, a list of (role, text).

    A null role or text counts as empty, so such a turn gets a role or goes. Rows without conv_id
    form one conversation. A conversation is repaired whole, by one task, as a document would be.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    whole = conversations.groupBy("conv_id").agg(ordered.alias("turns"), gaps.alias("gaps"))
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    schema = whole.select("conv_id", "gaps", *(F.lit(0).cast("long").alias(c) for c in counts), F.lit("").alias("audit"),
                          F.expr("cast(null as array<struct<role: string, text: string>>)").alias("repaired")).schema

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        out = to_arrow_schema(schema)
        for part in slices(batches):
            found = []
            for turns in part.column("turns").to_pylist():
                turns = [(t["role"], t["text"]) for t in turns]
                wrong, initials = faults(turns), [role[:1] for role, _ in turns]
                illegal = sum(b not in FOLLOWS.get(a or "?", {}) for a, b in zip(initials, initials[1:]))
                cost, audit = cheapest_edits(initials, wrong)
                repaired = [{"role": role, "text": text} for role, text in edited(turns, audit)]
                found.append((*map(wrong.count, counts[:3]), illegal, cost, audit, repaired))
            columns = list(zip(*found)) or [()] * (len(out) - 2)
            arrays = [pa.array(c, out.field(i + 2).type) for i, c in enumerate(columns)]
            yield pa.RecordBatch.from_arrays([part.column("conv_id"), part.column("gaps"), *arrays], schema=out)

    return whole.select("conv_id", "gaps", "turns").mapInArrow(convert, schema)
