"""Repair of conversations that lost, repeated or mixed up turns.

A repaired conversation is an optional system turn and then user and assistant turns in alternation, or nothing.
Each turn is kept, given another role or deleted, and empty turns may be inserted, all at a cost. The cheapest
edits come from a depth-first branch-and-bound search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits; an undeleted truncated turn costs ``TRUNCATED`` more.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3

# What may follow at the start, after a system, a user and an assistant turn; a conversation ends in _ENDS.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_ENDS = (0, 3)


def fault(role: str, text: str, seen: set) -> str:
    """``b`` for a blank turn, ``d`` for one whose role and text are in ``seen``, ``t`` for one without an end mark,
    else empty."""
    end = text.rstrip(" \t\n\v\f\r")
    return "b" if not end else "d" if (role, text) in seen else "" if end[-1] in ".!?" else "t"


def _edits(turn: tuple[str, str], place: int) -> Iterator[tuple[str, int, int]]:
    """``(edit, cost, next place)`` of the edits that use up ``turn``, its role's initial and its fault."""
    initial, fault = turn
    yield "D", DELETE, place
    if fault not in ("b", "d"):
        more = TRUNCATED * (fault == "t")
        if initial in _NEXT[place]:
            yield "K", KEEP + more, _NEXT[place][initial]
        yield "R", REROLE + more, 3 if place == 2 else 2


def _bounds(turns: tuple[tuple[str, str], ...]) -> list[list[int]]:
    """Lower bounds of the cost of all turns from each position on, for each place in a conversation."""
    bounds = [[0 if place in _ENDS else 1 << 60 for place in range(4)]]
    for turn in [None, *reversed(turns)]:
        if turn:
            after = bounds[-1]
            bounds.append([min(cost + after[to] for _, cost, to in _edits(turn, place)) for place in range(4)])
        least = bounds[-1]
        for place in (2, 3, 2, 1, 0):  # an insertion leads on to the next place
            least[place] = min(least[place], INSERT + least[3 if place == 2 else 2])
    return bounds[::-1]


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """``(cost, audit)``: the least cost of repairing ``turns``, each its role's initial and its fault, and the initials
    of the edits in order (Keep, Rerole, Delete, Insert); of equally cheap ones the least in ASCII order.

    The search goes on along the edit with the least lower bound, the least letter first. What cannot beat the best
    repair found so far, or reaches a place in the search that a prefix no worse has reached, is dropped."""
    bounds, n = _bounds(turns), len(turns)
    best_cost, best_path = 1 << 60, None
    reached: dict[tuple[int, int], int] = {}
    stack = [(0, 0, 0, None)]
    while stack:
        at, place, cost, path = stack.pop()
        if cost + bounds[at][place] >= best_cost or reached.get((at, place), 1 << 60) <= cost:
            continue
        reached[at, place] = cost
        if at == n and place in _ENDS:
            best_cost, best_path = cost, path
            continue
        steps = [("I", INSERT, 3 if place == 2 else 2, at)]
        if at < n:
            steps += [(edit, more, to, at + 1) for edit, more, to in _edits(turns[at], place)]
        steps.sort(key=lambda s: (s[1] + bounds[s[3]][s[2]], s[0]), reverse=True)
        stack += [(to_at, to, cost + more, (edit, path)) for edit, more, to, to_at in steps]
    audit = []
    while best_path:
        edit, best_path = best_path
        audit.append(edit)
    return best_cost, "".join(reversed(audit))


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns after the edits of ``audit``."""
    out, rest = [], iter(turns)
    for edit in audit:
        due = "assistant" if out and out[-1][0][:1] == "u" else "user"
        if edit == "I":
            out.append((due, ""))
            continue
        turn = next(rest)
        if edit != "D":
            out.append(turn if edit == "K" else (due, turn[1]))
    return out


def _repaired(conv_id: int | None, rows: list[tuple[int | None, str, str]]) -> tuple:
    seen, faults = set(), []
    for _, role, text in rows:
        faults.append(fault(role, text, seen))
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in rows]
    cost, audit = cheapest_edits(tuple(zip(initials, faults)))
    turns = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    repaired = [{"role": r, "text": t} for r, t in apply_edits([row[1:] for row in rows], audit)]
    return conv_id, gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, repaired


def repair(conversations: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, turns`` of every conversation in
    ``conversations`` (``conv_id, turn, role, text``).

    ``gaps`` counts turn numbers missing between the first and the last, ``blank``, ``duplicate`` and ``truncated`` the
    turns by their first fault, ``illegal`` neighbours that may not follow each other. ``turns`` is the repaired
    conversation and ``audit`` the edits that led to it, see :func:`cheapest_edits`.

    Turns are taken by number, null first, then by role and text. A null role or text is a space. A null ``conv_id`` is
    a conversation too; further columns are ignored; an empty table gives no rows. One task reads a conversation's turns
    in order, because every edit depends on those before it.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"]
    turns = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    kinds = [pa.int64()] * 7 + [pa.string(), turns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, done = None, [], []
        for batch in batches:
            for conv_id, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and conv_id != current:
                    done.append(_repaired(current, held))
                    held = []
                current = conv_id
                held.append(tuple(row))
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=names)
                done = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(_repaired(current, held), kinds)], names=names)

    space = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), space("role"), space("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    counts = ", ".join(f"{name} long" for name in names[:7])
    return rows.mapInArrow(run, f"{counts}, audit string, turns array<struct<role:string,text:string>>")
