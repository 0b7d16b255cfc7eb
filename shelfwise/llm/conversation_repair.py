"""Repairing the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant turns. Turns with a fault are deleted or paid for, and roles
out of order are repaired by deleting, inserting or relabelling turns.

The cheapest edits are found by iterative deepening: a depth-first search tries
the edits of each turn in ASCII order and gives up a path once its cost, and
what the faults ahead will cost at least, exceed the bound. Each failed state
keeps the cost that it has proven to need, so it is not entered again below it,
and the next bound is the least cost that any path asked for. The first path
that is accepted is therefore the cheapest, and of those the first in ASCII
order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
DELETE, INSERT, RELABEL, UNFINISHED = 4, 3, 3, 3
#: What the last turn was: none yet, system, user or assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = frozenset({NOTHING, ASSISTANT})
#: Longer conversations are searched in stretches of so many turns.
STRETCH = 24

REPAIRED = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired array<struct<role: string, text: string>>")


def _edits(turn: str, last: int) -> Iterator[tuple[str, int, int]]:
    """The edits possible at a turn, in ASCII order: letter, cost and what the last turn is then.

    ``turn`` is ``x`` if it must go, else the initial of its role (``-`` for
    other roles), as a capital if its text breaks off; it is empty at the end.
    """
    wanted = ASSISTANT if last == USER else USER
    if turn:
        yield "D", DELETE, last
    yield "I", INSERT, wanted
    if turn and turn != "x":
        extra = UNFINISHED if turn.isupper() else 0
        if turn.lower() == "ua"[wanted == ASSISTANT]:
            yield "K", extra, wanted
        elif turn.lower() == "s" and last == NOTHING:
            yield "K", extra, SYSTEM
        yield "R", RELABEL + extra, wanted


@lru_cache(maxsize=200_000)
def _search(turns: str, last: int, goals: frozenset[int]) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from ``last`` to one of ``goals``."""
    ahead = [0]
    for turn in reversed(turns):
        ahead.append(ahead[-1] + (DELETE if turn == "x" else UNFINISHED if turn.isupper() else 0))
    ahead.reverse()
    most = DELETE * len(turns) + 3 * INSERT  # enough to replace every turn
    needs: dict[tuple[int, int], int] = {}

    def descend(at: int, last: int, bound: int) -> str | None:
        if at == len(turns) and last in goals:
            return ""
        least = most + 1
        for letter, cost, then in _edits(turns[at : at + 1], last):
            below = (at if letter == "I" else at + 1, then)
            total = cost + needs.get(below, ahead[below[0]])
            if total <= bound:
                rest = descend(*below, bound - cost)
                if rest is not None:
                    return letter + rest
                total = cost + needs[below]
            least = min(least, total)
        needs[at, last] = least
        return None

    bound = ahead[0]
    while bound <= most:
        letters = descend(0, last, bound)
        if letters is not None:
            return bound, letters
        bound = needs[0, last]
    return None


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a whole conversation.

    Between stretches, the best edits to each possible last turn are kept.
    Edits of equal cost never begin with each other, so the first in ASCII
    order of a stretch is also part of the first of the whole.
    """
    best = {NOTHING: (0, "")}
    for first in range(0, len(turns), STRETCH):
        part, end = turns[first : first + STRETCH], first + STRETCH >= len(turns)
        found: dict[int, tuple[int, str]] = {}
        for last, (cost, letters) in best.items():
            for goals in [COMPLETE] if end else [frozenset({g}) for g in range(4) if g >= min(last, USER)]:
                more = _search(part, last, goals)
                if more:
                    key = ASSISTANT if end else min(goals)
                    option = (cost + more[0], letters + more[1])
                    found[key] = min(found.get(key, option), option)
        best = found
    return min(best.values())


def repair(turns: list[tuple[int | None, str, str]]) -> tuple:
    """The values of ``REPAIRED`` for one conversation's turns (number, role, text) in order."""
    seen: set[tuple[str, str]] = set()
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    marks = []
    for _, role, text in turns:
        shown = text.rstrip(BLANKS)
        mark = role[0] if role[:1] in ("s", "u", "a") else "-"
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
        if fault:
            counts[fault] += 1
            # "-" has no capital, so an unfinished turn of another role is marked "O"
            mark = "x" if fault != "truncated" else "O" if mark == "-" else mark.upper()
        seen.add((role, text))
        marks.append(mark)
    cost, audit = cheapest_edits("".join(marks))
    left, repaired = iter(turns), []
    for letter in audit:
        role, text = next(left)[1:] if letter != "I" else ("", "")
        if letter in "IR":
            role = "assistant" if repaired and repaired[-1]["role"][0] == "u" else "user"
        if letter != "D":
            repaired.append({"role": role, "text": text})
    numbers = {number for number, _, _ in turns if number is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    return gaps, *counts.values(), illegal, cost, audit, repaired


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Turns are taken by number, nulls first; those with the same number by role
    and text. Each has at most one fault: no visible character (blank), role
    and text of an earlier turn (duplicate), or a last visible character that
    ends no sentence (truncated).

    * ``gaps``: turn numbers missing between the lowest and the highest
    * ``blank``, ``duplicate``, ``truncated``: turns with that fault
    * ``illegal``: neighbours whose roles do not follow each other
    * ``cost``, ``audit``: the cheapest edits, a letter each: Delete, Insert, Keep, Relabel
    * ``repaired``: the turns after these edits

    A null role or text is one space. Repeated rows are duplicates; a null
    conv_id is a conversation like any other; other columns are ignored. An
    empty table gives an empty result. Texts of any length are taken whole. A
    conversation is a single row here, so it has to fit into a task's memory.
    """
    def text(name: str):
        return F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)

    row = F.struct(F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]
        message = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        types = [pa.int64()] * 6 + [pa.string(), message]
        for batch in batches:
            rows = batch["turns"].flatten().flatten()
            rows = list(zip(*(column.to_pylist() for column in rows), strict=True))
            found, first = [], 0
            for length in batch["turns"].value_lengths().to_pylist():
                found.append(repair(rows[first : first + length]))
                first += length
            columns = zip(*found, strict=True) if found else [[]] * len(types)
            arrays = [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *arrays], names=["conv_id", *names])

    return grouped.mapInArrow(repaired, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {REPAIRED}")
