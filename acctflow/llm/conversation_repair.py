"""Repair of conversations whose turns were lost, emptied, repeated, cut off or given a wrong role.

A repaired conversation alternates user and assistant after at most one system turn. The
cheapest edits come from dynamic programming over what may follow next. One row changes the
costs by a small min-plus matrix that depends only on the row's role and fault, so a run of
equal rows is one matrix power. Its binary powers are computed once per worker.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.llm.words import BLANKS

#: What the repaired turns so far end with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The only turn that may be inserted, or that a row may become, after each of them.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}

DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
NEVER = 1 << 50

#: Least cost of inserts that lead from one ending to another, and to a complete conversation.
BY_INSERTS = (
    (0, NEVER, INSERT, 2 * INSERT),
    (NEVER, 0, INSERT, 2 * INSERT),
    (NEVER, NEVER, 0, INSERT),
    (NEVER, NEVER, INSERT, 0),
)
TO_COMPLETE = (0, 2 * INSERT, INSERT, 0)

Symbol = tuple[str, str]
Matrix = tuple[tuple[int, ...], ...]


def kept_ending(symbol: Symbol, ending: int) -> int | None:
    """The ending after a row stays as it is, if it may."""
    initial, fault = symbol
    if fault in ("blank", "duplicate"):
        return None
    if initial == "s":
        return SYSTEM if ending == NOTHING else None
    return NEXT[ending] if initial == ROLE_NAMES[NEXT[ending]][0] else None


def _times(a: Matrix, b: Matrix) -> Matrix:
    columns = tuple(zip(*b))
    return tuple(tuple(min(NEVER, *map(sum, zip(row, column))) for column in columns) for row in a)


@cache
def power(symbol: Symbol, exponent: int) -> Matrix:
    """Costs from ending to ending over 2^exponent rows of one kind, inserts before each row included."""
    if exponent:
        half = power(symbol, exponent - 1)
        return _times(half, half)
    extra = TRUNCATED if symbol[1] == "truncated" else 0
    row = [[NEVER] * 4 for _ in range(4)]
    for ending in range(4):
        if symbol[1] not in ("blank", "duplicate"):
            row[ending][NEXT[ending]] = REROLE + extra
        if (kept := kept_ending(symbol, ending)) is not None:
            row[ending][kept] = extra
        row[ending][ending] = DELETE
    return _times(BY_INSERTS, tuple(map(tuple, row)))


def advance(symbol: Symbol, count: int, costs: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs before ``count`` equal rows, from those after them."""
    for exponent in range(count.bit_length()):
        if count >> exponent & 1:
            costs = tuple(min(map(sum, zip(row, costs))) for row in power(symbol, exponent))
    return costs


def unroll(symbol: Symbol, count: int, ending: int, after: tuple[int, ...], edits: list[tuple[str, int]]) -> int:
    """Append the cheapest edits of ``count`` equal rows, the first in ASCII order among equals; return the new ending."""
    if count > 1:
        half = 1 << ((count - 1).bit_length() - 1)
        ending = unroll(symbol, count - half, ending, advance(symbol, half, after), edits)
        return unroll(symbol, half, ending, after, edits)
    before = advance(symbol, 1, after)
    extra = TRUNCATED if symbol[1] == "truncated" else 0
    while before[ending] != DELETE + after[ending]:
        following = NEXT[ending]
        if before[ending] == INSERT + before[following]:
            edits.append(("I", following))
            ending = following
            continue
        kept = kept_ending(symbol, ending)
        if kept is not None and before[ending] == extra + after[kept]:
            edits.append(("K", kept))
            return kept
        edits.append(("R", following))
        return following
    edits.append(("D", ending))
    return ending


def cheapest_edits(symbols: list[Symbol]) -> tuple[int, list[tuple[str, int]]]:
    """The least cost of a repair and its edits, each with the ending it leads to."""
    runs = [(symbol, len(list(rows))) for symbol, rows in groupby(symbols)]
    costs = [TO_COMPLETE]
    for symbol, count in reversed(runs):
        costs.append(advance(symbol, count, costs[-1]))
    total, ending, edits = costs.pop()[NOTHING], NOTHING, []
    for symbol, count in runs:
        ending = unroll(symbol, count, ending, costs.pop(), edits)
    while TO_COMPLETE[ending]:
        ending = NEXT[ending]
        edits.append(("I", ending))
    return total, edits


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of every turn, or an empty string."""
    found, seen = [], set()
    for turn in turns:
        words = turn[1].rstrip(BLANKS)
        if not words:
            found.append("blank")
        elif turn in seen:
            found.append("duplicate")
        else:
            found.append("" if words[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def repair(turns: list[tuple[str, str]]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation."""
    found = faults(turns)
    initials = [role[:1] for role, _ in turns]
    # Rows that must go are of one kind, whatever their role.
    cost, edits = cheapest_edits([("", f) if f in ("blank", "duplicate") else (i, f) for i, f in zip(initials, found)])
    repaired, rows = [], iter(turns)
    for edit, ending in edits:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit != "D":
            repaired.append({"role": role if edit == "K" else ROLE_NAMES[ending], "text": text})
    return {
        "blank": found.count("blank"),
        "duplicate": found.count("duplicate"),
        "truncated": found.count("truncated"),
        "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": "".join(edit for edit, _ in edits),
        "turns": repaired,
    }


REPAIRED = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, turns array<struct<role:string,text:string>>"
)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id``: its faults, the cheapest repair and the repaired turns.

    conversations has ``conv_id, turn, role, text``; other columns are ignored. Rows are ordered by
    ``turn`` (null first), then role and text. ``gaps`` counts missing turn numbers. A row's first
    fault counts: blank, duplicate (role and text seen before) or truncated (no closing '.', '!' or
    '?'). ``illegal`` counts neighbours that may not follow each other.

    ``audit`` has one letter per edit: Delete (2, the only one for blank and duplicate rows), Insert an
    empty turn (5), Keep (0) and Rerole to user or assistant (1); truncated rows that stay cost 5 more.
    Of the cheapest repairs, the first in ASCII order is taken.

    A null role or text reads as one space. A row that has neither is no turn: it only keeps its
    conversation in the result. Memory is needed for one conversation at a time.
    """

    def repair_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [repair([(t["role"], t["text"]) for t in turns]) for turns in batch["turns"]]
            repaired = pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"])
            yield pd.concat([batch[["conv_id", "gaps"]], repaired], axis=1)

    blank = F.lit(" ")
    present = F.col("role").isNotNull() | F.col("text").isNotNull()
    turn = F.struct("turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    number = F.when(present, F.col("turn").cast("long"))
    whole = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.coalesce(F.max(number) - F.min(number) + 1 - F.size(F.collect_set(number)), F.lit(0)).cast("long").alias("gaps"),
        F.sort_array(F.collect_list(F.when(present, turn))).alias("turns"),
    )
    return whole.mapInPandas(repair_all, REPAIRED)
