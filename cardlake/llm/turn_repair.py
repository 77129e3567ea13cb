"""Repair of conversations by the cheapest edits.

A trained model expects turns that alternate: perhaps a system turn, then pairs of a user's and an
assistant's turn.  Turns that are blank, repeated, cut off or out of order are mended by edits
with costs, of which the cheapest sequence is chosen.

The choice is a shortest path over (turn, state of the conversation).  Costs to the end are worked out
backwards, but stored only at checkpoints that lie a square root of the length apart.  The walk
forwards then works out one block of costs at a time.  So besides one byte a turn, a conversation
of n turns needs memory for some square root of n cost vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.tables import store

#: Costs of deleting, inserting, keeping and re-assigning a turn, and of leaving one that is cut off.
DELETE, INSERT, KEEP, REROLE, CUT_OFF = 2, 5, 0, 1, 5

# States of a repaired conversation: nothing yet, or by the initial of its last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NEXT = (USER, USER, ASSISTANT, USER)  # the turn that a re-assigned or inserted one becomes
NAMES = {USER: "user", ASSISTANT: "assistant"}
MAY_FOLLOW = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
# A turn as one byte: the state that its role leads to (0 for other roles), and two flags.
MUST_GO, IS_CUT = 4, 8

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
EDITS_AT_ONCE = 10_000


def _with_insertions(costs: list[float]) -> tuple[float, ...]:
    for _ in range(2):  # after two insertions the state repeats
        costs = [min(c, INSERT + costs[NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


END = _with_insertions([0, math.inf, math.inf, 0])


def _steps(turn: int, state: int, after: tuple[float, ...]) -> Iterator[tuple[str, int, float, float]]:
    """Edits of a turn by their initials in ASCII order: initial, next state, own cost, cost to the end."""
    yield "D", state, DELETE, DELETE + after[state]
    if not turn & MUST_GO:
        extra = CUT_OFF if turn & IS_CUT else 0
        role = turn & 3
        if (state, role) in MAY_FOLLOW:
            yield "K", role, KEEP + extra, KEEP + extra + after[role]
        yield "R", NEXT[state], REROLE + extra, REROLE + extra + after[NEXT[state]]


def _before(turn: int, after: tuple[float, ...]) -> tuple[float, ...]:
    """Costs to the end from each state before a turn, by those after it."""
    return _with_insertions([min(total for *_, total in _steps(turn, state, after)) for state in range(4)])


def cheapest_edits(turns: bytes) -> Iterator[tuple[str, int | None, int, int]]:
    """The cheapest edits in order, of equally cheap ones the ASCII-least: initial, place of the turn, next state, cost.

    An inserted turn has no place.
    """
    length = max(1, math.isqrt(len(turns)))
    checkpoints, costs = {len(turns): END}, END
    for place in range(len(turns) - 1, -1, -1):
        costs = _before(turns[place], costs)
        if place % length == 0:
            checkpoints[place] = costs

    state = START
    for begin in range(0, len(turns), length):
        end = min(begin + length, len(turns))
        block = [checkpoints[end]]
        for place in range(end - 1, begin - 1, -1):
            block.append(_before(turns[place], block[-1]))
        for place in range(begin, end):
            costs = block.pop()
            edit = "I"
            while edit == "I":
                insertion = ("I", NEXT[state], INSERT, INSERT + costs[NEXT[state]])
                edit, reached, cost = min(step[:3] for step in (insertion, *_steps(turns[place], state, block[-1])) if step[3] == costs[state])
                yield edit, None if edit == "I" else place, reached, cost
                state = reached
    while END[state]:
        state = NEXT[state]
        yield "I", None, state, INSERT


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` as ``conv_id, turn, place, role, text, fault, previous``, stored.

    ``place`` counts the turns of a conversation from 0, in order of ``turn`` (NULLs first), role and text.
    ``fault`` is the first that holds of blank, duplicate (of an earlier turn's role and text) and truncated,
    or NULL; ``previous`` is the initial of the role before.  A NULL role or text counts as one space, turns without
    a conversation form one of their own, and an empty table gives an empty result.
    """
    blank = F.lit(" ")
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    return store(rows.withColumns({"place": (F.row_number().over(order) - 1).cast("long"), "previous": F.lag(F.substring("role", 1, 1)).over(order)})
                 .withColumn("repeated", F.row_number().over(same) > 1)
                 .select("conv_id", "turn", "place", "role", "text", "previous",
                         F.when(last == "", BLANK).when(F.col("repeated"), DUPLICATE)
                         .when(~last.isin(".", "!", "?"), TRUNCATED).alias("fault")), "turns")


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int | None, bytes]]:
    """Each conversation of a partition, whose turns come in order, with one byte per turn."""
    current, turns = None, bytearray()
    for batch in batches:
        for conversation, place, code in zip(batch["conv_id"].astype("Int64"), batch["place"], batch["code"]):
            if place == 0 and turns:
                yield current, bytes(turns)
                turns.clear()
            current = None if conversation is pd.NA else conversation
            turns.append(code)
    if turns:
        yield current, bytes(turns)


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = ((conversation, step, edit, place, NAMES[state] if edit in "IR" else None, cost)
            for conversation, turns in _conversations(batches)
            for step, (edit, place, state, cost) in enumerate(cheapest_edits(turns)))
    for some in batched(rows, EDITS_AT_ONCE):
        yield pd.DataFrame(some, columns=["conv_id", "step", "edit", "place", "role", "cost"]).astype({"conv_id": "Int64", "place": "Int64"})


def edits(numbered: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation of :func:`numbered_turns`, stored.

    One row per edit: ``conv_id, step, edit, place, role, cost``.  ``edit`` is K (keep), R (re-assign to ``role``),
    D (delete) or I (insert an empty turn of ``role``, without a ``place``); ``step`` gives their order.
    """
    state = F.coalesce(*(F.when(F.substring("role", 1, 1) == initial, state) for initial, state in STATES.items()), F.lit(START))
    flags = F.when(F.col("fault").isin(BLANK, DUPLICATE), MUST_GO).when(F.col("fault") == TRUNCATED, IS_CUT).otherwise(0)
    codes = numbered.select("conv_id", "place", (state + flags).alias("code"))
    return store(codes.repartition("conv_id").sortWithinPartitions("conv_id", "place")
                 .mapInPandas(_edits, "conv_id long, step long, edit string, place long, role string, cost long"), "turn-edits")


def repaired_turns(numbered: DataFrame, made: DataFrame) -> DataFrame:
    """``conv_id, step, role, text`` of the turns that :func:`edits` leave; ``step`` gives their order."""
    old = numbered.select("conv_id", "place", F.col("role").alias("old_role"), "text")
    same = old["conv_id"].eqNullSafe(made["conv_id"]) & (old["place"] == made["place"])
    return (made.where("edit != 'D'").join(old, same, "left")
            .select(made["conv_id"], "step", F.coalesce("role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))


def repair_report(numbered: DataFrame, made: DataFrame) -> DataFrame:
    """One row per conversation: its faults before the repair, and the edits.

    ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``: ``gaps`` counts the numbers that ``turn`` leaves
    out, ``illegal`` the neighbours whose roles can't follow each other, and ``audit`` holds the edits' initials in order.
    """
    allowed = [before + own for before in STATES for own in STATES if (STATES[before], STATES[own]) in MAY_FOLLOW]
    faults = numbered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)),
        F.count_if(F.col("previous").isNotNull() & ~F.concat("previous", F.substring("role", 1, 1)).isin(allowed)).alias("illegal"))
    done = made.groupBy(F.col("conv_id").alias("id")).agg(
        F.sum("cost").alias("cost"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("step", "edit"))), lambda e: e["edit"]), "").alias("audit"))
    return faults.join(done, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")
