"""The cheapest edits that make a damaged conversation well-formed.

In a well-formed conversation a system turn may come first, then user and
assistant take turns and the assistant has the last word. Blank and repeated
turns have to go, others may be kept, given the other role or deleted, and
empty turns may be put in anywhere.

The edits are searched by iterative-deepening A*: depth first in the order of
the edits' letters, under a bound on the cost that grows until a path fits.
What the rest costs at least is remembered where a search failed, and not tried
again with less. So the first path found is the cheapest one, and of those the
first by its letters.

Conversations are cut into blocks of turns that are searched apart, for every
state in which a block can be entered and left. Folding the blocks of a
conversation then only adds up costs, so one that holds a large share of all
turns is searched by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagloom.session import ship_package

BLOCK_TURNS = 16
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: What the last turn so far was: none, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
COMPLETE = (START, ASSISTANT)
_NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
_SPEAKERS = {USER: "user", ASSISTANT: "assistant"}


class Turn(NamedTuple):
    role: str
    text: str
    fault: str | None
    turn: int | None = None


def _answer(state: int) -> int:
    """The state after a turn that gets its role from its place."""
    return ASSISTANT if state == USER else USER


def cheapest_edits(turns: list[Turn], entry: int = START, exits: tuple[int, ...] = COMPLETE, last: bool = True) -> tuple[int, str] | None:
    """Cost and letters of the best edits of ``turns`` that lead from ``entry`` to one of ``exits``.

    After the last turn, turns are put in only if ``last`` is set: before
    further turns they belong to those. None if no edits lead there.
    """
    n = len(turns)
    least = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        fault = turns[i].fault
        least[i] = least[i + 1] + (TRUNCATED_COST if fault == TRUNCATED else DELETE_COST if fault else 0)
    # What the rest costs at least from a place and state, known from failed searches.
    needed: dict[tuple[int, int], int] = {}

    def search(i: int, state: int, budget: int) -> str | None:
        if i == n and state in exits:
            return ""
        if needed.get((i, state), least[i]) > budget:
            return None
        tries = []
        if i < n:
            tries.append((DELETE, DELETE_COST, i + 1, state))
        if i < n or last:
            tries.append((INSERT, INSERT_COST, i, _answer(state)))
        if i < n and turns[i].fault in (None, TRUNCATED):
            extra = TRUNCATED_COST if turns[i].fault else 0
            kept = _NEXT[state].get(turns[i].role[:1])
            if kept is not None:
                tries.append((KEEP, extra, i + 1, kept))
            tries.append((REROLE, REROLE_COST + extra, i + 1, _answer(state)))
        for letter, cost, after, reached in tries:
            rest = search(after, reached, budget - cost) if cost <= budget else None
            if rest is not None:
                return letter + rest
        costs = (c + (0 if a == n and s in exits else needed.get((a, s), least[a])) for _, c, a, s in tries)
        needed[i, state] = min(costs, default=budget + 1)
        return None

    # Deleting all turns but one and putting in two leads to every state that can be reached.
    most = DELETE_COST * n + TRUNCATED_COST + 2 * INSERT_COST
    bound = least[0]
    while bound <= most:
        path = search(0, entry, bound)
        if path is not None:
            return bound, path
        bound = needed[0, entry]
    return None


def edited(turns: list[Turn], edits: str, entry: int = START) -> Iterator[tuple[str, str]]:
    """Role and text of every turn that ``edits`` leave or put in."""
    state, left = entry, iter(turns)
    for letter in edits:
        turn = next(left) if letter != INSERT else None
        if letter == DELETE:
            continue
        state = _NEXT[state][turn.role[:1]] if letter == KEEP else _answer(state)
        yield turn.role if letter == KEEP else _SPEAKERS[state], turn.text if turn else ""


_BLOCK = """conv_id bigint, part int, block int, first_role string, last_role string, first_turn bigint, last_turn bigint,
    turns bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint,
    paths array<struct<entry:int,exit:int,cost:bigint,edits:string,repaired:string>>"""

_REPAIR = """conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint,
    cost bigint, audit string, repaired string"""


def _illegal(roles: Iterable[tuple[str, str]]) -> int:
    return sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in roles)


def _block(turns: list[Turn], entries: tuple[int, ...], last: bool) -> dict:
    """What the fold needs to know of a block: counts, its edges and its best path for each way through it."""
    paths = []
    for entry in entries:
        # There is no way back to a start without turns or with a system turn alone.
        onward = [exit for exit in STATES if exit >= entry or exit >= USER]
        ways = [(None, COMPLETE)] if last else [(exit, (exit,)) for exit in onward]
        for exit, exits in ways:
            if found := cheapest_edits(turns, entry, exits, last):
                lines = "".join(f"{role}:{text}\n" for role, text in edited(turns, found[1], entry))
                paths.append({"entry": entry, "exit": exit, "cost": found[0], "edits": found[1], "repaired": lines})
    numbers = [t.turn for t in turns if t.turn is not None]
    return {
        "first_role": turns[0].role,
        "last_role": turns[-1].role,
        "first_turn": min(numbers, default=None),
        "last_turn": max(numbers, default=None),
        "turns": len(set(numbers)),
        **{fault: sum(t.fault == fault for t in turns) for fault in (BLANK, DUPLICATE, TRUNCATED)},
        "illegal": _illegal((a.role, b.role) for a, b in zip(turns, turns[1:])),
        "paths": paths,
    }


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == 256:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema=schema)


def _searched(rows: Iterator[dict], part: int) -> Iterator[dict]:
    """Blocks of turns that come sorted by conversation.

    The first and the last conversation of a partition may go on in others.
    """
    held: tuple[dict, list[Turn], tuple[int, ...]] | None = None
    entries = STATES
    for conversation, turns in groupby(rows, key=lambda r: r["conv_id"]):
        if held:
            yield {**held[0], **_block(held[1], held[2], last=True)}
            entries = (START,)
        block, pending = 0, []
        for row in turns:
            if len(pending) == BLOCK_TURNS:
                yield {"conv_id": conversation, "part": part, "block": block, **_block(pending, entries, last=False)}
                block, pending, entries = block + 1, [], STATES
            pending.append(Turn(row["role"], row["text"], row["fault"], row["turn"]))
        held = {"conv_id": conversation, "part": part, "block": block}, pending, entries
    if held:
        whole, open_end = (_block(held[1], held[2], last=last) for last in (True, False))
        yield {**held[0], **whole, "paths": whole["paths"] + open_end["paths"]}


class _Way(NamedTuple):
    """The best edits so far that lead to a state; ``place`` orders those of different states by their letters."""

    cost: int
    place: int
    trail: tuple | None


def _folded(blocks: Iterator[dict]) -> Iterator[dict]:
    """One repair per conversation from its blocks in order."""
    for conversation, group in groupby(blocks, key=lambda r: r["conv_id"]):
        ways: dict[int | None, _Way] = {START: _Way(0, 0, None)}
        total = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED, "illegal", "turns"), 0)
        first_turn = last_turn = last_role = None
        for row in group:
            reached: dict[int | None, tuple] = {}
            for path in row["paths"]:
                if path["entry"] in ways:
                    way = ways[path["entry"]]
                    rank = (way.cost + path["cost"], way.place, path["edits"])
                    if path["exit"] not in reached or rank < reached[path["exit"]][0]:
                        reached[path["exit"]] = rank, (way.trail, path)
            places = sorted(reached, key=lambda state: reached[state][0][1:])
            ways = {state: _Way(reached[state][0][0], places.index(state), reached[state][1]) for state in places}
            for name in total:
                total[name] += row[name]
            total["illegal"] += last_role is not None and _illegal([(last_role, row["first_role"])])
            if row["first_turn"] is not None:
                total["turns"] -= last_turn == row["first_turn"]
                first_turn = row["first_turn"] if first_turn is None else first_turn
                last_turn = row["last_turn"]
            last_role = row["last_role"]
        end, trail, pieces = ways[None], ways[None].trail, []
        while trail:
            trail, path = trail
            pieces.append(path)
        numbers = total.pop("turns")
        yield {
            "conv_id": conversation,
            "gaps": 0 if first_turn is None else last_turn - first_turn + 1 - numbers,
            **total,
            "cost": end.cost,
            "audit": "".join(p["edits"] for p in reversed(pieces)),
            "repaired": "".join(p["repaired"] for p in reversed(pieces))[:-1],
        }


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and its repair.

    Turns are taken by ``turn``, nulls first, then by role and text. A turn is
    ``blank`` without anything but ASCII white space, else ``duplicate`` if an
    earlier one has its role and text, else ``truncated`` if it doesn't end in
    ``.``, ``!`` or ``?``; each counts once. ``gaps`` counts the numbers missing
    between the least and the greatest ``turn``, ``illegal`` the neighbours
    that can't follow each other. ``audit`` has a letter for every edit: K
    keeps a turn, R gives it the role that its place asks for, D deletes it, I
    puts in an empty one. ``cost`` is their cost, truncated turns that stay
    included. ``repaired`` holds a line ``role:text`` for each turn that
    results. Roles count by their first letter.

    A null role or text is an empty one. Rows without ``conv_id`` make up one
    conversation. Further columns are ignored, an empty table gives no rows.
    """
    order = [F.asc_nulls_first("turn"), F.col("role"), F.col("text")]
    turns = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.col("seen"), DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
    )
    judged = turns.withColumn("seen", seen).withColumn("fault", fault)
    sequence = ["conv_id", *order, "seen"]

    block, repair = (to_arrow_schema(StructType.fromDDL(ddl)) for ddl in (_BLOCK, _REPAIR))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(_searched(_rows(batches), TaskContext.get().partitionId()), block)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(_folded(_rows(batches)), repair)

    ship_package(turns.sparkSession)
    blocks = judged.repartitionByRange(*sequence).sortWithinPartitions(*sequence).drop("seen").mapInArrow(search, _BLOCK)
    return blocks.repartition("conv_id").sortWithinPartitions("conv_id", "part", "block").mapInArrow(fold, _REPAIR)
