"""Chat formatting: the cheapest repair of a conversation's roles, then its rendering.

A legal conversation has at most one system turn, at the start, and then user and assistant turns
in alternation, user first. A turn can be kept, merged into the turn before it, given another
role, or preceded by an empty turn. Dynamic programming over the automaton of legal turns finds
the cheapest repair of the whole conversation.

Turns are range-partitioned by conversation. Conversations of more than ``PART_TURNS`` turns are cut
where the turn's number passes a multiple of it, and all where a part has ``PART_TURNS`` turns or
``PART_CHARS`` characters, so the cuts don't depend on how the rows are spread. For each part the program gives the cost from
every state before it to every state after it; these small tables are chained to find the states
between the parts. So a conversation of any length is repaired as a whole, yet no task holds it.

Defined cases: turns without a number come last, equal numbers are ordered by role and text. A
null text is empty. A null or unknown role can take any role at the price ``GUESS``. Repeated rows
are turns of their own and are merged. Rows with a null conv_id form one conversation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from effortlens.llm.staging import staged

ROLES = ("system", "user", "assistant")
#: What may follow the start of a conversation and each role.
LEGAL = {None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE, GUESS, INSERT, RELABEL = 1, 1, 3, 4
PART_TURNS, PART_CHARS = 1000, 1 << 22
TASK_TURNS = 50_000

_STATES = (None, *ROLES)
_FAR = 1 << 40


def _moves(role: str | None) -> list[tuple[int, int, int, tuple[str | None, str | None]]]:
    """For a turn of this role: (state before, state after, cost, (empty turn put in, new turn or merged))."""
    moves = []
    for before, state in enumerate(_STATES):
        for after, target in enumerate(ROLES, 1):
            change = 0 if role == target else RELABEL if role in ROLES else GUESS
            if target in LEGAL[state]:
                moves.append((before, after, change, (None, target)))
            if target == state:
                moves.append((before, after, change + MERGE, (None, None)))
            moves += [(before, after, change + INSERT, (empty, target)) for empty in LEGAL[state] if target in LEGAL[empty]]
    return moves


_MOVES = {role: _moves(role) for role in _STATES}


def best_repair(roles: list[str | None], start: int = 0) -> tuple[list[int], list[list[tuple[int, tuple]]]]:
    """Cost of the cheapest way from ``start`` to each state, and per turn the step into each state."""
    costs = [_FAR] * len(_STATES)
    costs[start] = 0
    steps = []
    for role in roles:
        reached, step = [_FAR] * len(_STATES), [(0, (None, None))] * len(_STATES)
        for before, after, cost, action in _MOVES[role if role in ROLES else None]:
            if costs[before] + cost < reached[after]:
                reached[after], step[after] = costs[before] + cost, (before, action)
        costs = reached
        steps.append(step)
    return costs, steps


def render(roles: list[str | None], texts: list[str], start: int, end: int, last: bool) -> tuple[str, int, int, int]:
    """The text of a part repaired from state ``start`` to ``end``; numbers of merges, new roles and empty turns.

    Each turn closes the one before it; the last part also closes its own last turn.
    """
    _, steps = best_repair(roles, start)
    actions, state = [], end
    for step in reversed(steps):
        state, action = step[state]
        actions.append(action)
    out, merged, changed, inserted, current = [], 0, 0, 0, _STATES[start]
    for role, text, (empty, target) in zip(roles, texts, reversed(actions)):
        for new in (empty, target):
            if new:
                out.append(("<|im_end|>\n" if current else "") + f"<|im_start|>{new}\n")
                current = new
        if not target:
            merged += 1
            out.append("\n")
        inserted += bool(empty)
        changed += role != current
        out.append(text)
    return "".join(out) + ("<|im_end|>\n" if last else ""), merged, changed, inserted


_PART = "conv_id long, shard int, part int, roles array<string>, texts array<string>, costs array<long>"
_RENDERED = "conv_id long, part int, text string, n_turns int, merged int, relabelled int, inserted int"


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of turns of one conversation, with the cost from each state to each state."""
    shard, part, place, size = 0, 0, None, 0
    roles: list[str | None] = []
    texts: list[str] = []

    def closed() -> pa.RecordBatch:
        costs = [cost for start in range(len(_STATES)) for cost in best_repair(roles, start)[0]]
        row = [place[0]], [shard], [part], [roles], [texts], [costs]
        types = pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.string()), pa.list_(pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, types)], names=[c.split()[0] for c in _PART.split(", ")])

    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("shard", "conv_id", "stretch", "role", "text"))
        for shard_, conv_id, stretch, role, text in zip(*columns):
            if roles and ((conv_id, stretch) != place or len(roles) >= PART_TURNS or size >= PART_CHARS):
                yield closed()
                part, roles, texts, size = part + 1, [], [], 0
            shard, place = shard_, (conv_id, stretch)
            roles.append(role)
            texts.append(text or "")
            size += len(texts[-1])
    if roles:
        yield closed()


def _chain(table: pa.Table) -> pa.Table:
    """For each conversation's parts in order, the states before and after, and its number of parts."""
    table = table.sort_by([("conv_id", "ascending"), ("shard", "ascending"), ("part", "ascending")])
    ids, costs = table.column("conv_id").to_pylist(), table.column("costs").to_pylist()
    starts, ends, numbers, last = ([0] * len(ids) for _ in range(4))
    n, first = len(_STATES), 0
    while first < len(ids):
        stop = first
        total, ways = [0] + [_FAR] * (n - 1), []
        while stop < len(ids) and ids[stop] == ids[first]:
            came = [min(range(n), key=lambda s: total[s] + costs[stop][s * n + e]) for e in range(n)]
            total = [total[s] + costs[stop][s * n + e] for e, s in enumerate(came)]
            ways.append(came)
            stop += 1
        state = min(range(1, n), key=total.__getitem__)
        for i in range(stop - 1, first - 1, -1):
            ends[i], state = state, ways[i - first][state]
            starts[i], numbers[i], last[i] = state, i - first, int(i == stop - 1)
        first = stop
    ints = lambda values: pa.array(values, pa.int32())
    return table.select(["shard", "part"]).append_column("before", ints(starts)).append_column("after", ints(ends)).append_column("number", ints(numbers)).append_column("last", ints(last))


def _render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _RENDERED.split(", ")]
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("roles", "texts", "before", "after", "last"))
        rendered = [(*render(roles, texts, a, b, bool(last)), len(roles)) for roles, texts, a, b, last in zip(*columns)]
        text, merged, changed, inserted, turns = zip(*rendered) if rendered else [()] * 5
        numbers = [pa.array(x, pa.int32()) for x in (turns, merged, changed, inserted)]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("number"), pa.array(text, pa.string()), *numbers], names=names)


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Rendered conversations from turns (conv_id, turn, role, text).

    One row per conversation, or per part of a very long one: conv_id, part, text, n_turns, and
    how many turns were merged, relabelled and inserted. The parts' texts follow each other.
    """
    columns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.lower(F.trim("role")).alias("role"), F.col("text").cast("string").alias("text"))
    shards = max(turns.sparkSession.sparkContext.defaultParallelism, math.ceil(turns.count() / TASK_TURNS))
    long = columns.groupBy(F.col("conv_id").alias("long_id")).count().filter(F.col("count") > PART_TURNS)
    columns = columns.join(staged(long, "long-conversations"), F.col("conv_id").eqNullSafe(F.col("long_id")), "left")
    stretch = F.when(F.col("count").isNull(), 0).otherwise(F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(2**63 - 1)))
    order = [F.col("conv_id"), F.col("stretch"), F.col("turn").asc_nulls_last(), F.col("role"), F.col("text")]
    # Equal values go to one task, so only conversations of more than PART_TURNS turns are split between tasks.
    ordered = columns.withColumn("stretch", stretch).repartitionByRange(shards, "conv_id", "stretch").sortWithinPartitions(*order)
    ordered = ordered.select("conv_id", "stretch", F.spark_partition_id().alias("shard"), "role", "text")
    parts = staged(ordered.mapInArrow(_parts, _PART), "conversation-parts")
    # Only the small cost tables of a conversation's parts come together in a task.
    tables = parts.select("conv_id", "shard", "part", "costs", F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("task"))
    states = tables.groupBy("task").applyInArrow(_chain, "shard int, part int, before int, after int, number int, last int")
    return parts.join(states, ["shard", "part"]).select("conv_id", "number", "roles", "texts", "before", "after", "last").mapInArrow(_render_parts, _RENDERED)
