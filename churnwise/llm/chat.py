"""Repair the order of roles in conversations at least cost, and render them.

A legal conversation is system (optional), then user and assistant in turn.
For every turn the repair may keep its role, relabel it, merge it into the
turn before, or insert an empty turn before it; dynamic programming over the
automaton of legal turns finds the cheapest choice for the whole conversation.

A conversation may have any number of turns.  Its turns are ranked and cut
into chunks of equal size; a chunk is first reduced to a small table of costs between the states
at its two ends, those tables settle the states at the cuts, and each chunk is
then repaired on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATES = ("start", "system", "user", "assistant")
# Roles that may follow each state.
LEGAL = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}


@dataclass(frozen=True)
class Costs:
    """What each repair costs; a role that is missing or unknown is cheap to relabel."""

    merge: float = 1.0
    insert: float = 1.5
    relabel: float = 2.0
    name_unknown: float = 0.25


@dataclass(frozen=True)
class Step:
    """One way to take a turn: the state after it, and how it got there."""

    cost: float
    after: int
    merged: bool
    inserted: str | None


def steps(role: str | None, before: int, costs: Costs) -> list[Step]:
    """The cheapest way to each state that a turn of ``role`` can reach from ``before``."""
    options = []
    for after, name in enumerate(STATES[1:], 1):
        label = 0.0 if role == name else costs.relabel if role in STATES[1:] else costs.name_unknown
        if name in LEGAL[STATES[before]]:
            options.append(Step(label, after, False, None))
        elif after == before:
            options.append(Step(label + costs.merge, after, True, None))
        options += [Step(label + costs.insert, after, False, middle) for middle in LEGAL[STATES[before]]
                    if name in LEGAL[middle]]
    best: dict[int, Step] = {}
    for option in options:
        if option.after not in best or option.cost < best[option.after].cost:
            best[option.after] = option
    return list(best.values())


def walk(roles: list[str | None], start: np.ndarray, costs: Costs) -> tuple[np.ndarray, list[dict[int, tuple[int, Step]]]]:
    """Cheapest cost to each state after ``roles``, given the costs before them, and the choices that lead there."""
    cost, trail = start, []
    table = {role: [steps(role, s, costs) for s in range(len(STATES))] for role in set(roles)}
    for role in roles:
        after, chosen = np.full(len(STATES), np.inf), {}
        for before in range(len(STATES)):
            if np.isfinite(cost[before]):
                for step in table[role][before]:
                    if cost[before] + step.cost < after[step.after]:
                        after[step.after] = cost[before] + step.cost
                        chosen[step.after] = (before, step)
        cost = after
        trail.append(chosen)
    return cost, trail


def only(state: int) -> np.ndarray:
    return np.where(np.arange(len(STATES)) == state, 0.0, np.inf)


def repair(roles: list[str | None], first: int, last: int, costs: Costs) -> list[Step]:
    """The cheapest steps through ``roles`` from state ``first`` to state ``last``."""
    _, trail = walk(roles, only(first), costs)
    taken = []
    for chosen in reversed(trail):
        last, step = chosen[last]
        taken.append(step)
    return taken[::-1]


def render(text: str, role: str, step: Step, first: bool, last: bool) -> str:
    """This turn's share of the chat text; the shares of a conversation, joined in order, are the whole.

    A merged turn goes on after an empty line.  Markers inside a text are
    broken by a space, so a text cannot open or close a turn.
    """
    text = text.replace("<|im_", "< |im_")
    end = "<|im_end|>\n"
    if step.merged:
        out = f"\n\n{text}"
    else:
        empty = f"<|im_start|>{step.inserted}\n{end}" if step.inserted else ""
        out = ("" if first else end) + empty + f"<|im_start|>{role}\n{text}"
    return out + (end if last else "")


def number_turns(rows: DataFrame, block_turns: int = 5_000) -> DataFrame:
    """Add ``rank``: the gapless position from 0 of every row in its conversation.

    ``rows`` has ``conv``, ``turn``, ``role`` and ``tie``, a hash of the text.
    Turn numbers may be missing, far apart or repeated any number of times, so
    a task sorts only the rows that share number, role and part of the hash.
    Where they start comes from counts: first of whole blocks of turn numbers,
    then inside the block.
    """
    block = F.coalesce(F.floor(F.col("turn") / block_turns).cast("long"), F.lit((1 << 63) - 1))
    # Structs as keys join nulls too.
    keyed = rows.withColumn("_at", F.struct("conv", block.alias("block"), "turn", "role",
                                            F.shiftright("tie", 54).alias("part")))
    cells = keyed.groupBy("_at").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("in_block", F.struct("_at.conv", "_at.block"))
    before = lambda group, order: F.coalesce(F.sum("n").over(
        Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = cells.groupBy("in_block").agg(F.sum("n").alias("n")) \
        .select(F.col("in_block").alias("block"), before("in_block.conv", "in_block.block").alias("block_start"))
    starts = cells.withColumn("start", before("in_block", "_at")).join(blocks, F.col("in_block") == F.col("block")) \
        .select(F.col("_at").alias("_of"), (F.col("block_start") + F.col("start")).alias("_start"))
    return keyed.join(starts, F.col("_at") == F.col("_of")) \
        .withColumn("rank", F.col("_start") + F.row_number().over(Window.partitionBy("_at").orderBy("tie")) - 1) \
        .drop("_at", "_of", "_start")


def format_chats(turns: DataFrame, costs: Costs = Costs(), chunk_turns: int = 5_000, conversation: str = "conv_id",
                 turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Repair and render every conversation; one row per turn.

    Returns the conversation, ``position`` (chunk and place in it, for
    ordering), the turn number, the given and the repaired role, ``merged``,
    the role of an empty turn ``inserted`` before, and ``rendered``.  Turns
    are ordered by number, then role and a hash of the text; those without a number come
    last.  Repeated turns are turns like others and get merged.  A null text
    is empty; turns without a conversation are one conversation.
    """
    kind, number = (turns.schema[c].dataType.simpleString() for c in (conversation, turn))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def reduce_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conv, chunk), group in groupby(records(batches), key=lambda r: r[:2]):
            roles = [r[2] for r in group]
            table = np.concatenate([walk(roles, only(s), costs)[0] for s in range(len(STATES))])
            yield pa.RecordBatch.from_pydict({"conv": pa.array([conv], conv_type), "chunk": [chunk],
                                              "costs": pa.array([table], pa.list_(pa.float64()))})

    def settle_cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, group in groupby(records(batches), key=lambda r: r[0]):
            chunks, cost, back = [], only(0), []
            for _, chunk, table in group:
                paths = cost[:, None] + np.array(table).reshape(len(STATES), -1)
                back.append(paths.argmin(axis=0))
                cost = paths.min(axis=0)
                chunks.append(chunk)
            # A conversation may end after the user or the assistant.
            state = 2 + int(cost[2:].argmin())
            ends = []
            for choice in reversed(back):
                ends.append((int(choice[state]), state))
                state = int(choice[state])
            ends.reverse()
            yield pa.RecordBatch.from_pydict({
                "_conv": pa.array([conv] * len(chunks), conv_type), "_chunk": chunks,
                "first": pa.array([a for a, _ in ends], pa.int32()), "last": pa.array([b for _, b in ends], pa.int32()),
                "opens": [k == 0 for k in range(len(chunks))], "closes": [k == len(chunks) - 1 for k in range(len(chunks))]})

    def repair_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(records(batches), key=lambda r: r[:2]):
            found = list(group)
            roles = [r[3] for r in found]
            _, _, _, _, _, first, last, opens, closes = found[0]
            out = []
            for k, (row, step) in enumerate(zip(found, repair(roles, first, last, costs))):
                name = STATES[step.after]
                out.append((row[0], row[1], k, row[2], row[3], name, step.merged, step.inserted,
                            render(row[4] or "", name, step, opens and k == 0, closes and k == len(found) - 1)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=names)

    conv_type = pa.int64() if kind in ("bigint", "int", "smallint", "tinyint") else pa.string()
    turn_type = pa.int64() if number == "bigint" else pa.int32()
    names = ["conv", "chunk", "place", "turn", "role", "repaired_role", "merged", "inserted", "rendered"]
    kinds = [conv_type, pa.int64(), pa.int32(), turn_type, pa.string(), pa.string(), pa.bool_(), pa.string(), pa.string()]

    conv_sql = "long" if conv_type == pa.int64() else "string"
    rows = turns.select(F.col(conversation).cast(conv_sql).alias("conv"),
                        F.col(turn).cast("long" if turn_type == pa.int64() else "int").alias("turn"),
                        F.col(role).alias("role"), F.xxhash64(text).alias("tie"), F.col(text).alias("text"))

    def chunked(part: DataFrame) -> DataFrame:
        return number_turns(part).withColumn("chunk", F.floor(F.col("rank") / chunk_turns))

    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tables = chunked(rows.drop("text")).repartition(n, "conv", "chunk") \
        .sortWithinPartitions("conv", "chunk", "rank").select("conv", "chunk", "role") \
        .mapInArrow(reduce_chunks, f"conv {conv_sql}, chunk long, costs array<double>")
    ends = tables.repartition(n, "conv").sortWithinPartitions("conv", "chunk").mapInArrow(
        settle_cuts, f"_conv {conv_sql}, _chunk long, first int, last int, opens boolean, closes boolean")
    return chunked(rows).join(ends, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("chunk") == F.col("_chunk"))) \
        .repartition(n, "conv", "chunk").sortWithinPartitions("conv", "chunk", "rank") \
        .select("conv", "chunk", "turn", "role", "text", "first", "last", "opens", "closes") \
        .mapInArrow(repair_chunks, f"conv {conv_sql}, chunk long, place int, turn {number}, role string, "
                                   "repaired_role string, merged boolean, inserted string, rendered string") \
        .select(F.col("conv").alias(conversation), F.struct("chunk", "place").alias("position"), "turn", "role",
                "repaired_role", "merged", "inserted", "rendered")
