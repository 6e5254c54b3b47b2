"""Repair of damaged chat conversations: the cheapest edits that restore the order of roles.

A conversation is sound when an optional system turn is followed by pairs of a
user and an assistant turn. Turns can be kept, given the role that is due
(``R``), deleted (``D``) or inserted empty (``I``). Blank turns and repetitions
of an earlier turn must go; a truncated turn costs extra unless it is deleted.
Of all cheapest repairs, the one whose edit initials come first in ASCII order is
taken.

The least cost of finishing from each state is known only from the end of a
conversation. So its turns are first read backwards, and these costs are
stored only at the borders of blocks that grow like the square root of the
number of turns. A second reading goes forward, computes the costs inside one
block at a time, and emits the edits. Both readings stream in an order that
Spark sorts, so no conversation is held in memory, however long it is.

Null roles and texts count as one space. Turns stand in the order of their
number (null first), equal numbers in that of role and text. Rows with a null
id are one conversation, other columns are ignored, an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.workspace import Workspace

SPACE = " \t\n\x0b\f\r"
DELETE, INSERT, REROLE, CUT_SHORT = 2, 5, 1, 5
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that the role due in each state leads to.
DUE = (USER, USER, ASSISTANT, USER)
#: Where a turn leads that keeps its role, by role initial and state.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Costs of finishing from each state when no turn is left.
AT_END = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[int, ...]


def _options(role: str, fault: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn: initial, cost and next state."""
    options = [("D", DELETE, state)]
    if fault not in ("blank", "duplicate"):
        extra = CUT_SHORT if fault == "truncated" else 0
        options.append(("R", REROLE + extra, DUE[state]))
        if state in KEPT.get(role, ()):
            options.append(("K", extra, KEPT[role][state]))
    return options


@cache
def _costs_before(role: str, fault: str, after: Costs) -> Costs:
    """The least costs of finishing from each state in front of a turn, given those behind it."""
    costs = [min(cost + after[to] for _, cost, to in _options(role, fault, state)) for state in range(4)]
    for _ in range(2):  # inserted turns; a third would lead back to the state of the first
        costs = [min(costs[state], INSERT + costs[DUE[state]]) for state in range(4)]
    return tuple(costs)


@cache
def _level(costs: Costs) -> Costs:
    """Costs less the smallest of them: only differences decide, and few distinct ones occur."""
    return tuple(c - min(costs) for c in costs)


@cache
def _cheapest_edits(role: str, fault: str, after: Costs, state: int) -> tuple[tuple[str, int, int], ...]:
    """The ASCII-least of the cheapest edits up to and with one turn: initial, cost and next state of each."""
    before, edits = _costs_before(role, fault, after), []
    while not edits or edits[-1][0] == "I":
        tight = [(e, cost, to) for e, cost, to in _options(role, fault, state) if cost + after[to] == before[state]]
        if INSERT + before[DUE[state]] == before[state]:
            tight.append(("I", INSERT, DUE[state]))
        edits.append(min(tight))
        state = edits[-1][2]
    return tuple(edits)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterable[tuple], names: list[str], types: list[pa.DataType], size: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)


def _checkpoints(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Costs behind each block but the last, from the rows ``(conv, block, role, fault)`` in reverse order."""
    for conv, turns in groupby(rows, itemgetter(0)):
        costs, last = AT_END, None
        for _, block, role, fault in turns:
            if last is not None and block != last:
                yield conv, block, list(costs)
            last, costs = block, _level(_costs_before(role[:1], fault, costs))


def _edits(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Edits in order as ``(conv, edit, cost, role, text)``.

    Rows are ``(conv, block, costs, role, fault, text)``; the first row of a block may hold only the costs behind it.
    """
    for conv, turns in groupby(rows, itemgetter(0)):
        state = START
        for _, block in groupby(turns, itemgetter(1)):
            held = list(block)
            behind = [AT_END if held[0][2] is None else tuple(held.pop(0)[2])]
            for *_, role, fault, _ in reversed(held[1:]):
                behind.append(_level(_costs_before(role[:1], fault, behind[-1])))
            for (*_, role, fault, text), after in zip(held, reversed(behind), strict=True):
                for edit, cost, state in _cheapest_edits(role[:1], fault, after, state):
                    own = role if edit in "DK" else ROLE_NAMES[state]
                    yield conv, edit, cost, own, "" if edit == "I" else text
        while AT_END[state]:
            state = DUE[state]
            yield conv, "I", INSERT, ROLE_NAMES[state], ""


def _in_order(conversations: DataFrame, id_col: str) -> DataFrame:
    """All turns with their place, the block it lies in, their first fault, and marks to count gaps and illegal neighbours."""
    filled = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    turns = conversations.select(F.col(id_col).alias("conv"), F.col("turn").cast("long").alias("turn"), *filled).repartition("conv")
    number = F.col("turn").asc_nulls_first()
    copy = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy(number))
    order = Window.partitionBy("conv").orderBy(number, "role", "text", "copy")
    end, initial = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)), F.left("role", F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(*".!?"), "truncated").otherwise("")
    neighbours = F.concat(F.lag(initial).over(order), initial)
    placed = turns.withColumn("copy", copy).withColumns(
        {
            "place": F.row_number().over(order).cast("long") - 1,
            "fault": fault,
            "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order)),
            "illegal": F.coalesce(~neighbours.isin("su", "ua", "au"), F.lit(False)),
        }
    )
    return placed.withColumn("block", F.floor(F.sqrt("place"))).drop("copy")


def _with_costs(turns: DataFrame) -> DataFrame:
    """The turns for the reading forward: in order, the stored costs at the head of their block."""
    id_type = turns.schema["conv"].dataType.simpleString()
    narrow = turns.select("conv", "place", "block", F.left("role", F.lit(1)).alias("role"), "fault")
    backward = narrow.repartition("conv").sortWithinPartitions("conv", F.desc("place")).drop("place")
    id_arrow = _arrow_type(turns)

    def store(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(_checkpoints(_rows(batches)), ["conv", "block", "costs"], [id_arrow, pa.int64(), pa.list_(pa.int32())])

    stored = backward.mapInArrow(store, f"conv {id_type}, block long, costs array<int>")
    both = turns.select("conv", "block", "place", "role", "fault", "text").unionByName(stored, allowMissingColumns=True)
    ordered = both.repartition("conv").sortWithinPartitions("conv", "block", F.col("place").asc_nulls_first())
    return ordered.select("conv", "block", "costs", "role", "fault", "text")


def _arrow_type(turns: DataFrame) -> pa.DataType:
    return turns.select("conv").limit(0).toArrow().schema.field(0).type


def repaired_turns(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """All edits in order: the id, ``place``, ``edit`` (K, R, I or D), ``role`` and ``text``.

    The repaired conversation is what remains without the rows of edit D.
    """
    turns = Workspace(conversations.sparkSession, "repair").save(_in_order(conversations, id_col), "turns")
    id_arrow = _arrow_type(turns)

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered = ((conv, k, e, role, text) for conv, edits in groupby(_edits(_rows(batches)), itemgetter(0)) for k, (_, e, _, role, text) in enumerate(edits))
        yield from _batches(numbered, ["conv", "place", "edit", "role", "text"], [id_arrow, pa.int64(), pa.string(), pa.string(), pa.string()])

    id_type = turns.schema["conv"].dataType.simpleString()
    found = _with_costs(turns).mapInArrow(emit, f"conv {id_type}, place long, edit string, role string, text string")
    return found.withColumnRenamed("conv", id_col)


def repair_report(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, the cost and initials of its edits, and a digest of the repaired turns.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns whose first
    fault that is, ``illegal`` the neighbours whose roles may not follow each other.
    """
    turns = Workspace(conversations.sparkSession, "repair").save(_in_order(conversations, id_col), "turns")
    id_arrow = _arrow_type(turns)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports() -> Iterator[tuple]:
            for conv, edits in groupby(_edits(_rows(batches)), itemgetter(0)):
                total, initials, sha, between = 0, [], hashlib.sha256(), ""
                for _, edit, cost, role, text in edits:
                    total += cost
                    initials.append(edit)
                    if edit != "D":
                        sha.update(f"{between}{role}:{text}".encode())
                        between = "\n"
                yield conv, total, "".join(initials), sha.hexdigest()

        yield from _batches(reports(), ["conv", "cost", "audit", "repaired_sha256"], [id_arrow, pa.int64(), pa.string(), pa.string()])

    id_type = turns.schema["conv"].dataType.simpleString()
    repaired = _with_costs(turns).mapInArrow(digest, f"conv {id_type}, cost long, audit string, repaired_sha256 string")
    faults = turns.groupBy(F.col("conv").alias("of")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
    )
    joined = repaired.join(faults, F.col("conv").eqNullSafe(F.col("of")))
    return joined.select(F.col("conv").alias(id_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
