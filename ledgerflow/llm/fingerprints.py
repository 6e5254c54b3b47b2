"""Document fingerprints that keep edit distance: randomised embedding by shared walks.

All texts are read by one random walk: at each step, a bit that depends on the
step and on the character under the walk says whether it goes on to the next
character. Two texts with few edits between them soon walk in step again after
each edit, so the number of steps at which they see different characters
follows the edit distance.

A fingerprint is a sample of what the walk sees, ``SAMPLES`` places from each
doubling of the number of steps, so that texts of any length are covered whole.
Groups of similar texts are found by banding: texts that agree in all places of
a band are compared, unless they are already in one group. The last places of both, packed
into integers, rule out most pairs before whole fingerprints are fetched.

Null texts count as empty. Equal texts have equal fingerprints. Rows with null or
repeated ids are rows like others, other columns pass through, an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.arrays import mix, ranges, text_slices
from ledgerflow.llm.groups import groups_within_lists
from ledgerflow.llm.workspace import Workspace

SAMPLES = 32
#: Places that make up a band: few enough that texts just over the least likeness agree in one.
BAND = 6
DOUBLINGS = 3
LIKENESS = 0.6
#: How many of the last doublings are packed for a first comparison, each in two integers.
PACKED = 4
_SLICE_BYTES = 1 << 22
_PAIRS = 2000
_ENDED = ord(".")
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


def _sample_steps(doubling: int) -> np.ndarray:
    """The steps from ``2 ** doubling`` to the next power of two at which all walks are sampled, in order."""
    first = 1 << doubling
    if first <= SAMPLES:
        return np.arange(first, 2 * first)
    draws = mix(np.arange(SAMPLES, dtype=np.uint64) + np.uint64(doubling << 32))
    width = first // SAMPLES
    return first + np.arange(SAMPLES) * width + (draws % np.uint64(width)).astype(np.int64)


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text; a dot stands for a place behind its end."""
    lengths = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-lengths, kind="stable")
    starts = np.zeros(len(texts), np.int64)
    starts[order] = np.cumsum(lengths[order] + 2) - lengths[order] - 2
    # Two zeros between texts: what is seen at a place depends on the two characters behind it.
    codes = np.frombuffer("\0\0".join([*(texts[k] for k in order), ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    ends = starts + lengths
    character = (mix(codes.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
    character[ends] = 0  # no step leads beyond the end
    nearby = np.concatenate([codes, np.zeros(2, np.uint32)]).astype(np.uint64)
    seen = _DIGITS[(mix((nearby[:-2] << np.uint64(42)) ^ (nearby[1:-1] << np.uint64(21)) ^ nearby[2:]) & np.uint64(15)).astype(np.int64)]
    seen[ends] = _ENDED

    out: list[list[bytes]] = [[] for _ in texts]
    lane, at, step, doubling = np.flatnonzero(lengths), starts[lengths > 0], 1, 0
    while len(lane):
        wanted = _sample_steps(doubling)
        sampled = np.empty((len(wanted), len(lane)), np.uint8)
        column = np.arange(len(lane))  # walks that have ended are put aside
        sampled[:] = _ENDED
        for k, until in enumerate(wanted):
            while step < until:
                turns = mix(np.arange(step, min(until, step + 256), dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
                for turn in turns:
                    at += (character[at] * turn) >> np.uint32(31)
                step += len(turns)
                live = character[at] != 0
                if not live.all():
                    at, column = at[live], column[live]
            sampled[k, column] = seen[at]
            if not len(at):
                break
        step_end = 2 << doubling
        if len(at):
            for turn in mix(np.arange(step, step_end, dtype=np.uint64)).astype(np.uint32) | np.uint32(1):
                at += (character[at] * turn) >> np.uint32(31)
        step, doubling = step_end, doubling + 1
        for k, row in zip(lane.tolist(), np.ascontiguousarray(sampled.T), strict=True):
            out[k].append(row.tobytes())
        live = character[at] != 0
        lane, at = lane[column[live]], at[live]
    return [b"".join(parts).decode() for parts in out]


def add_fingerprint(df: DataFrame, text_col: str = "text", new_col: str = "fingerprint") -> DataFrame:
    """Replace a column of texts by their fingerprints, in the column ``new_col``."""
    others = [c for c in df.columns if c not in (text_col, new_col)]
    packed = df.select(F.struct(F.lit(0).alias("_"), *[F.col(c).alias(f"c{k}") for k, c in enumerate(others)]).alias("row"), F.col(text_col).alias("text"))

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_slices(batches, "text", _SLICE_BYTES):
            texts = [t or "" for t in rows.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column("row"), pa.array(fingerprints(texts), pa.string())], ["row", "text"])

    found = packed.mapInArrow(walk, T.StructType([packed.schema["row"], T.StructField("text", T.StringType())]))
    return found.select(*[F.col(f"row.c{k}").alias(c) for k, c in enumerate(others)], F.col("text").alias(new_col))


def compare(a: pa.Array, b: pa.Array) -> np.ndarray:
    """How alike the fingerprints of two columns are, row by row; see ``likeness``."""

    def places(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        column = column.cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        return np.frombuffer((column.buffers()[2] or b"") or b".", np.uint8), ends[:-1], np.diff(ends)

    sides = [places(a), places(b)]
    lengths = np.maximum(sides[0][2], sides[1][2])
    pair, k = np.repeat(np.arange(len(lengths)), lengths), ranges(np.zeros(len(lengths), np.int64), lengths)
    x, y = (np.where(k < own[pair], seen[np.minimum(start[pair] + k, len(seen) - 1)], _ENDED) for seen, start, own in sides)
    single = (1 << SAMPLES.bit_length() - 1) - 1  # places that stand for one step each
    weights = np.exp2(np.maximum(np.arange(lengths.max(initial=0)) - single, -1) // SAMPLES).clip(min=1.0)[k]
    weights[(x == _ENDED) & (y == _ENDED)] = 0
    same, total = (np.bincount(pair, weights=w, minlength=len(lengths)) for w in (np.where(x == y, weights, 0), weights))
    return np.divide(same, total, out=np.ones(len(lengths)), where=total > 0)


@F.arrow_udf(T.DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """How alike two fingerprints are, from 0 to 1: the share of steps at which the walks see the same.

    Every place stands for the steps around it, so places of later doublings weigh more.
    """
    return pa.array(np.concatenate([np.zeros(0), *(compare(a[k : k + _PAIRS], b[k : k + _PAIRS]) for k in range(0, len(a), _PAIRS))]))


def bands(fingerprint: Column) -> Column:
    """The bands of a fingerprint: where each starts, and what is seen there.

    Only the last ``DOUBLINGS`` count, which hold nearly all steps of the walk; what comes before is the
    same in all texts with a common opening. Bands of short fingerprints are narrower, so that few
    edits leave one of them alike. Each fingerprint has bands of two widths, which those of a similar length share.
    """
    length, ended = F.length(fingerprint), F.lit("." * BAND)

    def cut(width: Column) -> Column:
        first = F.greatest(F.lit(0), F.floor((length - DOUBLINGS * SAMPLES) / width).cast("int")) * width + 1
        starts = F.sequence(first, F.greatest(length - width + 1, first), width)
        return F.transform(starts, lambda k: F.struct(width.alias("width"), k.alias("at"), F.substr(fingerprint, k, width).alias("seen")))

    narrow = F.least(F.greatest(F.floor(length / 4).cast("int"), F.lit(1)), F.lit(BAND))
    widths = F.array_distinct(F.array(narrow, F.least(narrow + 1, F.lit(BAND))))
    return F.filter(F.flatten(F.transform(widths, cut)), lambda b: ~F.startswith(ended, b["seen"]))


def _block(last: Column, slot: int) -> Column:
    """Which block of ``SAMPLES`` places a slot holds, if the fingerprint ends with the block ``last``."""
    return last - F.pmod(last - slot, F.lit(PACKED))


def packed_places(fingerprint: Column) -> dict[str, Column]:
    """Columns for ``link_possible``: the steps that a fingerprint stands for, its last block, and its last places.

    Places are packed by four bits; those behind the end count as zero. Blocks lie in slots by
    turns, so the same block of two fingerprints is in the same slot.
    """
    live = F.length(F.rtrim(fingerprint, F.lit("."))) + 1
    whole = F.floor(live / SAMPLES)
    steps = F.when(whole < 1, live - 1.0).otherwise(F.pow(F.lit(2.0), whole - 1) * (SAMPLES + live % SAMPLES) - 1)
    last = F.floor(F.length(fingerprint) / SAMPLES).cast("int")
    places = F.rpad(F.concat(F.lit("0"), F.translate(fingerprint, ".", "0")), (last + 1) * SAMPLES, F.lit("0"))
    columns = {"steps": steps, "last": last}
    for k in range(2 * PACKED):
        block = _block(last, k // 2)
        half = F.substr(places, block * SAMPLES + 1 + k % 2 * 16, F.lit(16))
        columns[f"places{k}"] = F.when(block >= 0, F.conv(half, 16, -10).cast("long")).otherwise(0)
    return columns


def link_possible(least: float) -> Column:
    """Whether the packed places of two fingerprints, the second with the prefix ``other_``, leave a likeness of ``least`` possible."""

    def unlike(k: int) -> Column:
        bits = F.col(f"places{k}").bitwiseXOR(F.col(f"other_places{k}"))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))

    def unlike_steps(slot: int) -> Column:
        own, other = _block(F.col("last"), slot), _block(F.col("other_last"), slot)
        weight = F.pow(F.lit(2.0), F.greatest(own - 1, F.lit(0)))
        return F.when(own == other, (unlike(2 * slot) + unlike(2 * slot + 1)) * weight).otherwise(0.0)

    most = F.greatest("steps", "other_steps") * (1 - least) + 1e-6
    differing = reduce(Column.__add__, [unlike_steps(k) for k in range(PACKED)])
    return (F.abs(F.col("steps") - F.col("other_steps")) <= most) & (differing <= most)


def fingerprint_groups(df: DataFrame, fingerprint_col: str = "fingerprint", least: float = LIKENESS) -> DataFrame:
    """Groups of similar fingerprints: each distinct ``fingerprint`` that has links, and the ``root`` of its group.

    Fingerprints that agree in a band are compared, unless they are in one group already.
    """
    work = Workspace(df.sparkSession, "fingerprints")
    prints = df.select(F.col(fingerprint_col).alias("fingerprint")).where(F.length("fingerprint") > 0).distinct()
    prints = work.save(prints.withColumn("id", F.xxhash64("fingerprint")), "prints")
    left, right = (prints.select(F.col("id").alias(k), F.col("fingerprint").alias(f"f{k}")) for k in "ab")
    banded = prints.select("id", F.explode(bands(F.col("fingerprint"))).alias("band")).select("id", F.xxhash64("band").alias("list"))
    shared = banded.groupBy("list").count().where("count > 1").select("list")
    packed = prints.select("id", *[value.alias(name) for name, value in packed_places(F.col("fingerprint")).items()])
    lists = work.save(banded.join(shared, "list").join(packed, "id"), "lists")
    alike = likeness(F.col("fa"), F.col("fb")) >= least
    roots = groups_within_lists(lists, lambda pairs: pairs.join(left, "a").join(right, "b").where(alike).select("a", "b"), link_possible(least))
    return prints.join(roots.withColumnRenamed("node", "id"), "id").select("fingerprint", "root")
