"""Groups of documents with similar sets of word shingles, by an exact similarity join.

Two documents are linked when the Jaccard similarity of their sets of
five-word shingles is at least 0.75. The join finds every link that can
matter for the groups and never compares all pairs:

* Shingles are put in one global order, from rare to frequent ones. Documents that
  are similar share a shingle in their prefixes (the first quarter of each
  set), so only prefixes are indexed. A line that very many documents have is in
  the prefix of those alone that consist of little else.
* The index list of a shingle is read in blocks of equal set size. A posting
  is skipped when its position in its own set leaves too few shingles for
  any set size in the list.
* Each posting carries a small bit map of its set. A bit that only one of two sets has is a
  shingle that the other lacks, so most pairs without a link are never formed.
* A set's answers follow from those of a similar set: each list is compared
  with one leader first, then with ever more, sets that these link form one class, and
  only pairs of different classes are compared, until the rest of each list is of one
  class. A mass of near copies thus costs one comparison per copy and not one per pair.

Equal sets are one entry of the join from the start, so exact copies cost
nothing but their own row. The frequent shingles are those in at least one of
``FREQUENT`` documents; at most ``FREQUENT`` times the mean set size can exist,
whatever the size of the corpus, so that list is small enough to broadcast.

Null and blank texts have no shingles and are linked with nothing; texts with
fewer than five words have their whole sequence as the only shingle. Rows with
a null or repeated id take part like others; extra columns are ignored, and an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import LOWER, NOT_SPACE, SpanHasher, mix, ranges, text_slices, word_bounds
from ledgerflow.llm.groups import groups_within_lists
from ledgerflow.llm.workspace import Workspace

SHINGLE_WORDS = 5
SIMILARITY = Fraction(3, 4)
FREQUENT = 30_000
PLACE_BITS = 22
#: The top bits of a shingle hold its frequency: 0, or for frequent ones the doublings from the least frequent on.
CLASS_BITS = 5
_CLASS_SHIFT = np.uint64(64 - CLASS_BITS)
_HASH = np.uint64((1 << 64 - CLASS_BITS) - 1)
#: Size of the bit map that a posting carries, in 64-bit integers.
MAP_LONGS = 16
_MAP = [f"map{k}" for k in range(MAP_LONGS)]
#: Odd numbers that tell the places of the words in a shingle apart.
_FACTORS = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def frequency_classes(shingles: np.ndarray, counts: np.ndarray, least: float) -> np.ndarray:
    """The frequent shingles in the form that ``shingle_sets`` takes: sorted, each with its class in the last bits."""
    doublings = np.log2(np.maximum(counts / max(least, 1), 1)).astype(np.uint64) + np.uint64(1)
    return np.sort(shingles << np.uint64(CLASS_BITS) | np.minimum(doublings, np.uint64((1 << CLASS_BITS) - 1)))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, late: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in global order, end to end, and the offset of each text.

    ``late`` holds the frequent shingles and their classes, which come last in the order.
    """
    n = len(offsets) - 1
    starts, ends, first = word_bounds(data, offsets, NOT_SPACE)
    words = SpanHasher(LOWER[data])(starts, ends)
    sizes = np.diff(first)
    counts = np.where(sizes >= SHINGLE_WORDS, sizes - SHINGLE_WORDS + 1, np.minimum(sizes, 1))
    sums = np.full(len(words), SHINGLE_WORDS, np.uint64)
    for k, factor in enumerate(_FACTORS):
        sums[: len(words) - k] += words[k:] * factor
    for k in np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS)):  # short texts: all words
        sums[first[k]] = (words[first[k] : first[k + 1]] * _FACTORS[: sizes[k]]).sum(dtype=np.uint64) + np.uint64(sizes[k])
    keys = mix(sums[ranges(first[:-1], counts)]) & _HASH
    if len(late):
        found = late[np.minimum(np.searchsorted(late, keys << np.uint64(CLASS_BITS)), len(late) - 1)]
        keys |= np.where(found >> np.uint64(CLASS_BITS) == keys, found << _CLASS_SHIFT, np.uint64(0))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        keys[begin:end].sort()
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    new[bounds[:-1][counts > 0]] = True
    return keys[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def _set_ids(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One signed 64-bit id for each set; equal sets have equal ids."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(keys & _HASH), dtype=np.uint64)])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _frequent_shingles(texts: DataFrame) -> np.ndarray:
    """Shingles in about one of ``FREQUENT`` documents or more, with their classes; the order of the join needs no exact count.

    A shingle that is so frequent in all is so in at least one task. Tasks count in a table of fixed
    size, where shingles may share a place, and report a shingle from when its place is frequent enough.
    """
    none = np.zeros(0, np.uint64)

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, documents = np.zeros(1 << PLACE_BITS, np.uint32), 0
        for rows, data, offsets in text_slices(batches, "text"):
            documents += len(rows)
            keys, counts = np.unique(shingle_sets(data, offsets, none)[0], return_counts=True)
            place = (keys & np.uint64(len(seen) - 1)).astype(np.int64)
            least = max(3, documents / FREQUENT)
            before = seen[place]
            seen[place] = now = before + counts.astype(np.uint32)
            counts = np.where(before < least, now, counts)  # what has not been reported yet
            often = now >= least
            yield pa.RecordBatch.from_arrays([pa.array(keys[often].view(np.int64)), pa.array(counts[often].astype(np.int64))], ["shingle", "n"])

    least = texts.count() / FREQUENT
    found = texts.mapInArrow(report, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    pairs = np.array([(r.shingle, r.n) for r in found.toLocalIterator()], np.int64).reshape(-1, 2)
    return frequency_classes(pairs[:, 0].astype(np.uint64), pairs[:, 1], least)


def _runs(keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal values, and the end of the last."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]) if len(keys) else np.zeros(1, np.int64)


def useful_postings(run: np.ndarray, size: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Which postings can belong to a link, for lists sorted by set size.

    With the shingle of this list as their first in common, sets x and y share
    at most ``size - position`` shingles of either, and a link needs
    ``t / (1 + t)`` of the sum of their sizes. So a posting meets only sizes from
    ``t * size`` up to a bound that falls with its position.
    """
    t = SIMILARITY
    share = t / (1 + t)
    most = np.minimum((size - position) * share.denominator // share.numerator - size, size * t.denominator // t.numerator)
    least = -(-size * t.numerator // t.denominator)
    wide = int(size.max(initial=0)) * t.denominator + 2
    key = run * wide + size
    low = np.searchsorted(key, run * wide + least, "left")
    high = np.searchsorted(key, run * wide + np.minimum(most, wide - 1), "right")
    itself = (least <= size) & (size <= most)
    partners = np.where(most >= least, high - low - itself, 0)
    return partners > 0


def _lists(postings: DataFrame) -> DataFrame:
    """Index lists of at least two sets that may be linked, each distinct list once.

    Rows of one shingle stand together, sorted by set size, and stream through.
    """

    def select(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held: list[np.ndarray] = []  # the open list: rows of the last shingle so far

        def emit(rows: np.ndarray) -> pa.RecordBatch:
            keys, sets, sizes, positions = rows
            runs = _runs(keys)
            run = np.repeat(np.arange(len(runs) - 1), np.diff(runs))
            fresh = np.ones(len(keys), bool)
            fresh[1:] = (run[1:] != run[:-1]) | (sets[1:] != sets[:-1])
            keep = fresh.copy()
            keep[fresh] = useful_postings(run[fresh], sizes[fresh], positions[fresh])
            run, sets, sizes = run[keep], sets[keep], sizes[keep]
            starts = _runs(run)
            if not len(run):
                return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 3, ["list", "id", "size"])
            length = np.diff(starts)
            names = mix(np.add.reduceat(mix(sets.view(np.uint64)), starts[:-1]) + length.astype(np.uint64)).view(np.int64)
            good = np.array([k > 1 and n not in seen and not seen.add(n) for n, k in zip(names.tolist(), length.tolist(), strict=True)], bool)
            if len(seen) > 1_000_000:
                seen.clear()
            chosen = np.repeat(good, length)
            return pa.RecordBatch.from_arrays([pa.array(np.repeat(names, length)[chosen]), pa.array(sets[chosen]), pa.array(sizes[chosen])], ["list", "id", "size"])

        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in ("shingle", "id", "size", "position")])
            if not rows.shape[1]:
                continue
            if held and rows[0, 0] != held[-1][0, -1]:
                yield emit(np.concatenate(held, axis=1))
                held = []
            last = int(np.searchsorted(rows[0], rows[0, -1]))
            if last:
                yield emit(np.concatenate([*held, rows[:, :last]], axis=1))
                held = []
            held.append(rows[:, last:])
        if held:
            yield emit(np.concatenate(held, axis=1))

    return postings.mapInArrow(select, "list long, id long, size long").dropDuplicates(["list", "id"])


def overlap(a: bytes, b: bytes) -> int:
    """Number of common entries of two sorted sets of packed 64-bit integers."""
    both = np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)])
    both.sort(kind="stable")
    return int((both[1:] == both[:-1]).sum())


def similar_enough(size_a: int, size_b: int, common: int) -> bool:
    return SIMILARITY.denominator * common >= SIMILARITY.numerator * (size_a + size_b - common)


def sketch(shingles: np.ndarray) -> bytes:
    """The size of a set, and a bit map with at least four bits per shingle."""
    width = max(64, 1 << int(4 * len(shingles) - 1).bit_length()) if len(shingles) else 64
    bits = np.zeros(width, np.uint8)
    bits[(shingles & np.uint64(width - 1)).astype(np.int64)] = 1
    return np.uint64(len(shingles)).tobytes() + np.packbits(bits, bitorder="little").tobytes()


def small_map(shingles: np.ndarray) -> np.ndarray:
    """A bit map of ``MAP_LONGS`` integers, in which shingles may share a bit."""
    bits = np.zeros(64 * MAP_LONGS, np.uint8)
    bits[(shingles & np.uint64(len(bits) - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").view(np.int64)


def link_possible() -> Column:
    """Whether size and bit map of two postings, the second with the prefix ``other_``, leave a link possible."""

    def most(own: str, other: str) -> Column:
        lacking = [F.bit_count(F.col(f"{own}{m}").bitwiseAND(F.bitwise_not(F.col(f"{other}{m}")))) for m in _MAP]
        return F.col(f"{own}size") - reduce(Column.__add__, lacking)

    share = SIMILARITY / (1 + SIMILARITY)
    common = F.least(most("", "other_"), most("other_", ""))
    return common * share.denominator >= (F.col("size") + F.col("other_size")) * share.numerator


def may_be_similar(a: bytes, b: bytes) -> bool:
    """Whether two sketches leave a link possible: a bit that only one has is a shingle that the other lacks."""
    (size_a, x), (size_b, y) = ((int(v[0]), v[1:]) for v in (np.frombuffer(s, np.uint64) for s in (a, b)))
    while len(x) > len(y):
        x = x[: len(x) // 2] | x[len(x) // 2 :]
    while len(y) > len(x):
        y = y[: len(y) // 2] | y[len(y) // 2 :]
    most = min(size_a - int(np.bitwise_count(x & ~y).sum()), size_b - int(np.bitwise_count(y & ~x).sum()))
    return similar_enough(size_a, size_b, most)


def are_similar(a: bytes, b: bytes) -> bool:
    return similar_enough(len(a) // 8, len(b) // 8, overlap(a, b))


def _selected(pairs: DataFrame, described: DataFrame, test: Callable[[bytes, bytes], bool]) -> DataFrame:
    """The pairs ``(a, b)`` whose descriptions (``id``, ``of``) pass the test."""

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [test(x.as_py(), y.as_py()) for x, y in zip(batch.column("x"), batch.column("y"), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    left, right = (described.select(F.col("id").alias(i), F.col("of").alias(v)) for i, v in (("a", "x"), ("b", "y")))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def _verified(pairs: DataFrame, sets: DataFrame, work: Workspace) -> DataFrame:
    """The pairs ``(a, b)`` that are links: first by the sketches of the sets, then by the sets of what remains."""
    likely = work.save(_selected(pairs, sets.select("id", F.col("sketch").alias("of")), may_be_similar), "likely")
    needed = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    whole = sets.select("id", F.col("shingles").alias("of")).join(needed, "id", "left_semi")
    return _selected(likely, whole, are_similar)


def shingle_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id of its group."""
    spark = docs.sparkSession
    work = Workspace(spark, "similar")
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("print"))
    late = spark.sparkContext.broadcast(_frequent_shingles(texts.select("text")))
    id_type = docs.schema[id_col].dataType.simpleString()

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text"):
            keys, first = shingle_sets(data, offsets, late.value)
            yield pa.RecordBatch.from_arrays([rows.column("doc"), rows.column("print"), pa.array(_set_ids(keys, first)), pa.array(np.diff(first))], ["doc", "print", "id", "size"])

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_slices(batches, "text"):
            keys, first = shingle_sets(data, offsets, late.value)
            ids, sizes = _set_ids(keys, first), np.diff(first)
            one = np.unique(ids, return_index=True)[1]
            prefix = np.where(sizes[one] > 0, sizes[one] - -(-sizes[one] * SIMILARITY.numerator // SIMILARITY.denominator) + 1, 0)
            position = ranges(np.zeros(len(one), np.int64), prefix)
            at = np.repeat(first[:-1][one], prefix) + position
            columns = [keys[at].view(np.int64), np.repeat(ids[one], prefix), np.repeat(sizes[one], prefix).astype(np.int32), position.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shingle", "id", "size", "position"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text"):
            keys, first = shingle_sets(data, offsets, late.value)
            own = [keys[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
            maps = np.array([small_map(k) for k in own], np.int64).reshape(-1, MAP_LONGS)
            columns = [rows.column("id"), pa.array([k.tobytes() for k in own], pa.binary()), pa.array([sketch(k) for k in own], pa.binary()), *map(pa.array, maps.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "shingles", "sketch", *_MAP])

    members = work.save(texts.mapInArrow(describe, f"doc {id_type}, print long, id long, size long"), "members")
    postings = texts.select("text").mapInArrow(index, "shingle long, id long, size int, position int")
    lists = work.save(_lists(postings.repartition("shingle").sortWithinPartitions("shingle", "size", "id")), "lists")

    one_each = members.join(lists.select("id").distinct(), "id").groupBy("id").agg(F.min("print").alias("print"))
    chosen = texts.groupBy("print").agg(F.first("text").alias("text")).join(one_each, "print")
    sets = work.save(chosen.select("id", "text").mapInArrow(pack, "id long, shingles binary, sketch binary, " + ", ".join(f"{m} long" for m in _MAP)), "sets")

    mapped = lists.join(sets.select("id", *_MAP), "id")
    classes_of = groups_within_lists(mapped, lambda pairs: _verified(pairs, sets, work), link_possible()).withColumnRenamed("node", "id")
    work.drop("sets", "likely")

    grouped = work.save(members.join(classes_of, "id", "left").select("doc", "size", F.coalesce("root", "id").alias("root")), "grouped")
    work.drop("lists", "members")
    smallest = grouped.groupBy("root").agg(F.min("doc").alias("component_id"))
    own = F.when(F.col("size") == 0, F.col("doc")).otherwise(F.col("component_id"))
    return grouped.join(smallest, "root").select(F.col("doc").alias(id_col), F.col("size").alias("n_shingles"), own.alias("component_id"))
