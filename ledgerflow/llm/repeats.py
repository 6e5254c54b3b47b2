"""Removal of repeated passages of any 100 bytes, found with suffix arrays.

A byte goes when it lies in a string of ``WINDOW`` bytes that also starts
earlier: in a document with a smaller id, or further up in the same one. Texts
are judged as they came, so the first of all equal passages stays whole.

A suffix array of the whole corpus does not fit one machine, so it is built in
shards. Every window belongs to the shard of its anchor: the short string in it
with the smallest hash, which equal windows have in common. Consecutive windows
with one anchor form a section. Sections that hold the same bytes are one
entry; those whose anchor has more than one surrounding are sorted as suffixes by
induction, and permuted common prefixes tell which of their windows are equal.
Shards are small, and the text that repeats nowhere is in none of them. An
anchor with very many surroundings is divided further, window by window.

Null texts count as empty. A null id comes before all others. Rows that repeat
an id and its text are one document and get the same answer; different texts
of one id are separate documents in the order of their checksums. Other
columns pass through unchanged, an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.arrays import SpanHasher, ranges, text_slices
from ledgerflow.llm.suffixes import permuted_prefixes, suffix_array
from ledgerflow.llm.workspace import Workspace

WINDOW = 100
ANCHOR = 24
#: Surroundings of one anchor that are sorted together; beyond, the anchor is divided by window.
MANY = 10_000
SHARD_BYTES = 1 << 20
#: Rows whose positions are worked out at a time.
_SCAN_BYTES = 1 << 18
_LOW = np.uint64(0xFFFFFFFF)
_SECTION = "anchor long, content long, doc long, place long, count int"


def sections(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, start, number of windows, hashes of anchor and content."""
    windows = np.maximum(np.diff(offsets) - WINDOW + 1, 0)
    if not windows.any():
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hasher = SpanHasher(data)
    at = np.arange(len(data) - ANCHOR + 1)
    grams = hasher(at, at + ANCHOR)
    least = (grams & ~_LOW) | at.astype(np.uint64)
    span, width = WINDOW - ANCHOR + 1, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & _LOW).astype(np.int64)
    filled = windows > 0
    begin, end = offsets[:-1][filled], (offsets[:-1] + windows)[filled]
    new = np.ones(len(anchor) + 1, bool)
    new[1:-1] = anchor[1:] != anchor[:-1]
    new[begin] = True
    inside = np.zeros(len(anchor) + 1, np.int8)
    inside[begin] += 1
    inside[end] -= 1
    starts = np.flatnonzero(new & (np.cumsum(inside) > 0))
    owner = np.searchsorted(offsets, starts, "right") - 1
    count = np.minimum(np.append(starts[1:], len(data)), (offsets[:-1] + windows)[owner]) - starts
    return owner, starts - offsets[owner], count, grams[anchor[starts]].view(np.int64), hasher(starts, starts + count + WINDOW - 1).view(np.int64)


def _settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark repeated sections, of rows sorted by anchor, content, document and place.

    Rows with a null anchor are windows to remove. The others are the first
    sections of each content, where the anchor has several contents. Only the
    first section of the current content is kept in memory, so groups of any
    size stream through.
    """
    names = ["anchor", "content", "doc", "place", "count"]
    carried, returned = np.zeros((5, 0), np.int64), False

    def rows(values: np.ndarray, repeated: bool) -> pa.RecordBatch:
        columns = [pa.array(v) for v in values]
        columns[0] = pa.nulls(values.shape[1], pa.int64()) if repeated else columns[0]
        return pa.RecordBatch.from_arrays([*columns[:4], columns[4].cast(pa.int32())], names)

    for batch in batches:
        if not len(batch):
            continue
        now = np.concatenate([carried, np.stack([batch.column(c).to_numpy().astype(np.int64) for c in names])], axis=1)
        fresh = np.ones(now.shape[1], bool)
        fresh[1:] = (now[:2, 1:] != now[:2, :-1]).any(axis=0)
        firsts = now[:, fresh]
        original = firsts[:, np.cumsum(fresh) - 1]
        yield rows(now[:, (now[2:4] != original[2:4]).any(axis=0)], True)  # equal places are one row of the table, repeated

        same_anchor = firsts[0, 1:] == firsts[0, :-1]
        several = np.concatenate([[returned], same_anchor]) | np.concatenate([same_anchor, [False]])
        last_returned = bool(several[-1])
        if returned:
            several[0] = False
        yield rows(firsts[:, several], False)
        carried, returned = firsts[:, -1:], last_returned


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted sections of each text."""
    for rows, data, offsets in text_slices(batches, "text"):
        wanted = rows.column("wanted")
        flat = wanted.flatten()
        owner = np.repeat(np.arange(len(rows)), np.diff(wanted.offsets.to_numpy()))
        anchor, place, count = (flat.field(c).to_numpy() for c in ("anchor", "place", "count"))
        begin = offsets[owner] + (place & 0xFFFFFFFF)
        length = count + WINDOW - 1
        for k in range(0, len(owner), 8192):
            part = slice(k, k + 8192)
            ends = np.concatenate([[0], np.cumsum(length[part])]).astype(np.int32)
            raw = data[ranges(begin[part], length[part])]
            text = pa.BinaryArray.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(raw))])
            doc = rows.column("doc").take(pa.array(owner[part]))
            yield pa.RecordBatch.from_arrays([pa.array(anchor[part]), doc, pa.array(place[part]), pa.array(count[part]), text], ["anchor", "doc", "place", "count", "bytes"])


def repeated_windows(data: np.ndarray, starts: np.ndarray, counts: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the sections that equal an earlier one: their section and offset within it."""
    order = suffix_array(data)
    shared = permuted_prefixes(data, order, WINDOW)[order]
    section = np.full(len(data), -1, np.int32)
    section[ranges(starts, counts)] = np.repeat(np.arange(len(starts)), counts)
    group = np.cumsum(shared < WINDOW)
    real = section[order] >= 0
    at, group = order[real], group[real]
    several = np.zeros(len(at), bool)
    equal = group[1:] == group[:-1]
    several[1:] |= equal
    several[:-1] |= equal
    at, group = at[several], group[several]
    owner = section[at]
    offset = at - starts[owner]
    by_age = np.lexsort((place[owner] + offset, doc[owner], group))
    first = np.ones(len(at), bool)
    first[1:] = group[by_age][1:] != group[by_age][:-1]
    again = np.sort(at[by_age[~first]])
    return section[again], again - starts[section[again]]


def _sort_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows to remove, of sections sorted by anchor; anchors are never divided between shards."""
    held: list[pa.RecordBatch] = []

    def shard(table: pa.RecordBatch) -> pa.RecordBatch:
        doc, place, count = (table.column(c).to_numpy() for c in ("doc", "place", "count"))
        data = np.frombuffer(b"".join(table.column("bytes").to_pylist()), np.uint8)
        length = count + WINDOW - 1
        section, offset = repeated_windows(data, np.cumsum(length) - length, count, doc, place)
        new = np.ones(len(section), bool)
        new[1:] = (section[1:] != section[:-1]) | (offset[1:] != offset[:-1] + 1)
        runs = np.flatnonzero(new)
        lengths = np.diff(np.append(runs, len(section)))
        return pa.RecordBatch.from_arrays([pa.array(doc[section[runs]]), pa.array(place[section[runs]] + offset[runs]), pa.array(lengths.astype(np.int32))], ["doc", "place", "count"])

    for batch in batches:
        first = 0
        anchor = batch.column("anchor").to_numpy()
        size = np.cumsum(batch.column("count").to_numpy() + WINDOW - 1)
        while first < len(batch):
            before = sum(x.nbytes for x in held)
            full = int(np.searchsorted(size, (size[first - 1] if first else 0) + max(0, SHARD_BYTES - before)))
            if full >= len(batch):
                held.append(batch.slice(first))
                break
            last = int(np.searchsorted(anchor, anchor[full], "right"))  # rows come in ascending order of anchor
            if last == len(batch):
                held.append(batch.slice(first))
                break
            held.append(batch.slice(first, last - first))
            yield shard(pa.concat_batches(held))
            held, first = [], last
    if held:
        yield shard(pa.concat_batches(held))


def _windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the sections as a section of its own."""
    for batch in batches:
        doc, place, count = (batch.column(c).to_numpy() for c in ("doc", "place", "count"))
        data = np.frombuffer(b"".join(batch.column("bytes").to_pylist()), np.uint8)
        length = count + WINDOW - 1
        starts = ranges(np.cumsum(length) - length, count)
        keys = pa.array(SpanHasher(data)(starts, starts + WINDOW).view(np.int64))
        owner = np.repeat(np.arange(len(count)), count)
        places = ranges(place, count)
        yield pa.RecordBatch.from_arrays([keys, keys, pa.array(doc[owner]), pa.array(places), pa.array(np.ones(len(owner), np.int32))], ["anchor", "content", "doc", "place", "count"])


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes of the repeated windows, and how much has gone."""
    for rows, data, offsets in text_slices(batches, "text"):
        repeated = rows.column("repeated")
        flat, bounds = repeated.flatten(), repeated.offsets.to_numpy()
        per_row = np.where(repeated.is_valid().to_numpy(zero_copy_only=False), np.diff(bounds), 0)
        owner = np.repeat(np.arange(len(rows)), per_row)
        begin = offsets[owner] + (flat.field("place").to_numpy() & 0xFFFFFFFF)
        change = np.zeros(len(data) + 1, np.int32)
        np.add.at(change, begin, 1)
        np.add.at(change, begin + flat.field("count").to_numpy() + WINDOW - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        inner = offsets[:-1][np.diff(offsets) > 0]
        opens[inner] = gone[inner]
        count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
        removed, spans = count(gone), count(opens)
        ends = np.concatenate([[0], np.cumsum(np.diff(offsets) - removed)]).astype(np.int32)
        kept = pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(data[~gone])])
        yield pa.RecordBatch.from_arrays([rows.column("row"), pa.array(np.diff(offsets)), pa.array(removed), pa.array(spans), kept], ["row", "n_bytes", "n_removed", "n_spans", "kept"])


def _remove_as_text(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _remove(batches):
        texts = pa.array([b.decode(errors="ignore") for b in batch.column("kept").to_pylist()], pa.string())
        yield batch.set_column(batch.schema.get_field_index("kept"), "kept", texts)


def _stored_order(df: DataFrame) -> DataFrame:
    return df.repartition("anchor").sortWithinPartitions("anchor", "content", "doc", "place")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", as_text: bool = False) -> DataFrame:
    """One row per document: ``row`` with the other columns, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    ``kept`` holds the remaining bytes. With ``as_text`` it is a string, without
    the characters of which a removed passage took some bytes.
    """
    work = Workspace(docs.sparkSession, "repeats")
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    # The checksum tells different texts of one id apart; the lower half holds the position in the text.
    version = F.shiftleft(F.crc32(text).bitwiseAND(F.lit(0x7FFFFFFF)), 32)
    keys = [F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("doc"), version.alias("version")]
    texts = docs.select(*keys, F.col(text_col).alias("text"))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text", _SCAN_BYTES):
            owner, start, count, anchor, content = sections(data, offsets)
            doc, version = (rows.column(c).to_numpy()[owner] for c in ("doc", "version"))
            columns = [anchor, content, doc, version + start, count.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "content", "doc", "place", "count"])

    def by_text(rows: DataFrame, name: str, *columns: str) -> DataFrame:
        version = F.shiftleft(F.shiftright("place", 32), 32).alias("version")
        return rows.groupBy("doc", version).agg(F.collect_list(F.struct(*columns)).alias(name))

    settled = work.save(_stored_order(texts.mapInArrow(scan, _SECTION)).mapInArrow(_settle, _SECTION), "settled")
    unsure = settled.where("anchor is not null").select("anchor", "doc", "place", "count")
    cut_schema = "anchor long, doc long, place long, count int, bytes binary"
    cut = work.save(texts.join(by_text(unsure, "wanted", "anchor", "place", "count"), ["doc", "version"]).mapInArrow(_cut, cut_schema), "cut")
    large = unsure.groupBy("anchor").count().where(F.col("count") > MANY).select("anchor")
    shards = cut.join(large, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    windows = _stored_order(cut.join(large, "anchor", "left_semi").mapInArrow(_windows, _SECTION)).mapInArrow(_settle, _SECTION)

    places = "doc long, place long, count int"
    found = shards.mapInArrow(_sort_shards, places).union(windows.where("anchor is null").select("doc", "place", "count"))
    repeated = work.save(found.union(settled.where("anchor is null").select("doc", "place", "count")), "repeated")
    work.drop("settled", "cut")
    whole = docs.select(*keys, F.struct(*[F.col(c) for c in docs.columns if c != text_col]).alias("row"), F.col(text_col).alias("text"))
    marked = whole.join(by_text(repeated, "repeated", "place", "count"), ["doc", "version"], "left").select("row", "text", "repeated")
    schema = T.StructType([T.StructField("row", whole.schema["row"].dataType), *[T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")], T.StructField("kept", T.StringType() if as_text else T.BinaryType())])
    return marked.mapInArrow(_remove_as_text if as_text else _remove, schema)
