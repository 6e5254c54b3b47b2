"""Vectorised text helpers for code that runs inside Spark tasks.

A batch of texts is seen as one flat array of UTF-8 bytes with the offset of
each text, so that words, hashes and counts of thousands of documents are
computed by a few numpy calls. Batches are cut into slices of bounded size;
only a single text larger than the bound makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, offsets) for consecutive slices of the batches; null texts count as empty."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1)
            yield batch.slice(first, last - first), data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
            first = last


def byte_table(members: Iterable[int]) -> np.ndarray:
    """A 256-entry table that is True for the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Every byte but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~byte_table([0x20, *range(0x09, 0x0E)])
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8) + np.where(byte_table(range(0x41, 0x5B)), 32, 0).astype(np.uint8)


def word_bounds(data: np.ndarray, offsets: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of member bytes, and the first word of each text.

    Words never cross texts. The third array has one entry more than there
    are texts, so that words ``first[k]:first[k + 1]`` belong to text ``k``.
    """
    inside = members[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers (the splitmix64 finaliser)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < size:
        inverse = pow(_BASE, -1, 1 << 64)
        room = max(size, SLICE_BYTES + 1)
        for name, factor in (("up", _BASE), ("down", inverse)):
            table = np.full(room, factor & _MASK, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table)
    return _powers["up"][:size], _powers["down"][:size]


class SpanHasher:
    """64-bit hashes of any byte ranges of one array, each in constant time."""

    def __init__(self, data: np.ndarray):
        up, self._down = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * up[:-1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        spans = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        return mix(spans + (ends - starts).astype(np.uint64))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``starts[k], starts[k] + 1, ...`` with ``lengths[k]`` entries each."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    firsts = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - firsts, lengths)
