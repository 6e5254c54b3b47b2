"""Suffix arrays of byte strings by induced sorting, and their common prefixes.

The steps are those of linear suffix sorting: suffixes are classified by
whether they are smaller than their right neighbour, the leftmost smaller
ones of each run are sorted, and the order of all others is induced from them
in two sweeps over the buckets of first bytes. A bucket is handled with a few
numpy calls instead of one step per suffix.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def _classify(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which suffixes are smaller than the next one, and where the leftmost of those stand.

    ``text`` ends with a value smaller than all others.
    """
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    rising = np.zeros(n, bool)
    rising[change] = text[change] < text[change + 1]
    ends = np.concatenate([change, [n - 1]])
    smaller = np.repeat(rising[ends], np.diff(np.concatenate([[-1], ends])))
    smaller[-1] = True
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    return smaller, leftmost


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes, given the leftmost smaller ones in order."""
    n, symbols = len(text), int(text.max()) + 1
    tails = np.cumsum(np.bincount(text, minlength=symbols))
    heads = np.concatenate([[0], tails[:-1]])
    order = np.full(n, -1, np.int32)
    seeds = leftmost[np.argsort(text[leftmost], kind="stable")]
    seed_ends = np.searchsorted(text[seeds], np.arange(symbols), "right")

    def place(wave: np.ndarray, pointers: np.ndarray, step: int) -> None:
        """Append the suffixes to their buckets, in the order in which they come."""
        symbol = text[wave]
        by_symbol = np.argsort(symbol, kind="stable")
        symbol, wave = symbol[by_symbol], wave[by_symbol]
        new = np.flatnonzero(np.concatenate([[True], symbol[1:] != symbol[:-1]]))
        lengths = np.diff(np.concatenate([new, [len(symbol)]]))
        within = np.arange(len(symbol)) - np.repeat(new, lengths)
        order[pointers[symbol] + step * within] = wave
        pointers[symbol[new]] += step * lengths

    def sweep(buckets: range, pointers: np.ndarray, step: int, others: Callable[[int], np.ndarray]) -> None:
        """Read the buckets in turn and place the left neighbours of one kind; ``others`` gives the rest of a bucket."""
        kind, begun = step < 0, pointers.copy()

        def neighbours(suffixes: np.ndarray) -> None:
            left = suffixes[suffixes > 0] - 1
            left = left[smaller[left] == kind]
            if len(left):
                place(left, pointers, step)

        for c in buckets:
            done = begun[c]
            while done != pointers[c]:  # neighbours may land in the bucket that is being read
                now = pointers[c]
                wave = order[done:now:step]
                done = now.copy()
                neighbours(wave)
            neighbours(others(c))

    first = heads.copy()
    sweep(range(symbols), heads, 1, lambda c: seeds[seed_ends[c - 1] if c else 0 : seed_ends[c]])
    sweep(range(symbols - 1, -1, -1), tails - 1, -1, lambda c: order[first[c] : heads[c]][::-1])
    order[0] = n - 1
    return order


def _names(text: np.ndarray, leftmost: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Ranks of the substrings between leftmost smaller suffixes, by position; equal substrings share a rank."""
    n = len(text)
    length = np.zeros(n, np.int64)
    length[leftmost] = np.diff(np.concatenate([leftmost, [n - 1]])) + 1
    sorted_ones = order[length[order] > 0]
    a, b = sorted_ones[:-1], sorted_ones[1:]
    same = length[a] == length[b]
    live, k = np.flatnonzero(same), 0
    while len(live):
        live = live[length[a[live]] > k]
        equal = text[a[live] + k] == text[b[live] + k]
        same[live[~equal]] = False
        live, k = live[equal], k + 1
    ranks = np.zeros(n, np.int64)
    ranks[sorted_ones] = np.concatenate([[0], np.cumsum(~same)])
    return ranks[leftmost]


def _sort_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of the names, by sorting pairs of ever longer ranks."""
    ranks, width = names, 1
    while True:
        ahead = np.zeros(len(ranks), np.int64)
        ahead[:-width] = ranks[width:] + 1
        keys = ranks * (len(ranks) + 2) + ahead
        order = np.argsort(keys, kind="stable")
        new = np.concatenate([[0], np.cumsum(keys[order][1:] != keys[order][:-1])])
        if new[-1] == len(ranks) - 1:
            return order
        ranks = np.empty(len(ranks), np.int64)
        ranks[order] = new
        width *= 2


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of a byte array in lexicographic order."""
    if not len(data):
        return np.zeros(0, np.int64)
    text = np.concatenate([data.astype(np.uint16) + 1, np.zeros(1, np.uint16)])
    smaller, leftmost = _classify(text)
    names = _names(text, leftmost, _induce(text, smaller, leftmost))
    if names.max() < len(names) - 1:
        in_order = leftmost[_sort_names(names)]
    else:
        in_order = leftmost[np.argsort(names)]
    return _induce(text, smaller, in_order)[1:]


def permuted_prefixes(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Length of the prefix that each suffix, by position, shares with its predecessor in the order.

    Going one position on shortens a common prefix by one as long as the
    preceding bytes agree, so only the other positions are compared. Lengths
    are cut at ``limit`` plus the way to the next compared position.
    """
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    previous = before - 1
    derived = (before > 0) & (at > 0)
    derived[derived] = data[at[derived] - 1] == data[previous[derived]]
    fresh = np.flatnonzero(~derived)
    spans = np.diff(np.concatenate([fresh, [n]]))
    found = np.zeros(len(fresh), np.int64)
    most = limit + spans
    eight = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(n + 1, "<u8", eight, strides=(1,))  # the eight bytes from each position on
    for width, bytes_at in ((8, eight), (1, data)):
        live = np.flatnonzero(before[fresh] >= 0)
        while len(live):
            x, y = fresh[live] + found[live], before[fresh[live]] + found[live]
            inside = (np.maximum(x, y) + width <= n) & (found[live] < most[live])
            live, x, y = live[inside], x[inside], y[inside]
            live = live[bytes_at[x] == bytes_at[y]]
            found[live] += width
    return np.repeat(found + fresh, spans) - at
