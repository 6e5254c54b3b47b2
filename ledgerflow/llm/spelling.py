"""Spelling variants: frequent words that stand one edit away from rarer ones.

Two words are near when one inserted, deleted or replaced letter makes them equal. One edit
leaves one half of a word untouched, so near words share the first or the last half. Each
half is looked up in a full-text index over the delimited vocabulary: suffix
ranks of the words read from one end, narrowed letter by letter; behind the half, one
error is allowed. An index from the other end serves the other half.

Words are grouped by their first and by their last three letters, which near words
share too. A group has an index of its own; if very many words have the
same three letters, their indexes are split, and each piece is searched for all
of them. Only the number of near words and the most frequent one leave a group.

Words are runs of letters of the Latin-1 range with A-Z in lower case. Null texts have none, repeated
texts count as often as they come, other columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import LOWER, SpanHasher, byte_table, ranges, text_slices, word_bounds
from ledgerflow.llm.suffixes import suffix_array
from ledgerflow.llm.workspace import Workspace

LEAST_LETTERS = 6
LEAST_COUNT = 5
#: How many times as frequent as a word its form must be.
FORM_FACTOR = 5
KEY_LETTERS = LEAST_LETTERS // 2
GROUP_WORDS = 20_000
_LETTERS = byte_table([*range(ord("a"), ord("z") + 1)])
#: Counting takes about 100 bytes of memory for each byte of a slice.
_SLICE_BYTES = 1 << 20
_LEAD = 0xC3  # first byte of the letters from U+00C0 to U+00FF


def count_words(batches: Iterable[pa.RecordBatch], least_letters: int = 1) -> Iterator[pa.RecordBatch]:
    """Words of at least so many letters in the column ``text`` and how often they occur, slice by slice."""
    for _, data, offsets in text_slices(batches, "text", _SLICE_BYTES):
        data = LOWER[data]
        lead = data == _LEAD
        second = np.concatenate([[False], lead[:-1]])
        starts, ends, _ = word_bounds(np.where(lead | second, ord("a"), data), offsets, _LETTERS)
        seconds = np.concatenate([[0], np.cumsum(lead)])
        long = ends - starts - (seconds[ends] - seconds[starts]) >= least_letters
        starts, ends = starts[long], ends[long]
        _, one, times = np.unique(SpanHasher(data)(starts, ends), return_index=True, return_counts=True)
        raw = data.tobytes()
        words = [raw[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(times)], ["word", "n"])


def word_counts(docs: DataFrame, text_col: str = "text", least_letters: int = 1) -> DataFrame:
    """Each distinct ``word`` of at least so many letters, and ``n``, how often it occurs."""
    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(lambda batches: count_words(batches, least_letters), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class WordIndex:
    """Suffix ranks of distinct words, searched from their first letters on.

    The indexed text has the words backwards with a delimiter around each, so putting a letter in
    front of a found suffix reads a word one letter further.
    """

    def __init__(self, letters: np.ndarray, lengths: np.ndarray):
        """``letters`` holds the words end to end, as numbers above 0."""
        ends = np.cumsum(lengths + 1)
        self._delimiters = np.concatenate([[0], ends])
        text = np.zeros(int(ends[-1]) + 1, np.uint16)
        text[np.repeat(self._delimiters[:-1] + ends, lengths) - ranges(self._delimiters[:-1] + 1, lengths)] = letters
        self._order = suffix_array(text)
        before = np.where(self._order > 0, text[self._order - 1], text.max() + 1).astype(np.int64)
        by_letter = np.argsort(before, kind="stable")
        self._width = len(text) + 1
        self._ranks = before[by_letter] * self._width + by_letter
        self.letters = np.unique(letters)
        self.all = 0, len(lengths) + 1

    def further(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranks of what is found with one more letter."""
        base = letter.astype(np.int64) * self._width
        return np.searchsorted(self._ranks, base + low) + 1, np.searchsorted(self._ranks, base + high) + 1

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All letters that can come next: which entry they follow, the letter, and the new ranks."""
        nodes, which = np.unique(np.stack([low, high]), axis=1, return_inverse=True)
        node, letter = np.repeat(np.arange(nodes.shape[1]), len(self.letters)), np.tile(self.letters, nodes.shape[1])
        lows, highs = self.further(nodes[0][node], nodes[1][node], letter)
        there = np.flatnonzero(lows < highs)
        first = np.searchsorted(node[there], np.arange(nodes.shape[1] + 1))
        counts = np.diff(first)[which]
        child = there[ranges(first[which], counts)]
        return np.repeat(np.arange(len(low)), counts), letter[child], lows[child], highs[child]

    def words(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which entries end as whole words, and the numbers of these words."""
        low, high = self.further(low, high, np.zeros(len(low), np.int64))
        whole = np.flatnonzero(low < high)
        return whole, np.searchsorted(self._delimiters, self._order[low[whole]])


def near_words(index: WordIndex, letters: np.ndarray, lengths: np.ndarray, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a searched word and an indexed one that differ by one edit behind the first ``halves`` letters."""
    first = np.cumsum(lengths) - lengths
    exact = np.arange(len(lengths))
    low, high = (np.full(len(lengths), bound) for bound in index.all)
    wrong = w_low = w_high = np.zeros(0, np.int64)  # searches that have had their error
    found = []
    for k in range(int(lengths.max(initial=0)) + 1):
        open_ones = np.flatnonzero(halves[exact] <= k)
        entry, letter, b_low, b_high = index.branches(low[open_ones], high[open_ones])
        entry = open_ones[entry]
        wrong, w_low, w_high = (np.concatenate(x) for x in ((wrong, exact[entry]), (w_low, b_low), (w_high, b_high)))  # a letter more
        ended = lengths[wrong] == k
        whole, word = index.words(w_low[ended], w_high[ended])
        found.append((wrong[ended][whole], word))
        wrong, w_low, w_high = wrong[~ended], w_low[~ended], w_high[~ended]
        w_low, w_high = index.further(w_low, w_high, letters[first[wrong] + k])

        going = lengths[exact] > k
        due = letters[np.minimum(first[exact] + k, len(letters) - 1)]
        other = going[entry] & (letter != due[entry])
        left_out = open_ones[going[open_ones]]
        wrong = np.concatenate([wrong, exact[entry[other]], exact[left_out]])
        w_low, w_high = np.concatenate([w_low, b_low[other], low[left_out]]), np.concatenate([w_high, b_high[other], high[left_out]])
        live = w_low < w_high
        wrong, w_low, w_high = wrong[live], w_low[live], w_high[live]

        exact, due = exact[going], due[going]
        low, high = index.further(low[going], high[going], due)
        live = low < high
        exact, low, high = exact[live], low[live], high[live]
    searched, word = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (wrong, wrong)
    return tuple(np.unique(np.stack([searched, word]), axis=1))


def _search_group(key: tuple, rows: pa.Table) -> pa.Table:
    """For each word of a group: how many words are near it in this group, and the most frequent of them."""
    backwards = key[0].as_py()
    rows = rows.sort_by("word")
    words, times, indexed = rows["word"].to_pylist(), rows["n"].to_numpy(), np.flatnonzero(rows["indexed"].to_numpy())
    lengths = np.array([len(w) for w in words])
    codes = np.frombuffer("".join(w[::-1] if backwards else w for w in words).encode("utf-32-le"), "<u4")
    letters = np.unique(codes, return_inverse=True)[1] + 1
    first = np.cumsum(lengths) - lengths
    if not len(indexed):
        return pa.table([[], [], [], []], _FOUND)
    index = WordIndex(letters[ranges(first[indexed], lengths[indexed])], lengths[indexed])
    halves = lengths // 2
    word, near = near_words(index, letters, lengths, lengths - halves if backwards else halves)
    near = indexed[near]
    if backwards:  # words that share the first half as well are found from there
        other_half = np.array([words[a][: halves[a]] != words[b][: halves[a]] for a, b in zip(word.tolist(), near.tolist(), strict=True)], bool)
        word, near = word[other_half], near[other_half]
    best = np.lexsort((near, -times[near], word))
    found, start, counts = np.unique(word[best], return_index=True, return_counts=True)
    form = near[best][start]
    return pa.table([[words[k] for k in found], counts, [words[k] for k in form], times[form]], _FOUND)


_FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])


def nearest_forms(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and the most frequent near word with its count, for each of the distinct words that has one.

    Of equally frequent near words, the first in code-point order is taken.
    """
    sides = F.explode(F.array(F.lit(False), F.lit(True)))
    keyed = words.select("word", "n", sides.alias("backwards"))
    keyed = keyed.withColumn("key", F.when(F.col("backwards"), F.right("word", F.lit(KEY_LETTERS))).otherwise(F.left("word", F.lit(KEY_LETTERS))))
    pieces = keyed.groupBy("backwards", "key").agg(F.ceil(F.count("*") / GROUP_WORDS).cast("int").alias("pieces"))
    groups = -(-words.count() // GROUP_WORDS)
    split = keyed.join(pieces, ["backwards", "key"]).withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    grouped = split.select(
        "word",
        "n",
        "backwards",
        F.pmod(F.xxhash64("key", "piece"), F.lit(max(1, groups))).alias("group"),
        (F.pmod(F.xxhash64("word"), F.col("pieces")) == F.col("piece")).alias("indexed"),
    )
    found = grouped.groupBy("backwards", "group").applyInArrow(_search_group, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def _roots(forms: DataFrame, work: Workspace) -> DataFrame:
    """The last form that each word (``word``, ``root``) leads to; every round doubles the steps taken."""
    roots = work.save(forms, "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("last"))
        roots = work.save(roots.join(onward, "root", "left").select("word", F.coalesce("last", "root").alias("root"), F.col("last").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All words of enough letters and occurrences: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``form`` is the most frequent near word if it is frequent enough beside the word, else null;
    ``root`` is the last word when one follows the forms, the word itself if it has none.
    """
    work = Workspace(docs.sparkSession, "spelling")
    words = work.save(word_counts(docs, text_col, LEAST_LETTERS).where(F.col("n") >= LEAST_COUNT), "words")
    near = words.join(nearest_forms(words), "word", "left")
    is_form = F.col("form_n") >= FORM_FACTOR * F.col("n")
    forms = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(is_form, F.col(c)).alias(c) for c in ("form", "form_n")])
    forms = work.save(forms, "forms")
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")), work)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
