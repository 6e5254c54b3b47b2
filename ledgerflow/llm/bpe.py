"""Byte-level BPE encoding and decoding with numpy.

The words of many documents are encoded together: their symbols stand in one
flat array, and in each round every word merges its pair of lowest rank, which
a binary search over the sorted pair keys finds for all pairs at once. Words
that have been encoded before come from a table of bounded size.

The vocabulary is read from a tokenizer file in the common JSON format; results
equal those of the library that the format comes from. Null texts count as empty.
Strings of special tokens in a text become those tokens. Other columns pass
through unchanged, repeated rows stay, an empty table gives an empty result.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.arrays import ranges, text_slices
from ledgerflow.llm.wordtable import WordTable

#: How byte-level vocabularies split text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Vocabulary:
    """The tables of a byte-level BPE tokenizer, small enough to send to every task."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            described = json.load(file)
        ids, letters = described["model"]["vocab"], _byte_letters()
        tokens = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        tokens |= {i: content.encode() for content, i in self.special.items()}
        self.of_byte = np.array([ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64)
        self.size = max(tokens) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in described["model"]["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        spelled = [tokens.get(i, b"") for i in range(self.size)]
        self.lengths = np.array([len(t) for t in spelled], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)


def merge_words(symbols: np.ndarray, word: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of many words to tokens; returns tokens and the word of each, in order."""
    none = len(vocabulary.merged)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        keys = symbols[:-1] * vocabulary.size + symbols[1:]
        at = np.minimum(np.searchsorted(vocabulary.pair_keys, keys), none - 1)
        known = (vocabulary.pair_keys[at] == keys) & (word[:-1] == word[1:])
        ranks = np.append(np.where(known, vocabulary.pair_ranks[at], none), none)
        starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        lengths = np.diff(np.append(starts, len(word)))
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
        finished = lowest == none
        if finished.any():
            done.append((symbols[finished], word[finished]))
        chosen = (ranks == lowest) & ~finished
        # In a run of equal symbols every second pair is merged, from the left.
        runs = np.flatnonzero(chosen & ~np.concatenate([[False], chosen[:-1]]))
        hits = np.flatnonzero(chosen)
        hits = hits[(hits - runs[np.searchsorted(runs, hits, "right") - 1]) % 2 == 0] if len(hits) else hits
        symbols = symbols.copy()
        symbols[hits] = vocabulary.merged[ranks[hits]]
        stay = ~finished
        stay[hits + 1] = False
        symbols, word = symbols[stay], word[stay]
    if not done:
        return symbols, word
    tokens, words = (np.concatenate(x) for x in zip(*done, strict=True))
    order = np.argsort(words, kind="stable")
    return tokens[order], words[order]


def encoder(vocabulary: Vocabulary) -> WordTable:
    """A function from texts to their tokens."""
    find = regex.compile(WORDS).findall
    special = sorted(vocabulary.special, key=len, reverse=True)
    apart = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def split(text: str) -> list[str]:
        if apart is None or not apart.search(text):
            return find(text)
        return [w for k, part in enumerate(apart.split(text)) for w in ([part] if k % 2 else find(part))]

    def tokenize(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raw = [b"" if w in vocabulary.special else w.encode() for w in words]
        word = np.repeat(np.arange(len(raw)), [len(w) for w in raw])
        whole = np.array([k for k, w in enumerate(words) if w in vocabulary.special], np.int64)
        tokens, owner = merge_words(vocabulary.of_byte[np.frombuffer(b"".join(raw), np.uint8)], word, vocabulary)
        tokens = np.concatenate([tokens, [vocabulary.special[words[k]] for k in whole]]).astype(np.int64)
        owner = np.concatenate([owner, whole])
        return tokens[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    return WordTable(split, tokenize)


def packed_column(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


def _with_rows(df: DataFrame, column: str, new: str, kind: T.DataType, step) -> DataFrame:
    """Add a column computed by ``step`` from slices of another; all columns are kept."""
    packed = df.select(F.struct(*[F.col(c) for c in df.columns]).alias("row"), F.col(column).alias("value"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = step()
        for rows, data, offsets in text_slices(batches, "value"):
            yield pa.RecordBatch.from_arrays([rows.column("row"), work(data, offsets)], ["row", "value"])

    schema = T.StructType([T.StructField("row", packed.schema["row"].dataType), T.StructField("value", kind)])
    return packed.mapInArrow(run, schema).select(*[F.col("row").getField(c).alias(c) for c in df.columns if c != new], F.col("value").alias(new))


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of each text as little-endian unsigned 32-bit integers."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_file))

    def step():
        tokens_of = encoder(vocabulary.value)

        def work(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
            raw = data.tobytes()
            tokens, counts = tokens_of([raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
            return packed_column(tokens.astype("<u4"), 4 * counts)

        return work

    return _with_rows(docs, text_col, ids_col, T.BinaryType(), step)


def decode(df: DataFrame, tokenizer_file: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of each sequence of packed token ids, special tokens included.

    Bytes that are no valid UTF-8 become replacement characters.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_file))

    def step():
        def work(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
            v = vocabulary.value
            tokens = np.frombuffer(data.tobytes(), "<u4").astype(np.int64)
            lengths = v.lengths[tokens]
            raw = v.spelling[ranges(v.starts[tokens], lengths)].tobytes()
            ends = np.concatenate([[0], np.cumsum(lengths)])[offsets // 4]
            return pa.array([raw[a:b].decode(errors="replace") for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())

        return work

    return _with_rows(df, ids_col, text_col, T.StringType(), step)
