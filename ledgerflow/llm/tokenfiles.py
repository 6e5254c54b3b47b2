"""Token files: documents as word-aligned packed ids, for fast sequential reading.

Ids are packed into 64-bit words: four bits select how many ids a word holds and how
wide they are, sixty bits hold them. Ids too wide for a word are kept apart,
and the word holds their number. A record has the ids of consecutive documents
in blocks of ``BLOCK`` ids; the offset of each block is stored, so blocks are
packed and unpacked side by side.

Files are Parquet tables of such records, one or more per task, and their order is
that of the document ids (null first). Null and empty texts have only the end id.
Repeated rows are stored as often as they come.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import LOWER, NOT_SPACE, SpanHasher, ranges, text_slices
from ledgerflow.llm.bpe import packed_column

#: Ids per word and bits per id, by selector. Selector 15 marks ids that are kept apart.
WORD_IDS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1, 1])
WORD_BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60, 60])
APART = 15
BLOCK = 4096
SPACE, PLAIN, MARK, OTHER = range(4)
#: What each byte is: ASCII letters and digits are plain; an apostrophe may belong to a word, other ASCII marks do not.
_KINDS = np.array([SPACE if not NOT_SPACE[b] else PLAIN if chr(b).isalnum() and b < 128 else MARK if 0x20 < b < 0x7F and b != ord("'") else OTHER for b in range(256)], np.uint8)
#: Whether two neighbours of these kinds lie in different pieces.
_BORDERS = np.array([(a == SPACE) != (b == SPACE) or {a, b} == {PLAIN, MARK} for a in range(4) for b in range(4)])


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, first word of each block, and the ids kept apart, of non-negative integers."""
    n = len(ids)
    ids = ids.astype(np.uint64)
    wide = ids >> np.uint64(60) > 0
    width = np.where(wide, 61, np.clip(np.frexp(ids.astype(np.float64))[1], 1, 60)).astype(np.uint8)
    block_end = np.minimum((np.arange(0, n, BLOCK) + BLOCK), n)
    room = np.minimum(np.repeat(block_end, np.diff(np.arange(0, n + BLOCK, BLOCK).clip(max=n))) - np.arange(n), 60).astype(np.uint8)
    # The fullest word that can start at each id: the widest of its ids must fit.
    choice = np.full(n, APART, np.uint8)
    reach = np.append(width, np.zeros(60, np.uint8))
    widest, span = reach.copy(), 1
    for selector in range(13, -1, -1):
        while span < WORD_IDS[selector]:
            step = min(span, WORD_IDS[selector] - span)
            widest[:-step] = np.maximum(widest[:-step], widest[step:])
            span += step
        fits = (widest[:n] <= WORD_BITS[selector]) & (WORD_IDS[selector] <= room)
        np.copyto(choice, selector, where=fits)
    # All blocks are walked at once, a word at a time.
    at = np.arange(0, n, BLOCK)
    ends, lanes, found = block_end, np.arange(len(at)), []
    while len(at):
        found.append((lanes, at))
        at = at + WORD_IDS[choice[at]]
        live = at < ends
        at, ends, lanes = at[live], ends[live], lanes[live]
    starts = np.sort(np.concatenate([s for _, s in found])) if found else at
    selector = choice[starts]
    counts = WORD_IDS[selector]
    word = np.repeat(np.arange(len(starts)), counts)
    value = ids.copy()
    value[wide] = np.arange(wide.sum(), dtype=np.uint64)
    shift = (np.arange(n) - starts[word]) * WORD_BITS[selector][word]
    words = np.bitwise_or.reduceat(value << shift.astype(np.uint64), starts) if n else value
    words |= selector.astype(np.uint64) << np.uint64(60)
    return words, np.searchsorted(starts, np.arange(0, n, BLOCK)), ids[wide]


def unpack(words: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """The ids of packed words; any run of whole blocks can be given."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = WORD_IDS[selector]
    bits = WORD_BITS[selector]
    shift = ranges(np.zeros(len(words), np.int64), counts) * np.repeat(bits, counts)
    mask = (np.uint64(1) << bits.astype(np.uint64)) - np.uint64(1)
    ids = (np.repeat(words, counts) >> shift.astype(np.uint64)) & np.repeat(mask, counts)
    kept_apart = np.repeat(selector == APART, counts)
    ids[kept_apart] = apart[ids[kept_apart].astype(np.int64)]
    return ids


@lru_cache(maxsize=1)
def _piece_tokens(tokenizer_json: str) -> PieceTokens:
    """What a worker process remembers from one task to the next."""
    return PieceTokens(tokenizer_json)


class PieceTokens:
    """Tokens of texts as the tokenizers library gives them, for vocabularies that drop white space.

    Letters and digits are taken apart from neighbouring marks, as such vocabularies do, and the
    library is asked once for each distinct piece. What it said is found again by the hash of the
    piece, in arrays of bounded size.
    """

    SLOT_BITS = 22
    #: Tokens that are remembered; beyond, the arrays start anew.
    REMEMBERED = 4_000_000
    _ALPHABET = "abcdefghijklmnopqrstuvwxyz"

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._whole = Tokenizer.from_str(tokenizer_json)
        self._whole.no_truncation()
        self._whole.no_padding()
        ids = lambda tokenizer, text: tokenizer.encode(text, add_special_tokens=False).ids
        self._fold = LOWER if ids(self._whole, self._ALPHABET) == ids(self._whole, self._ALPHABET.upper()) else np.arange(256, dtype=np.uint8)
        model = Tokenizer(self._whole.model)  # all that plain letters need, if nothing else changes them
        self._plain = model if ids(model, self._ALPHABET) == ids(self._whole, self._ALPHABET) else self._whole
        self._forget()

    def _forget(self) -> None:
        self._slots = np.zeros(1 << self.SLOT_BITS, np.int32)  # the last piece whose hash begins so
        self._hashes, self._starts, self._lengths, self._tokens = np.zeros(1, np.uint64), *(np.zeros(1, np.int64) for _ in range(3))

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        plain = [p.isalpha() and p.islower() for p in pieces]  # of bytes, only a-z
        encoded: list = [None] * len(pieces)
        for tokenizer, some in ((self._plain, [k for k, p in enumerate(plain) if p]), (self._whole, [k for k, p in enumerate(plain) if not p])):
            for k, found in zip(some, tokenizer.encode_batch_fast([pieces[k].decode() for k in some], add_special_tokens=False), strict=True):
                encoded[k] = found.ids
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self._slots[hashes >> np.uint64(64 - self.SLOT_BITS)] = len(self._hashes) + np.arange(len(hashes))
        self._starts = np.concatenate([self._starts, len(self._tokens) + np.cumsum(lengths) - lengths])
        self._tokens = np.concatenate([self._tokens, np.fromiter(chain.from_iterable(encoded), np.int64)])
        self._hashes, self._lengths = np.concatenate([self._hashes, hashes]), np.concatenate([self._lengths, lengths])

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts end to end, and how many each text has."""
        data = self._fold[data]
        starts, ends, first = _pieces(data, offsets)
        hashes = SpanHasher(data)(starts, ends)
        if len(self._tokens) > self.REMEMBERED:
            self._forget()
        entry = self._slots[hashes >> np.uint64(64 - self.SLOT_BITS)].astype(np.int64)
        unknown = np.flatnonzero(self._hashes[entry] != hashes)
        if len(unknown):
            new, one, which = np.unique(hashes[unknown], return_index=True, return_inverse=True)
            entry[unknown] = len(self._hashes) + which
            raw, one = data.tobytes(), unknown[one]
            self._learn(new, [raw[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist(), strict=True)])
        lengths = self._lengths[entry]
        until = np.concatenate([[0], np.cumsum(lengths)])[first]
        return self._tokens[ranges(self._starts[entry], lengths)], np.diff(until)


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs without white space, cut between letters or digits and marks, and the first of each text."""
    kind = _KINDS[data]
    begins = np.ones(len(data) + 1, bool)  # a piece or a gap begins
    begins[1:-1] = _BORDERS[kind[:-1] * 4 + kind[1:]]
    begins[offsets] = True
    borders = np.flatnonzero(begins)
    piece = kind[borders[:-1]] != SPACE
    starts = borders[:-1][piece]
    return starts, borders[1:][piece], np.searchsorted(starts, offsets)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts, end each with ``end_id`` and write them in the order of their ids."""
    with open(tokenizer_file, encoding="utf-8") as file:
        described = docs.sparkSession.sparkContext.broadcast(file.read())

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of, part, start = _piece_tokens(described.value), TaskContext.get().partitionId(), 0
        for rows, data, offsets in text_slices(batches, "text"):
            tokens, counts = tokens_of(data, offsets)
            ids = np.insert(tokens, np.cumsum(counts), end_id)
            words, blocks, apart = pack(ids)
            record = {"part": part, "start": start, "doc_ids": rows.column("id").to_pylist(), "lengths": counts + 1, "blocks": blocks, "words": words.astype("<u8").tobytes(), "apart": apart.astype("<u8").tobytes()}
            yield pa.RecordBatch.from_pylist([record], schema)
            start += len(ids)

    schema = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("blocks", pa.list_(pa.int64())), ("words", pa.binary()), ("apart", pa.binary())])
    kinds = "part int, start long, doc_ids array<long>, lengths array<long>, blocks array<long>, words binary, apart binary"
    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(records, kinds).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """The documents of the files: id, ``start`` (ids of all documents before it) and packed 32-bit ``token_ids``."""

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record in batch.to_pylist():
                words, apart = (np.frombuffer(record[c], "<u8") for c in ("words", "apart"))
                lengths = np.array(record["lengths"], np.int64)
                starts = record["start"] + np.cumsum(lengths) - lengths
                ids = packed_column(unpack(words, apart).astype("<u4"), 4 * lengths)
                part = pa.array(np.full(len(lengths), record["part"], np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(record["doc_ids"], pa.int64()), part, pa.array(starts), ids], ["id", "part", "start", "token_ids"])

    files = spark.read.parquet(path)
    sizes = files.groupBy("part").agg(F.max(F.col("start") + F.expr("aggregate(lengths, 0L, (a, x) -> a + x)")).alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = F.broadcast(sizes.select("part", before.alias("before")))  # one row per written file
    found = files.mapInArrow(documents, "id long, part int, start long, token_ids binary").join(parts, "part")
    return found.select(F.col("id").alias(id_col), (F.col("start") + F.col("before")).alias("start"), "token_ids")
