"""Scores of texts under an n-gram language model with deleted interpolation.

The probability of a token is a mixture of the relative frequencies with which it
followed its last two, its last and no tokens, and of an even share for every
word. How much each of these counts depends on how often its context was seen: contexts
fall into buckets by the doubling of their frequency, and each bucket has a
weight. Weights are learned by expectation-maximisation on a part of the learning
texts whose counts are deleted from the estimates meanwhile.

Texts are kept in slices of some megabytes. A slice asks for the counts of its
distinct n-grams: Spark shuffles these requests by ranges of n-gram hashes, so that each
range is added up in one place, and sends the sums back to the slices. An
n-gram thus costs one entry per slice and not one per occurrence, whether it is rare
or stands in every text. The number of ranges follows from the number of tokens.

Tokens are runs of characters other than white space, with A-Z in lower case, and
the end of each text. Null texts count as empty. Rows with null or repeated ids are
rows like others, extra columns are ignored, an empty table gives an empty result. With
nothing to learn from, every token has probability 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import LOWER, NOT_SPACE, SpanHasher, mix, text_slices, word_bounds
from ledgerflow.llm.workspace import Workspace

ORDER = 3
#: One in so many learning texts serves to learn the weights.
WEIGHT_SHARE = 10
#: N-grams that one range of hashes may hold.
RANGE_TOKENS = 1_000_000
BUCKETS = 64
#: Learning of the weights stops when a round gains less than this per token, in natural logarithms.
LEAST_GAIN = 1e-4
MOST_ROUNDS = 50
#: Bits of the hash of several tokens beyond those that number all tokens: one in a million shares its hash with another.
SPARE_BITS = 20
SCORED, COUNTED, WEIGHED = range(3)
_END = np.uint64(0x51ED270B9F0C4A85)
_FACTORS = mix(np.arange(1, 17, dtype=np.uint64)) | np.uint64(1)


def pack(values: np.ndarray) -> bytes:
    """Integers or floats as compressed bytes, those of equal weight together."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def unpack(packed: bytes, length: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    if not length:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(packed, decompressed_size=length * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, length).T).view(kind).ravel()


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, and the first token of each text."""
    starts, ends, first = word_bounds(data, offsets, NOT_SPACE)
    words = SpanHasher(LOWER[data])(starts, ends)
    return np.insert(words, first[1:], _END), first + np.arange(len(first))


def distinct_grams(tokens: np.ndarray, first: np.ndarray, order: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length up to ``order``: sorted distinct n-grams, where they end, and which of them ends there.

    Single tokens have hashes of 64 bits, longer n-grams of ``bits``, the others being 0.
    """
    age = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    sums = np.zeros(len(tokens), np.uint64)
    for k in range(order):
        sums[k:] += tokens[: len(tokens) - k] * _FACTORS[k]
        at = np.flatnonzero(age >= k)
        used = np.uint64((1 << 64) - (1 << (64 - bits if k else 0)))
        grams, which = np.unique(mix(sums[at] + np.uint64(k)) & used, return_inverse=True)
        yield grams, at, which


def _slices(docs: DataFrame, id_type: str) -> DataFrame:
    """Texts of one use, end to end, with their ids and ends."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            use = batch.column("use").to_numpy()
            for part in np.unique(use):
                for rows, data, offsets in text_slices([batch.filter(pa.array(use == part))], "text"):
                    tokens = len(tokens_of(data, offsets)[0])
                    ids = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column("id"))
                    text = pa.compress(data.tobytes(), codec="zstd", asbytes=True) if len(data) else b""
                    columns = [pa.array([part], pa.int32()), ids, pa.array([offsets.astype(np.int64).tobytes()]), pa.array([text]), pa.array([tokens], pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["use", "ids", "ends", "text", "tokens"])

    cuts = docs.mapInArrow(cut, f"use int, ids array<{id_type}>, ends binary, text binary, tokens long")
    return cuts.withColumn("slice", F.monotonically_increasing_id())


def _grams_of(ends: bytes, text: bytes, order: int, bits: int) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    offsets = np.frombuffer(ends, np.int64)
    size = int(offsets[-1])
    data = np.frombuffer(pa.decompress(text, decompressed_size=size, codec="zstd", asbytes=True), np.uint8) if size else np.zeros(0, np.uint8)
    tokens, first = tokens_of(data, offsets)
    return first, distinct_grams(tokens, first, order, bits)


def _counts(slices: DataFrame, order: int, bits: int, ranges: int) -> DataFrame:
    """How often the n-grams of each slice occur in the texts to learn from, in their sorted order.

    ``learned`` has the counts in all of these texts; ``kept`` leaves out those that serve
    to learn the weights, and is there only for their slices. ``types`` adds up to the number of distinct n-grams.
    """

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = []
                for length, (grams, _, which) in enumerate(_grams_of(row["ends"], row["text"], order, bits)[1], 1):
                    times = np.bincount(which, minlength=len(grams)).astype(np.uint32)
                    part = ((grams >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
                    cuts = np.flatnonzero(np.diff(part, prepend=part[:1] + np.uint64(1), append=part[-1:] + np.uint64(1)))
                    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                        steps = np.diff(grams[a:b], prepend=np.uint64(0))
                        found.append((row["slice"], row["use"], length, int(part[a]), b - a, pack(steps), pack(times[a:b])))
                kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), kinds, strict=True)], names)

    def add_up(asked: pa.Table) -> pa.Table:
        sizes, use = asked["size"].to_pylist(), asked["use"].to_numpy()
        grams = np.concatenate([np.cumsum(unpack(g, n, np.uint64), dtype=np.uint64) for g, n in zip(asked["grams"].to_pylist(), sizes, strict=True)])
        times = np.concatenate([unpack(t, n, np.uint32) for t, n in zip(asked["times"].to_pylist(), sizes, strict=True)])
        distinct, which = np.unique(grams, return_inverse=True)
        uses = np.repeat(use, sizes)
        kept, learned = (np.bincount(which, weights=np.where(counts, times, 0)).astype(np.uint32) for counts in (uses == COUNTED, uses != SCORED))
        types = np.zeros(len(sizes), np.int64)
        types[0] = np.count_nonzero(learned)
        until = np.concatenate([[0], np.cumsum(sizes)])
        answers = [[pack(sums[which[a:b]]) for a, b in zip(until[:-1], until[1:], strict=True)] for sums in (learned, kept)]
        answers[1] = [k if u == WEIGHED else None for k, u in zip(answers[1], use.tolist(), strict=True)]
        columns = [asked["slice"], asked["length"], asked["range"], asked["size"], pa.array(types), *(pa.array(a, pa.binary()) for a in answers)]
        return pa.table(columns, ["slice", "length", "range", "size", "types", "learned", "kept"])

    names = ["slice", "use", "length", "range", "size", "grams", "times"]
    asked = slices.mapInArrow(ask, "slice long, use int, length int, range long, size int, grams binary, times binary")
    return asked.groupBy("length", "range").applyInArrow(add_up, "slice long, length int, range long, size int, types long, learned binary, kept binary")


def _estimates(answers: pa.Table, column: str, grams: list, n_tokens: int, learned_tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per n-gram length and token: relative frequency after its context, bucket of the context; and the tokens' own counts."""
    answers = answers.sort_by([("length", "ascending"), ("range", "ascending")])
    lengths = answers["length"].to_numpy()
    sizes, packed = answers["size"].to_pylist(), answers[column].to_pylist()
    ratios, buckets = np.zeros((len(grams), n_tokens)), np.zeros((len(grams), n_tokens), np.uint8)
    context = np.full(n_tokens, learned_tokens, np.float64)
    for k, (_, at, which) in enumerate(grams):
        sums = np.concatenate([np.zeros(0, np.uint32), *(unpack(packed[r], sizes[r], np.uint32) for r in np.flatnonzero(lengths == k + 1))])
        times = np.zeros(n_tokens)
        times[at] = sums[which]
        seen = context > 0
        ratios[k, seen] = np.minimum(times[seen] / context[seen], 1.0)
        buckets[k, seen] = np.minimum(np.frexp(context[seen])[1], BUCKETS - 1)
        context = np.zeros(n_tokens)
        if k + 1 < len(grams):
            following = grams[k + 1][1]
            context[following] = times[following - 1]
        if k == 0:
            own = times
    return ratios, buckets, own


def mixture(ratios: np.ndarray, buckets: np.ndarray, weights: np.ndarray, even: float) -> np.ndarray:
    """What each n-gram length adds to the probability of each token, the even share first."""
    parts = np.empty((len(ratios) + 1, ratios.shape[1]))
    left = np.ones(ratios.shape[1])
    for k in range(len(ratios) - 1, -1, -1):
        weight = np.where(buckets[k] > 0, weights[k][buckets[k]], 0.0)
        parts[k + 1] = left * weight * ratios[k]
        left = left * (1 - weight)
    parts[0] = left * even
    return parts


def learn_weights(samples: DataFrame, order: int, even: float) -> np.ndarray:
    """Weights of all buckets by expectation-maximisation; each round reads all samples and sends its sums per bucket."""
    weights, before = np.full((order, BUCKETS), 0.5), -np.inf
    for _ in range(MOST_ROUNDS):

        def expect(batches: Iterable[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    n = row["size"]
                    ratios = unpack(row["ratios"], order * n, np.float32).reshape(order, n)
                    buckets = unpack(row["buckets"], order * n, np.uint8).reshape(order, n)
                    parts = mixture(ratios, buckets, weights, even)
                    total = parts.sum(axis=0)
                    shares = np.cumsum(parts / total, axis=0)
                    sums = [(-1, 0, float(np.log(total).sum()), float(n))]
                    for k in range(order):
                        own, upto = (np.bincount(buckets[k], weights=w, minlength=BUCKETS) for w in (shares[k + 1] - shares[k], shares[k + 1]))
                        sums += [(k, b, float(own[b]), float(upto[b])) for b in np.flatnonzero(upto).tolist()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*sums, strict=True), kinds, strict=True)], names)

        kinds, names = [pa.int32(), pa.int32(), pa.float64(), pa.float64()], ["length", "bucket", "own", "upto"]
        sums = samples.mapInArrow(expect, "length int, bucket int, own double, upto double").groupBy("length", "bucket").agg(F.sum("own"), F.sum("upto")).collect()
        weights, likelihood = weights.copy(), 0.0
        for length, bucket, own, upto in sums:  # at most BUCKETS rows per length
            if length < 0:
                likelihood = own / upto
            else:
                weights[length, bucket] = (own + 0.5) / (upto + 1)  # never 0 or 1
        if not sums or likelihood - before < LEAST_GAIN:
            break
        before = likelihood
    return weights


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER) -> DataFrame:
    """One row per document: its id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``learn`` says which documents the model learns from. Scores are log10
    probabilities of whole texts: ``score`` by the mixture, ``base_score`` by
    single tokens whose counts are raised by a half. ``n_known`` counts the tokens
    that were learned, ``train_tokens`` all that there were to learn from.
    """
    work = Workspace(docs.sparkSession, "ngrams")
    weighed = F.pmod(F.xxhash64(text_col), F.lit(WEIGHT_SHARE)) == 0  # copies of a text have the same use
    use = F.when(~F.coalesce(learn, F.lit(False)), SCORED).when(weighed, WEIGHED).otherwise(COUNTED)
    id_type = docs.schema[id_col].dataType.simpleString()
    slices = work.save(_slices(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), use.alias("use")), id_type), "slices")
    tokens = {r.use: r.tokens for r in slices.groupBy("use").agg(F.sum("tokens").alias("tokens")).collect()}
    kept_tokens = tokens.get(COUNTED, 0)
    learned_tokens = kept_tokens + tokens.get(WEIGHED, 0)
    all_tokens = sum(tokens.values())
    bits = min(64, all_tokens.bit_length() + SPARE_BITS)
    counts = work.save(_counts(slices, order, bits, -(-all_tokens // RANGE_TOKENS)), "counts")
    words = counts.where("length = 1").agg(F.sum("types")).first()[0] or 0
    even = 1 / (words + 1)

    def sample(_: tuple, cut: pa.Table, answers: pa.Table) -> pa.Table:
        (row,) = cut.to_pylist()
        first, grams = _grams_of(row["ends"], row["text"], order, bits)
        ratios, buckets, _ = _estimates(answers, "kept", list(grams), int(first[-1]), kept_tokens)
        return pa.table([[int(first[-1])], [pack(ratios.astype(np.float32).ravel())], [pack(buckets.ravel())]], ["size", "ratios", "buckets"]).cast(sampled)

    sampled = pa.schema([("size", pa.int32()), ("ratios", pa.binary()), ("buckets", pa.binary())])
    deleted = slices.where(F.col("use") == WEIGHED).groupBy("slice").cogroup(counts.where("kept is not null").groupBy("slice"))
    samples = work.save(deleted.applyInArrow(sample, "size int, ratios binary, buckets binary"), "samples")
    weights = learn_weights(samples, order, even)

    def score(_: tuple, cut: pa.Table, answers: pa.Table) -> pa.Table:
        (row,) = cut.select(["ends", "text"]).to_pylist()
        first, grams = _grams_of(row["ends"], row["text"], order, bits)
        ratios, buckets, own = _estimates(answers, "learned", list(grams), int(first[-1]), learned_tokens)
        chance = np.log10(mixture(ratios, buckets, weights, even).sum(axis=0))
        base = np.log10((own + 0.5) / (learned_tokens + 0.5 * (words + 1)))
        per_text = [np.add.reduceat(v, first[:-1]) for v in ((own > 0).astype(np.int64), base, chance)]
        ids = cut["ids"].combine_chunks().flatten()
        return pa.table([ids, pa.array(np.diff(first)), *(pa.array(v) for v in per_text)], ["id", "n_tokens", "n_known", "base_score", "score"])

    answered = slices.groupBy("slice").cogroup(counts.select("slice", "length", "range", "size", "learned").groupBy("slice"))
    scored = answered.applyInArrow(score, f"id {id_type}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(learned_tokens).cast("long").alias("train_tokens"), "base_score", "score")
