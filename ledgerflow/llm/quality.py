"""Quality rules: plain text statistics and robust multivariate outliers.

Every document gets counts of words, symbols, repeated lines and repeated
passages. From these a vector of transformed shares is made, and for each
language and source the centre and covariance of the bulk of the documents
are estimated by the minimum covariance determinant: starting from medians,
each step re-estimates both from the ``SUPPORT`` share of documents that
are nearest in Mahalanobis distance. Documents far outside that bulk are
rejected.

Estimates are sums over all documents and so are combined before any
shuffle; a source that holds a third of the corpus costs no more than
others. Small sources lean on their language's estimate, smoothly: the
language counts as ``PRIOR_DOCS`` documents of each source. Exact copies of a
vector count once, so that a mass of copies does not become the norm.

Null texts count as empty, a null language or source as a value of its own.
Equal texts of one language and source get equal verdicts. An empty table
gives an empty result. Columns of the input other than the id do not appear.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import NOT_SPACE, SpanHasher, byte_table, mix, text_slices, word_bounds
from ledgerflow.llm.workspace import Workspace

SYMBOLS = byte_table(b"#*$%&|<>")
UPPER = byte_table(range(0x41, 0x5B))
PUNCTUATION = byte_table(b".,;:!?")
#: Share of the documents of a group from which centre and covariance are estimated.
SUPPORT = 0.75
STEPS = 3
PRIOR_DOCS = 50
#: Smallest standard deviation of each component, so that constant components reject nothing by a hair.
FLOOR = 0.04
#: Rejection starts at this many standard deviations of the (normalised) squared distance.
CUTOFF = 3.5
#: Documents of this many words carry half the weight of endless ones: shares of short texts are noisy.
HALF_WEIGHT_WORDS = 100

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("word_length", "symbol_share", "capital_share", "punctuation_share", "short_word_share")


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    _, where, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[where] > 1


def text_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of :data:`COUNTS` and the components of :data:`FEATURES` for each text."""
    n = len(offsets) - 1
    starts, ends, first = word_bounds(data, offsets, NOT_SPACE)
    owner = np.repeat(np.arange(n), np.diff(first))
    hasher = SpanHasher(data)
    hashes = hasher(starts, ends)

    in_window = np.zeros(len(hashes) + 2, bool)
    if len(hashes) >= 3:
        whole = owner[:-2] == owner[2:]
        a, b, c = hashes[:-2], hashes[1:-1], hashes[2:]
        salt = mix(owner[:-2].astype(np.uint64))
        keys = mix(mix(mix(a + salt) + b) + c)[whole]
        found = np.flatnonzero(whole)[_repeated(keys)]
        for shift in range(3):
            in_window[found + shift] = True
    repeat = np.bincount(owner, in_window[: len(hashes)], n).astype(np.int64)

    line_starts, line_ends, line_first = word_bounds(data, offsets, ~byte_table([0x0A]))
    worded = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_owner = np.repeat(np.arange(n), np.diff(line_first))[worded]
    line_keys = mix(hasher(line_starts, line_ends)[worded] + mix(line_owner.astype(np.uint64)))
    _, firsts = np.unique(line_keys, return_index=True)
    lines = np.bincount(line_owner, minlength=n)
    dup_lines = lines - np.bincount(line_owner[firsts], minlength=n)

    words = np.diff(first)
    chars = _per_text(NOT_SPACE[data] & ((data & 0xC0) != 0x80), offsets)
    symbols, capitals, marks = (_per_text(t[data], offsets) for t in (SYMBOLS, UPPER, PUNCTUATION))
    share = lambda part, whole: np.sqrt(part / np.maximum(whole, 1))
    return {
        "n_words": words,
        "word_chars": chars,
        "n_symbols": symbols,
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeat,
        "word_length": np.log(np.maximum(chars, 1) / np.maximum(words, 1)),
        "symbol_share": share(symbols, chars),
        "capital_share": share(capitals, chars),
        "punctuation_share": share(marks, chars),
        "short_word_share": share(np.bincount(owner, ends - starts <= 3, n), words),
    }


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and transformed statistics of each document, with its group."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text"):
            found = text_counts(data, offsets)
            keep = [rows.column(c) for c in ("id", "lang", "source")]
            yield pa.RecordBatch.from_arrays([*keep, *map(pa.array, found.values())], ["id", "lang", "source", *found])

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, lang string, source string, "
    schema += ", ".join([f"{c} long" for c in COUNTS] + [f"{c} double" for c in FEATURES])
    group = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    return docs.select(F.col(id_col).alias("id"), *group, F.col(text_col).alias("text")).mapInArrow(count, schema)


def _chi_square(p: int, z: float) -> float:
    """Quantile of the chi-square distribution at ``z`` standard deviations (Wilson and Hilferty)."""
    return p * (1 - 2 / (9 * p) + z * math.sqrt(2 / (9 * p))) ** 3


def _distance(p: int) -> Column:
    """Squared Mahalanobis distance of ``v`` from ``centre`` under ``inverse`` (row-major)."""
    dev = [F.col("v")[i] - F.col("centre")[i] for i in range(p)]
    terms = [(1 if i == j else 2) * F.col("inverse")[i * p + j] * dev[i] * dev[j] for i in range(p) for j in range(i, p)]
    return reduce(lambda a, b: a + b, terms)


def _moments(subset: DataFrame, p: int) -> DataFrame:
    """Count, sums and cross products of ``v`` per language and source, as one array."""
    v = F.col("v")
    sums = [F.count(F.lit(1)).cast("double"), *[F.sum(v[i]) for i in range(p)], *[F.sum(v[i] * v[j]) for i in range(p) for j in range(i, p)]]
    names = [f"m{k}" for k in range(len(sums))]
    return subset.groupBy("lang", "source").agg(*[s.alias(n) for s, n in zip(sums, names, strict=True)]).select("lang", "source", F.array(*names).alias("own"))


def _estimates(moments: DataFrame, p: int) -> DataFrame:
    """Centre and inverse covariance per language and source, leaning on the language and the corpus."""
    size = 1 + p + p * (p + 1) // 2
    totals = [F.sum(F.col("own")[k]).alias(f"m{k}") for k in range(size)]
    of_lang = moments.groupBy("lang").agg(*totals).select("lang", F.array(*[f"m{k}" for k in range(size)]).alias("of_lang"))
    of_all = np.array([x or 0.0 for x in moments.agg(*totals).first()])  # one row of sums

    def solve(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        upper = np.triu_indices(p)
        for frame in frames:
            centres, inverses = [], []
            for levels in zip([of_all] * len(frame), frame.of_lang, frame.own, strict=True):
                mean = np.zeros(size)
                for level in levels:  # each level starts from PRIOR_DOCS documents of the one above
                    mean = (np.asarray(level) + PRIOR_DOCS * mean) / (level[0] + PRIOR_DOCS * mean[0])
                centre, cov = mean[1 : p + 1], np.zeros((p, p))
                cov[upper] = mean[p + 1 :]
                cov = cov + np.triu(cov, 1).T - np.outer(centre, centre)
                centres.append(centre.tolist())
                inverses.append(np.linalg.inv(cov + FLOOR**2 * np.eye(p)).ravel().tolist())
            yield pd.DataFrame({"lang": frame.lang, "source": frame.source, "centre": centres, "inverse": inverses})

    return moments.join(of_lang, "lang").mapInPandas(solve, "lang string, source string, centre array<double>, inverse array<double>")


def outlier_scores(stats: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Add ``distance``: the robust squared distance, where values over 1 mark outliers.

    ``stats`` has columns ``lang``, ``source``, ``n_words`` and the features.
    """
    p, keys = len(features), ["lang", "source"]
    work = Workspace(stats.sparkSession, "outliers")
    stats = work.save(stats, "stats")
    medians = stats.groupBy(*keys).agg(F.array(*[F.percentile_approx(f, 0.5, 1000) for f in features]).alias("median"))
    weight = F.sqrt(F.col("n_words") / (F.col("n_words") + HALF_WEIGHT_WORDS))
    vector = F.array(*[(F.col(f) - F.col("median")[i]) * weight for i, f in enumerate(features)])
    placed = work.save(stats.join(medians, keys).withColumn("v", vector).drop("median"), "placed")

    distinct = work.save(placed.select(*keys, "v").distinct(), "distinct")
    spread = [F.percentile_approx(F.abs(F.col("v")[i]), 0.5, 1000).alias(f"m{i}") for i in range(p)]
    precision = [1 / (F.pow(1.4826 * F.col(f"m{i}"), 2) + FLOOR**2) if i == j else F.lit(0.0) for i in range(p) for j in range(p)]
    model = distinct.groupBy(*keys).agg(*spread).select(*keys, F.array(*[F.lit(0.0)] * p).alias("centre"), F.array(*precision).alias("inverse"))
    for _ in range(STEPS):
        near = distinct.join(model, keys).select(*keys, "v", _distance(p).alias("d"))
        bound = near.groupBy(*keys).agg(F.percentile_approx("d", SUPPORT, 1000).alias("bound"))
        moments = work.save(_moments(near.join(bound, keys).where("d <= bound"), p), "moments")
        model = work.save(_estimates(moments, p), "model")
    typical = distinct.join(model, keys).groupBy(*keys).agg((F.percentile_approx(_distance(p), 0.5, 1000) / _chi_square(p, 0.0)).alias("typical"))
    limit = F.greatest(F.col("typical"), F.lit(1.0)) * _chi_square(p, CUTOFF)
    scored = placed.join(model.join(typical, keys), keys).withColumn("distance", _distance(p) / limit)
    return scored.drop("v", "centre", "inverse", "typical")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, group, counts, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts under 50 words and texts of which more than half
    the words stand in repeated three-word windows; others are kept unless
    they are outliers.
    """
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    scored = outlier_scores(measure(docs, id_col, text_col))
    kept = ~base_failed & (F.col("distance") <= 1)
    return scored.select(F.col("id").alias(id_col), "lang", "source", *COUNTS, *FEATURES, base_failed.alias("base_failed"), "distance", kept.alias("kept"))
