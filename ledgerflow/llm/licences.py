"""Licence notices in documents, by an exact set-similarity join with templates.

A few short phrases count wherever their words stand together. Longer notices are
found even when they are edited: text is read in overlapping blocks, and a block
has a notice when it contains at least ``CONTAINMENT`` of the word pairs of a
template. The join is exact and compares few blocks with few templates:

* Pairs are ordered by how often they occur in the whole corpus, rare ones first.
  A block that meets the threshold has one of the first pairs of the template
  (the prefix filter).
* A block with fewer known pairs than the threshold asks for is skipped (length),
  and so is one that has too few left after its first common pair (position).

Notices of sibling licences differ in a word or two, less than the threshold allows.
So templates of different labels are aligned, and a block does not have a notice
if, where it differs from a sibling, the text has only the sibling's pairs.

The text is read once: what goes on is the places of pairs that any template has.
Templates are a parameter of at most a few hundred lines, so their index is sent to
all tasks. Words are runs of ASCII letters, digits and all characters beyond ASCII,
A-Z in lower case. Null texts have no words. Repeated rows and null ids are
rows like others, other columns do not appear, an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.arrays import LOWER, SpanHasher, byte_table, mix, ranges, text_slices, word_bounds
from ledgerflow.llm.workspace import Workspace

#: Phrases that count wherever they stand, and their labels.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))
#: Notices of well-known licences, and their labels. None is longer than half a block.
TEMPLATES = (
    ("released under the MIT License", "mit"),
    ("licensed under the MIT License", "mit"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("licensed under the Apache License, Version 2.0", "apache-2.0"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "bsd"),
    ("licensed under the GNU General Public License, version", "gpl"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", "gpl"),
    ("licensed under the GNU Lesser General Public License, version", "lgpl"),
    ("under the terms of the GNU Lesser General Public License", "lgpl"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mpl-2.0"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("licensed under CC BY 4.0", "cc-by"),
    ("licensed under CC BY-NC 4.0", "cc-by-nc"),
    ("licensed under CC BY-SA 4.0", "cc-by-sa"),
    ("licensed under a Creative Commons Attribution 4.0 International License", "cc-by"),
    ("licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "cc-by-nc"),
    ("licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa"),
    ("has waived all copyright and related or neighboring rights to this work", "cc0"),
    ("This is free and unencumbered software released into the public domain", "unlicense"),
)
CONTAINMENT = 0.75
BLOCK_WORDS = 128
LETTERS = byte_table([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])

_PLACES = "places array<struct<what: int, word: long>>"


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and the first word of each text."""
    starts, ends, first = word_bounds(data, offsets, LETTERS)
    return SpanHasher(LOWER[data])(starts, ends), first


def _sequences(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of so many words."""
    keys = np.full(max(0, len(words) - length + 1), length, np.uint64)
    for k in range(length):
        keys = mix(keys + words[k : k + len(keys)])
    return keys


def _of_lines(lines: Sequence[str], length: int | None = None) -> list[np.ndarray]:
    """Hashes of the runs of words of each line; without a length, of the line as a whole."""
    out = []
    for line in lines:
        data = np.frombuffer(line.encode(), np.uint8)
        words, _ = _words(data, np.array([0, len(data)]))
        out.append(_sequences(words, length or len(words)))
    return out


def _lists(owner: np.ndarray, n: int, **fields: np.ndarray) -> pa.ListArray:
    """A list of records for each of ``n`` rows, from records sorted by row."""
    offsets = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(v) for v in fields.values()], list(fields)))


def _differences(templates: Sequence[tuple[str, str]]) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Where templates differ from siblings with another label: template, its own pairs there, and the sibling's."""
    lines = [line for line, _ in templates]
    words, pairs = _of_lines(lines, 1), _of_lines(lines, 2)
    found = []
    for a, b in permutations(range(len(lines)), 2):
        common = len(np.intersect1d(pairs[a], pairs[b]))
        if templates[a][1] == templates[b][1] or common < CONTAINMENT * min(len(pairs[a]), len(pairs[b])):
            continue
        for same, i, i_end, j, j_end in SequenceMatcher(None, words[a].tolist(), words[b].tolist(), autojunk=False).get_opcodes():
            if same != "equal" and i and j and i_end < len(words[a]) and j_end < len(words[b]):
                found.append((a, np.setdiff1d(pairs[a][i - 1 : i_end], pairs[b]), np.setdiff1d(pairs[b][j - 1 : j_end], pairs[a])))
    return found


class _Index:
    """Templates as rows of ranked pairs, rarest first, with the length of their prefixes."""

    def __init__(self, pairs: list[np.ndarray], differences: list[tuple[int, np.ndarray, np.ndarray]], vocabulary: np.ndarray, counts: np.ndarray):
        self.rank = np.empty(len(vocabulary), np.int64)
        self.rank[np.lexsort((vocabulary, counts))] = np.arange(len(vocabulary))
        self.has = np.zeros((len(pairs), len(vocabulary)), bool)
        for k, own in enumerate(pairs):
            self.has[k, self.rank[np.searchsorted(vocabulary, own)]] = True
        self.differences = [(k, *(np.isin(np.arange(len(vocabulary)), self.rank[np.searchsorted(vocabulary, p)]) for p in both)) for k, *both in differences]
        self.size = self.has.sum(axis=1)
        self.least = np.array([math.ceil(CONTAINMENT * n) for n in self.size])
        self.position = np.cumsum(self.has, axis=1) - 1
        self.prefix = self.has & (self.position <= (self.size - self.least)[:, None])

    def matches(self, block: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Blocks, templates and containments, of distinct pairs sorted by block and rank.

        Consecutive numbers are blocks that overlap.
        """
        runs = np.flatnonzero(np.append(True, block[1:] != block[:-1])) if len(block) else np.zeros(0, np.int64)
        length = np.diff(np.append(runs, len(block)))
        within = np.arange(len(block)) - np.repeat(runs, length)
        run = np.repeat(np.arange(len(runs)), length)
        at, template = np.nonzero(self.prefix[:, rank].T)
        left = np.minimum(length[run[at]] - within[at], self.size[template] - self.position[template, rank[at]])
        possible = left >= self.least[template] - self._before(run, rank, at, template)
        candidates = np.unique(run[at[possible]] * len(self.size) + template[possible])
        run_of, template = candidates // len(self.size), candidates % len(self.size)
        members = ranges(runs[run_of], length[run_of])
        owner = np.repeat(np.arange(len(candidates)), length[run_of])
        common = np.bincount(owner, self.has[template[owner], rank[members]], len(candidates)).astype(np.int64)
        good = common >= self.least[template]
        place = block[runs[run_of]]
        good &= ~self._of_siblings(place, template, good, owner, rank[members])
        return place[good], template[good], common[good] / self.size[template[good]]

    def _of_siblings(self, place: np.ndarray, template: np.ndarray, good: np.ndarray, owner: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Which matches are the notice of a sibling; one that the block cuts off is judged by the next block."""
        wrong = np.zeros(len(template), bool)
        for k, own, others in self.differences:
            of_template = (good & (template == k))[owner]
            has_own, has_others = (np.bincount(owner[of_template], pairs[rank[of_template]], len(template)) > 0 for pairs in (own, others))
            lacking = good & (template == k) & ~has_own
            there = place[lacking & has_others]
            wrong |= lacking & np.isin(place, np.concatenate([there - 1, there, there + 1]))
        return wrong

    def _before(self, run: np.ndarray, rank: np.ndarray, at: np.ndarray, template: np.ndarray) -> np.ndarray:
        """How many prefix pairs of the template the block has before this one."""
        order = np.lexsort((rank[at], template, run[at]))
        key = (run[at] * len(self.size) + template)[order]
        first = np.searchsorted(key, key)
        before = np.empty(len(at), np.int64)
        before[order] = np.arange(len(at)) - first
        return before


def find_notices(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: Sequence[tuple[str, str]] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
) -> DataFrame:
    """One row per document: id, ``n_words``, and where phrases and notices stand.

    ``phrases`` has the ``label`` and first ``word`` of each phrase found, ``notices``
    the ``label``, first ``word`` of the block and ``containment`` of each template found.
    """
    work = Workspace(docs.sparkSession, "licences")
    of_phrases = [(len(line.split()), keys[0]) for (line, _), keys in zip(phrases, _of_lines([p for p, _ in phrases]), strict=True)]
    of_templates = _of_lines([t for t, _ in templates], 2)
    vocabulary = np.unique(np.concatenate(of_templates))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text"):
            words, first = _words(data, offsets)
            n = len(rows)

            def placed(at: np.ndarray, what: np.ndarray, length: np.ndarray, first: np.ndarray = first, n: int = n) -> pa.ListArray:
                owner = np.searchsorted(first, at, "right") - 1
                whole = at + length <= first[owner + 1]
                at, what, owner = at[whole], what[whole], owner[whole]
                order = np.lexsort((what, at))
                return _lists(owner[order], n, what=what[order].astype(np.int32), word=(at - first[owner])[order])

            hits = [np.flatnonzero(_sequences(words, length) == key) for length, key in of_phrases]
            lengths = [length for length, _ in of_phrases]
            counts = [len(h) for h in hits]
            of_phrase = placed(np.concatenate(hits), np.repeat(np.arange(len(hits)), counts), np.repeat(lengths, counts))
            pairs = _sequences(words, 2)
            at = np.minimum(np.searchsorted(vocabulary, pairs), len(vocabulary) - 1)
            known = np.flatnonzero(vocabulary[at] == pairs)
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(np.diff(first)), of_phrase, placed(known, at[known], np.full(len(known), 2))], ["id", "n_words", "phrases", "places"])

    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("id", id_type), *T._parse_datatype_string(f"n_words long, {_PLACES.replace('places', 'phrases')}, {_PLACES}").fields])
    found = work.save(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(scan, schema), "found")

    counts = np.zeros(len(vocabulary), np.int64)
    for row in found.select(F.explode("places.what").alias("pair")).groupBy("pair").count().toLocalIterator():  # one row per pair of the templates
        counts[row["pair"]] = row["count"]
    index = docs.sparkSession.sparkContext.broadcast(_Index(of_templates, _differences(templates), vocabulary, counts))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = BLOCK_WORDS // 2
        for rows in batches:
            places = rows.column("places")
            flat, n = places.flatten(), len(rows)
            owner = np.repeat(np.arange(n), np.diff(places.offsets.to_numpy()))
            rank, part = index.value.rank[flat.field("what").to_numpy()], flat.field("word").to_numpy() // step
            blocks = int(part.max(initial=0)) + 2  # one more than there are, so that blocks of two rows never follow each other
            last = owner * blocks + part
            both = np.concatenate([last, (last - 1)[part > 0]])  # each place is in two blocks
            keys = np.unique(both * len(vocabulary) + np.concatenate([rank, rank[part > 0]]))
            block, template, share = index.value.matches(keys // len(vocabulary), keys % len(vocabulary))
            notices = _lists(block // blocks, n, what=template.astype(np.int32), word=block % blocks * step, containment=share)
            yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("n_words"), rows.column("phrases"), notices], ["id", "n_words", "phrases", "notices"])

    schema = T.StructType([*schema.fields[:3], *T._parse_datatype_string("notices array<struct<what: int, word: long, containment: double>>").fields])
    names = [F.array(*[F.lit(label) for _, label in table]) for table in (phrases, templates)]
    labelled = [
        F.transform("phrases", lambda p: F.struct(names[0][p["what"]].alias("label"), p["word"].alias("word"))).alias("phrases"),
        F.transform("notices", lambda p: F.struct(names[1][p["what"]].alias("label"), p["word"].alias("word"), p["containment"].alias("containment"))).alias("notices"),
    ]
    return found.mapInArrow(compare, schema).select(F.col("id").alias(id_col), "n_words", *labelled)
