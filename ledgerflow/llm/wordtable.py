"""A table of words and their tokens, so that each word is tokenized once."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

from ledgerflow.llm.arrays import ranges

#: Words whose tokens are kept in memory; beyond, the table starts anew.
REMEMBERED = 500_000


class WordTable:
    """Tokenizes texts word by word.

    ``split`` cuts a text into words whose tokens do not depend on each other;
    ``tokenize`` gives the tokens of a list of words end to end, and how many each has.
    """

    def __init__(self, split: Callable[[str], list], tokenize: Callable[[list], tuple[np.ndarray, np.ndarray]]):
        self._split, self._tokenize = split, tokenize
        self._forget()

    def _forget(self) -> None:
        self._known: dict = {}
        self._tokens, self._starts, self._lengths = (np.zeros(0, np.int64) for _ in range(3))

    def _learn(self, words: list) -> None:
        tokens, lengths = self._tokenize(words)
        starts = len(self._tokens) + np.cumsum(lengths) - lengths
        self._known.update(zip(words, range(len(self._known), len(self._known) + len(words)), strict=True))
        self._tokens = np.concatenate([self._tokens, tokens])
        self._starts = np.concatenate([self._starts, starts])
        self._lengths = np.concatenate([self._lengths, lengths])

    def __call__(self, texts: Iterable) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts end to end, and how many each text has."""
        split = [self._split(t) for t in texts]
        if len(self._known) > REMEMBERED:
            self._forget()
        new = set().union(*split).difference(self._known)
        if new:
            self._learn(sorted(new))
        known = self._known
        entry = np.array([known[w] for words in split for w in words], np.int64)
        per_word = self._lengths[entry]
        words_until = np.concatenate([[0], np.cumsum([len(w) for w in split])]).astype(np.int64)
        tokens_until = np.concatenate([[0], np.cumsum(per_word)])[words_until]
        return self._tokens[ranges(self._starts[entry], per_word)], np.diff(tokens_until)
