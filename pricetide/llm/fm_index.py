"""A full-text index over sequences of word numbers, searched for many phrases at once.

The index holds the last column of the sorted suffixes in a wavelet matrix, so
that the number of a word before any row takes one step for each bit of the
word numbers, and the positions of every eighth suffix.
"""

from __future__ import annotations

import numpy as np

from pricetide.llm.words import ranges

SAMPLE_STEP = 8


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Positions of the suffixes in sorted order, by doubling; each 0 sorts by its position, before all words."""
    breaks = words == 0
    rank = words + int(breaks.sum())
    rank[breaks] = np.arange(int(breaks.sum()))
    n, step = len(words), 1
    while True:
        following = np.zeros(n, np.int64)
        following[:-step] = rank[step:] + 1
        key = rank * (max(n, int(rank.max()) + 1) + 2) + following
        order = np.argsort(key, kind="stable")
        new = np.zeros(n, np.int64)
        new[order[1:]] = np.cumsum(key[order[1:]] != key[order[:-1]])
        if new[order[-1]] == n - 1:
            return order
        rank, step = new, 2 * step
        if step >= n:
            return order


class FMIndex:
    """``words`` are numbers from 1 on, with a 0 after each sequence and before the first."""

    def __init__(self, words: np.ndarray) -> None:
        order = suffix_order(words.astype(np.int64))
        self.last = words[order - 1].astype(np.int64)
        most = int(words.max())
        self.before = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=most + 1))])
        self.bits = range(most.bit_length() - 1, -1, -1)
        self.zeros, column = [], self.last
        for bit in self.bits:
            one = (column >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~one)]))
            column = np.concatenate([column[~one], column[one]])
        sampled = (order % SAMPLE_STEP == 0) | (self.last == 0)
        self.position = np.where(sampled, order, -1)

    def rank(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each word occurs in the last column above the row."""
        start = np.zeros(len(row), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            one = (word >> bit & 1).astype(bool)
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
            row = np.where(one, zeros[-1] + row - zeros[row], zeros[row])
        return row - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffixes that begin with each phrase: the first, and the one after the last.

        Phrases end in the last column of the table; shorter ones begin with -1.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for step in range(phrases.shape[1] - 1, -1, -1):
            word = phrases[:, step]
            gone = word >= len(self.before) - 1
            high[gone] = low[gone]
            live = np.flatnonzero((word >= 0) & (low < high))
            word = word[live]
            low[live] = self.before[word] + self.rank(word, low[live])
            high[live] = self.before[word] + self.rank(word, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes, by stepping back to the next sampled one."""
        found, steps = self.position[rows], np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(found < 0)
        rows = rows[walking]
        while len(walking):
            word = self.last[rows]
            rows = self.before[word] + self.rank(word, rows)
            steps[walking] += 1
            found[walking] = self.position[rows]
            on = found[walking] < 0
            walking, rows = walking[on], rows[on]
        return found + steps

    def occurrences(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence."""
        low, high = self.search(phrases)
        counts = np.maximum(high - low, 0)
        return np.repeat(np.arange(len(phrases)), counts), self.locate(ranges(low, counts))
