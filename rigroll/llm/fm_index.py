"""A word-level FM-index of one text shard.

The text is a sequence of small integers: 0 separates, 1 and up are words that
searches may ask for.  Every separator counts as a letter of its own, so suffixes
are told apart at the next separator at the latest, and no pattern crosses one.
All steps work on whole numpy arrays: many patterns are searched at once.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    After each pass only suffixes that still tie are sorted again.
    """
    n = len(text)
    separators = text == 0
    n_separators = int(separators.sum())
    rank = np.where(separators, np.cumsum(separators) - 1, text.astype(np.int64) + n_separators - 1)
    order, slots, span = np.arange(n), np.arange(n), 1
    first = True
    while len(slots):
        tied = order[slots]
        after = np.zeros(len(tied), np.int64)
        inside = tied + span < n
        after[inside] = rank[tied[inside] + span] + 1
        key = rank[tied] * (max(n, int(rank.max()) + 1) + 2 if first else n + 2) + after
        by_key = np.argsort(key)
        tied, key = tied[by_key], key[by_key]
        order[slots] = tied
        new = np.concatenate(([True], key[1:] != key[:-1]))
        # A suffix ranks by the slot at which its group of equals begins.
        rank[tied] = slots[np.flatnonzero(new)][np.cumsum(new) - 1]
        alone = new & np.concatenate((new[1:], [True]))
        slots = slots[~alone]
        span = span * 2 if not first else 2
        first = False
    return order


class FmIndex:
    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        self.before = text[order - 1]  # the letter in front of each suffix
        self.before[order == 0] = 0
        follows_separator = self.before == 0
        # Walks to the left end at a sampled position, at a separator at the latest.
        self.position = np.where(follows_separator | (order % SAMPLE_EVERY == 0), order, -1)
        size = int(text.max(initial=0)) + 1
        self.first_row = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=size))))
        self.levels, self.zeros = [], []
        letters = self.before
        self.bits = max(1, (size - 1).bit_length())
        for level in reversed(range(self.bits)):
            ones = (letters >> level & 1).astype(bool)
            self.levels.append(np.concatenate(([0], np.cumsum(ones, dtype=np.int32))))
            self.zeros.append(len(letters) - int(ones.sum()))
            letters = np.concatenate((letters[~ones], letters[ones]))
        every = np.arange(size)
        self.leaf = self._descend(every, np.zeros(size, np.int64))

    def _descend(self, letters: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Follow each letter's bits down the wavelet tree's levels."""
        for level, ones, zeros in zip(reversed(range(self.bits)), self.levels, self.zeros):
            before = ones[rows]
            rows = np.where(letters >> level & 1, zeros + before, rows - before)
        return rows

    def step(self, letters: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The rows at which suffixes start that put ``letters`` in front of ``rows``."""
        return self.first_row[letters] + self._descend(letters, rows) - self.leaf[letters]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backward search of equally long patterns: (which pattern, row range) of those found."""
        which = np.flatnonzero((patterns < len(self.first_row) - 1).all(axis=1))
        low = np.zeros(len(which), np.int64)
        high = np.full(len(which), len(self.before), np.int64)
        for column in reversed(range(patterns.shape[1])):
            letters = patterns[which, column]
            low, high = self.step(letters, low), self.step(letters, high)
            alive = low < high
            which, low, high = which[alive], low[alive], high[alive]
        return which, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes by walking left to a sampled position."""
        found = np.empty(len(rows), np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            at = self.position[rows]
            known = at >= 0
            found[open_[known]] = at[known] + steps
            open_, rows = open_[~known], rows[~known]
            rows = self.step(self.before[rows], rows)
            steps += 1
        return found
