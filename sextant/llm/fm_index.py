"""An FM-index over a sequence of small integers, searched for many phrases
at once."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the sorted length."""
    n, step = len(text), 1
    rank = text.astype(np.int64)
    while True:
        following = np.zeros(n, dtype=np.int64)
        following[: n - step] = rank[step:] + 1
        key = rank * (int(following.max(initial=0)) + 1) + following
        order = np.argsort(key)
        new = np.empty(n, dtype=np.int64)
        new[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank, step = new, 2 * step
        if n == 0 or int(rank.max()) == n - 1 or step >= 2 * n:
            return order


class WaveletMatrix:
    """Counts of any symbol before any position, by one bit vector per bit."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        self.bits = max(1, int(symbols - 1).bit_length())
        self.levels = []
        for level in reversed(range(self.bits)):
            bit = (sequence >> level) & 1
            ones = np.concatenate([[0], np.cumsum(bit)]).astype(np.int32)
            self.levels.append((level, ones, len(sequence) - int(ones[-1])))
            sequence = np.concatenate([sequence[bit == 0], sequence[bit == 1]])

    def rank(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        start = np.zeros(len(symbol), dtype=np.int64)
        for level, ones, zeros in self.levels:
            one = (symbol >> level) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            before = np.where(one, zeros + ones[before], before - ones[before])
        return before - start


class FMIndex:
    """``symbols`` bounds the values of ``text``; every ``sample``-th position
    keeps its place in the text, the others are found by stepping back."""

    def __init__(self, text: np.ndarray, symbols: int, sample: int = 16):
        order = suffix_array(text)
        self.size = len(text)
        # row 0 is the end of the text, preceded by its last symbol
        self.last = np.concatenate([text[-1:], text[order - 1]]) if len(text) else text
        self.whole = 1 + int(np.flatnonzero(order == 0)[0]) if len(text) else 0
        self.tree = WaveletMatrix(self.last, symbols)
        self.before = 1 + np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        place = np.concatenate([[len(text)], order])
        self.place = np.where(place % sample == 0, place, -1)

    def _rank(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        # the row of the whole text has no symbol before it; its entry doesn't count
        extra = (before > self.whole) & (symbol == self.last[self.whole])
        return self.tree.rank(symbol, before) - extra

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows (first, end) of the suffixes that begin with each phrase, read
        from its last symbol back.  ``phrases`` has a row per phrase, filled on
        the left."""
        first = np.zeros(len(phrases), dtype=np.int64)
        end = np.full(len(phrases), self.size + 1, dtype=np.int64)
        if not self.size:
            return first, first
        alive = np.arange(len(phrases))
        for back in range(1, phrases.shape[1] + 1):
            step = alive[lengths[alive] >= back]
            symbol = phrases[step, -back]
            first[step] = self.before[symbol] + self._rank(symbol, first[step])
            end[step] = self.before[symbol] + self._rank(symbol, end[step])
            alive = alive[first[alive] < end[alive]]
        return first, np.maximum(first, end)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of each row's suffix."""
        rows, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        todo = np.flatnonzero(self.place[rows] < 0)
        while len(todo):
            symbol = self.last[rows[todo]]
            rows[todo] = self.before[symbol] + self._rank(symbol, rows[todo])
            steps[todo] += 1
            todo = todo[self.place[rows[todo]] < 0]
        return self.place[rows] + steps
