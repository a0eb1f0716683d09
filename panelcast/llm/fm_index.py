"""FM-index over a sequence of small integers: backward search with wavelet ranks and sampled positions."""

from __future__ import annotations

import numpy as np

#: Every so many positions of the text one suffix position is stored; the others are walked to.
SAMPLE_STEP = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by doubling the compared length until every rank is its own."""
    n = len(symbols)
    _, rank = np.unique(symbols, return_inverse=True)
    rank, length = rank.astype(np.int64), 1
    while True:
        follow = np.zeros(n, np.int64)
        follow[:max(0, n - length)] = rank[length:] + 1
        key = rank * (n + 1) + follow
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        rank[order] = np.cumsum(np.concatenate(([False], sorted_key[1:] != sorted_key[:-1])))
        if n == 0 or rank[order[-1]] == n - 1:
            return order
        length *= 2


class FmIndex:
    """Index of ``symbols`` (integers from 1 to ``alphabet`` - 1)."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        text = np.append(symbols, 0).astype(np.int64)
        order = suffix_order(text)
        self.last = text[order - 1]  # the Burrows-Wheeler transform
        self.sampled = np.where(order % SAMPLE_STEP == 0, order, -1)
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=alphabet))))
        self.levels: list[tuple[int, int, np.ndarray]] = []
        level = self.last
        for bit in range(max(1, int(alphabet - 1).bit_length()) - 1, -1, -1):
            ones = (level >> bit) & 1
            counts = np.concatenate(([0], np.cumsum(ones)))
            self.levels.append((bit, len(text) - int(counts[-1]), counts))
            level = np.concatenate((level[ones == 0], level[ones == 1]))

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each row."""
        start = np.zeros_like(upto)
        for bit, zeros, counts in self.levels:
            one = (symbol >> bit) & 1 == 1
            start, upto = (np.where(one, zeros + counts[x], x - counts[x]) for x in (start, upto))
        return upto - start

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges ``[low, high)`` of the suffixes that begin with each pattern (one per matrix row)."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.last), np.int64)
        open_ = np.arange(len(patterns))
        for column in patterns.T[::-1]:
            symbol = column[open_]
            low[open_] = self.smaller[symbol] + self.rank(symbol, low[open_])
            high[open_] = self.smaller[symbol] + self.rank(symbol, high[open_])
            open_ = open_[low[open_] < high[open_]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: steps back through the text until a sampled position."""
        found = self.sampled[rows]
        steps, open_, rows = 0, np.flatnonzero(found < 0), rows.copy()
        while len(open_):
            steps += 1
            symbol = self.last[rows[open_]]
            rows[open_] = self.smaller[symbol] + self.rank(symbol, rows[open_])
            found[open_] = np.where(self.sampled[rows[open_]] < 0, -1, self.sampled[rows[open_]] + steps)
            open_ = open_[found[open_] < 0]
        return found
