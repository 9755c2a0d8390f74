"""FM-index over a sequence of small integers: finds all occurrences of phrases without a scan.

Symbol 0 ends a run; no phrase contains it. Ranks come from a wavelet matrix of
the transformed sequence, places from a sample of the suffix array. All steps
work on whole arrays of phrases at once.
"""

from __future__ import annotations

import numpy as np

SAMPLED = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order; each 0 is a different, smallest symbol."""
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends), symbols + ends.sum()).astype(np.int64)
    width, n = 1, len(symbols)
    while True:
        after = np.zeros(n, np.int64)
        after[:-width or None] = rank[width:]
        key = rank * (max(n, int(rank.max())) + 1) + after
        order = np.argsort(key, kind="stable")
        changed = np.diff(key[order]) != 0
        rank = np.empty(n, np.int64)
        rank[order] = np.append(1, 1 + np.cumsum(changed))
        width *= 2
        if changed.all() or width >= n:
            return order


class FMIndex:
    """Index of ``symbols``, which must end with 0."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_order(symbols)
        last = symbols[order - 1]
        counts = np.bincount(symbols)
        self._before = np.concatenate([[0], np.cumsum(counts)])
        self._n = len(symbols)
        self._levels = []
        left = last
        for bit in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (left >> bit) & 1
            self._levels.append((bit, ones.astype(bool), np.concatenate([[0], np.cumsum(ones)]).astype(np.int32), int(len(left) - ones.sum())))
            left = np.concatenate([left[ones == 0], left[ones == 1]])
        # The first symbol of a run is always sampled, so that no walk leaves its run.
        kept = (order % SAMPLED == 0) | (last == 0)
        self._kept, self._place = kept, np.cumsum(kept) - 1
        self._sample = order[kept]

    def _rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each row."""
        start = np.zeros_like(row)
        for bit, _, ones, zeros in self._levels:
            one = (symbol >> bit) & 1 == 1
            row = np.where(one, zeros + ones[row], row - ones[row])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return row - start

    def _symbol(self, row: np.ndarray) -> np.ndarray:
        found = np.zeros_like(row)
        for bit, bits, ones, zeros in self._levels:
            one = bits[row]
            found |= one.astype(row.dtype) << bit
            row = np.where(one, zeros + ones[row], row - ones[row])
        return found

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row range of each phrase; ``phrases`` has one per row, all of one length."""
        known = (phrases < len(self._before) - 1).all(axis=1)
        phrases = np.where(known[:, None], phrases, 0)
        low, high = np.zeros(len(phrases), np.int64), np.where(known, self._n, 0)
        alive = np.flatnonzero(known)
        for symbol in phrases.T[::-1]:
            c = symbol[alive]
            low[alive], high[alive] = self._before[c] + self._rank(c, low[alive]), self._before[c] + self._rank(c, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the sequence the suffixes of the rows start."""
        rows, found, steps = rows.copy(), np.empty(len(rows), np.int64), 0
        left = np.arange(len(rows))
        while len(left):
            done = self._kept[rows[left]]
            found[left[done]] = self._sample[self._place[rows[left[done]]]] + steps
            left = left[~done]
            symbol = self._symbol(rows[left])
            rows[left] = self._before[symbol] + self._rank(symbol, rows[left])
            steps += 1
        return found
