"""Suffix arrays of byte texts by induced sorting, in whole-array steps.

Suffixes are classed by whether they are smaller than the next one. The
leftmost smaller ones are sorted, and all others follow from them in two linear
passes over the buckets of equal first bytes. Each pass moves all suffixes that
one batch of a bucket induces at once.
"""

from __future__ import annotations

import numpy as np


def induce(symbols: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones (``seeds``) in order."""
    counts = np.bincount(symbols)
    ends = np.cumsum(counts)
    found = np.full(len(symbols), -1, np.int64)

    def spread(batch: np.ndarray, kind: bool, free: np.ndarray, step: int) -> None:
        before = batch[batch > 0] - 1
        before = before[smaller[before] == kind]
        of = symbols[before]
        order = np.argsort(of.astype(np.uint16), kind="stable")  # linear for 16 bits
        times = np.bincount(of, minlength=len(free))
        nth = np.arange(len(of)) - np.repeat(np.cumsum(times) - times, times)
        found[free[of[order]] + step * nth] = before[order]
        free += step * times

    by_symbol = np.searchsorted(symbols[seeds], np.arange(len(counts) + 1))
    free = ends - counts
    for c in range(len(counts)):
        at = ends[c] - counts[c]
        while at < free[c]:
            at, start = int(free[c]), at
            spread(found[start:at], False, free, 1)
        if by_symbol[c] < by_symbol[c + 1]:
            spread(seeds[by_symbol[c]:by_symbol[c + 1]], False, free, 1)
    larger_end = free.copy()
    free = ends - 1
    found[0], free[0] = len(symbols) - 1, -1  # nothing induces the last suffix
    for c in reversed(range(len(counts))):
        at = ends[c] - 1
        while at > free[c]:
            at, start = int(free[c]), at
            spread(found[at + 1:start + 1][::-1], True, free, -1)
        spread(found[ends[c] - counts[c]:larger_end[c]][::-1], True, free, -1)
    return found


def suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Starts of the suffixes of ``symbols`` (below 65,536, ends with the only 0) in order; with ``depth``, of their first ``depth`` symbols at least."""
    n = len(symbols)
    if n == 1:
        return np.zeros(1, np.int64)
    rising = np.flatnonzero(np.diff(symbols) != 0)
    nearest = np.minimum(np.searchsorted(rising, np.arange(n - 1)), len(rising) - 1)
    smaller = np.append(symbols[rising[nearest]] < symbols[rising[nearest] + 1], True)
    seeds = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    # Sort the pieces between leftmost smaller suffixes by inducing from them in any order within a bucket.
    rough = induce(symbols, smaller, seeds[np.argsort(symbols[seeds], kind="stable")])
    is_seed = np.zeros(n, bool)
    is_seed[seeds] = True
    order = rough[is_seed[rough]]
    length = np.zeros(n, np.int64)
    length[seeds] = np.diff(np.append(seeds, n - 1)) + 1
    new = np.append(True, ~equal_pieces(symbols, order[:-1], order[1:], length))
    name = np.zeros(n, np.int64)
    name[order] = np.cumsum(new)
    rank = name[seeds]
    # The pieces' names form a shorter text. Its suffixes are sorted by pairs of ranks over doubling lengths.
    width = 1
    while rank.max() < len(rank) and (depth is None or 2 * width < depth):  # a piece moves on by two symbols or more
        key = rank * (len(rank) + 1) + np.append(rank[width:], np.zeros(min(width, len(rank)), np.int64))
        by_key = np.argsort(key)
        rank = np.empty_like(rank)
        rank[by_key] = np.cumsum(np.append(True, np.diff(key[by_key]) != 0))
        width *= 2
    return induce(symbols, smaller, seeds[np.argsort(rank)])


def equal_pieces(symbols: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether the pieces at ``a`` and ``b`` are the same."""
    same = length[a] == length[b]
    left, k = np.flatnonzero(same), 0
    while len(left):
        left = left[length[a[left]] > k]
        differ = symbols[a[left] + k] != symbols[b[left] + k]
        same[left[differ]] = False
        left, k = left[~differ], k + 1
    return same


def repeated_prefixes(symbols: np.ndarray, order: np.ndarray, candidates: np.ndarray, length: int) -> np.ndarray:
    """For each position, whether its common prefix with the next smaller or larger candidate is ``length`` or longer.

    ``candidates`` marks the positions followed by ``length`` symbols of their own text.
    """
    order = order[candidates[order]]
    before, at = order[:-1], order[1:]
    for k in range(length):
        same = symbols[before + k] == symbols[at + k]
        if not same.all():
            before, at = before[same], at[same]
    found = np.zeros(len(symbols), bool)
    found[before] = found[at] = True
    return found
