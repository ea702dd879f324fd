"""Suffix arrays of byte strings by induced sorting, and their common prefixes.

Suffixes are classed as smaller or larger than their right neighbour. The leftmost
smaller ones are sorted first: their substrings by one induction, ties between equal
substrings by sorting the shorter string of their names. One more induction puts all
suffixes in order. Each induction goes through the buckets of first bytes once and moves
whole buckets with array operations.
"""

from __future__ import annotations

import numpy as np


def sort_by_doubling(text: np.ndarray) -> np.ndarray:
    """Suffix array of whole numbers from 0 on, sorting by prefixes of 1, 2, 4... symbols."""
    n = len(text)
    order = np.argsort(text, kind="stable")
    rank = np.zeros(n, np.int64)
    width = 1
    key = text.astype(np.int64)
    while True:
        in_order = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(in_order[1:] != in_order[:-1])])
        if width >= n or rank[order[-1]] == n - 1:
            return order
        key = rank * (n + 1)
        key[:n - width] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        width *= 2


def _append(out: np.ndarray, free: np.ndarray, at: np.ndarray, first: np.ndarray, step: int) -> None:
    """Add positions to the buckets of their first bytes, in the order given, from ``free`` on."""
    order = np.argsort(first, kind="stable")
    first = first[order]
    count = np.bincount(first, minlength=256)
    begin = np.cumsum(count) - count
    out[free[first] + step * (np.arange(len(at)) - begin[first])] = at[order]
    free += step * count


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Order all suffixes, given the leftmost smaller ones in order (or only by their first byte)."""
    n = len(text)
    out = np.full(n, -1, np.int32)
    free = starts[:-1].copy()
    _append(out, free, np.array([n - 1]), text[n - 1:], 1)
    seed_starts = np.searchsorted(text[seeds], np.arange(257))
    for c in range(256):
        done = starts[c]
        while done < free[c]:  # what a bucket adds to itself comes next
            now, done = out[done:free[c]], free[c]
            before = now[now > 0] - 1
            before = before[~smaller[before]]
            _append(out, free, before, text[before], 1)
        before = seeds[seed_starts[c]:seed_starts[c + 1]] - 1
        _append(out, free, before, text[before], 1)
    free = starts[1:] - 1
    larger_end = starts[:-1] + np.bincount(text[~smaller], minlength=256)
    for c in range(255, -1, -1):
        done = starts[c + 1] - 1
        while done > free[c]:
            now, done = out[free[c] + 1:done + 1][::-1], free[c]
            before = now[now > 0] - 1
            before = before[smaller[before]]
            _append(out, free, before, text[before], -1)
        now = out[starts[c]:larger_end[c]][::-1]
        before = now[now > 0] - 1
        before = before[smaller[before]]
        _append(out, free, before, text[before], -1)
    return out


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a byte array, in order."""
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    differs = np.flatnonzero(text[1:] != text[:-1])
    # a run of equal bytes is smaller if the byte after it is larger; the last run ends the text
    up = np.append(text[differs] < text[differs + 1], False)
    smaller = np.repeat(up, np.diff(np.concatenate([[-1], differs, [n - 1]])))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=256))])
    by_byte = leftmost[np.argsort(text[leftmost], kind="stable")]
    out = _induce(text, smaller, by_byte, starts)
    if len(leftmost) < 2:
        return out
    number = np.full(n, -1, np.int32)
    number[leftmost] = np.arange(len(leftmost))
    found = number[out]
    found = found[found >= 0]
    length = np.diff(np.append(leftmost, n)) + 1
    length[-1] = 0  # it ends with the text, which no other one does
    name = np.zeros(len(leftmost), np.int64)
    name[found] = np.concatenate([[0], np.cumsum(~_same(text, leftmost[found], length[found]))])
    if name[found[-1]] < len(found) - 1:
        found = sort_by_doubling(name)
    return _induce(text, smaller, leftmost[found], starts)


def _same(text: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether each substring equals the one before it in the list."""
    same = length[1:] == length[:-1]
    left = np.flatnonzero(same)
    offset = 0
    while len(left):
        equal = text[start[left] + offset] == text[start[left + 1] + offset]
        same[left[~equal]] = False
        offset += 1
        left = left[equal]
        left = left[length[left] > offset]
    return same


def common_prefixes(text: np.ndarray, order: np.ndarray, left: np.ndarray) -> np.ndarray:
    """For each position, the length of the prefix its suffix shares with the one before it in order.

    ``left`` is how many bytes a suffix may use. Only where the bytes before two neighbours
    differ are bytes compared; elsewhere the prefix is one shorter than that of the position before.
    """
    n = len(text)
    before = np.full(n, -1, np.int32)
    before[order[1:]] = order[:-1]
    fresh = np.ones(n, bool)
    here = np.arange(1, n)
    other = before[1:]
    fresh[1:] = (other <= 0) | (text[here - 1] != text[other - 1]) | (left[here - 1] <= 1)
    at = np.flatnonzero(fresh & (before >= 0))
    most = np.minimum(left[at], left[before[at]])
    eight = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    for shift in (1, 2, 4):
        eight[:-shift] |= eight[shift:] << np.uint64(8 * shift)
    shared = np.zeros(n, np.int32)
    active, offset = np.arange(len(at)), 0
    while len(active):
        differ = eight[at[active] + offset] ^ eight[before[at[active]] + offset]
        low = differ & (~differ + np.uint64(1))
        equal = np.where(differ == 0, 8, np.log2(np.maximum(low, 1).astype(np.float64)).astype(np.int64) // 8)
        shared[at[active]] = np.minimum(offset + equal, most[active])
        offset += 8
        active = active[(equal == 8) & (most[active] > offset)]
    at = np.arange(n, dtype=np.int32)
    source = np.maximum.accumulate(np.where(fresh, at, 0))
    return np.maximum(shared[source] - (at - source), 0)
