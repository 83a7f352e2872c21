"""Suffix arrays by induced sorting, with the permuted common-prefix array.

The induction works a bucket at a time: all suffixes known in a bucket place
their predecessors in one NumPy step, in the order in which a scan would.
"""

from __future__ import annotations

import numpy as np

SEPARATOR = 0xFF  # no byte of UTF-8 text


def _types(s: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one."""
    differs = np.flatnonzero(s[1:] != s[:-1])
    at = np.searchsorted(differs, np.arange(len(s) - 1))
    smaller = np.ones(len(s), bool)
    inner = at < len(differs)
    next_change = differs[np.minimum(at, len(differs) - 1)] if len(differs) else at
    smaller[:-1] = inner & (s[next_change] < s[np.minimum(next_change + 1, len(s) - 1)])
    return smaller


def _placed(s: np.ndarray, before: np.ndarray, free: np.ndarray, sa: np.ndarray, step: int) -> None:
    """Put suffixes, in this order, at the free end of the buckets of their first characters."""
    char = s[before]
    order = np.argsort(char, kind="stable")
    count = np.bincount(char, minlength=256)
    base = free - step * (np.cumsum(count) - count)
    sa[np.repeat(base, count) + step * np.arange(len(char))] = before[order]
    free += (step * count).astype(np.int32)


def _induce(s: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sort all suffixes, given those at the left ends of smaller runs in order; the last one leads its bucket."""
    count = np.bincount(s, minlength=256).astype(np.int32)
    end = np.cumsum(count, dtype=np.int32)
    start = end - count
    start[s[-1]] += 1
    last = np.array([len(s) - 1], np.int32)
    sa = np.empty(len(s), np.int32)
    sa[start[s[-1]] - 1] = last[0]
    seeds = seeds[seeds != last]
    by_char = seeds[np.argsort(s[seeds], kind="stable")]
    cuts = np.concatenate([[0], np.cumsum(np.bincount(s[seeds], minlength=256))])
    free = start.copy()

    def place(block: np.ndarray, kind: bool, step: int) -> None:
        before = block[block > 0] - 1
        _placed(s, before[smaller[before] == kind], free, sa, step)

    for c in np.flatnonzero(count):
        if c == s[-1]:
            place(last, False, 1)
        done = start[c]
        while done < free[c]:
            block, done = sa[done : free[c]], free[c]
            place(block, False, 1)
        place(by_char[cuts[c] : cuts[c + 1]], False, 1)
    larger_end, free = free, end - 1
    for c in np.flatnonzero(count)[::-1]:
        done = end[c] - 1
        while done > free[c]:
            block, done = sa[free[c] + 1 : done + 1][::-1], free[c]
            place(block, True, -1)
        place(sa[start[c] : larger_end[c]][::-1], True, -1)
        if c == s[-1]:
            place(last, True, -1)
    return sa


def _ranked(names: np.ndarray, width: int = 1) -> np.ndarray:
    """Ranks of the suffixes of a string of names: names of pairs are sorted in turn, until all differ."""
    if names.max(initial=0) + 1 == len(names):
        return names
    after = np.zeros(len(names), np.int64)
    after[:-width] = names[width:] + 1
    return _ranked(np.unique(names * (len(names) + 1) + after, return_inverse=True)[1], 2 * width)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffixes of bytes in order. The text ends with a separator; separators sort before all else."""
    s = text + np.uint8(1)
    smaller = _types(s)
    seeds = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    if not len(seeds):
        seeds = np.array([len(s) - 1], np.int32)
    sa = _induce(s, smaller, seeds)
    number = np.full(len(s), -1, np.int32)
    number[seeds] = np.arange(len(seeds))
    order = number[sa]
    order = order[order >= 0]
    length = np.diff(np.append(seeds, len(s)))
    a, b = order[:-1], order[1:]
    same = length[a] == length[b]
    left = np.flatnonzero(same)
    at = 0
    while len(left):
        equal = s[seeds[a[left]] + at] == s[seeds[b[left]] + at]
        same[left[~equal]] = False
        at += 1
        left = left[equal & (length[a[left]] > at)]
    names = np.empty(len(seeds), np.int64)
    names[order] = np.concatenate([[0], np.cumsum(~same)])
    ranks = _ranked(names)
    ordered = np.empty(len(seeds), np.int32)
    ordered[ranks] = seeds
    return _induce(s, smaller, ordered)


def common_prefixes(text: np.ndarray, sa: np.ndarray, most: int) -> np.ndarray:
    """By text position, how many bytes a suffix shares with the one before it in order, up to `most`.

    Where the bytes before both are equal, the value is that of the position
    before less one; only the other positions are compared.
    """
    previous = np.empty(len(text), np.int64)
    previous[sa[1:]], previous[sa[0]] = sa[:-1], -1
    at = np.arange(len(text))
    follows = np.zeros(len(text), bool)
    follows[1:] = (previous[1:] > 0) & (text[:-1] == text[previous[1:] - 1]) & (previous[:-1] == previous[1:] - 1)
    heads = np.flatnonzero(~follows)
    prefix = np.zeros(len(text), np.int64)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    loads = np.ndarray((len(text) + 1,), "<u8", padded, strides=(1,))
    todo = heads[previous[heads] >= 0]
    reach = len(text)
    while len(todo):
        here, there = todo + prefix[todo], previous[todo] + prefix[todo]
        odd = loads[here] ^ loads[there]
        lowest = odd & (~odd + np.uint64(1))
        prefix[todo] += np.where(odd == 0, 8, np.bitwise_count(lowest - np.uint64(1)) // 8).astype(np.int64)
        limit = np.minimum(reach - todo, reach - previous[todo])
        todo = todo[(odd == 0) & (prefix[todo] < np.minimum(limit, 1 << 40))]
    prefix[heads] = np.minimum(prefix[heads], reach - np.maximum(heads, previous[heads]))
    head = np.maximum.accumulate(np.where(follows, 0, at))
    return np.clip(prefix[head] - (at - head), 0, most)
