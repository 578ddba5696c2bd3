"""Sort the suffixes of many short strings column by column.

One symbol of every string is inserted in each round, last symbols first. The arrays kept are
the collection's Burrows-Wheeler transform, the common prefix of each suffix with the one before
it, and whose suffix it is. Each round reads them once from front to back and writes them once
with the new suffixes merged in; nothing is sorted but single symbols.
"""

from __future__ import annotations

import numpy as np


def _range_minima(values: np.ndarray):
    """A function giving the least value between two positions, both included."""
    levels = np.empty((max(1, len(values)).bit_length(), len(values)), values.dtype)
    levels[0] = values
    for k in range(1, len(levels)):
        width = 1 << (k - 1)
        np.minimum(levels[k - 1, :-width], levels[k - 1, width:], out=levels[k, :-width])

    def least(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        level = np.frexp(last - first + 1)[1] - 1
        return np.minimum(levels[level, first], levels[level, last - (1 << level) + 1])
    return least


def sorted_suffixes(data: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strings ``data[end - length:end]`` (at most 254 bytes each, no byte 0xFF) as all their
    suffixes in order: number of the string, length of the suffix, and common prefix with the
    suffix before. Empty suffixes come first, in the order of the strings."""
    n = len(ends)

    def preceding(strings: np.ndarray, inserted: int) -> np.ndarray:
        """The symbol before each string's last suffix; 0 where the whole string is inserted."""
        more = lengths[strings] > inserted
        return np.where(more, data[np.where(more, ends[strings] - inserted - 1, 0)] + np.uint8(1), 0).astype(np.uint8)

    owner, size, common = np.arange(n, dtype=np.int32), np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    strings, place = np.flatnonzero(lengths > 0), np.flatnonzero(lengths > 0)
    transform = preceding(np.arange(n), 0) if n else np.zeros(0, np.uint8)
    inserted = 0
    while len(strings):
        inserted += 1
        by_symbol = np.argsort(transform, kind="stable")
        rank = np.empty(len(by_symbol), np.int32)
        rank[by_symbol] = np.arange(len(by_symbol), dtype=np.int32)
        rank, finished = rank[place].astype(np.int64), len(transform) - np.count_nonzero(transform)
        new = rank - finished + n
        least = _range_minima(common)
        symbol = transform[place]
        before = by_symbol[rank - 1]
        after = by_symbol[np.minimum(rank + 1, len(by_symbol) - 1)]
        has_before = (rank > 0) & (transform[before] == symbol)
        has_after = (rank + 1 < len(by_symbol)) & (transform[after] == symbol)
        shared = np.zeros(len(new), np.uint8)
        shared[has_before] = 1 + least(before[has_before] + 1, place[has_before])
        following = 1 + least(place[has_after] + 1, after[has_after])

        old = np.ones(len(transform) + len(new), bool)
        old[new] = False
        merged = []
        for values, fresh in ((transform, preceding(strings, inserted)), (owner, strings), (size, inserted), (common, shared)):
            out = np.empty(len(old), values.dtype)
            out[old], out[new] = values, fresh
            merged.append(out)
        transform, owner, size, common = merged
        common[new[has_after] + 1] = following
        going = lengths[strings] > inserted
        strings, place = strings[going], new[going]
    return owner, size, common
