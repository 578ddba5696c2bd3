"""Texts of an Arrow batch as NumPy arrays: bytes, words and hashes without a Python loop per text.

Batches are cut into blocks of a few megabytes, so the working memory of a task does not
depend on how many rows Spark puts into a batch; only a text longer than that has a block
of its own size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of letters; every byte of a character outside ASCII counts as one.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one UTF-8 byte array, and the offsets that bound each; null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def blocks(batches: Iterator[pa.RecordBatch], *texts: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of the named columns (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = sum(pc.fill_null(pc.binary_length(batch.column(t)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
                    for t in texts)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            used = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, used + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every bit of ``x``."""
    x = x + np.uint64((seed * 0xD1B54A32D192ED03 + 0x2545F4914F6CDD1D) % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; every other byte as it is."""
    return _LOWER[data]


def words(data: np.ndarray, bounds: np.ndarray, of: np.ndarray = ~_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each maximal run of the bytes marked in ``of`` (all but white space)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = of[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    cuts = bounds[1:-1][bounds[1:-1] < len(data)]
    begins[cuts] = inside[cuts]                       # a text's first byte starts a word of its own
    starts = np.flatnonzero(begins)
    stops = inside[:-1] & ~inside[1:]
    ends_at = cuts[cuts > 0] - 1
    stops[ends_at] = inside[ends_at]
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(bounds, starts, "right") - 1


_powers_of: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers modulo 2**64; those for usual block sizes are kept for the next block."""
    known = _powers_of.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= 4 * BLOCK_BYTES:
            _powers_of[base] = known
    return known[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, equal for equal bytes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])


def equal_spans(data: np.ndarray, starts: np.ndarray, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the spans of ``sizes`` bytes (8 or more) from ``starts`` and from ``others`` hold the same bytes."""
    equal = np.ones(len(starts), bool)
    if len(starts):
        eight = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
        for at in range(0, int(sizes.max()), 8):
            here = np.minimum(sizes - 8, at)              # the last step reaches back, so it stays inside the span
            equal &= eight[starts + here] == eight[others + here]
    return equal


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text as (text number, hash), sorted by both.

    Words are runs of bytes other than white space with A-Z in lower case. A text of fewer
    than ``size`` words has its whole sequence as its one shingle; a text without words has none.
    """
    data, bounds = text_bytes(column)
    data = lower_ascii(data)
    starts, ends, text = words(data, bounds)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    word = span_hashes(data, starts, ends)
    n = np.bincount(text, minlength=len(column))
    first = np.cumsum(n) - n
    left = n[text] - (np.arange(len(text)) - first[text])     # words from here to the text's end
    size_here = np.minimum(size, n)[text]
    value = np.zeros(len(word), np.uint64)
    for k in range(size):
        ahead = np.zeros_like(word)
        ahead[:len(word) - k] = word[k:]
        value = np.where(k < size_here, value * np.uint64(_BASE) + ahead, value)
    whole = left >= size_here
    text, value = text[whole], mix(value[whole] + size_here[whole].astype(np.uint64))
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[new], value[new]
