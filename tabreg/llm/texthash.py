"""Hashes of byte windows, words and word shingles for many texts at once.

Texts come as one Arrow string column. They are laid end to end in slices of a few
megabytes, and NumPy works on a whole slice, so that no Python code runs per word.
A prefix sum of ``code[byte] * BASE**position`` (modulo 2**64) gives the hash of any
byte range in two look-ups. The codes and the base are fixed, so equal bytes have
equal hashes in every task, on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C13
_SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one map)."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and its inverse modulo 2**64 for i up to n, kept per process."""
    if len(_powers[0]) <= n:
        size = max(n + 1, 2 * _SLICE_BYTES)
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


@dataclass
class Texts:
    """A run of whole texts: rows ``first`` to ``first + len(starts)`` of the batch."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def prefix(self, table: np.ndarray | None = None) -> np.ndarray:
        """Prefix sums for ``range_hash``, over the bytes as ``table`` (256 entries) maps them."""
        up, _ = _power_tables(len(self.data))
        data = self.data if table is None else table[self.data]
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * up[:len(data)], out=out[1:])
        return out


def range_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from ``start`` up to ``end``, by their content alone."""
    return (prefix[end] - prefix[start]) * _power_tables(len(prefix))[1][start]


def texts_of(column: pa.Array | pa.ChunkedArray, limit: int = _SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes (a longer
    text makes a run of its own). A null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        stop = min(stop, len(column))
        yield Texts(row, raw[at[row]:at[stop]], at[row:stop] - at[row], at[row + 1:stop + 1] - at[row])
        row = stop


def words_of(texts: Texts, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all runs of bytes that aren't ``between`` words (by default ASCII
    white space), and for every text the number of words before it (one entry more than
    there are texts)."""
    inside = ~between[texts.data]
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    full = texts.starts[texts.ends > texts.starts]
    begin[full] = inside[full]
    start = np.flatnonzero(begin)
    stop = inside.copy()
    stop[:-1] &= ~inside[1:]
    last = texts.ends[texts.ends > texts.starts] - 1
    stop[last] = inside[last]
    counts = np.searchsorted(start, np.append(texts.starts, len(texts.data)))
    return start, np.flatnonzero(stop) + 1, counts


def shingles_of(texts: Texts, n: int, lower: bool = True) -> list[np.ndarray]:
    """For every text the sorted distinct hashes of its n-word shingles. A text with
    fewer words has its whole word sequence as one shingle; one without words has none."""
    start, end, at = words_of(texts)
    words = mix(range_hash(texts.prefix(LOWER if lower else None), start, end))
    joined = words.copy()
    for k in range(1, n):
        joined[:-k or None] = joined[:-k or None] * np.uint64(BASE) + words[k:]
        joined[len(joined) - k:] = 0
    joined = np.zeros(0, np.uint64) if not len(words) else joined
    joined = mix(joined)
    out = []
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= n:
            out.append(np.unique(joined[a:b - n + 1]))
        elif b > a:
            h = np.uint64(b - a)
            for w in words[a:b]:
                h = np.uint64((int(h) * BASE + int(w)) & (2**64 - 1))
            out.append(mix(np.array([h], np.uint64)))
        else:
            out.append(joined[:0])
    return out
