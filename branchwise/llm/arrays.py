"""Vectorised text handling for Arrow batches: slices, words and hashes of UTF-8 byte arrays.

Operators that read every word of every document work on whole slices of an Arrow text column at once.
A slice holds about ``SLICE_BYTES`` of text (one row at least), so a task's memory stays bounded
whatever the batch holds. NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

# White space that separates words: tab to carriage return, and the space.
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[9, 10, 11, 12, 13, 32]] = True

# A-Z in lower case; every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RNG = np.random.default_rng(20240607)
_BYTE_CODES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 5


class TextSlice(NamedTuple):
    """Rows ``first`` to ``last`` of a batch: their bytes, and where each row's text begins (plus the end)."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte ranges of the words of a slice, and the index of each row's first word (plus the end)."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut an Arrow text column into slices of about ``size`` bytes, never within a row."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(column))
        yield TextSlice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words (runs of bytes that are no separators) of each row of a slice, in order."""
    inside = ~SEPARATORS[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    begins = np.flatnonzero(starts)
    return Words(begins, np.flatnonzero(ends) + 1, np.searchsorted(begins, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for 2**bits positions."""
    found = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.ones(1 << bits, np.uint64)
        for bit in range(bits):
            step = np.uint64(pow(base, 1 << bit, 1 << 64))
            np.multiply(powers[:1 << bit], step, out=powers[1 << bit:1 << (bit + 1)])
        found.append(powers)
    return found[0], found[1]


class Hasher:
    """64-bit hashes of any byte ranges of one array, at a constant cost per range.

    A running sum of position-weighted byte codes is kept; the hash of a range is the difference of
    the sums at its ends, moved back to position zero. Equal ranges get equal hashes in any array.
    """

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _powers(max(20, int(len(data)).bit_length()))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        ranges = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mix(ranges + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each two neighbouring ``bounds`` (zero where they are equal)."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def row_numbers(bounds: np.ndarray) -> np.ndarray:
    """For each item between ``bounds``, the index of the row it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def windows(hashes: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``length`` words within a row.

    Returns the hash of the run starting at each word (undefined where it would leave the row) and a
    mask of the words at which a whole run starts.
    """
    n = len(hashes)
    combined = np.zeros(n, np.uint64)
    if n >= length:
        for k in range(length):
            combined[:n - length + 1] = combined[:n - length + 1] * np.uint64(0xFF51AFD7ED558CCD) + hashes[k:n - length + 1 + k]
    left = np.repeat(rows[1:], np.diff(rows)) - np.arange(n)
    return mix(combined), left >= length
