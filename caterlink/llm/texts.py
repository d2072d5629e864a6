"""Vectorised hashing of whole texts held in Arrow string columns."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BLANKS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


class Texts(NamedTuple):
    """Rows ``first`` .. of a batch as one run of bytes; row ``i`` of them holds
    ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array, limit: int = 1 << 20, rows: int = 1 << 20) -> Iterator[Texts]:
    """Cut a string column into runs of at most ``rows`` whole texts of about
    ``limit`` bytes, so working arrays stay small whatever the batch size.  Null
    texts are empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        last = min(max(last, first + 1), first + rows, len(column))
        part = bounds[first:last + 1]
        yield Texts(first, data[part[0]:part[-1]], part - part[0])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; distinct values stay distinct."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class RangeHash:
    """Fingerprints of any byte ranges of a text from prefix sums."""

    def __init__(self, data: np.ndarray, seed: int = 1):
        letters = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(2 * seed + 1))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(letters[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.back = powers(BASE_INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])

    def windows(self, width: int) -> np.ndarray:
        """The fingerprint of each ``width``-byte window."""
        if len(self.sums) <= width:
            return np.empty(0, np.uint64)
        return mix((self.sums[width:] - self.sums[:-width]) * self.back[:len(self.sums) - width])


def word_bounds(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of bytes that are no blanks."""
    blank = np.zeros(256, bool)
    blank[list(BLANKS)] = True
    inside = ~blank[texts.data]
    if not len(inside):
        return (np.empty(0, np.int64),) * 3
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = texts.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(texts.bounds, start, "right") - 1


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]
