"""Elias-Fano sequences: rising integers in little more than their information content.

Low bits are packed as they are.  High bits are written in unary, so that one bit vector tells
where each high part begins.  Both are files mapped into memory.
"""

from __future__ import annotations

import tempfile

import numpy as np


def mapped(values: np.ndarray) -> np.ndarray:
    """The values in an unnamed file, mapped into memory; the file ends with the mapping."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class Bits:
    """A mapped bit vector with the place of its n-th one and n-th zero."""

    def __init__(self, bits: np.ndarray) -> None:
        words = np.packbits(np.concatenate([bits, np.zeros(-len(bits) % 64, bits.dtype)]), bitorder="little").view(np.uint64)
        self.words = mapped(words)
        ones = np.bitwise_count(words).astype(np.int64)
        self.before = {1: np.concatenate([[0], np.cumsum(ones)]), 0: np.concatenate([[0], np.cumsum(64 - ones)])}

    def place(self, n: np.ndarray, of: int) -> np.ndarray:
        """Place of the ``n``-th (from 0) bit that equals ``of``."""
        word = np.searchsorted(self.before[of], n, "right") - 1
        left = n - self.before[of][word]
        bits = self.words[word] if of else ~self.words[word]
        place = np.zeros(len(n), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            low = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            up = left >= low
            left = np.where(up, left - low, left)
            bits = np.where(up, bits >> np.uint64(width), bits)
            place += up * width
        return word * 64 + place


class EliasFano:
    """A sequence of rising integers, not above ``most``."""

    def __init__(self, values: np.ndarray, most: int) -> None:
        self.n = len(values)
        self.width = max(0, int(np.log2(max(1, most / max(1, self.n)))))
        values = values.astype(np.uint64)
        high = (values >> np.uint64(self.width)).astype(np.int64)
        bits = np.zeros(self.n + (most >> self.width) + 2, np.uint8)
        bits[high + np.arange(self.n)] = 1
        self.high = Bits(bits)
        places = np.arange(self.width, dtype=np.uint64)
        packed = np.concatenate([np.zeros(0, np.uint8), *(
            np.packbits(((values[a:a + (1 << 16), None] >> places) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
            for a in range(0, self.n, 1 << 16))])
        self.low = mapped(np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view(np.uint64))

    def _low(self, at: np.ndarray) -> np.ndarray:
        word, shift = np.divmod(at * self.width, 64)
        shift = shift.astype(np.uint64)
        both = (self.low[word] >> shift) | ((self.low[word + 1] << (np.uint64(63) - shift)) << np.uint64(1))
        return both & np.uint64((1 << self.width) - 1)

    def get(self, at: np.ndarray) -> np.ndarray:
        """The values at some places."""
        high = (self.high.place(at, 1) - at).astype(np.uint64)
        return ((high << np.uint64(self.width)) | self._low(at)).astype(np.int64)

    def find(self, values: np.ndarray, begin: np.ndarray | int = 0, before: np.ndarray | int | None = None) -> np.ndarray:
        """The places of some values from ``begin`` up to ``before``, -1 for those not there."""
        high = values >> self.width
        at = np.where(high > 0, self.high.place(np.maximum(high - 1, 0), 0) - high + 1, 0)
        end = self.high.place(high, 0) - high
        at, end = np.maximum(at, begin), np.minimum(end, self.n if before is None else before)
        low = (values & ((1 << self.width) - 1)).astype(np.uint64)
        first, last, look = at.copy(), end.copy(), np.flatnonzero(at < end)
        while len(look):
            middle = (first[look] + last[look]) >> 1
            less = self._low(middle) < low[look]
            first[look[less]] = middle[less] + 1
            last[look[~less]] = middle[~less]
            look = look[first[look] < last[look]]
        found, inside = np.full(len(values), -1), np.flatnonzero(first < end)
        inside = inside[self._low(first[inside]) == low[inside]]
        found[inside] = first[inside]
        return found
