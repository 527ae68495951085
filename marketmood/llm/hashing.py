"""Vectorized hashing of words, word runs and byte windows over whole Arrow batches.

Texts are handled as the UTF-8 bytes that Arrow already holds, in chunks that fit the
processor's cache.  A prefix sum of a polynomial in an odd base, modulo 2^64, gives the hash
of any byte range in one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Powers:
    """Powers of the base and of its inverse, extended as longer texts come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def need(self, n: int) -> Powers:
        if len(self.up) < n:
            n = max(n, CHUNK_BYTES + 1)
            self.up, self.down = _powers(_BASE, n), _powers(_INVERSE, n)
        return self


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text; nulls are empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about a chunk each; a longer text is a range of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, last
        first = last


def prefix_hashes(data: np.ndarray, powers: Powers) -> np.ndarray:
    """Prefix sums from which ``range_hashes`` reads the hash of any byte range."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers.need(len(data) + 1).up[:len(data)], out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """Hash of each byte range; equal ranges have equal hashes wherever they stand."""
    return mix((prefix[ends] - prefix[starts]) * powers.down[starts])


def words(data: np.ndarray, offsets: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased (A-Z) words of some texts, and the first word of each text.

    Words are runs without ASCII white space.  The second array has one more entry than there
    are texts: text ``i`` has the words from entry ``i`` up to entry ``i + 1``.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    prefix = prefix_hashes(_LOWER[data], powers)
    return range_hashes(prefix, starts, ends, powers), np.searchsorted(starts, offsets)


def runs(hashes: np.ndarray, firsts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, and the first run of each text.

    A text with fewer words, but at least one, has one run of all its words.
    """
    counts = np.diff(firsts)
    made = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    begins = np.concatenate([[0], np.cumsum(made)])
    if not begins[-1]:
        return np.zeros(0, np.uint64), begins
    at = np.arange(begins[-1]) - np.repeat(begins[:-1] - firsts[:-1], made)
    ends = np.repeat(firsts[1:], made)
    out = np.zeros(len(at), np.uint64)
    for k in range(length):
        here = at + k
        word = np.where(here < ends, hashes[np.minimum(here, len(hashes) - 1)], np.uint64(0))
        out = out * _BASE + word
    return mix(out), begins
