"""Find equal 64-bit keys over all data, without a row per key.

A block of documents holds up to a few million keys in one array.  It sends each distinct key
once, with a mark if it occurs more than once there, to the shard of the key's first bits.  Each
shard sorts what it gets from all blocks and marks the keys that occur more than once.  So a key
that a third of all documents share reaches its shard once per block.

Blocks and shards are sized by bytes of text.  How many there are depends on the data alone, not
on the partitions of a shuffle, and there are never more packets than distinct keys in the blocks.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text in a block, and text whose keys a shard holds.  A task needs about 20 times as much memory.
BLOCK_BYTES = 8 << 20

QUESTIONS = "block long, shard int, keys binary"
ANSWERS = "block long, shard int, data binary"

_MARK = np.uint64(1)
_HEADER = 9


def block_count(docs: DataFrame) -> int:
    """How many blocks hold the column ``text``; a document is never divided."""
    return max(1, -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))


def packed(values: np.ndarray) -> bytes:
    """Compress numbers: their lowest bytes, then their second bytes, up to the highest one in use."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    used = 1 + int(np.flatnonzero(planes.any(1)).max(initial=0))
    return bytes([used]) + len(values).to_bytes(_HEADER - 1, "little") + pa.compress(planes[:used].tobytes(), "zstd", asbytes=True)


def bounds_of(parts: Iterable[bytes]) -> np.ndarray:
    """Where the values of each part begin and end in what ``unpacked`` returns."""
    return np.cumsum([0, *(int.from_bytes(part[1:_HEADER], "little") for part in parts)])


def unpacked(parts: Iterable[bytes], kind: type) -> np.ndarray:
    ends = bounds_of(parts)
    out = np.zeros((ends[-1], np.dtype(kind).itemsize), np.uint8)
    for part, (a, b) in zip(parts, pairwise(ends), strict=True):
        if a < b:
            planes = pa.decompress(part[_HEADER:], part[0] * int(b - a), "zstd", asbytes=True)
            out[a:b, :part[0]] = np.frombuffer(planes, np.uint8).reshape(part[0], b - a).T
    return out.view(kind).ravel()


def _shift(shards: int) -> np.uint64:
    """How far a key is shifted to leave its shard: the shards are as many, rounded up to a power of 2."""
    return np.uint64(64 - max(1, (shards - 1).bit_length()))


def questions(block: int, keys: np.ndarray, shards: int) -> pd.DataFrame:
    """The rows that carry a block's distinct keys to the shards, as distances between sorted keys."""
    keys, times = np.unique(keys | _MARK, return_counts=True)
    keys -= (times == 1).astype(np.uint64)
    shard, first = np.unique(keys >> _shift(shards), return_index=True)
    steps = np.diff(keys, prepend=np.uint64(0))
    steps[first] = keys[first] - (shard << _shift(shards))
    return pd.DataFrame({"block": np.full(len(shard), block, np.int64), "shard": shard.astype(np.int32),
                         "keys": [packed(steps[a:b]) for a, b in pairwise([*first, len(keys)])]})


def answered(keys: np.ndarray, answers: pd.DataFrame) -> np.ndarray:
    """For each of a block's keys: 0 if it occurs once in all data, else 2, and 3 at one of its occurrences."""
    if not len(keys):
        return np.zeros(0, np.uint8)
    _, first, at = np.unique(keys | _MARK, return_index=True, return_inverse=True)
    found = unpacked(answers.sort_values("shard")["data"], np.uint8)
    out = np.minimum(found, 2)[at]
    out[first[found == 3]] = 3
    return out


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("block")
    keys, bounds = unpacked(rows["keys"], np.uint64), bounds_of(rows["keys"])
    for a, b in pairwise(bounds):
        np.cumsum(keys[a:b], out=keys[a:b])
    _, first, at, times = np.unique(keys | _MARK, return_index=True, return_inverse=True, return_counts=True)
    again = times > 1
    again[at[(keys & _MARK) > 0]] = True
    out = np.where(again, 2, 0).astype(np.uint8)[at]
    out[first[again]] = 3
    return pd.DataFrame({"block": rows["block"], "shard": rows["shard"], "data": [packed(out[a:b]) for a, b in pairwise(bounds)]})


def compared(asked: DataFrame) -> DataFrame:
    """Answer all questions."""
    return asked.groupBy("shard").applyInPandas(_compare, ANSWERS)
