"""Compress embeddings to a few bytes each with exact product quantization.

Components become integers, and each vector is cut into equal parts with a codebook each.  The
nearest codebook entry is found with matrix products in exact integer arithmetic, so every
machine, batch size and retry gives the same codes.  BLAS only multiplies floats, so integers
are broken into limbs whose products stay below 2^53; the products are put together again in
64-bit integers.

Tasks send sums per codebook entry, never vectors, so the driver holds one codebook's worth of
numbers at any table size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.llm.vectors import summed_counts
from marketmood.operators.joins import broadcast_if_small
from marketmood.session import checkpoint_root, read_table, ship_with_tasks

ship_with_tasks(__name__)

#: Integer steps per unit of a component.
SCALE = 4096
#: Components are clipped to this size, so that distances of up to 2,048 components fit 64 bits.
LARGEST = (1 << 25) - 1


def limbs(x: np.ndarray, bits: int, count: int) -> list[np.ndarray]:
    """Break integers into ``count`` floats of ``bits`` bits, lowest first; the last has the sign."""
    low = [((x >> bits * k) & ((1 << bits) - 1)).astype(np.float64) for k in range(count - 1)]
    return [*low, (x >> bits * (count - 1)).astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of the rows of two integer matrices, exact where they fit 64 bits."""
    bits = (53 - a.shape[1].bit_length()) // 2
    count = lambda x: int(np.abs(x).max(initial=0)).bit_length() // bits + 1
    out = np.zeros((len(a), len(b)), np.int64)
    for i, u in enumerate(limbs(a, bits, count(a))):
        for j, v in enumerate(limbs(b, bits, count(b))):
            out += (u @ v.T).astype(np.int64) << bits * (i + j)
    return out


def nearest(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest entry of each row, and its squared distance."""
    far = (x * x).sum(1)[:, None] - 2 * exact_products(x, entries) + (entries * entries).sum(1)
    own = far.argmin(1)
    return own, far[np.arange(len(x)), own]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).astype(np.int64).reshape(len(column), -1)


def as_integers(vectors: DataFrame, parts: int) -> DataFrame:
    """Rows ``(vec_id, label, steps)`` of the usable vectors, as 32-bit integers in bytes.

    Left out are vectors that are null or hold a null or non-finite component.  Shorter vectors
    are filled up with zeros to the longest, and to a multiple of ``parts``.
    """
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col("embedding").isNotNull() & fit).select(
        "vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    longest = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    width = -(-longest // parts) * parts

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            sizes = column.value_lengths().to_numpy(zero_copy_only=False)
            x = np.zeros((len(sizes), width))
            x[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
            x = np.clip(np.floor(SCALE * x), -LARGEST, LARGEST).astype(np.int32)
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"), pa.array([v.tobytes() for v in x], pa.binary())],
                                  names=["vec_id", "label", "steps"])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(steps, f"vec_id {kinds['vec_id']}, label {kinds['label']}, steps binary")


def fit_codebooks(rows: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks ``[part, entry, position]``, started from the vectors with the smallest ids.

    Each round moves every entry to the rounded-down mean of the parts nearest to it; an entry
    that is nearest to none stays.
    """
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "steps").limit(entries).select("steps").collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    start = np.array([np.frombuffer(r["steps"], np.int32) for r in first], np.int64)
    books = start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> np.ndarray:
            out = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)  # sums, then the count
            for batch in batches:
                if not len(batch):
                    continue
                for k, x in enumerate(np.split(_matrix(batch.column("steps")), len(books), 1)):
                    np.add.at(out[k], nearest(x, books[k])[0], np.pad(x, ((0, 0), (0, 1)), constant_values=1))
            return out.ravel()

        totals = summed_counts(rows.select("steps"), books.size + books[..., 0].size, sums).reshape(*books.shape[:2], -1)
        counts = totals[..., -1:]
        books = np.where(counts > 0, totals[..., :-1] // np.maximum(counts, 1), books)
    return books


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors ``(vec_id, embedding, label)``, and the codebooks.

    Returns rows ``(vec_id, label, code, error)``: ``code`` has two hex digits per part, the
    number of its codebook entry, and ``error`` is the squared distance between the vector's
    integers and those entries.  Vectors that are null or hold a null or non-finite component
    are left out; shorter ones count as filled up with zeros.  Equal distances take the lower
    entry.  Repeated rows count as often as they occur, and an empty table gives no rows.
    ``entries`` is 256 at most.
    """
    checkpoint_root(vectors.sparkSession)
    rows = as_integers(vectors, parts).checkpoint()
    books = fit_codebooks(rows, parts, entries, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            found = [nearest(x, book) for x, book in zip(np.split(_matrix(batch.column("steps")), parts, 1), books, strict=True)]
            codes = np.stack([own for own, _ in found], 1).astype(np.uint8)
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes]),
                                   pa.array(sum(far for _, far in found))], names=["vec_id", "label", "code", "error"])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"), books


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings in 8 parts of 16 entries, with the total error of each label."""
    codes, books = compress(read_table(spark, root, "embeddings"))
    codes = codes.checkpoint()
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).checkpoint()
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
