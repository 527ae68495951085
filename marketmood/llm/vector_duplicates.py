"""Find near-duplicate embeddings with an inverted multi-index.

Unit vectors are cut in half, and each half has its own small codebook.  The two codebooks form
a product grid, so a few dozen centroids give thousands of cells.  A vector is stored in its
own cell, and searches the cells around it from the nearest on, until the cells left over would
hold too few of its neighbours.  All vectors found there are verified by exact cosine.

A crowded cell is split into blocks.  Blocks return how many links each vector has and which
vectors hang together, never the pairs themselves, so a large group of near copies costs rows
in proportion to its size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import erfc, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.llm.components import components
from marketmood.session import checkpoint_root, read_table, ship_with_tasks

ship_with_tasks(__name__)

#: Vectors that the codebooks are fitted on; every vector is indexed.
CODEBOOK_ROWS = 10_000
VECTORS_PER_CELL = 200
BLOCK_MEMBERS, BLOCK_QUERIES = 1_000, 4_000


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """A column of float arrays as unit rows in double precision."""
    x = np.array(vectors.tolist(), np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_codebook(x: np.ndarray, size: int, rounds: int = 10, seed: int = 3) -> np.ndarray:
    """Centroids of some rows by k-means."""
    centroids = x[np.random.default_rng(seed).choice(len(x), min(size, len(x)), replace=False)].copy()
    for _ in range(rounds):
        nearest = ((centroids**2).sum(1) - 2 * x @ centroids.T).argmin(1)
        for k in range(len(centroids)):
            if (nearest == k).any():
                centroids[k] = x[nearest == k].mean(0)
    return centroids


def border_distances(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid, and its distance from the border to each centroid's region."""
    far = (x**2).sum(1)[:, None] - 2 * x @ centroids.T + (centroids**2).sum(1)
    own = far.argmin(1)
    apart = np.sqrt(np.maximum(((centroids[:, None] - centroids) ** 2).sum(-1), 1e-18))
    border = (far - far.min(1, keepdims=True)) / (2 * apart[own])
    border[np.arange(len(x)), own] = 0
    return own, border


def nearest_cells(first: np.ndarray, second: np.ndarray, spread: float, miss: float) -> list[int]:
    """Cells around a vector in order of distance, from its border distances in both halves.

    The two sorted lists are walked together with a heap.  ``spread`` is how far a neighbour
    lies off in any one direction; the walk ends where a neighbour is less likely than ``miss``.
    """
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen, cells = [(first[a[0]] ** 2 + second[b[0]] ** 2, 0, 0)], {(0, 0)}, []
    while heap:
        off, i, j = heapq.heappop(heap)
        if cells and erfc(sqrt(off) / spread / sqrt(2)) / 2 < miss:
            break
        cells.append(int(a[i]) * len(second) + int(b[j]))
        for k, m in ((i + 1, j), (i, j + 1)):
            if k < len(a) and m < len(b) and (k, m) not in seen:
                seen.add((k, m))
                heapq.heappush(heap, (first[a[k]] ** 2 + second[b[m]] ** 2, k, m))
    return cells


def _hang_together(linked: np.ndarray, queries: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest member id that each query and each member reaches by the links of a block."""
    none = np.iinfo(np.int64).max
    own = members.copy()
    while True:
        reach = np.where(linked, own, none).min(1)
        new = np.minimum(own, np.where(linked, reach[:, None], none).min(0))
        if (new == own).all():
            return reach, own
        own = new


def linked_vectors(vectors: DataFrame, threshold: float = 0.98, target_recall: float = 0.999) -> DataFrame:
    """Links among distinct vectors ``(id, label, copies, vector)`` with equal labels.

    Returns rows ``(id, links, root)``: ``links`` is to be summed by id (each found vector counts
    as often as it has copies), and ids that share a ``root`` hang together.
    """
    sample = vectors.orderBy(F.xxhash64("id")).limit(CODEBOOK_ROWS).select("vector").toPandas()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "id long, links long, root long")
    x = unit_rows(sample["vector"])
    half, size = x.shape[1] // 2, int(np.clip((vectors.count() / VECTORS_PER_CELL) ** 0.5, 4, 256))
    books = fit_codebook(x[:, :half], size), fit_codebook(x[:, half:], size)
    spread = sqrt((2 - 2 * threshold) / x.shape[1])
    miss = (1 - target_recall) / 10  # several borders are near

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = unit_rows(batch["vector"])
            (own1, far1), (own2, far2) = border_distances(x[:, :half], books[0]), border_distances(x[:, half:], books[1])
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "copies": batch["copies"],
                                "vector": [v.tobytes() for v in x], "cell": own1 * len(books[1]) + own2,
                                "cells": [nearest_cells(a, b, spread, miss) for a, b in zip(far1, far2, strict=True)]})

    row = "id long, label int, copies long, vector binary, cell int"
    indexed = vectors.mapInPandas(index, row + ", cells array<int>").checkpoint()
    members = indexed.select("id", "label", "copies", "vector", "cell")
    queries = indexed.select("id", "label", F.lit(0).cast("long").alias("copies"), "vector", F.explode("cells").alias("cell"))
    size_of = lambda rows, name: rows.groupBy("label", "cell").agg(F.count("*").alias(name))
    blocks = size_of(members, "m").join(size_of(queries, "q"), ["label", "cell"]).select(
        "label", "cell", F.ceil(F.col("m") / BLOCK_MEMBERS).alias("m"), F.ceil(F.col("q") / BLOCK_QUERIES).alias("q"))
    dealt = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    members = members.join(blocks, ["label", "cell"]).withColumn("mb", dealt("m", 1)).withColumn("qb", every("q"))
    queries = queries.join(blocks, ["label", "cell"]).withColumn("qb", dealt("q", 2)).withColumn("mb", every("m"))

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["copies"].to_numpy() == 0
        x = np.frombuffer(b"".join(rows["vector"]), np.float64).reshape(len(rows), -1)
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        linked = x[asks] @ x[~asks].T >= threshold
        linked &= ids[asks][:, None] != ids[~asks]
        q, m = linked.any(1), linked.any(0)
        linked = linked[q][:, m]
        if not linked.size:
            return pd.DataFrame({"id": [], "links": [], "root": []}, dtype=np.int64)
        to, own = _hang_together(linked, ids[asks][q], ids[~asks][m])
        return pd.DataFrame({"id": np.concatenate([ids[asks][q], ids[~asks][m]]),
                             "links": np.concatenate([linked @ copies[~asks][m], np.zeros(m.sum(), np.int64)]),
                             "root": np.concatenate([to, own])})

    columns = ["id", "copies", "vector", "label", "cell", "mb", "qb"]
    return (members.select(columns).union(queries.select(columns)).groupBy("label", "cell", "mb", "qb")
            .applyInPandas(verify, "id long, links long, root long"))


def vector_groups(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Links and groups of near-duplicate vectors, one row per row of ``(vec_id, embedding, label)``.

    ``n_links`` counts the other vectors with the same label and a cosine of ``threshold`` or
    more; ``component_id`` is the smallest ``vec_id`` reachable by links, and ``kept`` marks the
    vector that has it.  Vectors that are null or zero, hold a null or non-finite component, or
    have no label link with nothing.  Rows that repeat a ``vec_id`` are the same vector.
    """
    checkpoint_root(vectors.sparkSession)
    zero = F.lit(0.0)
    fit = (F.col("label").isNotNull() & (F.size("embedding") > 0)
           & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
           & F.exists("embedding", lambda x: x != zero))
    # Vectors of different lengths never link: the length is part of what must be equal.
    keyed = vectors.select("vec_id", "label", "embedding",
                           F.when(fit, F.xxhash64("label", "embedding")).alias("key"))
    distinct = (keyed.filter("key is not null and vec_id is not null").dropDuplicates(["vec_id"]).groupBy("key")
                .agg(F.min("vec_id").alias("id"), F.first("label").cast("int").alias("label"),
                     F.count("*").alias("copies"), F.first("embedding").alias("vector")).checkpoint())
    lengths = [r[0] for r in distinct.select(F.size("vector")).distinct().collect()]
    found = None
    for length in lengths or [0]:
        part = linked_vectors(distinct.filter(F.size("vector") == length), threshold)
        found = part if found is None else found.union(part)
    found = found.checkpoint()
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (distinct.select("key", "id", "copies").join(links, "id", "left").join(roots, "id", "left")
              .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("root", "id").alias("component_id")))
    return (keyed.select("vec_id", "key").join(groups, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.98."""
    return vector_groups(read_table(spark, root, "embeddings"))
