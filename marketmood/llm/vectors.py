"""Sum fixed-length count vectors over all tasks of a job."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from marketmood.session import ship_with_tasks

ship_with_tasks(__name__)

SLICES = 16


def summed_counts(rows: DataFrame, length: int, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum of the vectors that ``count`` makes of each partition's batches.

    Every task sends its vector in slices, and each slice is added up as it streams in, so
    no task and not the driver ever holds more than one vector.
    """
    step = -(-length // SLICES)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(step * SLICES, np.int64)
        vector[:length] = count(batches)
        if vector.any():
            yield pa.record_batch({"slice": pa.array(range(SLICES), pa.int32()),
                                   "counts": [vector[k * step:(k + 1) * step].tobytes() for k in range(SLICES)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch["slice"], batch["counts"], strict=True):
                own = np.frombuffer(counts, np.int64)
                sums[k] = sums[k] + own if k in sums else own
        if sums:
            yield pd.DataFrame({"slice": list(sums), "counts": [v.tobytes() for v in sums.values()]})

    schema = "slice int, counts binary"
    out = np.zeros(step * SLICES, np.int64)
    for row in rows.mapInArrow(local, schema).repartition(SLICES, "slice").mapInPandas(add, schema).collect():
        out[row["slice"] * step:][:step] += np.frombuffer(row["counts"], np.int64)
    return out[:length]
