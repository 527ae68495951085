"""Idempotent micro-batch sinks.

``foreachBatch`` may run a batch again after a failure.  Each sink below writes a batch into
partitions keyed by its batch id with dynamic partition overwrite, so a replay replaces its
own rows and never duplicates them; a failed write raises and fails the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketmood.operators.tables import path_exists, write_partitioned


def write_batch(batch: DataFrame, batch_id: int, path: str, partition_by: list[str]) -> None:
    """Write one micro-batch under its ``batch_id``, then ``partition_by``; a replay replaces it."""
    write_partitioned(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, ["batch_id", *partition_by])


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a batch-partitioned folder with its declared schema (partition columns included).

    ``batch_id`` is kept; every row written by a committed or replayed batch appears once.
    A folder that no batch has written yet has no rows.
    """
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType(), True)])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def latest_per_key(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Collapse an update-mode changelog to the last emitted values per key."""
    best = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
