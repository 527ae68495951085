"""Raw status feed, read in batch or as an unbounded stream with the declared nested schema."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketmood import schemas
from marketmood.functions.numeric import finite_or_null

UNREADABLE = "_unreadable"

# Files that one micro-batch reads at most, unless a job sets its own limit.
FILES_PER_BATCH = 1_000


def file_glob(path: str, spark: SparkSession | None = None) -> str:
    """Path for a stream source: a folder as is, a single file as a glob matching only it.

    A file stream source watches a folder; a glob lets it read one existing file as well.
    """
    if spark is not None:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(p) and fs.getFileStatus(p).isDirectory():
            return path
    head, tail = posixpath.split(path.rstrip("/"))
    if not tail or any(ch in tail for ch in "*?[{"):
        return path
    return posixpath.join(head, f"[{tail[0]}]{tail[1:]}")


def read_statuses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Batch read of raw statuses with the declared schema."""
    return spark.read.format(fmt).schema(schemas.STATUS).load(path)


def read_status_stream(
    spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Unbounded source of raw statuses from files arriving under ``path``.

    The schema is declared, never inferred, so nested ``geo`` and ``user`` stay structs and
    timestamps stay instants.  For a message bus, parse its value column with
    ``parse_status_messages`` instead.  A micro-batch takes at most ``max_files_per_trigger``
    files (default ``FILES_PER_BATCH``), so a backlog is worked off in batches of bounded size.
    """
    reader = spark.readStream.format(fmt).schema(schemas.STATUS)
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
    return reader.load(file_glob(path, spark))


def parse_status_messages(messages: DataFrame, column: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Statuses from a message bus: each row's JSON ``column`` (text or bytes) as a status row.

    Works on batches and streams.  ``valid`` is false for a message that is no JSON object with
    the declared fields, and its status columns are null.  A coordinate that is not finite becomes
    null.  Columns named in ``keep`` are carried along.
    """
    declared = StructType([*schemas.STATUS.fields, StructField(UNREADABLE, StringType())])
    parsed = F.from_json(F.col(column).cast("string"), declared, {"columnNameOfCorruptRecord": UNREADABLE})
    valid = F.col("_s").isNotNull() & F.col(f"_s.{UNREADABLE}").isNull()
    finite = lambda name: finite_or_null(f"_s.geo.{name}").alias(name)
    geo = F.when(F.col("_s.geo").isNotNull(), F.struct(finite("latitude"), finite("longitude")))
    fields = {name: F.col(f"_s.{name}") for name in schemas.STATUS.names} | {"geo": geo}
    checked = messages.select(*keep, parsed.alias("_s")).select(
        *keep, valid.alias("valid"), F.when(valid, F.col("_s")).alias("_s"))
    return checked.select(*keep, "valid", *[value.alias(name) for name, value in fields.items()])
