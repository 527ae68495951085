"""Table writers: idempotent partitioned writes, committed versions, copies and migrations.

Plain Parquet folders have no MERGE and a folder cannot be overwritten while it is read, so
updates write a *new version* folder.  A version counts once Spark's job commit has written
its ``_SUCCESS`` marker; readers take the highest committed version, and older versions stay
readable until then.  Nothing here deletes a path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.functions.numeric import to_double


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def stored_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Bytes and number of the files at ``path``, which may be a file, a folder or a pattern."""
    fs, p = _fs(spark, path)
    found = [fs.getContentSummary(st.getPath()) for st in fs.globStatus(p) or []]
    return sum(c.getLength() for c in found), sum(c.getFileCount() for c in found)


def list_folders(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Names of what matches ``pattern`` directly under ``path``."""
    fs, p = _fs(spark, f"{path}/{pattern}")
    return [st.getPath().getName() for st in fs.globStatus(p) or []]


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` into ``path`` replacing only the partitions it contains (dynamic overwrite).

    Re-running a day (or a micro-batch) therefore replaces it instead of appending duplicates.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def write_ticks(ticks: DataFrame, path: str) -> None:
    """Store typed ticks partitioned by trade date; a re-run of a day replaces the whole day."""
    write_partitioned(ticks, path, ["date"])


class VersionedTable:
    """A folder of committed table versions ``v000001``, ``v000002``, ..."""

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet"):
        self.spark, self.base, self.fmt = spark, base.rstrip("/"), fmt

    def path(self, version: int) -> str:
        return f"{self.base}/v{version:06d}"

    def versions(self) -> list[int]:
        """Numbers of the committed versions."""
        fs, p = _fs(self.spark, f"{self.base}/v*/_SUCCESS")
        found = fs.globStatus(p) or []
        return sorted(int(st.getPath().getParent().getName()[1:]) for st in found)

    def _next(self) -> int:
        """The number after every version folder, also those that a failed write left behind."""
        fs, p = _fs(self.spark, f"{self.base}/v*")
        return max((int(st.getPath().getName()[1:]) for st in fs.globStatus(p) or []), default=0) + 1

    def current(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version; it becomes current when the job commits."""
        version = self._next()
        w = df.write.mode("errorifexists").format(self.fmt)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(self.path(version))
        return version

    def read(self, schema=None, version: int | None = None) -> DataFrame | None:
        v = version if version is not None else self.current()
        if v is None:
            return None
        reader = self.spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path(v))


def copy_table(src: DataFrame, target: str, key: str, fmt: str = "parquet") -> None:
    """Append every record of ``src`` to the table at ``target`` unless its key is already there.

    Records are moved unchanged; a second run adds nothing.
    """
    spark = src.sparkSession
    new = src
    if path_exists(spark, target):
        existing = spark.read.format(fmt).load(target).select(key).distinct()
        new = src.join(existing, key, "left_anti")
    new.write.mode("append").format(fmt).save(target)


def retype_int(column) -> "F.Column":
    """Text or number -> int, truncated toward zero; NaN and non-numbers give null."""
    c = F.col(column) if isinstance(column, str) else column
    d = to_double(c.cast("string"))
    return F.when(d.isNotNull() & (F.abs(d) < 2.0**31), d.cast("int"))


def migrate_column(df: DataFrame, column: str) -> DataFrame:
    """Retype ``column`` to a whole number where present; all other columns unchanged."""
    return df.withColumn(column, retype_int(column))


def upsert_by_key(backup: DataFrame | None, src: DataFrame, key: str) -> DataFrame:
    """Rows of ``src`` replace backup rows with the same key; other backup rows stay."""
    if backup is None:
        return src
    # distinct() combines a hot repeated key map-side; its exchange is the one the join needs.
    return backup.join(src.select(key).distinct(), key, "left_anti").unionByName(src)


def upsert_backup(src: DataFrame, backup: "VersionedTable", key: str, column: str, schema=None) -> int:
    """Save retyped copies of rows that have ``column`` into a versioned backup, replacing by key.

    Writes the merged table as the backup's next version and returns that version number.
    """
    rows = migrate_column(src.filter(F.col(column).isNotNull()), column)
    return backup.write(upsert_by_key(backup.read(schema), rows, key))


def write_keyed_table(
    df: DataFrame, name: str, key: str, date: str, buckets: int, path: str, fmt: str = "parquet"
) -> DataFrame:
    """Store ``df`` as catalog table ``name``: partitioned by ``date``, hashed into ``buckets`` by ``key``.

    Rows are first shuffled by their bucket (the writer's own hash) and date, so the write runs
    in as many tasks as the session's shuffles and makes one file for each bucket and date.
    Key lookups then read one bucket and date filters prune partitions.  A table of that name
    must not exist yet; it is never replaced.
    """
    spark = df.sparkSession
    (
        df.repartition(F.pmod(F.hash(key), F.lit(buckets)), date)
        .write.mode("errorifexists")
        .format(fmt)
        .option("path", path)
        .partitionBy(date)
        .bucketBy(buckets, key)
        .sortBy(key)
        .saveAsTable(name)
    )
    return spark.table(name)
