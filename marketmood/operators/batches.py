"""Tables that a stream appends to, batch by batch, and whose small files are merged in between.

A micro-batch writes only its own rows, under its own id, so it can be replayed.  That leaves
many small files, and for a table of changes many rows per key.  :meth:`BatchTable.fold` rewrites
the partitions that got new batches and then commits a new *layout*: the list of places where
each partition's rows lie, and the last batch that they include.  Readers take the latest layout
and add the batches after it, so they switch from the old files to the new ones in one step, and
a run that stops halfway changes nothing for them.

Old files stay, since readers may still use them.  Once no reader is older than the current
layout, they can be removed: folded batches, and folders of merged rows that it does not name.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketmood.operators.tables import VersionedTable, list_folders

LAYOUT = "partition string, place string, last_batch long"


def _append(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.unionByName(new)


class BatchTable:
    """The table in ``path``, partitioned by ``batch_id`` and then by ``partition``.

    ``schema`` lists the table's columns, ``batch_id`` and ``partition`` among them.  ``combine``
    makes the rows that readers see from merged rows and those of later batches; by default they
    see both.  It must give the same rows whether batches are merged one by one or all at once.
    Only one process may fold a table at a time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, partition: str,
                 combine: Callable[[DataFrame, DataFrame], DataFrame] = _append) -> None:
        self.spark, self.path, self.schema, self.partition, self.combine = spark, path, schema, partition, combine
        self.merged = f"{path}_merged"
        self.layout = VersionedTable(spark, f"{path}_layout")

    def _text(self) -> Column:
        return F.coalesce(F.col(self.partition).cast("string"), F.lit(""))

    def _places(self) -> tuple[int, dict[str, str]]:
        """The last merged batch, and where each partition's merged rows lie."""
        layout = self.layout.read(LAYOUT)
        rows = layout.collect() if layout is not None else []  # one row per partition
        return max((r["last_batch"] for r in rows), default=-1), {r["partition"]: r["place"] for r in rows}

    def _read(self, base: str, folders: list[str], schema: StructType) -> DataFrame:
        """The rows in some folders of ``base``, with their ``file``; other folders are not even listed."""
        if not folders:
            return self.spark.createDataFrame([], schema).withColumn("file", F.lit(""))
        rows = self.spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{f}" for f in folders])
        return rows.withColumn("file", F.col("_metadata.file_path"))

    def _batches(self, first: int, last: int | None = None) -> DataFrame:
        """The rows of the batches from ``first`` to ``last``."""
        ids = [int(name.partition("=")[2]) for name in list_folders(self.spark, self.path, "batch_id=*")]
        wanted = [f"batch_id={n}" for n in sorted(ids) if n >= first and (last is None or n <= last)]
        return self._read(self.path, wanted, self.schema)

    def _merged_rows(self, places: dict[str, str]) -> DataFrame:
        names = [f"{place}/{partition}" for partition, place in places.items()]
        schema = StructType([*self.schema.fields, StructField("place", StringType())])
        rows = self._read(self.merged, [f"place={p}" for p in sorted(set(places.values()))], schema)
        return rows.filter(F.concat_ws("/", F.col("place"), self._text()).isin(names)).drop("place")

    def _sources(self) -> tuple[DataFrame, DataFrame]:
        last, places = self._places()
        return self._merged_rows(places), self._batches(last + 1)

    def read(self, only: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
        """The table's rows, merged or not.

        ``only`` may pick rows before they are combined, by what decides which rows belong together.
        """
        old, new = self._sources()
        return self.combine(only(old.drop("file")), only(new.drop("file"))).select(self.schema.names)

    def files(self) -> DataFrame:
        """Rows ``(partition, files)``: how many data files readers open for each partition."""
        old, new = self._sources()
        return old.select(self.partition, "file").union(new.select(self.partition, "file")).groupBy(self.partition).agg(
            F.count_distinct("file").alias("files"))

    def start(self, rows: DataFrame, rows_per_file: int = 1_000_000) -> None:
        """Fill a new table with rows that came before its first batch."""
        self._commit(rows, rows.groupBy(self.partition).agg(F.count("*").alias("n")).withColumn("files", F.col("n")),
                     {}, -1, rows_per_file)

    def fold(self, last_batch: int, rows_per_file: int = 1_000_000) -> None:
        """Merge all batches up to ``last_batch``, which must be complete, into few files.

        Partitions without new batches are left as they are.  A partition of up to
        ``rows_per_file`` rows gets one file, and none gets more files than it had.
        """
        last, places = self._places()
        new = self._batches(last + 1, last_batch)
        touched = [r[0] for r in new.select(self._text()).distinct().collect()]  # one row per partition
        if not touched:
            return
        old = self._merged_rows({p: place for p, place in places.items() if p in touched})
        sizes = (old.select(self.partition, "file").union(new.select(self.partition, "file")).groupBy(self.partition)
                 .agg(F.count("*").alias("n"), F.count_distinct("file").alias("files")))
        self._commit(self.combine(old.drop("file"), new.drop("file")), sizes, places, last_batch, rows_per_file)

    def _commit(self, rows: DataFrame, sizes: DataFrame, places: dict[str, str], last_batch: int, rows_per_file: int) -> None:
        """Write merged rows to a new place, then name it in the next layout."""
        place = uuid.uuid4().hex
        files = F.least(F.ceil(F.col("n") / rows_per_file), F.col("files"))
        sizes = sizes.select(self._text().alias("of"), files.alias("files")).checkpoint()
        rows = rows.join(F.broadcast(sizes), self._text() == F.col("of"))
        spread = F.pmod(F.xxhash64(*[c for c in self.schema.names if c != self.partition]), F.col("files"))
        (rows.repartition(self.partition, spread).drop("of", "files").withColumn("place", F.lit(place))
         .write.mode("append").partitionBy("place", self.partition).parquet(self.merged))
        places = places | {r["of"]: place for r in sizes.collect()}
        layout = [(partition, where, last_batch) for partition, where in places.items()]
        self.layout.write(self.spark.createDataFrame(layout, LAYOUT).coalesce(1))
