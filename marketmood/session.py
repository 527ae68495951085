"""Session-level helpers: time zone, scratch locations and table access.

All instants are handled in UTC.  Jobs that write intermediate or output tables put them
under the session's checkpoint directory (``spark.checkpoint.dir``), which on a cluster
names a shared file system.  Only when no checkpoint directory is configured does the
library pick one under the SQL warehouse directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Render and parse zone-less values in UTC for the rest of the session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory; when neither
    is set, a folder under ``spark.sql.warehouse.dir`` is registered as checkpoint dir.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        conf_dir = warehouse.rstrip("/") + "/_marketmood_checkpoints"
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/marketmood/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read one Parquet table of a table folder, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def ship_with_tasks(module_name: str) -> None:
    """Serialize a module's task-side functions by value, so executors need not install it.

    Used by the few modules whose Python code runs inside tasks (model training, price
    fetches, stateful stream functions).
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
