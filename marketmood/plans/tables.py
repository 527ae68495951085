"""Data migrations and table layouts over the stored post documents.

Each job writes under the session's checkpoint root (a shared folder on a cluster) in a
fresh folder, and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from marketmood import schemas
from marketmood.functions.time import utc_date
from marketmood.operators.tables import (
    VersionedTable,
    copy_table,
    migrate_column,
    upsert_backup,
    write_keyed_table,
)
from marketmood.plans.common import TYPED_POSTS_CTE, posts, table
from marketmood.session import fresh_dir

DOC_COLUMNS = [f.name for f in schemas.POST_DOC.fields]
RETYPED_DOC = StructType(
    [StructField(f.name, IntegerType() if f.name == "sentiment" else f.dataType, True) for f in schemas.POST_DOC.fields]
)
KEYED_BUCKETS = 16


def post_docs_copy(spark: SparkSession, root: str) -> DataFrame:
    """Copy every stored post document into a new table; a second run adds nothing."""
    docs = table(spark, root, "post_docs")
    target = fresh_dir(spark, "post_docs_copy")
    copy_table(docs, target, "doc_id")
    return spark.read.schema(schemas.POST_DOC).parquet(target).select(*DOC_COLUMNS)


POST_DOCS_COPY_SQL = "SELECT * FROM post_docs"


def sentiment_int_migration(spark: SparkSession, root: str) -> DataFrame:
    """New version of the post documents with sentiment retyped to a whole number.

    The source stays readable; the migrated copy is a committed version of a versioned table.
    """
    docs = table(spark, root, "post_docs")
    versions = VersionedTable(spark, fresh_dir(spark, "post_docs_versions"))
    versions.write(migrate_column(docs, "sentiment"))
    return versions.read(RETYPED_DOC).select(*DOC_COLUMNS)


_RETYPE = """CASE WHEN regexp_full_match(sentiment, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*')
          AND isfinite(TRY_CAST(sentiment AS DOUBLE)) AND abs(TRY_CAST(sentiment AS DOUBLE)) < 2147483648
     THEN CAST(trunc(TRY_CAST(sentiment AS DOUBLE)) AS INTEGER) END"""

SENTIMENT_INT_MIGRATION_SQL = f"SELECT * REPLACE ({_RETYPE} AS sentiment) FROM post_docs"


def sentiment_backup_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert retyped copies of documents that have a sentiment into a backup table by doc_id."""
    docs = table(spark, root, "post_docs")
    backup = VersionedTable(spark, fresh_dir(spark, "post_docs_backup"))
    upsert_backup(docs, backup, "doc_id", "sentiment", RETYPED_DOC)
    return backup.read(RETYPED_DOC).select(*DOC_COLUMNS)


SENTIMENT_BACKUP_UPSERT_SQL = f"SELECT * REPLACE ({_RETYPE} AS sentiment) FROM post_docs WHERE sentiment IS NOT NULL"


def keyed_post_layout(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Typed posts stored as catalog table ``name``, partitioned by UTC date and bucketed by post id.

    Without a name the table gets a new one for each run.
    """
    p = posts(spark, root).select(
        "doc_id", "post_id", "user_id", "created_at", "ingested_at", "text", "hashtags", "sentiment",
        utc_date("created_at").alias("date"),
    )
    name = name or "posts_by_key_" + fresh_dir(spark, "k").rsplit("-", 1)[-1]
    return write_keyed_table(p, name, "post_id", "date", KEYED_BUCKETS, fresh_dir(spark, "posts_by_key")).select(
        "doc_id", "post_id", "user_id", "created_at", "ingested_at", "text", "hashtags", "sentiment", "date"
    )


KEYED_POST_LAYOUT_SQL = "WITH" + TYPED_POSTS_CTE + """
SELECT doc_id, post_id, user_id, created_at, ingested_at, text, hashtags, sentiment,
       CAST(to_timestamp(floor(epoch(created_at) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS date
FROM typed_posts"""
