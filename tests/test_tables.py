"""Migrations, copies, upserts and the keyed layout are exact and idempotent."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from marketmood.operators.tables import VersionedTable, copy_table, migrate_column, upsert_by_key
from marketmood.plans import tables
from tests.helpers import post_doc, write_tables


def test_retype_truncates_and_is_idempotent(spark):
    df = spark.createDataFrame([("a", "2.7"), ("b", None), ("c", "NaN"), ("d", "3"), ("e", "-0.25"), ("f", "x")],
                               "doc_id string, sentiment string")
    once = migrate_column(df, "sentiment")
    got = {r["doc_id"]: r["sentiment"] for r in once.collect()}
    assert got == {"a": 2, "b": None, "c": None, "d": 3, "e": 0, "f": None}
    twice = {r["doc_id"]: r["sentiment"] for r in migrate_column(once, "sentiment").collect()}
    assert twice == got


def test_versions_keep_the_old_one_readable(spark):
    base = tempfile.mkdtemp(prefix="versions-")
    t = VersionedTable(spark, base)
    assert t.current() is None and t.read() is None
    t.write(spark.range(3))
    t.write(spark.range(5))
    assert t.current() == 2 and t.read().count() == 5 and t.read(version=1).count() == 3


def test_a_failed_write_does_not_block_the_next_version(spark):
    t = VersionedTable(spark, tempfile.mkdtemp(prefix="versions-"))
    t.write(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        t.write(spark.range(5).select(F.raise_error(F.lit("stopped")).cast("int").alias("id")))
    os.makedirs(t.path(5), exist_ok=True)  # a folder without a commit marker
    assert t.current() == 1
    assert t.write(spark.range(7)) == 6 and t.read().count() == 7


def test_keyed_layout_has_the_name_it_was_given(spark):
    root = write_tables(spark, {"post_docs": [post_doc("a", 1), post_doc("b", 2)]})
    name = "posts_" + uuid.uuid4().hex
    tables.keyed_post_layout(spark, root, name)
    assert spark.table(name).count() == 2


def test_copy_twice_adds_nothing(spark):
    target = tempfile.mkdtemp(prefix="copy-") + "/t"
    src = spark.createDataFrame([("a", 1), ("b", 2), ("c", 2)], "doc_id string, v int")
    copy_table(src, target, "doc_id")
    copy_table(src, target, "doc_id")
    assert sorted(r["doc_id"] for r in spark.read.parquet(target).collect()) == ["a", "b", "c"]


def test_upsert_replaces_by_key(spark):
    backup = spark.createDataFrame([("a", 1), ("z", 9)], "doc_id string, v int")
    src = spark.createDataFrame([("a", 2), ("b", 3)], "doc_id string, v int")
    once = upsert_by_key(backup, src, "doc_id")
    assert sorted(map(tuple, once.collect())) == [("a", 2), ("b", 3), ("z", 9)]
    assert sorted(map(tuple, upsert_by_key(once, src, "doc_id").collect())) == sorted(map(tuple, once.collect()))


def test_backup_upsert_plan_keeps_present_sentiments(spark):
    root = write_tables(spark, {"post_docs": [post_doc("a", 1, sentiment="2.7"), post_doc("b", 2, sentiment=None),
                                              post_doc("c", 3, sentiment="NaN")]})
    got = {r["doc_id"]: r["sentiment"] for r in tables.sentiment_backup_upsert(spark, root).collect()}
    assert got == {"a": 2, "c": None}


def test_keyed_layout_date_filter_is_exact(spark):
    docs = [post_doc(f"d{i}", i, created=f"2026-03-0{1 + i % 3}T20:00:00.000-0600") for i in range(9)]
    docs.append(post_doc("bad", 99, created="garbage"))
    root = write_tables(spark, {"post_docs": docs})
    out = tables.keyed_post_layout(spark, root)
    assert out.count() == 10
    assert out.filter(F.col("date").isNull()).count() == 1
    assert sorted(r["doc_id"] for r in out.filter(F.col("date") == F.lit("2026-03-02").cast("date")).collect()) == ["d0", "d3", "d6"]


def test_keyed_layout_prunes_buckets_and_dates(spark):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table = tables.keyed_post_layout(spark, root)
    some = table.select("post_id", "date").first()
    def formatted(df):
        return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")

    lookup = table.filter(F.col("post_id") == some["post_id"])
    leaves = lookup._jdf.queryExecution().executedPlan().collectLeaves()
    buckets = leaves.apply(0).optionalBucketSet()
    assert buckets.isDefined() and buckets.get().cardinality() == 1
    dated = table.filter(F.col("date") == F.lit(some["date"]))
    assert "PartitionFilters: [isnotnull(date" in formatted(dated)


def test_backup_upsert_run_twice_is_unchanged(spark):
    from marketmood import schemas
    from marketmood.operators.tables import upsert_backup

    docs = spark.createDataFrame([post_doc("a", 1, sentiment="2.7"), post_doc("b", 2, sentiment=None)], schemas.POST_DOC)
    backup = VersionedTable(spark, tempfile.mkdtemp(prefix="backup-"))
    upsert_backup(docs, backup, "doc_id", "sentiment", tables.RETYPED_DOC)
    first = sorted(map(tuple, backup.read(tables.RETYPED_DOC).collect()))
    upsert_backup(docs, backup, "doc_id", "sentiment", tables.RETYPED_DOC)
    assert sorted(map(tuple, backup.read(tables.RETYPED_DOC).collect())) == first and len(first) == 1
