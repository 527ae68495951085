"""Merging a streamed table's files: same rows, few files, safe to stop, replay and go on."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql.types import StructType

from marketmood import schemas
from marketmood.operators.batches import BatchTable
from marketmood.streaming import jobs
from marketmood.streaming.sinks import write_batch
from tests.helpers import post_doc, status, ts
from tests.test_streaming import TERMS, drop_file, lex

SCHEMA = StructType().add("id", "long").add("day", "string").add("batch_id", "long")


def batch(spark, ids):
    return spark.createDataFrame([(i, None if i % 5 == 0 else f"d{i % 3}") for i in ids], "id long, day string").repartition(3)


@pytest.fixture()
def streamed(spark):
    """Five batches in a new table; returns the table and its folder."""
    path = tempfile.mkdtemp(prefix="batches-") + "/t"
    for k in range(5):
        write_batch(batch(spark, range(10 * k, 10 * k + 10)), k, path, ["day"])
    return BatchTable(spark, path, SCHEMA, "day"), path


def ids(table):
    return sorted(r["id"] for r in table.read().collect())


def files(table):
    return {r["day"]: r["files"] for r in table.files().collect()}


def test_folding_keeps_rows_and_leaves_one_file_per_partition(streamed):
    table, _ = streamed
    rows, before = sorted(table.read().collect(), key=lambda r: r["id"]), files(table)
    table.fold(4)
    assert sorted(table.read().collect(), key=lambda r: r["id"]) == rows
    assert set(before) == {None, "d0", "d1", "d2"} and min(before.values()) >= 5
    assert set(files(table).values()) == {1}


def test_large_partitions_get_several_files_but_never_more_than_before(spark, streamed):
    table, _ = streamed
    before = files(table)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # would put these few rows into one task
    spark.conf.set(setting, "false")
    table.fold(4, rows_per_file=4)
    spark.conf.unset(setting)
    assert ids(table) == list(range(50))
    assert all(1 < n <= before[day] for day, n in files(table).items())


def test_batches_go_on_after_folding_and_replays_change_nothing(spark, streamed):
    table, path = streamed
    table.fold(3)
    write_batch(batch(spark, range(30, 40)), 3, path, ["day"])  # the stream runs its last batch again
    write_batch(batch(spark, range(50, 60)), 5, path, ["day"])
    assert ids(table) == list(range(60))
    table.fold(5)
    table.fold(5)
    assert ids(table) == list(range(60)) and set(files(table).values()) == {1}


def test_a_run_that_stops_before_the_switch_changes_nothing_for_readers(streamed, monkeypatch):
    table, _ = streamed
    before = files(table)
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        def stop(*_):
            raise RuntimeError("stopped")
        m.setattr(table.layout, "write", stop)
        table.fold(4)
    assert ids(table) == list(range(50)) and files(table) == before
    table.fold(4)
    assert ids(table) == list(range(50)) and set(files(table).values()) == {1}


def test_a_reader_that_began_before_the_switch_reads_on(streamed):
    table, _ = streamed
    begun = table.read()
    table.fold(4)
    assert begun.count() == 50


def test_ingestion_goes_on_in_the_compacted_post_table(spark):
    src, base = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="compact-")
    out, ckpt = f"{base}/out", f"{base}/ckpt"
    posts = [status(k, "#AAPL stocks", created=f"2026-03-0{2 + k % 2}T15:{k:02d}:00") for k in range(12)]  # made up for the test
    ingest = lambda: jobs.run(jobs.ingest_posts(spark, src, TERMS, lex(), out, ckpt, files_per_batch=1))
    for k in range(5):
        drop_file(spark, src, f"part-{k}", posts[2 * k:2 * k + 2])
    ingest()
    report = {r["date"].day: tuple(r)[1:] for r in jobs.compact_posts(spark, out).collect()}
    assert report == {2: (5, 5, 1), 3: (5, 5, 1)}
    drop_file(spark, src, "part-9", [*posts[10:], posts[0]])  # one status is delivered again
    ingest()
    got = jobs.read_post_table(spark, out, ["post_id", "spam", "text"]).collect()
    assert sorted(r["post_id"] for r in got) == sorted([*range(12), 0])
    assert all(r["text"] == "#AAPL stocks" for r in got)


def change(seq, op, key, day, text="x", shard="s1"):
    doc = None if op == "d" else f'{{"tweet_id": {key}, "UserID": 1, "Text": "{text}"}}'
    return dict(seq=seq, shard=shard, op=op, doc_key=key, doc=doc, op_at=ts(f"2026-03-{day:02d}T10:00:00"))


# Made-up changes: an insert, an update, deletes, an old entry that arrives late, an insert after a delete.
CHANGES = [change(5, "u", 1, 2, "skipped"), change(11, "u", 1, 2, "one"), change(12, "i", 3, 2), change(13, "d", 2, 3),
           change(14, "d", 9, 3), change(15, "u", 3, 3, "three"), change(10, "u", 3, 4, "late"), change(16, "i", 2, 4, "two"),
           change(17, "d", 1, 5)]


@pytest.fixture(scope="module")
def store(spark):
    docs = spark.createDataFrame([post_doc("a", 1), post_doc("b", 2)], schemas.POST_DOC)
    saved = spark.createDataFrame([dict(shard="s1", seq=9, saved_at=ts("2026-03-01T00:00:00"))], schemas.SYNC_POSITION)
    return docs, saved


def test_six_batches_with_a_restart_equal_one(spark, store):
    docs, saved = store

    def copy(parts, **options):
        src, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="copy-")
        jobs.seed_serving_copy(docs, saved, out, parts=2)
        for k, part in enumerate(parts):
            drop_file(spark, src, f"part-{k}", part, schemas.POST_CHANGE)
            jobs.run(jobs.sync_serving_copy(spark, src, out, f"{out}/ckpt", parts=2, **options))
        written = spark.read.schema("tweet_id long, batch_id long").parquet(f"{out}/changes")
        return sorted(map(tuple, jobs.read_serving_copy(spark, out).collect())), {(r["tweet_id"], r["batch_id"]) for r in written.collect()}

    one, _ = copy([CHANGES])
    many, written = copy([CHANGES[:2], CHANGES[2:3], CHANGES[3:5], CHANGES[5:6], CHANGES[6:7], CHANGES[7:]], fold_every=4)
    assert many == one and [(r[0], r[2]) for r in one] == [(2, "two"), (3, "three")]
    assert written == {(1, 0), (3, 1), (2, 2), (9, 2), (3, 3), (3, 4), (2, 5), (1, 5)}  # a batch writes its own changes only


def test_days_are_reported_and_a_run_goes_on_where_the_last_stopped(spark, store):
    docs, saved = store
    out, feed = tempfile.mkdtemp(prefix="days-"), lambda rows: spark.createDataFrame(rows, schemas.POST_CHANGE)
    jobs.replicate_by_day(docs, feed(CHANGES[:6]), saved, out, parts=2, fold_every=2)
    got = jobs.replicate_by_day(docs, feed(CHANGES * 2), saved, out, parts=2, fold_every=2).orderBy("date").collect()
    assert [(r["date"].day, *tuple(r)[1:]) for r in got] == [
        (2, 2, 1, 1, 0, 3), (3, 3, 0, 1, 1, 2), (4, 2, 1, 0, 0, 3), (5, 1, 0, 0, 1, 2)]
