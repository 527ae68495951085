"""Streams equal batch, survive restarts without repeats or loss, and replays change nothing."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from marketmood import schemas
from marketmood.operators.sentiment import Lexicon
from marketmood.operators.statuses import flag_spam, flatten_status, post_spam_rules, track_terms
from marketmood.streaming import jobs
from marketmood.streaming.sinks import latest_per_key, write_batch
from tests.helpers import LEXICON, status

TERMS = track_terms(["AAPL", "stocks", "fed"])


def lex():
    return Lexicon({w: v for w, v, _ in LEXICON}, frozenset(w for w, _, n in LEXICON if n))


def drop_file(spark, folder, name, rows, schema=schemas.STATUS):
    """Write rows as one Parquet file directly inside the watched folder."""
    staging = tempfile.mkdtemp(prefix="staging-")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(staging + "/x")
    part = glob.glob(staging + "/x/part-*.parquet")[0]
    shutil.copy(part, os.path.join(folder, f"{name}.parquet"))


# The statuses below are made up for the tests.
def statuses_a():
    return [status(1, "I love #AAPL stocks. Great!", created="2026-03-02T15:00:00", received="2026-03-02T15:00:05"),
            status(2, "Nothing to see here", created="2026-03-02T15:01:00"),
            status(3, "Fed day #stocks #stocks", created="2026-03-02T15:02:00", lang="de"),
            status(4, "RT and follow #fed for news", created="2026-03-02T15:03:00", statuses=3)]


def statuses_b():
    return [status(1, "I love #AAPL stocks. Great!", created="2026-03-02T15:00:00", received="2026-03-02T15:09:00"),
            status(5, "Weak #AAPL not good", created="2026-03-02T15:40:00", received="2026-03-02T15:41:00"),
            status(6, "late #aapl stocks news", created="2026-03-02T12:00:00", received="2026-03-02T15:42:00")]


def test_ingestion_restart_neither_repeats_nor_loses(spark):
    src, base = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="ingest-")
    out, ckpt = f"{base}/out", f"{base}/ckpt"
    drop_file(spark, src, "part-a", statuses_a())
    jobs.run(jobs.ingest_posts(spark, src, TERMS, lex(), out, ckpt))
    drop_file(spark, src, "part-b", statuses_b())
    jobs.run(jobs.ingest_posts(spark, src, TERMS, lex(), out, ckpt))
    jobs.run(jobs.ingest_posts(spark, src, TERMS, lex(), out, ckpt))
    posts = spark.read.parquet(f"{out}/posts")
    assert sorted(r["post_id"] for r in posts.collect()) == [1, 1, 4, 5, 6]
    counts = jobs.read_counts(spark, out).orderBy("batch_id").collect()
    assert [(r["batch_id"], r["n"], r["running_total"]) for r in counts] == [(0, 2, 2), (1, 3, 5)]
    batch = spark.read.schema(schemas.STATUS).parquet(src)
    kept = batch.filter("lang = 'en'")
    expected = flag_spam(post_spam_rules(flatten_status(kept, lex())))
    cols = [c for c in expected.columns]
    got = posts.select(*cols)
    assert got.exceptAll(expected.filter("post_id != 2")).count() == 0
    spam = {r["post_id"]: r["spam"] for r in posts.collect()}
    assert spam[4] is True


def test_replayed_batch_replaces_its_rows(spark):
    path = tempfile.mkdtemp(prefix="replay-") + "/t"
    df = spark.createDataFrame([(1, "2026-03-02"), (2, "2026-03-03")], "id long, day string")
    write_batch(df, 7, path, ["day"])
    write_batch(df, 7, path, ["day"])
    write_batch(df.limit(1), 8, path, ["day"])
    assert spark.read.parquet(path).count() == 3


def test_dedupe_keeps_first_arrival_across_restart(spark):
    src, base = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="dedupe-")
    drop_file(spark, src, "part-a", statuses_a())
    jobs.run(jobs.dedupe_status_stream(spark, src, f"{base}/out", f"{base}/ckpt"))
    drop_file(spark, src, "part-b", statuses_b())
    jobs.run(jobs.dedupe_status_stream(spark, src, f"{base}/out", f"{base}/ckpt"))
    rows = jobs.read_first_arrivals(spark, f"{base}/out").collect()
    assert sorted(r["id"] for r in rows) == [1, 2, 3, 4, 5, 6]
    first = [r for r in rows if r["id"] == 1][0]
    assert first["received_at"].minute == 0 and first["user"]["statuses"] == 500


def test_stream_tag_counts_apply_the_lateness_limit(spark):
    src, base = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="tags-")
    drop_file(spark, src, "part-a", statuses_a())
    drop_file(spark, src, "part-b", statuses_b())
    jobs.run(jobs.stream_tag_counts(spark, src, TERMS, f"{base}/out", f"{base}/ckpt"))
    changes = spark.read.schema("tag string, bucket timestamp, n long, batch_id long").parquet(f"{base}/out")
    got = {(r["tag"], r["bucket"].strftime("%H:%M")): r["n"] for r in latest_per_key(changes, ["tag", "bucket"], ["n"]).collect()}
    assert got == {("#aapl", "15:00"): 2, ("#fed", "15:00"): 1, ("#aapl", "15:30"): 1}


def test_sync_applies_feed_once_across_restart(spark):
    from tests.helpers import post_doc

    base = tempfile.mkdtemp(prefix="sync-")
    docs = spark.createDataFrame([post_doc("d1", 10, text="old"), post_doc("d2", 20, text="keep")], schemas.POST_DOC)
    positions = spark.createDataFrame([("s1", 100, None)], schemas.SYNC_POSITION)
    jobs.seed_serving_copy(docs, positions, base, parts=4)
    feed_dir = tempfile.mkdtemp(prefix="feed-")
    # Made-up change documents; "x" is a deliberately unparseable time.
    doc = '{"tweet_id":%d,"UserID":1,"Text":"%s","Sentiment":"2.0","StatusCreatedAt":"x"}'
    first = [(101, "s1", "u", 10, doc % (10, "new"), None), (90, "s1", "d", 20, None, None),
             (5, "s2", "i", 30, doc % (30, "ins"), None), (6, "s2", "n", None, None, None)]
    drop_file(spark, feed_dir, "a", first, schemas.POST_CHANGE)
    jobs.run(jobs.sync_serving_copy(spark, feed_dir, base, base + "/ckpt", parts=4))
    second = [(7, "s2", "d", 30, None, None), (3, "s2", "u", 10, doc % (10, "older"), None)]
    drop_file(spark, feed_dir, "b", second + first, schemas.POST_CHANGE)
    jobs.run(jobs.sync_serving_copy(spark, feed_dir, base, base + "/ckpt", parts=4))
    got = {r["tweet_id"]: (r["text"], r["seq"]) for r in jobs.read_serving_copy(spark, base).collect()}
    assert got == {10: ("new", 101), 20: ("keep", None)}
    pos = {r["shard"]: r["seq"] for r in jobs.current_positions(spark, base).groupBy("shard").max("seq")
           .withColumnRenamed("max(seq)", "seq").collect()}
    assert pos == {"s1": 101, "s2": 7}


def test_failed_write_fails_the_batch_and_is_retried(spark):
    import pytest
    from pyspark.errors import StreamingQueryException

    src, base = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="fail-")
    drop_file(spark, src, "part-a", statuses_a())
    blocked = f"{base}/out"
    with open(blocked, "w") as fh:  # a file where the output folder should be
        fh.write("x")
    with pytest.raises(StreamingQueryException):
        jobs.run(jobs.write_status_stream(spark, src, blocked + "/t", f"{base}/ckpt"))
    os.remove(blocked)
    jobs.run(jobs.write_status_stream(spark, src, blocked + "/t", f"{base}/ckpt"))
    assert sorted(r["id"] for r in jobs.read_status_table(spark, blocked + "/t").collect()) == [1, 2, 3, 4]


def test_tag_counts_over_several_batches_equal_one_batch(spark):
    src = tempfile.mkdtemp(prefix="src-")
    rows = [status(10 + i, f"#AAPL stocks {i}", created=f"2026-03-02T{10 + i // 4:02d}:{(i * 7) % 60:02d}:00",
                   received=f"2026-03-02T{10 + i // 4:02d}:{(i * 7) % 60:02d}:30") for i in range(24)]
    rows.append(status(99, "#aapl stocks late", created="2026-03-02T10:05:00", received="2026-03-02T15:00:00"))
    for k in range(5):
        drop_file(spark, src, f"part-{k}", rows[k * 5:(k + 1) * 5])

    def run(files_per_batch):
        base = tempfile.mkdtemp(prefix="tags-")
        jobs.run(jobs.stream_tag_counts(spark, src, TERMS, f"{base}/out", f"{base}/ckpt", files_per_batch=files_per_batch))
        ch = spark.read.schema("tag string, bucket timestamp, n long, batch_id long").parquet(f"{base}/out")
        return ch, {(r["tag"], r["bucket"]): r["n"] for r in latest_per_key(ch, ["tag", "bucket"], ["n"]).collect()}

    changes, many = run(1)
    _, one = run(None)
    assert changes.select("batch_id").distinct().count() > 1
    assert many == one
    assert sum(one.values()) == 24


def test_ingestion_with_nothing_kept_reads_back_empty(spark):
    src, base = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="empty-")
    drop_file(spark, src, "part-a", [status(1, "nothing tracked here", lang="en"), status(2, "#AAPL", lang="de")])
    jobs.run(jobs.ingest_posts(spark, src, TERMS, lex(), f"{base}/out", f"{base}/ckpt"))
    assert jobs.read_post_table(spark, f"{base}/out", ["post_id", "spam"]).count() == 0
    assert jobs.read_counts(spark, f"{base}/out").count() == 0


def test_tag_counts_do_not_depend_on_state_partitions(spark):
    src = tempfile.mkdtemp(prefix="src-")
    drop_file(spark, src, "a", statuses_a())
    drop_file(spark, src, "b", statuses_b())

    def counts(partitions):
        base = tempfile.mkdtemp(prefix="tags-")
        jobs.run(jobs.stream_tag_counts(spark, src, TERMS, f"{base}/out", f"{base}/ckpt", partitions=partitions))
        ch = spark.read.schema("tag string, bucket timestamp, n long, batch_id long").parquet(f"{base}/out")
        return {(r["tag"], r["bucket"]): r["n"] for r in latest_per_key(ch, ["tag", "bucket"], ["n"]).collect()}

    one, several = counts(1), counts(5)
    assert one == several and one


def test_bad_messages_are_kept_apart_and_a_restart_repeats_none(spark):
    src, base = tempfile.mkdtemp(prefix="bus-"), tempfile.mkdtemp(prefix="bus-out-")
    schema, good = "key binary, value binary", b'{"id": %d, "text": "a \xf0\x9f\x93\x88 b", "geo": {"latitude": 1.5}, "extra": 1}'
    # Made-up messages: two good ones, a redelivery, cut off JSON, a list, a wrong type, bytes that are no text, and nothing.
    bad = [b'{"id": 3', b"[1]", b'{"id": "x"}', b"\xff\xfe", b"", None]
    read = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    drop_file(spark, src, "a", [(b"1", good % 1), *((b"k", v) for v in bad)], schema)
    jobs.run(jobs.ingest_messages(read(), f"{base}/out", f"{base}/ckpt"))
    drop_file(spark, src, "b", [(b"1", good % 1), (None, good % 2)], schema)
    for _ in range(2):
        jobs.run(jobs.ingest_messages(read(), f"{base}/out", f"{base}/ckpt"))
    rows = jobs.read_messages(spark, f"{base}/out").collect()
    assert sorted((r["message_key"] or "", r["id"], r["text"]) for r in rows if r["valid"]) == [
        ("", 2, "a \U0001f4c8 b"), ("1", 1, "a \U0001f4c8 b"), ("1", 1, "a \U0001f4c8 b")]
    assert sum(not r["valid"] and r["id"] is None and r["message_key"] == "k" for r in rows) == len(bad) == len(rows) - 3
    rejects = spark.read.parquet(f"{base}/out/rejects").select("value").collect()
    assert sorted(bytes(r["value"] or b"") for r in rejects) == sorted(v or b"" for v in bad)


def test_only_unreadable_messages_keep_their_value(spark):
    # Made-up messages: a good one, and one cut off.
    batch = spark.createDataFrame([(b"1", b'{"id": 1, "text": "a"}'), (b"2", b'{"id": 2')], "key binary, value binary")
    rows = {r["message_key"]: r for r in jobs.parsed_messages(batch).collect()}
    assert (rows["1"]["valid"], rows["1"]["text"], rows["1"]["value"]) == (True, "a", None)
    assert (rows["2"]["valid"], rows["2"]["text"], bytes(rows["2"]["value"])) == (False, None, b'{"id": 2')


def test_dedupe_spreads_a_larger_backlog_over_more_partitions(spark, monkeypatch):
    src, base = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="dedupe-")
    drop_file(spark, src, "part-a", statuses_a())
    drop_file(spark, src, "part-b", statuses_b())
    size = sum(os.path.getsize(f) for f in glob.glob(f"{src}/*.parquet"))
    monkeypatch.setattr(jobs, "BYTES_PER_TASK", size // 12 + 1)
    jobs.run(jobs.dedupe_status_stream(spark, src, f"{base}/out", f"{base}/ckpt"))
    assert len(glob.glob(f"{base}/ckpt/state/0/[0-9]*")) == 12
    rows = jobs.read_first_arrivals(spark, f"{base}/out")
    assert rows.rdd.getNumPartitions() >= 12
    assert sorted(r["id"] for r in rows.collect()) == [1, 2, 3, 4, 5, 6]
