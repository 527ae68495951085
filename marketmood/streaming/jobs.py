"""Streaming versions of the ingestion, de-duplication, roll-up and replication jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType, StructField, StructType

from marketmood import schemas
from marketmood.functions.text import extract_hashtags, join_tags
from marketmood.functions.time import time_bucket, utc_date
from marketmood.operators import sync as sy
from marketmood.operators.batches import BatchTable
from marketmood.operators.entities import entities_of
from marketmood.operators.features import running_sum
from marketmood.operators.hashtags import BLANK_TAGS
from marketmood.operators.joins import broadcast_if_small, spread
from marketmood.operators.sentiment import Lexicon, score_sentiment
from marketmood.operators.statuses import filter_language, flag_spam, flatten_status, mentions_any, post_spam_rules
from marketmood.operators.tables import path_exists, stored_size, write_partitioned
from marketmood.sources.statuses import FILES_PER_BATCH, file_glob, parse_status_messages, read_status_stream
from marketmood.streaming.sinks import read_batches, write_batch

AVAILABLE_NOW = {"availableNow": True}


# Stored bytes of whole rows that one task groups; in memory they take some twenty times as much.
BYTES_PER_TASK = 16 << 20

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk, not executor heap, unless a provider is set.

    The de-duplication state grows with the number of distinct ids, so it must not live in
    memory.  The provider is recorded in the checkpoint when a query first starts.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _start(spark: SparkSession, writer, checkpoint: str, trigger: dict | None,
           partitions: int | None = None) -> StreamingQuery:
    """Start a query with its shuffle (and state) partitions set to ``partitions``.

    A stream copies the session's settings when it starts, so the count is set only around
    ``start()`` and the session keeps its own value.  It defaults to the cluster's cores; a
    restarted query keeps the count recorded in its checkpoint.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions or spark.sparkContext.defaultParallelism))
    try:
        return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()
    finally:
        spark.conf.set(key, before)


def partitions_for(spark: SparkSession, path: str, files_per_batch: int | None = None) -> int:
    """Partitions for grouping whole rows stored at ``path``: ``BYTES_PER_TASK`` each, and at least the cluster's cores.

    With ``files_per_batch``, only as many files of average size are grouped at a time.
    """
    size, files = stored_size(spark, path)
    if files_per_batch and files > files_per_batch:
        size = size * files_per_batch // files
    return max(spark.sparkContext.defaultParallelism, -(-size // BYTES_PER_TASK))


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query (``availableNow`` stops by itself); its failure is raised here."""
    query.awaitTermination()
    return query


# ----------------------------------------------------------------------------- raw feed


def copy_status_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Read the raw status feed as a stream and append it, exactly once, to a Parquet folder."""
    s = read_status_stream(spark, source)
    return _start(spark, s.writeStream.format("parquet").option("path", out), checkpoint, trigger)


def write_post_stream(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                      time_column: str = "created_at") -> StreamingQuery:
    """Append a stream of posts to a folder partitioned by UTC date of ``time_column``.

    Each micro-batch lands in its own ``batch_id`` partitions with dynamic overwrite, so a
    replayed or restarted batch replaces its rows; a write error fails the batch.
    """
    spark = stream.sparkSession
    dated = stream.withColumn("date", utc_date(time_column))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, out, ["date"])

    return _start(spark, dated.writeStream.foreachBatch(sink), checkpoint, trigger)


def write_status_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Raw statuses streamed into the date-partitioned folder table (see :func:`write_post_stream`)."""
    return write_post_stream(read_status_stream(spark, source), out, checkpoint, trigger)


STATUS_WITH_DATE = StructType(list(schemas.STATUS.fields) + [StructField("date", DateType(), True)])


def read_status_table(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, STATUS_WITH_DATE).drop("batch_id")


def parsed_messages(batch: DataFrame) -> DataFrame:
    """Messages with the columns ``key`` and ``value`` as statuses; only unreadable ones keep their ``value``.

    A readable message's value repeats what its status columns hold, and would more than double
    the size of a batch that is kept for several writes.
    """
    keyed = batch.select(F.col("key").cast("string").alias("message_key"), "value")
    return parse_status_messages(keyed, keep=("message_key", "value")).withColumn("value", F.when(~F.col("valid"), F.col("value")))


def ingest_messages(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Statuses from a message bus into a table, and unreadable messages into a table of rejects.

    ``messages`` is a stream with the columns ``key`` and ``value``, as a message bus delivers them.
    Each batch is parsed once.  Its good rows go to ``<out>/statuses``, and the others go to
    ``<out>/rejects`` with their key and value, so a bad message stops nothing and is not lost.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_messages(batch).persist()
        try:
            write_batch(parsed.filter("NOT valid").select("message_key", "value"), batch_id, f"{out}/rejects", [])
            write_batch(parsed.filter("valid").drop("value", "valid"), batch_id, f"{out}/statuses", [])
        finally:
            parsed.unpersist()

    return _start(messages.sparkSession, messages.writeStream.foreachBatch(sink), checkpoint, trigger)


def read_messages(spark: SparkSession, out: str) -> DataFrame:
    """All messages ingested so far: ``message_key``, ``valid``, and the status columns, null for rejects."""
    schema = StructType([StructField("message_key", StringType()), *schemas.STATUS.fields])
    good = read_batches(spark, f"{out}/statuses", schema).withColumn("valid", F.lit(True))
    bad = read_batches(spark, f"{out}/rejects", schema).withColumn("valid", F.lit(False))
    return good.unionByName(bad).select("message_key", "valid", *schemas.STATUS.names)


# ----------------------------------------------------------------------------- ingestion


def ingest_posts(spark: SparkSession, source: str, terms: list[str], lex: Lexicon | None, out: str,
                 checkpoint: str, trigger: dict | None = None, lexicon: DataFrame | None = None,
                 files_per_batch: int | None = None) -> StreamingQuery:
    """Post ingestion: tracked English statuses -> flat, scored, spam-labelled post table.

    Per micro-batch: the batch is persisted once, counted, skipped when empty, enriched and
    written under ``<out>/posts`` (partitioned by UTC date and batch id), and its row count
    is written to the count log ``<out>/counts``.  Nothing is dropped for being spam.
    A lexicon too large to embed (``lex=None``) is joined per batch from ``lexicon``.
    """
    s = read_status_stream(spark, source, max_files_per_trigger=files_per_batch)
    kept = filter_language(s).filter(mentions_any("text", terms))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            n = batch.count()
            if n == 0:
                return
            flat = flatten_status(spread(batch), lex, lexicon=lexicon)
            posts = flag_spam(post_spam_rules(flat, as_of="ingested_at"))
            write_batch(posts.withColumn("date", utc_date("created_at")), batch_id, f"{out}/posts", ["date"])
            log = batch.sparkSession.createDataFrame([(batch_id, n)], "batch_id long, n long")
            write_partitioned(log, f"{out}/counts", ["batch_id"])
        finally:
            batch.unpersist()

    return _start(spark, kept.writeStream.foreachBatch(sink), checkpoint, trigger)


# Post ingestion run as a pipeline; pass ``trigger={"processingTime": "2 seconds"}`` to run live.
run_post_pipeline = ingest_posts


def post_table_schema(spark: SparkSession) -> StructType:
    """Schema of the ingested post table (flat record, spam, date and batch id)."""
    empty = spark.createDataFrame([], schemas.STATUS)
    flat = flag_spam(post_spam_rules(flatten_status(empty, Lexicon({}, frozenset())), as_of="ingested_at"))
    dated = flat.withColumn("date", utc_date("created_at")).withColumn("batch_id", F.lit(0).cast("bigint"))
    return dated.schema


def post_table(spark: SparkSession, out: str) -> BatchTable:
    """The ingested post table, with its streamed and its merged files."""
    return BatchTable(spark, f"{out}/posts", post_table_schema(spark), "date")


def read_post_table(spark: SparkSession, out: str, columns: list[str]) -> DataFrame:
    """The ingested post table; empty (with its schema) when no batch kept a row."""
    return post_table(spark, out).read().select(*columns)


def compact_posts(spark: SparkSession, out: str, posts_per_file: int = 1_000_000) -> DataFrame:
    """Merge the small files that ingestion left in the post table, one date at a time.

    Covers the batches in the count log: each was complete before its count was written, so this
    can run beside the stream.  Returns rows ``(date, n_posts, files_before, files_after)``.
    """
    posts = post_table(spark, out)
    before = posts.files().withColumnRenamed("files", "files_before").checkpoint()
    last = read_counts(spark, out).agg(F.max("batch_id")).first()[0]
    if last is not None:
        posts.fold(last, posts_per_file)
    sizes = posts.read().groupBy("date").agg(F.count("*").alias("n_posts"))
    after = posts.files().withColumnRenamed("files", "files_after")
    return sizes.join(before, "date").join(after, "date").select("date", "n_posts", "files_before", "files_after")


def running_total(spark: SparkSession, out: str) -> DataFrame:
    """Per-batch counts and the running total of the ingestion count log."""
    return read_counts(spark, out)


def read_counts(spark: SparkSession, out: str) -> DataFrame:
    """Count log with a running total; survives restarts because it is a table."""
    if not path_exists(spark, f"{out}/counts"):
        return spark.createDataFrame([], "batch_id long, n long, running_total long")
    log = spark.read.schema("n long, batch_id long").parquet(f"{out}/counts")
    # One row per micro-batch; blocked so a long-lived stream's log never lands in one task.
    return running_sum(log, "batch_id", "n", "running_total").select("batch_id", "n", "running_total")


# ----------------------------------------------------------------------------- dedupe


def _changelog(out: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, out, [])

    return sink



def dedupe_status_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                         trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    """One row per status id: the delivery with the smallest ``received_at``.

    A streaming aggregation keeps ``min_by(row, received_at)`` per id in the state store (no
    watermark, so no id is dropped however late), independent of arrival order.  Each batch
    appends the ids it touched, with their current first delivery, to a changelog; reading it
    back keeps the last entry per id (:func:`read_first_arrivals`), so an id is never
    returned twice, also across restarts.  All of it runs in the JVM.

    ``partitions`` sets the state partitions on first start.  By default they suit the files that
    wait in ``source`` then, so that the memory of a task does not grow with them.
    """
    use_disk_state(spark)
    partitions = partitions or partitions_for(spark, source, FILES_PER_BATCH)
    s = read_status_stream(spark, source)
    firsts = s.groupBy("id").agg(F.min_by(F.struct(*s.columns), F.col("received_at")).alias("row"))
    rows = firsts.select("row.*")
    return _start(spark, rows.writeStream.outputMode("update").foreachBatch(_changelog(out)), checkpoint, trigger,
                  partitions)


def read_first_arrivals(spark: SparkSession, out: str) -> DataFrame:
    """The de-duplicated statuses: the last changelog entry of every id."""
    # A batch holds an id once, so there is little to combine before the shuffle.
    log = read_batches(spark, out, schemas.STATUS).repartition(partitions_for(spark, out), "id")
    best = log.groupBy("id").agg(F.max_by(F.struct(*[c for c in schemas.STATUS.fieldNames()]), "batch_id").alias("r"))
    return best.select("r.*")


# ----------------------------------------------------------------------------- roll-ups


def _live_posts(spark: SparkSession, source: str, terms: list[str], minutes: int, lateness_minutes: int,
                files_per_batch: int | None = None):
    s = read_status_stream(spark, source, max_files_per_trigger=files_per_batch)
    kept = filter_language(s).filter(mentions_any("text", terms))
    bucket = time_bucket("created_at", minutes)
    on_time = F.col("received_at") < F.col("bucket") + F.expr(f"INTERVAL {lateness_minutes} MINUTES")
    return kept.withColumn("bucket", bucket).filter(on_time)


def stream_tag_counts(spark: SparkSession, source: str, terms: list[str], out: str, checkpoint: str,
                      minutes: int = 30, lateness_minutes: int = 90, trigger: dict | None = None,
                      files_per_batch: int | None = None, partitions: int | None = None) -> StreamingQuery:
    """Hashtag occurrences per bucket on the live stream, counting deliveries that arrive
    within ``lateness_minutes`` of their bucket's start.

    The watermark (lateness plus an hour of slack) bounds the aggregation state; updated
    counts are appended per batch to a changelog, read back as the last value per key.
    ``partitions`` sets the state partitions on first start (default: cluster cores).
    """
    use_disk_state(spark)
    live = _live_posts(spark, source, terms, minutes, lateness_minutes, files_per_batch)
    tags = live.select("bucket", F.explode(extract_hashtags("text")).alias("tag"))
    tags = tags.withColumn("tag", F.lower("tag")).filter(~F.col("tag").isin(*BLANK_TAGS))
    counts = (
        tags.withWatermark("bucket", f"{lateness_minutes + 60} minutes")
        .groupBy("tag", "bucket")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _start(spark, counts.writeStream.outputMode("update").foreachBatch(_changelog(out)), checkpoint, trigger,
                  partitions)


def stream_entity_sentiment(spark: SparkSession, source: str, terms: list[str], aliases: dict[str, list[str]],
                            lex: Lexicon, out: str, checkpoint: str, minutes: int = 30,
                            lateness_minutes: int = 90, trigger: dict | None = None,
                            partitions: int | None = None) -> StreamingQuery:
    """Company sentiment per bucket on the live stream, with the same lateness limit.

    ``partitions`` sets the state partitions on first start (default: cluster cores).
    """
    use_disk_state(spark)
    live = _live_posts(spark, source, terms, minutes, lateness_minutes)
    tagged = live.select(
        "bucket",
        F.explode(entities_of(join_tags(extract_hashtags("text")), aliases)).alias("entity"),
        score_sentiment("text", lex).alias("sentiment"),
    )
    agg = (
        tagged.withWatermark("bucket", f"{lateness_minutes + 60} minutes")
        .groupBy("entity", "bucket")
        .agg(
            F.sum("sentiment").alias("sum_sentiment"),
            F.count("sentiment").alias("n"),
            F.count(F.lit(1)).alias("n_posts"),
        )
    )
    return _start(spark, agg.writeStream.outputMode("update").foreachBatch(_changelog(out)), checkpoint, trigger,
                  partitions)


# ----------------------------------------------------------------------------- replication

POSITIONS = "shard string, seq long, batch_id long"


def _part(col: str, parts: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(parts)).cast("int")


def serving_copy(spark: SparkSession, out: str) -> BatchTable:
    """The serving copy: merged posts and the changes after them, seen as one row per post."""

    def newest(copy: DataFrame, changes: DataFrame) -> DataFrame:
        carried = ["part", "batch_id"]
        return sy.apply_changes(copy, sy.latest_rows(changes, carried), carried)

    return BatchTable(spark, f"{out}/changes", schemas.SERVING_COPY, "part", newest)


def seed_serving_copy(docs: DataFrame, positions: DataFrame, out: str, parts: int = 64) -> None:
    """Seed the serving copy from stored documents and the saved per-shard positions."""
    copy = sy.initial_copy(docs).withColumns({"part": _part("tweet_id", parts), "batch_id": F.lit(-1).cast("bigint")})
    serving_copy(docs.sparkSession, out).start(copy)
    saved = positions.select("shard", "seq").withColumn("batch_id", F.lit(-1).cast("bigint"))
    write_partitioned(saved, f"{out}/positions", ["batch_id"])


def current_positions(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(POSITIONS).parquet(f"{out}/positions").select("shard", "seq")


def write_changes(latest: DataFrame, batch_id: int, out: str, parts: int) -> None:
    """Add net changes per post to the serving copy as one batch."""
    rows = sy.change_rows(latest).withColumn("part", _part("tweet_id", parts))
    write_batch(rows.repartition("part"), batch_id, f"{out}/changes", ["part"])


def sync_serving_copy(spark: SparkSession, changes_path: str, out: str, checkpoint: str, parts: int = 64,
                      trigger: dict | None = None, fold_every: int = 100,
                      files_per_batch: int | None = None) -> StreamingQuery:
    """Replication: apply the change feed, read as a stream, to the serving copy.

    Per micro-batch: entries at or before the position their shard was seeded with are skipped
    (not those of later batches: an entry may arrive after a newer one of its shard); the net
    change per key is written as a batch of its own, and readers merge it with the copy; then
    the new positions are saved.  Every ``fold_every`` batches, the changes so far are folded
    into the copy.  A replayed batch or a restart changes nothing already applied.
    """
    feed = (spark.readStream.schema(schemas.POST_CHANGE).option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)
            .parquet(file_glob(changes_path, spark)))

    def sink(batch: DataFrame, batch_id: int) -> None:
        ss = batch.sparkSession
        positions = current_positions(ss, out)
        seeded = ss.read.schema(POSITIONS).parquet(f"{out}/positions").filter("batch_id = -1")
        write_changes(sy.latest_changes(sy.unapplied(batch, seeded.select("shard", "seq"))), batch_id, out, parts)
        if (batch_id + 1) % fold_every == 0:
            serving_copy(ss, out).fold(batch_id)
        new_pos = sy.resume_positions(batch, positions).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        write_partitioned(new_pos, f"{out}/positions", ["batch_id"])

    return _start(spark, feed.writeStream.foreachBatch(sink), checkpoint, trigger,
                  partitions_for(spark, changes_path, files_per_batch or FILES_PER_BATCH))


def read_serving_copy(spark: SparkSession, out: str) -> DataFrame:
    """The posts of the serving copy, one row each, with all changes applied so far."""
    copy = serving_copy(spark, out).read().filter(~F.col("deleted"))
    return copy.select("tweet_id", "user_id", "text", "sentiment", "status_created_at", "seq")


def replicate_by_day(docs: DataFrame, changes: DataFrame, positions: DataFrame, out: str, parts: int = 16,
                     fold_every: int = 7) -> DataFrame:
    """Replication in daily batches, with a report of what each day did to the serving copy.

    Each UTC day of ``changes`` writes its own changes only, and every ``fold_every`` days they
    are folded into the copy.  Days in the report are skipped, so a run goes on where the last
    one stopped.  Returns rows ``(date, written, added, replaced, removed, n_posts)``: posts with
    an entry that day, posts that appeared, got another state and went, and posts afterwards.
    """
    spark, log = docs.sparkSession, f"{out}/days"
    if not path_exists(spark, log):
        seed_serving_copy(docs, positions, out, parts)
        seeded = serving_copy(spark, out).read().agg(F.count("*").alias("n_posts"))
        write_partitioned(seeded.selectExpr("date'1970-01-01' AS date", "0L AS written", "0L AS added", "0L AS replaced",
                                            "0L AS removed", "n_posts", "-1L AS batch_id"), log, ["batch_id"])
    days = spark.read.schema("date date, written long, added long, replaced long, removed long, n_posts long, batch_id long").parquet(log)
    last = days.orderBy(F.desc("batch_id")).first()
    batch_id, n_posts = last["batch_id"], last["n_posts"]
    live = sy.unapplied(changes, positions).filter("op <> 'n' AND doc_key IS NOT NULL").withColumn("date", utc_date("op_at"))
    todo = live.filter(F.col("date") > last["date"]).select("date").distinct().orderBy("date").collect()
    for day in (r["date"] for r in todo):
        batch_id += 1
        # The bounds on the time itself let the scan skip other days' row groups.
        begins = F.to_timestamp(F.lit(f"{day} 00:00:00"))
        entries = live.filter((F.col("op_at") >= begins) & (F.col("op_at") < begins + F.expr("INTERVAL 1 DAY")))
        newest = sy.latest_changes(entries).persist()
        # Only the posts that changed are looked up in the copy.
        changed = broadcast_if_small(newest.select(F.col("doc_key").alias("tweet_id")))
        before = serving_copy(spark, out).read(lambda rows: rows.join(changed, "tweet_id", "left_semi")).select(
            F.col("tweet_id").alias("doc_key"), F.col("seq").alias("old_seq"), F.col("shard").alias("old_shard"), "deleted")
        both = newest.join(before, "doc_key", "left")
        wins = F.col("old_seq").isNull() | (F.struct("seq", "shard") > F.struct("old_seq", "old_shard"))
        was, stays = F.coalesce(~F.col("deleted"), F.lit(False)), F.col("op") != "d"
        n = both.agg(F.count("*").alias("written"), F.count_if(wins & ~was & stays).alias("added"),
                     F.count_if(wins & was & stays).alias("replaced"), F.count_if(wins & was & ~stays).alias("removed")).first()
        write_changes(newest, batch_id, out, parts)
        newest.unpersist()
        if (batch_id + 1) % fold_every == 0:
            serving_copy(spark, out).fold(batch_id)
        n_posts += n["added"] - n["removed"]
        row = spark.createDataFrame([(day, *n, n_posts, batch_id)], days.schema)
        write_partitioned(row, log, ["batch_id"])
    spark.catalog.refreshByPath(log)
    return spark.read.schema(days.schema).parquet(log).filter("batch_id >= 0").drop("batch_id")
