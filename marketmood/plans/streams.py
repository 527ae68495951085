"""Streaming jobs run over the raw status feed and the change feed until the input is drained.

Each function starts its stream with an ``availableNow`` trigger in a fresh output and
checkpoint folder, waits for it, and returns the written table read back.  In production the
same ``marketmood.streaming.jobs`` functions run with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood import schemas
from marketmood.operators.entities import alias_table
from marketmood.operators.sentiment import Lexicon
from marketmood.operators.statuses import track_terms
from marketmood.plans.common import sentences_sql, table, utf16_len_sql
from marketmood.plans.statuses import SPAM_RULES_CTE, _TRACKED
from marketmood.session import fresh_dir, table_path, use_utc
from marketmood.sources.statuses import FILES_PER_BATCH
from marketmood.streaming import jobs
from marketmood.streaming.sinks import latest_per_key

POST_OUTPUT = [
    "post_id", "user_id", "ingested_at", "lang", "description", "screen_name", "friends", "favourites",
    "followers", "follower_ratio", "latitude", "longitude", "user_lang", "location", "verified", "user_name",
    "statuses", "user_created_at", "text", "text_length", "hashtags", "created_at", "sentiment", "spam",
]
STATUS_COLUMNS = [f.name for f in schemas.STATUS.fields]
# Hash partitions of the serving copy; size so that one partition is a few hundred MB.
COPY_PARTS = 4


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def status_stream_read(spark: SparkSession, root: str) -> DataFrame:
    """The raw status feed read as a checkpointed stream with its declared nested schema."""
    use_utc(spark)
    out, ckpt = _dirs(spark, "status_stream")
    jobs.run(jobs.copy_status_stream(spark, table_path(root, "statuses"), out, ckpt))
    return spark.read.schema(schemas.STATUS).parquet(out)


STATUS_STREAM_READ_SQL = "SELECT * FROM statuses"


def status_bus_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Status messages in ``source``, files with the columns ``key`` and ``value``, read as a stream and parsed.

    Returns all messages, the unreadable ones with ``valid`` false.
    """
    use_utc(spark)
    out, ckpt = _dirs(spark, "status_bus")
    messages = spark.readStream.schema("key binary, value binary").option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(source)
    jobs.run(jobs.ingest_messages(messages, out, ckpt))
    return jobs.read_messages(spark, out)


def post_stream_write(spark: SparkSession, root: str) -> DataFrame:
    """Statuses streamed into a date-partitioned folder where replays never duplicate rows."""
    use_utc(spark)
    out, ckpt = _dirs(spark, "status_table")
    jobs.run(jobs.write_status_stream(spark, table_path(root, "statuses"), out, ckpt))
    return jobs.read_status_table(spark, out).select(*STATUS_COLUMNS, "date")


POST_STREAM_WRITE_SQL = """
SELECT *, CAST(to_timestamp(floor(epoch(created_at) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS date
FROM statuses"""


def ingestion(spark: SparkSession, root: str, source: str, base: str | None = None) -> tuple[str, Callable[..., None]]:
    """The folder of ingested posts under ``base``, and a function that ingests what ``source`` has got since.

    Without ``base``, the posts go to a new folder.
    """
    use_utc(spark)
    terms = track_terms(table(spark, root, "track_terms"))
    lexicon = table(spark, root, "sentiment_lexicon")
    try:
        lex = Lexicon.from_table(lexicon)
    except ValueError:
        lex = None
    out, ckpt = (f"{base}/out", f"{base}/checkpoint") if base else _dirs(spark, "post_ingest")

    def ingest(files_per_batch: int | None = None) -> None:
        jobs.run(jobs.ingest_posts(spark, source, terms, lex, out, ckpt, lexicon=lexicon, files_per_batch=files_per_batch))

    return out, ingest


def _ingest(spark: SparkSession, root: str) -> str:
    out, ingest = ingestion(spark, root, table_path(root, "statuses"))
    ingest()
    return out


def post_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Post ingestion job: tracked English statuses, flattened, scored and spam-labelled."""
    return jobs.read_post_table(spark, _ingest(spark, root), POST_OUTPUT)


_SCORED_STATUS_CTE = sentences_sql("statuses", "struct_pack(id := id, r := received_at)", "text")

POST_STREAM_INGEST_SQL = "WITH" + _SCORED_STATUS_CTE + "," + SPAM_RULES_CTE + f""",
scores AS (SELECT DISTINCT k, score FROM doc_score)
SELECT s.id AS post_id, s."user".id AS user_id, s.received_at AS ingested_at, s.lang,
       s."user".description AS description, s."user".screen_name AS screen_name,
       s."user".friends AS friends, s."user".favourites AS favourites, s."user".followers AS followers,
       CASE WHEN s."user".friends <> 0 THEN CAST(s."user".followers AS DOUBLE) / s."user".friends END AS follower_ratio,
       s.geo.latitude AS latitude, s.geo.longitude AS longitude, s."user".lang AS user_lang,
       s."user".location AS location, s."user".verified AS verified, s."user".name AS user_name,
       s."user".statuses AS statuses, s."user".created_at AS user_created_at, s.text,
       CAST({utf16_len_sql('s.text')} AS BIGINT) AS text_length,
       list_filter(string_split(s.text, ' '), lambda t: starts_with(t, '#')) AS hashtags,
       s.created_at, d.score AS sentiment, s.failed > 0 AS spam
FROM flagged s LEFT JOIN scores d ON d.k = struct_pack(id := s.id, r := s.received_at)
WHERE s.lang = 'en' AND {_TRACKED.replace('text', 's.text')}"""


def compacted_post_table(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Ingest the status files in ``source`` one micro-batch each, merge the post table's files, go on ingesting.

    Returns rows ``(date, n_posts, files_before, files_after)``.
    """
    out, ingest = ingestion(spark, root, source)
    ingest(files_per_batch=1)
    report = jobs.compact_posts(spark, out).checkpoint()
    ingest(files_per_batch=1)
    return report


POSTS_PER_DATE_SQL = f"""
SELECT CAST(to_timestamp(floor(epoch(created_at) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS n_posts
FROM statuses WHERE lang = 'en' AND {_TRACKED} GROUP BY ALL"""


def post_stream_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch row counts of the ingestion stream, with a restart-proof running total."""
    return jobs.read_counts(spark, _ingest(spark, root))


def status_dedupe_stream(spark: SparkSession, root: str) -> DataFrame:
    """Redelivered statuses collapsed to their first arrival, with dedupe state kept across restarts."""
    use_utc(spark)
    out, ckpt = _dirs(spark, "status_dedupe")
    jobs.run(jobs.dedupe_status_stream(spark, table_path(root, "statuses"), out, ckpt))
    return jobs.read_first_arrivals(spark, out)


STATUS_DEDUPE_STREAM_SQL = """
SELECT UNNEST(arg_min(s, s.received_at)) FROM statuses s GROUP BY s.id"""


def stream_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hashtag occurrences per 30-minute bucket on the live stream, 90-minute lateness limit."""
    use_utc(spark)
    terms = track_terms(table(spark, root, "track_terms"))
    out, ckpt = _dirs(spark, "stream_tags")
    jobs.run(jobs.stream_tag_counts(spark, table_path(root, "statuses"), terms, out, ckpt))
    changes = spark.read.schema("tag string, bucket timestamp, n long, batch_id long").parquet(out)
    return latest_per_key(changes, ["tag", "bucket"], ["n"])


_ON_TIME = """lang = 'en' AND {tracked}
  AND received_at < to_timestamp(floor(epoch(created_at) / 1800) * 1800) + INTERVAL 90 MINUTES"""

STREAM_HASHTAG_COUNTS_SQL = f"""
WITH kept AS (SELECT * FROM statuses WHERE {_ON_TIME.format(tracked=_TRACKED)}),
occ AS (SELECT to_timestamp(floor(epoch(created_at) / 1800) * 1800) AS bucket,
               lower(unnest(list_filter(string_split(text, ' '), lambda t: starts_with(t, '#')))) AS tag FROM kept)
SELECT tag, bucket, count(*) AS n FROM occ WHERE tag NOT IN ('', '#') GROUP BY ALL"""


def stream_entity_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Company sentiment per 30-minute bucket on the live stream, 90-minute lateness limit."""
    use_utc(spark)
    terms = track_terms(table(spark, root, "track_terms"))
    aliases = alias_table(table(spark, root, "company_aliases"))
    lex = Lexicon.from_table(table(spark, root, "sentiment_lexicon"))
    out, ckpt = _dirs(spark, "stream_entities")
    jobs.run(jobs.stream_entity_sentiment(spark, table_path(root, "statuses"), terms, aliases, lex, out, ckpt))
    changes = spark.read.schema(
        "entity string, bucket timestamp, sum_sentiment double, n long, n_posts long, batch_id long"
    ).parquet(out)
    last = latest_per_key(changes, ["entity", "bucket"], ["sum_sentiment", "n", "n_posts"])
    return last.select(
        "entity", "bucket", F.when(F.col("n") > 0, F.col("sum_sentiment") / F.col("n")).alias("mean_sentiment"),
        "n", "n_posts",
    )


STREAM_ENTITY_SENTIMENT_SQL = "WITH" + _SCORED_STATUS_CTE + f""",
scores AS (SELECT DISTINCT k, score FROM doc_score),
aliases AS (SELECT DISTINCT entity, lower(alias) AS alias FROM company_aliases),
kept AS (
  SELECT s.*, d.score AS sentiment, row_number() OVER () AS rid,
         lower(array_to_string(list_filter(string_split(s.text, ' '), lambda t: starts_with(t, '#')), ' ')) AS tags
  FROM statuses s LEFT JOIN scores d ON d.k = struct_pack(id := s.id, r := s.received_at)
  WHERE {_ON_TIME.format(tracked=_TRACKED)}
),
hits AS (
  SELECT DISTINCT k.rid, a.entity, to_timestamp(floor(epoch(k.created_at) / 1800) * 1800) AS bucket,
         k.sentiment
  FROM kept k JOIN aliases a ON contains(k.tags, a.alias)
)
SELECT entity, bucket, avg(sentiment) AS mean_sentiment, count(sentiment) AS n, count(*) AS n_posts
FROM hits GROUP BY ALL"""


def serving_copy_sync(spark: SparkSession, root: str) -> DataFrame:
    """Replication job: stream the change feed into the serving copy seeded from stored posts."""
    use_utc(spark)
    out, ckpt = _dirs(spark, "serving_copy")
    parts = COPY_PARTS
    jobs.seed_serving_copy(table(spark, root, "post_docs"), table(spark, root, "sync_positions"), out, parts)
    jobs.run(jobs.sync_serving_copy(spark, table_path(root, "post_changes"), out, ckpt, parts))
    return jobs.read_serving_copy(spark, out)


SERVING_COPY_SYNC_SQL = """
WITH saved AS (SELECT shard, max(seq) AS saved_seq FROM sync_positions GROUP BY shard),
fresh AS (
  SELECT c.* FROM post_changes c LEFT JOIN saved s ON s.shard = c.shard
  WHERE (s.saved_seq IS NULL OR c.seq > s.saved_seq) AND c.op <> 'n' AND c.doc_key IS NOT NULL
),
latest AS (
  SELECT doc_key, arg_max(struct_pack(seq := seq, shard := shard, op := op, doc := doc), (seq, shard)) AS c
  FROM fresh GROUP BY doc_key
),
seed AS (
  SELECT tweet_id, arg_max(struct_pack(user_id := user_id, text := text, sentiment := sentiment,
                                       status_created_at := status_created_at),
                           (try_strptime(date, '%Y-%m-%dT%H:%M:%S.%g%z'), doc_id)) AS d
  FROM post_docs GROUP BY tweet_id
)
SELECT tweet_id, d.user_id AS user_id, d.text AS text, d.sentiment AS sentiment,
       d.status_created_at AS status_created_at, CAST(NULL AS BIGINT) AS seq
FROM seed WHERE tweet_id NOT IN (SELECT doc_key FROM latest)
UNION ALL
SELECT doc_key AS tweet_id,
       CASE WHEN json_valid(c.doc) THEN TRY_CAST(c.doc ->> '$.UserID' AS BIGINT) END,
       CASE WHEN json_valid(c.doc) THEN c.doc ->> '$.Text' END,
       CASE WHEN json_valid(c.doc) THEN c.doc ->> '$.Sentiment' END,
       CASE WHEN json_valid(c.doc) THEN c.doc ->> '$.StatusCreatedAt' END,
       c.seq
FROM latest WHERE c.op <> 'd'"""



def serving_copy_history(spark: SparkSession, root: str) -> DataFrame:
    """Replicate the post store day by day, and report what every day did to the serving copy."""
    use_utc(spark)
    out, _ = _dirs(spark, "serving_copy_days")
    return jobs.replicate_by_day(table(spark, root, "post_docs"), table(spark, root, "post_changes"),
                                 table(spark, root, "sync_positions"), out, COPY_PARTS)


SERVING_COPY_HISTORY_SQL = """
WITH saved AS (SELECT shard, max(seq) AS saved_seq FROM sync_positions GROUP BY shard),
entries AS (
  SELECT DISTINCT c.doc_key, c.seq, c.shard, c.op,
         CAST(to_timestamp(floor(epoch(c.op_at) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS date
  FROM post_changes c LEFT JOIN saved s ON s.shard = c.shard
  WHERE (s.saved_seq IS NULL OR c.seq > s.saved_seq) AND c.op <> 'n' AND c.doc_key IS NOT NULL
),
touched AS (SELECT doc_key, date, max((seq, shard, op)) AS own FROM entries GROUP BY ALL),
states AS (
  SELECT doc_key, date,
         max(own) OVER (PARTITION BY doc_key ORDER BY date) AS after,
         max(own) OVER (PARTITION BY doc_key ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM touched
),
known AS (
  SELECT t.*, t.after[3] <> 'd' AS here,
         CASE WHEN t.before IS NULL THEN t.doc_key IN (SELECT tweet_id FROM post_docs) ELSE t.before[3] <> 'd' END AS was
  FROM states t
),
days AS (
  SELECT date, count(*) AS written, count(*) FILTER (here AND NOT was) AS added,
         count(*) FILTER (here AND was AND after IS DISTINCT FROM before) AS replaced,
         count(*) FILTER (was AND NOT here) AS removed
  FROM known GROUP BY date
)
SELECT *, (SELECT count(DISTINCT tweet_id) FROM post_docs)
          + sum(added - removed) OVER (ORDER BY date) AS n_posts FROM days"""
