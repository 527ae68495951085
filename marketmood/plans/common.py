"""Table access shared by the jobs, plus DuckDB SQL fragments reused by their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmood import schemas
from marketmood.session import read_table, use_utc
from marketmood.sources.posts import load_posts
from marketmood.sources.ticks import load_ticks

SCHEMAS = {
    "statuses": schemas.STATUS,
    "post_docs": schemas.POST_DOC,
    "tick_docs": schemas.TICK_DOC,
    "price_payloads": schemas.PRICE_PAYLOAD,
    "post_changes": schemas.POST_CHANGE,
    "sync_positions": schemas.SYNC_POSITION,
    "symbols": schemas.SYMBOL,
    "track_terms": schemas.TRACK_TERM,
    "company_aliases": schemas.COMPANY_ALIAS,
    "sentiment_lexicon": schemas.LEXICON,
}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table of the folder with its declared schema, in a UTC session."""
    use_utc(spark)
    return read_table(spark, root, name, SCHEMAS.get(name))


def posts(spark: SparkSession, root: str) -> DataFrame:
    """Typed stored posts."""
    return load_posts(table(spark, root, "post_docs"))


def ticks(spark: SparkSession, root: str) -> DataFrame:
    """Typed stored ticks."""
    return load_ticks(table(spark, root, "tick_docs"), table(spark, root, "symbols"))


# --------------------------------------------------------------------------- DuckDB SQL

# A plain decimal or exponent number (same rule as the Spark side).
NUMBER_RE = r"'\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'"


def num_sql(expr: str) -> str:
    """DuckDB: numeric text -> finite double, else NULL."""
    v = f"CASE WHEN regexp_full_match({expr}, {NUMBER_RE}) THEN TRY_CAST({expr} AS DOUBLE) END"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def ts_sql(expr: str) -> str:
    """DuckDB: stored time text with offset -> TIMESTAMPTZ."""
    return f"try_strptime({expr}, '%Y-%m-%dT%H:%M:%S.%g%z')"


def bucket_sql(expr: str, minutes: int = 30) -> str:
    """DuckDB: instant floored to its bucket in UTC."""
    w = minutes * 60
    return f"to_timestamp(floor(epoch({expr}) / {w}) * {w})"


def day_sql(expr: str) -> str:
    """DuckDB: UTC calendar date of an instant."""
    return f"CAST(to_timestamp(floor(epoch({expr}) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE)"


def utf16_len_sql(expr: str) -> str:
    """DuckDB: UTF-16 length of a string."""
    return f"(length({expr}) + len(regexp_extract_all({expr}, '[\\x{{10000}}-\\x{{10FFFF}}]')))"


TYPED_POSTS_CTE = f"""
typed_posts AS (
  SELECT doc_id, tweet_id AS post_id, user_id,
    {ts_sql('date')} AS ingested_at,
    user_description AS description, user_screen_name AS screen_name,
    user_friends_count AS friends, user_favourites_count AS favourites,
    user_followers_count AS followers,
    CASE WHEN isfinite(user_followers_ratio) THEN user_followers_ratio END AS follower_ratio,
    {num_sql('geo_latitude')} AS latitude, {num_sql('geo_longitude')} AS longitude,
    user_lang, user_location AS location, user_verification AS verified, user_name,
    user_status_count AS statuses, {ts_sql('user_created')} AS user_created_at,
    text, text_length,
    list_filter(string_split(hashtags, ' '), lambda x: x <> '') AS hashtags,
    {ts_sql('status_created_at')} AS created_at,
    {num_sql('sentiment')} AS sentiment,
    hashtags AS hashtags_text
  FROM post_docs
)"""

TAG_OCCURRENCES_CTE = TYPED_POSTS_CTE + f""",
exploded AS (
  SELECT doc_id, user_id, created_at, sentiment, {bucket_sql('created_at')} AS bucket,
         CAST(generate_subscripts(hashtags, 1) - 1 AS INTEGER) AS pos, unnest(hashtags) AS tag
  FROM typed_posts
),
occ AS (
  SELECT doc_id, user_id, created_at, sentiment, bucket, pos, lower(tag) AS tag
  FROM exploded WHERE lower(tag) NOT IN ('', '#')
)"""


def aliases_cte() -> str:
    """DuckDB: typed posts tagged with companies by alias substring."""
    return TYPED_POSTS_CTE + """,
aliases AS (SELECT DISTINCT entity, lower(alias) AS alias FROM company_aliases),
tagged AS (
  SELECT DISTINCT p.doc_id, a.entity, p.created_at, p.sentiment
  FROM typed_posts p JOIN aliases a ON contains(lower(p.hashtags_text), a.alias)
)"""


def sentences_sql(table_name: str, key: str, text: str) -> str:
    """DuckDB CTEs ``sent`` (key, pos, sentence, length) and ``sent_class`` (+ class).

    DuckDB regexes have no look-behind, so a line break is inserted after sentence-ending
    punctuation followed by a blank, then the text is split at line breaks.
    """
    return f"""
marked AS (
  SELECT {key} AS k, regexp_replace({text}, '([.!?])([\\s\\x0B\\xa0])', '\\1' || chr(10) || '\\2', 'g') AS t
  FROM {table_name}
),
pieces AS (
  SELECT k, unnest(string_split_regex(t, '[\\r\\n]')) AS raw, generate_subscripts(string_split_regex(t, '[\\r\\n]'), 1) AS i
  FROM marked
),
trimmed AS (
  SELECT k, i, regexp_replace(raw, '^[\\s\\x0B\\xa0]+|[\\s\\x0B\\xa0]+$', '', 'g') AS sentence FROM pieces
),
sent AS (
  SELECT k, CAST(row_number() OVER (PARTITION BY k ORDER BY i) - 1 AS INTEGER) AS pos, sentence,
         CAST({utf16_len_sql('sentence')} AS INTEGER) AS length
  FROM trimmed WHERE sentence <> ''
),
tok AS (
  SELECT k, pos, unnest(regexp_extract_all(lower(sentence), '[\\p{{L}}\\p{{Nd}}'']+')) AS token,
         generate_subscripts(regexp_extract_all(lower(sentence), '[\\p{{L}}\\p{{Nd}}'']+'), 1) - 1 AS tok_pos
  FROM sent
),
tok_prev AS (
  SELECT k, pos, tok_pos, token, lag(token) OVER (PARTITION BY k, pos ORDER BY tok_pos) AS prev FROM tok
),
tok_w AS (
  SELECT t.k, t.pos,
         coalesce(l.weight, 0) * CASE WHEN coalesce(n.negator, false) THEN -1 ELSE 1 END AS w
  FROM tok_prev t
  LEFT JOIN (SELECT DISTINCT word, weight FROM sentiment_lexicon) l ON l.word = t.token
  LEFT JOIN (SELECT DISTINCT word, negator FROM sentiment_lexicon WHERE negator) n ON n.word = t.prev
),
sums AS (SELECT k, pos, sum(w) AS total FROM tok_w GROUP BY k, pos),
sent_class AS (
  SELECT s.k, s.pos, s.sentence, s.length,
         CAST(least(greatest(coalesce(u.total, 0) + 2, 0), 4) AS INTEGER) AS class
  FROM sent s LEFT JOIN sums u ON s.k = u.k AND s.pos = u.pos
),
doc_score AS (
  SELECT k, CAST(sum(class * length) AS DOUBLE) / sum(length) AS score, CAST(count(*) AS INTEGER) AS n_sentences
  FROM sent_class GROUP BY k
)"""
