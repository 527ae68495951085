"""Jobs over the stored posts: typed load, hashtag and company series, reports, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.functions.numeric import plain_decimal
from marketmood.functions.text import join_tags, normalize_tags
from marketmood.functions.time import format_timestamp
from marketmood.operators import entities as ent
from marketmood.operators import hashtags as ht
from marketmood.operators.statuses import BAIT_PHRASES, flag_spam, post_spam_rules
from marketmood.sources.posts import load_posts
from marketmood.plans.common import (
    TAG_OCCURRENCES_CTE,
    TYPED_POSTS_CTE,
    aliases_cte,
    posts,
    table,
    utf16_len_sql,
)

# Companies whose series are compared when filling gaps: the series to fill, and the one
# whose extra buckets it receives.
FILL_TARGET, FILL_LIKE = "Apple", "Facebook"

# Right-closed unit bins of the sentiment histogram.
HISTOGRAM_EDGES = (0, 1, 2, 3, 4, 5)


def post_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Stored post documents as the typed post table (one row per document)."""
    return posts(spark, root)


POST_TABLE_LOAD_SQL = "WITH" + TYPED_POSTS_CTE + """
SELECT doc_id, post_id, user_id, ingested_at, description, screen_name, friends, favourites,
       followers, follower_ratio, latitude, longitude, user_lang, location, verified, user_name,
       statuses, user_created_at, text, text_length, hashtags, created_at, sentiment
FROM typed_posts"""


def hashtag_explode(spark: SparkSession, root: str) -> DataFrame:
    """One row per hashtag occurrence with its position, the post's sentiment and bucket."""
    return ht.explode_hashtags(posts(spark, root))


HASHTAG_EXPLODE_SQL = "WITH" + TAG_OCCURRENCES_CTE + """
SELECT doc_id, pos, tag, sentiment, bucket FROM exploded"""


def hashtag_sentiment_series(spark: SparkSession, root: str) -> DataFrame:
    """Mean sentiment and count per lower-cased hashtag and 30-minute bucket."""
    return ht.hashtag_sentiment(posts(spark, root))


HASHTAG_SENTIMENT_SERIES_SQL = "WITH" + TAG_OCCURRENCES_CTE + """
SELECT tag, bucket, avg(sentiment) AS mean_sentiment, count(sentiment) AS n
FROM occ GROUP BY tag, bucket"""


def top_hashtags_per_bucket(spark: SparkSession, root: str) -> DataFrame:
    """The ten most used lower-cased hashtags of each 30-minute bucket."""
    return ht.top_hashtags(posts(spark, root), k=10)


TOP_HASHTAGS_PER_BUCKET_SQL = "WITH" + TAG_OCCURRENCES_CTE + """,
counts AS (SELECT bucket, tag, count(*) AS n FROM occ GROUP BY bucket, tag),
ranked AS (SELECT bucket, tag, n,
                  CAST(row_number() OVER (PARTITION BY bucket ORDER BY n DESC, tag ASC) AS INTEGER) AS rank
           FROM counts)
SELECT bucket, rank, tag, n FROM ranked WHERE rank <= 10"""


def hashtag_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Hashtag buckets with at least 5 uses and 3 times the tag's mean of the previous 3 hours."""
    return ht.hashtag_bursts(posts(spark, root))


HASHTAG_BURSTS_SQL = "WITH" + TAG_OCCURRENCES_CTE + """,
counts AS (SELECT tag, bucket, count(*) AS n FROM occ WHERE bucket IS NOT NULL GROUP BY tag, bucket),
trail AS (
  SELECT tag, bucket, n,
         coalesce(sum(n) OVER (PARTITION BY tag ORDER BY epoch(bucket)
                               RANGE BETWEEN 10800 PRECEDING AND 1800 PRECEDING), 0) / 6.0 AS trailing_mean
  FROM counts
)
SELECT tag, bucket, n, trailing_mean, CASE WHEN trailing_mean > 0 THEN n / trailing_mean END AS ratio
FROM trail WHERE n >= 5 AND n >= trailing_mean * 3"""


def approx_hashtag_reach(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct authors and exact occurrences per lower-cased hashtag and day."""
    return ht.hashtag_reach(posts(spark, root))


def sentiment_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Posts per right-closed unit sentiment bin (0,1] .. (4,5]; empty bins show 0."""
    return ht.sentiment_histogram(posts(spark, root), HISTOGRAM_EDGES)


SENTIMENT_HISTOGRAM_SQL = "WITH" + TYPED_POSTS_CTE + """,
bins AS (SELECT CAST(b AS DOUBLE) AS bin_lo, CAST(b + 1 AS DOUBLE) AS bin_hi FROM range(0, 5) t(b))
SELECT bin_lo, bin_hi,
       CAST(count(p.doc_id) AS BIGINT) AS n
FROM bins LEFT JOIN typed_posts p ON p.sentiment > bin_lo AND p.sentiment <= bin_hi
GROUP BY bin_lo, bin_hi"""


def watchlist_filter(spark: SparkSession, root: str) -> DataFrame:
    """Stored posts whose hashtags mention amzn, aapl or fb (substring, any case)."""
    docs = table(spark, root, "post_docs")
    return ent.filter_watchlist(docs).select("doc_id", "tags")


WATCHLIST_FILTER_SQL = """
SELECT doc_id, lower(hashtags) AS tags FROM post_docs
WHERE contains(lower(hashtags), 'amzn') OR contains(lower(hashtags), 'aapl') OR contains(lower(hashtags), 'fb')"""


def _tagged(spark: SparkSession, root: str) -> DataFrame:
    """Typed stored posts, one row per (document, company) hit on the stored tag string."""
    aliases = ent.alias_table(table(spark, root, "company_aliases"))
    docs = ent.tag_entities(table(spark, root, "post_docs"), aliases, "hashtags")
    return load_posts(docs, keep=("entity",))


def entity_tagging(spark: SparkSession, root: str) -> DataFrame:
    """Stored posts assigned to followed companies by alias substrings of their hashtags."""
    return _tagged(spark, root).select("doc_id", "entity")


ENTITY_TAGGING_SQL = "WITH" + aliases_cte() + """
SELECT doc_id, entity FROM tagged"""


def entity_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mean stored sentiment per followed company and 30-minute bucket."""
    return ent.entity_sentiment(_tagged(spark, root))


ENTITY_SENTIMENT_SQL = "WITH" + aliases_cte() + """
SELECT entity, to_timestamp(floor(epoch(created_at) / 1800) * 1800) AS bucket,
       avg(sentiment) AS mean_sentiment, count(sentiment) AS n, count(*) AS n_posts
FROM tagged GROUP BY ALL"""


def entity_sentiment_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of stored sentiment per company and day."""
    return ent.entity_quantiles(_tagged(spark, root))


def entity_match_audit(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags that assign posts to companies, and the posts that matching whole tags would lose."""
    tags = F.array_distinct(normalize_tags("hashtags"))
    tagged = load_posts(table(spark, root, "post_docs")).select("doc_id", "sentiment", F.explode(tags).alias("tag"))
    return ent.match_audit(tagged, ent.alias_table(table(spark, root, "company_aliases")))


ENTITY_MATCH_AUDIT_SQL = "WITH" + TAG_OCCURRENCES_CTE + """,
aliases AS (SELECT DISTINCT entity, alias FROM company_aliases),
hits AS (
  SELECT DISTINCT o.doc_id, o.tag, o.sentiment, a.entity,
         o.tag IN (SELECT '#' || b.alias FROM aliases b WHERE b.entity = a.entity) AS exact
  FROM occ o JOIN aliases a ON contains(o.tag, a.alias)
),
kept AS (SELECT DISTINCT doc_id, entity FROM hits WHERE exact)
SELECT h.entity, h.tag, h.exact, count(*) AS n_posts, count(*) FILTER (k.doc_id IS NULL) AS n_lost,
       avg(h.sentiment) AS mean_sentiment
FROM hits h LEFT JOIN kept k ON k.doc_id = h.doc_id AND k.entity = h.entity GROUP BY ALL"""


def missing_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Buckets in Facebook's sentiment series that Apple's series lacks."""
    series = ent.entity_sentiment(_tagged(spark, root))
    return ent.missing_buckets(series, have=FILL_TARGET, like=FILL_LIKE)


MISSING_BUCKETS_SQL = "WITH" + aliases_cte() + """,
series AS (SELECT DISTINCT entity, to_timestamp(floor(epoch(created_at) / 1800) * 1800) AS bucket FROM tagged)
SELECT bucket FROM series WHERE entity = 'Facebook'
EXCEPT SELECT bucket FROM series WHERE entity = 'Apple'"""


def bucket_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Apple's sentiment series plus Facebook's buckets it lacks, filled with its mean."""
    series = ent.entity_sentiment(_tagged(spark, root)).cache()
    target = series.filter(F.col("entity") == FILL_TARGET).select("bucket", "mean_sentiment")
    gaps = ent.missing_buckets(series, have=FILL_TARGET, like=FILL_LIKE)
    return ent.fill_missing_buckets(target, gaps)


BUCKET_GAP_FILL_SQL = "WITH" + aliases_cte() + """,
series AS (SELECT entity, to_timestamp(floor(epoch(created_at) / 1800) * 1800) AS bucket,
                  avg(sentiment) AS mean_sentiment FROM tagged GROUP BY ALL),
apple AS (SELECT bucket, mean_sentiment FROM series WHERE entity = 'Apple'),
gaps AS (SELECT bucket FROM series WHERE entity = 'Facebook' EXCEPT SELECT bucket FROM apple)
SELECT bucket, mean_sentiment, false AS filled FROM apple
UNION ALL
SELECT bucket, (SELECT avg(mean_sentiment) FROM apple) AS mean_sentiment, true AS filled FROM gaps"""


def stored_post_spam_flags(spark: SparkSession, root: str) -> DataFrame:
    """Spam label for stored posts, judged at their ingestion time."""
    return flag_spam(post_spam_rules(posts(spark, root))).select("doc_id", "spam", "failed")


_BAIT_SQL = " OR ".join(f"contains(lower(text), '{p}')" for p in BAIT_PHRASES)

STORED_POST_SPAM_FLAGS_SQL = "WITH" + TYPED_POSTS_CTE + f""",
rules AS (
  SELECT doc_id,
    coalesce(epoch_us(ingested_at) - epoch_us(user_created_at) >= 172800000000, false) AS age_ok,
    coalesce(statuses > 50, false) AS activity_ok,
    coalesce(CAST(followers AS HUGEINT) * 100 > friends, false) AS audience_ok,
    coalesce({utf16_len_sql('description')} > 20, false) AS profile_ok,
    coalesce(len(list_filter(string_split(text, ' '), lambda t: starts_with(t, '#'))) < 5, false) AS tag_count_ok,
    coalesce(text_length > 20, false) AS content_ok,
    coalesce(NOT ({_BAIT_SQL}), false) AS no_bait_ok
  FROM typed_posts
)
SELECT doc_id,
  CAST((NOT age_ok)::INT + (NOT activity_ok)::INT + (NOT audience_ok)::INT + (NOT profile_ok)::INT
       + (NOT tag_count_ok)::INT + (NOT content_ok)::INT + (NOT no_bait_ok)::INT AS INTEGER) > 0 AS spam,
  CAST((NOT age_ok)::INT + (NOT activity_ok)::INT + (NOT audience_ok)::INT + (NOT profile_ok)::INT
       + (NOT tag_count_ok)::INT + (NOT content_ok)::INT + (NOT no_bait_ok)::INT AS INTEGER) AS failed
FROM rules"""


POST_DOCUMENT_EXPORT_SQL = "WITH" + TYPED_POSTS_CTE + """,
docs AS (
  SELECT doc_id, CAST(to_json(struct_pack(
      tweet_id := post_id, UserID := user_id, Text := text,
      HashTags := array_to_string(hashtags, ' '),
      StatusCreatedAt := strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || '+0000',
      Sentiment := CAST(sentiment AS VARCHAR))) AS VARCHAR) AS j
  FROM typed_posts
)
SELECT doc_id, regexp_replace(j, '"Sentiment":"([-0-9.]+)"}$', '"Sentiment":\\1}') AS document FROM docs"""


def post_document_export(spark: SparkSession, root: str) -> DataFrame:
    """Typed stored posts rendered back into compact JSON documents."""
    p = posts(spark, root)
    body = F.to_json(
        F.struct(
            F.col("post_id").alias("tweet_id"),
            F.col("user_id").alias("UserID"),
            F.col("text").alias("Text"),
            join_tags("hashtags").alias("HashTags"),
            format_timestamp("created_at").alias("StatusCreatedAt"),
            plain_decimal("sentiment").alias("Sentiment"),
        ),
        {"ignoreNullFields": "false"},
    )
    # Sentiment is rendered as text above; unquote it so it is a JSON number.
    doc = F.regexp_replace(body, r'"Sentiment":"([-0-9.]+)"\}$', '"Sentiment":$1}')
    return p.select("doc_id", doc.alias("document"))
