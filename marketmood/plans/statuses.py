"""Jobs over the raw status feed: filters, extraction, spam rules and flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.functions.text import extract_hashtags, join_tags, only_words as only_words_of
from marketmood.functions.time import time_bucket
from marketmood.operators import statuses as st
from marketmood.operators.joins import spread
from marketmood.operators.sentiment import Lexicon
from marketmood.plans.common import sentences_sql, table, utf16_len_sql

KEY = ("id", "received_at")


def _statuses(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "statuses")


def language_filter(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries whose own language code is exactly ``en``."""
    return st.filter_language(_statuses(spark, root)).select(*KEY, "lang")


LANGUAGE_FILTER_SQL = "SELECT id, received_at, lang FROM statuses WHERE lang = 'en'"


def keyword_filter(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries whose text mentions a tracked term as a whole token, any case."""
    return st.filter_keywords(_statuses(spark, root), table(spark, root, "track_terms")).select(*KEY, "text")


_TRACKED = """list_has_any(regexp_split_to_array(lower(text), '[^a-z0-9]+'),
                    (SELECT list(DISTINCT lower(term)) FROM track_terms))"""

KEYWORD_FILTER_SQL = f"SELECT id, received_at, text FROM statuses WHERE {_TRACKED}"


def hashtag_extract(spark: SparkSession, root: str) -> DataFrame:
    """Hashtag tokens of each delivery, and their stored space-joined form."""
    tags = F.coalesce(extract_hashtags("text"), F.array().cast("array<string>"))
    return _statuses(spark, root).select(*KEY, tags.alias("hashtags")).withColumn(
        "stored", join_tags("hashtags")
    )


_TAGS = "list_filter(string_split(text, ' '), lambda t: starts_with(t, '#'))"

HASHTAG_EXTRACT_SQL = f"""
SELECT id, received_at, coalesce({_TAGS}, []) AS hashtags,
       coalesce(array_to_string({_TAGS}, ' '), '') AS stored
FROM statuses"""


def only_words(spark: SparkSession, root: str) -> DataFrame:
    """Each delivery's text reduced to its plain ASCII alphanumeric words."""
    return _statuses(spark, root).select(*KEY, only_words_of("text").alias("words"))


ONLY_WORDS_SQL = """
SELECT id, received_at,
       array_to_string(list_filter(string_split(text, ' '), lambda t: regexp_full_match(t, '[A-Za-z0-9]+')), ' ') AS words
FROM statuses"""


def follower_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Author audience ratio per delivery, and the integer form of the audience test."""
    return _statuses(spark, root).select(
        *KEY,
        F.col("user.followers").alias("followers"),
        F.col("user.friends").alias("friends"),
        st.follower_ratio("user.followers", "user.friends").alias("follower_ratio"),
        st.audience_ok("user.followers", "user.friends").alias("audience_ok"),
    )


FOLLOWER_RATIO_SQL = """
SELECT id, received_at, "user".followers AS followers, "user".friends AS friends,
       CASE WHEN "user".friends <> 0 THEN CAST("user".followers AS DOUBLE) / "user".friends END AS follower_ratio,
       coalesce(CAST("user".followers AS HUGEINT) * 100 > "user".friends, false) AS audience_ok
FROM statuses"""


def geo_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Latitude and longitude of geotagged deliveries; null without a location."""
    return _statuses(spark, root).select(
        *KEY,
        F.col("geo.latitude").alias("latitude"),
        F.col("geo.longitude").alias("longitude"),
        F.col("geo").isNotNull().alias("has_geo"),
    )


GEO_COORDINATES_SQL = """
SELECT id, received_at, geo.latitude AS latitude, geo.longitude AS longitude, geo IS NOT NULL AS has_geo
FROM statuses"""


def spam_rule_checks(spark: SparkSession, root: str) -> DataFrame:
    """The seven spam tests of every delivery, judged at its arrival time."""
    return st.status_spam_rules(_statuses(spark, root)).select(*KEY, *st.SPAM_RULES)


_BAIT = " OR ".join(f"contains(lower(text), '{p}')" for p in st.BAIT_PHRASES)

SPAM_RULES_CTE = f"""
rules AS (
  SELECT *,
    coalesce(epoch_us(received_at) - epoch_us("user".created_at) >= 172800000000, false) AS age_ok,
    coalesce("user".statuses > 50, false) AS activity_ok,
    coalesce(CAST("user".followers AS HUGEINT) * 100 > "user".friends, false) AS audience_ok,
    coalesce({utf16_len_sql('"user".description')} > 20, false) AS profile_ok,
    coalesce(len({_TAGS}) < 5, false) AS tag_count_ok,
    coalesce({utf16_len_sql('text')} > 20, false) AS content_ok,
    coalesce(NOT ({_BAIT}), false) AS no_bait_ok
  FROM statuses
),
flagged AS (
  SELECT *, CAST((NOT age_ok)::INT + (NOT activity_ok)::INT + (NOT audience_ok)::INT + (NOT profile_ok)::INT
             + (NOT tag_count_ok)::INT + (NOT content_ok)::INT + (NOT no_bait_ok)::INT AS INTEGER) AS failed
  FROM rules
)"""

SPAM_RULE_CHECKS_SQL = "WITH" + SPAM_RULES_CTE + """
SELECT id, received_at, age_ok, activity_ok, audience_ok, profile_ok, tag_count_ok, content_ok, no_bait_ok
FROM rules"""


def spam_flags(spark: SparkSession, root: str) -> DataFrame:
    """Spam label of every delivery (never dropped) and the number of failed tests."""
    return st.flag_spam(st.status_spam_rules(_statuses(spark, root))).select(*KEY, "spam", "failed")


SPAM_FLAGS_SQL = "WITH" + SPAM_RULES_CTE + """
SELECT id, received_at, failed > 0 AS spam, failed FROM flagged"""


def tracked_english(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries kept by both the language and the keyword filter."""
    s = st.filter_language(_statuses(spark, root))
    return st.filter_keywords(s, table(spark, root, "track_terms"))


def spam_share_by_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Share of tracked English deliveries flagged as spam per 30-minute bucket."""
    flagged = st.flag_spam(st.status_spam_rules(tracked_english(spark, root)))
    return (
        flagged.groupBy(time_bucket("created_at").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("spam").alias("n_spam"))
        .withColumn("spam_share", F.col("n_spam") / F.col("n"))
    )


SPAM_SHARE_BY_BUCKET_SQL = "WITH" + SPAM_RULES_CTE + f"""
SELECT to_timestamp(floor(epoch(created_at) / 1800) * 1800) AS bucket, count(*) AS n,
       count(*) FILTER (WHERE failed > 0) AS n_spam,
       CAST(count(*) FILTER (WHERE failed > 0) AS DOUBLE) / count(*) AS spam_share
FROM flagged WHERE lang = 'en' AND {_TRACKED}
GROUP BY ALL"""


def status_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery as a flat stored post record with derived fields and sentiment."""
    lexicon = table(spark, root, "sentiment_lexicon")
    try:
        lex = Lexicon.from_table(lexicon)
    except ValueError:
        lex = None
    return st.flatten_status(spread(_statuses(spark, root)), lex, lexicon=lexicon)


STATUS_FLATTEN_SQL = "WITH" + sentences_sql("statuses", "struct_pack(id := id, r := received_at)", "text") + f""",
keyed AS (SELECT struct_pack(id := id, r := received_at) AS k, * FROM statuses)
SELECT s.id AS post_id, s."user".id AS user_id, s.received_at AS ingested_at, s.lang,
       s."user".description AS description, s."user".screen_name AS screen_name,
       s."user".friends AS friends, s."user".favourites AS favourites, s."user".followers AS followers,
       CASE WHEN s."user".friends <> 0 THEN CAST(s."user".followers AS DOUBLE) / s."user".friends END AS follower_ratio,
       s.geo.latitude AS latitude, s.geo.longitude AS longitude, s."user".lang AS user_lang,
       s."user".location AS location, s."user".verified AS verified, s."user".name AS user_name,
       s."user".statuses AS statuses, s."user".created_at AS user_created_at, s.text,
       CAST({utf16_len_sql('s.text')} AS BIGINT) AS text_length,
       list_filter(string_split(s.text, ' '), lambda t: starts_with(t, '#')) AS hashtags,
       s.created_at, d.score AS sentiment
FROM keyed s LEFT JOIN (SELECT DISTINCT k, score FROM doc_score) d ON d.k = s.k"""
