"""Declared schemas for every stored and streamed layout.

Readers always pass these schemas so that no job depends on schema inference, and so that a
missing field reads as null instead of changing the table's shape.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    DateType,
)


def _fields(*pairs):
    return StructType([StructField(n, t, True) for n, t in pairs])


GEO = _fields(("latitude", DoubleType()), ("longitude", DoubleType()))

USER = _fields(
    ("id", LongType()),
    ("name", StringType()),
    ("screen_name", StringType()),
    ("description", StringType()),
    ("lang", StringType()),
    ("location", StringType()),
    ("verified", BooleanType()),
    ("created_at", TimestampType()),
    ("followers", LongType()),
    ("friends", LongType()),
    ("favourites", LongType()),
    ("statuses", LongType()),
)

# Raw status as delivered by the collector (one row per delivery).
STATUS = _fields(
    ("id", LongType()),
    ("created_at", TimestampType()),
    ("received_at", TimestampType()),
    ("lang", StringType()),
    ("text", StringType()),
    ("geo", GEO),
    ("user", USER),
)

# Stored post document, as the post store returns it: times and sentiment are text.
POST_DOC = _fields(
    ("doc_id", StringType()),
    ("user_id", LongType()),
    ("tweet_id", LongType()),
    ("date", StringType()),
    ("user_description", StringType()),
    ("user_screen_name", StringType()),
    ("user_friends_count", LongType()),
    ("user_favourites_count", LongType()),
    ("user_followers_count", LongType()),
    ("user_followers_ratio", DoubleType()),
    ("geo_latitude", StringType()),
    ("geo_longitude", StringType()),
    ("user_lang", StringType()),
    ("user_location", StringType()),
    ("user_verification", BooleanType()),
    ("user_name", StringType()),
    ("user_status_count", LongType()),
    ("user_created", StringType()),
    ("text", StringType()),
    ("text_length", LongType()),
    ("hashtags", StringType()),
    ("status_created_at", StringType()),
    ("sentiment", StringType()),
)

# Stored minute tick, all text.
TICK_DOC = _fields(
    ("doc_id", StringType()),
    ("ticker_scrap_id", StringType()),
    ("ticker_scrape_symbol", StringType()),
    ("date", StringType()),
    ("hour", StringType()),
    ("minute", StringType()),
    ("market_change_over_time", StringType()),
)

# Price fetch log: one row per request to the price service.
PRICE_PAYLOAD = _fields(
    ("fetch_id", LongType()),
    ("symbol", StringType()),
    ("trade_date", StringType()),
    ("fetched_at", TimestampType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

# Change feed of the post store.
POST_CHANGE = _fields(
    ("seq", LongType()),
    ("shard", StringType()),
    ("op", StringType()),
    ("doc_key", LongType()),
    ("doc", StringType()),
    ("op_at", TimestampType()),
)

SYNC_POSITION = _fields(("shard", StringType()), ("seq", LongType()), ("saved_at", TimestampType()))

SYMBOL = _fields(
    ("symbol", StringType()),
    ("company", StringType()),
    ("exchange", StringType()),
    ("tz", StringType()),
    ("sector", StringType()),
)

TRACK_TERM = _fields(("term", StringType()), ("added_on", DateType()))

COMPANY_ALIAS = _fields(("entity", StringType()), ("alias", StringType()), ("symbol", StringType()))

LEXICON = _fields(("word", StringType()), ("weight", IntegerType()), ("negator", BooleanType()))

# JSON document carried by insert and update entries of the change feed.
CHANGE_DOC = _fields(
    ("tweet_id", LongType()),
    ("UserID", LongType()),
    ("Text", StringType()),
    ("Sentiment", StringType()),
    ("StatusCreatedAt", StringType()),
)

# Typed post table (stored posts after loading, and the output of stream ingestion).
POST_COLUMNS = [
    "post_id", "user_id", "ingested_at", "description", "screen_name", "friends",
    "favourites", "followers", "follower_ratio", "latitude", "longitude", "user_lang",
    "location", "verified", "user_name", "statuses", "user_created_at", "text",
    "text_length", "hashtags", "created_at", "sentiment",
]

# Serving copy: one post's state, the feed entry that decided it, and where it is stored.
SERVING_COPY = _fields(
    ("tweet_id", LongType()),
    ("user_id", LongType()),
    ("text", StringType()),
    ("sentiment", StringType()),
    ("status_created_at", StringType()),
    ("seq", LongType()),
    ("shard", StringType()),
    ("deleted", BooleanType()),
    ("part", IntegerType()),
    ("batch_id", LongType()),
)
