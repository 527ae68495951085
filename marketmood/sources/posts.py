"""Stored post documents -> typed post table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood import schemas
from marketmood.functions.numeric import finite_or_null, to_double
from marketmood.functions.text import split_stored_tags
from marketmood.functions.time import parse_timestamp


def scan_post_docs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Full scan of stored post documents in their stored (mostly text) layout."""
    return spark.read.format(fmt).schema(schemas.POST_DOC).load(path)


def load_posts(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed post table: instants, numbers and tag arrays; null for missing or invalid values.

    Times carry their own offset and become instants; sentiment, coordinates and the follower
    ratio keep only finite numbers; the stored tag string is split at single spaces.
    Columns named in ``keep`` are carried along unchanged.
    """
    return docs.select(
        "doc_id",
        F.col("tweet_id").alias("post_id"),
        "user_id",
        parse_timestamp("date").alias("ingested_at"),
        F.col("user_description").alias("description"),
        F.col("user_screen_name").alias("screen_name"),
        F.col("user_friends_count").alias("friends"),
        F.col("user_favourites_count").alias("favourites"),
        F.col("user_followers_count").alias("followers"),
        finite_or_null("user_followers_ratio").alias("follower_ratio"),
        to_double("geo_latitude").alias("latitude"),
        to_double("geo_longitude").alias("longitude"),
        "user_lang",
        F.col("user_location").alias("location"),
        F.col("user_verification").alias("verified"),
        "user_name",
        F.col("user_status_count").alias("statuses"),
        parse_timestamp("user_created").alias("user_created_at"),
        "text",
        "text_length",
        split_stored_tags("hashtags").alias("hashtags"),
        parse_timestamp("status_created_at").alias("created_at"),
        to_double("sentiment").alias("sentiment"),
        *keep,
    )


def scan_posts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan stored post documents straight into the typed post table."""
    return load_posts(scan_post_docs(spark, path, fmt))
