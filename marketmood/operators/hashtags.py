"""Hashtag occurrences and their roll-ups per 30-minute bucket and per day.

Every roll-up is a single hash aggregation: Spark combines partial results on the map side,
so a very common tag (or one prolific author) never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmood.functions.time import time_bucket, utc_date

# Tags that carry no content once lower-cased.
BLANK_TAGS = ("", "#")


def explode_hashtags(posts: DataFrame, minutes: int = 30, key: str = "doc_id",
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per tag occurrence: ``key, pos, tag, sentiment, bucket`` (tag as stored)."""
    return posts.select(
        key,
        F.posexplode("hashtags").alias("pos", "tag"),
        "sentiment",
        time_bucket("created_at", minutes).alias("bucket"),
        *extra,
    ).withColumn("pos", F.col("pos").cast("int"))


def drop_blank_tags(df: DataFrame, tag: str = "tag") -> DataFrame:
    """Drop the tags ``''`` and ``'#'``."""
    return df.filter(~F.col(tag).isin(*BLANK_TAGS))


def tag_occurrences(posts: DataFrame, minutes: int = 30, extra: tuple[str, ...] = ()) -> DataFrame:
    """Lower-cased, non-blank tag occurrences with sentiment and bucket."""
    occ = explode_hashtags(posts, minutes, extra=extra).withColumn("tag", F.lower("tag"))
    return drop_blank_tags(occ)


def hashtag_sentiment(posts: DataFrame, minutes: int = 30) -> DataFrame:
    """Mean and count of non-null sentiment per lower-cased tag and bucket.

    A tag repeated in a post counts each time.
    """
    return tag_occurrences(posts, minutes).groupBy("tag", "bucket").agg(
        F.avg("sentiment").alias("mean_sentiment"), F.count("sentiment").alias("n")
    )


def top_hashtags(posts: DataFrame, k: int = 10, minutes: int = 30) -> DataFrame:
    """The ``k`` most used tags per bucket, ties broken by tag; ranks 1..k.

    The rank filter lets Spark cut each bucket to ``k`` rows before the window's shuffle.
    """
    counts = tag_occurrences(posts, minutes).groupBy("bucket", "tag").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("bucket").orderBy(F.col("n").desc(), F.col("tag").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("bucket", "rank", "tag", "n")


def sentiment_histogram(posts: DataFrame, edges=(0, 1, 2, 3, 4, 5), column: str = "sentiment",
                        include_lowest: bool = False) -> DataFrame:
    """Posts per right-closed bin ``(lo, hi]``; empty bins show 0; values outside count nowhere.

    With ``include_lowest`` the first bin is ``[lo, hi]``, so a score of exactly 0 counts.

    Conditional counts in one aggregation, then a ``stack`` into one row per bin: one pass
    with map-side partial counts and no join with a bin table.
    """
    s = F.col(column)
    pairs = list(zip(edges, edges[1:]))
    def inside(i, lo, hi):
        low = (s >= lo) if (include_lowest and i == 0) else (s > lo)
        return low & (s <= hi)

    counts = posts.agg(*[F.count_if(inside(i, lo, hi)).alias(f"b{i}") for i, (lo, hi) in enumerate(pairs)])
    rows = ", ".join(
        f"CAST({float(lo)} AS DOUBLE), CAST({float(hi)} AS DOUBLE), b{i}" for i, (lo, hi) in enumerate(pairs)
    )
    return counts.selectExpr(f"stack({len(pairs)}, {rows}) AS (bin_lo, bin_hi, n)")


def hashtag_bursts(posts: DataFrame, minutes: int = 30, history: int = 6, factor: float = 3.0,
                   min_count: int = 5) -> DataFrame:
    """Tag buckets whose occurrences reach ``factor`` times the tag's trailing mean.

    The trailing mean covers the ``history`` buckets before each bucket (empty buckets count
    as 0).  A bucket is a burst when it has at least ``min_count`` occurrences and at least
    ``factor`` times that mean; ``ratio`` is null when the tag had no earlier occurrence.
    The window is partitioned by tag and holds one row per bucket, so a very common tag
    adds rows only as time passes, not as posts pile up.
    """
    width = minutes * 60
    occ = tag_occurrences(posts, minutes).filter(F.col("bucket").isNotNull())
    counts = occ.groupBy("tag", "bucket").agg(F.count(F.lit(1)).alias("n"))
    t = F.unix_seconds("bucket")
    w = Window.partitionBy("tag").orderBy(t).rangeBetween(-history * width, -width)
    trailing = F.coalesce(F.sum("n").over(w), F.lit(0)) / F.lit(float(history))
    scored = counts.withColumn("trailing_mean", trailing)
    burst = (F.col("n") >= min_count) & (F.col("n") >= F.col("trailing_mean") * factor)
    return scored.filter(burst).select(
        "tag", "bucket", "n", "trailing_mean",
        F.when(F.col("trailing_mean") > 0, F.col("n") / F.col("trailing_mean")).alias("ratio"),
    )


def hashtag_reach(posts: DataFrame) -> DataFrame:
    """Distinct authors and occurrences per tag and UTC day.

    Occurrences are first counted per author, which also spreads a very common tag.
    """
    occ = tag_occurrences(posts, extra=("user_id", "created_at"))
    authors = occ.groupBy("tag", utc_date("created_at").alias("day"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    return authors.groupBy("tag", "day").agg(
        F.count("user_id").cast("double").alias("users"),
        F.sum("n").alias("n_occurrences"),
    )
