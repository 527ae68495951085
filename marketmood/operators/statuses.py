"""Raw status operators: tracking and language filters, flattening and the spam rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmood.functions.text import extract_hashtags, keyword_tokens, text_length
from marketmood.functions.time import account_age_at_least
from marketmood.operators.sentiment import Lexicon, score_documents, score_sentiment

# Phrases that mark follow-for-retweet bait, matched as substrings of the lower-cased text.
BAIT_PHRASES = ("rt and follow", "rt & follow", "rt+follow", "follow and rt", "follow & rt", "follow+rt")

SPAM_RULES = (
    "age_ok", "activity_ok", "audience_ok", "profile_ok", "tag_count_ok", "content_ok", "no_bait_ok",
)



def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def track_terms(terms: DataFrame | Iterable[str]) -> list[str]:
    """Lower-cased, distinct tracking terms from a table (column ``term``) or a list."""
    if isinstance(terms, DataFrame):
        rows = terms.select(F.lower("term").alias("t")).distinct().collect()
        values = [r["t"] for r in rows]
    else:
        values = [t.lower() for t in terms]
    return sorted({t for t in values if t})


def mentions_any(text, terms: list[str]) -> Column:
    """True when a whole token of the lower-cased text equals one of ``terms``."""
    if not terms:
        return F.lit(False)
    return F.coalesce(F.exists(keyword_tokens(text), lambda token: token.isin(terms)), F.lit(False))


def filter_keywords(df: DataFrame, terms, text: str = "text") -> DataFrame:
    """Keep rows whose text mentions any tracked term as a whole token, ignoring case."""
    return df.filter(mentions_any(text, track_terms(terms)))


def filter_language(df: DataFrame, lang: str = "en", column: str = "lang") -> DataFrame:
    """Exact, case-sensitive match on the status's own language code."""
    return df.filter(F.col(column) == F.lit(lang))


def follower_ratio(followers, friends) -> Column:
    """Followers / friends as a double; null when friends is 0 or either count is null."""
    fo, fr = _col(followers), _col(friends)
    return F.when(fr != 0, fo.cast("double") / fr.cast("double"))


def geo_coordinates(geo="geo") -> tuple[Column, Column]:
    """Latitude and longitude of a geo struct; both null when the status has no location."""
    g = _col(geo)
    return g["latitude"], g["longitude"]


def audience_ok(followers, friends) -> Column:
    """``followers * 100 > friends`` on exact integers; a null count fails."""
    fo, fr = _col(followers), _col(friends)
    return F.coalesce(fo.cast("decimal(22,0)") * 100 > fr.cast("decimal(22,0)"), F.lit(False))


def spam_rules(
    df: DataFrame,
    *,
    as_of,
    user_created,
    statuses,
    followers,
    friends,
    description,
    text,
    content_length=None,
    tags=None,
    min_age_days: int = 2,
    min_statuses: int = 50,
    min_description: int = 20,
    max_tags: int = 5,
    min_content: int = 20,
) -> DataFrame:
    """Add one boolean column per spam test; a null input makes its test false.

    Every comparison is strict: accounts at least ``min_age_days`` whole days old, more than
    ``min_statuses`` statuses, ``followers * 100 > friends``, a description longer than
    ``min_description`` UTF-16 units, fewer than ``max_tags`` hashtag tokens, content longer
    than ``min_content`` units, and none of the bait phrases.
    """
    t = _col(text)
    low = F.lower(t)
    bait = None
    for phrase in BAIT_PHRASES:
        hit = low.contains(phrase)
        bait = hit if bait is None else (bait | hit)
    tag_tokens = _col(tags) if tags is not None else extract_hashtags(t)
    length = _col(content_length) if content_length is not None else text_length(t)
    rules = {
        "age_ok": account_age_at_least(user_created, as_of, min_age_days),
        "activity_ok": _col(statuses) > min_statuses,
        "audience_ok": audience_ok(followers, friends),
        "profile_ok": text_length(description) > min_description,
        "tag_count_ok": F.size(tag_tokens) < max_tags,
        "content_ok": length > min_content,
        "no_bait_ok": ~bait,
    }
    return df.withColumns({k: F.coalesce(v, F.lit(False)) for k, v in rules.items()})


def status_spam_rules(df: DataFrame, as_of="received_at") -> DataFrame:
    """The seven spam tests on raw statuses, judged at ``as_of``."""
    return spam_rules(
        df,
        as_of=as_of,
        user_created="user.created_at",
        statuses="user.statuses",
        followers="user.followers",
        friends="user.friends",
        description="user.description",
        text="text",
    )


def flag_spam(df: DataFrame, drop_rules: bool = True) -> DataFrame:
    """``spam`` is true unless all seven tests pass; ``failed`` counts failing tests. Labels only."""
    failed = sum((F.when(F.col(r), 0).otherwise(1) for r in SPAM_RULES), F.lit(0))
    out = df.withColumn("failed", failed.cast("int")).withColumn("spam", F.col("failed") > 0)
    return out.drop(*SPAM_RULES) if drop_rules else out


def flatten_status(df: DataFrame, lex: Lexicon | None, ingested_at="received_at",
                   lexicon: DataFrame | None = None) -> DataFrame:
    """Nested raw status -> flat stored post record, stamped with ``ingested_at``.

    Adds UTF-16 text length, hashtag tokens, follower ratio, coordinates (null when not
    geotagged) and the lexicon sentiment score of the text.  With ``lex`` the score is
    computed in-row; with ``lex=None`` it comes from the join form over ``lexicon``, per
    delivery (``id``, ``received_at``; repeated deliveries are identical rows).
    """
    if lex is None:
        if lexicon is None:
            raise ValueError("pass a Lexicon or the lexicon table")
        keyed = df.select(F.struct("id", "received_at").alias("_k"), "text").dropDuplicates(["_k"])
        scores = score_documents(keyed, lexicon, key="_k").select("_k", F.col("score").alias("_score"))
        flat = _flat_columns(df.withColumn("_k", F.struct("id", "received_at")), ingested_at, F.lit(None), keep=("_k",))
        return flat.join(scores, "_k", "left").withColumn("sentiment", F.col("_score")).drop("_k", "_score")
    return _flat_columns(df, ingested_at, score_sentiment("text", lex))


def _flat_columns(df: DataFrame, ingested_at, sentiment: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    return df.select(
        F.col("id").alias("post_id"),
        F.col("user.id").alias("user_id"),
        _col(ingested_at).alias("ingested_at"),
        "lang",
        F.col("user.description").alias("description"),
        F.col("user.screen_name").alias("screen_name"),
        F.col("user.friends").alias("friends"),
        F.col("user.favourites").alias("favourites"),
        F.col("user.followers").alias("followers"),
        follower_ratio("user.followers", "user.friends").alias("follower_ratio"),
        geo_coordinates()[0].alias("latitude"),
        geo_coordinates()[1].alias("longitude"),
        F.col("user.lang").alias("user_lang"),
        F.col("user.location").alias("location"),
        F.col("user.verified").alias("verified"),
        F.col("user.name").alias("user_name"),
        F.col("user.statuses").alias("statuses"),
        F.col("user.created_at").alias("user_created_at"),
        "text",
        text_length("text").alias("text_length"),
        extract_hashtags("text").alias("hashtags"),
        "created_at",
        sentiment.cast("double").alias("sentiment"),
        *keep,
    )


POST_SPAM_INPUTS = dict(
    as_of="ingested_at",
    user_created="user_created_at",
    statuses="statuses",
    followers="followers",
    friends="friends",
    description="description",
    text="text",
)


def post_spam_rules(posts: DataFrame, as_of="ingested_at", content_length="text_length") -> DataFrame:
    """The seven spam tests on flat post records (typed stored posts or flattened statuses)."""
    inputs = dict(POST_SPAM_INPUTS, as_of=as_of)
    return spam_rules(posts, content_length=content_length, **inputs)
