"""Company tagging and company sentiment series.

Posts belong to a company when their lower-cased hashtag string contains one of its aliases
as a substring (so ``#pineapple`` counts for Apple).  The alias list is a small lookup table;
it is compiled into the plan, so tagging is a narrow map with no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmood.functions.text import split_stored_tags
from marketmood.functions.time import time_bucket, utc_date

# Hashtag substrings of the watch list.
WATCHLIST = ("amzn", "aapl", "fb")


def alias_table(aliases: DataFrame) -> dict[str, list[str]]:
    """``{entity: [alias, ...]}`` from a table with columns ``entity, alias``."""
    rows = aliases.select("entity", "alias").distinct().collect()
    out: dict[str, set] = {}
    for r in rows:
        if r["entity"] is not None and r["alias"]:
            out.setdefault(r["entity"], set()).add(r["alias"].lower())
    return {e: sorted(a) for e, a in sorted(out.items())}


def _contains_any(text: Column, needles: Sequence[str]) -> Column:
    """True when any needle occurs in the text; the list is one literal, however long it is."""
    return F.coalesce(F.exists(F.lit(list(needles)).cast("array<string>"), lambda n: text.contains(n)), F.lit(False))


def entities_of(tags_text, aliases: dict[str, list[str]], match: str = "substring") -> Column:
    """Array of the entities whose aliases occur in ``lower(tags_text)``, each at most once.

    ``match="substring"`` finds an alias anywhere in the tags; ``match="tag"`` wants a whole tag,
    so ``#pineapple`` no longer counts for ``apple``.
    """
    if match not in ("substring", "tag"):
        raise ValueError(f"match must be 'substring' or 'tag', not {match!r}")
    low = F.lower(F.col(tags_text) if isinstance(tags_text, str) else tags_text)
    if match == "tag":
        tags = split_stored_tags(low)
        hit = lambda names: F.coalesce(F.exists(tags, lambda t: t.isin(["#" + n for n in names])), F.lit(False))
    else:
        hit = lambda names: _contains_any(low, names)
    hits = [F.when(hit(names), F.lit(entity)) for entity, names in aliases.items()]
    return F.array_compact(F.array(*hits)) if hits else F.array().cast("array<string>")


def filter_watchlist(docs: DataFrame, needles: Sequence[str] = WATCHLIST, tags: str = "hashtags") -> DataFrame:
    """Keep documents whose lower-cased tag string contains any needle; adds ``tags``."""
    low = F.lower(F.col(tags))
    return docs.filter(_contains_any(low, [n.lower() for n in needles])).withColumn("tags", low)


def tag_entities(df: DataFrame, aliases: dict[str, list[str]], tags_text, match: str = "substring") -> DataFrame:
    """One row per (row, entity) hit; rows with no hit disappear."""
    return df.withColumn("entity", F.explode(entities_of(tags_text, aliases, match)))


def match_audit(tags: DataFrame, aliases: dict[str, list[str]]) -> DataFrame:
    """What each company's hashtags bring, and what matching whole tags only would lose.

    Takes one row ``(doc_id, tag, sentiment)`` per post and distinct lower-case tag.  Returns, per
    entity and tag that contains an alias: ``exact`` (the tag is an alias), ``n_posts`` with the
    tag, ``n_lost``, those without any exact tag of the entity, and ``mean_sentiment``.
    Each distinct tag is matched once, and its posts are looked up afterwards.
    """
    index = tags.select("tag").distinct().withColumn("entity", F.explode(entities_of("tag", aliases)))
    index = index.withColumn("exact", F.array_contains(entities_of("tag", aliases, "tag"), F.col("entity")))
    keeps = F.max("exact").over(Window.partitionBy("doc_id", "entity"))  # a post has few tags
    return (tags.join(index, "tag").withColumn("kept", keeps).groupBy("entity", "tag", "exact")
            .agg(F.count("*").alias("n_posts"), F.count_if(~F.col("kept")).alias("n_lost"),
                 F.avg("sentiment").alias("mean_sentiment")))


def entity_sentiment(tagged: DataFrame, minutes: int = 30) -> DataFrame:
    """Mean and count of non-null sentiment, and post count, per entity and bucket."""
    return tagged.groupBy("entity", time_bucket("created_at", minutes).alias("bucket")).agg(
        F.avg("sentiment").alias("mean_sentiment"),
        F.count("sentiment").alias("n"),
        F.count(F.lit(1)).alias("n_posts"),
    )


def entity_quantiles(tagged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of non-null sentiment per entity and UTC day."""
    scored = tagged.filter(F.col("sentiment").isNotNull())
    q = F.percentile_approx("sentiment", [0.5, 0.9], accuracy)
    return (
        scored.groupBy("entity", utc_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("entity", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def missing_buckets(series: DataFrame, have: str, like: str) -> DataFrame:
    """Buckets where entity ``like`` has a row and entity ``have`` has none (one aggregation)."""
    flags = series.filter(F.col("entity").isin(have, like)).groupBy("bucket").agg(
        F.max(F.col("entity") == like).alias("_like"), F.max(F.col("entity") == have).alias("_have")
    )
    return flags.filter(F.col("_like") & ~F.col("_have")).select("bucket")


def mean_of(df: DataFrame, column: str):
    """Unweighted mean of a column's non-null values, as a driver-side scalar (or None)."""
    return df.agg(F.avg(column).alias("m")).first()["m"]


def fill_missing_buckets(series: DataFrame, missing: DataFrame, column: str = "mean_sentiment") -> DataFrame:
    """A series plus its missing buckets, each set to the series' mean of non-null values."""
    fill = mean_of(series, column)
    return series.select("bucket", column, F.lit(False).alias("filled")).unionByName(
        missing.select("bucket", F.lit(fill).cast("double").alias(column), F.lit(True).alias("filled"))
    )
