"""Spam rules at their boundaries, filters and the flat record (on made-up statuses)."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketmood import schemas
from marketmood.operators import statuses as st
from tests.helpers import status, ts


def rules(spark, rows):
    df = spark.createDataFrame(rows, schemas.STATUS)
    out = st.flag_spam(st.status_spam_rules(df), drop_rules=False)
    return {r["id"]: r for r in out.collect()}


def test_account_age_needs_48_hours(spark):
    now = "2026-03-10T12:00:00"
    r = rules(spark, [
        status(1, "x" * 30, created=now, created_at=ts("2026-03-08T12:01:00")),
        status(2, "x" * 30, created=now, created_at=ts("2026-03-08T12:00:00")),
    ])
    assert not r[1]["age_ok"] and r[2]["age_ok"]


def test_activity_audience_profile_tags_content(spark):
    r = rules(spark, [
        status(1, "x" * 30, statuses=50), status(2, "x" * 30, statuses=51),
        status(3, "x" * 30, followers=1, friends=100), status(4, "x" * 30, followers=2, friends=100),
        status(5, "x" * 30, followers=5, friends=0), status(6, "x" * 30, followers=0, friends=0),
        status(7, "x" * 30, followers=None, friends=10),
        status(8, "x" * 30, description="x" * 20), status(9, "x" * 30, description="x" * 21),
        status(10, "x" * 30, description=None),
        status(11, "#a #b #c #d and more text"), status(12, "#a #b #c #d #e and more"),
        status(13, "x" * 20), status(14, "x" * 21),
    ])
    assert (r[1]["activity_ok"], r[2]["activity_ok"]) == (False, True)
    assert [r[i]["audience_ok"] for i in (3, 4, 5, 6, 7)] == [False, True, True, False, False]
    assert [r[i]["profile_ok"] for i in (8, 9, 10)] == [False, True, False]
    assert (r[11]["tag_count_ok"], r[12]["tag_count_ok"]) == (True, False)
    assert (r[13]["content_ok"], r[14]["content_ok"]) == (False, True)


def test_bait_phrases_are_substrings(spark):
    r = rules(spark, [status(1, "RT & Follow to win a prize now"), status(2, "start and follow the market"),
                      status(3, "rt follow the market today ok")])
    assert [r[i]["no_bait_ok"] for i in (1, 2, 3)] == [False, False, True]


def test_flag_spam_labels_and_keeps_rows(spark):
    r = rules(spark, [status(1, "a clean post about the market", statuses=10), status(2, "a clean post about the market")])
    assert len(r) == 2
    assert (r[1]["spam"], r[1]["failed"]) == (True, 1)
    assert (r[2]["spam"], r[2]["failed"]) == (False, 0)


def test_keyword_filter_whole_tokens(spark):
    rows = [status(i, t) for i, t in enumerate(
        ["Buy #AAPL now", "$amzn, up", "SP500!", "stockmarkets up", "the fbi says", None, "Fed day"])]
    df = spark.createDataFrame(rows, schemas.STATUS)
    kept = {r["id"] for r in st.filter_keywords(df, ["AAPL", "amzn", "sp500", "stockmarket", "FB", "fed"]).collect()}
    assert kept == {0, 1, 2, 6}


def test_language_filter_is_exact(spark):
    rows = [status(1, "a", lang="en"), status(2, "a", lang="EN"), status(3, "a", lang="und"), status(4, "a", lang=None)]
    df = spark.createDataFrame(rows, schemas.STATUS)
    assert [r["id"] for r in st.filter_language(df).collect()] == [1]


def test_follower_ratio_null_without_friends(spark):
    df = spark.createDataFrame([status(1, "a", followers=5, friends=0), status(2, "a", followers=5, friends=10)],
                               schemas.STATUS)
    got = {r["id"]: r["r"] for r in df.select("id", st.follower_ratio("user.followers", "user.friends").alias("r")).collect()}
    assert got == {1: None, 2: 0.5}


def test_flatten_join_form_equals_in_row_form(spark):
    import os

    from marketmood.operators.sentiment import Lexicon

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    statuses = spark.read.schema(schemas.STATUS).parquet(root + "/statuses.parquet")
    lexicon = spark.read.parquet(root + "/sentiment_lexicon.parquet")
    in_row = st.flatten_status(statuses, Lexicon.from_table(lexicon))
    joined = st.flatten_status(statuses, None, lexicon=lexicon)
    assert joined.columns == in_row.columns
    a = in_row.withColumn("sentiment", F.round("sentiment", 9))
    b = joined.withColumn("sentiment", F.round("sentiment", 9))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_statuses_from_message_values(spark):
    from marketmood.sources.statuses import parse_status_messages

    rows = spark.createDataFrame([status(1, "a #b", lang="en"), status(2, None)], schemas.STATUS)
    messages = rows.select(F.to_json(F.struct("*")).cast("binary").alias("value"))
    parsed = parse_status_messages(messages)
    assert parsed.filter("valid").count() == 2
    assert sorted(parsed.drop("valid").collect()) == sorted(rows.collect())
