"""Hashtag and company series, windows, positions and the split, on rows built here."""

from __future__ import annotations

import datetime as dt
import random
from pyspark.sql import functions as F
from marketmood.plans import posts
from tests.conftest import data_dir as data_dir_for
from tests.helpers import UTC, post_doc, write_tables

ALIASES = [dict(entity="Apple", alias="apple", symbol="AAPL"), dict(entity="Apple", alias="aapl", symbol="AAPL"),
           dict(entity="Amazon", alias="amzn", symbol="AMZN"), dict(entity="Amazon", alias="amazon", symbol="AMZN"),
           dict(entity="Facebook", alias="facebook", symbol="FB"), dict(entity="Facebook", alias="fb", symbol="FB"),
           dict(entity="Facebook", alias="fb", symbol="FB")]  # a repeated alias row


def test_hashtag_series_counts_each_occurrence(spark):
    root = write_tables(spark, {"post_docs": [
        post_doc("d1", 1, hashtags="#a #A", sentiment="1.0"),
        post_doc("d2", 2, hashtags="#a #", sentiment="4.0"),
        post_doc("d3", 3, hashtags="", sentiment="NaN"),
        post_doc("d4", 4, hashtags="#a  #gold,", sentiment=None),
    ]})
    rows = {(r["tag"]): (r["mean_sentiment"], r["n"]) for r in posts.hashtag_sentiment_series(spark, root).collect()}
    assert rows == {"#a": (2.0, 3), "#gold,": (None, 0)}


def test_histogram_bins_are_right_closed(spark):
    docs = [post_doc(f"d{i}", i, sentiment=s) for i, s in enumerate(["0", "1", "1.01", "4", None])]
    root = write_tables(spark, {"post_docs": docs})
    got = [(r["bin_lo"], r["n"]) for r in posts.sentiment_histogram(spark, root).orderBy("bin_lo").collect()]
    assert got == [(0.0, 1), (1.0, 1), (2.0, 0), (3.0, 1), (4.0, 0)]


def test_entity_tagging_substrings_once_per_entity(spark):
    root = write_tables(spark, {
        "post_docs": [post_doc("d1", 1, hashtags="#pineapple #fbi"), post_doc("d2", 2, hashtags="#amazon #AMZN #amzn"),
                      post_doc("d3", 3, hashtags="#gold")],
        "company_aliases": ALIASES,
    })
    got = sorted((r["doc_id"], r["entity"]) for r in posts.entity_tagging(spark, root).collect())
    assert got == [("d1", "Apple"), ("d1", "Facebook"), ("d2", "Amazon")]


def test_gap_fill_uses_mean_of_bucket_means(spark):
    t = "2026-03-02T09:{:02d}:00.000-0600"
    root = write_tables(spark, {
        "post_docs": [
            post_doc("a1", 1, hashtags="#aapl", created=t.format(0), sentiment="1"),
            post_doc("a2", 2, hashtags="#aapl", created="2026-03-02T10:00:00.000-0600", sentiment="3"),
            post_doc("a3", 3, hashtags="#aapl", created="2026-03-02T10:05:00.000-0600", sentiment="3"),
            post_doc("f1", 4, hashtags="#fb", created=t.format(35), sentiment="2"),
            post_doc("f2", 5, hashtags="#fb", created=t.format(0), sentiment="2"),
        ],
        "company_aliases": ALIASES,
    })
    got = {r["bucket"].strftime("%H:%M"): (r["mean_sentiment"], r["filled"]) for r in posts.bucket_gap_fill(spark, root).collect()}
    assert got == {"15:00": (1.0, False), "16:00": (3.0, False), "15:30": (2.0, True)}
    missing = [r["bucket"].strftime("%H:%M") for r in posts.missing_buckets(spark, root).collect()]
    assert missing == ["15:30"]


def _matrix(spark, n, start=dt.datetime(2026, 3, 2, 14, 30, tzinfo=UTC)):
    rows = [(start + dt.timedelta(minutes=30 * i * 7), float(i), float(-i)) for i in range(n)]
    return spark.createDataFrame(rows, "bucket timestamp, FB double, X double")


def test_histogram_can_count_exact_zeros(spark):
    from marketmood.operators.hashtags import sentiment_histogram

    df = spark.createDataFrame([(0.0,), (0.5,), (None,)], "sentiment double")
    default = [r["n"] for r in sentiment_histogram(df).orderBy("bin_lo").collect()]
    lowest = [r["n"] for r in sentiment_histogram(df, include_lowest=True).orderBy("bin_lo").collect()]
    assert default == [1, 0, 0, 0, 0] and lowest == [2, 0, 0, 0, 0]


def test_imputation_means_can_come_from_the_training_range(spark):
    from marketmood.plans import analysis

    root = data_dir_for("sf0.01")
    full, cols = analysis.feature_matrix(spark, root)
    cut = full.agg(F.max("bucket")).first()[0]
    early, _ = analysis.feature_matrix(spark, root, fit_before=cut)
    assert early.count() == full.count() and early.columns == full.columns
