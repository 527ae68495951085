"""Jobs whose result no SQL states: checked by brute force, exact round trips or stated laws."""

from __future__ import annotations

import json
import math
from collections import defaultdict

from pyspark.sql import functions as F

from marketmood.plans import analysis, posts, streams
from tests.conftest import data_dir


def test_reach_is_within_five_percent_of_exact(spark):
    root = data_dir("odd")
    got = {(r["tag"], r["day"]): (r["users"], r["n_occurrences"]) for r in posts.approx_hashtag_reach(spark, root).collect()}
    docs = posts.post_table_load(spark, root).select("user_id", "hashtags", "created_at").collect()
    users, occ = defaultdict(set), defaultdict(int)
    for d in docs:
        if d["created_at"] is None:
            continue
        day = d["created_at"].date()
        for t in d["hashtags"]:
            t = t.lower()
            if t in ("", "#"):
                continue
            users[(t, day)].add(d["user_id"])
            occ[(t, day)] += 1
    assert set(got) == set(occ)
    for k, (u, n) in got.items():
        exact = len(users[k])
        assert n == occ[k]
        assert (u == 1) if exact == 1 else abs(u - exact) <= 0.05 * exact


def test_quantiles_are_within_rank_tolerance(spark):
    root = data_dir("sf0.01")
    got = posts.entity_sentiment_quantiles(spark, root).collect()
    tagged = posts._tagged(spark, root).filter(F.col("sentiment").isNotNull()).select(
        "entity", F.to_date("created_at").alias("day"), "sentiment").collect()
    groups = defaultdict(list)
    for r in tagged:
        groups[(r["entity"], r["day"])].append(r["sentiment"])
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r["entity"], r["day"])])
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_document_export_round_trips(spark):
    root = data_dir("odd")
    docs = {r["doc_id"]: r["document"] for r in posts.post_document_export(spark, root).collect()}
    typed = {r["doc_id"]: r for r in posts.post_table_load(spark, root).collect()}
    assert docs.keys() == typed.keys()
    for k, text in docs.items():
        assert ": " not in text[:20] and "E" not in (text.rsplit('"Sentiment":', 1)[1])
        d = json.loads(text)
        t = typed[k]
        assert list(d) == ["tweet_id", "UserID", "Text", "HashTags", "StatusCreatedAt", "Sentiment"]
        assert d["tweet_id"] == t["post_id"] and d["UserID"] == t["user_id"] and d["Text"] == t["text"]
        assert d["HashTags"] == " ".join(t["hashtags"])
        assert d["Sentiment"] == t["sentiment"]
        if t["created_at"] is None:
            assert d["StatusCreatedAt"] is None
        else:
            assert d["StatusCreatedAt"] == t["created_at"].strftime("%Y-%m-%dT%H:%M:%S.") + \
                f"{t['created_at'].microsecond // 1000:03d}+0000"


def test_stream_counts_laws(spark):
    root = data_dir("sf0.001")
    counts = streams.post_stream_counts(spark, root).orderBy("batch_id").collect()
    assert counts and all(r["n"] > 0 for r in counts)
    totals = [r["running_total"] for r in counts]
    assert totals == sorted(set(totals))
    from marketmood.plans.statuses import tracked_english
    assert totals[-1] == tracked_english(spark, root).count()


def test_forecast_report_laws(spark):
    root = data_dir("sf0.001")
    rows = {r["feature_set"]: r for r in analysis.sentiment_forecast_comparison(spark, root).collect()}
    assert set(rows) == {"prices", "prices_sentiment"}
    base = {r["feature_set"]: r for r in analysis.naive_baseline_error(spark, root).collect()}
    for k, r in rows.items():
        assert r["n_test"] == base[k]["n_test"]
        assert abs(r["mean_abs_target"] - base[k]["mean_abs_target"]) < 1e-12
        assert abs(r["rmse"] - math.sqrt(r["mse"])) < 1e-12 and r["mae"] <= r["rmse"] + 1e-12
    linear = {r["feature_set"]: r for r in analysis.linear_forecast_comparison(spark, root).collect()}
    for k, r in linear.items():
        assert (r["n_train"], r["n_test"]) == (rows[k]["n_train"], rows[k]["n_test"])
        assert abs(r["rmse"] - math.sqrt(r["mse"])) < 1e-12
    preds = analysis.forecaster_predictions(spark, root).collect()
    assert preds and all(-1 <= p["prediction"] <= 1 for p in preds)
    again = {p["position"]: p["prediction"] for p in analysis.forecaster_predictions(spark, root).collect()}
    assert again == {p["position"]: p["prediction"] for p in preds}

