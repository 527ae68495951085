"""Physical-plan guards: no all-pairs joins anywhere, pruned scans, partial aggregation."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import marketmood.plans as plans_pkg
from tests.conftest import data_dir

# Jobs that train models or run streams execute eagerly; their plans are covered elsewhere.
EAGER = {"forecaster_training", "forecaster_predictions", "price_only_forecast", "sentiment_forecast_comparison",
         "linear_forecast_comparison", "compare_feature_sets"}


def _jobs():
    out = []
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        if info.name in ("common", "streams"):
            continue
        mod = importlib.import_module(f"marketmood.plans.{info.name}")
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            whole = all(p.default is not p.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "root"] and whole and name not in EAGER:
                out.append(pytest.param(fn, id=f"{info.name}.{name}"))
    return out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", _jobs())
def test_no_all_pairs_joins(spark, fn):
    out = fn(spark, data_dir("sf0.001"))
    plan = _plan(out[0] if isinstance(out, tuple) else out)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, plan


def test_rollups_prune_columns_and_aggregate_partially(spark):
    from marketmood.plans import posts

    plan = _plan(posts.hashtag_sentiment_series(spark, data_dir("sf0.001")))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<hashtags:string,status_created_at:string,sentiment:string>" in plan or (
        "user_description" not in scan and "text" not in scan.split("[", 1)[1].split("]", 1)[0].split(",")
    )
    assert "partial_avg" in plan and "partial_count" in plan


def test_top_k_limits_before_the_shuffle(spark):
    from marketmood.plans import posts

    plan = _plan(posts.top_hashtags_per_bucket(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
