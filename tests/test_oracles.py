"""Every job that has a ``*_SQL`` statement beside it must agree with DuckDB."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import marketmood.plans as plans_pkg
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


def _pairs():
    out = []
    for mod_info in pkgutil.iter_modules(plans_pkg.__path__):
        mod = importlib.import_module(f"marketmood.plans.{mod_info.name}")
        for name, sql in vars(mod).items():
            if name.endswith("_SQL") and isinstance(sql, str):
                fn = getattr(mod, name[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, sql, id=f"{mod_info.name}.{fn.__name__}"))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    root = data_dir(request.param)
    return root, duck(root)


@pytest.mark.parametrize("fn,sql", _pairs())
def test_matches_duckdb(spark, scale, fn, sql):
    root, con = scale
    assert_same(fn(spark, root), con, sql, fn.__name__)
