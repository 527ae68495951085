"""Price moves, lead and lag, and learned sentiment, against plain calculations on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from marketmood.operators import prices as pr
from marketmood.operators import sentiment as sm
from tests.helpers import ts


def test_moves_restart_each_day_and_count_repeated_minutes_once(spark):
    at = lambda day, clock: ts(f"2026-03-{day:02d}T{clock}:00")
    rows = [("a", "X", at(2, "14:31"), 2, 0.01), ("b", "X", at(2, "15:29"), 2, 0.03), ("c", "X", at(2, "15:01"), 2, 0.9),
            ("d", "X", at(2, "16:00"), 2, 0.02), ("e", "X", at(2, "16:00"), 2, 0.05), ("f", "X", at(3, "14:30"), 3, 0.04),
            ("g", "Y", at(2, "14:30"), 2, -0.5), ("h", "Y", None, 2, 9.0)]
    ticks = spark.createDataFrame([(i, s, t, dt.date(2026, 3, d), c) for i, s, t, d, c in rows],
                                  "doc_id string, symbol string, ts timestamp, date date, change double")
    twice = ticks.union(ticks.withColumn("doc_id", F.concat(F.lit("0"), "doc_id")))  # copies under other, smaller ids
    for table in (ticks, twice):
        got = pr.price_moves(table).orderBy("symbol", "bucket").collect()
        assert [(r["symbol"], r["date"].day, r["level"]) for r in got] == [
            ("X", 2, 0.01), ("X", 2, 0.03), ("X", 2, 0.05), ("X", 3, 0.04), ("Y", 2, -0.5)]
        assert [r["move"] for r in got] == pytest.approx([0.01, 0.02, 0.02, 0.04, -0.5])


def test_any_mapping_can_score_texts(spark):
    texts = spark.createDataFrame([("Up. Down now!",), ("Up. Down now!",), ("Flat",), ("",), (None,)], "text string")
    scores = lambda scorer: {r["text"]: (r["n_sentences"], r["score"]) for r in sm.score_texts(texts, scorer).collect()}
    by_udf = F.udf(lambda s: 4 if s.startswith("Up") else 1, "int")
    expected = {"Up. Down now!": (2, pytest.approx((4 * 3 + 1 * 9) / 12)), "Flat": (1, 1.0)}
    assert scores(lambda rows: rows.withColumn("class", by_udf("sentence"))) == expected
    lex = sm.Lexicon({"up": 2, "down": -1, "flat": -1}, frozenset())
    assert scores(sm.lexicon_scorer(lex)) == expected


def test_a_trained_scorer_learns_words_and_negation(spark):
    rng = random.Random(1)
    filler = ["market", "today", "shares", "bank", "the", "oil"]
    # Made-up sentences: "good" is 3, "not good" is 1, neither is 2.
    kinds = [("good", 3), ("not good", 1), ("", 2)]
    rows = [(" ".join([*rng.choices(filler, k=2), word, *rng.choices(filler, k=2)]), c) for word, c in kinds * 60]
    scorer = sm.train_scorer(spark.createDataFrame(rows, "sentence string, class int"))
    new = spark.createDataFrame([("oil good bank",), ("bank shares not good the oil",), ("today the oil",), ("",)], "sentence string")
    assert [r["class"] for r in scorer(new).collect()][:3] == [3, 1, 2]
    one = sm.train_scorer(spark.createDataFrame(rows[:1], "sentence string, class int"))
    none = sm.train_scorer(spark.createDataFrame([], "sentence string, class int"))
    assert {r["class"] for r in one(new).collect()} == {3} and {r["class"] for r in none(new).collect()} == {2}


def test_coverage_has_a_row_for_symbols_without_ticks(spark):
    rows = [("X", m, 2, False) for m in (30, 31, 31, 33)] + [("Y", 30, 2, True), ("Y", 32, 3, False)]
    ticks = spark.createDataFrame([(s, ts(f"2026-03-{d:02d}T14:{m}:00"), dt.date(2026, 3, d), n) for s, m, d, n in rows],
                                  "symbol string, ts timestamp, date date, no_value boolean")
    symbols = spark.createDataFrame([("X",), ("Y",), ("Z",)], "symbol string")
    got = {(r["symbol"], r["date"].day): tuple(r)[2:] for r in pr.price_coverage(ticks, symbols).collect()}
    assert got == {("X", 2): (3, 3, 0, 1, 0), ("Y", 2): (3, 1, 2, 0, 1), ("Z", 2): (3, 0, 3, 0, 0),
                   ("X", 3): (1, 0, 1, 0, 0), ("Y", 3): (1, 1, 0, 0, 0), ("Z", 3): (1, 0, 1, 0, 0)}
