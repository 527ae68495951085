"""Pipeline stages on odd tables: extra columns, ids with two texts, no labels, no rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_operators import made_up_text

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
EXTRA = ", url string, size string, taken string, found string"  # some names that stages use themselves
FILTERS = corpus_pipeline.STAGES[:4]


def rows(texts, lang="en"):
    return [(i, t, lang, "s", 0, f"u{i}", "x", "y", "z") for i, t in texts]


@pytest.mark.parametrize("stage", FILTERS, ids=[name for name, _ in FILTERS])
def test_extra_columns_and_empty_tables(spark, stage):
    docs = spark.createDataFrame(rows([(i, made_up_text(i, 60)) for i in range(20)]), COLUMNS + EXTRA)
    kept = stage[1](spark, docs, "").collect()
    assert kept and all(r["text"] == made_up_text(r["doc_id"], 60) for r in kept)
    assert stage[1](spark, docs.limit(0), "").count() == 0


def test_a_clean_text_stays_though_its_id_also_has_a_copy(spark):
    copied, clean = made_up_text(50, 80), made_up_text(51, 80)
    docs = spark.createDataFrame(rows([(1, copied), (2, copied), (2, clean), (3, None), (None, clean + " x")]), COLUMNS + EXTRA)
    kept = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == sorted(
        [(1, copied), (2, clean), (3, ""), (0, clean + " x")])


def test_an_unlabelled_corpus_is_kept(spark):
    docs = spark.createDataFrame(rows([(1, "some words"), (2, "12 !"), (3, None)], lang=None), COLUMNS + EXTRA)
    assert [r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]
