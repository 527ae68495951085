"""Sentences, tokens, classes and scores; the array form must equal the join form."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as hs
from pyspark.sql import functions as F

from marketmood.operators import sentiment as sm
from tests.conftest import data_dir
from tests.helpers import LEXICON

PHRASES = ["I love this great rally.", "Terrible quarter, awful outlook.", "Shares opened today.", "Good margins.",
           "Weak demand!", "Not good.", "RT and follow to win."]


def lex():
    return sm.Lexicon({w: v for w, v, _ in LEXICON}, frozenset(w for w, _, n in LEXICON if n))


def test_split_sentences(spark):
    df = spark.createDataFrame([("a", "Up 3.5% today. Bad!"), ("b", "    "), ("c", "One.\nTwo\r\nthree?  ")],
                               "doc_id string, text string")
    got = {}
    for r in sm.split_sentences(df).collect():
        got.setdefault(r["doc_id"], []).append((r["pos"], r["sentence"], r["length"]))
    assert got["a"] == [(0, "Up 3.5% today.", 14), (1, "Bad!", 4)]
    assert "b" not in got
    assert [s for _, s, _ in got["c"]] == ["One.", "Two", "three?"]


def test_tokens(spark):
    df = spark.createDataFrame([("a", "#AAPL don't 😀 go-up")], "doc_id string, text string")
    toks = [r["token"] for r in sm.tokenize_sentences(sm.split_sentences(df)).orderBy("tok_pos").collect()]
    assert toks == ["aapl", "don't", "go", "up"]


def test_classes_of_hand_worked_phrases(spark):
    df = spark.createDataFrame([(str(i), p) for i, p in enumerate(PHRASES)], "doc_id string, text string")
    got = df.select("doc_id", sm.scored_sentences("text", lex())[0]["class"].alias("c")).orderBy("doc_id").collect()
    assert [r["c"] for r in got] == [4, 0, 2, 3, 1, 1, 3]


def test_weighted_score_and_main_sentence(spark):
    arr = "array<struct<pos:int,sentence:string,length:int,class:int>>"
    df = spark.createDataFrame([([(0, "a", 10, 3), (1, "b", 30, 1)],), ([],), ([(0, "a", 10, 3), (1, "b", 10, 1)],)],
                               f"s {arr}")
    got = df.select(sm.weighted_score("s").alias("w"), sm.main_sentence("s").alias("m")).collect()
    assert got[0]["w"] == 1.5 and got[1]["w"] is None
    assert got[2]["m"]["class"] == 3 and got[2]["m"]["pos"] == 0
    assert got[1]["m"]["pos"] is None


def test_array_form_equals_join_form(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/post_docs.parquet").select("doc_id", "text")
    lexicon = spark.read.parquet(data_dir("sf0.01") + "/sentiment_lexicon.parquet")
    lx = sm.Lexicon.from_table(lexicon)
    array_form = docs.select("doc_id", F.explode(sm.scored_sentences("text", lx)).alias("x")).select(
        "doc_id", "x.pos", "x.length", "x.class")
    join_form = sm.classify_sentences(sm.split_sentences(docs), lexicon)
    assert array_form.exceptAll(join_form).count() == 0
    assert join_form.exceptAll(array_form).count() == 0


PIECES = ["a", "b", " ", ".", "!", "?", "\n", "love", "not ", "awful ", "\U0001F600", "\u00a0"]


@settings(max_examples=25, deadline=None)
@given(hs.lists(hs.lists(hs.sampled_from(PIECES), max_size=30).map("".join), min_size=1, max_size=8))
def test_scores_stay_in_range(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in df.select(sm.score_sentiment("text", lex()).alias("s")).collect():
        assert r["s"] is None or 0.0 <= r["s"] <= 4.0


def test_table_form_scores_equal_array_form(spark):
    docs = spark.read.parquet(data_dir("odd") + "/post_docs.parquet").select("doc_id", "text")
    lexicon = spark.read.parquet(data_dir("odd") + "/sentiment_lexicon.parquet")
    lx = sm.Lexicon.from_table(lexicon)
    array_form = docs.select("doc_id", sm.score_sentiment("text", lx).alias("score"),
                             F.size(sm.scored_sentences("text", lx)).cast("int").alias("n_sentences"))
    table_form = sm.score_documents(docs, lexicon)
    got = {r["doc_id"]: (r["score"], r["n_sentences"]) for r in table_form.collect()}
    want = {r["doc_id"]: (r["score"], r["n_sentences"]) for r in array_form.collect()}
    assert got.keys() == want.keys()
    for k, (s, n) in want.items():
        assert got[k][1] == n and (s is None) == (got[k][0] is None) and (s is None or abs(s - got[k][0]) < 1e-12)
