"""Jobs that split stored post texts into sentences and score them with the word lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.operators import sentiment as sm
from marketmood.operators.joins import spread
from marketmood.plans.common import sentences_sql, table
from marketmood.session import checkpoint_root


def _lexicon(spark: SparkSession, root: str) -> sm.Lexicon | None:
    """The lexicon as plan literals, or None when it is too large to embed."""
    try:
        return sm.Lexicon.from_table(table(spark, root, "sentiment_lexicon"))
    except ValueError:
        return None


def sentence_split(spark: SparkSession, root: str) -> DataFrame:
    """Sentences of every stored post with position and UTF-16 length."""
    return sm.split_sentences(spread(table(spark, root, "post_docs").select("doc_id", "text")))


SENTENCE_SPLIT_SQL = "WITH" + sentences_sql("post_docs", "doc_id", "text") + """
SELECT k AS doc_id, pos, sentence, length FROM sent"""


def sentence_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased word tokens of every sentence, with positions."""
    return sm.tokenize_sentences(sentence_split(spark, root))


SENTENCE_TOKENS_SQL = "WITH" + sentences_sql("post_docs", "doc_id", "text") + """
SELECT k AS doc_id, pos, CAST(tok_pos AS INTEGER) AS tok_pos, token FROM tok"""


def _scored(spark: SparkSession, root: str) -> DataFrame:
    lex = _lexicon(spark, root)
    docs = spread(table(spark, root, "post_docs").select("doc_id", "text"))
    return docs.select("doc_id", sm.scored_sentences("text", lex).alias("s"))


def sentence_classes(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon class 0-4 of every sentence of the stored posts."""
    if _lexicon(spark, root) is None:
        docs = table(spark, root, "post_docs").select("doc_id", "text")
        return sm.classify_sentences(sm.split_sentences(docs), table(spark, root, "sentiment_lexicon"))
    return _scored(spark, root).select("doc_id", F.explode("s").alias("x")).select(
        "doc_id", "x.pos", "x.length", "x.class"
    )


SENTENCE_CLASSES_SQL = "WITH" + sentences_sql("post_docs", "doc_id", "text") + """
SELECT k AS doc_id, pos, length, class FROM sent_class"""


def post_sentiment_score(spark: SparkSession, root: str) -> DataFrame:
    """Length-weighted lexicon score of each stored post, re-scored from its text."""
    if _lexicon(spark, root) is None:
        docs = table(spark, root, "post_docs").select("doc_id", "text")
        return sm.score_documents(docs, table(spark, root, "sentiment_lexicon"))
    return _scored(spark, root).select(
        "doc_id", sm.weighted_score("s").alias("score"), F.size("s").cast("int").alias("n_sentences")
    )


POST_SENTIMENT_SCORE_SQL = "WITH" + sentences_sql("post_docs", "doc_id", "text") + """
SELECT d.doc_id, s.score, CAST(coalesce(s.n_sentences, 0) AS INTEGER) AS n_sentences
FROM post_docs d LEFT JOIN doc_score s ON s.k = d.doc_id"""


def main_sentence_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Class of each stored post's longest sentence (the first on a tie); 0 when none."""
    best = sm.main_sentence("s")
    return _scored(spark, root).select(
        "doc_id",
        best["pos"].cast("int").alias("main_pos"),
        F.coalesce(best["class"], F.lit(0)).cast("int").alias("main_class"),
    )


MAIN_SENTENCE_SENTIMENT_SQL = "WITH" + sentences_sql("post_docs", "doc_id", "text") + """,
best AS (
  SELECT k, arg_max(pos, length * 100000 - pos) AS main_pos, arg_max(class, length * 100000 - pos) AS main_class
  FROM sent_class GROUP BY k
)
SELECT d.doc_id, b.main_pos, CAST(coalesce(b.main_class, 0) AS INTEGER) AS main_class
FROM post_docs d LEFT JOIN best b ON b.k = d.doc_id"""


def learned_scorer_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Every stored post scored by a classifier that learned the lexicon's classes from nine tenths of the posts.

    Posts whose ``tweet_id`` is a multiple of 10 are held out of training.
    """
    checkpoint_root(spark)
    lex = sm.Lexicon.from_table(table(spark, root, "sentiment_lexicon"))
    docs = table(spark, root, "post_docs").select("doc_id", "tweet_id", "text")
    held_out = F.coalesce(F.col("tweet_id") % 10 == 0, F.lit(False))
    scored = spread(docs).select("doc_id", "text", held_out.alias("held_out"), sm.scored_sentences("text", lex).alias("s")).checkpoint()
    scorer = sm.train_scorer(scored.filter("NOT held_out").select(F.explode("s").alias("x")).select("x.sentence", "x.class"))
    learned = sm.score_texts(docs, scorer).select("text", "score")
    return scored.join(learned, "text", "left").select(
        "doc_id", "held_out", F.coalesce(F.size("s"), F.lit(0)).cast("int").alias("n_sentences"), "score",
        sm.weighted_score("s").alias("lexicon_score"))
