"""Lexicon sentiment: sentences, tokens, classes 0-4 and the length-weighted post score.

A sentence's class is ``clamp(2 + sum of token weights, 0, 4)``: 0 is very negative, 2 is
neutral and 4 very positive.  A token directly after a negator (``not``, ``no``, ``never``)
counts with the opposite sign.  A post's score is ``sum(class * length) / sum(length)`` over
its sentences, with lengths in UTF-16 units.

Two equivalent forms are provided.  The *array* form works inside one row with higher-order
functions and a lexicon literal, so it needs no shuffle and also runs on a stream.  The
*table* form explodes sentences and tokens and joins the lexicon, for lexicons too large to
ship in the plan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmood.functions.text import text_length
from marketmood.operators.joins import broadcast_if_small, collect_small

# A sentence ends after . ! or ? when whitespace follows, and at every line break.
SENTENCE_BREAK = r"(?<=[.!?])(?=[\s\u00A0])|[\r\n]"
# Blanks trimmed from both ends of a sentence.
EDGE_BLANKS = r"\A[\s\u00A0]+|[\s\u00A0]+\z"
# A token is a maximal run of Unicode letters, digits and apostrophes.
TOKEN = r"[\p{L}\p{Nd}']+"

# A lexicon is a dictionary of a language: it may fill memory only by mistake.
LEXICON_LITERAL_MAX = 1_000_000


@dataclass(frozen=True)
class Lexicon:
    """Word weights and negators, as literal word sets for the array form."""

    weights: dict
    negators: frozenset

    @staticmethod
    def from_table(lexicon: DataFrame, max_rows: int = LEXICON_LITERAL_MAX) -> "Lexicon":
        rows = collect_small(lexicon.select("word", "weight", "negator"), max_rows, "sentiment lexicon")
        weights = {r["word"]: int(r["weight"] or 0) for r in rows if r["word"] is not None}
        negs = frozenset(r["word"] for r in rows if r["word"] is not None and r["negator"])
        return Lexicon(weights, negs)

    def weight(self, token: Column) -> Column:
        """Weight of a token, 0 for an unknown one: one hashed set of words per distinct weight."""
        by_weight: dict[int, list[str]] = {}
        for word, weight in self.weights.items():
            by_weight.setdefault(weight, []).append(word)
        found = [F.when(token.isin(sorted(words)), F.lit(w)) for w, words in sorted(by_weight.items()) if w]
        return F.coalesce(*found, F.lit(0))

    def is_negator(self, token: Column) -> Column:
        return F.coalesce(token.isin(sorted(self.negators)), F.lit(False)) if self.negators else F.lit(False)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentences_of(text) -> Column:
    """Trimmed, non-empty sentences of a text, in order."""
    pieces = F.split(_col(text), SENTENCE_BREAK)
    trimmed = F.transform(pieces, lambda p: F.regexp_replace(p, EDGE_BLANKS, ""))
    return F.filter(trimmed, lambda p: p != "")


def tokens_of(sentence) -> Column:
    """Lower-cased word tokens of a sentence."""
    return F.regexp_extract_all(F.lower(_col(sentence)), F.lit(TOKEN), 0)


def class_of_tokens(toks, lex: Lexicon) -> Column:
    """Class 0-4 from a sentence's token array (array form)."""

    def signed(t, i):
        w = lex.weight(t)
        after_negator = (i > 0) & lex.is_negator(F.get(toks, i - 1))
        return F.when(after_negator, -w).otherwise(w)

    total = F.aggregate(F.transform(toks, signed), F.lit(0), lambda acc, w: acc + w)
    return F.least(F.greatest(total + 2, F.lit(0)), F.lit(4)).cast("int")


def sentence_class(sentence, lex: Lexicon) -> Column:
    """Class 0-4 of one sentence from the lexicon (array form)."""
    return F.transform(F.array(tokens_of(sentence)), lambda toks: class_of_tokens(toks, lex))[0]


def scored_sentences(text, lex: Lexicon) -> Column:
    """Array of ``struct(pos, sentence, length, class)`` for a text (array form).

    Each sentence is tokenized once; the token array is then a lambda variable, so looking
    at the previous token does not tokenize again.
    """
    with_tokens = F.transform(
        sentences_of(text), lambda s: F.named_struct(F.lit("s"), s, F.lit("t"), tokens_of(s))
    )
    return F.transform(
        with_tokens,
        lambda x, i: F.named_struct(
            F.lit("pos"), i.cast("int"),
            F.lit("sentence"), x["s"],
            F.lit("length"), text_length(x["s"]).cast("int"),
            F.lit("class"), class_of_tokens(x["t"], lex),
        ),
    )


def weighted_score(sentences) -> Column:
    """``sum(class * length) / sum(length)`` over a scored-sentence array; null when empty.

    One pass over the array accumulates both sums.
    """
    zero = F.named_struct(F.lit("num"), F.lit(0).cast("bigint"), F.lit("den"), F.lit(0).cast("bigint"))
    return F.aggregate(
        _col(sentences),
        zero,
        lambda acc, x: F.named_struct(
            F.lit("num"), acc["num"] + x["class"] * x["length"], F.lit("den"), acc["den"] + x["length"]
        ),
        lambda acc: F.when(acc["den"] > 0, acc["num"].cast("double") / acc["den"]),
    )


def score_sentiment(text, lex: Lexicon) -> Column:
    """Length-weighted sentiment score of a text in [0, 4], null when it has no sentence."""
    return weighted_score(scored_sentences(text, lex))


def main_sentence(sentences) -> Column:
    """``struct(pos, class)`` of the longest sentence, the first on a tie; null when none."""
    best = F.array_max(
        F.transform(
            _col(sentences),
            lambda x: F.named_struct(F.lit("l"), x["length"], F.lit("p"), -x["pos"], F.lit("c"), x["class"]),
        )
    )
    return F.struct((-best["p"]).alias("pos"), best["c"].alias("class"))


# ---------------------------------------------------------------------------- table form


def split_sentences(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per sentence: ``key, pos, sentence, length`` (UTF-16 length)."""
    return df.select(key, F.posexplode(sentences_of(text)).alias("pos", "sentence")).select(
        key,
        F.col("pos").cast("int").alias("pos"),
        "sentence",
        text_length("sentence").cast("int").alias("length"),
    )


def tokenize_sentences(sentences: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per token: ``key, pos, tok_pos, token``."""
    return sentences.select(
        key, "pos", F.posexplode(tokens_of("sentence")).alias("tok_pos", "token")
    ).select(key, "pos", F.col("tok_pos").cast("int").alias("tok_pos"), "token")


def classify_sentences(sentences: DataFrame, lexicon: DataFrame, key: str = "doc_id") -> DataFrame:
    """Class per sentence by joining exploded tokens to the lexicon (table form).

    Each token carries the previous token of its sentence, so the negator rule needs no
    window; token weights come from an equi-join on the word, broadcast when the lexicon is
    small.  Sentences without tokens keep class 2.
    """
    words = tokens_of("sentence")
    pairs = F.transform(
        words,
        lambda t, i: F.struct(t.alias("token"), F.when(i > 0, F.get(words, i - 1)).alias("prev")),
    )
    toks = sentences.select(key, "pos", F.explode(pairs).alias("_t")).select(key, "pos", "_t.token", "_t.prev")
    lex = broadcast_if_small(lexicon.select("word", "weight", "negator").dropDuplicates(["word"]))
    w = lex.select(F.col("word").alias("token"), F.col("weight").alias("w"))
    negs = lex.filter("negator").select(F.col("word").alias("prev"), F.lit(True).alias("neg"))
    scored = toks.join(w, "token", "left").join(negs, "prev", "left")
    signed = F.coalesce("w", F.lit(0)) * F.when(F.col("neg"), -1).otherwise(1)
    sums = scored.groupBy(key, "pos").agg(F.sum(signed).alias("total"))
    out = sentences.join(sums, [key, "pos"], "left")
    klass = F.least(F.greatest(F.coalesce("total", F.lit(0)) + 2, F.lit(0)), F.lit(4)).cast("int")
    return out.select(key, "pos", "length", klass.alias("class"))


#: Adds a column ``class`` from 0 to 4 to rows with a ``sentence``: a lexicon, a trained model, a UDF.
Scorer = Callable[[DataFrame], DataFrame]


def lexicon_scorer(lex: Lexicon) -> Scorer:
    """Classes from word weights."""
    return lambda sentences: sentences.withColumn("class", sentence_class("sentence", lex))


def train_scorer(examples: DataFrame, features: int = 1 << 16, iterations: int = 30, regularization: float = 1e-5) -> Scorer:
    """A sentence classifier learned from rows ``(sentence, class)``.

    Multinomial logistic regression on a sentence's words and word pairs, hashed to ``features``
    columns.  A sentence that occurs several times is one row with as much weight.  With a single
    class among the examples, every sentence gets it; without examples, the neutral class 2.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, NGram

    distinct = (examples.groupBy("sentence", F.col("class").cast("double").alias("label"))
                .agg(F.count("*").cast("double").alias("weight")).withColumn("words", tokens_of("sentence")).checkpoint())
    labels = [r["label"] for r in distinct.select("label").distinct().limit(2).collect()]
    if len(labels) < 2:
        return lambda sentences: sentences.withColumn("class", F.lit(int(labels[0]) if labels else 2))
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    vectors = HashingTF(numFeatures=features, inputCol="terms", outputCol="vector")
    ready = lambda rows: vectors.transform(pairs.transform(rows).withColumn("terms", F.concat("words", "pairs")))
    fitted = LogisticRegression(featuresCol="vector", weightCol="weight", predictionCol="learned", family="multinomial",
                                maxIter=iterations, regParam=regularization).fit(ready(distinct))

    def scorer(sentences: DataFrame) -> DataFrame:
        found = fitted.transform(ready(sentences.withColumn("words", tokens_of("sentence"))))
        return found.select(*sentences.columns, F.col("learned").cast("int").alias("class"))

    return scorer


def score_texts(texts: DataFrame, scorer: Scorer, text: str = "text") -> DataFrame:
    """Rows ``(text, n_sentences, score)``: each distinct text, scored sentence by sentence.

    The score weighs classes by sentence length, as :func:`score_sentiment` does.  Texts without
    a sentence are left out.
    """
    pieces = split_sentences(texts.select(text).distinct(), text, text)
    return scorer(pieces).groupBy(text).agg(
        F.count("*").cast("int").alias("n_sentences"),
        (F.sum(F.col("class") * F.col("length")) / F.sum("length")).alias("score"))


def score_documents(docs: DataFrame, lexicon: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per-document ``score`` and ``n_sentences`` by the table form (joins and aggregates).

    Gives the same result as :func:`score_sentiment`; use it when the lexicon is too large to
    embed in the plan.  ``key`` must identify a document.
    """
    classes = classify_sentences(split_sentences(docs, key, text), lexicon, key)
    per_doc = classes.groupBy(key).agg(
        F.sum(F.col("class") * F.col("length")).alias("_num"),
        F.sum("length").alias("_den"),
        F.count(F.lit(1)).cast("int").alias("n_sentences"),
    )
    out = docs.select(key).join(per_doc, key, "left")
    return out.select(
        key,
        F.when(F.col("_den") > 0, F.col("_num").cast("double") / F.col("_den")).alias("score"),
        F.coalesce("n_sentences", F.lit(0)).alias("n_sentences"),
    )
