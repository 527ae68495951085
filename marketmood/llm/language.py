"""Identify the language of whole texts by logistic regression on character n-grams.

Features are TF-IDF weights of hashed runs of one to three characters, letters only, with one
space for whatever stands between words.  The multinomial model is sparse: it is trained
online with follow-the-regularised-leader and an elastic-net penalty, then its confidence is
calibrated by a temperature fitted on rows kept out of training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.llm.vectors import summed_counts
from marketmood.session import read_table, ship_with_tasks

ship_with_tasks(__name__)

BITS = 16
UNKNOWN = "und"
#: Labelled rows that the model is fitted on, over all languages (an expected number).
TRAINING_ROWS = 4_000


def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def hashed_grams(text: str, is_letter: np.ndarray) -> np.ndarray:
    """Hash buckets of all runs of one to three characters in a text; none without letters."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    letter = is_letter[points]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    points = np.where(letter, points, 32)[keep].astype(np.uint32)
    if not letter.any():
        return points[:0]
    runs, code = [], np.uint32(0)
    for n in range(min(3, len(points))):
        code = (code[:-1] if n else code) * np.uint32(0x01000193) + points[n:] + np.uint32(1)
        runs.append((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
    return np.concatenate(runs)


#: Share of the held-out labelled texts that may score below what counts as sure.
UNSURE_SHARE = 0.001


@dataclass
class LanguageModel:
    """Languages, their weight for each bucket (with its IDF folded in), biases and temperature.

    ``least_score`` is the score that nearly all labelled texts held out of training reach.
    """

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float = 0.0


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 3, rate: float = 0.5,
             l1: float = 0.02, l2: float = 0.02) -> np.ndarray:
    """Weights (bucket x class) from sparse rows ``(buckets, values, class)``; the last bucket is the bias."""
    z, n = np.zeros(((1 << BITS) + 1, classes)), np.zeros(((1 << BITS) + 1, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2), 0.0)

    for _ in range(epochs):
        for buckets, values, label in rows:
            w = weights(z[buckets], n[buckets])
            error = _softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            before = n[buckets]
            n[buckets] = before + gradient**2
            z[buckets] += gradient - (np.sqrt(n[buckets]) - np.sqrt(before)) / rate * w
    return weights(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the true classes are most likely."""
    grid = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def train_language_model(docs: DataFrame, rows: int = TRAINING_ROWS, scale: float = 20.0) -> LanguageModel:
    """Train on ``(doc_id, text, lang)``; rows without text or language are left out.

    Document frequencies come from all rows.  The model is fitted on about ``rows`` of them,
    the same number for each language, chosen by a hash of the row.
    """
    docs = docs.filter("text is not null and lang is not null")
    counts = {r["lang"]: r["n"] for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0), 1.0)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        is_letter, out = letters(), np.zeros((1 << BITS) + 1, np.int64)
        for batch in batches:
            for text in (value.as_py() for value in batch.column("text")):
                seen = np.zeros((1 << BITS) + 1, bool)
                seen[hashed_grams(text, is_letter)] = seen[-1] = True
                out += seen
        return out

    found = summed_counts(docs.select("text"), (1 << BITS) + 1, frequencies)
    idf = np.log((found[-1] + 1) / (found[:-1] + 1)) + 1

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        is_letter = letters()
        for batch in batches:
            made = [np.unique(hashed_grams(text, is_letter), return_counts=True) for text in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "buckets": [b.astype("<i4").tobytes() for b, _ in made],
                                "counts": [c.astype("<i4").tobytes() for _, c in made]})

    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, rows / len(counts) / n)])
    order = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    sample = docs.filter(order < share[F.col("lang")]).select("lang", "text")
    examples = []
    for row in sample.mapInPandas(vectors, "lang string, buckets binary, counts binary").collect():
        buckets, n = np.frombuffer(row["buckets"], "<i4"), np.frombuffer(row["counts"], "<i4")
        if len(buckets):
            values = np.append(n / n.sum() * idf[buckets] * scale, 1.0)
            examples.append((np.append(buckets, 1 << BITS), values, languages.index(row["lang"])))
    examples.sort(key=lambda e: (int(e[0].sum()) * 2654435761 % 2**32, len(e[0])))  # mixes the languages
    weights = fit_ftrl([e for k, e in enumerate(examples) if k % 5], len(languages))
    held = examples[::5]
    temperature, least = 1.0, 0.0
    if held:
        logits = np.array([v @ weights[b] for b, v, _ in held])
        temperature = fit_temperature(logits, np.array([c for *_, c in held]))
        least = float(np.quantile([_softmax(x / temperature).max() for x in logits], UNSURE_SHARE))
    return LanguageModel(languages, (weights[:-1] * idf[:, None] * scale).astype(np.float32), weights[-1], temperature, least)


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """``struct(lang, score)`` of a text: the likeliest language and its calibrated probability.

    A text that is null or has no letter is ``und`` with score 0; so is every text when the
    model knows no language.
    """
    @F.pandas_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        is_letter = letters()
        for texts in batches:
            out = []
            for text in texts:
                grams = hashed_grams(text or "", is_letter)
                if len(grams) and model.languages:
                    total = np.zeros(len(model.languages))
                    for at in range(0, len(grams), 1 << 16):  # stays in the cache
                        total += model.weights.take(grams[at:at + (1 << 16)], axis=0).sum(0)
                    p = _softmax((total / len(grams) + model.bias) / model.temperature)
                    out.append((model.languages[int(p.argmax())], float(p.max())))
                else:
                    out.append((UNKNOWN, 0.0))
            yield pd.DataFrame(out, columns=["lang", "score"])

    return predict(text)


def is_held_out(doc_id: Column, parts: int = 5) -> Column:
    """One of ``parts`` folds by a checksum of the id; a null id is never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 0, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = is_held_out(F.col("doc_id"))
    model = train_language_model(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predicted_language(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose language the model can tell.

    Left out are texts without letters, and texts that the model is less sure of than of all but
    ``UNSURE_SHARE`` of the labelled texts held out of its training.  Where no document has a
    label, nothing can be told, and all documents with letters stay.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    row = docs.select(F.struct(*docs.columns).alias("row"), predicted_language(F.col("text"), model).alias("found"))
    sure = (F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= model.least_score)
    return row.filter(sure).select("row.*")
