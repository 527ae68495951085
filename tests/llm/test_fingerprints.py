"""Fingerprints of made-up texts, against the word runs that they stand for."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marketmood.llm import fingerprints


def made_up_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(words))


def runs(text: str) -> set[tuple[str, ...]]:
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def sketches(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return rows.select("id", fingerprints.kept_hashes(F.col("text")).alias("sketch"))


def test_a_part_is_found_in_a_very_long_text(spark):
    long = made_up_text(1, 20_000)
    part, half = " ".join(long.split()[5_000:5_600]), made_up_text(2, 300)
    rows = sketches(spark, [long, part, " ".join(long.split()[:300]) + " " + half, made_up_text(3, 600)])
    pairs = rows.filter("id = 0").select(F.col("sketch").alias("whole")).join(rows)
    near = {r["id"]: r["near"] for r in pairs.select("id", fingerprints.containment(F.col("whole"), F.col("sketch")).alias("near")).collect()}
    assert near[0] == near[1] == 1 and near[2] == pytest.approx(0.5, abs=0.15) and near[3] == 0


def test_fingerprints_merge(spark):
    a, b = made_up_text(4, 400), made_up_text(5, 400)
    parts = [*map(set, (r["sketch"] for r in sketches(spark, [a, b, a + " " + b]).orderBy("id").collect()))]
    assert parts[0] | parts[1] <= parts[2] and len(parts[2] - parts[0] - parts[1]) <= 4


def test_texts_with_few_or_no_words(spark):
    got = [r["sketch"] for r in sketches(spark, [None, "", " \n", "one", "two", "one two three four five"]).orderBy("id").collect()]
    assert got[:3] == [[], [], []] and all(len(x) == 1 for x in got[3:]) and got[3] != got[4]


def test_each_document_meets_the_next(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "ORDERED_ROWS", 3)  # several ranges
    texts = {3: made_up_text(6, 90), 10: "short", 11: None, 12: made_up_text(7, 200), 40: made_up_text(8, 60),
             41: made_up_text(8, 60), 50: "", -5: made_up_text(9, 7), 900: made_up_text(10, 300)}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, id int")
    got = {r["doc_id"]: r for r in fingerprints.compare_with_next(docs).withColumn(
        "near", fingerprints.containment(F.col("sketch"), F.col("next_sketch"))).collect()}
    order = sorted(texts)
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        text, start = texts[i] or "", texts[after] or ""
        cut = len(text) // 4
        assert got[i]["edited"] == text[:len(text) - cut] + start[:cut]
        assert got[i]["near"] == (runs(text) == runs(start))


def test_repeated_and_missing_ids_keep_their_rows(spark):
    rows = [(None, "no id at all here"), (1, "one text of this id"), (1, "another text of it"), (1, "another text of it"), (2, None)]
    got = fingerprints.compare_with_next(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in got) == sorted((i or 0, t or "") for i, t in rows)
    assert fingerprints.compare_with_next(spark.createDataFrame([], "doc_id long, text string")).count() == 0
