"""Embedding codes against plain integer arithmetic, on made-up vectors with odd ones."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from marketmood.llm import vector_codes


def plain_codes(vectors, parts, entries, rounds):
    """Codes and errors of integer vectors in order of their ids, one number at a time."""
    width = len(vectors[0]) // parts
    cut = [[v[k * width:(k + 1) * width] for v in vectors] for k in range(parts)]
    books = [list(part[:entries]) for part in cut]
    far = lambda x, c: sum((a - b) ** 2 for a, b in zip(x, c, strict=True))
    own = lambda part, book: [min(range(len(book)), key=lambda e: (far(x, book[e]), e)) for x in part]
    for _ in range(rounds):
        for k, part in enumerate(cut):
            nearest = own(part, books[k])
            for e in set(nearest):
                mine = [x for x, n in zip(part, nearest, strict=True) if n == e]
                books[k][e] = [sum(c) // len(mine) for c in zip(*mine, strict=True)]
    codes = [own(part, book) for part, book in zip(cut, books, strict=True)]
    errors = [sum(far(cut[k][i], books[k][codes[k][i]]) for k in range(parts)) for i in range(len(vectors))]
    return ["".join(f"{c[i]:02x}" for c in codes) for i in range(len(vectors))], errors, books


def test_codes_match_plain_arithmetic(spark):
    rng = random.Random(4)
    good = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(60)]
    good[7] = good[6]  # a repeated vector
    good[50] = [30.0] * 8
    odd = [None, [None] + [0.0] * 7, [math.nan] * 8, [math.inf] * 8]
    rows = [(i, v, i % 3 or None, "x") for i, v in enumerate(good)] + [(100 + i, v, 1, "x") for i, v in enumerate(odd)]
    rng.shuffle(rows)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string")
    got, books = vector_codes.compress(vectors, parts=4, entries=5, rounds=3)
    got = {r["vec_id"]: (r["code"], r["error"]) for r in got.collect()}
    steps = [[math.floor(4096 * float(np.float32(x))) for x in v] for v in good]
    codes, errors, expected = plain_codes(steps, 4, 5, 3)
    assert got == {i: x for i, x in enumerate(zip(codes, errors, strict=True))}
    assert books.tolist() == expected


def test_short_vectors_are_filled_up_and_few_give_few_entries(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (None, []), (1, [1.0, 2.0, 3.0])]
    vectors = spark.createDataFrame([(*r, None) for r in rows], "vec_id long, embedding array<double>, label int")
    got, books = vector_codes.compress(vectors, parts=2)
    assert sorted((r["code"], r["error"]) for r in got.collect()) == [("0000", 0), ("0000", 0), ("0202", 0)]
    assert books.shape == (2, 3, 2)


@pytest.mark.parametrize("embedding", ["array<float>", "array<double>"])
def test_no_vectors_give_no_codes(spark, embedding):
    vectors = spark.createDataFrame([(1, None, 1)], f"vec_id long, embedding {embedding}, label int")
    assert vector_codes.compress(vectors)[0].count() == 0


def test_products_of_large_integers_are_exact():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(1 << 29), 1 << 29, (20, 9)), rng.integers(-(1 << 29), 1 << 29, (7, 9))
    exact = [[sum(x * y for x, y in zip(u, v, strict=True)) for v in b.tolist()] for u in a.tolist()]
    assert vector_codes.exact_products(a, b).tolist() == exact
