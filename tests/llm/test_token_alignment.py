"""Token alignment against a plain comparison of token ends, on made-up texts with odd ones."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketmood.llm import token_alignment as alignment

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
TEXTS = ["Plain words, twice: words.", "", None, " ", "two  spaces ", "\n\tlines\n \nand tabs x", "naïve 北京 🎉🎉",
         "a▁b is not spelled by its pieces", "<|endoftext|> </s> as plain text", "x" * 3000, "= " * 2000, "repeated", "repeated"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES]


def test_products_find_pairs_of_tokens():
    a, b = np.array([2, 3, 1]), np.array([1, 1, 4])  # ends 2, 5, 6 and 1, 2, 6
    shared = alignment.overlaps(a, b)
    assert list(zip(*map(np.ndarray.tolist, shared), strict=True)) == [(0, 0, 1), (0, 1, 1), (1, 2, 3), (2, 2, 1)]
    ends = alignment.common_ends(a, b, shared)
    assert [x.tolist() for x in ends] == [[0, 2], [1, 2]]
    assert [x.tolist() for x in alignment.group_links(3, 3, ends)] == [[0, 0, 1, 2], [0, 1, 2, 2]]


def test_alignment_matches_a_comparison_of_token_ends(spark, files):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string")
    rows, pairs = alignment.align(docs, *files)
    got = {r["doc_id"]: r for r in alignment.with_link_counts(rows, pairs).collect()}
    tokens, expected, seen = alignment.Tokenizers(*files), {}, Counter()
    byte_level = Tokenizer.from_file(files[0])
    byte_level.encode_special_tokens = True
    for i, text in enumerate(TEXTS):
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = tokens.b.encode(text) if text else []
        joined = [b"".join(table[n] for n in ids) for table, ids in ((tokens.a_bytes, a), (tokens.b_bytes, b))]
        if not text or joined != [(" " + text).encode()] * 2:
            a = b = []
        ends = {int(end): n for n, end in enumerate(np.cumsum([len(tokens.a_bytes[t]) for t in a]))}
        links = [(ends[int(end)], n) for n, end in enumerate(np.cumsum([len(tokens.b_bytes[t]) for t in b])) if int(end) in ends]
        groups, i0, j0 = [], 0, 0
        for i1, j1 in links:
            groups.append(",".join(map(str, a[i0:i1 + 1])) + "|" + ",".join(map(str, b[j0:j1 + 1])))
            i0, j0 = i1 + 1, j1 + 1
        ids = [(a[x], b[y]) for x, y in links]
        seen.update(ids)
        expected[i] = len(a), len(b), ";".join(groups), ids
    highest = defaultdict(int)
    for (_, b), n in seen.items():
        highest[b] = max(highest[b], n)
    for i, (n_a, n_b, groups, ids) in expected.items():
        row = got[i]
        assert (row["n_a"], row["n_b"], row["groups"], row["n_links"]) == (n_a, n_b, groups, len(ids))
        assert row["n_best"] == sum(seen[x] == highest[x[1]] for x in ids)
        assert row["count_sum"] == sum(seen[x] for x in ids)
    assert got[7]["n_a"] == 0 and got[8]["n_a"] > 0


def test_no_documents_give_no_rows(spark, files):
    rows, pairs = alignment.align(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert alignment.with_link_counts(rows.withColumn("x", F.lit(1)), pairs).count() == 0
