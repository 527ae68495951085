"""The training-data operators on small made-up tables with odd rows, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketmood.llm import (
    components,
    elias_fano,
    exchange,
    language,
    line_rules,
    main_text,
    mixing,
    near_duplicates,
    ngram_score,
    packing,
    repeated_text,
    url_rules,
    vector_duplicates,
)

DOC = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, a near copy, a shared passage, nulls, an empty and a long text."""
    long, passage = made_up_text(1, 3000), made_up_text(2, 60)
    base = made_up_text(3, 100)
    texts = [base, base, base + " one more word", made_up_text(4, 80) + passage, passage + made_up_text(5, 90),
             None, "", " \n ", "short", long, made_up_text(6, 50), made_up_text(7, 40)]
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, 0) for i, t in enumerate(texts)]
    rows += [rows[-1], (None, made_up_text(8, 30), None, None, None)]
    return spark.createDataFrame(rows, DOC)


@pytest.mark.parametrize("block_bytes", [1 << 23, 1500])
def test_repeated_passages_match_brute_force(docs, monkeypatch, block_bytes):
    monkeypatch.setattr(exchange, "BLOCK_BYTES", block_bytes)
    raw = [(r["text"] or "").encode() for r in docs.collect()]
    seen = Counter(b[i:i + 200] for b in raw for i in range(len(b) - 199))
    expected = []
    for b in raw:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if seen[b[i:i + 200]] > 1:
                gone[i:i + 200] = True
        expected.append((len(b), int(gone.sum()), hashlib.sha256(np.frombuffer(b, np.uint8)[~gone].tobytes()).hexdigest()))
    got = repeated_text.cut_repeats(docs).select("n_bytes", "n_removed", F.sha2("kept", 256)).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert sum(e[1] for e in expected) > 0


def test_repeated_keys_are_marked_over_all_blocks():
    rng = np.random.default_rng(3)
    own = rng.integers(0, 1 << 63, 50, dtype=np.uint64) * np.uint64(2)
    blocks = [own[rng.integers(0, 50, n)] for n in (40, 0, 1, 25)]
    asked = [exchange.questions(k, keys, 5) for k, keys in enumerate(blocks)]
    shards = pd.concat(asked).groupby("shard")
    answers = pd.concat([exchange._compare(rows) for _, rows in shards])
    got = [exchange.answered(keys, answers[answers["block"] == k]) for k, keys in enumerate(blocks)]
    times = Counter(np.concatenate(blocks).tolist())
    firsts = Counter(key for keys, found in zip(blocks, got, strict=True) for key, f in zip(keys.tolist(), found, strict=True) if f == 3)
    assert all((f > 0) == (times[key] > 1) for keys, found in zip(blocks, got, strict=True)
               for key, f in zip(keys.tolist(), found, strict=True))
    assert firsts == {key: 1 for key, n in times.items() if n > 1}


def test_near_duplicates_find_copies_and_leave_others(docs):
    groups = {r["doc_id"]: r["group_id"] for r in near_duplicates.text_groups(docs).collect()}
    assert groups == {i: 0 if i in (0, 1, 2) else i for i in range(12)}


@pytest.mark.parametrize("block_texts", [1500, 7])
def test_near_duplicates_link_through_any_member_of_a_group(spark, monkeypatch, block_texts):
    """Made-up copies with growing edits: most pairs are too far apart, yet neighbours link them all."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block_texts)
    words, fresh = made_up_text(21, 400).split(), made_up_text(22, 400).split()
    chain = [" ".join(fresh[:12 * k] + words[12 * k:]) for k in range(34)]
    passage = " ".join(made_up_text(23, 60).split())
    apart = [passage + " " + made_up_text(100 + k, 60) for k in range(60)]  # share a passage only
    docs = spark.createDataFrame(list(enumerate(chain + apart)), "doc_id long, text string")
    groups = {r["doc_id"]: r["group_id"] for r in near_duplicates.text_groups(docs).collect()}
    assert groups == {i: 0 if i < len(chain) else i for i in range(len(chain + apart))}


def test_links_are_joined_to_the_smallest_id():
    ids, lowest = near_duplicates.joined(np.array([9, 5, 7, 30]), np.array([7, 9, 2, 20]))
    assert dict(zip(ids.tolist(), lowest.tolist(), strict=True)) == {5: 2, 7: 2, 9: 2, 30: 20}
    assert not len(near_duplicates.joined(np.zeros(0, np.int64), np.zeros(0, np.int64))[0])


def test_mix_takes_whole_documents_up_to_targets(docs):
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    rows = mixing.apply_mix(sized, mixing.plan_mix(sized)).collect()
    assert len(rows) == docs.count()
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) and r["target"] <= 2 * r["source_size"] for r in rows)


def test_targets_share_the_budget_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 100)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes, 1.5, (3, 1, 2), 2).collect()}
    assert got["a"] == 20 and got["b"] == pytest.approx(295 / 3) and got[None] == pytest.approx(590 / 3)


def test_packing_fills_sequences_without_gaps():
    histogram = {1024: 3, 700: 40, 324: 35, 512: 21, 100: 60, 24: 9}
    slots = packing.plan_sequences(histogram, 1024)
    ends = {length: [*group["first"][1:], histogram[length]] for length, group in slots.groupby("length")}
    fill = Counter()
    for length, group in slots.groupby("length"):
        for (_, s), end in zip(group.iterrows(), ends[length], strict=True):
            for k in range(end - s["first"]):
                fill[s["sequence"] + k] += length
    total = sum(k * n for k, n in histogram.items())
    assert sum(fill.values()) == total and max(fill.values()) <= 1024
    assert len(fill) <= total / 1024 * 1.05 + 1


def test_languages_are_told_apart_on_unseen_texts(spark):
    rng = random.Random(9)
    made = {"xx": ["tha", "ing", "wor", "the"], "yy": ["cion", "ado", "os", "que"]}  # made-up languages
    rows = [(i, " ".join("".join(rng.choices(made[lang], k=2)) for _ in range(20)), lang)
            for i, lang in enumerate(["xx", "yy"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(docs.filter("doc_id < 60"))
    odd = spark.createDataFrame([(90, None, None), (91, "12 !", None)], docs.schema)
    found = docs.filter("doc_id >= 60").union(odd).select("lang", language.predicted_language(F.col("text"), model).alias("p"))
    assert all(r["p"]["lang"] == (r["lang"] or "und") for r in found.collect())


def test_line_rules_count_repeats_and_keep_prose(spark):
    prose = made_up_text(11, 60)
    loop = "a b c d e f g h " * 10
    menu = "Home | News | Sport | Shop\n" * 10
    rows = spark.createDataFrame([(0, prose), (1, loop), (2, menu), (3, None), (4, prose + "\n" + prose)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in line_rules.clean_lines(rows).collect()}
    assert [got[i]["kept"] for i in range(5)] == [True, False, False, False, False]
    assert (got[1]["n_repeat_words"], got[4]["n_repeat_words"], got[4]["n_dup_lines"]) == (80, 120, 1)


def test_url_rules_longest_written_rule_wins_and_mined_rules_block(spark):
    urls = ["http://a.example.com/en/1", "http://WWW.example.com/en/1", "https://x.net/fr/2?q", "x.com/en/", None, "http://bad.org/p"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([(["bad", "org"], True)] * 30 + [(["good", "org"], False)] * 30, "words array<string>, bad boolean")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, url_rules.mine_rules(labelled)).collect()}
    assert got == {0: ("example.com/en/", "block"), 1: ("www.example.com/en/", "allow"), 2: ("net/fr/", "block"),
                   3: (None, "allow"), 4: (None, "allow"), 5: (None, "block")}


def test_vectors_link_as_in_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 16))
    x[30:50] = x[0] + rng.normal(size=(20, 16)) * 0.12
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)] + [(60, None, 1), (61, [0.0] * 16, 1), (62, [float("nan")] * 16, 0)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    same = np.equal.outer(np.arange(60) % 2, np.arange(60) % 2)
    expected = ((unit @ unit.T >= 0.98) & same).sum(1) - 1
    got = vector_duplicates.vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    links = {r["vec_id"]: r["n_links"] for r in got.collect()}
    assert len(links) == 63 and sum(links.values()) >= 0.9 * expected.sum() > 0
    assert all(links[i] <= n for i, n in enumerate(expected))


def test_components_reach_along_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20, 40)] + [(3, 50), (50, 7)], "a long, b long")
    roots = {r["id"]: r["root"] for r in components.components(links).collect()}
    assert roots == {**dict.fromkeys(range(21, 41), 20), 50: 3, 7: 3}


def test_elias_fano_round_trip():
    values = np.unique(np.random.default_rng(1).integers(0, 10**9, 5000))
    sequence = elias_fano.EliasFano(values, 10**9)
    assert (sequence.get(np.arange(len(values))) == values).all()
    assert (sequence.find(values) == np.arange(len(values))).all()
    assert (sequence.find(np.setdiff1d(values + 1, values)) == -1).all()


def test_scores_count_known_tokens(docs):
    rows = ngram_score.score_texts(docs.withColumn("trained", F.coalesce(F.col("doc_id") != 9, F.lit(True)))).collect()
    words = {r["doc_id"]: len(re.findall(r"\S+", r["text"] or "")) + 1 for r in docs.collect()}
    assert all(r["n_tokens"] == words[r["doc_id"]] and r["score"] < 0 for r in rows)
    assert all(r["n_known"] == r["n_tokens"] for r in rows if r["doc_id"] != 9)


def test_scores_use_the_whole_context(spark):
    """Against brute force; the last two texts have the same known pairs, but only one has known triples."""
    texts = ["a b c", "d b e", "a b c", "d b e", "", "x a b d", "b c e a", "a b c", "a b e"]
    rows = spark.createDataFrame([(i, t, i < 7) for i, t in enumerate(texts)], "doc_id long, text string, trained boolean")
    lines = [["", *t.split(), ""] for t in texts]
    seen, words = Counter(), Counter(w for line in lines[:7] for w in line[1:])
    for line in lines[:7]:
        seen.update(tuple(line[i - n:i + 1]) for i in range(1, len(line)) for n in range(1, min(i, 3) + 1))

    def chance(context, word):
        if not context:
            return (words[word] + 1) / (words.total() + len(words) + 1)
        after = [n for gram, n in seen.items() if gram[:-1] == context]
        lower = chance(context[1:], word)
        return (seen[*context, word] + len(after) * lower) / (sum(after) + len(after)) if after else lower

    for order in (2, 3, 4):
        got = {r["doc_id"]: r["score"] for r in ngram_score.score_texts(rows, order).collect()}
        for i, line in enumerate(lines):
            expected = sum(np.log10(chance(tuple(line[max(0, k - order + 1):k]), line[k])) for k in range(1, len(line)))
            assert abs(got[i] - expected) < 0.025 * (len(line) - 1)
        assert (got[7] - got[8] > 0.2) == (order > 2)


def test_main_text_is_learned_from_labelled_pages(spark):
    page = lambda k: (f"<nav><a href=x>Menu {k}</a></nav><article><h1>Head {k}</h1><p>Body &amp; text\n {k}.</article><footer>Foot</footer>",
                      f"Head {k}\n\nBody & text {k}.")
    model = main_text.train_main_text(spark.createDataFrame([page(k) for k in range(30)], "html string, text string"))
    html, text = page(99)
    got = main_text.extract_main_text(spark.createDataFrame([(html,), (None,), ("",)], "html string"), model).collect()
    assert [r["text"] for r in got] == [text, "", ""]
