"""Score texts with an n-gram language model held in Elias-Fano tries.

A word gets a number from its rank among the words of its shard, so common words have small
numbers, which take little room on their way.  A block of documents then sends its distinct
n-grams once, with their training counts, to the shard of their first word.  The shard adds the
counts up and builds its trie: one level for each number of words, where a word is searched only
among the successors of its context.  Each n-gram gets its share of its context's occurrences,
and what the context leaves to unseen words goes by the context without its first word, down to
single words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.llm import elias_fano, exchange, hashing
from marketmood.llm.exchange import bounds_of, packed, unpacked
from marketmood.session import checkpoint_root, read_table, ship_with_tasks

for _module in (__name__, elias_fano.__name__, exchange.__name__, hashing.__name__):
    ship_with_tasks(_module)

END = np.uint64(1)
LEVELS, FLOOR = 255, -12.0  # codes of log10 probabilities from FLOOR to 0
ORDER = 3
LOOKUPS = 1 << 14  # n-grams searched at a time, few enough for the processor's cache


def tokens(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each closed by the end token, and the number of tokens of each."""
    data, offsets = hashing.text_bytes(pa.array(texts, pa.large_string()))
    powers, out, lengths = hashing.Powers(), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for i, j in hashing.chunks(offsets):
        words, firsts = hashing.words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], powers)
        out.append(np.insert(words, firsts[1:], END))
        lengths.append(np.diff(firsts) + 1)
    return np.concatenate(out), np.concatenate(lengths)


def shard_of(words: np.ndarray, shards: int) -> np.ndarray:
    return ((words >> np.uint64(20)) % np.uint64(shards)).astype(np.int32)


def training_totals(docs: DataFrame, shards: int) -> tuple[int, int]:
    """Number of tokens and of distinct tokens in some texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, n = np.unique(tokens(batch["text"])[0], return_counts=True)
            shard = shard_of(words, shards)
            for s in np.unique(shard):
                yield pd.DataFrame({"shard": [s], "n": [int(n[shard == s].sum())], "words": [words[shard == s].tobytes()]})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        words = np.unique(np.frombuffer(b"".join(rows["words"]), np.uint64))
        return pd.DataFrame({"n": [rows["n"].sum()], "words": [len(words)]})

    found = (docs.select("text").mapInPandas(count, "shard int, n long, words binary")
             .groupBy("shard").applyInPandas(merge, "n long, words long"))
    n, words = found.agg(F.sum("n"), F.sum("words")).first()
    return n or 0, words or 0


class NgramTrie:
    """The n-grams of training with their counts, one Elias-Fano level for each number of words.

    A level holds the successors of all contexts, one context after the other.  Its words are
    rising within a context; adding the last value of the context before makes the whole level rise.
    """

    def __init__(self, vocabulary: int) -> None:
        self.vocabulary, self.levels, self.pointers, self.counts = vocabulary, [], [], []

    def add_level(self, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> None:
        """Add n-grams, sorted by context (a place in the level before, 0 in the first) and word."""
        starts = np.searchsorted(contexts, np.arange((len(self.counts[-1]) if self.counts else 1) + 1))
        lasts = np.where(np.diff(starts) > 0, words[starts[1:] - 1], 0) if len(words) else np.zeros(len(starts) - 1, np.int64)
        values = words + (np.cumsum(lasts) - lasts)[contexts]
        self.levels.append(elias_fano.EliasFano(values, int(lasts.sum()) + self.vocabulary))
        self.pointers.append(elias_fano.EliasFano(starts, len(words)))
        self.counts.append(elias_fano.mapped(counts))

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Places of some words among the successors of their contexts in the last level, or -1."""
        found = np.full(len(words), -1)
        level, pointers = self.levels[-1], self.pointers[-1]
        for a in range(0, len(words) if level.n else 0, LOOKUPS):
            known = a + np.flatnonzero(contexts[a:a + LOOKUPS] >= 0)
            begin, end = pointers.get(contexts[known]), pointers.get(contexts[known] + 1)
            some = begin < end
            known, begin, end = known[some], begin[some], end[some]
            base = np.where(begin > 0, level.get(np.maximum(begin - 1, 0)), 0)
            found[known] = level.find(base + words[known], begin, end)
        return found

    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the last level's shares of their contexts, and what each context leaves to unseen words."""
        pointers = self.pointers[-1]
        starts = np.concatenate([pointers.get(np.arange(a, min(a + LOOKUPS, pointers.n))) for a in range(0, pointers.n, LOOKUPS)])
        kinds, counts = np.diff(starts), self.counts[-1]
        total = np.diff(np.concatenate([[0], np.cumsum(counts)])[starts]) + kinds
        share = np.log10(counts / np.repeat(total, kinds))
        codes = np.clip(np.rint((1 - share / FLOOR) * LEVELS), 1, LEVELS).astype(np.uint8)
        return codes, np.where(kinds > 0, kinds / np.maximum(total, 1), 1.0).astype(np.float32)


class BlockWords:
    """The distinct words of a block, sorted by shard, and which of them each token is."""

    def __init__(self, docs: pd.DataFrame, shards: int) -> None:
        all_tokens, self.lengths = tokens(docs["text"])
        self.text = np.repeat(np.arange(len(docs)), self.lengths)
        self.trained = docs["trained"].to_numpy(bool)[self.text]
        words, at = np.unique(all_tokens, return_inverse=True)
        order = np.argsort(shard_of(words, shards), kind="stable")
        self.words = words[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.at, self.end = place[at], place[np.searchsorted(words, END)]
        self.bounds = np.searchsorted(shard_of(self.words, shards), np.arange(shards + 1))

    def counts(self, at: np.ndarray, n: int) -> np.ndarray:
        """How often training has each of ``n`` words or n-grams; ``at`` has that of each token, or -1."""
        return np.bincount(at[self.trained & (at >= 0)], minlength=n)

    def levels(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For 2 to ``order`` words: context and last word of each distinct n-gram, and that of each token.

        A context is a place in the level before.  N-grams do not reach back beyond the end token
        that stands before a text; tokens without one have -1.
        """
        starts, at = np.cumsum(self.lengths) - self.lengths, self.at
        for n in range(2, order + 1):
            context = np.concatenate([[self.end], at[:-1]])
            if n > 2:
                context[starts] = -1
            whole = np.flatnonzero(context >= 0)
            keys, own = np.unique(context[whole] << 32 | self.at[whole], return_inverse=True)
            at = np.full(len(context), -1)
            at[whole] = own
            yield keys >> 32, keys & 0xFFFFFFFF, at


def _number_words(rows: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Number a shard's words by falling count; no two shards share a number."""
    words, at = np.unique(unpacked(rows["words"], np.uint64), return_inverse=True)
    counts = np.bincount(at, unpacked(rows["counts"], np.int64), len(words))
    numbers = np.empty(len(words), np.int64)
    numbers[np.argsort(-counts, kind="stable")] = np.arange(len(words)) * shards + rows["shard"].iloc[0]
    ends = bounds_of(rows["words"])
    return pd.DataFrame({"block": rows["block"], "shard": rows["shard"],
                         "numbers": [packed(numbers[at[a:b]]) for a, b in pairwise(ends)]})


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """Build a shard's trie from all blocks, level by level, and look their n-grams up in it."""
    rows = rows.sort_values(["level", "block"])
    vocabulary = 1 + max(int(unpacked([part], np.int64).max(initial=0)) for part in rows["words"])
    trie, out, contexts = NgramTrie(vocabulary), [], None
    for level, asked in rows.groupby("level"):
        keys = unpacked(asked["words"], np.int64)
        if contexts is None:
            contexts = np.zeros(len(keys), np.int64)
        known = np.flatnonzero(contexts >= 0)
        places = np.full(len(keys), -1)
        keys, own = np.unique(contexts[known] * vocabulary + keys[known], return_inverse=True)
        counts = np.bincount(own, unpacked(asked["counts"], np.int64)[known], len(keys)).astype(np.int64)
        contexts, words = np.divmod(keys, vocabulary)
        del keys
        trained = counts > 0
        trie.add_level(contexts[trained], words[trained], counts[trained])
        places[known] = trie.find(contexts, words)[own]
        del known, own, counts, words
        codes, unseen = trie.shares()
        if level > 1:
            out[-1]["unseen"] = [packed(np.append(unseen, np.float32(1))[before[a:b]]) for a, b in pairwise(ends)]
        ends = bounds_of(asked["words"])
        values = np.append(trie.counts[-1], 0) if level == 1 else np.append(codes, np.uint8(0))
        out.append(pd.DataFrame({"block": asked["block"], "shard": asked["shard"], "level": level, "unseen": b"",
                                 "found": [packed(values[places[a:b]]) for a, b in pairwise(ends)]}))
        before, contexts = places, np.repeat(places, unpacked(asked["fans"], np.int64))
    return pd.concat(out)


def score_texts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Score ``(doc_id, text, trained)`` with a model learned from the rows marked ``trained``.

    ``order`` is the number of words of the longest n-grams, 2 or more: each word is judged by up
    to ``order - 1`` words before it.  Returns ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one single-word log10 probability) and ``score`` (that of
    the n-gram model).  Words are lower-cased (A-Z); every text, also a null or empty one, closes
    with the end token, which also stands before its first word.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    checkpoint_root(docs.sparkSession)
    shards = exchange.block_count(docs)
    total, distinct = training_totals(docs.filter("trained"), shards)
    all_words = float(total + distinct + 1)
    rows = docs.select("doc_id", "text", "trained", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).alias("block"))

    def list_words(docs: pd.DataFrame) -> pd.DataFrame:
        block = BlockWords(docs, shards)
        counts = block.counts(block.at, len(block.words))
        return pd.DataFrame([(docs["block"].iloc[0], s, packed(block.words[a:b]), packed(counts[a:b]))
                             for s, (a, b) in enumerate(pairwise(block.bounds)) if a < b],
                            columns=["block", "shard", "words", "counts"])

    def number_words(rows: pd.DataFrame) -> pd.DataFrame:
        return _number_words(rows, shards)

    def ask(docs: pd.DataFrame, named: pd.DataFrame) -> pd.DataFrame:
        block, out = BlockWords(docs, shards), []
        numbers, bounds = unpacked(named.sort_values("shard")["numbers"], np.int64), block.bounds
        words, at, levels = np.arange(len(numbers)), block.at, block.levels(order)
        for level in range(1, order + 1):
            contexts, nexts, next_at = next(levels, (np.zeros(0, np.int64),) * 3)
            counts, fans = block.counts(at, len(words)), np.bincount(contexts, minlength=len(words))
            out += [(docs["block"].iloc[0], s, level, packed(numbers[words[a:b]]), packed(counts[a:b]), packed(fans[a:b]))
                    for s, (a, b) in enumerate(pairwise(bounds)) if block.bounds[s] < block.bounds[s + 1]]
            words, at, bounds = nexts, next_at, np.searchsorted(contexts, bounds)
        return pd.DataFrame(out, columns=["block", "shard", "level", "words", "counts", "fans"])

    def score(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block, answers = BlockWords(docs, shards), answers.sort_values(["level", "shard"])
        of_level = {level: found for level, found in answers.groupby("level")}
        counts = unpacked(of_level[1]["found"], np.int64)
        single = ((counts + 1) / all_words)[block.at]
        chance = single.copy()
        for level, (contexts, _, at) in enumerate(block.levels(order), 2):
            codes, unseen = unpacked(of_level[level]["found"], np.uint8), unpacked(of_level[level - 1]["unseen"], np.float32)
            share, whole = np.where(codes > 0, 10 ** ((1 - codes / LEVELS) * FLOOR), 0.0), at >= 0
            chance[whole] = share[at[whole]] + unseen[contexts][at[whole]] * chance[whole]
        add = lambda values: np.bincount(block.text, values, len(docs))
        return pd.DataFrame({
            "doc_id": docs["doc_id"].astype("Int64"), "n_tokens": block.lengths,
            "n_known": add(counts[block.at] > 0).astype(np.int64), "train_tokens": total,
            "base_score": add(np.log10(single)), "score": add(np.log10(chance))})

    named = (rows.groupBy("block").applyInPandas(list_words, "block long, shard int, words binary, counts binary")
             .groupBy("shard").applyInPandas(number_words, "block long, shard int, numbers binary"))
    answers = (rows.groupBy("block").cogroup(named.groupBy("block"))
               .applyInPandas(ask, "block long, shard int, level int, words binary, counts binary, fans binary")
               .groupBy("shard").applyInPandas(_answer, "block long, shard int, level int, unseen binary, found binary"))
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def is_scored_only(doc_id, parts: int = 7, part: int = 2):
    """The fold of documents that the model is not trained on, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents, with a seventh of them held out of training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_texts(docs.withColumn("trained", ~is_scored_only(F.col("doc_id"))))
    return scored.select("doc_id", is_scored_only(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
