"""Align the tokens of two tokenizers over the same bytes.

Each tokenization is a sparse matrix with a row per token and a column per byte that the token
covers.  The product of one with the other's transpose has an entry for each pair of tokens that
share bytes.  Those among them that end together cut the text into groups, and the product of
the tokens' group matrices has an entry for each pair of tokens in one group.

Both tokenizers start a new token at a space after a visible character, so a text is aligned run
by run, and each distinct run once per task.  Which pairs of ids can end together follows from
the vocabularies: one token's bytes must end with the other's.  Counts per pair therefore have a
size that no corpus can exceed.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.llm.packing import SPLIT, _byte_ranks
from marketmood.llm.vectors import summed_counts
from marketmood.session import checkpoint_root, read_table, ship_with_tasks

ship_with_tasks(__name__)

#: Where both tokenizers start a new token; spaces at the end stay with the run before them.
RUN = re.compile(r"(?<=\S)(?= +\S)")
#: A space in the piece vocabulary.
PIECE_SPACE = "▁"
CHUNK_CHARS = 1 << 20
CACHED_RUNS = 200_000


@dataclass
class Rows:
    """A sparse matrix by compressed rows: row ``i`` has ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]) -> Rows:
        """From the coordinates of its ones, in any order."""
        order = np.argsort(rows, kind="stable")
        return cls(np.searchsorted(rows[order], np.arange(shape[0] + 1)), columns[order], shape[1])

    @property
    def row_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Rows:
        return Rows.of(self.columns, self.row_numbers, (self.width, len(self.starts) - 1))

    def times(self, other: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The product, row by row: a row is the sum of the rows of ``other`` that it names.

        Returns the row, column and value of each entry, in order.
        """
        named = np.diff(other.starts)[self.columns]
        row = np.repeat(self.row_numbers, named)
        at = np.arange(named.sum()) - np.repeat(np.cumsum(named) - named, named)
        column = other.columns[np.repeat(other.starts[self.columns], named) + at]
        cells, values = np.unique(row * other.width + column, return_counts=True)
        return cells // max(other.width, 1), cells % max(other.width, 1), values


def covered_bytes(lengths: np.ndarray) -> Rows:
    """Tokens by the bytes that they cover, given the tokens' lengths in order."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return Rows(ends, np.arange(ends[-1]), int(ends[-1]))


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of tokens that share bytes, and how many, from both tokenizations' token lengths."""
    return covered_bytes(a).times(covered_bytes(b).transposed())


def common_ends(a: np.ndarray, b: np.ndarray, pairs: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Those of the overlapping pairs whose tokens end at the same byte."""
    left, right = pairs[:2]
    together = np.cumsum(a)[left] == np.cumsum(b)[right]
    return left[together], right[together]


def group_links(a: int, b: int, ends: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of tokens in the same group, of ``a`` and ``b`` tokens; a group ends where both do."""
    left, right = (Rows(np.arange(n + 1), np.searchsorted(last, np.arange(n)), len(last))
                   for n, last in zip((a, b), ends, strict=True))
    return left.times(right.transposed())[:2]


class Tokenizers:
    """A byte-level BPE (a) and a sentence-piece BPE (b), with the bytes of each token."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        a = Tokenizer.from_file(byte_file)
        ranks = _byte_ranks(a.get_vocab(), [str(t.content) for t in a.get_added_tokens_decoder().values()])
        # No special tokens: their strings in a text are plain text.
        self.a = Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, n in ranks.items():
            self.a_bytes[n] = token
        self.b = SentencePieceProcessor(model_file=piece_file)
        self.b_bytes = [self._piece(n) for n in range(self.b.get_piece_size())]

    def _piece(self, n: int) -> bytes:
        piece = self.b.id_to_piece(n)
        if self.b.is_control(n) or self.b.is_unknown(n):
            return b""
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(n) else piece.replace(PIECE_SPACE, " ").encode()

    def pairs(self) -> np.ndarray:
        """All pairs of ids that can end together, as ``a << 32 | b``, in order."""
        found = []
        for one, other, key in ((self.a_bytes, self.b_bytes, lambda x, y: x << 32 | y),
                                (self.b_bytes, self.a_bytes, lambda x, y: y << 32 | x)):
            ids = defaultdict(list)
            for n, token in enumerate(other):
                if token:
                    ids[token].append(n)
            found += [key(n, m) for n, token in enumerate(one) for k in range(len(token)) for m in ids.get(token[k:], ())]
        return np.unique(np.array(found, np.int64))


class AlignedRuns:
    """Runs of text, numbered as they are first met, and how their tokens line up.

    ``counts`` has a row per run: tokens of both tokenizers, groups, pairs that share bytes, pairs
    that share a group, and 1 if the tokens do not spell the run.  ``texts`` has the groups, each
    closed by a semicolon, and ``links`` the pairs that end together.
    """

    def __init__(self, tokenizers: Tokenizers, pairs: np.ndarray) -> None:
        self.tokenizers, self.pairs = tokenizers, pairs
        self.sizes = [np.array([len(x) for x in t]) for t in (tokenizers.a_bytes, tokenizers.b_bytes)]
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.counts = np.zeros((0, 6), np.int64)
        self.texts: list[str] = []
        self.links: list[bytes] = []

    def learn(self, runs: list[str]) -> None:
        """Tokenize and align runs, all in one product."""
        t, known = self.tokenizers, len(self.number)
        found = [[t.a.encode_ordinary(run) for run in runs],
                 t.b.encode([run[1:] for run in runs], num_threads=1)]  # it puts a space before each text
        spelled = np.array([b"".join(map(t.a_bytes.__getitem__, a)) == run.encode() == b"".join(map(t.b_bytes.__getitem__, b))
                            for run, a, b in zip(runs, *found, strict=True)], bool)
        counts = np.array([[len(x) for x in side] for side in found], np.int64).reshape(2, -1) * spelled
        ids = [np.fromiter(chain.from_iterable(compress(side, spelled)), np.int64) for side in found]
        a, b = (sizes[x] for sizes, x in zip(self.sizes, ids, strict=True))
        owner = np.repeat(np.arange(len(runs)), counts[0])
        per_run = lambda tokens: np.bincount(owner[tokens], minlength=len(runs))
        shared = overlaps(a, b)
        left, right = ends = common_ends(a, b, shared)
        n_groups = per_run(left)
        self.counts = np.concatenate([self.counts, np.stack(
            [*counts, n_groups, per_run(shared[0]), per_run(group_links(len(a), len(b), ends)[0]), ~spelled], 1)])

        # The tokens of each group in order, each with the sign that follows it.
        groups = np.concatenate([np.searchsorted(last, np.arange(len(x))) for last, x in zip(ends, ids, strict=True)])
        order = np.argsort(groups, kind="stable")
        sign = np.zeros(len(order), int)
        sign[left], sign[len(a) + right] = 1, 2
        words = [f"{n}{',|;'[s]}" for n, s in zip(np.concatenate(ids)[order].tolist(), sign[order].tolist(), strict=True)]
        linked = np.searchsorted(self.pairs, ids[0][left] << 32 | ids[1][right]).astype(np.int32).tobytes()
        word, group = (np.concatenate([[0], np.cumsum(x)]).tolist() for x in (counts.sum(0), n_groups))
        self.texts += ["".join(words[i:j]) for i, j in pairwise(word)]
        self.links += [linked[4 * i:4 * j] for i, j in pairwise(group)]
        self.number.update(zip(runs, range(known, known + len(runs)), strict=True))


def _chunks(texts: list[str | None]) -> Iterator[list[str | None]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size > CHUNK_CHARS:
            yield part
            part, size = [], 0
    yield part


def align(docs: DataFrame, byte_file: str, piece_file: str) -> tuple[DataFrame, np.ndarray]:
    """Tokenize ``(doc_id, text)`` both ways and align the tokens, one row per row of ``docs``.

    ``byte_file`` is a byte-level BPE for the ``tokenizers`` library (a), ``piece_file`` a
    sentence-piece BPE (b) that puts a space before each text; a space is put there for a too.

    Returns the rows and the pairs of ids that can end together, as ``a << 32 | b``.  ``n_a`` and
    ``n_b`` count tokens, ``n_overlaps`` the pairs of tokens that share bytes and ``n_grouped``
    those that share one of ``n_groups`` groups.  ``groups`` lists the ids of each group as
    ``a1,a2|b1;a3|b2,b3``.  ``links`` has, for each pair of tokens that end together, its ids'
    place in the pairs, as 32-bit integers in bytes.  A text that is null or empty, or that its
    tokens do not spell, has no tokens: zeros and empty values.
    """
    tokenizers = Tokenizers(byte_file, piece_file)
    pairs = tokenizers.pairs()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned = AlignedRuns(tokenizers, pairs)
        for batch in batches:
            done = 0
            for texts in _chunks(batch.column("text").to_pylist()):
                split = [RUN.split(" " + text) if text else [] for text in texts]
                if len(aligned.number) > CACHED_RUNS:
                    aligned.clear()
                number = aligned.number
                aligned.learn(list({r for runs in split for r in runs if r not in number}))
                counts, groups, links = [], [], []
                for runs in split:
                    own = list(map(number.__getitem__, runs))
                    total = aligned.counts[own].sum(0)
                    if total[-1]:
                        own, total = [], total * 0
                    counts.append(total[:-1])
                    groups.append("".join(map(aligned.texts.__getitem__, own))[:-1])
                    links.append(b"".join(map(aligned.links.__getitem__, own)))
                columns = [*np.array(counts, np.int64).reshape(-1, 5).T]
                yield pa.record_batch([batch.column("doc_id").slice(done, len(texts)), *map(pa.array, columns),
                                       pa.array(groups, pa.string()), pa.array(links, pa.binary())],
                                      names=["doc_id", "n_a", "n_b", "n_groups", "n_overlaps", "n_grouped", "groups", "links"])
                done += len(texts)

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, (
        f"doc_id {kind}, n_a long, n_b long, n_groups long, n_overlaps long, n_grouped long, groups string, links binary")), pairs


def with_link_counts(rows: DataFrame, pairs: np.ndarray) -> DataFrame:
    """Replace ``links`` by what they say against all rows.

    A pair's count is how often its ids end together in all rows.  ``n_links`` counts a row's
    links, ``n_best`` those whose pair has the highest count of all pairs with its second id,
    ties included, and ``count_sum`` adds up their counts.  ``rows`` are read twice.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        out = np.zeros(len(pairs), np.int64)
        for batch in batches:
            for links in batch.column("links"):
                out += np.bincount(np.frombuffer(links.as_py(), np.int32), minlength=len(out))
        return out

    counts = summed_counts(rows.select("links"), len(pairs), count)
    second = pairs & 0xFFFFFFFF
    highest = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, second, counts)
    best = counts == highest[second]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(links, np.int32) for links in batch.column("links").to_pylist()]
            columns = {"n_links": [len(x) for x in found], "n_best": [int(best[x].sum()) for x in found],
                       "count_sum": [int(counts[x].sum()) for x in found]}
            kept = {name: batch.column(name) for name in batch.schema.names if name != "links"}
            yield pa.record_batch(kept | {k: pa.array(v, pa.int64()) for k, v in columns.items()})

    kept = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes if name != "links")
    return rows.mapInArrow(look_up, kept + ", n_links long, n_best long, count_sum long")


def document_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document.

    ``tokenizers`` is the folder with both files, by default ``$TOKENIZER_DIR``.
    """
    checkpoint_root(spark)
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    rows, pairs = align(read_table(spark, root, "documents"),
                        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    stored = rows.withColumn("groups_sha256", digest).drop("groups").checkpoint()
    return with_link_counts(stored, pairs).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps", "n_grouped")
