"""Pack tokenized documents into fixed-length training sequences.

The number of pieces of each length is a histogram with at most ``capacity`` entries.  Filling
sequences from it is a cutting-stock problem, solved by its configuration linear program:
multiplicative weights hold a price per length, and a knapsack over the prices finds the best
ways to fill a sequence.  The fractional solution is rounded down, and best fit places what is
left.  Only the histogram reaches the driver; documents are placed in tasks.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from struct import pack as pack_ids

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmood.session import checkpoint_root, read_table, ship_with_tasks

ship_with_tasks(__name__)

END_ID = 2
ROWS_PER_BLOCK = 20_000
#: How byte-level BPE splits a text into pieces that are encoded one by one.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _byte_ranks(vocabulary: dict[str, int], special: list[str]) -> dict[bytes, int]:
    """A byte-level vocabulary with its tokens as bytes.

    Such vocabularies write printable Latin-1 bytes as themselves and the others, in order,
    as the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    return {bytes(byte[c] for c in token): n for token, n in vocabulary.items() if token not in special}


class SpaceBeforeSpace(ValueError):
    """A word ends in white space, so the next space may belong to its piece."""


class TokenBytes(dict):
    """Words and their token ids as little-endian 32-bit bytes, encoded when first met.

    A space after a visible character always starts a new piece of the text, so the words
    between spaces can be encoded one by one.  Where white space comes before a space, the
    text is encoded as a whole.
    """

    most = 1_000_000

    def __init__(self, path: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [str(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        ranks = _byte_ranks(self.tokenizer.get_vocab(), self.special)
        self.merge = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        if not word or word[-1].isspace():
            raise SpaceBeforeSpace
        if len(self) >= self.most:
            self.clear()
        out = self[word] = self.packed(" " + word)
        return out

    def packed(self, text: str) -> bytes:
        ids = self.merge(text)
        return pack_ids(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):  # special tokens are cut out before the split
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *rest = text.split(" ")
        if not first[-1:].isspace():
            try:
                return self.packed(first) + b"".join(map(self.__getitem__, rest))
            except SpaceBeforeSpace:
                pass
        return self.packed(text)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024) -> DataFrame:
    """Tokenize ``(doc_id, text)`` and cut what is longer than ``capacity`` into pieces.

    Every document ends with the end token.  Only the first piece of a cut document may be
    shorter than the capacity.  ``ids_crc32`` is the checksum of a piece's ids.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, end = TokenBytes(tokenizer), np.uint32(END_ID).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = tokens.encode(text or "") + end
                n = len(ids) // 4
                first = n if n <= capacity else n % capacity or capacity
                bounds = [0, *range(first, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))]
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(run, PIECES)


def _best_fills(prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack: the best total price within each capacity, and the length chosen last (0: none)."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    lengths = np.flatnonzero(prices)
    values = prices[lengths]
    for room in range(1, capacity + 1):
        n = np.searchsorted(lengths, room, "right")
        best[room], last[room] = best[room - 1], 0
        if n:
            totals = best[room - lengths[:n]] + values[:n]
            k = int(np.argmax(totals))
            if totals[k] > best[room]:
                best[room], last[room] = totals[k], lengths[k]
    return best, last


def fractional_fills(counts: np.ndarray, capacity: int, rounds: int = 150) -> dict[tuple[int, ...], float]:
    """Solve the configuration linear program: how often to use each way to fill a sequence.

    ``counts[s]`` pieces have length ``s``.  A length's price falls exponentially with the
    share of its pieces already placed, so each round fills sequences with what lags behind.
    """
    demand = counts.astype(float)
    present = np.flatnonzero(counts)
    covered, use = np.zeros(capacity + 1), Counter()
    for _ in range(rounds):
        prices = np.zeros(capacity + 1)
        lag = covered[present] / demand[present]
        prices[present] = present * np.exp(-8.0 * (lag - lag.min()))
        best, last = _best_fills(prices, capacity)
        worth = prices[present] + best[capacity - present]
        fills = set()
        for s in present[worth >= 0.98 * worth.max()]:
            fill, room = [int(s)], capacity - int(s)
            while room > 0:
                if last[room]:
                    fill.append(int(last[room]))
                    room -= int(last[room])
                else:
                    room -= 1
            fills.add(tuple(sorted(fill, reverse=True)))
        added, steps = np.zeros(capacity + 1), {}
        for fill in fills:
            items = Counter(fill)
            steps[fill] = min(demand[s] / k for s, k in items.items())
            for s, k in items.items():
                added[s] += k * steps[fill]
        scale = 1 / (rounds / 3 * (added[present] / demand[present]).max())
        for fill, step in steps.items():
            use[fill] += step * scale
        covered += added * scale
    return {fill: x / max((covered[s] / demand[s]) for s in fill) for fill, x in use.items()}


def plan_sequences(histogram: dict[int, int], capacity: int) -> pd.DataFrame:
    """Place every piece of a length histogram.

    Returns slots ``(length, first, sequence, offset)``: pieces number ``first`` and on of that
    length go to sequences ``sequence`` and on, at ``offset``, up to the next slot's ``first``.
    """
    left = np.zeros(capacity + 1, int)
    for length, n in histogram.items():
        left[length] = n
    plan: list[tuple[tuple[int, ...], int]] = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    if left.any():
        for fill, x in sorted(fractional_fills(left, capacity).items(), key=lambda f: (capacity - sum(f[0]), -f[1])):
            n = min(int(x), *(int(left[s]) // k for s, k in Counter(fill).items()))
            if n > 0:
                plan.append((fill, n))
                np.subtract.at(left, list(fill), n)
    rooms: list[tuple[int, int]] = []  # free room and number of each open sequence, sorted
    opened: list[list[int]] = []
    for length in np.repeat(np.arange(capacity + 1), left)[::-1].tolist():
        at = bisect_left(rooms, (length, -1))
        room, k = rooms.pop(at) if at < len(rooms) else (capacity, len(opened))
        if k == len(opened):
            opened.append([])
        opened[k].append(length)
        if room > length:
            insort(rooms, (room - length, k))
    plan += [(tuple(fill), n) for fill, n in Counter(map(tuple, opened)).items()]
    slots, taken, sequence = [], Counter(), 0
    for fill, n in plan:
        offset = 0
        for length in fill:
            slots.append((length, taken[length], sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    return pd.DataFrame(slots, columns=["length", "first", "sequence", "offset"])


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces.

    Pieces of a length are numbered in blocks, so that a length many documents share is
    spread over tasks.
    """
    blocks = max(1, -(-pieces.count() // ROWS_PER_BLOCK))
    rows = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks)))
    sizes = rows.groupBy("length", "_block").agg(F.count("*").alias("_n"))
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots = {int(k): v.to_numpy() for k, v in plan_sequences(histogram, capacity).groupby("length")}
    earlier = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    order = Window.partitionBy("length", "_block").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (rows.withColumn("_row", F.row_number().over(order) - 1).join(bases, ["length", "_block"])
                .select(*pieces.columns, (F.col("_row") + F.col("_base")).alias("number")))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for length, at in batch.groupby("length").indices.items():
                number, own = batch["number"].to_numpy()[at], slots[int(length)]
                slot = own[np.searchsorted(own[:, 1], number, "right") - 1]
                sequence[at], offset[at] = slot[:, 2] + number - slot[:, 1], slot[:, 3]
            yield batch.drop(columns="number").assign(sequence_id=sequence, offset=offset).astype({"doc_id": "Int64"})

    return numbered.mapInPandas(place, PIECES + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024) -> DataFrame:
    """Tokenize documents and pack them into as few sequences of ``capacity`` tokens as possible.

    One row per piece: ``doc_id``, ``piece``, ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  A null or empty text is one
    piece with the end token only; repeated rows are packed as often as they occur; an empty
    table gives no rows.  ``tokenizer`` is a tokenizer file, by default the byte-level BPE in
    the folder ``$TOKENIZER_DIR``.
    """
    checkpoint_root(docs.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(token_pieces(docs, path, capacity).checkpoint(), capacity)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, root, "documents"))
