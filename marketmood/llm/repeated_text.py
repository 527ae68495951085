"""Remove every passage of 200 bytes or more that stands anywhere else in a corpus.

The corpus is a string of phrases, cut where a hash of the bytes is lowest in its surroundings,
so equal passages are cut alike.  Distributed prefix doubling ranks the phrases, then pairs of
ranks at offsets 1, 2, 4 and so on, until the text from a phrase on is unique or longer than
the threshold.  That settles the inside of repeated passages.  At their ends, and once for each
repeated text, the windows of exactly 200 bytes are compared, so the result is exact to the byte.

Documents are handled in blocks with their arrays; only keys and ranks are exchanged.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.llm import exchange, hashing
from marketmood.session import checkpoint_root, read_table, ship_with_tasks

for _module in (__name__, exchange.__name__, hashing.__name__):
    ship_with_tasks(_module)

WINDOW = 200
#: Bytes hashed to cut phrases, and the most bytes between two cuts.  Two cuts fall into every
#: passage of WINDOW bytes as long as 2 * REACH + GRAM is at most WINDOW.
GRAM, REACH = 8, 96
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def cut_phrases(data: np.ndarray, offsets: np.ndarray, powers: hashing.Powers) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the phrases of some texts; texts shorter than a window have none."""
    starts, names = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for i, j in hashing.chunks(offsets):
        own, bounds = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        if len(own) < WINDOW:
            continue
        prefix, n = hashing.prefix_hashes(own, powers), len(own) - GRAM + 1
        at = np.arange(n)
        lowest = (hashing.range_hashes(prefix, at, at + GRAM, powers) & ~np.uint64(0xFFFFFFFF)) | at.astype(np.uint64)
        span = 1
        while span < REACH:  # the lowest hash, and its place, of every REACH starts in a row
            step = min(span, REACH - span)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            span += step
        cuts = np.unique(np.concatenate([(lowest & np.uint64(0xFFFFFFFF)).astype(np.int64), bounds[:-1]]))
        cuts = cuts[cuts < len(own)]
        ends = np.append(cuts[1:], len(own))
        text = np.searchsorted(bounds, cuts, "right") - 1
        long = np.diff(bounds)[text] >= WINDOW
        starts.append(cuts[long] + offsets[i])
        names.append(hashing.range_hashes(prefix, cuts, ends, powers)[long])
    return np.concatenate(starts), np.concatenate(names)


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes: most of a block's arrays repeat or are zero."""
    return zlib.compress(values.tobytes(), 1)


class Phrases:
    """The phrases of one block of documents and what is known of them.

    ``rank`` names the text of the next ``2 ** level`` phrases, 0 if it is unique.  ``need`` is
    how many phrases hold all windows that start in a phrase; ``cover`` says whether that text
    is unique (0), repeated (2) or its one occurrence that stands for all (3).
    """

    arrays = ("start", "last", "end", "rank", "single", "cover")

    def __init__(self, row: pd.Series | dict) -> None:
        self.block, self.level = int(row["block"]), int(row["level"])
        for name, kind in zip(self.arrays, (np.int32, np.int32, np.int32, np.uint64, bool, np.uint8), strict=True):
            setattr(self, name, np.frombuffer(zlib.decompress(row[name]), kind).copy())
        here = np.arange(len(self.start))
        following = np.minimum(here + 1, self.last)
        reach = np.where(here < self.last, self.start[following], self.end) - 1 + WINDOW
        self.need = np.clip(np.searchsorted(self.start, reach), here + 1, self.last + 1) - here

    def row(self) -> dict:
        return {"block": self.block, "level": self.level,
                **{name: pack(getattr(self, name)) for name in self.arrays}}

    def keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases whose cover is settled at this level, phrases that go on, and the keys of both."""
        here, size = np.arange(len(self.start)), 1 << self.level
        second = here + np.minimum(self.need, 2 * size) - size
        alive = (self.rank > 0) & (self.rank[second] > 0)
        settled = np.flatnonzero(alive & (self.need >= size) & (self.need < 2 * size))
        further = np.minimum(here + size, len(here) - 1)
        going = np.flatnonzero((self.rank > 0) & (here + 2 * size - 1 <= self.last) & (self.rank[further] > 0))

        def pair(a: np.ndarray, b: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
            return hashing.mix(hashing.mix(self.rank[a] + np.uint64(1) * np.asarray(salt, np.uint64)) ^ self.rank[b])

        return settled, going, np.concatenate([
            pair(settled, second[settled], self.need[settled].astype(np.uint64) << np.uint64(54)),
            pair(going, further[going], 0) if len(going) else np.zeros(0, np.uint64)])

    def learn(self, ranks: np.ndarray, keys: np.ndarray, settled: np.ndarray, going: np.ndarray) -> None:
        found = ranks[:len(settled)]
        self.cover[settled] = found
        self.rank = np.zeros_like(self.rank)
        # A key that occurs again is as good a name as a rank, and names it alike in all shards.
        self.rank[going] = np.where(ranks[len(settled):] > 0, keys[len(settled):] | np.uint64(1), 0)
        self.level += 1


STATE = ("block long, level int, open int, start binary, last binary, end binary, rank binary, single binary, "
         "cover binary")


def _blocks(docs: DataFrame, blocks: int) -> DataFrame:
    key = F.xxhash64("doc_id", "text")
    return docs.withColumn("key", key).withColumn("block", F.pmod("key", F.lit(blocks)))


def _phrase_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    powers = hashing.Powers()
    for batch in batches:
        data, offsets = hashing.text_bytes(pa.array(batch["text"], pa.large_string()))
        starts, names = cut_phrases(data, offsets, powers)
        bounds = np.searchsorted(starts, offsets)
        yield pd.DataFrame({
            "block": batch["block"], "key": batch["key"], "size": np.diff(offsets),
            "starts": [(starts[a:b] - o).tobytes() for a, b, o in zip(bounds, bounds[1:], offsets, strict=False)],
            "names": [names[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]})


def _first_state(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("key", kind="stable")
    counts = rows["starts"].map(len).to_numpy() // 8
    offsets = np.concatenate([[0], np.cumsum(rows["size"])])
    n = int(counts.sum())
    return pd.DataFrame([{
        "block": rows["block"].iloc[0], "level": -1, "open": 1,
        "start": pack((np.frombuffer(b"".join(rows["starts"]), np.int64) + np.repeat(offsets[:-1], counts)).astype(np.int32)),
        "last": pack(np.repeat(np.cumsum(counts) - 1, counts).astype(np.int32)),
        "end": pack(np.repeat(offsets[1:], counts).astype(np.int32)),
        "rank": pack(np.frombuffer(b"".join(rows["names"]), np.uint64)), "single": pack(np.zeros(n, bool)),
        "cover": pack(np.zeros(n, np.uint8))}])


def _double(state: DataFrame, shards: int) -> DataFrame:
    """One round: compare the text of each phrase and its follower over all blocks."""
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                keys = Phrases(row).rank if row["level"] < 0 else Phrases(row).keys()[2]
                yield exchange.questions(row["block"], keys, shards)

    def learn(state: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = state.iloc[0].to_dict()
        if row["level"] < 0:
            phrases = Phrases(row | {"level": 0})
            phrases.single = exchange.answered(phrases.rank, answers) > 0
            phrases.rank = np.where(phrases.single, phrases.rank | np.uint64(1), np.uint64(0))
            return pd.DataFrame([phrases.row() | {"open": 1}])
        phrases = Phrases(row)
        settled, going, keys = phrases.keys()
        still = bool((phrases.need >= 2 << phrases.level).any())
        phrases.learn(exchange.answered(keys, answers), keys, settled, going)
        return pd.DataFrame([phrases.row() | {"open": int(still)}])

    answers = exchange.compared(state.mapInPandas(ask, exchange.QUESTIONS))
    return state.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(learn, STATE).checkpoint()


def _windows(docs: pd.DataFrame, state: pd.DataFrame, powers: hashing.Powers):
    """Sorted documents of a block, their bytes, the windows known to repeat and those to compare."""
    docs = docs.sort_values("key", kind="stable")
    data, offsets = hashing.text_bytes(pa.array(docs["text"], pa.large_string()))
    known = np.zeros(len(data), bool)
    if not len(state) or not len(Phrases(state.iloc[0]).start):
        return docs, data, offsets, known, np.zeros(0, np.int64), np.zeros(0, np.uint64)
    p = Phrases(state.iloc[0])
    ends = np.append(p.start[1:], 0)
    ends = np.where(np.arange(len(ends)) < p.last, ends, p.end)
    places, keys = [], []
    for i, j in hashing.chunks(offsets):
        a, b = np.searchsorted(p.start, offsets[[i, j]])
        if a == b or not p.single[a:b].any():
            continue
        lengths = (ends - p.start)[a:b]
        phrase = np.repeat(np.arange(a, b), lengths)
        at = np.repeat(p.start[a:b] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(len(phrase))
        fits = at + WINDOW <= p.end[phrase]
        at, phrase = at[fits], phrase[fits]
        cover = p.cover[phrase]
        known[at[cover > 0]] = True
        # Of the cuts that a window settles by itself, one is among its first REACH bytes and one is later.
        # So equal windows share the whole phrase that holds the byte after those.
        middle = np.searchsorted(p.start[a:b], at + REACH, "right") - 1 + a
        asks = (cover != 2) & p.single[middle]
        at = at[asks]
        prefix = hashing.prefix_hashes(data[offsets[i]:offsets[j]], powers)
        places.append(at)
        keys.append(hashing.range_hashes(prefix, at - offsets[i], at - offsets[i] + WINDOW, powers))
    if not places:
        return docs, data, offsets, known, np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return docs, data, offsets, known, np.concatenate(places), np.concatenate(keys)


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Documents without the bytes of any 200-byte string that also starts elsewhere.

    Takes the columns of documents and returns them, ``text`` cut accordingly, with ``n_bytes``, ``n_removed``, ``n_spans``
    (runs of removed bytes) and ``kept`` (the remaining bytes; ``text`` also lacks characters
    that a passage cut in half).  Strings are judged on the input, overlaps count, and all occurrences go.  A null text is empty; repeated rows are
    copies of each other; texts under 200 bytes stay as they are.
    """
    checkpoint_root(docs.sparkSession)
    shards = exchange.block_count(docs)
    rows = _blocks(docs.select("doc_id", "text", "lang", "source", "n_chars"), shards)
    parsed = rows.select("text", "key", "block").mapInPandas(
        _phrase_rows, "block long, key long, size long, starts binary, names binary")
    state = parsed.groupBy("block").applyInPandas(_first_state, STATE).checkpoint()
    while state.agg(F.max("open")).first()[0]:
        state = _double(state, shards)

    def ask(docs: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        if not len(docs):
            return exchange.questions(0, np.zeros(0, np.uint64), shards)
        *_, keys = _windows(docs, state, hashing.Powers())
        return exchange.questions(docs["block"].iloc[0], keys, shards)

    def cut(docs: pd.DataFrame, notes: pd.DataFrame) -> pd.DataFrame:
        state, answers = notes[notes["data"].isna()], notes[notes["data"].notna()]
        docs, data, offsets, starts, places, keys = _windows(docs, state, hashing.Powers())
        starts[places[exchange.answered(keys, answers) > 0]] = True
        sizes, removed, spans, kept = np.diff(offsets), [], [], []
        for a, b in zip(offsets, offsets[1:], strict=False):
            edge = np.zeros(b - a + 1, np.int16)
            begin = np.flatnonzero(starts[a:b])
            edge[begin] += 1
            edge[begin + WINDOW] -= 1
            gone = np.cumsum(edge[:-1], dtype=np.int16) > 0
            removed.append(int(gone.sum()))
            spans.append(int((gone[1:] > gone[:-1]).sum() + gone[:1].sum()))
            kept.append(data[a:b][~gone].tobytes())
        text = [k.decode(errors="ignore") if r else t for k, r, t in zip(kept, removed, docs["text"], strict=True)]
        return docs.drop(columns=["key", "block"]).assign(
            text=text, n_bytes=sizes, n_removed=removed, n_spans=spans, kept=kept
        ).astype({"doc_id": "Int64", "n_chars": "Int64"})

    asked = rows.groupBy("block").cogroup(state.groupBy("block")).applyInPandas(ask, exchange.QUESTIONS)
    notes = state.unionByName(exchange.compared(asked), allowMissingColumns=True)
    return rows.groupBy("block").cogroup(notes.groupBy("block")).applyInPandas(
        cut, DOCUMENT + ", n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What repeated passages take from each document, and a checksum of what is left."""
    return cut_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Documents without their repeated passages; those of which nothing is left are dropped.

    Returns the columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``, which is
    counted anew; other columns are left out.
    """
    left = cut_repeats(docs).filter(F.trim("text") != "").withColumn("n_chars", F.length("text").cast("long"))
    return left.select("doc_id", "text", "lang", "source", "n_chars")
