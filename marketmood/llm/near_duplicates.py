"""Find near-duplicate texts by weighted MinHash over runs of five words.

A text is the set of its five-word runs, weighted by TF-IDF.  Improved consistent weighted
sampling draws the same run from two texts with a probability equal to their weighted Jaccard
similarity.  Texts that agree on all draws of a band meet in a bucket and are compared exactly.

Buckets are never expanded into all pairs.  Each member is first compared with one hub, which
settles a large group of near copies in as many comparisons as it has members.  Only members
that did not join their bucket's main group are then held against the rest of the bucket, in
blocks.  There, one byte of each draw tells nearly all pairs apart that only share a passage,
and just the pairs that may be similar have their texts compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.llm import hashing
from marketmood.llm.components import components
from marketmood.llm.vectors import summed_counts
from marketmood.operators.joins import broadcast_if_small
from marketmood.session import checkpoint_root, read_table, ship_with_tasks

ship_with_tasks(__name__)
ship_with_tasks(hashing.__name__)

RUN_WORDS = 5
BANDS, DRAWS = 10, 3
#: Bits in which the draws of a pair may differ for its texts to be compared.  A draw on which
#: two texts disagree differs in 4 of its 8 bits on average, so texts of similarity 0.8 differ in
#: 24 bits of 240, and in more than 52 in about 3 of 1,000 cases.
DIFFERING_BITS = 52
#: Words, and number, of a bucket's members in one block; the members of two blocks are compared at a time.
BLOCK_WORDS, BLOCK_TEXTS = 250_000, 1500
#: Runs are counted in hashed buckets.  What collisions add is a fixed share of the documents
#: (runs per document / buckets), so rare and common runs stay apart at any corpus size.
IDF_BITS = 20
_POOL_BITS = 16
_DRAW_LONGS = -(-BANDS * DRAWS // 8)


class Draws:
    """The random values of consistent weighted sampling, drawn once into a pool.

    Run and draw number pick an entry by hash.  Equal entries are settled by the run's hash.
    """

    def __init__(self, count: int, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        self.rate = rng.gamma(2, 1, 1 << _POOL_BITS).astype(np.float32)
        self.log_c = np.log(rng.gamma(2, 1, 1 << _POOL_BITS)).astype(np.float32)
        self.beta = rng.random(1 << _POOL_BITS, dtype=np.float32)
        self.odd = rng.integers(1, 1 << 62, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sample(self, runs: np.ndarray, log_weights: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """One row of drawn (run, level) hashes per text; ``firsts`` starts each text's runs."""
        out = np.zeros((len(firsts), len(self.odd)), np.uint64)
        text = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(runs))))
        for k, odd in enumerate(self.odd):
            at = (runs * odd) >> np.uint64(64 - _POOL_BITS)
            rate, beta = self.rate[at], self.beta[at]
            level = np.floor(log_weights / rate + beta)
            value = self.log_c[at] - rate * (level - beta + 1)
            best = np.flatnonzero(value == np.minimum.reduceat(value, firsts)[text])
            best = best[np.concatenate([[True], text[best][1:] != text[best][:-1]])]
            out[:, k] = hashing.mix(runs[best] ^ (level[best].astype(np.int64).astype(np.uint64) << np.uint64(48)))
        return out


def weighted_runs(texts: pa.Array, powers: hashing.Powers) -> Iterator[tuple]:
    """Distinct word runs of texts, chunk by chunk.

    Yields ``(first text, text of each run, run, times it occurs, content hash and words of each text)``.
    """
    data, offsets = hashing.text_bytes(texts)
    for i, j in hashing.chunks(offsets):
        for a in range(i, j, 1 << 16):
            b = min(j, a + (1 << 16))
            words, firsts = hashing.words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], powers)
            runs, begins = hashing.runs(words, firsts, RUN_WORDS)
            text = np.repeat(np.arange(b - a, dtype=np.uint64), np.diff(begins))
            keys, times = np.unique((text << np.uint64(48)) | (runs >> np.uint64(16)), return_counts=True)
            order = np.arange(len(words), dtype=np.uint64) - np.repeat(firsts[:-1], np.diff(firsts)).astype(np.uint64)
            total = np.concatenate([[np.uint64(0)], np.cumsum(hashing.mix(words + hashing.mix(order)))])
            yield (a, (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), times,
                   hashing.mix(total[firsts[1:]] - total[firsts[:-1]]).view(np.int64), np.diff(firsts))


def run_bucket(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(48 - IDF_BITS)).astype(np.int64)


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Damped IDF of each bucket of word runs, over all documents: from 1 (in all) to 1.5 (in one).

    Undamped, the text that a large group of near copies shares would weigh so little that
    their few edits would set them apart.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        powers, out = hashing.Powers(), np.zeros((1 << IDF_BITS) + 1, np.int64)
        for batch in batches:
            out[-1] += len(batch)
            for _, _, runs, *_ in weighted_runs(batch.column("text"), powers):
                out[:-1] += np.bincount(run_bucket(runs), minlength=1 << IDF_BITS)
        return out

    found = summed_counts(docs.select("text"), (1 << IDF_BITS) + 1, count)
    n = found[-1] + 2
    return (1 + 0.5 * np.log(n / (found[:-1] + 1)) / np.log(n)).astype(np.float32)


def signatures(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """``(doc_id, content, weight, bands, draws)`` of each text with words.

    ``content`` is equal for texts with the same words, ``weight`` is the sum of the run
    weights, ``bands`` has one bucket key per band, and ``draws`` one byte per draw.
    """
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, draws, idf = hashing.Powers(), Draws(BANDS * DRAWS), shared.value
        for batch in batches:
            for a, text, runs, times, content, words in weighted_runs(batch.column("text"), powers):
                has = np.flatnonzero(words)
                if not len(has):
                    continue
                weights = times * idf[run_bucket(runs)]
                firsts = np.searchsorted(text, has)
                drawn = draws.sample(runs, np.log(weights).astype(np.float32), firsts).reshape(len(has), BANDS, DRAWS)
                keys = np.full((len(has), BANDS), 0, np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
                for k in range(DRAWS):
                    keys = hashing.mix(keys ^ drawn[:, :, k])
                short = np.zeros((len(has), _DRAW_LONGS * 8), np.uint8)
                short[:, :BANDS * DRAWS] = drawn.reshape(len(has), -1)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array(a + has)), "content": content[has],
                    "weight": np.add.reduceat(weights, firsts).astype(np.float64),
                    "bands": pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, np.int32), keys.view(np.int64).ravel()),
                    "draws": pa.ListArray.from_arrays(np.arange(0, len(has) * _DRAW_LONGS + 1, _DRAW_LONGS, np.int32),
                                                      short.view(np.int64).ravel())})

    return docs.filter("doc_id is not null").select("doc_id", "text").mapInArrow(
        sign, "doc_id long, content long, weight double, bands array<long>, draws array<long>")


def are_similar(cells: pa.RecordBatch, powers: hashing.Powers, idf: np.ndarray, threshold: float) -> np.ndarray:
    """Whether each pair of some cells has a weighted Jaccard similarity of ``threshold`` or more.

    A cell has the texts ``text`` with the ids ``id``, and the pairs ``a``, ``b`` of these ids.
    Each text is taken apart once, and then held against all its partners together.
    """
    sizes, runs, weights = [], [], []
    for _, text, found, times, _, words in weighted_runs(cells.column("text").flatten(), powers):
        sizes.append(np.bincount(text, minlength=len(words)))
        runs.append(found)
        weights.append(times * idf[run_bucket(found)])
    sizes, weights = np.concatenate(sizes), np.concatenate(weights).astype(np.float64)
    runs = np.unique(np.concatenate(runs), return_inverse=True)[1]
    begins = np.cumsum(sizes) - sizes
    total = np.add.reduceat(weights, begins)

    ids = np.unique(cells.column("id").flatten().to_numpy())

    def places(name: str) -> np.ndarray:
        column = cells.column(name)
        cell = np.repeat(np.arange(len(cells)), column.value_lengths().to_numpy())
        return cell * len(ids) + np.searchsorted(ids, column.flatten().to_numpy())

    known = places("id")
    order = np.argsort(known)
    a, b = (order[np.searchsorted(known[order], places(name))] for name in "ab")
    similar, held = np.zeros(len(a), bool), np.zeros(len(runs))
    by_a = np.argsort(a, kind="stable")
    for pairs in np.split(by_a, np.flatnonzero(np.diff(a[by_a])) + 1):
        one, others = a[pairs[0]], b[pairs]
        own = slice(begins[one], begins[one] + sizes[one])
        held[runs[own]] = weights[own]
        firsts = np.cumsum(sizes[others]) - sizes[others]
        at = np.arange(sizes[others].sum()) + np.repeat(begins[others] - firsts, sizes[others])
        both = np.add.reduceat(np.minimum(held[runs[at]], weights[at]), firsts)
        similar[pairs] = both >= threshold * (total[one] + total[others] - both)
        held[runs[own]] = 0
    return similar


def joined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids that the links ``a``, ``b`` connect to a smaller one, and the smallest that each can reach."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(at, 2)
    lowest, before = np.arange(len(ids)), None
    while not np.array_equal(lowest, before):
        before = lowest.copy()
        both = np.minimum(before[a], before[b])
        np.minimum.at(lowest, a, both)
        np.minimum.at(lowest, b, both)
        lowest = lowest[lowest]
    moved = np.flatnonzero(lowest < np.arange(len(ids)))
    return ids[moved], ids[lowest[moved]]


def similar_texts(cells: DataFrame, texts: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """Links ``(a, b)`` that connect what pairs of similarity ``threshold`` or more connect.

    Each of the ``cells`` has its pairs in the arrays ``a`` and ``b``.  They are compared together,
    so a text travels once per cell, and no more links come out than there are texts.
    """
    shared = texts.sparkSession.sparkContext.broadcast(idf)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, idf = hashing.Powers(), shared.value
        for batch in batches:
            column = batch.column("text")
            offsets = hashing.text_bytes(column.flatten())[1]
            cells = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
            for i, j in hashing.chunks(offsets[cells]):
                part = batch.slice(i, j - i)
                similar = are_similar(part, powers, idf, threshold)
                a, b = joined(*(part.column(name).flatten().to_numpy()[similar] for name in "ab"))
                yield pa.record_batch({"a": a, "b": b})

    members = cells.select("cell", F.explode(F.array_union("a", "b")).alias("doc_id")).join(texts, "doc_id")
    members = members.groupBy("cell").agg(F.collect_list(F.struct("doc_id", "text")).alias("docs"))
    return (cells.join(members, "cell").select(F.col("docs.doc_id").alias("id"), "docs.text", "a", "b")
            .mapInArrow(compare, "a long, b long"))


def possible_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Cells ``(cell, a, b)`` with the pairs of a bucket's members that may be similar.

    A member ``(key, blocks, id, weight, root, main, draws, bands)`` outside the bucket's main group
    is held against all members with another root.  A pair that shares several buckets is
    listed in the first.  Pairs stay in arrays: there is one row for every two blocks of a bucket.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.concatenate([[0], np.cumsum(batch.column("id").value_lengths().to_numpy())])
            ids, roots, weights, first = (batch.column(name).flatten().to_numpy(zero_copy_only=False)
                                          for name in ("id", "root", "weight", "first"))
            signs = batch.column("signs").flatten().flatten().to_numpy().reshape(len(ids), _DRAW_LONGS + BANDS)
            draws, bands = signs[:, :_DRAW_LONGS].view(np.uint64), signs[:, _DRAW_LONGS:]
            keys, mains = (batch.column("cell").field(name).to_numpy() for name in ("key", "main"))
            found = []
            for cell in range(len(batch)):
                here = np.arange(ends[cell], ends[cell + 1])
                ones, others = here[first[here]], here[~first[here]]
                a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                step = max(1, (1 << 20) // max(1, len(others)))
                for k in range(0, len(ones), step):
                    one = ones[k:k + step, None]
                    near = sum(np.bitwise_count(draws[one, n] ^ draws[others, n]) for n in range(_DRAW_LONGS)) <= DIFFERING_BITS
                    light, heavy = np.minimum(weights[one], weights[others]), np.maximum(weights[one], weights[others])
                    near &= (roots[one] != roots[others]) & (light >= (threshold - 1e-6) * heavy)
                    near &= (roots[others] == mains[cell]) | (ids[one] < ids[others])
                    i, j = np.nonzero(near)
                    i, j = one[i, 0], others[j]
                    new = bands[i, (bands[i] == bands[j]).argmax(1)] == keys[cell]
                    a.append(ids[i[new]])
                    b.append(ids[j[new]])
                found.append((np.concatenate(a), np.concatenate(b)))
            some = np.array([len(a) > 0 for a, _ in found], bool)
            bounds = np.cumsum([0, *(len(a) for a, _ in found if len(a))]).astype(np.int32)
            if some.any():
                lists = [pa.ListArray.from_arrays(bounds, np.concatenate([pair[n] for pair in found])) for n in (0, 1)]
                yield pa.record_batch([batch.column("cell").filter(pa.array(some)), *lists], ["cell", "a", "b"])

    block, each = F.pmod(F.xxhash64("id"), "blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    about = ["key", "main", "id", "root", "weight", F.concat("draws", "bands").alias("signs")]
    outside = members.filter("root <> main")
    sides = (outside.select(*about, F.lit(True).alias("first"), block.alias("block"), each.alias("block_b"))
             .union(members.select(*about, F.lit(False).alias("first"), each.alias("block"), block.alias("block_b"))))
    cells = (sides.groupBy(F.struct("key", "main", "block", "block_b").alias("cell"))
             .agg(F.collect_list(F.struct("id", "root", "weight", "first", "signs")).alias("m")))
    return cells.select("cell", "m.id", "m.root", "m.weight", "m.first", "m.signs").mapInArrow(
        find, "cell struct<key: long, main: long, block: int, block_b: int>, a array<long>, b array<long>")


def _one_cell_each(pairs: DataFrame) -> DataFrame:
    """Cells ``(cell, a, b)`` with each pair once, in the first of its cells ``(key, block)``."""
    return (pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .agg(F.min(F.struct("key", "block")).alias("cell"))
            .groupBy("cell").agg(F.collect_list(F.struct("a", "b")).alias("pairs"))
            .select("cell", "pairs.a", "pairs.b").checkpoint())


def text_groups(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Near-duplicate groups: one row ``(doc_id, group_id, kept)`` per document with an id.

    Documents belong together when links of similarity ``threshold`` or more connect them;
    ``group_id`` is the smallest id of a group, and ``kept`` marks the document that has it.
    Words are compared without regard to case (A-Z) and white space.  A text of fewer than five
    words is one run.  Null texts and texts without words match nothing.  Rows that repeat an
    id are one document, with the text that sorts first.
    """
    checkpoint_root(docs.sparkSession)
    idf = inverse_frequencies(docs)
    signed = signatures(docs, idf).groupBy("doc_id").agg(F.min(F.struct("content", "weight", "bands", "draws")).alias("s"))
    signed = signed.select("doc_id", "s.*").checkpoint()
    classes = (signed.groupBy("content").agg(F.min("doc_id").alias("id"), F.first("weight").alias("weight"),
                                             F.first("bands").alias("bands"), F.first("draws").alias("draws"))
               .checkpoint())

    spread = classes.select("id", "weight", F.explode("bands").alias("key"))
    # The hub is the member with the most company over all its buckets: in a group of near copies, the original.
    sizes = spread.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    company = spread.join(sizes, "key").groupBy("id").agg(F.sum("n").alias("company"))
    hubs = (spread.join(company, "id").groupBy("key")
            .agg(F.max_by("id", F.struct("company", -F.col("id"))).alias("hub"), F.count("*").alias("n"),
                 F.ceil(F.greatest(F.sum("weight") / BLOCK_WORDS, F.count("*") / BLOCK_TEXTS)).cast("int").alias("blocks"))
            .filter("n > 1").drop("n"))
    members = spread.join(hubs, "key").checkpoint()
    weights = classes.select(F.col("id").alias("b"), F.col("weight").alias("weight_b"))
    block = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    first = (members.filter("id <> hub")
             .select("key", block.alias("block"), F.col("id").alias("a"), F.col("hub").alias("b"), "weight")
             .join(weights, "b"))
    # The lighter text can hold at most this share of the heavier one.
    alike = F.least("weight", "weight_b") >= (threshold - 1e-6) * F.greatest("weight", "weight_b")
    texts = (docs.select("doc_id", "text").join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id")
             .groupBy("doc_id").agg(F.min("text").alias("text")).checkpoint())
    links = similar_texts(_one_cell_each(first.filter(alike)), texts, idf, threshold).checkpoint()

    found = components(links)
    grouped = (members.join(found, "id", "left").select("key", "id", "weight", "blocks", F.coalesce("root", "id").alias("root")))
    sizes = grouped.groupBy("key", "root").agg(F.count("*").alias("n"))
    main = sizes.groupBy("key").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("roots"))
    open_ = grouped.join(main.filter("roots > 1"), "key").join(classes.select("id", "draws", "bands"), "id")
    links = links.union(similar_texts(possible_pairs(open_, threshold).checkpoint(), texts, idf, threshold))

    roots = components(links)
    whole = classes.join(roots, "id", "left").select("content", F.coalesce("root", "id").alias("group_id"))
    ids = docs.select("doc_id").filter("doc_id is not null").distinct()
    return (ids.join(signed.select("doc_id", "content").join(whole, "content"), "doc_id", "left")
            .select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))
            .withColumn("kept", F.col("doc_id") == F.col("group_id")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents at a weighted similarity of 0.8."""
    return text_groups(read_table(spark, root, "documents"))


def _one_text_per_id(docs: DataFrame) -> DataFrame:
    """Documents as ``(doc_id, text, row)``, with a new id for each further text that an id has."""
    text = F.xxhash64("text")
    several = (docs.groupBy("doc_id").agg(F.min(text).alias("_first"), F.max(text).alias("_last"))
               .filter("doc_id is not null and _first <> _last").select(F.col("doc_id").alias("_of"), "_first").checkpoint())
    fresh = F.lit(1 << 62) + F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 61))  # beyond ids in use
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    own = F.when(F.col("_of").isNotNull() & (text != F.col("_first")), fresh).otherwise(F.col("doc_id"))
    return (rows.join(broadcast_if_small(several), F.col("doc_id") == F.col("_of"), "left")
            .select(own.alias("doc_id"), "text", "row"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Rows without an id stay; of rows that repeat an id with the same text, one stays.  Where an id
    has several texts, each is a document of its own.
    """
    rows = _one_text_per_id(docs)
    dropped = text_groups(rows.select("doc_id", "text")).filter(~F.col("kept")).select("doc_id")
    return rows.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select("row.*")
