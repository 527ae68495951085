"""Mix document sources to target weights by weighted fair queueing.

Every source is a flow with a target number of words.  Its documents stand in a shuffled
queue, repeated up to ``max_repeats`` times, and each gets a virtual time: the words its
source has served by then, divided by the source's target.  Serving all queues in order of
virtual time keeps the sources in proportion at every moment, so cutting that one global
order at the word budget leaves each source near its target.

Running totals are taken in blocks of the shuffle order: a hot source is spread over many
blocks, and only block totals are summed across them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmood.session import checkpoint_root, read_table

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_BLOCK = 20_000


def word_count(text: Column) -> Column:
    """Number of words (runs without ASCII white space) in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, budget: float, weights: tuple[float, ...], max_repeats: float) -> DataFrame:
    """Words to take from each source, from one row ``(source, source_size)`` per source.

    Sources in code point order, null last, take the weights in turn and share ``budget``
    times all words.  No target passes ``max_repeats`` times its source; what is left over
    is shared among the others by weight until no target does.

    The result is the water level ``t`` with ``sum(min(cap, t * weight)) = total``: sources
    sorted by cap / weight are capped up to some point, and share the rest after it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    n = (F.row_number().over(by_name) - 1) % len(weights)
    rows = sizes.withColumns({
        "weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (n + 1).cast("int")),
        "cap": F.col("source_size") * float(max_repeats),
    }).withColumn("level", F.col("cap") / F.col("weight"))
    before = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumns({
        "total": F.sum("source_size").over(everything) * float(budget),
        "capped": F.coalesce(F.sum("cap").over(before), F.lit(0.0)),
        "shared_by": F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)),
    })
    # The level if this source and all later ones were not capped; the first that holds is right, and the highest.
    share = (F.col("total") - F.col("capped")) / F.col("shared_by")
    level = F.max(F.when(share <= F.col("level"), share)).over(everything)
    return rows.select("source", "source_size",
                       F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap"))).alias("target"))


@dataclass
class MixPlan:
    """What a pass over all documents settles: the start of each block, and where the mix is cut."""

    blocks: int
    starts: DataFrame
    cut: float
    max_repeats: int
    seed: int


def _keyed(docs: DataFrame, blocks: int, seed: int) -> DataFrame:
    """Add the shuffle position ``_u`` in [0, 1) and its block."""
    u = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(1 << 40)) / float(1 << 40)
    return docs.withColumn("_u", u).withColumn("_block", F.floor(F.col("_u") * blocks))


def _times(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Add the virtual time at which half of each document's first copy is served."""
    queue = (Window.partitionBy("source", "_block").orderBy("_u", "doc_id", "size")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    starts = plan.starts.withColumnsRenamed({"source": "_source", "_block": "_at"})
    return (_keyed(docs, plan.blocks, plan.seed)
            .withColumn("_served", F.sum("size").over(queue))
            .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_at")), "left")
            .withColumn("_served", F.col("_served") + F.col("_start") - F.col("size") / 2)
            .drop("_source", "_at", "_start", "_u", "_block"))


def _copy_time(copy: int) -> Column:
    return (F.col("_served") + F.col("source_size") * copy) / F.col("target")


def plan_mix(sized: DataFrame, budget: float = 1.5, weights: tuple[float, ...] = (3, 1, 2),
             max_repeats: int = 2, seed: int = 7) -> MixPlan:
    """Settle targets, block starts and the cut from rows ``(doc_id, source, size)``."""
    blocks = max(1, -(-sized.count() // ROWS_PER_BLOCK))
    totals = _keyed(sized, blocks, seed).groupBy("source", "_block").agg(F.sum("size").alias("_words"))
    sources = totals.groupBy("source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(sources, budget, weights, max_repeats).withColumnRenamed("source", "_name")
    earlier = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (totals.withColumn("_start", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
              .join(targets, F.col("source").eqNullSafe(F.col("_name")))
              .select("source", "_block", "_start", "source_size", "target").checkpoint())
    plan = MixPlan(blocks, starts, 0.0, max_repeats, seed)
    words = starts.dropDuplicates(["source"]).agg(F.sum("target")).first()[0] or 0.0

    # One global order by virtual time, in bins: whole bins are taken up to the one that holds the budget.
    copies = F.explode(F.array(*[_copy_time(k) for k in range(max_repeats)]))
    served = _times(sized, plan).filter("size > 0").select("size", copies.alias("time"))
    bins = max(1024, blocks)
    binned = served.withColumn("bin", F.floor(F.least("time", F.lit(4.0)) * bins))
    order = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (binned.groupBy("bin").agg(F.sum("size").alias("words"))
            .withColumn("until", F.sum("words").over(order))
            .filter(F.col("until") > words).orderBy("bin").select("bin", "words", "until").first())
    if last is None:
        plan.cut = float("inf")
        return plan
    within = Window.orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = (binned.filter(F.col("bin") == last["bin"])
           .withColumn("until", F.sum("size").over(within) + (last["until"] - last["words"]) - F.col("size") / 2)
           .filter(F.col("until") <= words).agg(F.max("time")).first()[0])
    plan.cut = cut if cut is not None else last["bin"] / bins
    return plan


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to documents that carry their ``size``."""
    copies = sum((_copy_time(k) <= plan.cut).cast("long") for k in range(plan.max_repeats))
    taken = F.when(F.col("size") > 0, F.col("size") * copies).otherwise(0).cast("long")
    return _times(docs, plan).withColumn("taken", taken).drop("_served")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a 3 : 1 : 2 mix of 1.5 times the corpus takes from each document.

    One row per document row: ``doc_id``, ``size`` (its words; 0 for null text),
    ``source_size`` and ``target`` of its source, and ``taken``: 0, 1 or 2 times ``size``.
    Documents are taken whole, so a source misses its target by half a document at most.
    The null source is a source of its own; repeated rows count as documents of their own;
    an empty table gives no rows.  The shuffle is a hash of the row, so reruns agree.
    """
    checkpoint_root(spark)
    docs = read_table(spark, root, "documents")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    return apply_mix(sized, plan_mix(sized)).select("doc_id", "size", "source_size", "target", "taken")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, in its own columns.

    Documents without words carry nothing to weigh and are left out.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    whole = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct(*docs.columns).alias("_row"))
    mixed = apply_mix(whole, plan_mix(sized))
    copies = F.when(F.col("taken") > 0, F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int")))
    return mixed.withColumn("_copy", F.explode(copies)).select("_row.*")
