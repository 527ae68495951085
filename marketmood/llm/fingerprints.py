"""Fingerprint texts so that likeness and containment can be told without the texts.

Every run of five words is hashed, and a fingerprint keeps each hash below a fixed fraction of
the range.  Its size follows the text's, so a short text can be found inside a very long one, and
fingerprints of parts merge into the fingerprint of the whole by joining their hashes.
Everything is a column expression: no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmood.llm.line_rules import bind
from marketmood.llm.mixing import WORD
from marketmood.session import checkpoint_root, read_table

SHINGLE_WORDS = 5
#: Share of all hashes that a fingerprint keeps.
FRACTION = 1 / 8
#: Ids that one task orders.
ORDERED_ROWS = 1_000_000


def kept_hashes(text: Column, fraction: float = FRACTION, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text: sorted distinct hashes of its word runs below the threshold.

    Where none is below it, the smallest hash stands in, so short texts stay apart.  A text with
    fewer words is one run; a null text or one without words has no hashes.
    """
    limit = F.lit(round(-(1 << 63) + fraction * (1 << 64)))
    every = lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - (words - 1), F.lit(1))),
                                  lambda i: F.xxhash64(F.slice(w, i, words)))
    hashes = bind(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.when(F.size(w) > 0, every(w)))
    kept = bind(hashes, lambda h: bind(F.filter(h, lambda x: x < limit), lambda low: F.when(
        F.size(low) > 0, F.array_sort(F.array_distinct(low))).when(F.size(h) > 0, F.array(F.array_min(h)))))
    return F.coalesce(kept, F.array().cast("array<bigint>"))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's word runs that the other text has too, from 0 to 1.

    Two texts without words are alike; one without words is unlike any other.
    """
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))


def as_text(hashes: Column) -> Column:
    """A fingerprint as hexadecimal digits, sixteen for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def followers(docs: DataFrame) -> DataFrame:
    """Rows ``(id, text_hash, previous, previous_chars)``: whom each id follows in ascending order.

    Takes ``(id, text)``.  The first id follows the last.  ``previous_chars`` is the length of the
    text before it, the longest where an id has several, and ``text_hash`` tells which of an id's
    own texts counts.  Ids are dealt out in ranges that are ordered one by one, and each range then
    learns the id before it from a table with one row per range.
    """
    ids = docs.groupBy("id").agg(F.max(F.length("text")).alias("chars"), F.min(F.xxhash64("text")).alias("text_hash")).checkpoint()
    ranges = max(1, -(-ids.count() // ORDERED_ROWS))
    dealt = ids.repartitionByRange(ranges, "id").withColumn("range", F.spark_partition_id()).checkpoint()
    own, in_order = F.struct("id", "chars"), Window.orderBy("range")
    ends = dealt.groupBy("range").agg(F.max(own).alias("end"))
    last = F.last("end").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    before = ends.select("range", F.coalesce(F.lag("end").over(in_order), last).alias("before"))
    inside = F.lag(own).over(Window.partitionBy("range").orderBy("id"))
    return (dealt.withColumn("inside", inside).join(F.broadcast(before), "range")
            .withColumn("previous", F.coalesce("inside", "before"))
            .select("id", "text_hash", F.col("previous.id").alias("previous"), F.col("previous.chars").alias("previous_chars")))


def compare_with_next(docs: DataFrame, fraction: float = FRACTION) -> DataFrame:
    """Fingerprint texts, and edited ones that end like the next document begins.

    Takes ``(doc_id, text)`` and returns one row per row: ``doc_id``, ``text``, ``edited``, and the
    hashes ``sketch``, ``edited_sketch`` and ``next_sketch``.  The last quarter of a text is
    replaced by as much of the start of the text with the next larger id; the first id comes
    after the last.  A null text is empty, and a null id comes before all others.  Where an id has
    several texts, one of them, always the same, is the next document for the id before it.
    """
    checkpoint_root(docs.sparkSession)
    # An id in a struct is never null, so both joins keep all rows and read one shuffle of the texts.
    own = docs.select(F.struct("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    order = followers(own).withColumnRenamed("id", "of")
    own = own.withColumn("sketch", kept_hashes(F.col("text"), fraction))
    counts = F.xxhash64("text").bitwiseXOR(F.col("text_hash")) == 0  # an equality would become a key of the join
    handed = (own.join(order.hint("merge"), F.col("id") == F.col("of")).filter(counts)
              .select("previous", F.substring("text", F.lit(1), F.floor(F.col("previous_chars") / 4).cast("int")).alias("start"),
                      F.col("sketch").alias("next_sketch")).dropDuplicates(["previous"]))
    cut = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("start", F.lit(1), cut))
    return (own.join(handed.hint("merge"), F.col("id") == F.col("previous"))
            .select("id.doc_id", "text", edited.alias("edited"), "sketch", "next_sketch")
            .withColumn("edited_sketch", kept_hashes(F.col("edited"), fraction)))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, and how alike they are to an edited text and to the next one."""
    rows = compare_with_next(read_table(spark, root, "documents"))
    return rows.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
