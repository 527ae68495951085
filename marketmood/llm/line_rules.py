"""Clean documents line by line, then reject those that lose too much text.

A line fails when it is a fragment without closing punctuation, navigation, boilerplate, or
mostly symbols or shouting.  Failing lines are removed.  What a document loses decides whether
it stays, so a page with one licence line keeps its article, and a page of menu items goes.
Everything is a column expression over one row: no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.llm.mixing import WORD, word_count
from marketmood.session import read_table

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: A line of up to this many words is a fragment unless it ends a sentence.
FRAGMENT_WORDS = 4
CLOSED = r"[.!?:;…。！？؟।]['\"”’»)\]]*\s*$"
NAVIGATION = r"(?:[|»›·•→][^|»›·•→]*){3}"
BOILERPLATE = (r"(?i)all rights reserved|(?:released|licensed) under|terms of (?:use|service)|privacy policy|"
               r"cookie (?:policy|settings)|uses cookies|copyright (?:\(c\)|©|\d{4})|enable javascript|"
               r"skip to (?:main )?content|subscribe to our newsletter")
NOISY_WORD = r"[^\x20\x09-\x0D]*(?:[#*$%&|<>]{2,}|!{2,})[^\x20\x09-\x0D]*"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it any number of times in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(text: Column, window: int = WINDOW) -> Column:
    """Words of a text that stand in a run of ``window`` words found twice or more in it."""
    def windows(words: Column) -> Column:
        last = F.size(words) - (window - 1)
        return F.when(last > 1, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, window))))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = bind(placed, lambda p: F.filter(p, lambda x, k: (
            (F.get(p, k - 1)["h"] == x["h"]) | (F.get(p, k + 1)["h"] == x["h"]))))
        starts = F.array_sort(F.transform(twins, lambda x: x["i"]))
        zero = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))
        return F.aggregate(starts, zero, lambda a, i: F.struct(
            (a["n"] + F.least(F.lit(window), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])

    hashes = bind(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), windows)
    counted = bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)))
    return F.coalesce(counted, F.lit(0)).cast("long")


def line_fails(line: Column, words: Column) -> Column:
    """True for a line, given its number of words, that is not running text."""
    noisy = F.regexp_count(line, F.lit(NOISY_WORD))
    return (((words <= FRAGMENT_WORDS) & ~line.rlike(CLOSED)) | line.rlike(NAVIGATION)
            | line.rlike(BOILERPLATE) | (noisy * 2 > words))


def clean_lines(docs: DataFrame, max_lost: float = 0.5) -> DataFrame:
    """Judge documents by their lines and return them with these columns added.

    ``clean_text`` holds the lines that pass; ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` describe the whole text.  ``base_failed`` marks texts
    under 20 words or with over 30% of their words in repeated runs.  ``kept`` is false for
    those and for documents whose removed lines hold more than ``max_lost`` of their words.
    A null text counts as empty: all zero, not kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    judged = F.transform(lines, lambda x: bind(word_count(x), lambda n: F.struct(
        x.alias("line"), n.alias("words"), line_fails(x, n).alias("fails"))))
    passed = F.filter("_lines", lambda x: ~x["fails"])
    total = lambda of: F.aggregate(of, F.lit(0).cast("long"), lambda a, x: a + x["words"])
    plain = F.transform("_lines", lambda x: x["line"])
    rows = docs.withColumn("_lines", judged).withColumns({
        "clean_text": F.array_join(F.transform(passed, lambda x: x["line"]), "\n"),
        "n_words": total("_lines"),
        "_passed": total(passed),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct(plain))).cast("long"),
        "n_repeat_words": repeated_words(text),
    })
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    lost = F.col("n_words") - F.col("_passed")
    return (rows.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (lost <= max_lost * F.col("n_words")))
            .drop("_lines", "_passed"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Line-first verdict and text counts of every document, one row per document row."""
    return clean_lines(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
