"""Allow or block URLs by written rules, then by association rules mined from labels.

Written rules name a host and the start of a path; they cover subdomains, and the longest one
that fits decides.  For all other URLs, FP-growth over labelled URLs finds combinations of URL
words whose pages are mostly bad.  The combinations form an inverted index, keyed by the rarest
word of each, so a URL is compared only with rules that share that word.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.session import checkpoint_root, read_table

#: Written rules: host, start of the path, verdict.
WRITTEN_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
BAD = "#bad"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end, with its leading slash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_words(host: Column, path: Column) -> Column:
    """Distinct host labels and path words of a URL; numbers are left out."""
    words = F.split(F.concat_ws("/", host, F.translate(path, UPPER, LOWER)), r"[^\p{L}\p{N}]+")
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: w.rlike(r"\p{L}"))))


def written_rule(host: Column, path: Column, rules=WRITTEN_RULES) -> Column:
    """The longest written rule that fits, as ``struct(rule, verdict)``, or null."""
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
            for h, p, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    return F.coalesce(*fits)


def mine_rules(labelled: DataFrame, min_support: float = 0.001, min_rows: int = 20,
               min_confidence: float = 0.5) -> DataFrame:
    """Mine ``(words, confidence)`` from rows ``(words, bad)``: word sets whose URLs are mostly bad.

    A rule needs ``min_support`` of the labelled URLs, ``min_rows`` of them at least, and
    ``min_confidence`` of them bad.  A rule with a superset of another's words is dropped
    unless it is surer.  Without labelled URLs there are no rules.
    """
    items = labelled.filter("words is not null").select(
        F.when(F.col("bad"), F.array_append("words", BAD)).otherwise(F.col("words")).alias("items"))
    checkpoint_root(labelled.sparkSession)
    rows = items.count()
    if not rows:
        return labelled.sparkSession.createDataFrame([], "words array<string>, confidence double")
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, max(min_support, min_rows / rows)),
                     minConfidence=min_confidence).fit(items)
    rules = (model.associationRules.filter(F.col("consequent")[0] == BAD)
             .select(F.array_sort("antecedent").alias("words"), "confidence").checkpoint())
    wider = rules.select(F.col("words").alias("fewer"), F.col("confidence").alias("sure"), F.explode("words").alias("w"))
    beaten = (rules.withColumn("w", F.explode("words")).join(wider, "w")
              .filter((F.size("fewer") < F.size("words")) & (F.col("sure") >= F.col("confidence"))
                      & (F.size(F.array_except("fewer", "words")) == 0)).select("words"))
    return rules.join(beaten, "words", "left_anti")


def match_rules(words: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct word set, the confidence of the surest rule it holds."""
    sets = words.select("words").distinct()
    spread = sets.select("words", F.explode("words").alias("word"))
    frequency = spread.groupBy("word").agg(F.count("*").alias("n"))
    index = (rules.withColumn("word", F.explode("words")).join(frequency, "word")
             .groupBy(F.col("words").alias("rule_words"), "confidence")
             .agg(F.min_by("word", F.struct("n", "word")).alias("word")))
    return (spread.join(index, "word").filter(F.size(F.array_except("rule_words", "words")) == 0)
            .groupBy("words").agg(F.max("confidence").alias("confidence")))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the mined rule's ``confidence`` to pages.

    Null URLs and those without ``://`` have an empty host and path, fit no rule, and pass.
    """
    rows = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    rows = rows.withColumns({"_written": written_rule(F.col("host"), F.col("path")),
                             "words": url_words(F.col("host"), F.col("path"))})
    mined = match_rules(rows.filter("_written is null"), rules)
    learned = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return (rows.join(mined, "words", "left")
            .withColumn("rule", F.col("_written.rule"))
            .withColumn("verdict", F.coalesce("_written.verdict", learned)).drop("_written", "words"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL, with rules mined from the labelled documents.

    A page's URL names its document by number (``/en/825.html``).  A document is bad when its
    label says toxic or of low quality.
    """
    pages = read_table(spark, root, "pages").select("page_id", "url")
    number = F.regexp_extract(url_path(F.col("url")), r"(\d{1,18})[^/\d]*/?$", 1)
    labels = (read_table(spark, root, "labels").filter("doc_id is not null").groupBy("doc_id")
              .agg(F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad")))
    words = url_words(url_host(F.col("url")), url_path(F.col("url")))
    labelled = pages.select(number.try_cast("long").alias("doc_id"), words.alias("words"))
    rules = mine_rules(labelled.join(labels.filter("bad is not null"), "doc_id").select("words", "bad"))
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict", "confidence")
