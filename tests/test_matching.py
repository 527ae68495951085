"""Long lookup lists give the same matches as short ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketmood.operators import entities as ent
from marketmood.operators import statuses as st
from tests.conftest import data_dir


def test_unused_terms_change_nothing(spark):
    s = spark.read.parquet(data_dir("odd") + "/statuses.parquet").select("id", "text")
    terms = st.track_terms(spark.read.parquet(data_dir("odd") + "/track_terms.parquet"))
    long_terms = terms + [f"zz{i}" for i in range(5_000)]
    both = s.select(st.mentions_any("text", terms).alias("a"), st.mentions_any("text", long_terms).alias("b"))
    assert both.filter("a").count() > 0 and both.filter("a <> b").count() == 0


def test_unused_aliases_change_nothing(spark):
    docs = spark.read.parquet(data_dir("odd") + "/post_docs.parquet").select("hashtags")
    aliases = ent.alias_table(spark.read.parquet(data_dir("odd") + "/company_aliases.parquet"))
    longer = {e: a + [f"zz{e}{i}" for i in range(300)] for e, a in aliases.items()}
    both = docs.select(ent.entities_of("hashtags", aliases).alias("a"), ent.entities_of("hashtags", longer).alias("b"))
    assert both.filter(F.size("a") > 0).count() > 0 and both.filter("a <> b").count() == 0


def test_whole_tags_or_parts_of_them(spark):
    df = spark.createDataFrame([("#Pineapple #fb",), ("#Apple",), ("",), (None,)], "tags string")
    aliases = {"Apple": ["apple"], "Facebook": ["fb"]}
    found = lambda match: [r[0] for r in df.select(ent.entities_of("tags", aliases, match)).collect()]
    assert found("substring") == [["Apple", "Facebook"], ["Apple"], [], []]
    assert found("tag") == [["Facebook"], ["Apple"], [], []]
