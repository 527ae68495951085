"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang the neighbours of each node ``a`` on the smallest of them (or on ``a``).

    ``larger``: only neighbours above ``a`` move.  Otherwise ``edges`` lead downwards, and all
    neighbours and ``a`` itself move.
    """
    lowest = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = edges.join(lowest, "a")
    if larger:
        return moved.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return (moved.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", F.col("low").alias("b"))))


def components(links: DataFrame) -> DataFrame:
    """Rows ``(id, root)``: the smallest id that each linked id can reach by links ``(a, b)``.

    Alternates two steps that hang nodes on their smallest neighbour until every component is
    a star around its root.  Edges never outgrow the links, and a hub's edges are combined
    before they are shuffled.  Ids without links, or linked to themselves only, are left out.
    """
    edges = links.select("a", "b").filter("a <> b").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        down = _hang(both, larger=True).distinct()
        edges = _hang(down, larger=False).filter("a <> b").distinct().checkpoint()
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        state = now
