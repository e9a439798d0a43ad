"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id of ``links (a, b)`` that has another one, ``component`` being the smallest id.

    Each round hangs the neighbours of a node below its smallest neighbour,
    once over all and once over smaller neighbours, which halves long
    chains; rounds end when nothing changes.  Only joins and minimums are
    used, so a node with very many links is spread over tasks.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    edges = materialise(links.where("a <> b").select(high, low).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
        seen = state
        both = edges.select(F.col("high").alias("id"), F.col("low").alias("other")).union(edges.select("low", "high"))
        top = both.groupBy("id").agg(F.least("id", F.min("other")).alias("top"))
        hung = both.join(top, "id").where("other > id").select(F.col("other").alias("high"), F.col("top").alias("low"))
        top = hung.groupBy("high").agg(F.min("low").alias("top"))
        small = hung.join(top, "high")
        edges = materialise(
            small.select("high", F.col("top").alias("low"))
            .union(small.where("low <> top").select("low", "top"))
            .distinct()
        )
