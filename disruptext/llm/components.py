"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest vertex reachable from each linked vertex: columns vertex and root.

    links: columns a and b. Each round hangs every vertex under the smallest of its neighbours, first
    from the larger neighbours' side, then from the smaller ones', until only stars are left. Minima
    are aggregated before the shuffle, so a vertex with very many links is no burden to one task.
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("root")).distinct().checkpoint()

    def state(p: DataFrame) -> tuple:
        return tuple(p.agg(F.count("*"), F.sum(F.xxhash64("v", "root").cast("decimal(38,0)"))).first())

    now, before = state(pairs), None
    while now != before:
        both = pairs.union(pairs.select("root", "v"))
        least = both.groupBy("v").agg(F.min("root").alias("least"))
        larger = both.join(least, "v").where("root > v").select(F.col("root").alias("v"), F.least("least", "v").alias("root"))
        pairs = larger.where("v != root").distinct()
        least = pairs.groupBy("v").agg(F.min("root").alias("least"))
        smaller = pairs.join(least, "v").select(F.col("root").alias("v"), F.col("least").alias("root"))
        pairs = smaller.where("v != root").union(least.select("v", "least")).distinct().checkpoint()
        now, before = state(pairs), now
    return pairs.select(F.col("v").alias("vertex"), "root").union(pairs.select("root", "root")).distinct()
