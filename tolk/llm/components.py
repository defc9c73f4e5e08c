"""Connected components of a graph given as links, by alternating star contraction.

Each pass links every node's larger neighbours to its smallest one, then every node's smaller
neighbours to the smallest of them. Passes go on until only stars are left; their number grows with
the logarithm of the longest chain. Minima are pre-aggregated, and the joins on hub nodes have
one row per node on one side, so adaptive execution can split them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tolk.llm.common import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = (links.join(least, "a").where("b > m")
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node but the smallest ones.

    ``links`` has the two columns ``a`` and ``b`` of the same type; direction, repeats and links of
    a node with itself play no part. A node that is missing in the result is its own component.
    """
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct())
    while True:
        links = stored(_small_star(_large_star(links)))
        inner = links.select("a").join(links.select(F.col("b").alias("a")), "a", "left_semi")
        # Done once every node has one link, to a node that has none itself.
        many = links.groupBy("a").count().where("count > 1").select("a")
        if inner.unionByName(many).isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
