"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b`` of any ordered type. Returns
    ``node`` and ``component`` for every node but those that are their own
    label. Each round points a node's neighbours at the smallest of them, by
    turns for the larger and the smaller neighbours, until nothing moves; the
    number of rounds grows with the logarithm of the longest chain. Only
    minima are grouped, so a node with very many links needs no large group.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = (edges.select(F.col("b").alias("a"), F.col("a").alias("v")).join(least, "a")
                  .select(F.col("v").alias("a"), F.col("m").alias("b")))
        larger = larger.where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
                                                  .alias("a"), F.col("m").alias("b"))
        edges = materialize(smaller.where("a <> b").distinct())
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
