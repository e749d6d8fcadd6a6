"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import stage


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: long); root is the component's smallest node.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest one, then each node's smaller neighbours to the
    smallest. Rounds grow with the logarithm of the component's size. Every
    round aggregates before it joins, and is written before the next starts.
    """
    edges = stage(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), "links"
    )
    while True:
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("_m")).select("node", F.least("node", "_m").alias("_m"))
        large = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("_m").alias("to")).distinct()
        low = large.groupBy("node").agg(F.min("to").alias("_m"))
        small = (
            large.join(low, "node").where("to > _m").select(F.col("to").alias("node"), F.col("_m").alias("to"))
            .union(low.select("node", "_m")).where("node <> to").distinct()
        )
        after = stage(small, "links")
        # A star's centre has no smaller neighbour: done when no node is both a leaf and a centre,
        # and every leaf has one centre.
        leaves = after.groupBy("node").agg(F.count("*").alias("n"))
        if after.join(leaves.select(F.col("node").alias("to")), "to", "left_semi").isEmpty() and leaves.where("n > 1").isEmpty():
            return after.select("node", F.col("to").alias("root")).union(after.select(F.col("to"), F.col("to")).distinct())
        edges = after
