"""Connected components of an edge list, by alternating star operations.

Each round points every node's larger neighbours, then every node and its smaller neighbours, at
the least node around. The number of rounds grows with the logarithm of the component size. Only
minima are taken per node, so a hub's edges are combined before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgate.llm.tables import write_once


def _star(edges: DataFrame, least: DataFrame) -> DataFrame:
    return edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """node and its component (the least node in it) for every node of edges (a, b) of bigints.

    Self-loops and repeated edges do no harm; a node only in self-loops does not appear.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    edges = write_once(edges, "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = _star(both.filter("b > a"), least).filter("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = _star(large, least).unionByName(least.select("a", F.col("least").alias("b")))
        edges = write_once(small.filter("a > b").distinct(), "stars")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
