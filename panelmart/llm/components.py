"""Connected components of a graph whose edges are a table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.session import stash


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): every node that has an edge, with the smallest node it is connected to.

    Each round links neighbours to their smallest common neighbour, first upwards and then
    downwards, which takes about as many rounds as the logarithm of the longest path. Every
    round's edges are stored, so a lost executor costs one round at most. Nodes are longs.
    Both sides of every join grow with the edges, so both are dealt by node and none is gathered to be broadcast.
    """
    pair = lambda x, y: (F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
    edges = stash(edges.where(F.col(a) != F.col(b)).select(*pair(a, b)).distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        up = both.where("b > a").join(lowest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(lowest.hint("merge"), "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stash(down.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "edges")
        # Equal edges twice in a row: every node is linked to the smallest of its component alone.
        now = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == before or now[0] == 0:
            break
        before = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
