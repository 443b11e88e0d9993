"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmetrics.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has two bigint columns, a and b, in any direction; loops, repeats
    and links with a null end do no harm. Returns (node, component), one row
    for each node that has a link to another one, the component's own smallest
    node included.

    Each round links the larger neighbours of every node, then its smaller
    ones, to the smallest node around it, until each component is a star. The
    number of rounds grows with the logarithm of the longest path. A node of
    many links is only ever one row on one side of a join, so the other side
    can be split.
    """
    edges = stored(_downward(links.toDF("a", "b")), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _downward(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(_downward(small.select("e.a", "e.b")), "links")
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            break
        state = tuple(row)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _downward(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
