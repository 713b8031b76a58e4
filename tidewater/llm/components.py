"""Connected components of a graph given as edges, with a few joins per round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node it is connected to.

    ``edges`` has the long columns ``a`` and ``b``.  Returns ``node`` and
    ``component``.  Alternates the large-star and small-star steps until each
    node points straight at its smallest node; the number of rounds grows with
    the logarithm of the longest path.  A node's neighbours are never gathered:
    each step is a minimum per node, joined back to the edges.  Null nodes and
    loops are ignored; without edges the result is empty.
    """
    links = stage(edges.where("a <> b")
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")) \
            .withColumn("least", F.least("a", "least"))
        # Large star: every larger neighbour moves to the node's smallest one.
        star = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        star = star.where("a <> b").distinct()
        # Small star: smaller neighbours and the node itself move to the smallest of them.
        least = star.groupBy("a").agg(F.min("b").alias("least"))
        moved = star.join(least, "a").select(
            F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
                              F.struct("a", F.col("least").alias("b")))).alias("e")).select("e.*")
        links = stage(moved.where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
