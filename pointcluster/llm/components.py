"""Connected components of a table of links, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcluster.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: ``node``, ``component``.

    ``links`` has ``a`` and ``b``. In each round every node passes the smallest
    neighbour it knows of on to its other neighbours, and links to larger nodes
    are replaced by links to that smallest one, until only stars are left. The
    rounds needed grow with the logarithm of a component's width.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = stored(larger.unionByName(least.select(F.col("node").alias("a"), F.col("m").alias("b"))).where("a <> b").distinct(), "links")
        lowest = moved.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), "m")
        smaller = moved.join(lowest, F.col("a") == F.col("node"))
        jumped = smaller.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        after = stored(jumped.where("a <> b").distinct(), "links")
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            break
        edges = after
    own = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(own).distinct()
