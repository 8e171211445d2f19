"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrail.llm.common import stored


def connected_components(edges: DataFrame, job: str) -> DataFrame:
    """Columns ``node, component`` for every node of ``edges`` (columns ``a, b``).

    The component is its smallest node. Each round links the larger neighbours of a node
    to the smallest one, then does the same for the smaller neighbours. This keeps the
    components, and the number of edges stays near the number of nodes; it ends when every
    node hangs on its component's smallest. Rounds grow with the logarithm of the longest
    path. Direction, repeats and loops do not matter.
    """
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = stored(ordered.distinct(), f"{job}-links")
    while True:
        # A star has no node that is both below one node and above another, nor two smaller neighbours.
        many = links.groupBy("u").agg(F.count(F.lit(1)).alias("n"))
        if many.where("n > 1").isEmpty() and links.join(many.select(F.col("u").alias("v")), "v", "left_semi").isEmpty():
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct()
            )
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        links = stored(small.where("u <> v").distinct(), f"{job}-links")
