"""Connected components of a graph given as edges, by alternating stars.

Each round links every node's larger neighbours to the smallest node it
knows (large star), then its smaller neighbours (small star).  Components are
unchanged by either step, and the edges end as one star per component around
its smallest node.  Rounds grow with the logarithm of the component size, not
its diameter.  Edges stay on the executors; only a count and a checksum reach
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import materialise


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` with a > b, as the large star leaves them."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b of one ordered
    type, no nulls) but the roots themselves; root is the smallest node of
    the component.  Self-loops are ignored."""
    current = materialise(edges.where("a != b").select("a", "b").distinct())
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        current = materialise(_small_star(_large_star(current)))
