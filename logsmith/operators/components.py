"""Connected components of a graph given as edges, by alternating large-star and small-star steps.

Every step is a grouped minimum and a join, and the number of edges never grows.
The edges of one node meet in one join partition, which adaptive execution
splits when it is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsmith.sources.kept import discard, keep


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``) that isn't the smallest it reaches: the root is that smallest node."""
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    pairs = keep(pairs, "edges")
    while not _settled(pairs):
        # Large star: larger neighbours hang on the smallest neighbour.
        both = pairs.union(pairs.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        # Small star: smaller neighbours and the node itself hang on the smallest neighbour.
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        before, pairs = pairs, keep(small.union(low.select("node", "low")).distinct(), "edges")
        discard(before)
    return pairs


def _settled(pairs: DataFrame) -> bool:
    """Whether every node hangs on one root, and no root on another."""
    ends = pairs.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(pairs.select("root", F.lit(0), F.lit(1)))
    most = ends.groupBy("node").agg((F.sum("up") + F.max("down")).alias("places")).agg(F.max("places")).first()[0]
    return most is None or most < 2
