"""Connected components of an undirected link table, by repeated star contraction.

Every pass is a few joins and map-side combined minima; no vertex's links are gathered in
one place, so a vertex with a large share of all links is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcare.llm.runtime import prepare


def _towards_least(links: DataFrame) -> DataFrame:
    """Hang each vertex's links onto the least vertex in reach of it."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    hung = both.join(least, "a").select(F.col("b"), F.col("low"))
    return (hung.select(F.greatest("b", "low").alias("b"), F.least("b", "low").alias("a"))
            .union(least.select(F.col("a").alias("b"), F.col("low").alias("a")))
            .where("a <> b").select("a", "b").distinct())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(vertex, component) for every vertex with a link; component is its least vertex.

    Ends when every vertex hangs directly on its component's least one, which takes about
    the logarithm of the longest chain in passes.  Each pass is checkpointed.  Null ends
    and links from a vertex to itself are ignored; no links give an empty table.
    """
    prepare(links.sparkSession)
    stars = (links.select(F.col(left).alias("a"), F.col(right).alias("b"))
             .where("a is not null and b is not null and a <> b").distinct().checkpoint())
    while True:
        stars = _towards_least(stars).checkpoint()
        hanging = stars.groupBy("b").agg(F.count("*").alias("n"))
        open_ends = stars.select("a").distinct().join(
            stars.select(F.col("b").alias("a")), "a", "left_semi").limit(1).count()
        if not open_ends and not hanging.where("n > 1").limit(1).count():
            return stars.select(F.col("b").alias("vertex"), F.col("a").alias("component")).union(
                stars.select(F.col("a"), F.col("a")).distinct())
