"""Connected components of an edge list, by alternating star operations.

A large-star step links every larger neighbour of a node to the smallest node
around it; a small-star step does the same for the smaller neighbours.  Taking
turns, they turn each component into a star around its smallest node in a number
of rounds that grows with the logarithm of the component's size, even for long chains.
Minima are pre-aggregated before each shuffle, each round's edges are
checkpointed, and the driver only reads a count and a checksum per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.session import checkpoint_root, shuffles_removed


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
    return both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    lower = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return lower.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``edges`` holds undirected edges between node ids of one comparable type;
    an edge from a node to itself only names the node, and an edge with a null end
    is ignored.  Returns (node, component).
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    links = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    alone = links.where("high = low").select(F.col("high").alias("node"))
    links, before = links.where("high > low"), None
    with shuffles_removed(edges.sparkSession):
        while True:
            state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
            if state == before:
                break
            links, before = _small_star(_large_star(links)).checkpoint(), state
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    linked = stars.unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
    return linked.unionByName(alone.join(linked, "node", "left_anti").select("node", F.col("node").alias("component")))
