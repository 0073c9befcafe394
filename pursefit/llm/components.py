"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pursefit.llm.tables import settled


def _to_least(pairs: DataFrame) -> DataFrame:
    """Each (node, other) with the least of the node and all its others.

    The minimum is combined before the shuffle and joined back, so a node
    with very many neighbours is spread like any skewed join key.
    """
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    return pairs.join(least, "node").withColumn("least", F.least("least", "node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b), root the least node reachable.

    Alternates two steps until nothing moves: every larger neighbour is tied
    to the least node around it, then every node and its smaller neighbours
    are.  Chains halve, so rounds grow with the logarithm of the longest
    one.  Every round is kept in the checkpoint folder.  Edges with a null
    end are ignored, and a node without an edge to another is not returned.
    """
    links = settled(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"),
                                              F.col("node").alias("other")))
        around = _to_least(both).where("other > node").select(
            F.col("other").alias("node"), F.col("least").alias("other"))
        around = around.distinct()
        smaller = _to_least(around)
        links = settled(
            smaller.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionByName(smaller.select("node", F.col("least").alias("other")))
            .where("node != other").distinct())
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == seen:
            return links.select("node", F.col("other").alias("root"))
        seen = state
