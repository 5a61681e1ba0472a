"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercraft.llm.shared_tables import save


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``: one node of its component, the same for all of them.

    ``links`` has the columns ``a`` and ``b``.  In each round every node joins
    the neighbour, or itself, of the least random rank, and links are redrawn
    between those that were joined.  That leaves a fraction of the nodes, so
    the rounds grow with the logarithm of the graph.  Nodes without a link to
    another node are left out.
    """
    joined: list[DataFrame] = []
    links = links.where("a != b")
    while True:
        both = save(links.union(links.select("b", "a")).distinct(), "links")
        if both.isEmpty():
            break
        rank = lambda c: F.xxhash64(c, F.lit(len(joined)))
        nearest = both.groupBy("a").agg(F.min_by("b", rank("b")).alias("b"))
        step = save(nearest.select(F.col("a").alias("node"), F.when(rank("a") < rank("b"), F.col("a"))
                                   .otherwise(F.col("b")).alias("root")), "joined-nodes")
        joined.append(step)
        ends = [step.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in ("a", "b")]
        links = (
            both.where("a < b").join(ends[0], "a").join(ends[1], "b")
            .select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).where("a != b")
        )
    if not joined:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = joined.pop()
    while joined:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = joined.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return roots
