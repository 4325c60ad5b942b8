"""Connected components of an undirected graph, in rounds that grow with the logarithm of its longest chain.

Edges are rewritten towards the smallest node of each neighbourhood by two
alternating steps ("large star" and "small star") until every node hangs
directly on its component's smallest node. Each step is a grouped minimum, which
aggregates before the shuffle, and an equi-join, which adaptive execution can
split, so a node with very many neighbours is never gathered in one task.
Lineage is cut into the shared checkpoint folder after every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.session import cut_lineage


def _towards_minimum(edges: DataFrame) -> DataFrame:
    """For each node u of directed edges (u, v): every v and u itself re-linked to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst); component is the smallest node reachable.

    Self-loops and repeated edges are allowed; edges with a NULL end are
    ignored. A node whose only edge is a self-loop is its own component.
    """
    # Used twice below; the edges may be costly to compute.
    pairs = edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL").transform(cut_lineage)
    nodes = pairs.where("src = dst").select("src").distinct()
    stars = pairs.where("src != dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    stars = stars.distinct().transform(cut_lineage)
    seen = None
    while True:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _towards_minimum(large)
        stars = (
            small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m").alias("v")))
            .where("u != v").distinct().transform(cut_lineage)
        )
        state = tuple(stars.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first())
        if state == seen:
            break
        seen = state
    found = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component"))
    alone = nodes.select(F.col("src").alias("node"), F.col("src").alias("component"))
    return found.union(roots.union(alone).distinct().join(found.select("node"), "node", "left_anti"))
