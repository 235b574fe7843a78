"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import small_side, stored


def _roots(links: DataFrame) -> DataFrame:
    """``(node, root)``: every node hooked to its smallest neighbour, followed to the end."""
    parents = stored(links.groupBy(F.col("a").alias("node"))
                     .agg(F.least(F.min("b"), F.col("a")).alias("root")), "parents")
    while True:
        above = small_side(parents.select(F.col("node").alias("root"), F.col("root").alias("above")))
        moved = stored(parents.join(above, "root").select(
            "node", F.col("above").alias("root"), (F.col("above") != F.col("root")).alias("moved")), "parents")
        parents = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return parents


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by
    its smallest node.

    Each pass hooks every node to its smallest neighbour, replaces the trees that arise by
    their roots, and keeps only the edges between different roots, which are fewer every
    time.  Passes are aggregations and joins on nodes; their results are written to the
    shared folder, which keeps the lineage short.  Edges with a null end are ignored; an
    edge from a node to itself names a node without neighbours.
    """
    ends = edges.where("a IS NOT NULL AND b IS NOT NULL")
    both = stored(ends.select("a", "b").union(ends.select("b", "a")).distinct(), "edges")
    labels = both.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    links = both.where("a != b")
    while not links.isEmpty():
        roots = _roots(links)
        labels = stored(labels.join(small_side(roots.toDF("component", "root")), "component", "left")
                        .select("node", F.coalesce("root", "component").alias("component")), "labels")
        links = stored(links.join(small_side(roots.toDF("a", "x")), "a")
                       .join(small_side(roots.toDF("b", "y")), "b").where("x != y")
                       .select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "edges")
    return labels
