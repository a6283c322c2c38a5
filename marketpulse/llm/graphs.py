"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b); nodes share a root if a
    path joins them. Nodes should be hashes: their order is then random.

    Each round points every node at its smallest neighbour's smallest
    neighbour, and replaces the ends of each link by what they point at. The
    links shrink by a constant factor a round, also along chains, and a node
    with very many links costs one value for each task.
    """
    links = materialize(links.filter("a != b").distinct())
    roots = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        near = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("b"))
        step = near.alias("x").join(near.alias("y"), F.col("x.b") == F.col("y.a")).select("x.a", F.least("x.b", "y.b").alias("b"))
        step = materialize(step)
        if roots is None:
            roots = step.select(F.col("a").alias("node"), F.col("b").alias("root"))
        else:
            roots = materialize(roots.join(step, roots.root == step.a, "left")
                                .select("node", F.coalesce("b", "root").alias("root")))
        ends = step.select(F.col("a").alias("old"), F.col("b").alias("new"))
        links = (links.join(ends, links.a == ends.old).select(F.col("new").alias("a"), "b")
                 .join(ends, F.col("b") == ends.old).select("a", F.col("new").alias("b")))
        links = materialize(links.filter("a != b").distinct())
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
