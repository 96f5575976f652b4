"""Connected components of a link table, by joins that shrink the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takt.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (a, b): nodes share a root when links connect them.

    Each round merges every node into its smallest neighbour and keeps the links
    between merged nodes.  Nodes are hashes, so their order says nothing about
    the graph and a few rounds are enough, also for long chains.  A node with
    very many links only ever meets them in a map-side minimum.
    """
    steps = []
    edges = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        step = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                           .select("node", F.least("node", "b").alias("next")), "merged")
        steps.append(step)
        edges = materialize(
            edges.join(step.select(F.col("node").alias("a"), F.col("next").alias("x")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("next").alias("y")), "b")
            .where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = steps[0].select("node", F.col("next").alias("root"))
    for step in steps[1:]:
        roots = roots.join(step.select(F.col("node").alias("root"), "next"), "root", "left").select(
            "node", F.coalesce("next", "root").alias("root"))
    return materialize(roots, "components")
