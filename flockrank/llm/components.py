"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockrank.plans.stages import materialize


def _nearest(links: DataFrame) -> DataFrame:
    """Smallest neighbour of every node ``a``, or the node itself."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b): the smallest node it reaches.

    Alternates large-star and small-star steps (Kiveris et al., "Connected
    components in MapReduce and beyond", 2014) until every node hangs on its
    smallest one. Each step is a grouped minimum and a join, so a node with
    very many links is no unbounded group; each round is stored. Nodes linked
    to themselves only, and empty tables, have no rows.
    """
    links = links.select("a", "b").filter("a <> b")
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_nearest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
        least = _nearest(down)
        small = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        links = materialize(small.filter("a <> b").distinct(), "links")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
