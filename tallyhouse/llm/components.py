"""Connected components of a graph held in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import spread_join, stored


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    """Adds to each link from ``a`` to ``b`` the smallest node around ``a``, itself included."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return spread_join(links, least, "a", by="b")


def _are_stars(links: DataFrame) -> bool:
    """Whether no node has links both to a smaller and to a larger one."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("end")).unionAll(links.select("b", F.lit(2)))
    roles = ends.groupBy("node").agg(F.bit_or("end").alias("ends"))
    return roles.where("ends = 3").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Returns ``node`` and ``component`` (its smallest node) for every node of ``links``.

    ``links`` has columns ``a`` and ``b``; direction, repeats and loops don't
    matter. Nodes are hung below ever smaller neighbours, first from the larger
    side of each link, then from the smaller, until every component is a star.
    The number of links never grows, neighbourhoods are only reduced to their
    smallest node, and each turn is stored, so no list of neighbours is held
    anywhere. An empty table gives no rows.
    """
    links = stored(links.select("a", "b").where("a <> b"), "links")
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = _smallest_neighbours(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        hung = stored(hung.where("a <> b").distinct(), "hung")
        # Here every link runs from a larger to a smaller node.
        lower = _smallest_neighbours(hung)
        star = lower.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            lower.select("a", F.col("least").alias("b"))
        )
        links = stored(star.where("a <> b").distinct(), "star")
        if _are_stars(links):
            break
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        roots.select("node", F.col("node").alias("component"))
    )
