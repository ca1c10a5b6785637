"""Connected components of a link table, by alternating star contractions.

Every round re-hangs each node's neighbours on the smallest node it sees,
first upwards (large star), then downwards (small star), until every node
hangs directly on the smallest node of its component.  The number of rounds
grows with the logarithm of the longest chain.  All work is joins and minimum
aggregates over links; the driver only learns whether a link has moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import written


def _large_star(links: DataFrame) -> DataFrame:
    """Every link's upper end hung on the smallest node that its lower end sees."""
    both = links.select("node", "low").unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("m")).select(F.col("node").alias("low"), "m")
    hung = links.select("node", "low").join(least, "low").select("node", F.least("low", "m").alias("low"), (F.col("m") < F.col("low")).alias("moved"))
    return hung.groupBy("node", "low").agg(F.max("moved").alias("moved"))


def _small_star(links: DataFrame) -> DataFrame:
    """Every node and its lower neighbours hung on the smallest of these."""
    least = links.groupBy("node").agg(F.min("low").alias("m"))
    moved = F.col("low") != F.col("m")
    return links.select("node", "low").join(least, "node").select(
        F.when(moved, F.col("low")).otherwise(F.col("node")).alias("node"), F.col("m").alias("low"), moved.alias("moved"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node on a link; the component is its smallest node.

    Repeated links, links given in both directions, self links and links with
    a null end are allowed; the last two join nothing, and a node that has
    only such links is left out, as are nodes without links.  An empty table
    gives an empty result.
    """
    stars = written(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))), "links")
    # Once neither star moves a link, every node hangs on one node only, and that one on none.
    step = still = 0
    while still < 2:
        stars = written((_small_star if step % 2 else _large_star)(stars), "stars")
        still = still + 1 if stars.where("moved").isEmpty() else 0
        step += 1
    return stars.select(F.explode(F.array("node", "low")).alias("node"), F.col("low").alias("component")).distinct()
