"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.llm.storage import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them (or to the node itself).

    ``larger``: only neighbours above the node move; else those below it, with the node.
    """
    if larger:
        sides = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = sides.join(lowest, "a")
    if larger:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.select("a", F.col("low").alias("b")))
    return moved.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each linked node can reach.

    ``links`` has two columns of comparable ids. Nodes without a link don't appear. The
    rounds alternate between the larger and the smaller neighbours of each node until
    nothing changes; their number grows with the logarithm of the longest path, and no
    node's neighbours are ever gathered in one row or task.
    """
    a, b = links.columns
    links = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b").distinct(), "links")
    state = None
    while True:
        links = stored(_stars(_stars(links, larger=True), larger=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        state = now
