"""Connected components of a link table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.tables import stored


def _to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the least of them and itself.

    Either the larger neighbours (given links both ways), or the smaller ones
    and the node (given links from larger to smaller).  A node with very many
    neighbours is joined with one row, so Spark can split it over tasks.
    """
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = links.join(least, "a")
    if larger_only:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.where(F.col("b") > F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that links reach from it.

    ``links`` has two columns of nodes; direction, repeats and self-links do not
    matter.  Roots, and nodes without links, have no row.  Links are rewritten
    until they form one star around each root, which takes a number of steps
    that grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select("b", "a"))
        links = stored(_to_least(_to_least(both, True), False), "links")
