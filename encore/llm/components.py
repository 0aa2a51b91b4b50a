"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import saved


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (two columns of ids).

    A component is named by its smallest node. Each step hangs the neighbours of
    every node on the smallest one, first those above the node and then those
    below it, which halves the distances; the links stay in tables throughout.
    Links with a null end are ignored, and so are links of a node to itself.
    """
    first, second = [F.col(f"`{c}`") for c in links.columns]
    links = saved(links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
                  .where(first.isNotNull() & second.isNotNull() & (first != second)).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        above = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        above = above.distinct()
        lowest = above.groupBy("a").agg(F.min("b").alias("low"))
        below = above.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(below.union(lowest).distinct(), "links")
        ends = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if ends == state:
            break
        state = ends
    return links.groupBy("a").agg(F.min("b").alias("b")).union(
        links.select(F.col("b").alias("a"), "b").distinct()).select(
            F.col("a").alias("node"), F.col("b").alias("component"))
