"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.scratch import save


def _to_lowest(near: DataFrame) -> DataFrame:
    """For each node ``a``, link it and its neighbours ``b`` to the lowest of them."""
    lowest = near.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return near.join(lowest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: node, component (its lowest node).

    ``links`` has columns a and b; direction, repeats and loops do not matter.  Links are
    turned towards ever lower nodes, from larger neighbours and then from smaller ones,
    until each component is a star.  The number of links never grows, and a node with many
    links is spread over tasks by the join.  Intermediate links are written tables.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = save(links.distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller = _to_lowest(larger)
        star = smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            smaller.select("a", F.col("low").alias("b"))).where("a != b").distinct()
        links = save(star, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
