"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links (a, b)``; a component is named by its smallest node.

    Large-star and small-star steps alternate until the links stay the same.
    Both replace a node's links by links to its smallest neighbour, so the table
    never grows, and the number of rounds follows the logarithm of a component's
    length.  Each round is written to the shared folder.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    mark = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = large.join(large.groupBy("a").agg(F.min("b").alias("least")), "a")
        edges = stored(
            small.select("a", F.col("least").alias("b"))
            .union(small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct(),
            "links",
        )
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", F.col("b").alias("component")).distinct()
    )
