"""Connected components by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``(a, b)`` links.

    The component is its smallest node.  Each round points larger neighbours
    at the smallest neighbour, then smaller ones, until every node hangs
    directly on its root.  A hub is reduced by partial minima and joins that
    adaptive execution can split, so no neighbourhood is gathered in a task.
    NULL ends and self links are ignored.
    """
    stars = scratch.save(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        roots = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("root"))
        larger = both.join(roots, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = larger.distinct()
        minima = large.groupBy("a").agg(F.min("b").alias("root"))
        joined = large.join(minima, "a")
        small = (
            joined.where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
            .unionByName(minima.select("a", F.col("root").alias("b")))
            .distinct()
        )
        replaced, stars = stars, scratch.save(small)
        scratch.drop(replaced)
