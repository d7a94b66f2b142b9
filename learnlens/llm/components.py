"""Connected components of a graph that is given as pairs of numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlens.llm.common import join_hot
from learnlens.runtime import store


def connected_components(links: DataFrame) -> DataFrame:
    """For each number in ``links`` (a, b) its component's smallest number, as (node, root).

    Every node is tied to the smallest neighbour it knows, first from larger
    nodes, then from smaller ones, until the links form a star per component.
    The number of rounds grows with the logarithm of the longest chain. Rows
    never outnumber the links, and hubs are grouped with partial sums.
    """
    stars = store(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")) \
                .union(stars.select("b", "b").distinct())
        state = now
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = stars.select(F.col("b").alias("a"), F.col("a").alias("b"))
        large = store(join_hot(larger, least, ["a"]).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        stars = store(join_hot(large, least, ["a"]).where("b != m").select("b", "m").union(least).toDF("a", "b").distinct(), "links")
