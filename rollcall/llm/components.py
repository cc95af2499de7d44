"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall import settings


def components(links: DataFrame) -> DataFrame:
    """Name each linked node's component by its smallest node: (node, component), roots left out.

    ``links`` holds pairs (a, b) in any order and number.  Each step points
    nodes at smaller ones through aggregations and joins alone, so no task
    ever holds a whole component.
    """
    def distinct(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    links, before = settings.checkpointed(distinct(links)), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.union(links.select(F.col("b"), F.col("a")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = distinct(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = settings.checkpointed(distinct(small.union(lowest)))
