"""Groups of nodes that links connect, however many lie between."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtime.session import materialize


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, first``: every node of ``links(a, b)`` and the smallest node that links lead to.

    Each round hangs the larger neighbours of every node, and then the smaller ones, onto the
    smallest neighbour.  Chains shrink by more than half a round until every group is a star.
    Minima are combined before they are shuffled, so a node with many links is no task's burden.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while (state := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()) != before:
        before = state
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        hung = links.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialize(hung.union(lowest.toDF("a", "b")).distinct())
    return links.toDF("node", "first").union(links.select("b", "b").distinct())
