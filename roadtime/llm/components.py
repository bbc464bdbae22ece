"""Connected components of a link table, by contraction in a few shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from roadtime.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Every round points each node at the first of itself and its neighbours, replaces the
    ends of all links by what they point at, and drops links that have become loops.
    First means smallest in one round, which ends stars and cliques at once, and first in
    a random order in the next, which shortens long chains by a constant factor.  Minima
    are combined before they are shuffled and the tables are written each round, so a
    node with very many links is split by adaptive execution.  Null ends link nothing;
    repeated links and loops do no harm; an empty table gives an empty result.
    """
    edges = stored(links.select("a", "b").where("a is not null and b is not null and a <> b").distinct(), "links")
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("group", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        def place(node: str, turn: int = turn):
            return F.struct((F.xxhash64(node, F.lit(turn)) if turn % 2 else F.col(node)).alias("place"), F.col(node).alias("node"))

        both = edges.union(edges.select("b", "a"))
        parents = both.groupBy("a").agg(F.min(place("b")).alias("first"))
        parents = stored(parents.select(F.col("a").alias("old"), F.least(place("a"), "first")["node"].alias("new")), "parents")
        labels = stored(labels.join(parents, F.col("group") == F.col("old"), "left")
                        .select("node", F.coalesce("new", "group").alias("group")), "labels")
        for end in ("a", "b"):
            moved = {"a": F.col("a"), "b": F.col("b"), end: F.col("new")}
            edges = edges.join(parents, F.col(end) == F.col("old")).select(moved["a"].alias("a"), moved["b"].alias("b"))
        edges = stored(edges.where("a <> b").distinct(), "links")
        turn += 1
    smallest = labels.groupBy("group").agg(F.min("node").alias("component"))
    return labels.join(stored(smallest, "smallest-nodes"), "group").select("node", "component")
