"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.llm.storage import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node straight to the smallest of them (or to the node itself).

    With ``larger`` the neighbours above the node move, else those below it and the node.
    """
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    rows = both if larger else both.filter("b < a")
    least = rows.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("least"))
    joined = rows.join(least, F.col("a") == F.col("node"))
    moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if larger \
        else joined.select("b", "least").unionAll(least.select("node", "least")).toDF("a", "b")
    return moved.filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its least node.

    Alternates two steps that only re-link neighbours, so a node with many links is never
    gathered in one place, and a chain shrinks to a star in about log(length) rounds.  Every
    round is written to the shared folder.  Links from a node to itself are ignored.
    """
    edges = stored(edges.select("a", "b").filter("a != b").distinct(), "links")
    state = None
    while True:
        digest = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == state:
            return edges.toDF("node", "component").unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = digest
        edges = stored(_star(_star(edges, larger=True), larger=False), "links")
