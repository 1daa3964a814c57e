"""Reachability over an edge table: fewest steps, and groups that reach each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hop_distances(edges: DataFrame, start: DataFrame, src: str = "src", dst: str = "dst",
                  node: str = "node", max_levels: int | None = None,
                  checkpoint_every: int = 8) -> DataFrame:
    """Fewest edges from the ``start`` nodes to every reachable node.

    ``edges`` holds directed ``(src, dst)`` pairs (duplicates are removed first); ``start``
    holds the start node(s) in column ``node``.  Each level joins the current frontier to
    the edges and keeps only nodes not seen before, so every edge is followed at most once.
    Whether the edges are broadcast is left to Spark, which knows their size once cached.  New
    nodes are checkpointed to the shared checkpoint folder level by level, and all of them every
    ``checkpoint_every`` levels and at the end, so plans stay small however deep the search goes
    and a lost executor never forces a replay from level 0.
    Returns columns ``node`` and ``hops`` (the start has 0).
    """
    links = edges.select(F.col(src).alias("_src"), F.col(dst).alias("_dst")) \
        .where(F.col("_src").isNotNull() & F.col("_dst").isNotNull()).distinct().persist()
    visited = frontier = start.select(F.col(node).alias("node")).distinct().withColumn("hops", F.lit(0)).checkpoint()
    level = 0
    try:
        while max_levels is None or level < max_levels:
            level += 1
            reached = (frontier.join(links, frontier["node"] == links["_src"])
                       .select(F.col("_dst").alias("node")).distinct())
            frontier = reached.join(visited, "node", "left_anti").withColumn("hops", F.lit(level)).checkpoint()
            if frontier.isEmpty():
                break
            visited = visited.unionByName(frontier)
            if level % checkpoint_every == 0:
                visited = visited.checkpoint()
        return visited.checkpoint()
    finally:
        links.unpersist()


def mutual_groups(edges: DataFrame) -> DataFrame:
    """(node, group) for every node of directed ``edges`` (src, dst); a group's nodes all reach each other.

    Nodes that nothing in their part leads to, or that lead to nothing there, stand alone.  In every
    part that is left, one node is chosen; those it reaches and is reached from are its group.  The rest
    falls into three smaller parts, since no group crosses them, and all parts go on at once, so the
    number of rounds grows with the logarithm of the nodes.  ``group`` is a node of the group.
    """
    ends = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    parts, groups = ends.withColumn("part", F.lit(0).cast("bigint")).checkpoint(), []
    while not parts.isEmpty():
        inner = (edges.filter("src != dst").join(parts.select(F.col("node").alias("src"), "part"), "src")
                 .join(parts.select(F.col("node").alias("dst"), "part"), ["dst", "part"])).select("src", "dst").checkpoint()
        tied = inner.select(F.col("src").alias("node")).intersect(inner.select("dst"))
        alone = parts.join(tied, "node", "left_anti").select("node", F.col("node").alias("group"))
        left = parts.join(tied, "node", "left_semi")
        chosen = left.groupBy("part").agg(F.min_by("node", F.xxhash64("node")).alias("group")).checkpoint()
        reached = hop_distances(inner, chosen, node="group").select("node", F.lit(True).alias("after"))
        reaching = hop_distances(inner, chosen, src="dst", dst="src", node="group").select("node", F.lit(True).alias("before"))
        split = left.join(reached, "node", "left").join(reaching, "node", "left").join(chosen, "part").checkpoint()
        groups.append(alone.unionAll(split.filter("after and before").select("node", "group")).checkpoint())
        parts = split.filter("after is null or before is null").select(
            "node", F.xxhash64("part", "after", "before", F.col("after").isNull()).alias("part")).checkpoint()
    return reduce(DataFrame.unionAll, groups, ends.limit(0).select("node", F.col("node").alias("group")))
