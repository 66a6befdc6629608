"""Connected components of an edge table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.session import shared_dir_for


def spanning_edges(edges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The few of some edges that connect the same nodes: fewer than there are nodes."""
    above: dict[int, int] = {}
    kept = []
    for edge in edges:
        tops = []
        for node in edge:
            while (up := above.setdefault(node, node)) != node:
                above[node] = node = above[up]
            tops.append(node)
        if tops[0] != tops[1]:
            above[tops[0]] = tops[1]
            kept.append(edge)
    return kept


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a long, b long) to the smallest node it is connected with.

    Each round gives nodes random ranks, hooks each to its lowest-ranked
    neighbour if that ranks below it, and contracts the edges, which leaves a
    constant part of them; a star of any size takes about three rounds. Nothing
    but the number of edges left reaches the Spark driver. Self-loops are
    allowed; nodes without an edge are not in the result. Returns (node, component).
    """
    shared_dir_for(edges.sparkSession)
    left = edges.select("a", "b").checkpoint()
    roots = left.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node")).checkpoint()
    turn = 0
    while True:
        left = left.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
        if left.isEmpty():
            break
        turn += 1
        both = left.union(left.select("b", "a"))
        seed = F.lit(turn)
        hooks = both.groupBy("a").agg(F.min(F.struct(F.xxhash64(seed, "b"), "b")).alias("lowest"))
        hooks = hooks.where(F.col("lowest") < F.struct(F.xxhash64(seed, "a"), "a"))
        hooks = hooks.select(F.col("a").alias("from"), F.col("lowest.b").alias("to")).checkpoint()
        for end in ("a", "b"):
            left = left.join(hooks, F.col(end) == F.col("from"), "left").withColumn(end, F.coalesce("to", end)).drop("from", "to")
        roots = roots.join(hooks, F.col("root") == F.col("from"), "left").select("node", F.coalesce("to", "root").alias("root")).checkpoint()
    smallest = roots.groupBy("root").agg(F.min("node").alias("component")).checkpoint()
    return roots.join(smallest, "root").select("node", "component")
