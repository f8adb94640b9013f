"""Connected components for graphs of any size, using only joins and partial aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from pricemend.llm.frames import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component.

    ``edges`` has two id columns. In each iteration, a node selects its smallest neighbour as its parent.
    Its edge to that parent is redirected to the grandparent, and every other edge to the parents of its
    endpoints (Liu and Tarjan, 2019). Path lengths halve, the edge count never grows, and no task collects a
    node's adjacency list. Each iteration writes one table. Self-loops and edges with a null endpoint are ignored.
    """
    src, dst = (col(name) for name in edges.columns)
    edges = _orient_edges(edges, src, dst)
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        grandparents = parents.toDF("root", "root_parent")
        edges_with_parents = stage(
            edges.join(parents, "node").join(grandparents, "root", "left")
        )
        is_parent_edge = col("root") == col("parent")
        if edges_with_parents.filter(
            ~is_parent_edge | isnotnull("root_parent")
        ).isEmpty():
            return edges_with_parents.select("node", "root")
        new_src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        edges = _orient_edges(
            edges_with_parents, new_src, coalesce("root_parent", "root")
        )


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Return distinct edges, each directed from the larger id (``node``) to the smaller id (``root``)."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("root")
    return edges.filter(src != dst).select(*endpoints).distinct()
