"""Connected components of an edge list, computed with iterative joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.layout import join_lookup
from millrace.storage import pin


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edge_list`` has two columns of node ids. Each iteration shortcuts a node's edge to its
    smallest neighbour to that neighbour's smallest, and moves its other edges to the smallest
    neighbours of their endpoints (Liu and Tarjan, 2019). The edge count never grows, and path
    lengths halve with each iteration.
    """
    src, dst = map(F.col, edge_list.columns)
    edges = _orient_edges(edge_list, src, dst, moved=F.lit(True))
    while True:
        edge_count, any_moved = edges.agg(F.count("*"), F.bool_or("moved")).first()
        if not any_moved:
            return edges.select("node", F.col("parent").alias("root"))
        min_parents = edges.groupBy("node").agg(F.min("parent"))
        joined = edges
        for join_key, salt_col in (("node", "parent"), ("parent", "node")):
            joined = join_lookup(
                joined,
                min_parents.toDF(join_key, f"below_{join_key}"),
                join_key,
                spread_by=salt_col,
                how="left",
                fact_count=edge_count,
                key_counts=edges.groupBy(join_key).count(),
            )
        is_min_parent = F.col("parent") == F.col("below_node")
        edges = _orient_edges(
            joined,
            F.when(is_min_parent, F.col("node")).otherwise(F.col("below_node")),
            F.coalesce("below_parent", "parent"),
            moved=~is_min_parent | F.col("below_parent").isNotNull(),
        )


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    return pin(
        edges.filter(src != dst)
        .groupBy(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent"))
        .agg(F.bool_or(moved).alias("moved"))
    )
