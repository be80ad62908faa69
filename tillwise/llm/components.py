"""Distributed connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    when,
)

from tillwise.sources.storage import materialize


def connected_components(graph: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) for an edge list (``a``, ``b``), omitting each component's smallest node.

    The component id is its smallest node. Each iteration connects every node to its smallest neighbor,
    halves the resulting paths and reattaches the other edges to the parents (Liu and Tarjan, 2019), until
    every component is a star. The edge count never grows. Each iteration is materialized to shared storage,
    which truncates the lineage and lets adaptive query execution split joins skewed by high-degree nodes.
    """
    while True:
        canonical_edges = graph.select(
            greatest("a", "b").alias("high"), least("a", "b").alias("low")
        )
        edges = materialize(canonical_edges.filter("high != low").distinct(), "edges")
        nodes = materialize(_assign_parents(edges), "nodes")
        if nodes.filter("NOT in_star").isEmpty():
            return edges.select(
                col("high").alias("node"), col("low").alias("component")
            )
        for end in ("high", "low"):
            edges = edges.join(
                nodes.select(
                    col("node").alias(end), col("parent").alias(f"{end}_parent")
                ),
                end,
            )
        is_parent_edge = col("low") == col("high_parent")
        graph = edges.select(
            when(is_parent_edge, col("high")).otherwise(col("high_parent")).alias("a"),
            col("low_parent").alias("b"),
        )


def _assign_parents(edges: DataFrame) -> DataFrame:
    """Return each node's parent and whether the node is a root or a leaf."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("parent"), count("*").alias("degree")
    )
    return nodes.select(
        "node", "parent", expr("parent = node OR degree = 1").alias("in_star")
    )
