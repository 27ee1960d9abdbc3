"""Distributed connected components for corpus-scale graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.session import materialized


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Compute (`node`, `component`) assignments from an edge list (`node`, `other`).

    The component id is its smallest node, which has no output row itself. The large-star and
    small-star steps of Kiveris et al. (2014) alternate until the graph is a star forest, so a
    chain converges in a logarithmic number of steps. Each step is a partial aggregation and a
    join; adjacency lists are never collected.
    """
    endpoint_cols = ("node", "other")
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    edges = materialized(edges.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = materialized(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children to that node's minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = edges.join(_min_parents(edges), "node")
    return joined.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a parent has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").count() == 0
