"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backspool.sources.scratch import materialize_lookup_table, materialize

_N_MOVED = {"n_moved": "count_if(moved)"}


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no output row. Each iteration points every node at the smallest neighbor of its
    smallest neighbor and redirects all other edges to those neighbors (Liu and Tarjan, 2019). This
    halves long paths, and high-degree nodes are only ever aggregated or looked up.
    """
    current = materialize(
        _canonicalize_edges(edges, *map(F.col, edges.columns), F.lit(True)),
        "edges",
        _N_MOVED,
    )
    while current.metrics["n_moved"]:
        parents = materialize_lookup_table(
            current.read().groupBy("node").agg(F.min("root")), "parents"
        )
        joined = current.read().join(parents.toDF("node", "parent"), "node")
        joined = joined.join(parents.toDF("root", "above"), "root", "left")
        is_parent_edge = F.col("root") == F.col("parent")
        src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        dst = F.coalesce("above", "root")
        changed = ~is_parent_edge | F.col("above").isNotNull()
        current = materialize(
            _canonicalize_edges(joined, src, dst, changed), "edges", _N_MOVED
        )
    return current.read().drop("moved")


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str = "node", root_col: str = "root"
) -> DataFrame:
    """Add each node's root from :func:`connected_components` as ``root_col``, defaulting to the node itself."""
    return df.join(roots.toDF(node_col, root_col), node_col, "left").withColumn(
        root_col, F.coalesce(root_col, node_col)
    )


def _canonicalize_edges(
    edges: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    """Orient edges from the larger node to the smaller, deduplicate them and drop self-loops."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    return (
        edges.filter(src != dst)
        .groupBy(*endpoints)
        .agg(F.bool_or(changed).alias("moved"))
    )
