"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.operators.joins import make_lookup_join
from funnelhouse.sources.scratch import materialize, stage


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Compute (``node``, ``component_id``) assignments from edges (``node``, ``other``).

    Each component is identified by its smallest node, which has no output row. In each iteration,
    every node takes its smallest neighbour as its parent and edges are redirected to the parents,
    until only star graphs remain. Long chains halve per iteration, and the edge count never grows.
    """
    edges_df = stage(_orient_edges(pairs_df).distinct(), "links")
    while True:
        parents_df = materialize(
            edges_df.groupBy("node").agg(F.min("other").alias("parent"))
        )
        join_neighbour_parent = make_lookup_join(
            parents_df.toDF("other", "next"), ["other"]
        )
        is_parent_edge = F.col("other") == F.col("parent")
        redirected_df = join_neighbour_parent(edges_df.join(parents_df, "node")).select(
            F.when(is_parent_edge, F.col("node"))
            .otherwise(F.col("parent"))
            .alias("node"),
            F.coalesce("next", "other").alias("other"),
            (~is_parent_edge | F.col("next").isNotNull()).alias("moved"),
        )
        deduplicated_df = (
            _orient_edges(redirected_df)
            .groupBy("node", "other")
            .agg(F.max("moved").alias("moved"))
        )
        edges_df = stage(deduplicated_df, "links")
        if edges_df.where("moved").isEmpty():
            return edges_df.select("node", F.col("other").alias("component_id"))


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = {"node": F.greatest("node", "other"), "other": F.least("node", "other")}
    return edges_df.where(F.col("node") != F.col("other")).withColumns(endpoints)


def local_components(
    left_ids: np.ndarray, right_ids: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an adjacency matrix's sorted node ids and the smallest id in each node's component.

    Tasks emit this instead of all their pairs, as it preserves connectivity with one edge per node.
    """
    nodes, node_indices = np.unique(
        np.concatenate([left_ids, right_ids]), return_inverse=True
    )
    rows, columns = np.nonzero(adjacency)
    src = node_indices[rows]
    dst = node_indices[len(left_ids) + columns]
    roots = np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return nodes, nodes[roots]
