"""Connected components by randomised contraction.

Each iteration merges every node into the node with the smallest hash in its neighbourhood. On average
this removes at least a quarter of the nodes regardless of topology, so the number of iterations is
logarithmic in the graph's size and independent of its diameter. An iteration is one aggregation and two
joins, which tolerate skew from high-degree nodes. See Bögeholz, Brand and Todor, "In-database connected
component analysis" (ICDE 2020).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from catchment.operators.joins import lookup
from catchment.sources.scratch import materialize, workspace


def label_clusters(
    nodes_df: DataFrame, edges_df: DataFrame, node_col: str
) -> DataFrame:
    """Add ``cluster_id``, the smallest ``node_col`` value in each row's component, and ``cluster_size``.

    ``edges_df`` holds undirected edges between nodes ``a`` and ``b`` and may contain duplicates. Isolated
    nodes form singleton clusters.
    """
    components_df = find_connected_components(edges_df)
    clusters_df = components_df.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    labels_df = (
        lookup(components_df, clusters_df, "component")
        .drop("component")
        .withColumnRenamed("node", node_col)
    )
    singleton_defaults = {
        "cluster_id": coalesce("cluster_id", node_col),
        "cluster_size": coalesce("cluster_size", lit(1)),
    }
    return lookup(nodes_df, labels_df, node_col, "left").withColumns(singleton_defaults)


def build_star_edges(
    memberships_df: DataFrame, group_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Connect each node to the smallest node in its group, producing one edge per member rather than per pair."""
    hubs_df = memberships_df.groupBy(*group_cols).agg(F.min(node_col).alias("b"))
    return lookup(memberships_df, hubs_df, group_cols).select(
        col(node_col).alias("a"), "b"
    )


def filter_cross_component_edges(
    candidates_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Return the candidate edges whose endpoints are not already connected through ``edges_df``."""
    components_df = find_connected_components(edges_df)
    endpoints_df = candidates_df.withColumns({"_from": col("a"), "_to": col("b")})
    return (
        _relabel(_relabel(endpoints_df, "_from", components_df), "_to", components_df)
        .filter("_from <> _to")
        .drop("_from", "_to")
    )


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return one row per ``node`` with an edge to another node; ``component`` is the id of an arbitrary member."""
    with workspace(edges_df.sparkSession) as checkpoint:
        edges_df = checkpoint(_canonicalize_edges(edges_df))
        merge_dfs = []
        while not edges_df.isEmpty():
            merge_dfs.append(
                checkpoint(_select_merge_targets(edges_df, seed=len(merge_dfs)))
            )
            edges_df = checkpoint(
                _canonicalize_edges(
                    _relabel(_relabel(edges_df, "a", merge_dfs[-1]), "b", merge_dfs[-1])
                )
            )

        components_df = (
            merge_dfs.pop() if merge_dfs else edges_df.toDF("node", "component")
        )
        for merge_df in reversed(merge_dfs):
            components_df = _relabel(merge_df, "component", components_df)
        return materialize(components_df)


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    non_self_loops_df = edges_df.filter(col("a") != col("b"))
    return non_self_loops_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _select_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("node"))
        for endpoint in "ab"
    ]
    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"), least(*hashed_endpoints).alias("offer")
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _relabel(df: DataFrame, node_col: str, components_df: DataFrame) -> DataFrame:
    labels_df = components_df.select(
        col("node").alias(node_col), col("component").alias("_label")
    )
    return (
        lookup(df, labels_df, node_col, "left")
        .withColumn(node_col, coalesce("_label", node_col))
        .drop("_label")
    )
