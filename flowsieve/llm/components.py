"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, greatest, least, posexplode

from flowsieve.operators.joins import join_lookup
from flowsieve.session import materialize_as_parquet


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints_df = edges_df.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    node_stats_df = endpoints_df.groupBy("id").agg(
        F.sum("is_child").alias("parents"), F.min("is_child").alias("is_leaf")
    )
    return node_stats_df.filter("parents > is_leaf").isEmpty()


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` and its ``component``, the minimum reachable id.

    The minimum node of each component is omitted. Edges point from a node to a smaller parent. Each
    iteration links a node's parents to the smallest of them, then applies pointer jumping to halve
    path lengths. The centre of a large star is a hot key in both joins, so it is salted.
    """
    src, dst = (col(name) for name in pairs_df.columns)
    directed_df = pairs_df.filter(src != dst).select(
        greatest(src, dst), least(src, dst)
    )
    edges_df = materialize_as_parquet(directed_df.toDF("node", "parent").distinct())
    while not _is_star_forest(edges_df):
        min_parent_df = materialize_as_parquet(
            edges_df.groupBy("node").agg(F.min("parent").alias("least"))
        )
        parent_edges_df = (
            join_lookup(edges_df, min_parent_df, "node", col("parent"))
            .filter("parent != least")
            .select("parent", "least")
        )
        linked_df = min_parent_df.union(parent_edges_df).toDF("node", "parent")
        ancestors_df = join_lookup(
            linked_df,
            min_parent_df.toDF("parent", "grandparent"),
            "parent",
            col("node"),
            "left",
        )
        edges_df = materialize_as_parquet(
            ancestors_df.select(
                "node", coalesce("grandparent", "parent").alias("parent")
            ).distinct()
        )
    return edges_df.toDF("node", "component")
