"""Compute connected components without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.operators.joins import broadcast_if_small
from tallyfit.sources.scratch import checkpoint_dataframe


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Given ``(node, root)`` edges with ``root < node``, return one edge per node to its component's minimum node.

    The minimum node itself has no row. This alternates the large-star and small-star steps of Kiveris et al.
    (SoCC 2014), which never increase the edge count and shorten long chains by a factor on each iteration.
    Neighbours are only aggregated and joined, never collected, so there is no limit on node degree.
    """
    edges_df = checkpoint_dataframe(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpoint_dataframe(
            _small_star(checkpoint_dataframe(_large_star(edges_df)))
        )
    return edges_df


def _get_min_roots(edges_df: DataFrame) -> DataFrame:
    return broadcast_if_small(
        edges_df.groupBy("node").agg(F.min("root").alias("least"))
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_roots_df = _get_min_roots(edges_df).withColumnRenamed("node", "root")
    return edges_df.join(min_roots_df, "root", "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that minimum."""
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges_df.join(_get_min_roots(edges_df), "node")
        .select(new_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.unpivot([], ["node", "root"], "role", "end")
    degrees_df = endpoints_df.groupBy("end").agg(
        F.count("*").alias("degree"),
        F.bool_or(F.col("role") == "node").alias("is_leaf"),
    )
    return degrees_df.filter(F.col("is_leaf") & (F.col("degree") > 1)).count() == 0
