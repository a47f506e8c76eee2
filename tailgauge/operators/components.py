"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.operators.joins import salted_left_join
from tailgauge.storage.scratch import materialize, materialize_with_count


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add a `component` column to `nodes_df` (node, ...), shared by all nodes connected through `edges_df` (a, b).

    The component ID is one of its nodes. High-degree nodes and large components are distributed across tasks.
    """
    steps = contraction_steps(edges_df)
    if not steps:
        return nodes_df.withColumn("component", F.col("node"))
    joined_df = nodes_df.join(
        reduce(_propagate_components, reversed(steps)), "node", "left"
    )
    return joined_df.withColumn("component", F.coalesce("survivor", "node")).drop(
        "survivor"
    )


def contraction_steps(edges_df: DataFrame) -> list[DataFrame]:
    """Contract the graph until no edges remain and return each step's materialized (node, survivor) mapping.

    Each node merges into the minimum of itself and its neighbours. The first step compares node IDs, which resolves
    any component whose nodes are all adjacent to its minimum. Later steps compare hashes reseeded per step. This
    removes a roughly constant fraction of the nodes, so even a long chain takes only O(log n) steps.
    """
    steps = []
    remaining_df, edge_count = materialize_with_count(_deduplicate_edges(edges_df))
    while edge_count:
        steps.append(materialize(_select_merge_targets(remaining_df, step=len(steps))))
        remaining_df, edge_count = materialize_with_count(
            _deduplicate_edges(_contract_edges(remaining_df, steps[-1]))
        )
    return steps


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    no_self_loops_df = edges_df.where(F.col("a") != F.col("b"))
    return no_self_loops_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _explode_endpoints(edges_df: DataFrame) -> DataFrame:
    return edges_df.withColumn("node", F.explode(F.array("a", "b")))


def _select_merge_targets(edges_df: DataFrame, step: int) -> DataFrame:
    def sort_key(endpoint_col: str) -> Column:
        priority = F.xxhash64(F.lit(step), endpoint_col) if step else F.lit(0)
        return F.struct(priority.alias("lot"), F.col(endpoint_col).alias("node"))

    return (
        _explode_endpoints(edges_df)
        .groupBy("node")
        .agg(F.min(F.least(sort_key("a"), sort_key("b")))["node"].alias("survivor"))
    )


def _contract_edges(edges_df: DataFrame, merges: DataFrame) -> DataFrame:
    endpoints_df = salted_left_join(
        _explode_endpoints(edges_df), merges, "node", salt_by=["a", "b"]
    )
    return (
        endpoints_df.groupBy("a", "b")
        .agg(F.min("survivor"), F.max("survivor"))
        .drop("a", "b")
        .toDF("a", "b")
    )


def _propagate_components(later: DataFrame, merges: DataFrame) -> DataFrame:
    """Map each node in a contraction step to its final representative.

    Processing the steps in reverse limits each join to that step's nodes instead of the whole graph.
    """
    joined_df = salted_left_join(
        merges, later.toDF("survivor", "last"), "survivor", salt_by=["node"]
    )
    return joined_df.select("node", F.coalesce("last", "survivor").alias("survivor"))
