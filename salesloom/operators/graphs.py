"""Graph algorithms over linked IDs, with an iteration count logarithmic in the length of the longest chain.

Each iteration is staged on shared storage to truncate the query plan and tolerate executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from salesloom.operators.joins import null_safe_join, stack
from salesloom.workspace import stage, stage_with_count_if


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Return the terminal node (`last`) of each `node`'s chain and the distance to it (`hops`).

    Each `node` in `edges` must have one `successor`. Both results are null if the chain enters a cycle.
    Pointer jumping doubles the distance covered in each iteration. Every unresolved acyclic chain has a node
    that the next iteration resolves, so an iteration that resolves none means only cyclic chains remain.
    """
    is_pending = ~col("done")
    paths_df, pending_count = stage_with_count_if(
        edges.selectExpr("node", "successor", "1L AS hops", "false AS done"), is_pending
    )
    while pending_count:
        successors_df = paths_df.toDF("successor", "beyond", "more_hops", "beyond_done")
        extended_df = null_safe_join(
            paths_df.where(is_pending), successors_df, ["successor"], "left"
        ).selectExpr(
            "node",
            "coalesce(beyond, successor) AS successor",
            "hops + coalesce(more_hops, 0) AS hops",
            "coalesce(beyond_done, true) AS done",
        )
        paths_df, new_pending_count = stage_with_count_if(
            stack([paths_df.where("done"), extended_df]).hint("rebalance"), is_pending
        )
        pending_count = new_pending_count if new_pending_count < pending_count else 0
    return paths_df.selectExpr(
        "node", "if(done, successor, NULL) AS last", "if(done, hops, NULL) AS hops"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the minimum node reachable through `edges` (`a`, `b`).

    The minimum node of each component is omitted from the result.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (SoCC 2014), implemented as aggregations and joins so that no task has to hold a
    node's adjacency list. Stops once the edges form a star forest.
    """
    edges = stage(
        edges.where("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS component")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours_df = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return null_safe_join(edges, min_neighbours_df, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    joined_df = null_safe_join(edges, _get_min_neighbours(edges), ["high"])
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every `high` node has exactly one outgoing edge and no incoming edges."""
    endpoints_df = edges.selectExpr(
        "posexplode(array(low, high)) AS (points_down, node)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        expr("max(points_down) = 1 AND count(*) > 1").alias("midway")
    )
    return nodes_df.where("midway").isEmpty()
