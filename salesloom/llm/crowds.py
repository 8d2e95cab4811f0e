"""Exact optimizations that avoid quadratic comparisons in oversized MinHash buckets.

A bucket becomes oversized when many different documents share a passage, or when it holds a large cluster
of near duplicates. Both cases are detected using a *pivot*: the shingles present in most of the bucket's
members. The pivot is built from a sample, but the bounds below hold for any set, so sampling affects only
performance. Given threshold t, let member A have e *extra* shingles and be *missing* m from the pivot P.

- If e > (1 - t)|A|, then A is *distant*: any match must have one of A's first (1 - t)|A| + 1 extras
  among its own first extras (prefix filtering, with the pivot ordered last). Distant members are removed
  from the oversized bucket, and those extras are used as bucket keys.
- Any two members with m + t e <= (1 - t)|P| / 2 match, because their similarity is at least
  (|P| - m - m') / (|P| + e + e'). They form a *clique*, whose edges are counted without pairwise comparison.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    pmod,
    size,
    struct,
    xxhash64,
)

from salesloom.operators.joins import null_safe_join, stack
from salesloom.workspace import broadcast_if_small, stage, stage_with_count

_PIVOT_SAMPLE_SIZE = 32


def find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Return the (`node`, `bucket`) rows whose bucket has more than one node, adding `bucket_size`."""
    bucket_sizes = (
        entries.groupBy("bucket")
        .agg(count("*").alias("bucket_size"))
        .where("bucket_size > 1")
    )
    return stage(
        entries.join(broadcast_if_small(*stage_with_count(bucket_sizes)), "bucket")
    )


def _build_majority_pivot(sample: pa.Table) -> pa.Table:
    shingles, counts = np.unique(
        pc.list_flatten(sample["shingles"]).to_numpy(), return_counts=True
    )
    pivot = pa.array([shingles[2 * counts > len(sample)]], pa.list_(pa.int64()))
    return pa.table({"bucket": sample["bucket"][:1], "pivot": pivot})


def _compute_pivots(oversized_buckets: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Compute a pivot for each oversized bucket. Buckets from the same cluster usually share a pivot and `pivot_id`."""
    sampled_nodes = oversized_buckets.where(
        pmod(xxhash64("node"), "bucket_size") < _PIVOT_SAMPLE_SIZE
    ).select("bucket", "node")
    sample = sampled_nodes.union(oversized_buckets.groupBy("bucket").agg(F.min("node")))
    sampled_shingles = shingle_sets.join(
        broadcast_if_small(*stage_with_count(sample)), "node"
    ).select("bucket", "shingles")
    pivots = sampled_shingles.groupBy("bucket").applyInArrow(
        _build_majority_pivot, "bucket long, pivot array<long>"
    )
    return stage(pivots.withColumn("pivot_id", xxhash64("pivot")))


def _compare_to_pivots(
    oversized_buckets: DataFrame,
    pivots: DataFrame,
    shingle_sets: DataFrame,
    bar: Fraction,
) -> DataFrame:
    """Compute the `close` and `clique` flags and the `first_extras` prefix for each (node, pivot) pair."""
    numerator = bar.numerator
    denominator = bar.denominator
    pairs = (
        oversized_buckets.select("node", "pivot_id")
        .distinct()
        .join(shingle_sets, "node")
    )
    comparisons = null_safe_join(
        pairs, pivots.select("pivot_id", "pivot").distinct(), ["pivot_id"]
    ).selectExpr(
        "node",
        "pivot_id",
        "bigint(size(shingles)) AS size",
        "bigint(size(pivot)) AS pivot_size",
        "sort_array(array_except(shingles, pivot)) AS extras",
    )
    extra_count = size("extras").cast("long")
    missing_count = col("pivot_size") - col("size") + extra_count
    max_extras = expr(f"({denominator - numerator} * size) DIV {denominator}")
    return comparisons.select(
        "node",
        "pivot_id",
        (extra_count <= max_extras).alias("close"),
        (
            2 * (denominator * missing_count + numerator * extra_count)
            <= (denominator - numerator) * col("pivot_size")
        ).alias("clique"),
        F.slice("extras", 1, (max_extras + 1).cast("int")).alias("first_extras"),
    )


def _assign_groups(candidates: DataFrame) -> DataFrame:
    """Assign each node to a group, preferring a clique, then a close pivot, then its largest bucket."""
    best_candidate = F.max(struct("clique", "close", "bucket_size", "home")).alias(
        "best"
    )
    return (
        candidates.groupBy("node")
        .agg(best_candidate)
        .select("node", "best.home", "best.clique")
    )


def _get_bucket_candidates(members: DataFrame) -> DataFrame:
    return members.selectExpr(
        "node", "false AS clique", "false AS close", "bucket_size", "bucket AS home"
    )


def split_and_group(
    members: DataFrame, shingle_sets: DataFrame, bar: Fraction, crowd_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split buckets with more than `crowd_size` nodes, and group each node with its likely matches.

    Returns the new bucket memberships, in which any two matching nodes that shared a bucket still share
    one, and each node's group id (`home`) with a flag for whether that group is a `clique`.
    """
    is_oversized = col("bucket_size") > crowd_size
    oversized_buckets = members.where(is_oversized)
    if oversized_buckets.isEmpty():
        return members, _assign_groups(_get_bucket_candidates(members))

    pivots = _compute_pivots(oversized_buckets, shingle_sets)
    oversized_buckets = oversized_buckets.join(
        pivots.select("bucket", "pivot_id"), "bucket"
    )
    comparisons = stage(
        _compare_to_pivots(oversized_buckets, pivots, shingle_sets, bar)
    )
    close_members = oversized_buckets.join(
        comparisons.where("close").drop("first_extras"), ["node", "pivot_id"]
    )
    prefix_buckets = comparisons.select(
        "node", explode("first_extras").alias("bucket")
    ).distinct()
    members = find_shared_buckets(
        stage(
            stack([members.where(~is_oversized), close_members, prefix_buckets]).select(
                "node", "bucket"
            )
        )
    )

    pivot_candidates = close_members.selectExpr(
        "node", "clique", "close", "bucket_size", "xxhash64(pivot_id, clique) AS home"
    )
    return members, _assign_groups(
        _get_bucket_candidates(members).union(pivot_candidates)
    )
