"""k-means clustering for mixes, which are maps from a key to its share.

MLlib's KMeans uses random initialization and may leave a cluster empty. Initializing from each mix's
largest-share key instead makes the segments deterministic.
"""

from __future__ import annotations

import json
from collections import defaultdict
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    coalesce,
    col,
    desc,
    explode,
    expr,
    from_json,
    lit,
    map_entries,
    map_values,
    map_zip_with,
    posexplode,
    sqrt,
    struct,
    to_json,
    transform,
    try_element_at,
    zeroifnull,
)

from salesloom.errors import ReportError

Centroids = dict[int, dict[str, float]]

# Centroids are serialized with each task, so the number of keys must be bounded.
MAX_KEYS = 100_000

# Clustering has converged once an iteration reassigns at most this fraction of the mixes.
_CONVERGENCE_THRESHOLD = 0.005


class Clustering(NamedTuple):
    """`members` has each row's 1-based `segment` and centroid `distance`; `means` has each segment's mean `mix`."""

    members: DataFrame
    means: DataFrame


def cluster_mixes(
    mixes: DataFrame, num_segments: int, max_passes: int = 300
) -> Clustering:
    """Cluster a staged DataFrame by its `mix` column.

    No segment is left empty if there are enough distinct mixes. Each iteration runs one aggregation and
    collects only the centroids. Raises `ReportError` if clustering does not converge within `max_passes`.
    """
    dominant_key = expr(
        "array_max(transform(map_entries(mix), e -> struct(e.value, e.key))).key"
    )
    top_keys = (
        mixes.groupBy(dominant_key.alias("key"))
        .count()
        .orderBy(desc("count"), "key")
        .take(num_segments - 1)
    )
    assignment = (
        array_position(
            lit([row.key for row in top_keys]).cast("array<string>"), dominant_key
        )
        + 1
    ).cast("int")
    centroids, reassigned_fraction = _update_centroids(
        mixes, assignment, lit(0), num_segments
    )
    for iteration in count():
        filled_centroids = _fill_empty_segments(mixes, centroids, num_segments)
        if reassigned_fraction <= _CONVERGENCE_THRESHOLD and len(
            filled_centroids
        ) == len(centroids):
            break
        if iteration == max_passes:
            raise ReportError(
                f"the segments have not settled after {max_passes} passes"
            )
        prev_assignment = assignment
        assignment = _find_nearest_centroid(filled_centroids)["segment"]
        centroids, reassigned_fraction = _update_centroids(
            mixes, assignment, prev_assignment, num_segments
        )

    centroid_map = _typed_literal(centroids, "map<string, map<string, double>>")
    assigned_centroid = try_element_at(centroid_map, col("segment").cast("string"))
    diffs = map_zip_with(
        "mix",
        assigned_centroid,
        lambda _, share, mean: zeroifnull(share) - zeroifnull(mean),
    )
    distance = sqrt(
        aggregate(map_values(diffs), lit(0.0), lambda acc, diff: acc + diff * diff)
    )
    means = mixes.sparkSession.range(1, numPartitions=1).select(explode(centroid_map))
    return Clustering(
        members=mixes.withColumn("segment", assignment).withColumn(
            "distance", distance
        ),
        means=means.selectExpr("CAST(key AS INT) AS segment", "value AS mix"),
    )


def _typed_literal(value, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _find_nearest_centroid(centroids: Centroids) -> Column:
    """Return the nearest centroid's `squared` distance and `segment`, iterating only over the keys in the mix."""
    centroid_records = [
        {
            "segment": segment,
            "mean": mean,
            "norm": sum(share**2 for share in mean.values()),
        }
        for segment, mean in sorted(centroids.items())
    ]

    def compute_distance(centroid: Column) -> Column:
        def add_term(acc: Column, entry: Column) -> Column:
            mean = coalesce(try_element_at(centroid["mean"], entry["key"]), lit(0.0))
            return acc + entry["value"] * (entry["value"] - 2 * mean)

        squared_distance = aggregate(map_entries("mix"), centroid["norm"], add_term)
        return struct(
            squared_distance.alias("squared"), centroid["segment"].alias("segment")
        )

    centroid_array = _typed_literal(
        centroid_records,
        "array<struct<segment: int, mean: map<string, double>, norm: double>>",
    )
    return array_min(transform(centroid_array, compute_distance))


def _update_centroids(
    mixes: DataFrame, assignment: Column, prev_assignment: Column, num_segments: int
) -> tuple[Centroids, float]:
    """Return each segment's mean mix and the fraction of mixes that were reassigned."""
    assigned = mixes.select(
        assignment.alias("segment"),
        (assignment != prev_assignment).alias("moved"),
        "mix",
    )
    max_rows = num_segments * MAX_KEYS
    sums = (
        assigned.select("segment", "moved", posexplode("mix"))
        .groupBy("segment", "key")
        .agg(
            F.sum("value"),
            expr("count_if(pos = 0)"),
            expr("count_if(pos = 0 AND moved)"),
        )
        .orderBy("segment", "key")
        .take(max_rows + 1)
    )
    if len(sums) > max_rows:
        raise ReportError(f"mixes over more than {MAX_KEYS} keys cannot be clustered")
    sizes: dict[int, int] = defaultdict(int)
    for segment, _, _, member_count, _ in sums:
        sizes[segment] += member_count
    centroids: Centroids = {segment: {} for segment in sizes}
    for segment, key, share_sum, _, _ in sums:
        centroids[segment][key] = share_sum / sizes[segment]
    return centroids, sum(row[-1] for row in sums) / max(sum(sizes.values()), 1)


def _fill_empty_segments(
    mixes: DataFrame, centroids: Centroids, num_segments: int
) -> Centroids:
    """Reseed each empty segment with the mix farthest from its nearest centroid, unless that distance is zero."""
    filled_centroids = dict(centroids)
    for segment in range(1, num_segments + 1):
        if filled_centroids and segment not in filled_centroids:
            distances = mixes.select(
                _find_nearest_centroid(filled_centroids)["squared"].alias("squared"),
                "mix",
            )
            farthest = distances.orderBy(desc("squared"), to_json("mix")).first()
            if farthest.squared < 1e-14:
                break
            filled_centroids[segment] = farthest.mix
    return filled_centroids
