"""Aggregation of large tables by high-cardinality keys, with bounded partition sizes.

Spark runs a partial aggregation in each task before the shuffle. When keys are nearly unique,
this saves nothing, and the task holds its whole file split in a hash table about twenty times the
compressed size. Large tables are therefore repartitioned first, with a partition count based on their size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, xxhash64

from salesloom.functions.names import column
from salesloom.operators.filters import filter_without_pushdown
from salesloom.workspace import estimate_scan_bytes, stage

# Tables below this on-disk size fit in a single task and use Spark's default aggregation.
LARGE_TABLE_BYTES = 32 << 20

# Target on-disk bytes per aggregation task: about a million sales rows.
BYTES_PER_TASK = 8 << 20

# Approximate row count at which a key is considered hot.
HOT_KEY_ROWS = 500_000

_SAMPLES_PER_HOT_KEY = 50
_MAX_HOT_KEYS = 1000

_ROWS_COL = "_rows"


def is_large(frame: DataFrame) -> bool:
    """Return whether the estimated scan size of `frame` is at least `LARGE_TABLE_BYTES`."""
    return estimate_scan_bytes(frame) >= LARGE_TABLE_BYTES


def repartition_if_large(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` into partitions of bounded size if the table is large. Assumes no hot keys."""
    if not is_large(frame):
        return frame
    num_partitions = max(
        frame.sparkSession.sparkContext.defaultParallelism,
        estimate_scan_bytes(frame) // BYTES_PER_TASK,
    )
    return frame.repartition(num_partitions, *map(column, keys))


def detect_hot_keys(frame: DataFrame, keys: Sequence[str]) -> list[int]:
    """Sample a large table and return the `xxhash64` hashes of its hottest keys. Requires one scan.

    The hashes only affect partitioning, so false positives and false negatives do not change results.
    """
    if not is_large(frame):
        return []
    sample_df = frame.sample(min(1.0, _SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS), seed=0)
    counts_df = (
        sample_df.groupBy(xxhash64(*map(column, keys)))
        .count()
        .where(col("count") >= _SAMPLES_PER_HOT_KEY)
    )
    return [
        key_hash
        for key_hash, _ in counts_df.orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
        .collect()
    ]


def stage_distinct_keys(frame: DataFrame, key: str) -> tuple[DataFrame, list[int]]:
    """Return the staged distinct values of `key`, including null, and the hot key hashes, using one scan.

    The hashes have the same format as those from `detect_hot_keys`.
    """
    counts_df = stage(frame.groupBy(column(key)).agg(count("*").alias(_ROWS_COL)))
    hot_keys_df = (
        counts_df.where(col(_ROWS_COL) >= HOT_KEY_ROWS)
        .orderBy(desc(_ROWS_COL))
        .limit(_MAX_HOT_KEYS)
    )
    return counts_df.drop(_ROWS_COL), [
        key_hash for (key_hash,) in hot_keys_df.select(xxhash64(column(key))).collect()
    ]


def aggregate_skew_aware(
    frame: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `aggregate` to `frame` with skew handling. It must never combine rows that differ in `keys`.

    Only rows with hot keys are partially aggregated before the shuffle, so they do not overload one task.
    """
    hot_key_hashes = detect_hot_keys(frame, keys)
    if not hot_key_hashes:
        return aggregate(repartition_if_large(frame, keys))
    is_hot = xxhash64(*map(column, keys)).isin(hot_key_hashes)
    return aggregate(
        repartition_if_large(filter_without_pushdown(frame, ~is_hot), keys)
    ).union(aggregate(filter_without_pushdown(frame, is_hot)))


def group_by_skew_aware(
    frame: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by `keys` and compute `aggregates` with skew handling. Null keys compare equal."""
    return aggregate_skew_aware(
        frame,
        keys,
        lambda subset_df: subset_df.groupBy(*map(column, keys)).agg(*aggregates),
    )
