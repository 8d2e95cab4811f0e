"""Change data capture (CDC) operators: the latest record per key and SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from salesloom.operators.ordering import OrderedGroups

IS_DELETE = "change_type <=> 'delete'"


def get_latest_per_key(
    changes: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the latest row per key by `order_cols`, plus any `extra_aggs` computed over the key's rows.

    Unlike a window, an aggregation reduces hot keys before the shuffle and supports streaming.
    """
    value_cols = [name for name in changes.columns if name not in (*keys, *order_cols)]
    latest = changes.groupBy(*keys).agg(
        F.max(struct(*order_cols, *value_cols)).alias("_latest"), *extra_aggs
    )
    return latest.select("*", "_latest.*").drop("_latest")


def build_scd2_history(
    changes: DataFrame,
    key: str,
    time_col: str,
    sequence_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Convert a log of upserts and deletes into numbered SCD Type 2 versions with `valid_from` and `valid_to`.

    Among changes with the same key and `time_col`, the one with the highest `sequence_col` is used.
    No-op changes create no version, and a delete only closes the current one.
    """
    states = get_latest_per_key(changes, [key, time_col], [sequence_col]).select(
        key, time_col, when(~expr(IS_DELETE), struct(*value_cols)).alias("state")
    )
    transitions = (
        OrderedGroups.of(states, [key], [time_col])
        .previous("before", ["state"])
        .where(~col("state").eqNullSafe(col("before.state")))
        .running_sum("version_no", col("state").isNotNull().cast("int"))
        .following("after", [time_col])
    )
    return transitions.rows.where("state IS NOT NULL").selectExpr(
        key,
        "CAST(version_no AS INT) AS version_no",
        "state.*",
        f"{time_col} AS valid_from",
        f"after.{time_col} AS valid_to",
    )
