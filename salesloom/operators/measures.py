"""Measures that can be partially aggregated and merged later.

This lets a job pre-aggregate sales before a join, derive several reports from one set of
partial aggregates, and merge streaming micro-batches into a stored report.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType

from salesloom.functions.amounts import round_float_noise
from salesloom.functions.names import (
    column,
    quoted,
    require_columns,
    require_numeric,
    with_sql_columns,
)
from salesloom.operators.filters import drop_incomplete_rows


@dataclass(frozen=True)
class Measure:
    """A named SQL aggregate over rows, and the aggregate function that merges its partial results."""

    name: str
    over_rows: str
    merged_by: str = "sum"


def total(name: str, value_expr: str) -> Measure:
    """Build a measure that sums a SQL expression."""
    return Measure(name, f"sum({value_expr})")


def row_count(name: str, condition: str = "true") -> Measure:
    """Build a measure that counts the rows matching a SQL condition."""
    return Measure(name, f"count_if({condition})")


def stats(value_expr: str) -> tuple[Measure, ...]:
    """Build the `sum`, `count` and `max` report measures over the non-null values of a SQL expression."""
    return (
        total("sum", value_expr),
        Measure("count", f"count({value_expr})"),
        Measure("max", f"max({value_expr})", "max"),
    )


STATS = ("sum", "count", "max")
PRICE_STATS = stats("price")
REVENUE = total("revenue", "price * quantity")
UNITS = total("units", "quantity")
LINE_COUNT = row_count("line_count")


def summarize(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Aggregate rows by `keys`, including groups with null keys."""
    return df.groupBy(*map(column, keys)).agg(
        *(expr(f"{m.over_rows} AS {quoted(m.name)}") for m in measures)
    )


def to_merge_measures(measures: Sequence[Measure]) -> list[Measure]:
    """Return measures that merge the partial results of `measures`."""
    return [
        Measure(m.name, f"{m.merged_by}({quoted(m.name)})", m.merged_by)
        for m in measures
    ]


def merge_partial_aggregates(
    partials_df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Merge partial aggregates into coarser groups."""
    return summarize(partials_df, keys, to_merge_measures(measures))


def finalize_aggregates(totals_df: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Replace null sums with 0 and round away floating-point noise."""

    def finalize_sum(name: str) -> str:
        is_float = isinstance(totals_df.schema[name].dataType, DoubleType)
        return f"coalesce({round_float_noise(quoted(name)) if is_float else quoted(name)}, 0)"

    return with_sql_columns(
        totals_df,
        {m.name: finalize_sum(m.name) for m in measures if m.merged_by == "sum"},
    )


def roll_up(
    partials_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure] = PRICE_STATS,
) -> DataFrame:
    """Roll up partial aggregates into a final report, excluding groups with a null key."""
    return finalize_aggregates(
        drop_incomplete_rows(
            merge_partial_aggregates(partials_df, keys, measures), keys
        ),
        measures,
    )


def group_stats(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the `sum`, `count` and `max` of `value_col`, grouped by `keys`.

    Rows with a null key are excluded, null and NaN values are ignored, and a group with no values
    returns 0, 0 and null.
    """
    require_columns(df.columns, keys)
    require_numeric(df, [value_col])
    measures = stats(f"if(isnan({quoted(value_col)}), NULL, {quoted(value_col)})")
    return finalize_aggregates(
        drop_incomplete_rows(summarize(df, keys, measures), keys), measures
    )
