"""Pivot tables of sums, with row and column totals labelled `All`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    nullif,
    when,
)

from salesloom.errors import ReportError, PivotTooWideError
from salesloom.functions.names import column
from salesloom.operators.filters import drop_incomplete_rows
from salesloom.operators.joins import null_safe_join, stack
from salesloom.operators.measures import finalize_aggregates, group_stats, total
from salesloom.workspace import stage

TOTAL_LABEL = "All"

_SUM_MEASURES = (total("sum", "sum"), total("count", "count"))


def collect_pivot_labels(
    cells: DataFrame, row_col: str, pivot_col: str, margins: bool = True
) -> list[str]:
    """Collect the pivot's column labels: the distinct values of `pivot_col`, sorted and then cast to strings.

    At most `spark.sql.pivotMaxValues` labels are allowed. With `margins`, a key named `All` on
    either axis is rejected because it would collide with the totals label.
    """
    max_values = int(cells.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    label_rows = (
        drop_incomplete_rows(cells, [row_col, pivot_col])
        .groupBy(column(pivot_col).alias("value"))
        .agg(
            bool_or(column(row_col).cast("string") == TOTAL_LABEL).alias(
                "row_named_all"
            )
        )
        .orderBy("value")
        .limit(max_values + 1)
        .select(col("value").cast("string"), "row_named_all")
        .collect()
    )
    if len(label_rows) > max_values:
        raise PivotTooWideError(
            f"{pivot_col!r} has more than {max_values} values; the detailed report lists the same sums by row"
        )
    labels = [value for value, _ in label_rows]
    if margins and (
        TOTAL_LABEL in labels or any(has_collision for _, has_collision in label_rows)
    ):
        raise ReportError(
            f"{pivot_col if TOTAL_LABEL in labels else row_col!r} has a value named {TOTAL_LABEL!r}, the label of the totals"
        )
    return labels


def add_pivot_margins(
    cells: DataFrame, row_col: str, pivot_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add row totals, column totals and the grand total to cells that have a `sum` and a `count`.

    The result has `group_cols`, `row_key`, `column_key`, `sum` and `count`; a null key marks the total
    over that axis. The totals are aggregated from the cells to avoid rescanning the sales.
    """
    keyed = drop_incomplete_rows(cells, [row_col, pivot_col]).select(
        *group_cols,
        column(row_col).alias("row_key"),
        column(pivot_col).alias("column_key"),
        "sum",
        "count",
    )
    grouping_sets = [
        [*group_cols, *axes]
        for axes in (["row_key", "column_key"], ["row_key"], ["column_key"], [])
    ]
    grouped = keyed.groupingSets(grouping_sets, *group_cols, "row_key", "column_key")
    return finalize_aggregates(
        grouped.agg(F.sum("sum").alias("sum"), F.sum("count").alias("count")),
        _SUM_MEASURES,
    )


def pivot_to_wide(
    cells: DataFrame,
    row_col: str,
    pivot_col: str,
    labels: Sequence[str],
    margins: bool = True,
) -> DataFrame:
    """Pivot cells to wide format, with one row per value of `row_col` and positional column names.

    The columns are `row_key` (null on the totals row), `c1` to `cN` for the labels, and `c0` for
    the row total. Empty cells are 0; the total of a row with no values is null. Positional
    names prevent collisions between labels that differ only in case.
    """
    long_df = add_pivot_margins(cells, row_col, pivot_col)
    if margins:
        # Add a placeholder so that the totals row exists even for empty input.
        long_df = stack(
            [
                long_df,
                cells.sparkSession.range(1, numPartitions=1).selectExpr("id AS count"),
            ]
        )
    else:
        long_df = long_df.where("row_key IS NOT NULL")
    label_array = lit(list(labels)).cast("array<string>")
    label_position = nullif(
        array_position(label_array, col("column_key").cast("string")), lit(0)
    )
    positions = range(len(labels) + 1)
    wide_df = (
        long_df.select(
            "row_key",
            when(col("column_key").isNull(), 0)
            .otherwise(label_position)
            .alias("place"),
            when(col("count") > 0, col("sum")).alias("sum"),
        )
        .repartition("row_key")
        .groupBy("row_key")
        .pivot("place", list(positions))
        .agg(F.max("sum"))
    )
    return wide_df.selectExpr(
        "row_key",
        *(f"coalesce(`{pos}`, 0) AS c{pos}" for pos in positions[1:]),
        "`0` AS c0",
    )


@dataclass(frozen=True)
class Pivot:
    """A pivot table. `wide` has `row_label` and the columns `c1` to `cN`, which correspond to `labels`."""

    wide: DataFrame
    row: str
    labels: Sequence[str]

    @classmethod
    def of(
        cls,
        cells: DataFrame,
        row_col: str,
        pivot_col: str,
        labels: Sequence[str] | None = None,
        margins: bool = True,
    ) -> Pivot:
        """Pivot cells with both axes sorted ascending and `All` last on each.

        If `labels` is omitted, they are collected from `cells`, which should then be staged.
        """
        labels = (
            collect_pivot_labels(cells, row_col, pivot_col, margins)
            if labels is None
            else labels
        )
        wide_df = pivot_to_wide(cells, row_col, pivot_col, labels, margins).orderBy(
            col("row_key").asc_nulls_last()
        )
        if not margins:
            return cls(
                wide_df.withColumnRenamed("row_key", "row_label").drop("c0"),
                row_col,
                labels,
            )
        margin_cols = {
            "row_label": coalesce(col("row_key").cast("string"), lit(TOTAL_LABEL)),
            f"c{len(labels) + 1}": expr("if(row_key IS NULL, coalesce(c0, 0), c0)"),
        }
        return cls(
            wide_df.withColumns(margin_cols).drop("row_key", "c0"),
            row_col,
            [*labels, TOTAL_LABEL],
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> Pivot:
        """Build a Pivot from an already pivoted DataFrame, such as one read back from an export."""
        row_col, *labels = df.columns
        return cls(
            df.toDF("row_label", *_positional_column_names(labels)), row_col, labels
        )

    def table(self) -> DataFrame:
        """Return the pivot in export format, with the labels as column names."""
        return self.wide.select(
            "row_label", *_positional_column_names(self.labels)
        ).toDF(self.row, *self.labels)

    def cells(self, *extra_cols: str) -> DataFrame:
        """Unpivot to one row per cell: `row_label`, `column_label`, `sum`, any `extra_cols` of `wide`, and `col_no`."""
        explode_expr = f"posexplode(array({', '.join(_positional_column_names(self.labels))})) AS (place, sum)"
        label = get(lit(list(self.labels)), "place").alias("column_label")
        return self.wide.selectExpr("row_label", explode_expr, *extra_cols).select(
            "row_label", label, "sum", *extra_cols, (col("place") + 1).alias("col_no")
        )


def _positional_column_names(labels: Sequence[str]) -> list[str]:
    return [f"c{pos}" for pos in range(1, len(labels) + 1)]


def pivot_sum(
    df: DataFrame, row_col: str, pivot_col: str, value_col: str, margins: bool = False
) -> DataFrame:
    """Sum `value_col` with one row per value of `row_col` and one column per value of `pivot_col`."""
    cells = stage(group_stats(df, list(dict.fromkeys([row_col, pivot_col])), value_col))
    return Pivot.of(cells, row_col, pivot_col, margins=margins).table()


def pivot_grids(
    cells: DataFrame, group_cols: Sequence[str], row_col: str, pivot_col: str
) -> DataFrame:
    """Build one pivot per group in `group_cols`, each with its own column labels.

    The result has one row per pivot row: `row_key` (null for the totals row), the pivot's `labels`
    and the row's `sums`. The total comes last in both arrays.
    """
    long_df = stage(add_pivot_margins(cells, row_col, pivot_col, group_cols))
    labels_df = (
        long_df.where("row_key IS NULL")
        .groupBy(*group_cols)
        .agg(
            array_append(array_sort(collect_list("column_key")), TOTAL_LABEL).alias(
                "labels"
            )
        )
    )
    rows_df = long_df.groupBy(*group_cols, "row_key").agg(
        expr(
            f"map_from_entries(collect_list(struct(coalesce(column_key, '{TOTAL_LABEL}'), sum)))"
        ).alias("found"),
        expr("max(count) = 0 AND row_key IS NOT NULL").alias("no_values"),
    )
    sums_expr = f"transform(labels, l -> if(l = '{TOTAL_LABEL}' AND no_values, NULL, coalesce(try_element_at(found, l), 0)))"
    return null_safe_join(rows_df, labels_df, group_cols).selectExpr(
        *group_cols, "row_key", "labels", f"{sums_expr} AS sums"
    )
