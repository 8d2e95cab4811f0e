"""Build the monthly, sellers and detailed reports for all merged sets in one batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from salesloom.functions.amounts import format_amount
from salesloom.functions.dates import as_numeric_date
from salesloom.functions.names import with_sql_columns
from salesloom.functions.values import as_integer, as_number, is_number
from salesloom.operators.joins import LEFT_SUFFIX, null_safe_join, stack
from salesloom.operators.measures import (
    PRICE_STATS,
    STATS,
    merge_partial_aggregates,
    roll_up,
    row_count,
    summarize,
)
from salesloom.operators.pivot import TOTAL_LABEL, pivot_grids
from salesloom.operators.reports import DETAILED_REPORT, MONTHLY_REPORT, SELLERS_REPORT
from salesloom.sources.file_sink import write_table_files
from salesloom.uploads.merging import MERGED, join_files, plan_join_steps
from salesloom.workspace import stage

READY, MISSING_ROLE = "ok", "missing_role"

# The required columns of a merged set, followed by the optional sale date columns.
_REQUIRED_ROLES = {
    "category": "Category",
    "seller": "SellerName",
    "price": "Price",
    "quantity": "Quantity",
}
_ROLES = {**_REQUIRED_ROLES, "date": "SaleDate", "month": "Month"}

# A row that matches any of these conditions excludes its set from reporting.
_VALIDATION_CHECKS = {
    "key_named_all": f"'{TOTAL_LABEL}' IN (seller, category)",
    "bad_price": f"NOT {is_number('price')}",
    "bad_quantity": f"NOT {is_number('quantity')}",
    "bad_date": f"date IS NOT NULL AND {as_numeric_date('date')} IS NULL",
}

# Grouping columns and measures of a merged set's partial aggregates.
_DIMENSIONS = ("seller", "category", "month", "flaw")
_MEASURES = (row_count("rows"), *PRICE_STATS)


def bind_roles(headers: DataFrame) -> DataFrame:
    """Add each role's position in the merged columns, the `missing_roles` and the set's `status`.

    If a lookup file also has a price column, `Price_x` from the sales file is used as `Price`.
    """

    def position_expr(name: str) -> str:
        candidates = [name, name + LEFT_SUFFIX] if name == "Price" else [name]
        positions = ", ".join(
            f"nullif(array_position(columns, '{candidate}'), 0)"
            for candidate in candidates
        )
        return f"CAST(coalesce({positions}) AS INT)"

    with_positions = headers.selectExpr(
        "*",
        *(f"{position_expr(name)} AS {role}_place" for role, name in _ROLES.items()),
    )
    role_checks = ", ".join(
        f"if({role}_place IS NULL, '{name}', NULL)"
        for role, name in _REQUIRED_ROLES.items()
    )
    missing_expr = f"if(columns IS NULL, NULL, array_compact(array({role_checks})))"
    status_expr = f"if(merge_status = '{MERGED}', if(size(missing_roles) > 0, '{MISSING_ROLE}', '{READY}'), merge_status)"
    return with_positions.withColumn("missing_roles", expr(missing_expr)).withColumn(
        "status", expr(status_expr)
    )


def _pre_aggregate_files(sets: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Aggregate each file by its join keys and role columns. `rows` counts the source rows in each group."""

    def file_position_expr(merged_position: str) -> str:
        """Return SQL for a merged column's position in this file (null if absent), allowing for the dropped join key."""
        offset = f"({merged_position} - before)"
        return f"if({merged_position} BETWEEN before + 1 AND through, {offset} + if({offset} >= key_place, 1, 0), NULL)"

    steps = with_sql_columns(
        plan_join_steps(sets),
        {f"own_{role}": file_position_expr(f"{role}_place") for role in _ROLES}
        | {
            "own_keys": f"array_compact(array_append(transform(key_places, p -> {file_position_expr('p')}), key_place))"
        },
    )
    positions = steps.select(
        "file_id", "date_place", "own_keys", *(f"own_{role}" for role in _ROLES)
    )
    raw_values = null_safe_join(
        cleaned.select("file_id", "cells"), positions, ["file_id"]
    ).selectExpr("*", *(f"element_at(cells, own_{role}) AS {role}" for role in _ROLES))
    error_expr = (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{name}'"
            for name, condition in _VALIDATION_CHECKS.items()
        )
        + " END"
    )
    exprs = {
        "cells": "transform(cells, (c, place) -> if(array_contains(own_keys, place + 1), c, NULL))",
        "flaw": error_expr,
        "price": as_number("price"),
        "month": f"if(date_place IS NULL, {as_integer('month')}, month({as_numeric_date('date')}))",
    }
    aggregates = summarize(
        with_sql_columns(raw_values, exprs),
        ["file_id", "cells", *_DIMENSIONS],
        _MEASURES,
    )
    return null_safe_join(aggregates, steps, ["file_id"])


def _merge_partial_aggregates(joined: DataFrame, joins_left: int) -> DataFrame:
    """Merge both sides' partial aggregates and null out keys no longer needed. Each role comes from only one side."""
    match_count = "coalesce(found.rows, 1)"
    remaining_keys = (
        f"slice(key_places, size(key_places) - {joins_left} + 1, {joins_left})"
    )
    exprs = {
        name: f"coalesce({name}, found.{name})" for name in (*_DIMENSIONS, "max")
    } | {
        "cells": f"transform(cells, (c, place) -> if(array_contains({remaining_keys}, place + 1), c, NULL))",
        "rows": f"rows * {match_count}",
        "sum": f"coalesce(sum * {match_count}, found.sum * rows)",
        "count": f"count * {match_count} + coalesce(found.count, 0) * rows",
    }
    return merge_partial_aggregates(
        with_sql_columns(joined, exprs),
        ["set_id", "cells", "key_places", "widths", *_DIMENSIONS],
        _MEASURES,
    )


@dataclass(frozen=True)
class SetReports:
    """Reports for the valid sets, plus `failures` listing every other set with its `reason`."""

    reported: DataFrame
    monthly: DataFrame
    sellers: DataFrame
    detailed: DataFrame
    failures: DataFrame

    @classmethod
    def build(cls, sets: DataFrame, cleaned: DataFrame) -> SetReports:
        """Build the reports for `sets`, the staged result of `bind_roles`, from their files' cleaned rows.

        Every file is aggregated before it is joined, so merged rows are never materialized and a duplicate
        join key multiplies subtotals instead.
        """
        ready_sets = sets.where(f"status = '{READY}'")
        extra_columns = [*_DIMENSIONS, *(measure.name for measure in _MEASURES)]
        aggregates = join_files(
            _pre_aggregate_files(ready_sets, cleaned),
            extra_columns,
            _merge_partial_aggregates,
        )

        invalid_sets = (
            aggregates.where("flaw IS NOT NULL")
            .groupBy("set_id")
            .agg(F.min("flaw").alias("reason"))
        )
        valid_sets = ready_sets.join(invalid_sets, "set_id", "left_anti")
        return cls.of_cells(
            valid_sets.selectExpr(
                "set_id",
                "coalesce(date_place, month_place) IS NOT NULL AS dated",
                "true AS pivoted",
            ),
            null_safe_join(aggregates, invalid_sets, ["set_id"], "left_anti"),
            stack(
                [
                    sets.where(f"status != '{READY}'").selectExpr(
                        "set_id", "status AS reason"
                    ),
                    invalid_sets,
                ]
            ),
        )

    @classmethod
    def of_cells(
        cls, reported: DataFrame, aggregates: DataFrame, failures: DataFrame
    ) -> SetReports:
        """Build the reports from measures aggregated by `set_id`, `seller`, `category` and `month`.

        The `dated` and `pivoted` flags in `reported` mark the sets that get a monthly and a pivot report.
        """
        pivot_input = null_safe_join(
            aggregates,
            reported.where("pivoted").select("set_id"),
            ["set_id"],
            "left_semi",
        )
        return cls(
            reported=reported,
            monthly=roll_up(aggregates, ["set_id", "category", "month"]),
            sellers=stage(pivot_grids(pivot_input, ["set_id"], "seller", "category")),
            detailed=roll_up(aggregates, ["set_id", "seller", "category"]),
            failures=failures,
        )

    def figures(self) -> DataFrame:
        """Union all reports into one table, with one row per set, report and key pair."""
        monthly_keys = ["category AS key1", "CAST(month AS STRING) AS key2"]
        detailed_keys = ["seller AS key1", "category AS key2"]
        unpivot_exprs = [
            f"coalesce(row_key, '{TOTAL_LABEL}') AS key1",
            "inline(arrays_zip(labels, sums)) AS (key2, sum)",
        ]
        return stack(
            [
                self.monthly.selectExpr(
                    "set_id", "'monthly' AS report", *monthly_keys, *STATS
                ),
                self.detailed.selectExpr(
                    "set_id", "'detailed' AS report", *detailed_keys, *STATS
                ),
                self.sellers.selectExpr(
                    "set_id", "'sellers' AS report", *unpivot_exprs
                ),
            ]
        )

    def export(self, folder: str) -> None:
        """Write each set's reports, sorted, as CSV files in the subfolder `set_<set_id>`."""

        def select_output(df: DataFrame, report: str, *columns: str) -> DataFrame:
            return df.selectExpr(
                f"concat('set_', set_id, '/{report}.csv') AS file", *columns
            )

        def header_expr(*keys: str) -> str:
            return (
                "array("
                + ", ".join(f"'{name}'" for name in (*keys, *STATS))
                + ") AS header"
            )

        def cells_expr(*keys: str) -> str:
            exprs = [
                (
                    format_amount(name)
                    if name in ("sum", "max")
                    else f"CAST({name} AS STRING)"
                )
                for name in (*keys, *STATS)
            ]
            return f"array({', '.join(exprs)}) AS cells"

        totals = self.reported.where("pivoted").join(
            self.sellers.where("row_key IS NULL"), "set_id", "left"
        )
        pivot_header = f"array_prepend(coalesce(labels, array('{TOTAL_LABEL}')), 'SellerName') AS header"
        pivot_cells = f"array_prepend(transform(sums, s -> {format_amount('s')}), coalesce(row_key, '{TOTAL_LABEL}')) AS cells"
        amount_asc = "round(sum, 2) AS amount"
        amount_desc = "-round(sum, 2) AS amount"
        rows = stack(
            [
                select_output(
                    self.reported.where("dated"),
                    MONTHLY_REPORT,
                    header_expr("Category", "Month"),
                ),
                select_output(
                    self.monthly,
                    MONTHLY_REPORT,
                    cells_expr("category", "month"),
                    "month",
                    amount_asc,
                    "category",
                ),
                select_output(totals, SELLERS_REPORT, pivot_header),
                select_output(self.sellers, SELLERS_REPORT, pivot_cells, "row_key"),
                select_output(
                    self.reported,
                    DETAILED_REPORT,
                    header_expr("SellerName", "Category"),
                ),
                select_output(
                    self.detailed,
                    DETAILED_REPORT,
                    cells_expr("seller", "category"),
                    "seller",
                    amount_desc,
                    "category",
                ),
            ]
        )
        # Each report populates only its own sort keys, so one sort order works for all three.
        sort_keys = [
            col("row_key").asc_nulls_last(),
            desc("seller"),
            "month",
            "amount",
            "category",
        ]
        write_table_files(rows, folder, sort_keys)
