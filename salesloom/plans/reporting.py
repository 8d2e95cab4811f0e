"""Standalone jobs for each sales report and its variants."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, grouping_id, lag, when

from salesloom.functions.amounts import cents
from salesloom.functions.text import normalize_text
from salesloom.operators import reports
from salesloom.operators.grouping import aggregate_skew_aware
from salesloom.operators.joins import MERGED_ROWS
from salesloom.operators.measures import (
    LINE_COUNT,
    PRICE_STATS,
    STATS,
    Measure,
    finalize_aggregates,
    to_merge_measures,
    row_count,
    summarize,
)
from salesloom.operators.ordering import number_rows
from salesloom.operators.pivot import TOTAL_LABEL, Pivot, pivot_to_wide
from salesloom.plans.inputs import InputTables
from salesloom.sources.formats import CSV, export_report
from salesloom.sources.workbooks import read_workbook_export, write_workbooks
from salesloom.sources.xlsx import MAX_DATA_ROWS
from salesloom.workspace import output_folder, checkpoint, run_concurrently, stage

_MERGED_PRICE_STATS = to_merge_measures(PRICE_STATS)


def monthly_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    output_format: str = CSV,
) -> DataFrame:
    """Return the sum, count and max of unit prices by category and calendar month, numbered in report order.

    Exports `Monthly_Report` along with `Monthly_Report_Losses`, which counts the joined rows that have
    a category but are excluded from the report because their date cannot be parsed.
    """
    folder = output_folder(spark, out_dir)
    invalid_date_count = row_count(
        "unreadable_dates", "sale_date IS NOT NULL AND day IS NULL"
    )
    aggregates = checkpoint(
        InputTables(spark, data_dir)
        .merged()
        .parts(["category", "month"], [*PRICE_STATS, invalid_date_count])
    )
    excluded_summary = aggregates.where("category IS NOT NULL").selectExpr(
        "coalesce(sum(unreadable_dates), 0) AS unreadable_dates"
    )

    def write_report() -> DataFrame:
        report = number_rows(reports.monthly_report(aggregates, "category", ["month"]))
        export_report(
            report.drop("row_no"), folder, reports.MONTHLY_REPORT, output_format
        )
        return report

    return run_concurrently(
        spark,
        [
            write_report,
            lambda: export_report(
                excluded_summary, folder, f"{reports.MONTHLY_REPORT}_Losses"
            ),
        ],
    )[0]


def sellers_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    output_format: str = CSV,
) -> DataFrame:
    """Sum unit prices by seller and category, with totals. Export in wide format and return in long format.

    `row_no` and `col_no` give each cell's position in `Sellers_Report`, with `All` last on both axes.
    Empty cells are filled with 0, but a seller with no prices has no total.
    """
    aggregates = checkpoint(
        InputTables(spark, data_dir)
        .merged()
        .totals(["seller_name", "category"], PRICE_STATS)
    )
    pivot = Pivot.of(aggregates, "seller_name", "category")
    pivot = replace(pivot, wide=number_rows(pivot.wide))
    export_report(
        pivot.table(),
        output_folder(spark, out_dir),
        reports.SELLERS_REPORT,
        output_format,
    )
    return pivot.cells("row_no").withColumnsRenamed(
        {"row_label": "seller_name", "column_label": "category"}
    )


def detailed_sellers_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    output_format: str = CSV,
    with_keys: bool = True,
) -> DataFrame:
    """Return the sum, count and max of unit prices by seller and category, numbered in report order.

    Exports `Detailed_Sellers_Report`, omitting the seller and category columns if `with_keys` is False.
    """
    keys = ["seller_name", "category"]
    report = number_rows(
        reports.sort_detailed(
            InputTables(spark, data_dir).merged().totals(keys, PRICE_STATS), *keys
        )
    )
    excluded_columns = ["row_no"] if with_keys else ["row_no", *keys]
    export_report(
        report,
        output_folder(spark, out_dir),
        reports.DETAILED_REPORT,
        output_format,
        excluded_columns,
    )
    return report


def normalized_sellers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detailed report grouped by normalized names, ignoring case, accents and spacing.

    Each group is labelled with its most frequent spelling.
    """
    totals_by_spelling = (
        InputTables(spark, data_dir)
        .merged("sellers")
        .totals(["seller_name", "category"], [*PRICE_STATS, LINE_COUNT])
    )
    normalized = totals_by_spelling.withColumns(
        {
            "seller_key": normalize_text("seller_name"),
            "category_key": normalize_text("category"),
        }
    )
    most_used = Measure(
        "most_used", "min(struct(-line_count, seller_name, category))", "min"
    )
    grouped = summarize(
        normalized,
        ["seller_key", "category_key"],
        [most_used, row_count("spellings"), *_MERGED_PRICE_STATS],
    )
    return finalize_aggregates(grouped, _MERGED_PRICE_STATS).select(
        "seller_key",
        "category_key",
        "most_used.seller_name",
        "most_used.category",
        "spellings",
        *STATS,
    )


def region_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot summed unit prices into one row per region and one column per calendar month, with totals.

    Months are aggregated across years. `is_total` distinguishes the grand total row from a region named `All`.
    """
    months = range(1, 13)
    aggregates = (
        InputTables(spark, data_dir)
        .merged("sellers")
        .parts(["region_name", "month"], PRICE_STATS)
    )
    return pivot_to_wide(
        aggregates, "region_name", "month", [str(month) for month in months]
    ).selectExpr(
        f"coalesce(row_key, '{TOTAL_LABEL}') AS region_name",
        "row_key IS NULL AS is_total",
        *(f"c{month} AS m{month:02d}" for month in months),
        "c0 AS all_months",
    )


def region_seller_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up line count, distinct orders, units and revenue by manager, region and seller.

    Distinct order counts are not additive, so this joins at line level and partitions by order.
    Within each group, an order is attributed to exactly one of its sellers, which makes the counts additive.
    """
    inputs = InputTables(spark, data_dir)
    keys = ["manager", "region_name", "seller_name"]
    measure_exprs = {
        "line_count": "1",
        "units": "quantity",
        "revenue": "price * quantity",
    }
    merged = replace(inputs.merged(), fact_keys=inputs.tidy("order_lines"))
    weighted_exprs = [
        f"{expr} * {MERGED_ROWS} AS {name}" for name, expr in measure_exprs.items()
    ]
    sales = stage(
        merged.counted_rows(keys).selectExpr("order_id", *keys, *weighted_exprs)
    )

    order_keys = ["order_id", *keys]
    count_columns = [f"orders_{depth}" for depth in range(len(order_keys))]
    # Null order IDs are not counted, so spread them by seller instead of sending them all to one task.
    order_window = Window.partitionBy(
        "order_id", F.expr("if(order_id IS NULL, seller_name, NULL)")
    ).orderBy(*keys)
    key_change_depths = [
        when(~lag(name).over(order_window).eqNullSafe(col(name)), depth)
        for depth, name in enumerate(order_keys)
    ]

    def sum_columns(names: Iterable[str]) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    def aggregate_by_order(lines: DataFrame) -> DataFrame:
        return (
            lines.groupBy(*order_keys)
            .agg(*sum_columns(measure_exprs))
            .withColumn("new_from", coalesce(*key_change_depths))
        )

    order_counts = [
        F.expr(f"count(if(new_from <= {depth}, order_id, NULL)) AS {name}")
        for depth, name in enumerate(count_columns)
    ]
    seller_totals = (
        aggregate_skew_aware(sales, ["order_id"], aggregate_by_order)
        .groupBy(*keys)
        .agg(*sum_columns(measure_exprs), *order_counts)
    )
    rollup_depth = (len(keys) - bit_count(grouping_id())).alias("depth")
    rollup = seller_totals.rollup(*keys).agg(
        rollup_depth, *sum_columns([*measure_exprs, *count_columns])
    )
    return rollup.selectExpr(
        "depth",
        *(f"coalesce({key}, '{TOTAL_LABEL}') AS {key}" for key in keys),
        "line_count",
        f"array({', '.join(count_columns)})[depth] AS order_count",
        "coalesce(units, 0) AS units",
        f"{cents('revenue')} AS revenue",
    )


def export_region_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rows: int = MAX_DATA_ROWS,
) -> DataFrame:
    """Export sales by seller and product to workbooks partitioned by region, and summarize the exported data.

    Writes a manifest and one subfolder per region under `region_workbooks`. Each region is split into
    as many workbooks as needed to keep every sheet within `max_rows`.
    """
    folder = f"{output_folder(spark, out_dir)}/region_workbooks"
    sales = (
        InputTables(spark, data_dir)
        .merged("sellers")
        .totals(["region_name", "seller_name", "product_id"], PRICE_STATS)
    )
    write_workbooks(sales, folder, split_by="region_name", max_rows=max_rows)
    exported = read_workbook_export(spark, folder, sales.schema, file_column="workbook")
    measures = [
        row_count("row_count"),
        *_MERGED_PRICE_STATS,
        Measure("workbooks", "CAST(count(DISTINCT workbook) AS INT)"),
    ]
    return finalize_aggregates(
        summarize(exported, ["region_name"], measures), _MERGED_PRICE_STATS
    )
