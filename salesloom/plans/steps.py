"""Standalone steps of the report job, for inspecting or rerunning one stage in isolation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from salesloom.functions.dates import ISO_FORMAT, MONTH_FIRST_FORMAT
from salesloom.operators import (
    cleaning,
    derive,
    inference,
    joins,
    measures,
    pivot,
    reports,
)
from salesloom.operators.measures import PRICE_STATS
from salesloom.operators.ordering import number_rows
from salesloom.plans.inputs import InputTables
from salesloom.plans.report_runs import SALES_ROLES, table_sources
from salesloom.sources import formats
from salesloom.sources.formats import CSV, PARQUET, XLSX
from salesloom.workspace import (
    output_folder,
    run_concurrently,
    repartition_if_small,
    stage,
)


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the shop export's text and cast each column to the narrowest type that fits all its values."""
    return inference.infer_types(
        cleaning.strip_text(InputTables(spark, data_dir).raw("shop_exports"))
    )


def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and join the raw catalog from CSV, the sellers from workbooks and the regions from Parquet."""
    sources = table_sources(
        spark, data_dir, {"products": CSV, "sellers": XLSX, "sales_regions": PARQUET}
    )
    tables = [cleaning.tidy(table) for table in formats.load_tables(spark, sources)]
    return joins.chained_join(tables, match_nulls=False)


def write_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the raw order lines to `order_lines.csv` and read them back."""
    lines = repartition_if_small(InputTables(spark, data_dir).raw("order_lines"))
    return formats.save(
        lines, f"{output_folder(spark, out_dir)}/order_lines.csv", CSV
    ).read(spark)


def write_xlsx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the raw catalog as workbooks to `products.xlsx` and read it back."""
    products = InputTables(spark, data_dir).raw("products")
    return formats.save(
        products, f"{output_folder(spark, out_dir)}/products.xlsx", XLSX
    ).read(spark)


def _aggregate_shop_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = derive.with_month_year(
        InputTables(spark, data_dir).shop_lines(), "day", "month", "year"
    )
    return measures.summarize(
        sales, ["seller_name", "category", "year", "month"], PRICE_STATS
    )


def export_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the shop's monthly report in both formats and return the union of the exported rows."""
    folder = output_folder(spark, out_dir)
    report = reports.monthly_report(
        stage(_aggregate_shop_sales(spark, data_dir)), "category", ["month"]
    )

    def export_and_read(output_format: str) -> DataFrame:
        saved = formats.export_report(
            report, folder, reports.MONTHLY_REPORT, output_format
        )
        return saved.read(spark).select(lit(output_format).alias("format"), "*")

    return joins.stack(
        run_concurrently(
            spark, [partial(export_and_read, fmt) for fmt in formats.REPORT_FORMATS]
        )
    )


def clean_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The standalone cleaner on the catalog as CSV: what its copy `clean_products.csv` holds."""
    (source,) = table_sources(spark, data_dir, {"products": CSV})
    return formats.clean_file(spark, source, output_folder(spark, out_dir)).read(spark)


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from the string columns of the order lines."""
    return cleaning.strip_text(InputTables(spark, data_dir).raw("order_lines"))


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert null markers in the order lines to null and drop rows that are entirely null."""
    return cleaning.drop_blank_rows(
        cleaning.nullify_missing(InputTables(spark, data_dir).raw("order_lines"))
    )


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate events from the live feed."""
    return cleaning.drop_duplicate_rows(InputTables(spark, data_dir).raw("sale_feed"))


def left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the cleaned order lines to the catalog on `product_id`."""
    inputs = InputTables(spark, data_dir)
    return joins.left_join(
        inputs.clean("order_lines"), inputs.clean("products"), "product_id"
    )


def join_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the catalog updates (`_x`) to the catalog (`_y`), suffixing overlapping column names."""
    inputs = InputTables(spark, data_dir)
    return joins.left_join(
        inputs.tidy("product_updates"), inputs.clean("products"), "product_id"
    )


def chained_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the cleaned live feed events to products, sellers and regions on explicit join keys."""
    tables = map(
        InputTables(spark, data_dir).clean,
        ["sale_feed", "products", "sellers", "sales_regions"],
    )
    return joins.chained_join(list(tables), ["product_id", "seller_id", "region_name"])


def join_on_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the catalog to sellers and their managers on the columns that consecutive tables share."""
    return joins.chained_join(
        list(
            map(
                InputTables(spark, data_dir).clean,
                ["products", "sellers", "sales_regions"],
            )
        )
    )


def join_on_chosen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star join the catalog updates to sellers on `seller_id` and to the catalog on `product_id`."""
    inputs = InputTables(spark, data_dir)
    tables = [
        inputs.tidy("product_updates"),
        inputs.clean("sellers"),
        inputs.clean("products"),
    ]
    return joins.chained_join(tables, ["seller_id", "product_id"], match_nulls=False)


def select_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns that the reports need from the joined sales."""
    return reports.select_report_columns(
        InputTables(spark, data_dir).merged().rows(), SALES_ROLES
    )


def with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a `Total` column to the tidied order lines."""
    return derive.with_total(
        InputTables(spark, data_dir).tidy("order_lines"), "price", "quantity"
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the month-first dates in the tidied shop export, flagging failures in `bad_date`."""
    lines = InputTables(spark, data_dir).tidy("shop_exports")
    return derive.parse_dates(
        lines, "sale_date", MONTH_FIRST_FORMAT, strict=False, flag="bad_date"
    )


def with_month_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dates in the tidied order lines and add `Month` and `Year` columns."""
    lines = derive.parse_dates(
        InputTables(spark, data_dir).tidy("order_lines"),
        "sale_date",
        ISO_FORMAT,
        strict=False,
    )
    return derive.with_month_year(lines, "sale_date")


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum, count and max of unit prices by product and year."""
    return measures.group_stats(
        InputTables(spark, data_dir).lines(), ["product_id", "year"], "price"
    )


def pivot_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot summed unit prices into one row per product and one column per year in the data."""
    return pivot.pivot_sum(
        InputTables(spark, data_dir).lines(), "product_id", "year", "price"
    )


def pivot_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum unit prices by manager and category, with subtotals and the grand total labelled `All`."""
    dimensions = ["manager", "category"]
    aggregates = InputTables(spark, data_dir).merged().parts(dimensions, PRICE_STATS)
    return (
        pivot.add_pivot_margins(aggregates, *dimensions)
        .fillna(pivot.TOTAL_LABEL)
        .toDF(*dimensions, "sum", "count")
    )


def sort_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's monthly report broken down by year, numbered in report order."""
    return number_rows(
        reports.monthly_report(
            _aggregate_shop_sales(spark, data_dir), "category", ["year", "month"]
        )
    )


def sort_detailed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's detailed sellers report, numbered in report order."""
    return number_rows(
        reports.detailed_sellers_report(
            _aggregate_shop_sales(spark, data_dir), "seller_name", "category"
        )
    )
