"""Jobs that clean, cast and export individual tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, size, struct
from pyspark.sql.types import StructType

from salesloom.functions.dates import (
    ISO_FORMAT,
    MONTH_FIRST_FORMAT,
    SYSTEM_FORMATS,
    as_written,
    period,
)
from salesloom.functions.names import with_sql_columns
from salesloom.operators.cleaning import clean, strip_text
from salesloom.operators.derive import (
    detect_date_formats,
    parse_dates,
    with_month_year,
    with_total,
)
from salesloom.operators.inference import (
    BAD_COLUMNS,
    apply_schema,
    convert_columns,
    flag_bad_cells,
    profile_types,
)
from salesloom.operators.joins import stack
from salesloom.plans.inputs import InputTables
from salesloom.sources.formats import CSV, save, save_tables
from salesloom.sources.tables import table_path
from salesloom.workspace import output_folder, checkpoint, run_concurrently, stage

SHOP_SCHEMA = (
    "order_id string, product_id string, category string, seller_name string, quantity bigint, price double, "
    "amount_paid double, sale_date date, gift boolean, postal_code string, note string"
)

DATE_COLUMNS = {
    "till_exports": ("sold_at", "shipped_on", "paid_on", "booked_on", "billing_month"),
    "shop_exports": ("sale_date",),
    "order_lines": ("sale_date",),
}


def clean_order_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove missing-value markers, padding, blank rows and duplicates, and save as `clean_order_lines`.

    The schema is read from the files, so whitespace around column names is trimmed too.
    """
    cleaned = clean(spark.read.parquet(table_path(data_dir, "order_lines")))
    return save(cleaned, f"{output_folder(spark, out_dir)}/clean_order_lines").read(
        spark
    )


def derive_total_month_year(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each cleaned sale with its total, parsed date, month and year.

    `bad_date` flags an unparseable date; with `strict`, such a date fails the job.
    """
    lines = with_total(
        InputTables(spark, data_dir).clean("order_lines"), "price", "quantity", "total"
    )
    parsed = parse_dates(lines, "sale_date", ISO_FORMAT, strict, flag="bad_date")
    return with_month_year(parsed, "sale_date", "month", "year").select(
        "order_id",
        "product_id",
        "quantity",
        "price",
        "total",
        "sale_date",
        "month",
        "year",
        "bad_date",
    )


def infer_column_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer the type of each shop export column and return it with the supporting cell counts.

    The export is trimmed, cast to those types and saved as `typed_shop_exports`.
    """
    export = InputTables(spark, data_dir).raw("shop_exports")
    profile = checkpoint(profile_types(export))
    column_types = dict(profile.select("column_name", "clean_type").collect())
    save(
        convert_columns(strip_text(export), column_types),
        f"{output_folder(spark, out_dir)}/typed_shop_exports",
    )
    return profile


def load_shop_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the declared schema to the shop export and save it as `shop_sales`.

    Values that fail to cast become null, and their columns are listed in `bad_columns`. The affected
    rows are also written to `rejects` as uncast strings.
    """
    output_path = output_folder(spark, out_dir)
    schema = StructType.fromDDL(SHOP_SCHEMA)
    cleaned = clean(spark.read.parquet(table_path(data_dir, "shop_exports")))
    flagged = stage(flag_bad_cells(cleaned, schema, MONTH_FIRST_FORMAT))
    typed = apply_schema(flagged, schema, MONTH_FIRST_FORMAT).select(
        *schema.names, BAD_COLUMNS
    )
    rejected = flagged.where(size(BAD_COLUMNS) > 0)
    return save_tables(output_path, shop_sales=typed, rejects=rejected)[
        "shop_sales"
    ].read(spark)


def write_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw shop export to CSV, including any special characters, and read it back."""
    export = InputTables(spark, data_dir).raw("shop_exports")
    return save(export, f"{output_folder(spark, out_dir)}/shop_exports.csv", CSV).read(
        spark
    )


def detect_date_forms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect the format of each date column in the three sales tables and count its values by month.

    Each column is parsed with the format in `SYSTEM_FORMATS` that matches the most values. Nulls are counted
    under the period `missing` and unparseable values under `unreadable`. Each tidied table is saved as
    `dated_<table>` with these columns parsed, time of day preserved and parse failures listed in `bad_columns`.
    """
    output_path = output_folder(spark, out_dir)

    def parse_and_unpivot_dates(table: str, date_cols: tuple[str, ...]) -> DataFrame:
        source = InputTables(spark, data_dir).tidy(table)
        formats = {
            name: fmt
            for name, fmt in detect_date_formats(
                source, date_cols, SYSTEM_FORMATS
            ).items()
            if fmt
        }
        parsed = with_sql_columns(
            source,
            {
                f"_{name}": as_written(name, formats.get(name, ISO_FORMAT))
                for name in date_cols
            },
        )
        error_exprs = ", ".join(
            f"if({name} IS NOT NULL AND _{name} IS NULL, '{name}', NULL)"
            for name in date_cols
        )
        flagged = with_sql_columns(
            parsed,
            {BAD_COLUMNS: f"array_compact(array({error_exprs}))"}
            | {name: f"_{name}" for name in date_cols},
        )
        saved = save(
            flagged.select(*source.columns, BAD_COLUMNS), f"{output_path}/dated_{table}"
        ).read(spark)

        def build_date_struct(name: str) -> Column:
            null_reason = (
                f"if(array_contains({BAD_COLUMNS}, '{name}'), 'unreadable', 'missing')"
            )
            return struct(
                lit(name).alias("column_name"),
                expr(f"if({name} IS NULL, {null_reason}, {period(name)})").alias(
                    "period"
                ),
                lit(formats.get(name)).cast("string").alias("date_form"),
                col(name).cast("date").alias("day"),
            )

        return saved.select(
            lit(table).alias("table_name"),
            inline(array(*map(build_date_struct, date_cols))),
        )

    date_values = stack(
        run_concurrently(
            spark,
            [
                partial(parse_and_unpivot_dates, *entry)
                for entry in DATE_COLUMNS.items()
            ],
        )
    )
    return date_values.groupBy("table_name", "column_name", "period", "date_form").agg(
        count("*").alias("row_count"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
