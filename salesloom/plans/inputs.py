"""Access to the input tables of a data directory at each preprocessing stage."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesloom.functions.dates import MONTH_FIRST_FORMAT, as_numeric_date, period
from salesloom.functions.names import with_sql_columns
from salesloom.functions.values import as_integer, as_number
from salesloom.operators.cleaning import clean, tidy
from salesloom.operators.joins import MergeChain
from salesloom.sources.tables import read_table
from salesloom.workspace import run_concurrently, repartition_if_small, stage

# Lookup tables for the order lines, in join order, mapped to their join keys.
LOOKUP_KEYS = {
    "products": "product_id",
    "sellers": "seller_id",
    "sales_regions": "region_name",
}
SALES_TABLES = ("order_lines", *LOOKUP_KEYS)


def with_calendar_columns(lines: DataFrame) -> DataFrame:
    """Add `day`, `year`, `month` and `period`, parsed from the `sale_date` string."""
    with_day = with_sql_columns(lines, {"day": as_numeric_date("sale_date")})
    return with_sql_columns(
        with_day, {"year": "year(day)", "month": "month(day)", "period": period("day")}
    )


@dataclass(frozen=True)
class InputTables:
    """Lazy access to the tables in `data_dir`."""

    spark: SparkSession
    data_dir: str

    def raw(self, name: str) -> DataFrame:
        """Read a table without any cleaning."""
        return read_table(self.spark, self.data_dir, name)

    def uploads(self, extension: str | None = None) -> DataFrame:
        """Read the uploads, partitioned for parallel decoding and optionally filtered by case-insensitive `extension`."""
        files = self.raw("uploads")
        return repartition_if_small(
            files.where(rf"file_name RLIKE r'(?i)\.{extension}\z'")
            if extension
            else files
        )

    def tidy(self, name: str) -> DataFrame:
        """Read a table with strings trimmed and missing-value markers set to null, keeping all rows."""
        return tidy(self.raw(name))

    def clean(self, name: str) -> DataFrame:
        """Read a table with missing-value markers, surrounding whitespace, blank rows and duplicates removed."""
        return clean(self.raw(name))

    def clean_once(self, *names: str) -> list[DataFrame]:
        """Clean tables and stage them on shared storage for reuse across the steps of a job."""
        return run_concurrently(
            self.spark, [partial(stage, self.clean(name)) for name in names]
        )

    def lines(self) -> DataFrame:
        """Return the cleaned order lines with their calendar columns."""
        return with_calendar_columns(self.clean("order_lines"))

    def shop_lines(self) -> DataFrame:
        """Return the cleaned shop lines with quantity, price and `day` parsed. Invalid values become null."""
        numeric_exprs = {
            "quantity": as_integer("quantity"),
            "price": as_number("price"),
        }
        return with_sql_columns(
            self.clean("shop_exports"),
            {**numeric_exprs, "day": as_numeric_date("sale_date", MONTH_FIRST_FORMAT)},
        )

    def merged(
        self, last_table: str = "sales_regions", facts: DataFrame | None = None
    ) -> MergeChain:
        """Left-join the order lines, or `facts` if given, to the cleaned lookups up to and including `last_table`."""
        names = SALES_TABLES[: SALES_TABLES.index(last_table) + 1]
        return MergeChain.of(
            [self.lines() if facts is None else facts, *map(self.clean, names[1:])],
            names=names,
        )
