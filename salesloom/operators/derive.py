"""Derived sales columns used by the reports: total, date, month and year."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, posexplode
from pyspark.sql.types import DatetimeType, IntegralType, StringType

from salesloom.errors import ColumnError
from salesloom.functions import dates
from salesloom.functions.names import (
    column,
    quoted,
    require_columns,
    require_unique_names,
    require_numeric,
    with_sql_columns,
)

TOTAL, MONTH, YEAR = "Total", "Month", "Year"


def _with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    require_unique_names(df.sparkSession, dict.fromkeys([*df.columns, *expressions]))
    return with_sql_columns(df, expressions)


def with_total(
    df: DataFrame, price_col: str, quantity_col: str, output_col: str = TOTAL
) -> DataFrame:
    """Add or replace `output_col` with price times quantity, or null if either is null."""
    require_numeric(df, [price_col, quantity_col])
    return _with_columns(
        df, {output_col: f"{quoted(price_col)} * {quoted(quantity_col)}"}
    )


def detect_date_formats(
    df: DataFrame, columns: Sequence[str], formats: Sequence[str] | None = None
) -> dict[str, str | None]:
    """Return the format that parses the most values in each column, or None if no value parses.

    Each of `formats` must match the entire value, and ties go to the first. By default, the common formats
    are tried, month first, with an optional time of day after the date. All columns are checked in one scan,
    and those with no non-null values are omitted.
    """
    parse, formats = (
        (dates.as_written, formats)
        if formats
        else (dates.as_moment, dates.COMMON_FORMATS)
    )
    cells_df = df.select(
        posexplode(array(*(column(name).cast("string") for name in columns))).alias(
            "place", "text"
        )
    )
    # Truncating to the hour leaves about one distinct value per hour, so trying every format is cheap.
    truncate_to_hour = r"regexp_replace(regexp_replace(text, ':[0-5][0-9]', ':00'), r'(?<=:00:00)\.[0-9]{1,9}', '')"
    truncated_df = with_sql_columns(
        cells_df.dropna(),
        {"text": f"if(contains(text, ':'), {truncate_to_hour}, text)"},
    )
    match_counts = [
        expr(f"sum(if({parse('text', fmt)} IS NULL, 0, count)) AS n{i}")
        for i, fmt in enumerate(formats)
    ]
    count_rows = (
        truncated_df.groupBy("place", "text")
        .count()
        .groupBy("place")
        .agg(*match_counts)
        .collect()
    )
    return {
        columns[index]: formats[counts.index(max(counts))] if any(counts) else None
        for index, *counts in count_rows
    }


def build_date_expression(
    df: DataFrame, date_col: str, date_format: str | Sequence[str] | None
) -> str:
    """Build SQL that parses a date, string or integer column as dates, returning null for unparseable values.

    `date_format` is a Spark datetime pattern. Given several or none, `detect_date_formats` picks one, which
    scans the column. In that case, `ColumnError` is raised if the column has values but none of them parse.
    """
    require_columns(df.columns, [date_col])
    data_type = df.schema[date_col].dataType
    if isinstance(data_type, DatetimeType):
        return quoted(date_col)
    if not isinstance(data_type, (StringType, IntegralType)):
        raise ColumnError(
            f"column {date_col!r} must hold dates or text, but is {data_type.simpleString()}"
        )
    string_expr = f"string({quoted(date_col)})"
    if date_format and isinstance(date_format, str):
        return dates.as_written(string_expr, date_format)
    detected_format = detect_date_formats(df, [date_col], date_format).get(
        date_col, dates.ISO_FORMAT
    )
    if detected_format is None:
        raise ColumnError(
            f"column {date_col!r} must hold dates or text that spells them; no known date format reads it"
        )
    return (
        dates.as_written(string_expr, detected_format)
        if date_format
        else dates.as_moment(string_expr, detected_format)
    )


def parse_dates(
    df: DataFrame,
    date_col: str,
    date_format: str | None = None,
    strict: bool = True,
    flag: str | None = None,
) -> DataFrame:
    """Replace a date column with its parsed values, preserving nulls.

    An unparseable date fails the job, or becomes null if `strict` is False. If `flag` is set,
    a boolean column with that name is added to mark those rows.
    """
    col_expr = quoted(date_col)
    parsed_df = with_sql_columns(
        df, {"_parsed": build_date_expression(df, date_col, date_format)}
    )
    is_unparseable = f"{col_expr} IS NOT NULL AND _parsed IS NULL"
    error_expr = f"raise_error(concat('unreadable date: ', CAST({col_expr} AS STRING)))"
    expressions = {
        date_col: (
            f"if({is_unparseable}, {error_expr}, _parsed)" if strict else "_parsed"
        )
    }
    if flag:
        expressions[flag] = is_unparseable
    return _with_columns(parsed_df, expressions).drop("_parsed")


def with_month_year(
    df: DataFrame, date_col: str, month_col: str = MONTH, year_col: str = YEAR
) -> DataFrame:
    """Add or replace the month (1 to 12) and year columns from a parsed date column."""
    require_columns(df.columns, [date_col])
    if not isinstance(df.schema[date_col].dataType, DatetimeType):
        raise ColumnError(f"column {date_col!r} must be parsed as dates first")
    return _with_columns(
        df,
        {
            month_col: f"month({quoted(date_col)})",
            year_col: f"year({quoted(date_col)})",
        },
    )
