"""Type inference and schema enforcement for tables loaded as strings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    coalesce,
    concat,
    expr,
    get,
    lit,
    posexplode,
    raise_error,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from salesloom.functions import dates, text, values
from salesloom.functions.names import (
    column,
    quoted,
    require_columns,
    with_sql_columns,
    text_columns,
)

BAD_COLUMNS = "bad_columns"

# Maximum number of digits that a double and a decimal can represent exactly.
_DOUBLE_DIGITS, _DECIMAL_DIGITS = 15, 38

_CONVERSIONS = {
    "integer": values.as_integer,
    "float": values.as_number,
    "boolean": values.as_boolean,
}
_TYPE_COUNT_COLUMNS = {
    "missing_cells": values.MISSING,
    "integer_cells": values.INTEGER,
    "float_cells": values.FLOAT,
    "boolean_cells": values.BOOLEAN,
    "text_cells": values.TEXT,
}


class ColumnTypes(NamedTuple):
    """Inferred type name of each string column, before and after stripping its values."""

    raw: dict[str, str]
    stripped: dict[str, str]


def detect_column_types(df: DataFrame) -> ColumnTypes:
    """Infer the types of the string columns from all their values in one scan.

    A column whose integer digits exceed double precision, such as long IDs, is inferred as
    `decimal(38, scale)`. If that is also too narrow, it is inferred as `digits`: a canonical numeric string.
    """
    if not text_columns(df):
        return ColumnTypes({}, {})
    integer_digits = f"if(octet_length(bare) > {_DOUBLE_DIGITS}, length(regexp_extract(bare, '^[+-]?0*([0-9]*)', 1)), 0)"
    has_exponent = "contains(bare, 'e') OR contains(bare, 'E')"
    scale = (
        f"if({has_exponent}, {_DECIMAL_DIGITS}, length(bare) - instr(bare || '.', '.'))"
    )
    digit_aggs = [
        expr(f"max({integer_digits}) AS whole"),
        expr(f"max(if(clean_kind = {values.FLOAT}, {scale}, 0)) AS scale"),
    ]
    profiles = profile_types(df, *digit_aggs).collect()

    def widen_type(type_name: str, profile: Row) -> str:
        if type_name != "float" or profile.whole <= _DOUBLE_DIGITS:
            return type_name
        fits_decimal = profile.whole + profile.scale <= _DECIMAL_DIGITS
        return (
            f"decimal({_DECIMAL_DIGITS}, {profile.scale})" if fits_decimal else "digits"
        )

    return ColumnTypes(
        {
            profile.column_name: widen_type(profile.raw_type, profile)
            for profile in profiles
        },
        {
            profile.column_name: widen_type(profile.clean_type, profile)
            for profile in profiles
        },
    )


def _convert_cell(col_expr: str, type_name: str) -> str:
    if type_name.startswith("decimal"):
        return f"if({values.is_number(col_expr)}, try_cast({col_expr} AS {type_name}), NULL)"
    if type_name == "digits":
        return f"if({values.is_number(col_expr)}, {values.canonical_number(text.stripped(col_expr))}, NULL)"
    return _CONVERSIONS.get(type_name, text.unmarked)(col_expr)


def convert_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Convert string columns to the given types, replacing their missing-value markers with null."""
    return with_sql_columns(
        df,
        {
            name: _convert_cell(quoted(name), type_name)
            for name, type_name in column_types.items()
        },
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each string column to integer, float or boolean if all its values allow it. Dates remain strings."""
    return convert_columns(df, detect_column_types(df).raw)


def classify_cells(
    cells_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Profile the strings in `cell` per group: `raw_type`, `clean_type` after stripping, and counts by type.

    Counts are weighted by `weight`. `extra_aggs` may reference the stripped value `bare` and its `clean_kind`.
    """
    stripped_df = with_sql_columns(cells_df, {"bare": text.stripped("cell")})
    classified_df = with_sql_columns(
        stripped_df, {"clean_kind": values.infer_cell_type("bare")}
    )
    raw_type_expr = f"if(cell = bare, clean_kind, {values.infer_cell_type('cell')})"
    profile_df = classified_df.groupBy(*keys).agg(
        bit_or(expr(raw_type_expr)).alias("raw_type"),
        bit_or("clean_kind").alias("clean_type"),
        *(
            expr(f"sum(if(clean_kind = {type_flag}, weight, 0))").alias(name)
            for name, type_flag in _TYPE_COUNT_COLUMNS.items()
        ),
        *extra_aggs,
    )
    return with_sql_columns(
        profile_df,
        {name: values.infer_column_type(name) for name in ("raw_type", "clean_type")},
    )


def profile_types(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per string column: its type before and after stripping, and stripped value counts by type."""
    string_cols = text_columns(df)
    cells_df = df.select(
        posexplode(array(*map(column, string_cols))).alias("place", "cell"),
        lit(1).alias("weight"),
    )
    # Add a zero-weight null per column so that an empty table still yields a row for each.
    placeholders_df = df.sparkSession.range(
        len(string_cols), numPartitions=1
    ).selectExpr("CAST(id AS INT) AS place", "0 AS weight")
    profile_df = classify_cells(
        cells_df.unionByName(placeholders_df, allowMissingColumns=True),
        ["place"],
        *extra_aggs,
    )
    return profile_df.select(
        get(lit(string_cols), "place").alias("column_name"), "*"
    ).drop("place")


def _build_cast_expression(col_expr: str, data_type: DataType, date_format: str) -> str:
    if isinstance(data_type, StringType):
        return col_expr
    if isinstance(data_type, BooleanType):
        return values.as_boolean(col_expr)
    if isinstance(data_type, DateType):
        return dates.as_numeric_date(col_expr, date_format)
    if isinstance(data_type, IntegralType):
        col_expr = values.as_integer(col_expr)
    elif isinstance(data_type, NumericType):
        col_expr = f"if({values.is_number(col_expr)}, {col_expr}, NULL)"
    return f"try_cast({col_expr} AS {data_type.simpleString()})"


def _build_cast_expressions(
    df: DataFrame, schema: StructType, date_format: str
) -> dict[str, str]:
    """Build a cast expression for each string column that `schema` declares as another type."""
    require_columns(df.columns, schema.names)
    string_cols = text_columns(df)
    return {
        field.name: _build_cast_expression(
            quoted(field.name), field.dataType, date_format
        )
        for field in schema
        if field.name in string_cols and not isinstance(field.dataType, StringType)
    }


def flag_bad_cells(
    df: DataFrame, schema: StructType, date_format: str = dates.ISO_FORMAT
) -> DataFrame:
    """Add `bad_columns`, listing each row's columns whose non-null value cannot be cast to the declared type."""
    invalid_col_exprs = [
        when(expr(f"{quoted(name)} IS NOT NULL AND {cast_expr} IS NULL"), name)
        for name, cast_expr in _build_cast_expressions(df, schema, date_format).items()
    ]
    return df.withColumn(
        BAD_COLUMNS, array_compact(array(*invalid_col_exprs).cast("array<string>"))
    )


def apply_schema(
    df: DataFrame, schema: StructType, date_format: str = dates.ISO_FORMAT
) -> DataFrame:
    """Cast cleaned string columns to their declared types. Invalid values become null."""
    return with_sql_columns(df, _build_cast_expressions(df, schema, date_format))


def enforce_schema(
    df: DataFrame, schema: StructType, date_format: str = dates.ISO_FORMAT
) -> DataFrame:
    """Cast raw string columns to their declared types. An invalid value fails the job."""
    cast_exprs = _build_cast_expressions(df, schema, date_format)
    df = with_sql_columns(
        df, {name: text.stripped(quoted(name)) for name in cast_exprs}
    )

    def cast_or_raise(name: str) -> Column:
        value = column(name)
        # Spark writes infinite doubles as "Infinity" or "-Infinity", and its own exports must load.
        infinity_expr = when(
            value.isin("Infinity", "-Infinity"), value.try_cast(schema[name].dataType)
        )
        error_expr = raise_error(
            concat(lit(f"column {name!r} cannot hold the value "), value)
        )
        return coalesce(
            expr(cast_exprs[name]),
            infinity_expr,
            when(~expr(text.is_mark(quoted(name))), error_expr),
        )

    return df.withColumns({name: cast_or_raise(name) for name in cast_exprs})
