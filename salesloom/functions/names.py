"""Quoting and validation for column names, which come from user files and may contain dots, spaces or backticks."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType, StringType

from salesloom.errors import ColumnError
from salesloom.session import is_case_sensitive


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column named `name`, treating special characters literally."""
    return col(quoted(name))


def all_not_null(names: Iterable[str]) -> str:
    """Return a SQL predicate that is true when none of the columns is null."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "true"


def any_not_null(names: Iterable[str]) -> str:
    """Return a SQL predicate that is true when at least one of the columns is not null."""
    return " OR ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "false"


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions. Existing columns keep their position; new ones are appended."""
    if not expressions:
        return df
    select_exprs = {name: quoted(name) for name in df.columns} | dict(expressions)
    return df.selectExpr(
        *(f"{sql} AS {quoted(name)}" for name, sql in select_exprs.items())
    )


def require_columns(available: Iterable[str], required: Iterable[str]) -> None:
    """Raise `ColumnError` if a required column is missing from `available`. Names must match exactly."""
    available = list(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise ColumnError(f"no column named {missing}; the table has {available}")


def require_numeric(df: DataFrame, names: Iterable[str]) -> None:
    """Raise `ColumnError` if any of the columns is missing or not numeric."""
    for name in names:
        require_columns(df.columns, [name])
        data_type = df.schema[name].dataType
        if not isinstance(data_type, NumericType):
            raise ColumnError(
                f"column {name!r} must be numeric, but is {data_type.simpleString()}"
            )


def require_unique_names(spark: SparkSession, names: Iterable[str]) -> None:
    """Raise `ColumnError` on duplicate column names, respecting the session's case sensitivity."""
    names = list(names)
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ColumnError(f"column names clash: {duplicates}")
    lowercase_counts = Counter(name.lower() for name in names)
    case_conflicts = [name for name in names if lowercase_counts[name.lower()] > 1]
    if case_conflicts and not is_case_sensitive(spark):
        raise ColumnError(
            f"columns {case_conflicts} differ only in case; rename one or set spark.sql.caseSensitive"
        )
