"""Filters on computed columns that prevent predicate pushdown.

Spark pushes a plain `where` towards the scan, inlining the full expression of each column it
references. After cleaning and date parsing, even a simple `month IS NOT NULL` then strips and
parses every value dozens of times. These filters keep their position in the query plan.
For stored columns, use `where` to benefit from pushdown.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, when

from salesloom.functions.names import all_not_null

_FILTER_COL = "_kept"


def filter_without_pushdown(df: DataFrame, condition: Column | str) -> DataFrame:
    """Filter on `condition` using a generator that emits zero or one row, which Spark does not push down."""
    predicate = expr(condition) if isinstance(condition, str) else condition
    return df.withColumn(_FILTER_COL, explode(when(predicate, expr("array(0)")))).drop(
        _FILTER_COL
    )


def drop_incomplete_rows(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`."""
    return filter_without_pushdown(df, all_not_null(columns)) if columns else df
