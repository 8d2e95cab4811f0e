"""Table cleaning: nullify missing-value markers, trim whitespace, and drop all-null and duplicate rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.types import DoubleType, FloatType

from salesloom.functions import text
from salesloom.functions.names import (
    any_not_null,
    quoted,
    require_unique_names,
    with_sql_columns,
    text_columns,
)
from salesloom.operators.filters import filter_without_pushdown
from salesloom.operators.grouping import aggregate_skew_aware, group_by_skew_aware


def _float_columns(frame: DataFrame) -> list[str]:
    return [
        field.name
        for field in frame.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]


def _build_cleaning_expressions(
    frame: DataFrame, text_transform: Callable[[str], str]
) -> dict[str, str]:
    """Build SQL expressions that apply `text_transform` to string columns and nullify NaN in float columns."""
    exprs = {name: text_transform(quoted(name)) for name in text_columns(frame)}
    return exprs | {
        name: f"if(isnan({quoted(name)}), NULL, {quoted(name)})"
        for name in _float_columns(frame)
    }


def strip_headers(frame: DataFrame) -> DataFrame:
    """Trim whitespace from column names, raising an error if the trimmed names collide."""
    names = [name.strip(text.WHITESPACE) for name in frame.columns]
    require_unique_names(frame.sparkSession, names)
    return frame if names == frame.columns else frame.toDF(*names)


def nullify_missing(frame: DataFrame) -> DataFrame:
    """Replace missing-value markers and NaN with null."""
    return with_sql_columns(frame, _build_cleaning_expressions(frame, text.unmarked))


def strip_text(frame: DataFrame) -> DataFrame:
    """Trim leading and trailing whitespace in all string columns, preserving case and inner spaces."""
    return with_sql_columns(
        frame, {name: text.stripped(quoted(name)) for name in text_columns(frame)}
    )


def drop_blank_rows(frame: DataFrame) -> DataFrame:
    """Drop rows that are null in every column. Empty strings do not count as null."""
    return filter_without_pushdown(frame, any_not_null(frame.columns))


def drop_duplicate_rows(frame: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns, treating nulls as equal.

    A large table is scanned for heavily duplicated rows, then split into partitions of bounded size.
    Those rows are deduplicated before the shuffle to avoid skew. For streams, each Arrow batch is
    deduplicated first for the same reason.
    """
    if frame.isStreaming:
        return frame.mapInArrow(_deduplicate_batches, frame.schema).distinct()
    return aggregate_skew_aware(frame, frame.columns, lambda subset: subset.distinct())


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def tidy(frame: DataFrame) -> DataFrame:
    """Trim strings, then nullify missing-value markers and NaN, without dropping rows. Supports streaming."""
    return nullify_missing(strip_text(frame))


def normalize(frame: DataFrame) -> DataFrame:
    """Run the shuffle-free cleaning steps: nullify exact missing-value markers, trim strings, drop all-null rows."""
    frame = strip_headers(frame)
    return drop_blank_rows(
        with_sql_columns(frame, _build_cleaning_expressions(frame, text.normalized))
    )


def deduplicate(normalized: DataFrame) -> DataFrame:
    """Finish cleaning: drop duplicate rows, then nullify the missing-value markers exposed by trimming.

    A job that needs only a subset of the cleaned rows can filter between `normalize` and this step
    to shuffle only that subset.
    """
    return nullify_missing(drop_duplicate_rows(normalized))


def clean(frame: DataFrame, blank_as_null: bool = False) -> DataFrame:
    """Clean a table with one shuffle.

    In order: nullify missing-value markers and NaN, trim strings, drop all-null rows, deduplicate,
    and nullify markers exposed by trimming. Two rows that differ only by a whitespace-only value
    versus a null are therefore both kept. With `blank_as_null` they count as duplicates.
    """
    if blank_as_null:
        return drop_duplicate_rows(drop_blank_rows(tidy(strip_headers(frame))))
    return deduplicate(normalize(frame))


def count_duplicates(frame: DataFrame) -> DataFrame:
    """Return the cleaned rows, each with the number of raw rows it represents in `copies`.

    All-null rows are counted in one extra row, the only one where `is_kept` is false.
    """
    normalized = with_sql_columns(
        frame, _build_cleaning_expressions(frame, text.normalized)
    )
    row_counts = group_by_skew_aware(
        normalized, frame.columns, count("*").alias("copies")
    )
    return nullify_missing(
        row_counts.withColumn("is_kept", expr(any_not_null(frame.columns)))
    )


def audit_cleaning(frame: DataFrame) -> DataFrame:
    """Return one row counting the cells `clean` changes and the rows it drops, shuffling the rows only once."""
    columns = [f"cell_{index}" for index in range(len(frame.columns))]
    frame = frame.toDF(*columns)
    exprs = _build_cleaning_expressions(frame, text.normalized)
    cleaned_with_raw = with_sql_columns(
        frame, exprs | {f"raw_{name}": name for name in exprs}
    )

    def count_cells_where(condition: str) -> Column:
        return F.sum(
            expr(
                " + ".join(f"if({condition.format(cell=name)}, 1, 0)" for name in exprs)
                or "0"
            )
        )

    row_counts = group_by_skew_aware(
        cleaned_with_raw,
        columns,
        count("*").alias("copies"),
        count_cells_where("{cell} IS NULL AND raw_{cell} IS NOT NULL").alias("marked"),
        count_cells_where("{cell} != raw_{cell}").alias("padded"),
    )
    has_values = any_not_null(columns)
    return row_counts.selectExpr(
        "coalesce(sum(copies), 0) AS rows_read",
        "coalesce(sum(marked), 0) AS marked_cells",
        "coalesce(sum(padded), 0) AS padded_cells",
        f"coalesce(sum(if({has_values}, 0, copies)), 0) AS blank_rows",
        f"coalesce(sum(if({has_values}, copies - 1, 0)), 0) AS repeated_rows",
        f"count_if({has_values}) AS rows_kept",
    )
