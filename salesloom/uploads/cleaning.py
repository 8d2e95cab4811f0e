"""Type inference and row cleaning across many files at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    expr,
    lit,
    posexplode,
    struct,
    substring_index,
)

from salesloom.functions import text, values
from salesloom.operators.inference import classify_cells
from salesloom.operators.joins import null_safe_join, stack
from salesloom.sources.file_sink import write_table_files

# File names are limited to 255 bytes, and a UTF-8 character takes up to four bytes.
_MAX_NAME_LENGTH = 60


def infer_column_types(rows_df: DataFrame) -> DataFrame:
    """Infer `raw_type` and `clean_type` (before and after trimming) per `file_id` and column index (`place`)."""
    cells_df = rows_df.select(
        "file_id", posexplode("cells").alias("place", "cell"), lit(1).alias("weight")
    )
    return classify_cells(cells_df, ["file_id", "place"])


def clean_rows(rows_df: DataFrame) -> DataFrame:
    """Clean and deduplicate each file's rows.

    Returns `file_id`, `row_no`, `cells`, `kinds` and `copies`, the row's number of occurrences.

    The steps are the same as for cleaning a table. All-numeric and all-boolean columns are compared by
    value, and the first occurrence of each row is kept. Rows are shuffled by content, so a large file
    is spread across many tasks.
    """
    column_types_df = infer_column_types(rows_df).where(
        "raw_type IN ('integer', 'float', 'boolean')"
    )
    type_maps_df = column_types_df.groupBy("file_id").agg(
        expr("map_from_entries(collect_list(struct(place, raw_type))) AS types")
    )
    normalized_df = rows_df.withColumn(
        "cells", expr(f"transform(cells, c -> {text.normalized('c')})")
    )
    dedup_key_expr = f"""transform(cells, (c, place) -> CASE try_element_at(types, place)
        WHEN 'integer' THEN CAST(try_cast(c AS BIGINT) AS STRING)
        WHEN 'float' THEN {values.canonical_number('c')}
        WHEN 'boolean' THEN lower(c)
        ELSE c END)"""
    return (
        null_safe_join(
            normalized_df.where("exists(cells, c -> c IS NOT NULL)"),
            type_maps_df,
            ["file_id"],
            "left",
        )
        .groupBy("file_id", expr(dedup_key_expr).alias("compared"))
        .agg(
            F.min(struct("row_no", "cells", "kinds")).alias("first"),
            count("*").alias("copies"),
        )
        .select("file_id", "first.*", "copies")
        .withColumn("cells", expr(f"transform(cells, c -> {text.unmarked('c')})"))
    )


def cleaning_counts(files_df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Add `rows_read`, `blank_rows`, `repeated_rows`, `rows_kept` and `null_cells` per file (0 if unreadable)."""
    counts_df = cleaned_df.groupBy("file_id").agg(
        F.sum("copies").alias("filled_rows"),
        count("*").alias("rows_kept"),
        expr("sum(size(cells) - size(array_compact(cells)))").alias("null_cells"),
    )
    return (
        files_df.join(counts_df, "file_id", "left")
        .fillna(0, ["row_count", *counts_df.columns[1:]])
        .selectExpr(
            *files_df.columns,
            "row_count AS rows_read",
            "row_count - filled_rows AS blank_rows",
            "filled_rows - rows_kept AS repeated_rows",
            "rows_kept",
            "null_cells",
        )
    )


def with_clean_names(files_df: DataFrame) -> DataFrame:
    """Add `clean_name` (the file's base name prefixed with `clean_`) and `file` (its relative output path).

    The path is `<file_id>/<clean_name>`, sanitized for file systems: control characters, colons and backslashes
    become `_`, and names longer than 255 bytes are truncated, keeping the end.
    """
    sanitized_expr = r"regexp_replace(clean_name, r'[\x00-\x1f\\:]', '_')"
    truncated_expr = f"if(octet_length(clean_name) > 255, concat('clean_', right({sanitized_expr}, {_MAX_NAME_LENGTH})), {sanitized_expr})"
    named_df = files_df.withColumn(
        "clean_name", concat(lit("clean_"), substring_index("file_name", "/", -1))
    )
    return named_df.withColumn("file", expr(f"file_id || '/' || {truncated_expr}"))


def save_clean_copies(files_df: DataFrame, cleaned_df: DataFrame, folder: str) -> None:
    """Write each file's cleaned rows to the path from `with_clean_names`, preserving its format and row order.

    Number, boolean and date cells in workbooks keep their types.
    """
    headers_df = with_clean_names(files_df).selectExpr(
        "file_id", "file", "columns AS header"
    )
    output_df = stack(
        [headers_df, null_safe_join(cleaned_df, headers_df.drop("header"), ["file_id"])]
    )
    write_table_files(output_df, folder, order=["row_no"])
