"""Diagnostics for upload sets that cannot be joined and for duplicate uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, sha2

from salesloom.functions.text import loose_name, clean_text_array
from salesloom.functions.values import canonical_number, is_number
from salesloom.operators.joins import null_safe_join, stack
from salesloom.uploads.merging import resolve_join_keys
from salesloom.uploads.opening import Uploads
from salesloom.workspace import stage


def find_similar_headers(uploads: Uploads) -> DataFrame:
    """Find columns in consecutive files whose names differ only in case, whitespace or underscores.

    `shared_values` is the number of distinct cleaned values present in both columns.
    """
    similar_columns_expr = f"filter(previous_columns, p -> p != column_name AND {loose_name('p')} = loose_name)"
    pairs_df = stage(
        resolve_join_keys(uploads.files)
        .selectExpr(
            "file_id",
            "previous_file_id",
            "previous_columns",
            "posexplode(columns) AS (place, column_name)",
        )
        .withColumn("loose_name", expr(loose_name("column_name")))
        .where("loose_name != ''")
        .withColumn("previous_column", explode(expr(similar_columns_expr)))
        .withColumn(
            "previous_place",
            expr("CAST(array_position(previous_columns, previous_column) AS INT) - 1"),
        )
        .drop("previous_columns")
    )
    pair_keys = ["file_id", "column_name", "previous_column"]
    positions_df = stack(
        [
            pairs_df.selectExpr(*pair_keys, "file_id AS source", "place"),
            pairs_df.selectExpr(
                *pair_keys, "previous_file_id AS source", "previous_place AS place"
            ),
        ]
    )
    rows_df = null_safe_join(
        uploads.rows.selectExpr("file_id AS source", "cells"), positions_df, ["source"]
    )
    values_df = rows_df.selectExpr(
        *pair_keys, "source", f"{clean_text_array('array(cells[place])')}[0] AS value"
    )
    overlap_df = values_df.groupBy(*pair_keys, "value").agg(
        (F.min("source") != F.max("source")).alias("in_both")
    )
    counts_df = overlap_df.groupBy(*pair_keys).agg(
        expr("count_if(in_both AND value IS NOT NULL)").alias("shared_values")
    )
    return pairs_df.join(counts_df, pair_keys, "left").selectExpr(
        *pair_keys,
        "previous_file_id",
        "loose_name",
        "coalesce(shared_values, 0) AS shared_values",
    )


def find_duplicate_files(uploads_df: DataFrame) -> DataFrame:
    """For each readable file, find the lowest `file_id` with the same bytes and the lowest with the same rows.

    Rows are compared after cleaning, with numbers compared by value. Row order, duplicates and blank
    rows are ignored. Each file is fingerprinted by summing its rows' SHA-256 digests, so its rows never
    have to be collected in one place.
    """
    uploads = Uploads.open(uploads_df.withColumn("digest", sha2("file_bytes", 256)))
    canonical_expr = f"transform(cells, c -> if({is_number('c')}, '#' || {canonical_number('c')}, '=' || c))"
    row_digests_df = (
        uploads.rows.selectExpr("file_id", f"{clean_text_array('cells')} AS cells")
        .selectExpr(
            "file_id",
            f"if(exists(cells, c -> c IS NOT NULL), sha2(to_json({canonical_expr}), 256), NULL) AS digest",
        )
        .distinct()
    )
    sum_exprs = [
        f"sum(CAST(conv(substr(digest, {start}, 15), 16, 10) AS DECIMAL(28, 0)))"
        for start in (1, 16, 31)
    ]
    checksums_df = row_digests_df.groupBy("file_id").agg(
        expr(f"concat_ws(' ', {', '.join(sum_exprs)})").alias("rows")
    )
    files_df = uploads.readable.join(checksums_df, "file_id", "left").fillna("", "rows")
    hashes_df = stage(
        files_df.selectExpr(
            "file_id", "digest", "sha2(to_json(struct(columns, rows)), 256) AS content"
        )
    )
    by_bytes_df = hashes_df.groupBy("digest").agg(
        F.min("file_id").alias("same_bytes_as")
    )
    by_rows_df = hashes_df.groupBy("content").agg(
        F.min("file_id").alias("same_rows_as")
    )
    return null_safe_join(
        null_safe_join(hashes_df, by_bytes_df, ["digest"]), by_rows_df, ["content"]
    ).drop("digest", "content")
