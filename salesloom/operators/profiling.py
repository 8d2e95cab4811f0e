"""Column statistics for choosing join keys and report columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    expr,
    get,
    least,
    length,
    lit,
    posexplode,
    struct,
    theta_sketch_agg,
)

from salesloom.functions.names import column, text_columns
from salesloom.operators.joins import stack

# A theta sketch keeps about 2**14 hashes: exact up to that many values, within about 1% beyond.
_SKETCH_BITS = 14

_COLUMN_METADATA_TYPE = (
    "struct<table_name: string, column_name: string, is_text: boolean>"
)


def _unpivot_tables(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, Column]:
    """Return all tables unpivoted to `column_no` and string `value`, and a metadata lookup on `column_no`.

    Each cell has a `weight` of 1. Each column also gets a placeholder row of weight 0, so that empty tables appear too.
    """
    cell_dfs, metadata = [], []
    for table_name, df in tables.items():
        exploded = df.select(
            posexplode(
                array(*(column(col_name).cast("string") for col_name in df.columns))
            )
        )
        cell_dfs.append(
            exploded.selectExpr(
                f"pos + {len(metadata)} AS column_no", "col AS value", "1 AS weight"
            )
        )
        metadata += [
            (table_name, col_name, col_name in text_columns(df))
            for col_name in df.columns
        ]
    placeholders = cell_dfs[0].sparkSession.range(len(metadata), numPartitions=1)
    metadata_expr = get(
        array(*(struct(*map(lit, entry)) for entry in metadata)), "column_no"
    ).cast(_COLUMN_METADATA_TYPE)
    return (
        stack(
            [
                *cell_dfs,
                placeholders.selectExpr("CAST(id AS INT) AS column_no", "0 AS weight"),
            ]
        ),
        metadata_expr,
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts for every column, along with its most frequent value.

    All columns of all tables share one shuffle, keyed by value.
    """
    cells, metadata_expr = _unpivot_tables(tables)
    return (
        cells.groupBy("column_no", "value")
        .agg(F.sum("weight").alias("uses"))
        .groupBy("column_no")
        .agg(
            F.sum("uses").alias("row_count"),
            expr("sum(if(value IS NULL, uses, 0))").alias("null_count"),
            count("value").alias("distinct_count"),
            expr("min(if(value IS NULL, NULL, struct(-uses AS rarity, value)))").alias(
                "top"
            ),
            F.max(length("value")).alias("longest"),
        )
        .withColumn("meaning", metadata_expr)
        .selectExpr(
            "meaning.table_name",
            "meaning.column_name",
            "row_count",
            "null_count",
            "distinct_count",
            "coalesce(-top.rarity, 0) AS top_count",
            "if(meaning.is_text, top.value, NULL) AS top_value",
            "if(meaning.is_text, longest, NULL) AS max_length",
            "coalesce(-top.rarity, 0) <= 1 AS is_unique",
        )
    )


def estimate_overlaps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the distinct counts and their overlap for each pair of text columns from different tables.

    Each table is scanned once to build a fixed-size sketch per column. Only the sketches are compared,
    so the cost of pairing depends on the schemas and not on the number of rows.
    """
    cells, metadata_expr = _unpivot_tables(
        {name: df.select(*map(column, text_columns(df))) for name, df in tables.items()}
    )
    sketches = (
        cells.groupBy("column_no")
        .agg(theta_sketch_agg("value", _SKETCH_BITS).alias("sketch"))
        .withColumn("meaning", metadata_expr)
        .agg(
            collect_list(
                struct("meaning.table_name", "meaning.column_name", "sketch")
            ).alias("columns")
        )
    )
    pairs = sketches.selectExpr("explode(columns) AS l", "columns").selectExpr(
        "l", "explode(filter(columns, c -> c.table_name > l.table_name)) AS r"
    )
    return pairs.selectExpr(
        "l.table_name AS left_table",
        "l.column_name AS left_column",
        "r.table_name AS right_table",
        "r.column_name AS right_column",
        "theta_sketch_estimate(l.sketch) AS left_values",
        "theta_sketch_estimate(r.sketch) AS right_values",
        "theta_sketch_estimate(theta_intersection(l.sketch, r.sketch)) AS shared_values",
    ).withColumn("shared_values", least("shared_values", "left_values", "right_values"))
