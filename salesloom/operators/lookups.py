"""Duplicate key detection, deduplication and join auditing for lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, count, expr, lit, when

from salesloom.functions.names import column, quoted
from salesloom.operators.filters import drop_incomplete_rows
from salesloom.operators.joins import MergeChain, null_safe_join, stack
from salesloom.workspace import stage


def deduplicate_lookup(lookup: DataFrame, key: str) -> DataFrame:
    """Keep the row with the fewest nulls per non-null key, breaking ties by ascending values with nulls last."""
    value_cols = [quoted(name) for name in lookup.columns if name != key]
    null_count = (
        " + ".join(f"if({col_expr} IS NULL, 1, 0)" for col_expr in value_cols) or "0"
    )
    sort_fields = [
        f"{null_count} AS _gaps",
        *(
            f"{col_expr} IS NULL AS _null_{index}, {col_expr}"
            for index, col_expr in enumerate(value_cols)
        ),
    ]
    deduplicated_df = (
        drop_incomplete_rows(lookup, [key])
        .groupBy(column(key))
        .agg(expr(f"min(struct({', '.join(sort_fields)})) AS _best"))
    )
    return deduplicated_df.selectExpr(
        *(
            quoted(name) if name == key else f"_best.{quoted(name)}"
            for name in lookup.columns
        )
    )


def find_duplicate_keys(lookup: DataFrame, key: str) -> DataFrame:
    """Return each duplicated non-null `key_value` with its `row_count` and `differing_columns`."""

    def flag_conflict(name: str) -> Column:
        col_expr = quoted(name)
        return when(
            expr(
                f"min({col_expr}) != max({col_expr}) OR count({col_expr}) NOT IN (0, count(*))"
            ),
            name,
        )

    conflicting_cols = array(
        *(flag_conflict(name) for name in lookup.columns if name != key)
    ).cast("array<string>")
    return (
        drop_incomplete_rows(lookup, [key])
        .groupBy(column(key).alias("key_value"))
        .agg(
            count("*").alias("row_count"),
            array_compact(conflicting_cols).alias("differing_columns"),
        )
        .where("row_count > 1")
    )


def audit_join_chain(chain: MergeChain, lookup_names: Sequence[str]) -> DataFrame:
    """Count the null-key, unmatched and fanned-out rows for each join in a chain.

    Only per-key row counts are joined; the full joined table is never built.
    """

    def count_by_keys(
        df: DataFrame, keys: Sequence[str], count_expr: str, output_col: str
    ) -> DataFrame:
        key_cols = [column(key) for key in dict.fromkeys(keys) if key in df.columns]
        return df.groupBy(*key_cols).agg(expr(count_expr).alias(output_col))

    left = stage(count_by_keys(chain.facts, chain.keys, "count(*)", "_rows"))
    audit_dfs = []
    for step, (lookup, key, lookup_name) in enumerate(
        zip(chain.tables[1:], chain.keys, lookup_names), start=1
    ):
        right = count_by_keys(lookup, chain.keys[step - 1 :], "count(*)", "_matches")
        count_dfs = [
            left.select(column(key).alias("key"), "_rows"),
            right.select(column(key).alias("key"), "_matches"),
        ]
        key_counts_df = (
            stack(count_dfs)
            .groupBy("key")
            .agg(F.sum("_rows").alias("rows"), F.sum("_matches").alias("listed"))
        )
        is_matched = "rows IS NOT NULL AND listed IS NOT NULL" + (
            "" if chain.match_nulls else " AND key IS NOT NULL"
        )
        metrics = {
            "rows_in": "rows",
            "null_key_rows": "if(key IS NULL, rows, 0)",
            "unmatched_rows": f"if({is_matched}, 0, rows)",
            "multiplied_rows": f"if({is_matched} AND listed > 1, rows, 0)",
            "rows_out": f"if({is_matched}, rows * listed, rows)",
            "unused_lookup_rows": f"if({is_matched}, 0, listed)",
        }
        sums = [
            expr(f"coalesce(sum({sql}), 0)").alias(metric)
            for metric, sql in metrics.items()
        ]
        audit_dfs.append(
            key_counts_df.select(
                lit(step).alias("step_no"), lit(lookup_name).alias("lookup_name"), *sums
            )
        )
        joined_df = null_safe_join(left, right, [key], "left", chain.match_nulls)
        left = count_by_keys(
            joined_df, chain.keys[step:], "sum(_rows * coalesce(_matches, 1))", "_rows"
        )
    return stack(audit_dfs)
