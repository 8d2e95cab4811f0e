"""Resolve the join keys between the files of each set and merge all sets using shared joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    expr,
    format_string,
    struct,
)

from salesloom.functions.names import with_sql_columns
from salesloom.operators.joins import LEFT_SUFFIX, RIGHT_SUFFIX, null_safe_join, stack
from salesloom.operators.ordering import OrderedGroups
from salesloom.sources.file_sink import write_table_files
from salesloom.uploads.opening import FILE_ORDER, IS_READABLE
from salesloom.workspace import run_concurrently, stage

MERGED = "merged"
NOT_MERGED = "not_merged"
UNREADABLE_FILE = "unreadable_file"

_JOINS_PER_STAGE = 8

_LINK_STATUS = """CASE
    WHEN shared_columns IS NULL THEN 'unreadable'
    WHEN size(shared_columns) = 0 THEN 'no_shared_column'
    WHEN array_contains(shared_columns, merge_key) THEN 'chosen'
    WHEN merge_key IS NOT NULL THEN 'wrong_key'
    WHEN size(shared_columns) = 1 THEN 'detected'
    ELSE 'ambiguous' END"""
_CHOSEN_KEY = "CASE link_status WHEN 'chosen' THEN merge_key WHEN 'detected' THEN shared_columns[0] END"

# Folds a set's lookup headers into its first file's header, accumulating column names and join key positions.
# The result is null if any join key is missing or any join produces duplicate column names.
_MERGED_HEADER = f"""aggregate(
    slice(files, 2, size(files)),
    named_struct('names', files[0].columns, 'key_places', CAST(array() AS ARRAY<INT>)),
    (so_far, file) -> if(
        array_contains(so_far.names, file.chosen_key) AND so_far.names = array_distinct(so_far.names),
        named_struct(
            'names', concat(
                transform(so_far.names,
                    n -> if(n != file.chosen_key AND array_contains(file.columns, n), n || '{LEFT_SUFFIX}', n)),
                transform(array_remove(file.columns, file.chosen_key),
                    n -> if(array_contains(so_far.names, n), n || '{RIGHT_SUFFIX}', n))),
            'key_places', array_append(so_far.key_places, CAST(array_position(so_far.names, file.chosen_key) AS INT))),
        NULL),
    merged -> if(merged.names = array_distinct(merged.names), merged, NULL))"""


def resolve_join_keys(files: DataFrame) -> DataFrame:
    """Find the shared columns and the join key between each file and the previous file in its set.

    Adds `previous_file_id`, `previous_columns`, `shared_columns`, `link_status` and `chosen_key`.
    `previous_file_id` is null for a set's first file.
    """
    ordered = OrderedGroups.of(files, ["set_id"], FILE_ORDER).previous(
        "previous", ["file_id", "columns"]
    )
    return (
        ordered.rows.selectExpr(
            *files.columns,
            "previous.file_id AS previous_file_id",
            "previous.columns AS previous_columns",
            "array_intersect(previous.columns, columns) AS shared_columns",
        )
        .withColumn("link_status", expr(_LINK_STATUS))
        .withColumn("chosen_key", expr(_CHOSEN_KEY))
    )


def merged_headers(files: DataFrame) -> DataFrame:
    """Return one row per set with its `merge_status` and, if mergeable, its merged `columns`, using only headers.

    Headers are collected only for sets in which every file has a join key, so the collected list is no
    larger than the merged header itself.
    """
    join_keys = resolve_join_keys(files)
    set_checks = join_keys.groupBy("set_id").agg(
        expr(f"bool_and({IS_READABLE})").alias("readable"),
        expr("bool_and(previous_file_id IS NULL OR chosen_key IS NOT NULL)").alias(
            "keyed"
        ),
    )
    headers = (
        null_safe_join(
            join_keys, set_checks.where("readable AND keyed"), ["set_id"], "left_semi"
        )
        .groupBy("set_id")
        .agg(
            array_sort(
                collect_list(struct(*FILE_ORDER, "columns", "chosen_key"))
            ).alias("files")
        )
        .withColumn("header", expr(_MERGED_HEADER))
    )
    status_expr = f"if(readable, if(header IS NULL, '{NOT_MERGED}', '{MERGED}'), '{UNREADABLE_FILE}')"
    return set_checks.join(headers, "set_id", "left").selectExpr(
        "set_id",
        f"{status_expr} AS merge_status",
        "header.names AS columns",
        "header.key_places",
        "files",
    )


def plan_join_steps(headers: DataFrame) -> DataFrame:
    """Return one row per file of each mergeable set, along with the set's other columns.

    `key_place` is the 1-based position of the join key in the file's own columns. `before` and `through` count the
    merged columns before and after joining this file. `joins_left` counts the remaining joins, including this file's.
    """
    mergeable = headers.where(f"merge_status = '{MERGED}'").selectExpr(
        "*",
        "transform(files, f -> size(f.columns) - 1) AS widths",
        "posexplode(files) AS (place, file)",
    )
    steps = mergeable.drop("files", "columns").selectExpr(
        "*",
        "file.file_id",
        "place = 0 AS is_first",
        "size(widths) - greatest(place, 1) AS joins_left",
        f"int(ceil(log2(ceil(size(widths) / {_JOINS_PER_STAGE})))) AS length_class",
        "if(place = 0, NULL, int(array_position(file.columns, file.chosen_key))) AS key_place",
        "aggregate(slice(widths, 1, place + 1), 1, (total, width) -> total + width) AS through",
    )
    return steps.withColumn(
        "before", expr("if(is_first, 0, through - widths[place])")
    ).drop("file", "place")


def join_files(
    df: DataFrame, extra_columns: Sequence[str] = (), combine_fn: Callable | None = None
) -> DataFrame:
    """Left-join each set's files. `df` must have `cells`, the `extra_columns` and the `plan_join_steps` columns.

    All sets with the same number of remaining joins share one join. Its key is the set ID and the key
    value, which distributes a large set across partitions. Sets with very different file counts run
    concurrently, so short join chains do not wait for long ones. `combine_fn` takes a join result, with the
    lookup's extra columns in the struct `found`, and the number of remaining joins, and returns the next input.
    """
    columns = ["set_id", "cells", "key_places", "widths", *extra_columns]
    df = with_sql_columns(
        df, {name: f"if(is_first, {name}, NULL)" for name in ("key_places", "widths")}
    )
    partition_columns = ["length_class", "is_first", "joins_left"]
    staged = stage(
        df.select(*columns, "key_place", *partition_columns),
        partition_by=partition_columns,
    )

    def merge_length_class(length_class: int, max_joins: int) -> DataFrame:
        rows = staged.where(col("length_class") == length_class)

        def get_base_rows(joins_left: int) -> DataFrame:
            return rows.where(f"is_first AND joins_left = {joins_left}").select(
                *columns
            )

        merged = get_base_rows(max_joins)
        for joins_left in range(max_joins, 0, -1):
            non_key_cells = expr(
                "filter(cells, (c, place) -> place + 1 != key_place)"
            ).alias("cells")
            lookups = rows.where(f"NOT is_first AND joins_left = {joins_left}").select(
                "set_id",
                expr("element_at(cells, key_place) AS key"),
                struct(non_key_cells, *extra_columns).alias("found"),
            )
            keyed = merged.withColumn(
                "key", expr(f"element_at(cells, element_at(key_places, -{joins_left}))")
            )
            null_padding = (
                f"array_repeat(CAST(NULL AS STRING), element_at(widths, -{joins_left}))"
            )
            joined = null_safe_join(keyed, lookups, ["set_id", "key"], "left")
            joined = with_sql_columns(
                joined,
                {"cells": f"concat(cells, coalesce(found.cells, {null_padding}))"},
            )
            joined = (
                combine_fn(joined, joins_left - 1) if combine_fn else joined
            ).select(*columns)
            merged = stack(
                [
                    stage(joined) if joins_left % _JOINS_PER_STAGE == 0 else joined,
                    get_base_rows(joins_left - 1),
                ]
            )
        return stage(merged.drop("key_places", "widths"))

    length_classes = staged.where("is_first").groupBy("length_class").agg(
        F.max("joins_left")
    ).collect() or [(0, 0)]
    return stack(
        run_concurrently(
            df.sparkSession,
            [partial(merge_length_class, *row) for row in length_classes],
        )
    )


def merge_sets(headers: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Return the staged merged rows (`set_id`, `cells`) of all mergeable sets, given their staged `merged_headers`."""
    return join_files(
        null_safe_join(
            cleaned.select("file_id", "cells"), plan_join_steps(headers), ["file_id"]
        )
    )


def save_merged_sets(
    sets: DataFrame, merged: DataFrame, folder: str, rows_per_file: int = 50_000
) -> None:
    """Write each set's merged rows as CSV part files in `set_<set_id>`, with `merged_columns` as the header.

    Joins can multiply rows, so the number of part files is derived from the set's `merged_rows`.
    Each part is written by its own task.
    """
    part_counts = sets.where("merged_columns IS NOT NULL").selectExpr(
        "set_id",
        "merged_columns AS header",
        f"greatest(ceil(merged_rows / {rows_per_file}), 1) AS parts",
    )
    headers = part_counts.selectExpr(
        "set_id", "header", "explode(sequence(0, parts - 1)) AS part"
    )
    rows = null_safe_join(merged, part_counts.drop("header"), ["set_id"]).withColumn(
        "part", expr("pmod(xxhash64(cells), parts)")
    )
    output_rows = stack([headers, rows]).withColumn(
        "file", format_string("set_%d/part-%05d.csv", "set_id", "part")
    )
    write_table_files(output_rows, folder, order=[])
