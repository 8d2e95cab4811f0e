"""Fallback merge for sets of readable files that cannot be merged as uploaded.

Column names are normalized to ignore case, whitespace and underscores, and only the first column with each
normalized name is kept. Starting from the earliest file, the earliest file with a join key is joined next. The key
is its `merge_key` if the accumulated result also has that column, otherwise the only column that they share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from salesloom.functions.dates import as_numeric_date
from salesloom.functions.names import with_sql_columns
from salesloom.functions.text import loose_name
from salesloom.functions.values import as_integer, as_number
from salesloom.operators.joins import null_safe_join
from salesloom.operators.measures import PRICE_STATS, row_count, summarize
from salesloom.operators.pivot import TOTAL_LABEL
from salesloom.uploads.cleaning import clean_rows
from salesloom.uploads.merging import MERGED, NOT_MERGED, merge_sets, merged_headers
from salesloom.uploads.opening import FILE_ORDER, Uploads, cell_named, walk_sets
from salesloom.uploads.reporting import MISSING_ROLE, SetReports
from salesloom.workspace import stage

NO_KEY = "no_key"

# The normalized column name of each role. The first three are required.
_ROLES = {
    "seller": "sellername",
    "category": "category",
    "price": "price",
    "date": "saledate",
    "month": "month",
}
_REQUIRED = ("sellername", "category", "price")

# `columns` holds normalized names and `headers` the original ones. A file's `places` are the cell indices to keep.
_PLAN_SCHEMA = """merge_status string, columns array<string>, headers array<string>, key_places array<int>,
    files array<struct<file_id: bigint, columns: array<string>, places: array<int>, chosen_key: string,
        left_header: string, right_header: string>>"""


def _resolve_join_key(file: dict, headers: dict[str, str]) -> str | None:
    shared_columns = headers.keys() & file["loose_columns"]
    if file["loose_key"] in shared_columns:
        return file["loose_key"]
    return shared_columns.pop() if len(shared_columns) == 1 else None


def _plan_merge(waiting: list[dict]) -> Iterator[dict]:
    """Yield the merge plan for one set from its file headers. `waiting` must be sorted earliest first."""
    headers: dict[str, str] = {}
    planned_files, next_index = [], 0
    while next_index is not None:
        file = waiting.pop(next_index)
        key, names = _resolve_join_key(file, headers), file["loose_columns"]
        selected = {
            name: names.index(name)
            for name in names
            if name == key or name not in headers
        }
        original_names = {
            name: file["columns"][index] for name, index in selected.items()
        }
        join_spec = {
            "chosen_key": key,
            "left_header": headers.get(key),
            "right_header": original_names.pop(key, None),
        }
        planned_files.append(
            {
                "file_id": file["file_id"],
                "columns": list(selected),
                "places": list(selected.values()),
                **join_spec,
            }
        )
        headers |= original_names
        next_index = next(
            (
                index
                for index, candidate in enumerate(waiting)
                if _resolve_join_key(candidate, headers) is not None
            ),
            None,
        )

    positions = {name: position for position, name in enumerate(headers, start=1)}
    yield {
        "merge_status": (
            NO_KEY
            if waiting
            else MERGED if headers.keys() >= set(_REQUIRED) else MISSING_ROLE
        ),
        "columns": list(headers),
        "headers": list(headers.values()),
        "key_places": [positions[file["chosen_key"]] for file in planned_files[1:]],
        "files": planned_files,
    }


def _build_merge_plans(uploads: Uploads) -> DataFrame:
    unmerged = (
        merged_headers(uploads.files)
        .where(f"merge_status = '{NOT_MERGED}'")
        .select("set_id")
    )
    files = null_safe_join(uploads.files, unmerged, ["set_id"], "left_semi").selectExpr(
        "set_id",
        *FILE_ORDER,
        "columns",
        f"transform(columns, name -> {loose_name('name')}) AS loose_columns",
        f"{loose_name('merge_key')} AS loose_key",
    )
    return walk_sets(files, FILE_ORDER, _plan_merge, _PLAN_SCHEMA)


def _aggregate_sales(merged: DataFrame, plans: DataFrame) -> DataFrame:
    raw_values = null_safe_join(
        merged, plans.select("set_id", "columns"), ["set_id"]
    ).selectExpr(
        "set_id",
        "columns",
        *(f"{cell_named(name)} AS {role}" for role, name in _ROLES.items()),
    )
    month_expr = f"if(array_contains(columns, '{_ROLES['date']}'), month({as_numeric_date('date')}), {as_integer('month')})"
    sales = with_sql_columns(
        raw_values, {"price": as_number("price"), "month": month_expr}
    )
    return summarize(
        sales,
        ["set_id", "seller", "category", "month"],
        [*PRICE_STATS, row_count("rows")],
    )


@dataclass(frozen=True)
class RecoveredSets:
    """The recovered `sets` with their `file_order`, `merged` rows, `joins` and `reports`.

    Unparseable prices and dates are treated as null. A set with a seller or category named `All` gets no
    pivot report. A set still fails if a file has no join key (`no_key`) or the result lacks a required role.
    """

    sets: DataFrame
    merged: DataFrame
    joins: DataFrame
    reports: SetReports

    @classmethod
    def of(cls, uploads: Uploads) -> RecoveredSets:
        """Plan the merges from headers alone, then clean and merge only the files of recoverable sets."""
        all_plans = stage(_build_merge_plans(uploads))
        plans = all_plans.where(f"merge_status = '{MERGED}'")
        files = plans.selectExpr(
            "set_id", "posexplode(files) AS (join_no, file)"
        ).select("set_id", "join_no", "file.*")

        cleaned = clean_rows(
            stage(
                null_safe_join(
                    uploads.rows, files.select("file_id"), ["file_id"], "left_semi"
                )
            )
        )
        with_positions = null_safe_join(
            cleaned, files.select("file_id", "places"), ["file_id"]
        )
        merged = merge_sets(
            plans.drop("headers"),
            with_sql_columns(
                with_positions, {"cells": "transform(places, at -> cells[at])"}
            ),
        )

        aggregates = stage(_aggregate_sales(merged, plans))
        totals = aggregates.groupBy("set_id").agg(
            F.sum("rows").alias("rows"),
            expr(f"bool_or('{TOTAL_LABEL}' IN (seller, category))").alias("named_all"),
        )
        sets = plans.join(totals, "set_id", "left").selectExpr(
            "set_id",
            "files.file_id AS file_order",
            "headers AS merged_columns",
            "coalesce(rows, 0) AS merged_rows",
            f"arrays_overlap(columns, array('{_ROLES['date']}', '{_ROLES['month']}')) AS dated",
            "named_all IS NOT TRUE AS pivoted",
        )
        sets = stage(sets)
        failures = all_plans.where(f"merge_status != '{MERGED}'").selectExpr(
            "set_id", "merge_status AS reason"
        )
        joins = (
            files.where("join_no > 0")
            .drop("columns", "places")
            .withColumnRenamed("chosen_key", "key")
        )
        return cls(sets, merged, joins, SetReports.of_cells(sets, aggregates, failures))
