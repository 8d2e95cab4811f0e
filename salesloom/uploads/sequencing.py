"""Determine a valid merge order for a set whose files were uploaded out of order."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, expr, isnull, struct

from salesloom.operators.joins import null_safe_join
from salesloom.operators.ordering import OrderedGroups
from salesloom.uploads.opening import FILE_ORDER, walk_sets

_PLACEMENT_SCHEMA = """layout array<string>, joins_file_id bigint, join_columns array<string>,
    waits_for array<struct<file_no: int, file_id: bigint>>"""


def merge_order(files: DataFrame) -> DataFrame:
    """Return each readable file's `merge_no`, the earlier file that it joins to, and their shared columns.

    The earliest file comes first, followed at each step by the earliest file that shares a column with one
    already ordered. This traversal is sequential, but only the first file of each layout (set of column
    names) can make other files reachable. It therefore runs over a set's distinct layouts, and the files are
    then sorted by the later files that their layout depends on, then by their own position.
    """
    files = files.select(
        "set_id",
        struct(*FILE_ORDER).alias("own"),
        array_sort("columns").alias("layout"),
    )
    layouts = (
        files.groupBy("set_id", "layout")
        .agg(F.min("own").alias("first"))
        .select("set_id", "layout", "first.*")
    )
    layout_order = walk_sets(layouts, FILE_ORDER, _order_layouts, _PLACEMENT_SCHEMA)
    with_sort_keys = null_safe_join(
        files, layout_order, ["set_id", "layout"], "left"
    ).withColumns(
        {
            "stranded": isnull("waits_for"),
            "turn": expr("array_append(filter(waits_for, w -> w > own), own)"),
        }
    )
    ordered = OrderedGroups.of(
        with_sort_keys.drop("layout", "waits_for"),
        ["set_id"],
        ["stranded", "turn", "own"],
    )
    return ordered.rank("place").rows.selectExpr(
        "own.file_id",
        "set_id",
        "if(stranded, NULL, CAST(place AS INT)) AS merge_no",
        "if(place = 1, NULL, joins_file_id) AS joins_file_id",
        "if(place = 1, NULL, join_columns) AS join_columns",
    )


def _order_layouts(layouts: list[dict]) -> Iterator[dict]:
    """Traverse one set's layouts, which must be sorted earliest first. Unreachable layouts are omitted."""
    layouts_by_column = defaultdict(list)
    for index, layout in enumerate(layouts):
        for name in layout["layout"]:
            layouts_by_column[name].append(index)

    parents, frontier, dependencies = {0: layouts[0]}, [0], []
    while frontier:
        index = heapq.heappop(frontier)
        current, parent = layouts[index], parents[index]
        sort_key, columns = (current["file_no"], current["file_id"]), current["layout"]
        dependencies = [
            *(dependency for dependency in dependencies if dependency > sort_key),
            sort_key,
        ]
        shared_columns = sorted({*columns} & {*parent["layout"]})
        yield {
            "layout": columns,
            "joins_file_id": parent["file_id"],
            "join_columns": shared_columns,
            "waits_for": dependencies,
        }
        for neighbor in {
            i
            for name in columns
            for i in layouts_by_column.pop(name, ())
            if i not in parents
        }:
            parents[neighbor] = current
            heapq.heappush(frontier, neighbor)
