"""Row numbers, ranks, running sums and lag/lead without sorting a whole group in one task.

A plain window sends each group, or the whole table, to a single task. These operators instead
range-partition the rows into partitions of similar size. Each partition is processed independently
and then adjusted with a value carried over from the other partitions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from salesloom.operators.joins import null_safe_join
from salesloom.workspace import checkpoint, stage

_RANGE = "_range"
_CARRY = "_carry"
_PLACE = "_place"

# Number of low bits in which monotonically_increasing_id stores a row's offset within its partition.
_ROW_OFFSET_BITS = 33


def number_rows(sorted_df: DataFrame, output_col: str = "row_no") -> DataFrame:
    """Add 1-based row numbers to a sorted DataFrame, preserving its order."""
    with_ids = checkpoint(sorted_df.withColumn(_PLACE, monotonically_increasing_id()))
    partition_id = shiftright(_PLACE, _ROW_OFFSET_BITS).cast("int")
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    starts = list(
        accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1)
    )
    start = get(from_json(lit(json.dumps(starts)), "array<bigint>"), partition_id)
    return with_ids.withColumn(
        output_col, start + col(_PLACE).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    ).drop(_PLACE)


@dataclass(frozen=True)
class OrderedGroups:
    """Window functions over range-partitioned groups, sorted ascending by the `order` columns.

    Each window method adds one column, computed from the `staged` columns. All of them share one shuffle.
    """

    staged: DataFrame
    groups: tuple[str, ...]
    order: tuple[str, ...]
    extended: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition `df`. The boundaries are sampled, so the result is staged to keep them stable."""
        partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
            _RANGE, spark_partition_id()
        )
        return cls(stage(partitioned), tuple(group_cols), tuple(order_cols))

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self._so_far().drop(_RANGE)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows and stage the result so that later steps do not recompute earlier ones."""
        return replace(
            self, staged=stage(self._so_far().where(condition)), extended=None
        )

    def rank(self, output_col: str) -> OrderedGroups:
        """Add each row's rank: one plus the number of rows in its group that sort before it."""
        return self._cumulative(output_col, F.rank().over(self._inside()), count("*"))

    def running_sum(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the sum of a non-null `value` from the group's first row through the current row."""
        running_window = self._inside().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._cumulative(
            output_col, F.sum(value).over(running_window), F.sum(value)
        )

    def previous(self, output_col: str, columns: Sequence[str]) -> OrderedGroups:
        """Add a struct of `columns` from the previous row (lag), null on the group's first row."""
        return self._neighbour(output_col, struct(*columns), lag, max_by)

    def following(self, output_col: str, columns: Sequence[str]) -> OrderedGroups:
        """Add a struct of `columns` from the next row (lead), null on the group's last row."""
        return self._neighbour(output_col, struct(*columns), lead, min_by)

    def _so_far(self) -> DataFrame:
        return self.staged if self.extended is None else self.extended

    def _range_per_task(self) -> DataFrame:
        """Assign one range to each task. Hashing the range IDs would give some tasks several and others none."""
        if self.extended is not None:
            return self.extended
        num_partitions = int(
            self.staged.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return self.staged.repartitionById(num_partitions, _RANGE)

    def _inside(self) -> WindowSpec:
        return Window.partitionBy(_RANGE, *self.groups).orderBy(*self.order)

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.groups).orderBy(_RANGE)

    def _cumulative(
        self, output_col: str, local_expr: Column, range_agg: Column
    ) -> OrderedGroups:
        offset = F.sum(_CARRY).over(
            self._across().rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._corrected(
            output_col,
            local_expr,
            range_agg,
            offset,
            col(output_col) + coalesce(_CARRY, lit(0)),
        )

    def _neighbour(
        self, output_col: str, value: Column, shift_fn, boundary_fn
    ) -> OrderedGroups:
        boundary = boundary_fn(value, struct(*self.order))
        carry = shift_fn(_CARRY).over(self._across())
        return self._corrected(
            output_col,
            shift_fn(value).over(self._inside()),
            boundary,
            carry,
            coalesce(output_col, _CARRY),
        )

    def _corrected(
        self,
        output_col: str,
        local_expr: Column,
        range_agg: Column,
        carry: Column,
        result: Column,
    ) -> OrderedGroups:
        keys = [_RANGE, *self.groups]
        summaries = self.staged.groupBy(*keys).agg(range_agg.alias(_CARRY))
        # Only one group can span each range boundary, so the broadcast has fewer rows than there are ranges.
        carries = broadcast(
            summaries.withColumn(_CARRY, carry).where(col(_CARRY).isNotNull())
        )
        joined = null_safe_join(
            self._range_per_task().withColumn(output_col, local_expr),
            carries,
            keys,
            "left",
        )
        return replace(
            self, extended=joined.withColumn(output_col, result).drop(_CARRY)
        )


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact `median` and `value_count` of a non-null column per group, for groups of any size."""
    frequencies = OrderedGroups.of(
        df.groupBy(*keys, value_col).agg(count("*").alias("_times")), keys, [value_col]
    )
    group_sizes = frequencies.rows.groupBy(*keys).agg(
        F.sum("_times").alias("value_count")
    )
    cumulative = null_safe_join(
        frequencies.running_sum("_through", col("_times")).rows, group_sizes, keys
    )
    median_rows = cumulative.where(
        "2 * _through >= value_count AND 2 * (_through - _times) <= value_count"
    )
    return median_rows.groupBy(*keys, "value_count").agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias("median")
    )
