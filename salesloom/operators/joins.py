"""Null-safe left joins and join chains.

Lookup tables grow with the business, so Spark decides from their size whether to broadcast them.
In a shuffle join, adaptive query execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DatetimeType, NumericType

from salesloom.errors import MergeError
from salesloom.functions.names import (
    column,
    quoted,
    require_columns,
    require_unique_names,
    with_sql_columns,
)
from salesloom.operators.filters import drop_incomplete_rows, filter_without_pushdown
from salesloom.operators.grouping import detect_hot_keys, is_large
from salesloom.operators.measures import (
    Measure,
    merge_partial_aggregates,
    finalize_aggregates,
    to_merge_measures,
    row_count,
    stats,
    summarize,
)
from salesloom.workspace import estimated_bytes

LEFT_SUFFIX, RIGHT_SUFFIX = "_x", "_y"

# Lookups of at least this size are expected to use a shuffle join.
LARGE_LOOKUP_BYTES = 32 << 20

# Column holding the number of joined rows that each row of `MergeChain.counted_rows` represents.
MERGED_ROWS = "_merged_rows"

_ROWS_COL = "_rows"

# Caps the Bloom filter at 16 MB, giving a false positive rate of about 2% at ten million keys.
_MAX_FILTER_WORDS = 1 << 21
_SALT_COL = "_salt"


def _rename_columns(frame: DataFrame, names: Mapping[str, str]) -> DataFrame:
    new_names = [names.get(name, name) for name in frame.columns]
    return frame if new_names == frame.columns else frame.toDF(*new_names)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = True,
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping the left side's key columns.

    Also use this to join an aggregate back to its source rows. A plain join would reuse the
    aggregate's partitioning, and Spark only splits skewed partitions if it shuffles both sides.
    """
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    equality_op = "<=>" if match_nulls else "="
    condition = " AND ".join(
        f"{quoted(key)} {equality_op} {alias}" for key, alias in aliases.items()
    )
    return left.join(_rename_columns(right, aliases), expr(condition), how).drop(
        *aliases.values()
    )


def prefilter_by_keys(
    frame: DataFrame, keys_df: DataFrame, key: str, max_keys: int
) -> DataFrame:
    """Keep rows whose `key` is in `keys_df`, plus some false positives, without shuffling `frame`.

    Use this before a selective exact join. The key must have the same type on both sides. The Bloom filter
    is sized for `max_keys` keys and broadcast as a bounded table of 64-bit words. Once it reaches its size
    limit, the false positive rate rises.
    """
    num_words = min(max_keys // 4 + 1, _MAX_FILTER_WORDS)
    word_index = expr(f"pmod(xxhash64({quoted(key)}), {num_words})")
    bitmask = " | ".join(
        f"shiftleft(1L, shiftright(hash({quoted(key)}), {shift}) & 63)"
        for shift in (0, 6, 12)
    )
    bloom_filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    probed_df = frame.join(
        broadcast(bloom_filter_df), word_index == col("_word"), "left"
    )
    return filter_without_pushdown(probed_df, f"(({bitmask}) & ~_bits) = 0").drop(
        "_word", "_bits"
    )


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def _add_salt(
    left: DataFrame, right: DataFrame, key: str, hot_key_hashes: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Add `_SALT_COL` to both sides. For hot keys, left rows get one salt and right rows are replicated per salt."""
    num_salts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = xxhash64(column(key)).isin(list(hot_key_hashes))
    left_salt = when(
        is_hot, pmod(F.hash(*map(column, left.columns)), lit(num_salts))
    ).otherwise(0)
    right_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return left.withColumn(_SALT_COL, left_salt), right.withColumn(
        _SALT_COL, right_salts
    )


def salted_join(
    left: DataFrame, right: DataFrame, key: str, hot_key_hashes: Sequence[int]
) -> DataFrame:
    """Perform a null-safe left join, salting keys whose `xxhash64` is in `hot_key_hashes` to spread them across tasks."""
    return null_safe_join(
        *_add_salt(left, right, key, hot_key_hashes), [key, _SALT_COL], "left"
    ).drop(_SALT_COL)


def shared_columns(left: DataFrame, right: DataFrame) -> list[str]:
    """Return the column names common to both tables (case-sensitive), in the left table's order."""
    return [name for name in left.columns if name in right.columns]


def _get_key_type_family(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "a number"
    return (
        "a date"
        if isinstance(data_type, DatetimeType)
        else f"a {data_type.simpleString()}"
    )


def _infer_join_key(left: DataFrame, right: DataFrame, pair_label: str) -> str:
    candidates = shared_columns(left, right)
    if not candidates:
        raise MergeError(f"{pair_label} share no column")
    if len(candidates) > 1:
        raise MergeError(
            f"{pair_label} share several columns; choose the key from {candidates}"
        )
    return candidates[0]


def _build_factor_measures(prefix: str, factor_col: str) -> list[Measure]:
    merge_funcs = {"sum": "sum", "count": "sum", "min": "min", "max": "max"}
    return [
        Measure(f"{prefix}_{agg}", f"{agg}({quoted(factor_col)})", merge_func)
        for agg, merge_func in merge_funcs.items()
    ]


@dataclass(frozen=True)
class MergeChain:
    """A fact table and the lookup tables left-joined to it, each on a single join key.

    Unmatched rows are kept once, duplicate lookup keys fan out rows, and null keys match each
    other unless `match_nulls` is False. Non-key columns on both sides of a join get `_x` and `_y`
    suffixes; the tables stored here already use these final names. Building a chain only validates
    schemas and does not trigger a Spark job.

    `fact_keys` is an optional, cheaper-to-read table containing every fact key at about the same frequency.
    When it is set, a large fact table is joined only once, with hot keys salted across all tasks.
    """

    tables: tuple[DataFrame, ...]
    keys: tuple[str, ...] = ()
    match_nulls: bool = True
    fact_keys: DataFrame | None = None

    @classmethod
    def of(
        cls,
        tables: Sequence[DataFrame],
        keys: Sequence[str | None] | None = None,
        names: Sequence[str] | None = None,
        match_nulls: bool = True,
    ) -> MergeChain:
        """Build a chain from `tables` in order; `names` label them in error messages.

        A key of None is inferred as the only column that the table shares with the previous one.
        An explicit key may come from any earlier table, which allows star joins.
        """
        if not tables:
            raise MergeError("there is no table to merge")
        keys = [None] * (len(tables) - 1) if keys is None else keys
        if len(keys) != len(tables) - 1:
            raise MergeError(
                f"{len(tables)} tables need {len(tables) - 1} keys, not {len(keys)}"
            )
        names = names or [f"table {number}" for number in range(1, len(tables) + 1)]
        chain = cls((tables[0],), match_nulls=match_nulls)
        for index, key in enumerate(keys, start=1):
            if key is None:
                key = _infer_join_key(
                    tables[index - 1],
                    tables[index],
                    f"{names[index - 1]} and {names[index]}",
                )
            chain = chain.join(tables[index], key, names[index])
        return chain

    @property
    def facts(self) -> DataFrame:
        """The fact table: the first in the chain, all of whose rows are kept."""
        return self.tables[0]

    @property
    def lookups(self) -> tuple[DataFrame, ...]:
        """The lookup tables, in join order."""
        return self.tables[1:]

    @property
    def columns(self) -> list[str]:
        """The output column names: the fact columns, then each lookup's non-key columns."""
        return list(
            dict.fromkeys(name for table in self.tables for name in table.columns)
        )

    def with_facts(self, facts: DataFrame) -> MergeChain:
        """Return a copy of the chain with the fact table replaced."""
        return replace(self, tables=(facts, *self.lookups))

    def join(
        self, lookup: DataFrame, key: str, lookup_name: str = "the lookup"
    ) -> MergeChain:
        """Return a copy of the chain with `lookup` appended."""
        self._check_key(lookup, key, lookup_name)
        overlapping_cols = [
            name for name in self.columns if name != key and name in lookup.columns
        ]
        left_renames = {name: name + LEFT_SUFFIX for name in overlapping_cols}
        lookup = _rename_columns(
            lookup, {name: name + RIGHT_SUFFIX for name in overlapping_cols}
        )
        added_cols = list(lookup.columns)
        added_cols.remove(key)
        require_unique_names(
            lookup.sparkSession,
            [left_renames.get(name, name) for name in self.columns] + added_cols,
        )
        return replace(
            self,
            tables=(
                *(_rename_columns(table, left_renames) for table in self.tables),
                lookup,
            ),
            keys=(
                *(
                    left_renames.get(existing_key, existing_key)
                    for existing_key in self.keys
                ),
                key,
            ),
        )

    def _check_key(self, lookup: DataFrame, key: str, lookup_name: str) -> None:
        if key not in lookup.columns:
            raise MergeError(
                f"{lookup_name} has no key column {key!r}; it has {lookup.columns}"
            )
        if key not in self.columns:
            suffixed_keys = [
                key + suffix
                for suffix in (LEFT_SUFFIX, RIGHT_SUFFIX)
                if key + suffix in self.columns
            ]
            hint = (
                f"an earlier join renamed it to {suffixed_keys}"
                if suffixed_keys
                else f"they have {self.columns}"
            )
            raise MergeError(
                f"the tables before {lookup_name} have no key column {key!r}; {hint}"
            )
        source_df = self.tables[self.holder(key)]
        left_type, right_type = (
            _get_key_type_family(table.schema[key].dataType)
            for table in (source_df, lookup)
        )
        if left_type != right_type:
            raise MergeError(
                f"key {key!r} is {right_type} in {lookup_name} but {left_type} in the tables before it"
            )

    def rows(self) -> DataFrame:
        """Return the joined table.

        Each large lookup would reshuffle the whole fact table, with wider rows each time. If there are several
        and all depend on a single fact key, only that key's distinct values are joined through the chain,
        and the fact table is joined once to the result.
        """
        return self._attach(self.facts, self._look_up, "left")

    def counted_rows(self, required: Sequence[str]) -> DataFrame:
        """Return weighted joined rows with no nulls in the `required` columns, for non-additive metrics.

        Only join keys and required columns are kept from the lookups. Lookup rows are deduplicated on those
        columns and counted in `MERGED_ROWS`, so a heavily duplicated lookup key does not fan out
        the fact rows. Incomplete rows are dropped from each table before it is joined.
        """
        require_columns(self.columns, required)
        required_by_table = [
            [name for name in required if self.holder(name) == index]
            for index in range(len(self.tables))
        ]

        def join_lookups(frame: DataFrame) -> DataFrame:
            frame = with_sql_columns(frame, {MERGED_ROWS: "1L"})
            for step, (lookup, key, required_cols) in enumerate(
                zip(self.lookups, self.keys, required_by_table[1:])
            ):
                group_cols = [
                    name
                    for name in lookup.columns
                    if name in (*required_cols, *self.keys[step:])
                ]
                counts_df = summarize(
                    drop_incomplete_rows(lookup, required_cols),
                    group_cols,
                    [row_count(_ROWS_COL)],
                )
                joined_df = null_safe_join(
                    frame,
                    counts_df,
                    [key],
                    "inner" if required_cols else "left",
                    self.match_nulls,
                )
                frame = with_sql_columns(
                    joined_df,
                    {MERGED_ROWS: f"{MERGED_ROWS} * coalesce({_ROWS_COL}, 1)"},
                ).drop(_ROWS_COL)
            return frame

        return self._attach(
            drop_incomplete_rows(self.facts, required_by_table[0]),
            join_lookups,
            "inner",
        )

    def _attach(
        self, facts: DataFrame, join_lookups: Callable[[DataFrame], DataFrame], how: str
    ) -> DataFrame:
        fact_key_cols = [
            key for key in dict.fromkeys(self.keys) if key in facts.columns
        ]
        if (
            len(fact_key_cols) == 1
            and self.fact_keys is not None
            and is_large(self.fact_keys)
        ):
            keys_df = self.fact_keys.select(column(fact_key_cols[0]))
            salted_dfs = _add_salt(
                facts,
                join_lookups(keys_df.distinct()),
                fact_key_cols[0],
                detect_hot_keys(keys_df, fact_key_cols),
            )
            return null_safe_join(*salted_dfs, [*fact_key_cols, _SALT_COL], how).drop(
                _SALT_COL
            )
        if len(fact_key_cols) != 1 or not self._has_several_large_lookups():
            return join_lookups(facts)
        return null_safe_join(
            facts,
            join_lookups(facts.select(column(fact_key_cols[0])).distinct()),
            fact_key_cols,
            how,
        )

    def _has_several_large_lookups(self) -> bool:
        return (
            len(self.lookups) > 1
            and sum(
                estimated_bytes(lookup) >= LARGE_LOOKUP_BYTES for lookup in self.lookups
            )
            > 1
        )

    def _look_up(self, frame: DataFrame) -> DataFrame:
        for lookup, key in zip(self.lookups, self.keys):
            frame = null_safe_join(frame, lookup, [key], "left", self.match_nulls)
        return frame

    def holder(self, column_name: str) -> int:
        """Return the index of the first table in the chain that contains `column_name`."""
        return next(
            index
            for index, table in enumerate(self.tables)
            if column_name in table.columns
        )

    def parts(
        self, group_by: Sequence[str], measures: Sequence[Measure], measured: int = 0
    ) -> DataFrame:
        """Compute partial aggregates by any output columns, including null groups, without building the full join.

        The measures reference only the table at index `measured` (the fact table by default) and skip rows
        with no match in it. That table is pre-aggregated before its join, and after each join the partial
        aggregates are merged by the columns still needed. A hot key on either side is therefore reduced to a few
        rows before the join, and a duplicate or null lookup key fans out subtotals instead of sales rows.
        """
        require_columns(self.columns, group_by)

        def get_needed_cols(frame: DataFrame, step: int) -> list[str]:
            return [
                name
                for name in dict.fromkeys([*group_by, *self.keys[step:]])
                if name in frame.columns
            ]

        # Until the measured table is joined, each partial aggregate only tracks its joined row count.
        active_measures = [row_count(_ROWS_COL)] if measured else measures
        partials_df = summarize(
            self.facts, get_needed_cols(self.facts, 0), active_measures
        )
        for step, (lookup, key) in enumerate(zip(self.lookups, self.keys)):
            if step + 1 == measured:
                subtotals_df = summarize(
                    lookup, get_needed_cols(lookup, step), measures
                )
                active_measures = measures
                weighted_sums = {
                    m.name: f"{quoted(m.name)} * {_ROWS_COL}"
                    for m in measures
                    if m.merged_by == "sum"
                }
                joined_df = with_sql_columns(
                    null_safe_join(
                        partials_df, subtotals_df, [key], "left", self.match_nulls
                    ),
                    weighted_sums,
                )
            else:
                projected_df = lookup.selectExpr(
                    *map(quoted, get_needed_cols(lookup, step))
                )
                joined_df = null_safe_join(
                    partials_df, projected_df, [key], "left", self.match_nulls
                )
            partials_df = merge_partial_aggregates(
                joined_df, get_needed_cols(joined_df, step + 1), active_measures
            )
        return partials_df

    def product_parts(
        self, group_by: Sequence[str], first_col: str, second_col: str
    ) -> DataFrame:
        """Compute `parts` for the sum, count and maximum of `first_col * second_col`, possibly across tables.

        Each column is pre-aggregated in its own table, and the subtotals are multiplied after the join. Matching
        groups form a cross product, so their sums and counts multiply, and the maximum is a product of their
        minimum or maximum values. A key that is hot on both sides is thus reduced to a few rows before the join.
        """
        require_columns(self.columns, [*group_by, first_col, second_col])
        left_col, right_col = sorted((first_col, second_col), key=self.holder)
        measures = stats(f"{quoted(left_col)} * {quoted(right_col)}")
        right_index = self.holder(right_col)
        if self.holder(left_col) == right_index:
            return self.parts(group_by, measures, right_index)

        def get_needed_cols(columns: Sequence[str]) -> list[str]:
            return [
                name
                for name in dict.fromkeys([*group_by, *self.keys[right_index - 1 :]])
                if name in columns
            ]

        head_chain = replace(
            self, tables=self.tables[:right_index], keys=self.keys[: right_index - 1]
        )
        right_table = self.tables[right_index]
        left = head_chain.parts(
            get_needed_cols(head_chain.columns),
            _build_factor_measures("_left", left_col),
            self.holder(left_col),
        )
        right = summarize(
            right_table,
            get_needed_cols(right_table.columns),
            _build_factor_measures("_right", right_col),
        )
        max_candidates = ", ".join(
            f"_left_{a} * _right_{b}" for a, b in product(("min", "max"), repeat=2)
        )
        product_exprs = {
            "sum": "_left_sum * _right_sum",
            "count": "coalesce(_left_count * _right_count, 0)",
            "max": f"greatest({max_candidates})",
        }
        joined_df = with_sql_columns(
            null_safe_join(
                left, right, [self.keys[right_index - 1]], "left", self.match_nulls
            ),
            product_exprs,
        )
        tail_chain = replace(
            self,
            tables=(joined_df, *self.tables[right_index + 1 :]),
            keys=self.keys[right_index:],
        )
        return tail_chain.parts(group_by, to_merge_measures(measures))

    def totals(self, group_by: Sequence[str], measures: Sequence[Measure]) -> DataFrame:
        """Compute final aggregates over the joined table, excluding rows with a null grouping key."""
        return finalize_aggregates(
            drop_incomplete_rows(self.parts(group_by, measures), group_by), measures
        )


def left_join(
    left: DataFrame, right: DataFrame, key: str | None = None, match_nulls: bool = True
) -> DataFrame:
    """Left-join two tables with `MergeChain` semantics."""
    return MergeChain.of([left, right], [key], match_nulls=match_nulls).rows()


def chained_join(
    tables: Sequence[DataFrame],
    keys: Sequence[str | None] | None = None,
    match_nulls: bool = True,
    fact_keys: DataFrame | None = None,
) -> DataFrame:
    """Left-join any number of tables from left to right with `MergeChain` semantics."""
    return replace(
        MergeChain.of(tables, keys, match_nulls=match_nulls), fact_keys=fact_keys
    ).rows()
