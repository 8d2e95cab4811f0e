"""Match URLs against allow and block rules using a sort-merge range join that broadcasts neither side.

With its host reversed, the rule `example.com/en/` becomes the key `com.example#/en/`. It matches the URLs
whose keys have that prefix, which form one interval of the sorted keys. Since a rule also matches
subdomains, a URL has one key per host suffix. Rules and URLs are range-partitioned and sorted together,
and a single sweep per partition maintains a stack of open intervals, with the innermost on top.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    concat,
    explode,
    expr,
    length,
    lit,
    make_valid_utf8,
    max_by,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
)

from salesloom.errors import ColumnError
from salesloom.llm.frames import (
    ascii_lower,
    pack_rows,
    compute_range_boundaries,
    choose_partition_count,
    unpack_rows,
)
from salesloom.llm.ragged import to_record_batches
from salesloom.workspace import stage, stage_with_count

VERDICTS = ("allow", "block")

_RULE_MATCH_SCHEMA = pa.schema(
    {
        name: pa.string()
        for name in ("host", "head", "rule_host", "rule_path", "verdict")
    }
)


def _build_prefix_key(host: Column, path: Column, num_labels: Column) -> Column:
    """Join the last `num_labels` host labels, reversed, to the path with `#`, which no URL host or path contains."""
    return concat(
        array_join(F.slice(reverse(split(host, r"\.")), 1, num_labels), "."),
        lit("#"),
        path,
    )


def _label_count(host: Column) -> Column:
    return size(split(host, r"\."))


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    normalized = rules.select(
        ascii_lower(col("host")).alias("host"), "path", "verdict"
    ).fillna({"path": ""})
    valid_rules = normalized.dropna().where("NOT contains(concat(host, path), '#')")
    deduplicated = valid_rules.groupBy("host", "path").agg(
        F.max("verdict").alias("verdict"),
        bool_and(col("verdict").isin(*VERDICTS)).alias("known"),
    )
    num_labels = _label_count(col("host"))
    return deduplicated.withColumns(
        {
            "labels": num_labels,
            "key": _build_prefix_key(col("host"), col("path"), num_labels),
        }
    )


def _build_lookup_keys(urls: DataFrame, label_counts: Sequence[int]) -> DataFrame:
    """Build the lookup keys for each distinct URL. Appending the host makes them unique, which avoids hot keys."""
    host, path_prefix = col("host"), col("head")
    suffix_lengths = F.filter(
        lit(list(label_counts)).cast("array<int>"), lambda n: n <= _label_count(host)
    )
    keys = transform(
        suffix_lengths,
        lambda n: concat(_build_prefix_key(host, path_prefix, n), lit("#"), host),
    )
    return (
        urls.select("host", "head")
        .distinct()
        .select(explode(keys).alias("key"), "host", path_prefix.alias("path"))
    )


def _assign_range_partitions(
    batches: Iterator[pa.RecordBatch], cuts: list[bytes]
) -> Iterator[pa.RecordBatch]:
    """Add each row's first and last partition. A rule's upper bound is its key plus a byte never used in UTF-8."""
    for batch in batches:
        keys, rule_mask = (
            batch["key"].to_pylist(),
            batch["verdict"].is_valid().to_pylist(),
        )
        first = [bisect_right(cuts, key) for key in keys]
        last = [
            bisect_right(cuts, key + b"\xff") if is_rule else start
            for key, is_rule, start in zip(keys, rule_mask, first)
        ]
        yield batch.append_column("first", pa.array(first)).append_column(
            "last", pa.array(last)
        )


def _iter_longest_prefix_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    rule_stack = []
    for batch in batches:
        for key, host, path, verdict in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            while rule_stack and not key.startswith(rule_stack[-1][0]):
                rule_stack.pop()
            if verdict is not None:
                rule_stack.append((key, host, path, verdict))
            elif rule_stack:
                yield host, path, *rule_stack[-1][1:]


def _match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return to_record_batches(_iter_longest_prefix_matches(batches), _RULE_MATCH_SCHEMA)


def _find_longest_matching_rules(
    lookup_keys: DataFrame, intervals: DataFrame, range_rows: int
) -> DataFrame:
    combined = lookup_keys.unionByName(intervals, allowMissingColumns=True)
    combined, row_count = stage_with_count(
        combined.selectExpr("binary(key) AS key", "host", "path", "verdict")
    )
    cuts = compute_range_boundaries(
        combined,
        "key",
        row_count,
        choose_partition_count(combined.sparkSession, row_count, 10_000, range_rows),
    )
    assigned = combined.mapInArrow(
        partial(_assign_range_partitions, cuts=cuts),
        f"{combined.schema.toDDL()}, first long, last long",
    )
    replicated = assigned.withColumn(
        "range", expr("explode(sequence(int(first), int(last)))")
    )
    partitioned = (
        replicated.repartitionById(len(cuts) + 1, "range")
        .sortWithinPartitions("key")
        .select(combined.columns)
    )
    matches = partitioned.mapInArrow(
        _match_partition,
        ", ".join(f"{name} string" for name in _RULE_MATCH_SCHEMA.names),
    )

    rule = concat("rule_host", "rule_path")
    longest_match = max_by(
        struct(rule.alias("rule"), "verdict"), struct(length(rule), length("rule_host"))
    )
    return (
        matches.groupBy("host", "head")
        .agg(longest_match.alias("longest"))
        .select("host", "head", "longest.*")
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    bare_hosts: bool = False,
    range_rows: int = 1_000_000,
) -> DataFrame:
    """Return `pages` with the `host` and `path` parsed from `url`, plus the matching `rule` and its `verdict`.

    `rules` has `host`, `path` and a `verdict` of allow or block. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest rule takes precedence, then the longer host, then
    block over allow. If no rule matches, `rule` is null and the verdict is `default`.

    The host runs from the first `://` to `/`, `?`, `#` or the end, with ASCII letters lowercased; `bare_hosts`
    also strips the user info, port and trailing dot. The path continues to `?`, `#` or the end. Both are empty
    if the URL is null or has no `://`. A null rule path is treated as empty, and rules with a null host or verdict
    are ignored. Duplicate pages are preserved, and input columns with the same names as the new ones are replaced.
    """
    intervals = stage(_build_rule_intervals(rules))
    summary = intervals.selectExpr(
        "collect_set(labels)", "coalesce(max(length(path)), 0)", "count_if(NOT known)"
    )
    label_counts, max_path_length, invalid_count = summary.first()
    if invalid_count or default not in VERDICTS:
        raise ColumnError(f"a verdict must be one of {VERDICTS}")

    url = make_valid_utf8(coalesce(col("url").cast("string"), lit("")))
    host, path = ascii_lower(regexp_extract(url, "://([^/?#]*)", 1)), regexp_extract(
        url, "://[^/?#]*([^?#]*)", 1
    )
    if bare_hosts:
        host = regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")
    # Characters beyond the longest rule path cannot affect a match, so URLs sharing that prefix are evaluated once.
    urls = pack_rows(pages, host=host, path=path).withColumn(
        "head", substring("path", 1, max_path_length)
    )

    matches = stage(
        _find_longest_matching_rules(
            _build_lookup_keys(urls, sorted(label_counts)), intervals, range_rows
        )
    )
    with_verdicts = urls.join(matches, ["host", "head"], "left").fillna(
        {"verdict": default}
    )
    return unpack_rows(with_verdicts, "host", "path", "rule", "verdict")
