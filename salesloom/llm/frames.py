"""DataFrame helpers that let operators work on narrow rows and avoid shuffling document text."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    translate,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from salesloom.operators.joins import null_safe_join
from salesloom.workspace import broadcast_if_small, stage_with_count

# Composite key that distinguishes rows even when an id is null or duplicated.
ROW_KEY = ("doc_id", "text_hash")

_SAMPLES_PER_RANGE = 64

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def in_small_batches(operator: Callable) -> Callable:
    """Limit the Arrow batch size while `operator` runs, unless the session already configures one.

    Several copies of each batch are held off-heap, which adds up to hundreds of MB at Spark's 64 MB default.
    """

    @wraps(operator)
    def wrapper(docs: DataFrame, *args, **kwargs):
        conf = docs.sparkSession.conf
        if conf.get(_BATCH_SETTING, None) is not None:
            return operator(docs, *args, **kwargs)
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
        try:
            return operator(docs, *args, **kwargs)
        finally:
            conf.unset(_BATCH_SETTING)

    return wrapper


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literal rows. Unlike `createDataFrame`, reading it starts no Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(row_type)))
    )


def pack_rows(frame: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a `row` struct and add `columns`, so working columns cannot collide with the caller's."""
    return frame.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unpack_rows(frame: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand the `row` struct and append `extra_cols`, which replace any fields of the same name."""
    row_cols = [
        name
        for name in frame.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return frame.select(
        *(col("row")[name].alias(name) for name in row_cols), *extra_cols
    )


def _row_key() -> dict[str, Column]:
    return {
        "doc_id": col("doc_id").cast("long"),
        "text_hash": xxhash64(col("text").cast("string")),
    }


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text_hash` and `text`. Null text becomes empty, and invalid UTF-8 becomes U+FFFD."""
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    return docs.select(
        *(value.alias(name) for name, value in _row_key().items()), text.alias("text")
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `docs` with `rejected` on `doc_id` and `text_hash`, preserving all columns."""
    keys = broadcast_if_small(*stage_with_count(rejected.select(*ROW_KEY)))
    return unpack_rows(
        null_safe_join(pack_rows(docs, **_row_key()), keys, ROW_KEY, "left_anti")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def deterministic_uniform(salt: str, seed: int, *keys: Column | str) -> Column:
    """Hash `keys` to a uniform pseudorandom value in (0, 1) that is stable across retries."""
    return (shiftrightunsigned(xxhash64(lit(salt), lit(seed), *keys), 12) + 0.5) / 2**52


def compute_range_boundaries(
    frame: DataFrame, key: str, num_rows: int, num_ranges: int
) -> list:
    """Return sorted `key` values that split about `num_rows` rows into at most `num_ranges` similarly sized ranges."""
    sampled = frame.where(
        deterministic_uniform("cut", 0, key)
        < _SAMPLES_PER_RANGE * num_ranges / max(num_rows, 1)
    )
    sample = sorted(
        row[key] for row in sampled.select(key).dropna().distinct().collect()
    )
    return sorted(
        {sample[len(sample) * i // num_ranges] for i in range(1, num_ranges) if sample}
    )


def choose_partition_count(
    spark: SparkSession, num_rows: int, min_rows: int, largest: int
) -> int:
    """Choose a partition count with at most `largest` rows each, and one per core as long as each gets `min_rows`."""
    return max(
        1,
        -(-num_rows // largest),
        min(spark.sparkContext.defaultParallelism, num_rows // min_rows),
    )
