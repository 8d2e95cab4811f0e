"""Exact top-k inner product search, with a ball tree per shard and k-th scores shared between shards.

Vectors are hash-partitioned by id into shards, and queries into blocks. Both have bounded size, and no
vector becomes a hot key. Each task searches one shard for one block. A block searches the shards in rounds,
carrying its queries' current k-th scores into the next round. Later shards use these thresholds to prune
from the root down and return only the few candidates that beat them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    isnan,
    row_number,
    transform,
    when,
)

from salesloom.llm.ball_tree import HIGHEST, LOWEST, BallTree, TopKResults
from salesloom.llm.frames import literal_table, choose_partition_count
from salesloom.llm.ragged import RaggedArray, concat_ranges
from salesloom.workspace import stage, stage_with_count

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)

# Each round replicates a query to at most this many shards, which bounds the shuffle size.
_MAX_STEPS_PER_ROUND = 64


def quantize(vector: Column | str, scale: int = 64) -> Column:
    """Return floor(`scale` * x) per component, or null if the vector is null or contains null, NaN or infinity."""
    is_finite = forall(
        vector,
        lambda x: x.isNotNull() & ~isnan(x) & (F.abs(x.cast("double")) != float("inf")),
    )
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def _stage_valid_vectors(frame: DataFrame) -> tuple[DataFrame, int]:
    vectors = frame.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<long>) AS vector"
    )
    vectors = vectors.where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return stage_with_count(
        vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )


def _to_padded_matrices(*tables: pa.Table) -> Iterator[np.ndarray]:
    arrays = [
        RaggedArray.of_lists(table["vector"].combine_chunks()) for table in tables
    ]
    for vectors in arrays:
        matrix = np.zeros(
            (len(vectors), max(array.sizes.max() for array in arrays)), np.int64
        )
        matrix[vectors.owners, concat_ranges(0, vectors.sizes)] = vectors.values
        yield matrix


def _search_shard(block: pa.Table, shard: pa.Table, k: int, leaf_size: int) -> pa.Table:
    if not len(block) or not len(shard):
        return _RESULT_SCHEMA.empty_table()
    queries, points = _to_padded_matrices(block, shard)
    query_ids = block["query_id"].to_numpy()
    kth_scores = block["score"].fill_null(LOWEST).to_numpy()
    kth_ids = block["vec_id"].fill_null(HIGHEST).to_numpy()
    top_k = TopKResults(kth_scores, kth_ids, k)
    BallTree(shard["vec_id"].to_numpy(), points, leaf_size).search(
        query_ids, queries, top_k
    )
    is_new = (top_k.scores != kth_scores[:, None]) | (top_k.ids != kth_ids[:, None])
    return pa.table(
        [
            np.repeat(query_ids, is_new.sum(axis=1)),
            top_k.ids[is_new],
            top_k.scores[is_new],
        ],
        schema=_RESULT_SCHEMA,
    )


def _plan_search_rounds(num_shards: int) -> Iterator[tuple[int, int]]:
    """Yield each round's first and last step. At step s, block b searches shard b + s, which staggers the blocks."""
    first, num_steps = 0, 1
    while first < num_shards:
        yield first, min(first + num_steps, num_shards) - 1
        first = first + num_steps
        num_steps = min(8 * num_steps, _MAX_STEPS_PER_ROUND)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    rows_per_shard: int = 16_384,
    leaf_size: int = 128,
) -> DataFrame:
    """Return up to `k` `vectors` with the highest inner product for each query.

    Both inputs have `vec_id` and an integer array `vector`; see `quantize`. Returns `query_id`, a 1-based `rank`,
    `vec_id` and `score`. Ties go to the smaller id, and a query never matches its own id.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the minimum
    vector. Shorter vectors are zero-padded, scores are clamped to 64 bits, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    (queries, query_count), (vectors, vector_count) = _stage_valid_vectors(
        queries
    ), _stage_valid_vectors(vectors)
    num_blocks, num_shards = (
        choose_partition_count(spark, n, 8 * leaf_size, rows_per_shard)
        for n in (query_count, vector_count)
    )
    queries = queries.selectExpr(
        "vec_id AS query_id",
        "vector",
        f"int(pmod(xxhash64(vec_id), {num_blocks})) AS block",
    )
    vectors = vectors.selectExpr(
        "*", f"int(pmod(xxhash64(vec_id), {num_shards})) AS shard"
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, leaf_size)

    top_k = literal_table(spark, [], "query_id long, rank int, vec_id long, score long")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    for first, last in _plan_search_rounds(num_shards):
        target_shards = f"transform(sequence({first}, {last}), step -> pmod(block + step, {num_shards}))"
        target_blocks = f"filter(sequence(0, {num_blocks - 1}), b -> pmod(shard - b, {num_shards}) BETWEEN {first} AND {last})"
        query_groups = queries.join(
            top_k.where(col("rank") == k).drop("rank"), "query_id", "left"
        )
        query_groups = query_groups.selectExpr(
            "*", f"explode({target_shards}) AS shard"
        ).groupBy("block", "shard")
        vector_groups = vectors.selectExpr(
            "*", f"explode({target_blocks}) AS block"
        ).groupBy("block", "shard")
        candidates = query_groups.cogroup(vector_groups).applyInArrow(
            search, "query_id long, vec_id long, score long"
        )
        ranked = candidates.unionByName(top_k.drop("rank")).select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        top_k = stage(ranked.where(col("rank") <= k))
    return top_k
