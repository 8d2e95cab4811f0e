"""Verify candidate pairs against their full shingle sets, in tiles of bounded size.

Each node belongs to one block of its `home` group. A tile is a pair of blocks and contains the nodes that
share a bucket across the two. Each node pair is therefore compared in exactly one tile, however many
buckets it shares, and each shingle set is shuffled once per paired block rather than once per candidate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, least, lit, pmod, xxhash64

from salesloom.llm.ragged import RaggedArray, sizes_to_offsets, to_record_batches
from salesloom.operators.joins import null_safe_join
from salesloom.workspace import stage

_BLOCK_NODES = 1024
_MATRIX_CELLS = 1 << 22
_LINK_COUNT_SCHEMA = pa.schema(
    {"node": pa.int64(), "links": pa.int64(), "root": pa.int64()}
)


def _count_shared_shingles(
    shingle_sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of `left` and `right` rows by multiplying incidence matrices."""
    _, shingle_ids, frequencies = np.unique(
        shingle_sets.values, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    rows = shingle_sets.owners[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    num_shared = int(is_shared.sum())
    step = _MATRIX_CELLS // len(shingle_sets)
    for start in range(0, num_shared, step):
        in_chunk = (columns >= start) & (columns < start + step)
        incidence = np.zeros(
            (len(shingle_sets), min(step, num_shared - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest index in each node's connected component, given edges between `src` and `dst`."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _count_tile_links(
    rows: Sequence[tuple], bar: Fraction
) -> Iterator[tuple[int, int, int]]:
    """Return (node, links, root) for each linked node in a tile. `rows` must be sorted by node."""
    first_block, second_block, block, nodes, copies = np.array(
        [row[:-1] for row in rows]
    ).T
    sizes = np.array([len(row[-1]) for row in rows])
    shingle_sets = RaggedArray(
        np.concatenate([row[-1] for row in rows]), sizes_to_offsets(sizes)
    )
    left = np.flatnonzero(block == first_block)
    right = np.flatnonzero(block == second_block)

    overlaps = _count_shared_shingles(shingle_sets, left, right)
    is_similar = (
        overlaps * bar.denominator
        >= (sizes[left, None] + sizes[right] - overlaps) * bar.numerator
    )
    src, dst = np.nonzero(
        np.triu(is_similar, 1) if first_block[0] == second_block[0] else is_similar
    )
    src, dst = left[src], right[dst]

    links = (
        np.bincount(src, copies[dst], len(rows))
        + np.bincount(dst, copies[src], len(rows))
    ).astype(np.int64)
    has_links = links > 0
    return zip(
        nodes[has_links].tolist(),
        links[has_links].tolist(),
        nodes[_find_component_roots(len(rows), src, dst)[has_links]].tolist(),
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], bar: Fraction
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(
            *(column.to_pylist() for column in batch.columns[:-1]),
            RaggedArray.of_lists(batch["shingles"]),
        )
    )
    link_counts = (
        result
        for _, tile in groupby(rows, itemgetter(0, 1))
        for result in _count_tile_links(list(tile), bar)
    )
    return to_record_batches(link_counts, _LINK_COUNT_SCHEMA)


def _place(nodes: DataFrame, block_shingles: int) -> DataFrame:
    """Salt each `home` group into blocks of about `block_shingles` shingles and up to about `_BLOCK_NODES` nodes."""
    load = least(
        greatest(col("size") / block_shingles, lit(1 / _BLOCK_NODES)), lit(1.0)
    )
    group_stats = nodes.groupBy("home").agg(
        ceil(F.sum(load.cast("decimal(10, 9)"))).cast("long").alias("blocks"),
        F.sum("copies").alias("home_copies"),
        F.min("node").alias("root"),
    )
    block = xxhash64("home", pmod(xxhash64("node"), "blocks"))
    return null_safe_join(nodes, group_stats, ["home"]).withColumn("block", block)


def _assign_tiles(members: DataFrame, node_blocks: DataFrame) -> DataFrame:
    """Assign each node to every tile that needs it, skipping block pairs within the same clique."""
    entries = stage(
        members.join(node_blocks, "node").select(
            "bucket", "node", "home", "clique", "block"
        )
    )
    bucket_blocks = entries.selectExpr(
        "bucket", "home AS other_home", "block AS other"
    ).distinct()
    bucket_groups = bucket_blocks.select("bucket", "other_home").distinct()
    candidates = null_safe_join(entries, bucket_groups, ["bucket"]).where(
        "NOT clique OR home != other_home"
    )
    assignments = null_safe_join(candidates, bucket_blocks, ["bucket", "other_home"])
    return assignments.selectExpr(
        "least(block, other) AS first",
        "greatest(block, other) AS second",
        "block",
        "node",
    )


def count_links(
    members: DataFrame,
    nodes: DataFrame,
    shingle_sets: DataFrame,
    bar: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Return `node`, `links` and `root` rows for pairs whose Jaccard similarity is at least the threshold `bar`.

    Summing a node's `links` gives the total `copies` of all nodes it is linked to. The edges from `node` to
    `root` form the same connected components as the full similarity graph.
    """
    node_blocks = stage(
        _place(nodes.select("node", "copies", "size", "home", "clique"), block_shingles)
    )
    tile_rows = (
        _assign_tiles(members, node_blocks).distinct().join(shingle_sets, "node")
    )
    ordered = tile_rows.repartition("first", "second").sortWithinPartitions(
        "first", "second", "node"
    )
    verified = ordered.select(
        "first", "second", "block", "node", "copies", "shingles"
    ).mapInArrow(partial(_verify_tiles, bar=bar), "node long, links long, root long")
    return verified.union(
        node_blocks.where("clique").selectExpr(
            "node", "home_copies - copies AS links", "root"
        )
    )
