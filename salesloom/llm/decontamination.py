"""Benchmark contamination detection using size-partitioned MinHash containment search.

A short item has a very low Jaccard similarity with a long document that contains it. Documents are
therefore partitioned by size, and the containment threshold is converted to a collision probability per
partition, as in Zhu et al., "LSH Ensemble" (2016): if a set of at most u shingles contains n of an item's
q shingles, their MinHashes collide with probability at least n / (q + u - 1). Each partition uses enough
MinHashes to reach the target recall at that probability.

Documents that exceed the largest partition are split into equal segments that fit. The bound holds
however the item is distributed across segments, so runtime is linear in document length and nothing is
truncated. Candidates are verified on the exact shingle overlap between the item and the full document.

Documents containing the same benchmark shingles are grouped into one *case*, which is searched and
verified once. A leaked page is thus joined to the items once, regardless of how many duplicates it has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    explode,
    expr,
    md5,
    min_by,
    struct,
    to_json,
    unhex,
)

from salesloom.llm.frames import (
    ROW_KEY,
    in_small_batches,
    select_keyed_texts,
    exclude_documents,
)
from salesloom.llm.hashing import permutation_multipliers, shingle_sets, trials_needed
from salesloom.llm.key_filter import build_bloom_filter, probe_bloom_filter
from salesloom.llm.ragged import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    iter_text_chunks,
)
from salesloom.operators.joins import null_safe_join
from salesloom.workspace import broadcast_if_small, stage, stage_with_count

_NUM_SIZE_PARTITIONS = 8

# Upper bound of the largest partition, as a multiple of the smallest overlap required for a match.
_SIZE_RATIO = 16

# Shingles found in more items than this are template boilerplate, excluded from signatures where possible.
_TEMPLATE_ITEMS = 16


def _shingle_items(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        shingles = shingle_sets(chunk["text"], width).to_arrow()
        yield pa.record_batch(
            {
                "item_id": chunk["doc_id"],
                "item_hash": chunk["text_hash"],
                "shingles": shingles,
            }
        )


def _prepare_benchmark_items(
    benchmark: DataFrame, width: int, bar: Fraction
) -> DataFrame:
    """Return each item's `shingles`, its signature subset (`signed`), and the minimum overlap for each.

    A document containing n of an item's shingles still contains at least n - d after d are excluded.
    Excluding template shingles stops a document that only quotes the template from colliding with every
    item built from it.
    """
    texts = select_keyed_texts(
        benchmark.select(col("item_id").alias("doc_id"), "text")
    ).distinct()
    schema = "item_id long, item_hash long, shingles array<long>"
    item_shingles = stage(
        texts.mapInArrow(partial(_shingle_items, width=width), schema)
    )
    item_shingles = item_shingles.select(
        "item_id", "item_hash", explode("shingles").alias("shingle")
    )
    common = (
        item_shingles.groupBy("shingle")
        .agg(count("*").alias("uses"))
        .where(col("uses") > _TEMPLATE_ITEMS)
    )
    grouped = null_safe_join(item_shingles, common, ["shingle"], "left").groupBy(
        "item_id", "item_hash"
    )
    items = grouped.agg(
        expr("sort_array(collect_list(struct(uses, shingle))).shingle").alias(
            "shingles"
        ),
        expr(
            f"(count(*) * {bar.numerator} + {bar.denominator - 1}) DIV {bar.denominator}"
        ).alias("needed"),
        count("uses").alias("common"),
    )
    num_excluded = "int(least(common, needed * 7 DIV 8))"
    return items.selectExpr(
        "item_id",
        "item_hash",
        "shingles",
        "needed",
        f"slice(shingles, 1, size(shingles) - {num_excluded}) AS signed",
        f"needed - {num_excluded} AS signed_needed",
    )


def plan_partitions(
    max_size_by_overlap: Mapping[int, int], recall: float
) -> dict[int, int]:
    """Map each partition's upper size bound to the number of MinHashes it needs.

    `max_size_by_overlap` maps each minimum shingle overlap to the size of the largest item that requires it.
    """
    max_bound = _SIZE_RATIO * min(max_size_by_overlap, default=1)
    bounds = [
        math.ceil(max_bound * i / _NUM_SIZE_PARTITIONS)
        for i in range(1, _NUM_SIZE_PARTITIONS + 1)
    ]
    collision_probs = (
        min(
            (
                overlap / (size + bound - 1)
                for overlap, size in max_size_by_overlap.items()
            ),
            default=1,
        )
        for bound in bounds
    )
    return {
        bound: trials_needed(prob, recall)
        for bound, prob in zip(bounds, collision_probs)
    }


def _compute_item_signatures(
    batches: Iterator[pa.RecordBatch], largest: int, recall: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signatures = []
        for shingles, min_overlap in zip(
            RaggedArray.of_lists(batch["signed"]), batch["signed_needed"].to_pylist()
        ):
            multipliers = permutation_multipliers(
                trials_needed(min_overlap / (len(shingles) + largest - 1), recall)
            )
            signatures.append(
                np.outer(multipliers, shingles.view(np.uint64))
                .min(axis=1)
                .view(np.int64)
            )
        minhashes = pa.array(signatures, pa.list_(pa.int64()))
        yield batch.select(["item_id", "item_hash"]).append_column(
            "minhashes", minhashes
        )


def _segment_minhashes(
    sets: RaggedArray, partitions: Mapping[int, int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and a (permutation, segment) MinHash matrix for each batch of segments in a partition."""
    bounds = np.array(list(partitions))
    counts = -(-sets.sizes // bounds[-1])
    rows = np.repeat(np.arange(len(sets)), counts)
    segment_idx = concat_ranges(0, counts)
    starts, ends = (
        sets.offsets[rows] + sets.sizes[rows] * edge // counts[rows]
        for edge in (segment_idx, segment_idx + 1)
    )
    segment_bounds = bounds[
        np.searchsorted(bounds, -(-sets.sizes[rows] // counts[rows]))
    ]

    for bound, num_hashes in partitions.items():
        segments = np.flatnonzero(segment_bounds == bound)
        batch_size = max(1, (1 << 16) // bound)
        for offset in range(0, len(segments), batch_size):
            batch = segments[offset : offset + batch_size]
            padded = sets.values[
                np.minimum(starts[batch] + np.arange(bound)[:, None], ends[batch] - 1)
            ]
            yield rows[batch], np.stack(
                [
                    (padded * multiplier).min(axis=0)
                    for multiplier in permutation_multipliers(num_hashes)
                ]
            )


def _find_candidate_documents(
    batches: Iterator[pa.RecordBatch],
    width: int,
    partitions: Mapping[int, int],
    known: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Yield documents with a MinHash hit in the Bloom filter `known`, with the MinHashes and shingles that pass it."""
    for chunk in iter_text_chunks(batches, 1 << 20):
        sets = shingle_sets(chunk["text"], width)
        hits = [np.empty((0, 2), np.int64)]
        for rows, minhashes in _segment_minhashes(sets, partitions):
            hit_indices = probe_bloom_filter(known.value, minhashes.ravel())
            hits.append(
                np.column_stack(
                    (
                        rows[hit_indices % len(rows)],
                        minhashes.ravel()[hit_indices].view(np.int64),
                    )
                )
            )
        hit_rows, keys = np.unique(np.concatenate(hits), axis=0).T
        candidate_rows, counts = np.unique(hit_rows, return_counts=True)

        shingles = sets.take(candidate_rows)
        hit_indices = probe_bloom_filter(known.value, shingles.values)
        hit_shingles = RaggedArray(
            shingles.values[hit_indices], np.searchsorted(hit_indices, shingles.offsets)
        )
        yield (
            chunk.select(list(ROW_KEY))
            .take(candidate_rows)
            .append_column(
                "minhashes", RaggedArray(keys, sizes_to_offsets(counts)).to_arrow()
            )
            .append_column("held", hit_shingles.to_arrow())
        )


def _deduplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Return one row per case, with its `held` shingles and the `minhashes` of a deterministically chosen document."""
    representative = min_by(struct("minhashes", "held"), "text_hash").alias("first")
    return (
        candidates.groupBy("case_id").agg(representative).select("case_id", "first.*")
    )


def _find_verified_matches(
    cases: DataFrame, items: DataFrame, item_keys: DataFrame
) -> DataFrame:
    """Return the (case, item) pairs that collide on a MinHash and meet the minimum shingle overlap."""
    collisions = cases.select("case_id", explode("minhashes").alias("key")).join(
        item_keys, "key"
    )
    candidates = null_safe_join(
        collisions.drop("key").distinct(), cases.drop("minhashes"), ["case_id"]
    )
    pairs = null_safe_join(candidates, items, ["item_id", "item_hash"])
    scored = pairs.withColumn(
        "shared_shingles", F.size(array_intersect("shingles", "held")).cast("long")
    )
    return scored.where("shared_shingles >= needed").selectExpr(
        "case_id",
        "item_id",
        "shared_shingles",
        "shared_shingles / size(shingles) AS containment",
    )


@in_small_batches
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.999999,
    filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Find documents that contain at least `threshold` of a `benchmark` item's `width`-word shingles.

    Returns `doc_id`, `text_hash`, `item_id`, `shared_shingles` and `containment` for each matching pair.
    There are no false positives, and each true match is found with probability at least `recall`. The
    corpus is scanned once and its text is not shuffled. A Bloom filter of at most `filter_bytes` is
    broadcast to every task. Its size does not affect the result; allow about 300 bytes per item to keep
    the shuffle small.

    Matching ignores case and punctuation. An item shorter than `width` words only matches a document of
    exactly those words. Null texts and texts without words never match. Duplicate rows count once, rows
    with a null or non-unique id are each evaluated on their own text, and other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    items = stage(
        _prepare_benchmark_items(
            benchmark, width, Fraction(threshold).limit_denominator(10_000)
        )
    )
    max_size_by_overlap = dict(
        items.groupBy("signed_needed").agg(F.max(F.size("signed"))).collect()
    )
    partitions = plan_partitions(max_size_by_overlap, recall)
    signatures = stage(
        items.drop("shingles").mapInArrow(
            partial(_compute_item_signatures, largest=max(partitions), recall=recall),
            "item_id long, item_hash long, minhashes array<long>",
        )
    )

    item_keys = signatures.select(
        "item_id", "item_hash", explode("minhashes").alias("key")
    )
    keys = item_keys.select("key").union(items.select(explode("shingles")))
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        build_bloom_filter(keys, keys.count(), filter_bytes)
    )
    probed = select_keyed_texts(docs).mapInArrow(
        partial(
            _find_candidate_documents,
            width=width,
            partitions=partitions,
            known=bloom_filter,
        ),
        "doc_id long, text_hash long, minhashes array<long>, held array<long>",
    )
    candidates = stage(probed.withColumn("case_id", unhex(md5(to_json("held")))))
    matches = broadcast_if_small(
        *stage_with_count(
            _find_verified_matches(
                stage(_deduplicate_candidates(candidates)), items, item_keys
            )
        )
    )
    return null_safe_join(
        candidates.select(*ROW_KEY, "case_id").distinct(), matches, ["case_id"]
    ).drop("case_id")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all columns."""
    return exclude_documents(docs, find_contamination(docs, benchmark, **kwargs))
