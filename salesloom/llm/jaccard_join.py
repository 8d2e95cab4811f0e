"""Self-join of documents on the Jaccard similarity of their word shingles, using MinHash LSH banding.

1. Documents with identical shingle sets are deduplicated into one *node*, so duplicates add no more work.
2. Nodes are shuffled on their band hashes. Nodes that share no bucket are pruned; text is re-read only
   for the remaining candidates, to build their full shingle sets.
3. Skewed buckets are split without losing any pairs (`crowds`).
4. Nodes that share a bucket are verified on their full sets, in tiles of bounded size (`tiles`).

Pairs are never emitted. Each tile reports a link count and one connected node per node, and the
near-duplicate classes are computed from those edges as connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    max_by,
    min_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from salesloom.llm import crowds, tiles
from salesloom.llm.frames import (
    pack_rows,
    in_small_batches,
    select_keyed_texts,
    unpack_rows,
)
from salesloom.llm.hashing import (
    mix,
    permutation_multipliers,
    shingle_sets,
    trials_needed,
)
from salesloom.llm.ragged import RaggedArray, sizes_to_offsets, iter_text_chunks
from salesloom.operators.graphs import connected_components
from salesloom.operators.joins import null_safe_join
from salesloom.workspace import broadcast_if_small, stage, stage_with_count


class Banding(NamedTuple):
    """LSH parameters. Two sets are candidates if all `rows` MinHashes match in at least one of the `bands`."""

    bands: int
    rows: int


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Return the most selective banding within `max_hashes` that achieves `recall` for pairs at `threshold`."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    rows = 0
    while (rows + 1) * trials_needed(threshold ** (rows + 1), recall) <= max_hashes:
        rows += 1
    if not rows:
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at similarity {threshold}"
        )
    return Banding(trials_needed(threshold**rows, recall), rows)


def _compute_band_hashes(sets: RaggedArray, banding: Banding) -> RaggedArray:
    non_empty = sets.sizes > 0
    values = sets.values.astype(np.uint32)
    starts = sets.offsets[:-1][non_empty]
    multipliers = permutation_multipliers(banding.bands * banding.rows)
    minhashes = np.stack(
        [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers.astype(np.uint32)
        ],
        axis=1,
    )
    band_hashes = mix(minhashes + multipliers).reshape(-1, banding.rows).sum(axis=1)
    return RaggedArray(band_hashes, sizes_to_offsets(non_empty * banding.bands))


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], width: int, banding: Banding
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        sets = shingle_sets(chunk["text"], width)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "high": sets.sums().view(np.int64),
                "low": RaggedArray(mix(sets.values), sets.offsets)
                .sums()
                .view(np.int64),
                "size": sets.sizes,
                "bands": _compute_band_hashes(sets, banding).to_arrow(),
            }
        )


def _shingle_documents(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        sets = shingle_sets(chunk["text"], width)
        batch = pa.record_batch(
            {
                "node": chunk["node"],
                "copies": chunk["copies"],
                "shingles": sets.to_arrow(),
            }
        )
        yield batch.filter(sets.sums().view(np.int64) == chunk["high"].to_numpy())


def _build_document_signatures(
    texts: DataFrame, width: int, banding: Banding
) -> DataFrame:
    """Return one row per id with its shingle set's 128-bit fingerprint (`high`, `low`), size and band hashes."""
    schema = "doc_id long, high long, low long, size long, bands array<long>"
    signatures = texts.mapInArrow(
        partial(_compute_signatures, width=width, banding=banding), schema
    )
    representative = min_by(struct("high", "low", "size", "bands"), "high").alias(
        "chosen"
    )
    return (
        signatures.groupBy("doc_id")
        .agg(representative, count("*").alias("n_rows"))
        .select("doc_id", "n_rows", "chosen.*")
    )


def _build_node_shingle_sets(
    texts: DataFrame, nodes: DataFrame, width: int
) -> DataFrame:
    node_texts = texts.withColumnRenamed("doc_id", "node").join(
        nodes.select("node", "high", "copies"), "node"
    )
    sets = node_texts.mapInArrow(
        partial(_shingle_documents, width=width),
        "node long, copies long, shingles array<long>",
    )
    return sets.dropDuplicates(["node"])


@in_small_batches
def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.99999,
    max_hashes: int = 256,
    crowd_size: int = 256,
    block_shingles: int = 1 << 18,
) -> DataFrame:
    """Link the documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Returns one row per `doc_id`: `class_id`, the smallest id in its connected component; `n_links`,
    the number of other documents it is linked to; and `n_rows`, the number of input rows with that id.
    There are no false positives. A pair exactly at the threshold is found with probability `recall`, and
    more similar pairs with higher probability. `crowd_size` and `block_shingles` only affect performance.

    Matching ignores case and punctuation, and a text shorter than `width` words is a single shingle.
    Null texts and texts without words are duplicates of each other only. Rows that share an id are
    treated as one document, represented by one deterministically chosen text. Rows with a null id are
    dropped, and other columns are ignored.
    """
    banding = choose_banding(threshold, recall, max_hashes)
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = (
        select_keyed_texts(docs).where("doc_id IS NOT NULL").select("doc_id", "text")
    )

    signatures = stage(_build_document_signatures(texts, width, banding))
    nodes = stage(
        signatures.groupBy("high", "low").agg(
            F.min("doc_id").alias("node"),
            count("*").alias("copies"),
            first("size").alias("size"),
            first("bands").alias("bands"),
        )
    )
    members = crowds.find_shared_buckets(
        nodes.select("node", explode("bands").alias("bucket"))
    )
    candidates, num_candidates = stage_with_count(
        nodes.drop("bands").join(members.select("node").distinct(), "node")
    )
    sets = stage(
        _build_node_shingle_sets(
            texts, broadcast_if_small(candidates, num_candidates), width
        )
    )

    members, node_groups = crowds.split_and_group(
        members, sets, min_similarity, crowd_size
    )
    tile_counts = stage(
        tiles.count_links(
            members,
            candidates.join(node_groups, "node"),
            sets,
            min_similarity,
            block_shingles,
        )
    )

    link_counts = tile_counts.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(tile_counts.selectExpr("node AS a", "root AS b"))
    linked = (
        nodes.drop("bands")
        .join(link_counts, "node", "left")
        .join(components, "node", "left")
    )
    return null_safe_join(
        signatures.drop("bands", "size"), linked, ["high", "low"]
    ).selectExpr(
        "doc_id",
        "coalesce(component, node) AS class_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "n_rows",
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_join` class, preserving all columns.

    Ties on id are broken by the greatest text. A row with a null id gets a surrogate id, a hash of its
    text above 2 ** 62, so rows with a real id take precedence.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    surrogate_id = shiftrightunsigned(xxhash64(text), 2) + 2**62
    rows = pack_rows(
        docs, doc_id=coalesce(col("doc_id").cast("long"), surrogate_id), text=text
    )
    classes = jaccard_join(rows, **kwargs)
    duplicates = classes.where("doc_id != class_id OR n_rows > 1").selectExpr(
        "doc_id", "doc_id = class_id AS leads"
    )
    duplicates, num_duplicates = stage_with_count(duplicates)
    deduped = rows.join(
        broadcast_if_small(duplicates, num_duplicates), "doc_id", "left_anti"
    ).select("row")

    tied_ids = duplicates.where("leads")
    if not tied_ids.isEmpty():
        tied_rows = rows.join(broadcast_if_small(tied_ids, num_duplicates), "doc_id")
        deduped = deduped.union(
            tied_rows.groupBy("doc_id")
            .agg(max_by("row", "text").alias("row"))
            .select("row")
        )
    return unpack_rows(deduped)
