"""Select documents by importance resampling.

Two generative models are fitted on hashed unigram and bigram counts, one for the target text and one for
the raw corpus. A document's importance weight is its likelihood ratio under the two models. Taking the
top k by log weight plus Gumbel noise then samples k documents without replacement, in proportion to
their weights. See Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, log

from salesloom.llm.frames import (
    ROW_KEY,
    in_small_batches,
    select_keyed_texts,
    deterministic_uniform,
    exclude_documents,
)
from salesloom.llm.hashing import mix, hash_tokens
from salesloom.llm.ragged import RaggedArray, iter_text_chunks
from salesloom.operators.ordering import OrderedGroups
from salesloom.workspace import broadcast_if_small, stage, stage_with_count

# Texts are assigned to folds by hash and scored out-of-fold to prevent leakage: no model is fitted on the
# text it scores or on a duplicate of it, so labelled documents are scored like all others.
NUM_FOLDS = 4


def _hash_ngram_features(chunk: pa.RecordBatch, buckets: int) -> RaggedArray:
    """Hash each text's unigrams and bigrams to flat indices into a (fold, bucket) count table.

    Bigrams are hashed from the difference of their token hashes, so all repeated-word bigrams share one feature.
    """
    tokens = hash_tokens(chunk["text"])
    prev_tokens = np.concatenate((np.zeros(1, np.uint64), tokens.values))
    prev_tokens[tokens.offsets] = 0
    ngrams = RaggedArray(
        np.column_stack((tokens.values, mix(tokens.values - prev_tokens[:-1]))).ravel(),
        2 * tokens.offsets,
    )
    folds = chunk["text_hash"].to_numpy() % NUM_FOLDS
    bucket_ids = ((ngrams.values >> np.uint64(32)).view(np.int64) * buckets) >> 32
    return RaggedArray(
        bucket_ids + np.repeat(folds * buckets, ngrams.sizes), ngrams.offsets
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    raw_counts, target_counts = np.zeros((2, NUM_FOLDS * buckets), np.int64)
    for chunk in iter_text_chunks(batches):
        features = _hash_ngram_features(chunk, buckets)
        in_target = np.repeat(
            chunk["in_target"].to_numpy(zero_copy_only=False), features.sizes
        )
        raw_counts += np.bincount(features.values, minlength=len(raw_counts))
        target_counts += np.bincount(
            features.values[in_target], minlength=len(raw_counts)
        )
    nonzero_idx = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "cell": nonzero_idx,
            "raw": raw_counts[nonzero_idx],
            "target": target_counts[nonzero_idx],
        }
    )


def _compute_log_weights(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    log_ratios = model.value
    for chunk in iter_text_chunks(batches):
        features = _hash_ngram_features(chunk, log_ratios.shape[1])
        weights = RaggedArray(
            log_ratios.ravel()[features.values], features.offsets
        ).sums()
        yield chunk.select(list(ROW_KEY)).append_column(
            "log_weight", pa.array(weights, mask=features.sizes == 0)
        )


def fit_log_ratios(
    docs: DataFrame, target_ids: DataFrame, buckets: int = 1 << 14, prior: float = 30.0
) -> np.ndarray:
    """Fit the out-of-fold log(target probability / raw probability) of each hashed n-gram on all of `docs`.

    The target set is the documents whose `doc_id` is in `target_ids`. Both models get the same additive
    smoothing, equivalent to `prior` pseudocounts per bucket in the target, so an unseen bucket has ratio 1.
    """
    target_flags = broadcast_if_small(
        *stage_with_count(
            target_ids.select("doc_id", lit(True).alias("in_target")).distinct()
        )
    )
    texts = (
        select_keyed_texts(docs)
        .join(target_flags, "doc_id", "left")
        .fillna({"in_target": False})
    )
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, buckets=buckets), "cell long, raw long, target long"
    )
    totals = partial_counts.groupBy("cell").sum("raw", "target").toArrow()

    counts = np.zeros((2, NUM_FOLDS * buckets))
    counts[:, totals[0].to_numpy()] = totals[1].to_numpy(), totals[2].to_numpy()
    counts = counts.reshape(2, NUM_FOLDS, buckets)
    raw, target = counts.sum(axis=1, keepdims=True) - counts
    expected = (
        raw
        * target.sum(axis=1, keepdims=True)
        / np.maximum(raw.sum(axis=1, keepdims=True), 1)
    )
    return np.log((target + prior) / (expected + prior))


def compute_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return `doc_id`, `text_hash` and `log_weight` for each distinct row. Null or blank texts get a null weight."""
    model = docs.sparkSession.sparkContext.broadcast(log_ratios)
    schema = "doc_id long, text_hash long, log_weight double"
    return (
        select_keyed_texts(docs)
        .mapInArrow(partial(_compute_log_weights, model=model), schema)
        .distinct()
    )


def _get_majority_labels(labels: DataFrame) -> DataFrame:
    """Return each document's majority `vote`: 1 for good, -1 for bad, 0 for a tie."""
    valid_labels = labels.select(
        "doc_id", col("quality").cast("int").alias("quality")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(
        expr("bigint(sign(sum(if(quality > 0, 1, -1))))").alias("vote")
    )


@in_small_batches
def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    seed: int = 0,
    buckets: int = 1 << 14,
) -> DataFrame:
    """Sample `k` documents to match the distribution of those whose `quality` in `labels` is 1.

    Returns `doc_id`, `text_hash`, `log_weight`, `key` (log weight plus Gumbel noise), `rank` by descending
    key and `keep`. If `k` is omitted, uses the sample size that agrees best with the labels, the largest on
    a tie; if no document is labelled good, there is nothing to learn from and all ranked documents are kept.

    Null or blank texts have no weight or rank and are never sampled. Rows are deduplicated, rows with a
    null or shared id are scored by their own text, and other columns are ignored. Null labels are ignored,
    and multiple labels are resolved by majority vote. The noise depends only on `seed`, id and text, so
    results are reproducible.
    """
    votes, num_labelled = stage_with_count(_get_majority_labels(labels))
    weights = compute_importance_weights(
        docs, fit_log_ratios(docs, votes.where("vote > 0"), buckets)
    )
    noise = -log(-log(deterministic_uniform("gumbel", seed, *ROW_KEY)))
    scored = weights.withColumn("key", col("log_weight") + noise).join(
        broadcast_if_small(votes, num_labelled), "doc_id", "left"
    )
    scored = stage(
        scored.withColumns(
            {"vote": coalesce("vote", lit(0)), "falling_key": -col("key")}
        )
    )

    ordered = OrderedGroups.of(
        scored.where("key IS NOT NULL"), [], ["falling_key", *ROW_KEY]
    )
    ranked = stage(ordered.rank("rank").running_sum("agreement", col("vote")).rows)
    if k is None:
        best_k_expr = (
            "if(max(vote) > 0, max_by(rank, struct(agreement, rank)), count(*))"
        )
        k = ranked.selectExpr(best_k_expr).first()[0]
    all_docs = ranked.unionByName(scored.where("key IS NULL"), allowMissingColumns=True)
    keep = coalesce(col("rank") <= k, lit(False))
    return all_docs.select(*ROW_KEY, "log_weight", "key", "rank", keep.alias("keep"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, **kwargs) -> DataFrame:
    """Keep only the rows sampled by `resample_by_quality`, preserving all columns."""
    return exclude_documents(
        docs, resample_by_quality(docs, labels, **kwargs).where("NOT keep")
    )
