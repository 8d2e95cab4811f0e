"""A classifier in which each token votes for its most frequent label.

This is a weighted decision list (Yarowsky, ACL 1994). Uninformative tokens get weak votes, so they
cannot outweigh one highly predictive token as they do in naive Bayes. The model is a table of counts:
its vocabulary can be any size, and any group's examples can be subtracted from it exactly.

Features have one row per example and distinct `token`, with a `weight` between 0 and 1 and the
example's `label`, null if unknown. Give every example the `WILDCARD` token; its vote is the default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    get,
    log1p,
    sort_array,
    struct,
)

from salesloom.operators.joins import null_safe_join

WILDCARD = "*"

# Pseudocount added to every token's total, so that a rare token never reaches full confidence.
_SMOOTHING = 3


def _count_token_labels(features: DataFrame, *keys: str) -> DataFrame:
    """Return each token's total count (`seen`) and its `labels` with their counts, most frequent first."""
    counts = (
        features.where("label IS NOT NULL")
        .groupBy(*keys, "token", "label")
        .agg(count("*").alias("times"))
    )
    return counts.groupBy(*keys, "token").agg(
        F.sum("times").alias("seen"),
        sort_array(collect_list(struct("times", "label")), asc=False).alias("labels"),
    )


def train(features: DataFrame) -> DataFrame:
    """Train the model, returning one row of label counts per token."""
    return _count_token_labels(features)


def predict(
    features: DataFrame, model: DataFrame, example_keys: Sequence[str]
) -> DataFrame:
    """Return the `prediction` and its `confidence` for each example identified by `example_keys`."""
    rules = null_safe_join(features, model, ["token"], "left").withColumn(
        "rule", get("labels", 0)
    )
    return _aggregate_votes(rules, example_keys)


def predict_held_out(
    features: DataFrame, model: DataFrame, example_keys: Sequence[str], group: str
) -> DataFrame:
    """Return leave-one-group-out predictions, as if `model` had been trained without each example's `group`."""
    group_counts = _count_token_labels(features, group).selectExpr(
        group,
        "token",
        "seen AS own_seen",
        "map_from_arrays(labels.label, labels.times) AS own",
    )
    # Reducing the counts of n labels leaves the new top label among the first n + 1.
    candidate_labels = "slice(labels, 1, coalesce(array_size(map_keys(own)), 0) + 1)"
    adjusted_count = (
        "struct(l.times - coalesce(try_element_at(own, l.label), 0) AS times, l.label)"
    )
    rules = null_safe_join(
        null_safe_join(features, group_counts, [group, "token"], "left"),
        model,
        ["token"],
        "left",
    ).withColumns(
        {
            "rule": expr(
                f"array_max(filter(transform({candidate_labels}, l -> {adjusted_count}), l -> l.times > 0))"
            ),
            "seen": expr("seen - coalesce(own_seen, 0)"),
        }
    )
    return _aggregate_votes(rules, example_keys)


def _aggregate_votes(rules: DataFrame, example_keys: Sequence[str]) -> DataFrame:
    """Select each example's top-voted label. Votes are integers, so summation order cannot change the result."""
    confidence = col("rule.times") / (col("seen") + _SMOOTHING)
    vote = (col("weight") * confidence * -log1p(-confidence) * 1e9).cast("bigint")
    vote_totals = rules.groupBy(
        *example_keys, col("rule.label").alias("prediction")
    ).agg(F.sum(vote).alias("votes"), F.max(confidence).alias("confidence"))
    predictions = vote_totals.groupBy(*example_keys).agg(
        F.max(struct("votes", "confidence", "prediction")).alias("winner")
    )
    return predictions.select(*example_keys, "winner.prediction", "winner.confidence")
