"""Mixing sources to target weights by repeating and thinning their documents, in built-in functions only.

    sources = cyclic_weights(source_sizes(docs), [5, 2, 1])  # or join any `weight` column to the sizes
    mixed = mix(docs, repetition_rates(sources))

The sources stay in tables throughout, so there may be as many as there are web domains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    nanvl,
    posexplode,
    regexp_count,
    try_divide,
    xxhash64,
)

from salesloom.llm.frames import pack_rows, unpack_rows, deterministic_uniform
from salesloom.operators.joins import null_safe_join
from salesloom.operators.ordering import OrderedGroups
from salesloom.workspace import broadcast_if_small, stage, stage_with_count


def word_count(text: Column | str = "text") -> Column:
    """The number of runs of characters other than ASCII white space. Null has none."""
    return regexp_count(coalesce(text, lit("")), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def compute_source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Each `source`, null being one, with its `source_size`: the sum of `size`, by default the words of `text`."""
    total = coalesce(F.sum(word_count() if size is None else size), lit(0))
    return stage(docs.groupBy("source").agg(total.alias("source_size")))


def with_cyclic_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Add a `weight`: the values of `cycle`, repeating, to the sources in code point order with null last."""
    ordered = OrderedGroups.of(
        sources.withColumn("unnamed", isnull("source")), [], ["unnamed", "source"]
    )
    weight = get(
        lit([float(value) for value in cycle]),
        ((col("place") - 1) % len(cycle)).cast("int"),
    )
    return (
        ordered.rank("place").rows.withColumn("weight", weight).drop("unnamed", "place")
    )


def compute_sampling_rates(
    sources: DataFrame, budget: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """`source`, `source_size`, `target` and `rate` for sources that have a `source_size` and a `weight`.

    The sources share `budget` times their total size by weight. A target stops at `max_rate` times its
    source's size, and the excess is shared out again until none is above. Sources without size, or whose
    weight is null or not positive, get nothing. If all others are at their limit, the budget is not used up.
    """
    if budget < 0 or max_rate < 0:
        raise ValueError("budget and max_rate must not be negative")
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    limit = col("source_size") * float(max_rate)
    sources = stage(
        sources.select(
            "source", "source_size", weight.alias("weight"), limit.alias("limit")
        )
    )
    total_size, total_limit = sources.selectExpr(
        "sum(source_size)", "sum(if(weight > 0, limit, 0))"
    ).first()

    # Targets are min(limit, level * weight). Taking the sources from the roomiest on as the ones below their
    # limit gives a candidate level for each count of them, and the true level is the highest candidate.
    sharing = sources.where("weight > 0").withColumn(
        "tightness", -col("limit") / col("weight")
    )
    ordered = OrderedGroups.of(sharing, [], ["tightness", "source"])
    summed = (
        ordered.running_sum("free_weight", col("weight"))
        .running_sum("free_limit", col("limit"))
        .rows
    )
    left_over = lit(budget * (total_size or 0) - (total_limit or 0)) + col("free_limit")
    level = summed.agg(F.max(left_over / col("free_weight"))).first()[0] or 0.0

    target = least("limit", col("weight") * level)
    rate = least(
        coalesce(try_divide(target, "source_size"), lit(0.0)), lit(float(max_rate))
    )
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def mix(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    copy_column: str | None = None,
    keys: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Each row floor(rate) times, and once more with a probability equal to the rate's fraction.

    The draw is a hash of `seed` and the `keys`, so reruns and retries agree. By default those are `doc_id`
    and, if there is one, `text`: repeated rows draw alike, but a null or shared id ties no texts together.

    Rows of a source that `rates` lacks are left out. All columns stay as they are; if
    `copy_column` is given, it numbers a row's copies from 0. The rows are shuffled only if the sources are
    too many to broadcast, and then a hot source is split by adaptive execution.
    """
    if keys is None:
        keys = ["doc_id", xxhash64("text")] if "text" in docs.columns else ["doc_id"]
    rows = pack_rows(
        docs, source=col("source"), draw=deterministic_uniform("mix", seed, *keys)
    )
    rated = null_safe_join(
        rows,
        broadcast_if_small(*stage_with_count(rates.select("source", "rate"))),
        ["source"],
    )
    copies = expr("int(floor(rate)) + int(draw < rate - floor(rate))")
    repeated = rated.select(
        "row", posexplode(array_repeat(lit(0), copies)).alias("copy", "nothing")
    )
    if copy_column is None:
        return unpack_rows(repeated)
    return unpack_rows(repeated.withColumnRenamed("copy", copy_column), copy_column)
