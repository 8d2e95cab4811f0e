"""Exact frequent item pair counts that avoid enumerating all pairs in the largest baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from salesloom.operators.grouping import repartition_if_large, group_by_skew_aware
from salesloom.operators.joins import null_safe_join, stack
from salesloom.workspace import stage


def find_frequent_pairs(
    memberships: DataFrame, min_baskets: int, block_size: int = 256
) -> DataFrame:
    """Return pairs `item_a` < `item_b` that co-occur in at least `min_baskets` baskets, with their `baskets` count.

    `memberships` must contain distinct, non-null (`basket`, `item`) pairs, and is scanned several times.

    Pairs are enumerated directly for baskets of at most `block_size` items. Larger baskets use prefix
    filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): an item's `min_baskets - 1` largest such baskets
    form its suffix, and all its others form its prefix. Two items that share `min_baskets` baskets must
    share one in both prefixes, so candidates are generated from prefixes only, never from the largest
    baskets. Suffix baskets are then looked up only for those candidates.
    """
    large_sizes = stage(
        group_by_skew_aware(memberships, ["basket"], count("*").alias("size")).where(
            col("size") > block_size
        )
    )
    small_baskets = null_safe_join(memberships, large_sizes, ["basket"], "left_anti")
    large_baskets = stage(null_safe_join(memberships, large_sizes, ["basket"]))
    suffix_length = min_baskets - 1
    if suffix_length < 1:
        return _count_pairs(small_baskets, large_baskets, block_size)

    # Filtering on the rank lets Spark keep only each task's top rows before the shuffle.
    largest_first = Window.partitionBy("item").orderBy(desc("size"), desc("basket"))
    suffix_rows = large_baskets.withColumn(
        "place", row_number().over(largest_first)
    ).where(col("place") <= suffix_length)
    sort_key = struct("size", "basket")
    suffixes = stage(
        suffix_rows.groupBy("item").agg(
            collect_list("basket").alias("aside"), F.min(sort_key).alias("cut")
        )
    )
    prefix_rows = null_safe_join(large_baskets, suffixes.drop("aside"), ["item"]).where(
        sort_key < col("cut")
    )

    # Every shared basket not yet counted is in the suffix of the item with the lower cutoff.
    # An item without a cutoff is in no large basket, so its pair counts are final.
    candidates = _count_pairs(small_baskets, prefix_rows, block_size)
    for side in "ab":
        side_suffixes = suffixes.selectExpr(
            f"item AS item_{side}", f"aside AS aside_{side}", f"cut AS cut_{side}"
        )
        candidates = null_safe_join(candidates, side_suffixes, [f"item_{side}"], "left")
        candidates = candidates.where(
            f"baskets >= {min_baskets} OR cut_{side} IS NOT NULL"
        )
    candidates = candidates.selectExpr(
        "item_a",
        "item_b",
        "baskets",
        "if(cut_a <= cut_b, aside_a, aside_b) AS aside",
        "if(cut_a <= cut_b, item_b, item_a) AS item",
    )
    suffix_baskets = suffixes.select(explode("aside").alias("basket"))
    membership_lookup = (
        large_baskets.drop("size")
        .join(suffix_baskets, "basket", "left_semi")
        .withColumn("held", lit(1))
    )
    for index in range(suffix_length):
        joined = null_safe_join(
            candidates.withColumn("basket", get("aside", index)),
            membership_lookup,
            ["basket", "item"],
            "left",
        )
        candidates = joined.withColumn(
            "baskets", expr("baskets + coalesce(held, 0)")
        ).drop("held")
        candidates = candidates.where(
            col("baskets") + (suffix_length - 1 - index) >= min_baskets
        )
    return candidates.select("item_a", "item_b", "baskets")


def _count_pairs(
    small_baskets: DataFrame, large_baskets: DataFrame, block_size: int
) -> DataFrame:
    """Count baskets per item pair, splitting large baskets into blocks and distributing block pairs across tasks."""
    small_item_lists = (
        repartition_if_large(small_baskets, ["basket"])
        .groupBy("basket")
        .agg(collect_list("item").alias("items"))
    )
    memberships = stage(large_baskets.select("basket", "item"))
    block_counts = (
        memberships.groupBy("basket")
        .agg(ceil(count("*") / block_size).alias("blocks"))
        .where("blocks > 1")
    )
    blocks = (
        null_safe_join(memberships, block_counts, ["basket"], "left")
        .selectExpr("basket", "item", "coalesce(blocks, 1) AS blocks")
        .groupBy(
            "basket", "blocks", pmod(xxhash64("item"), col("blocks")).alias("block")
        )
        .agg(collect_list("item").alias("items"))
    )
    left_blocks = blocks.where("blocks > 1").withColumn(
        "other", expr("explode(sequence(0, blocks - 1))")
    )
    right_blocks = left_blocks.selectExpr(
        "basket", "other AS block", "block AS other", "items AS partners"
    )
    block_pairs = stack(
        [
            small_item_lists.where("size(items) > 1").selectExpr(
                "items", "items AS partners"
            ),
            blocks.where("blocks = 1 AND size(items) > 1").selectExpr(
                "items", "items AS partners"
            ),
            left_blocks.join(
                right_blocks.hint("merge"), ["basket", "block", "other"]
            ).select("items", "partners"),
        ]
    )
    return (
        block_pairs.selectExpr("explode(items) AS item_a", "partners")
        .selectExpr("item_a", "explode(partners) AS item_b")
        .where("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("baskets"))
    )
