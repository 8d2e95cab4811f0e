"""Entity resolution jobs for product and seller ids and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, expr, lit, struct

from salesloom.functions.text import normalize_text
from salesloom.operators.filters import drop_incomplete_rows
from salesloom.operators.graphs import connected_components, resolve_chains
from salesloom.operators.joins import null_safe_join, stack
from salesloom.operators.measures import (
    PRICE_STATS,
    to_merge_measures,
    summarize,
    total,
)
from salesloom.operators.similarity import find_fuzzy_matches
from salesloom.plans.inputs import InputTables
from salesloom.workspace import run_concurrently, stage


def resolve_product_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each retired product id to its current id, with the number of renames between them.

    If an id has several renames, the latest is used. Chains that lead into a cycle are flagged `in_loop`.
    """
    renames = drop_incomplete_rows(
        InputTables(spark, data_dir).tidy("product_renames"),
        ["old_product_id", "new_product_id"],
    )
    latest_id_expr = "min(struct(renamed_on IS NULL, -unix_date(renamed_on), new_product_id)).new_product_id"
    edges = renames.groupBy(col("old_product_id").alias("node")).agg(
        expr(latest_id_expr).alias("successor")
    )
    return resolve_chains(edges).selectExpr(
        "node AS old_product_id",
        "last AS current_product_id",
        "CAST(hops AS INT) AS hops",
        "last IS NULL AS in_loop",
    )


def report_with_renamed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the detailed sellers report, attributing sales of retired product ids to their current ids."""
    inputs = InputTables(spark, data_dir)
    product_stats, renames = run_concurrently(
        spark,
        [
            lambda: stage(
                summarize(inputs.clean("order_lines"), ["product_id"], PRICE_STATS)
            ),
            lambda: resolve_product_renames(spark, data_dir).withColumnRenamed(
                "old_product_id", "product_id"
            ),
        ],
    )
    remapped = null_safe_join(product_stats, renames, ["product_id"], "left")
    remapped = remapped.withColumn(
        "product_id", coalesce("current_product_id", "product_id")
    )
    measures = [
        *to_merge_measures(PRICE_STATS),
        total("renamed_count", "if(current_product_id IS NULL, 0, count)"),
    ]
    return inputs.merged("sellers", facts=remapped).totals(
        ["seller_name", "category"], measures
    )


def group_seller_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group seller ids that are connected by a shared normalized name, directly or transitively.

    Each id is linked only to the lowest id for each of its names, so a common name adds one edge per
    id rather than one per pair.
    """
    sellers = drop_incomplete_rows(
        InputTables(spark, data_dir).tidy("sellers"), ["seller_id"]
    )
    names = stage(
        sellers.select(
            "seller_id", normalize_text("seller_name").alias("name")
        ).distinct()
    )
    min_ids = (
        names.where("name IS NOT NULL")
        .groupBy("name")
        .agg(F.min("seller_id").alias("b"))
    )
    edges = null_safe_join(names, min_ids, ["name"]).selectExpr("seller_id AS a", "b")
    components = connected_components(edges).toDF("seller_id", "group_id")
    members = null_safe_join(names, components, ["seller_id"], "left")
    members = members.withColumn("group_id", coalesce("group_id", "seller_id"))
    group_sizes = members.groupBy("group_id").agg(
        count_distinct("seller_id").alias("id_count"),
        count_distinct("name").alias("name_count"),
    )
    return null_safe_join(
        members.select("seller_id", "group_id").distinct(), group_sizes, ["group_id"]
    )


def match_seller_names(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Match each seller name in the shop export to the closest name in the seller directory.

    Normalized names are compared by edit distance. Ties go to the lowest id, and `tied_sellers` counts
    the ids at that distance. Only names without an exact match go through fuzzy matching.
    """
    inputs = InputTables(spark, data_dir)
    shop_names = drop_incomplete_rows(
        inputs.tidy("shop_exports").selectExpr("seller_name AS shop_name").distinct(),
        ["shop_name"],
    )
    sellers = drop_incomplete_rows(
        inputs.tidy("sellers").drop("region_name"), ["seller_id", "seller_name"]
    )
    shop_names, sellers = run_concurrently(
        spark,
        [
            lambda: stage(shop_names.withColumn("probe", normalize_text("shop_name"))),
            lambda: stage(sellers.withColumn("target", normalize_text("seller_name"))),
        ],
    )
    probes = shop_names.select("probe").distinct()
    targets = sellers.select("target").distinct()
    is_exact_match = col("probe") == col("target")
    exact = probes.join(targets, is_exact_match).withColumn("distance", lit(0))
    fuzzy = find_fuzzy_matches(
        probes.join(targets, is_exact_match, "left_anti"), targets, max_distance
    )
    nearest = null_safe_join(
        fuzzy,
        fuzzy.groupBy("probe").agg(F.min("distance").alias("distance")),
        ["probe", "distance"],
    )
    candidates = null_safe_join(sellers, stack([exact, nearest]), ["target"])
    best_matches = candidates.groupBy("probe").agg(
        F.min(struct("seller_id", "seller_name", "distance")).alias("best"),
        count_distinct("seller_id").alias("tied"),
    )
    return null_safe_join(shop_names, best_matches, ["probe"], "left").selectExpr(
        "shop_name", "best.*", "coalesce(tied, 0) AS tied_sellers"
    )
