"""Jobs that build wide tables from the sales and their lookups."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date

from salesloom.functions.amounts import cents
from salesloom.functions.dates import period
from salesloom.operators.filters import drop_incomplete_rows
from salesloom.operators.grouping import group_by_skew_aware
from salesloom.operators.joins import chained_join, null_safe_join, stack
from salesloom.operators.lookups import deduplicate_lookup
from salesloom.plans.inputs import LOOKUP_KEYS, InputTables
from salesloom.sources.formats import save
from salesloom.streaming.sales import distinct_sales
from salesloom.workspace import output_folder, run_concurrently, stage


def merge_sales_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join cleaned sales to products, sellers and regions to build the wide table used by all reports.

    Each join key is the single column shared by adjacent tables. Every sale appears at least once, and
    once for each matching lookup row.
    """
    inputs = InputTables(spark, data_dir)
    return inputs.merged(facts=inputs.clean("order_lines")).rows()


def join_on_chosen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the shop lines to products and sellers on the id columns only.

    Category and seller name appear twice: from the shop export (`_x`) and from the lookups (`_y`).
    """
    tables = map(
        InputTables(spark, data_dir).clean, ["shop_exports", "products", "sellers"]
    )
    return chained_join(list(tables), ["product_id", "seller_id"]).select(
        "order_id",
        "product_id",
        "category_x",
        "seller_name_x",
        "price",
        "product_name",
        "category_y",
        "seller_id",
        "seller_name_y",
        "region_name",
    )


def merge_without_fan_out(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the joined table with exactly one row per cleaned sale.

    Each lookup is deduplicated to its most complete row per key, and null keys never match. The
    discarded lookup rows are saved under `passed_over`.
    """
    inputs = InputTables(spark, data_dir)
    output_path = output_folder(spark, out_dir)

    def prepare_lookup(name: str, key: str) -> DataFrame:
        lookup = inputs.clean(name)
        deduplicated = stage(deduplicate_lookup(lookup, key))
        save(lookup.exceptAll(deduplicated), f"{output_path}/passed_over/{name}")
        return deduplicated

    lookups = run_concurrently(
        spark, [partial(prepare_lookup, *entry) for entry in LOOKUP_KEYS.items()]
    )
    tables = [inputs.clean("order_lines"), *lookups]
    return chained_join(tables, match_nulls=False, fact_keys=inputs.tidy("order_lines"))


def consolidate_sales_channels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate line counts, units and revenue by month for the order book, the shop and the live feed.

    A shop or feed line whose order and product are also in the order book counts only toward
    `overlap_lines`. All lines are saved with a common schema as `channel_lines`.
    """
    inputs = InputTables(spark, data_dir)
    keys = ["order_id", "product_id"]

    def to_channel_schema(channel: str, lines: DataFrame) -> DataFrame:
        return lines.selectExpr(
            f"'{channel}' AS channel", *keys, "quantity", "price", "day AS sale_date"
        )

    feed = distinct_sales(inputs.raw("sale_feed")).withColumn("day", to_date("sold_at"))
    shop_and_feed = stage(
        stack(
            [
                to_channel_schema("shop", inputs.shop_lines()),
                to_channel_schema("feed", feed),
            ]
        )
    )
    # Find the overlapping keys with a single aggregation to avoid joining the order book.
    book_keys = inputs.tidy("order_lines").selectExpr(*keys, "true AS in_book")
    all_keys = drop_incomplete_rows(
        stack([book_keys, shop_and_feed.selectExpr(*keys, "false AS in_book")]), keys
    )
    overlaps = group_by_skew_aware(
        all_keys, keys, expr("min(in_book) != max(in_book) AS is_overlap")
    ).where("is_overlap")
    combined = stack(
        [
            to_channel_schema("orders", inputs.lines()),
            null_safe_join(shop_and_feed, overlaps, keys, "left"),
        ]
    )
    saved = save(
        combined.fillna(False, "is_overlap"),
        f"{output_folder(spark, out_dir)}/channel_lines",
    )
    return (
        saved.read(spark)
        .groupBy("channel", expr(period("sale_date")).alias("period"))
        .agg(
            expr("count_if(NOT is_overlap)").alias("line_count"),
            expr("count_if(is_overlap)").alias("overlap_lines"),
            expr("coalesce(sum(if(is_overlap, NULL, quantity)), 0)").alias("units"),
            expr(cents("sum(if(is_overlap, NULL, price * quantity))")).alias("revenue"),
        )
    )
