"""Revenue by product, order, seller and month. Revenue is price times quantity, rounded to cents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    expr,
    lag,
    rint,
    row_number,
    unix_date,
)

from salesloom.functions.amounts import cents
from salesloom.functions.names import with_sql_columns
from salesloom.operators.baskets import find_frequent_pairs
from salesloom.operators.cleaning import drop_duplicate_rows
from salesloom.operators.filters import drop_incomplete_rows, filter_without_pushdown
from salesloom.operators.joins import null_safe_join
from salesloom.operators.measures import (
    LINE_COUNT,
    REVENUE,
    UNITS,
    Measure,
    row_count,
    summarize,
)
from salesloom.operators.ordering import OrderedGroups
from salesloom.plans.inputs import InputTables
from salesloom.workspace import stage


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per category, with previous-month, year-ago and year-to-date figures.

    Months without sales between a category's first and last month are filled in, so the windows have
    one row per calendar month.
    """
    monthly_revenue = (
        InputTables(spark, data_dir)
        .merged("products")
        .totals(["category", "year", "month"], [REVENUE])
    )
    series = monthly_revenue.groupBy("category").agg(
        expr(
            "map_from_entries(collect_list(struct(year * 12 + month - 1, revenue)))"
        ).alias("by_month")
    )
    gap_filled = series.selectExpr(
        "category",
        "by_month",
        "explode(sequence(array_min(map_keys(by_month)), array_max(map_keys(by_month)))) AS n",
    ).selectExpr(
        "category",
        "CAST(n DIV 12 AS INT) AS year",
        "n % 12 + 1 AS month",
        f"{cents('try_element_at(by_month, n)')} AS revenue",
    )
    category_window = Window.partitionBy("category").orderBy("year", "month")
    return gap_filled.withColumns(
        {
            "previous_month": lag("revenue").over(category_window),
            "year_ago": lag("revenue", 12).over(category_window),
            "year_to_date": F.round(
                F.sum("revenue").over(
                    Window.partitionBy("category", "year").orderBy("month")
                ),
                2,
            ),
        }
    )


def top_products_by_month(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the top products by revenue for each category and month, with the category's revenue.

    Each task keeps only its local top products before the shuffle, so no task ranks a whole category.
    """
    group_cols = ["category", "year", "month"]
    product_totals = stage(
        InputTables(spark, data_dir)
        .merged("products")
        .totals([*group_cols, "product_id"], [UNITS, REVENUE])
    )
    category_totals = product_totals.groupBy(*group_cols).agg(
        expr(cents("sum(revenue)")).alias("category_revenue")
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(desc("revenue"), "product_id")
    ranked = with_sql_columns(product_totals, {"revenue": cents("revenue")}).withColumn(
        "rank_no", row_number().over(rank_window)
    )
    return (
        ranked.where(col("rank_no") <= top)
        .join(category_totals, group_cols)
        .select(
            *group_cols, "rank_no", "product_id", "units", "revenue", "category_revenue"
        )
    )


def _order_by_revenue(
    totals: DataFrame, group_cols: Sequence[str], *tiebreakers: str
) -> OrderedGroups:
    """Round revenue to cents and order each group by revenue descending."""
    rounded = with_sql_columns(totals, {"revenue": cents("revenue")})
    return OrderedGroups.of(
        rounded.withColumn("descending", 0 - col("revenue")),
        group_cols,
        ["descending", *tiebreakers],
    )


def seller_ranking_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's rank and revenue share by region and year, with the previous year's rank.

    Sellers with equal revenue share a rank. The share is null if the region's revenue is not positive.
    """
    group_cols = ["region_name", "year"]
    sellers = _order_by_revenue(
        InputTables(spark, data_dir)
        .merged("sellers")
        .totals([*group_cols, "seller_id"], [REVENUE]),
        group_cols,
    )
    region_totals = sellers.rows.groupBy(*group_cols).agg(
        expr(cents("sum(revenue)")).alias("region_revenue")
    )
    ranked = sellers.rank("rank_no").rows
    previous_ranks = ranked.selectExpr(
        "region_name", "year + 1 AS year", "seller_id", "rank_no AS previous_rank"
    )
    joined = null_safe_join(
        null_safe_join(ranked, region_totals, group_cols),
        previous_ranks,
        [*group_cols, "seller_id"],
        "left",
    )
    share_expr = "if(region_revenue > 0, revenue / region_revenue, NULL) AS share"
    return joined.selectExpr(
        *group_cols, "seller_id", "revenue", "rank_no", share_expr, "previous_rank"
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share.

    A product is class A if higher-ranked products account for less than 80% of revenue, and class B if
    less than 95%. The running sum uses whole cents, so products on a boundary are classified deterministically.
    """
    totals = summarize(
        InputTables(spark, data_dir).clean("order_lines"), ["product_id"], [REVENUE]
    )
    products = _order_by_revenue(
        filter_without_pushdown(
            totals, f"product_id IS NOT NULL AND {cents('revenue')} > 0"
        ),
        [],
        "product_id",
    )
    revenue_cents = rint(col("revenue") * 100)
    ranked = products.rank("rank_no").running_sum("through", revenue_cents).rows
    ranked = ranked.withColumns(
        {
            "ahead": col("through") - revenue_cents,
            "whole": products.rows.agg(F.sum(revenue_cents)).scalar(),
        }
    )
    return ranked.selectExpr(
        "product_id",
        "revenue",
        "rank_no",
        "through / whole AS cumulative_share",
        "CASE WHEN ahead * 100 < whole * 80 THEN 'A' WHEN ahead * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class",
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its date, size and value.

    Returned items count negatively. `incomplete_lines` counts lines with no price or quantity, which add no revenue.
    """
    measures = [
        Measure("order_date", "min(day)"),
        LINE_COUNT,
        Measure("product_count", "count(DISTINCT product_id)"),
        Measure("units", "coalesce(sum(quantity), 0)"),
        Measure("revenue", cents(REVENUE.over_rows)),
        row_count("incomplete_lines", "price IS NULL OR quantity IS NULL"),
    ]
    return summarize(
        drop_incomplete_rows(InputTables(spark, data_dir).lines(), ["order_id"]),
        ["order_id"],
        measures,
    )


def rolling_seller_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's daily revenue with trailing 7-day and 28-day totals.

    The windows run over daily totals, so even the busiest seller has at most one row per day.
    """
    daily_revenue = (
        InputTables(spark, data_dir)
        .merged("products")
        .totals(["seller_id", "day"], [REVENUE])
    )
    seller_window = Window.partitionBy("seller_id").orderBy("day_no")
    window_7d = seller_window.rangeBetween(-6, 0)
    window_28d = seller_window.rangeBetween(-27, 0)
    return (
        daily_revenue.withColumn("day_no", unix_date("day"))
        .withColumns(
            {
                "revenue_7d": F.sum("revenue").over(window_7d),
                "revenue_28d": F.sum("revenue").over(window_28d),
                "active_days_28d": count("*").over(window_28d).cast("int"),
            }
        )
        .selectExpr(
            "seller_id",
            "day AS sale_date",
            *(
                f"{cents(name)} AS {name}"
                for name in ("revenue", "revenue_7d", "revenue_28d")
            ),
            "active_days_28d",
        )
    )


def dormant_products(
    spark: SparkSession, data_dir: str, idle_days: int = 90
) -> DataFrame:
    """Find listed products that never sold, or last sold at least `idle_days` before the latest sale of any product.

    A join driven by the sales table would miss unsold products. Only lines with a parseable date count as sales.
    """
    inputs = InputTables(spark, data_dir)
    measures = [
        Measure("last_sale_date", "max(day)"),
        row_count("line_count", "day IS NOT NULL"),
    ]
    product_sales = stage(summarize(inputs.lines(), ["product_id"], measures))
    as_of_date = product_sales.agg(F.max("last_sale_date")).scalar()
    listed_products = drop_incomplete_rows(
        inputs.tidy("products").select("product_id").distinct(), ["product_id"]
    )
    return (
        listed_products.join(product_sales, "product_id", "left")
        .withColumn("idle_days", datediff(as_of_date, "last_sale_date"))
        .where(col("last_sale_date").isNull() | (col("idle_days") >= idle_days))
        .selectExpr(
            "product_id",
            "last_sale_date",
            "idle_days",
            "coalesce(line_count, 0) AS line_count",
        )
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least `min_orders` orders and compute their lift.

    A lift of 1 means that the pair co-occurs as often as independent products would. Orders of any size are included.
    """
    lines = (
        InputTables(spark, data_dir)
        .tidy("order_lines")
        .selectExpr("order_id AS basket", "product_id AS item")
    )
    basket_items = stage(
        drop_duplicate_rows(drop_incomplete_rows(lines, lines.columns))
    )
    item_counts = basket_items.groupBy("item").count()
    pairs = find_frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "orders_both"
    )
    for side in "ab":
        pairs = null_safe_join(
            pairs,
            item_counts.toDF(f"product_{side}", f"orders_{side}"),
            [f"product_{side}"],
        )
    total_orders = (
        drop_duplicate_rows(basket_items.select("basket"))
        .agg(count("*").cast("double"))
        .scalar()
    )
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    return pairs.withColumn(
        "lift", col("orders_both") * total_orders / lift_denominator
    )
