"""Fast exploratory analysis of large datasets using sketches, sampling and hot key detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    sequence,
    xxhash64,
)

from salesloom.operators.cleaning import deduplicate, normalize
from salesloom.operators.filters import filter_without_pushdown
from salesloom.operators.joins import MERGED_ROWS
from salesloom.operators.measures import LINE_COUNT, row_count, total
from salesloom.operators.pivot import TOTAL_LABEL
from salesloom.operators.profiling import estimate_overlaps
from salesloom.plans.inputs import (
    LOOKUP_KEYS,
    SALES_TABLES,
    InputTables,
    with_calendar_columns,
)
from salesloom.workspace import stage

# 2**14 registers give a HyperLogLog sketch a standard error of 0.8%.
_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and products by category and month, by each dimension alone, and overall.

    Each cell is sketched once. The margins merge those sketches, so an order that spans several cells
    is counted once without another pass over the sales.
    """
    sales = (
        InputTables(spark, data_dir)
        .merged("products")
        .counted_rows(["category", "day"])
    )
    cells = sales.groupBy("category", "period").agg(
        F.sum(MERGED_ROWS).alias("line_count"),
        hll_sketch_agg("order_id", _SKETCH_BITS).alias("orders"),
        hll_sketch_agg("product_id", _SKETCH_BITS).alias("products"),
    )
    cube_df = cells.cube("category", "period").agg(
        get(
            lit(["cell", "category", "period", "total"]), grouping_id().cast("int")
        ).alias("scope"),
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("order_estimate"),
        hll_sketch_estimate(hll_union_agg("products")).alias("product_estimate"),
    )
    return cube_df.fillna(TOTAL_LABEL).select(
        "scope",
        "category",
        "period",
        "line_count",
        "order_estimate",
        "product_estimate",
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of unit price by category and year, using mergeable summaries.

    These are more robust to outliers than the reports' maximum, which a single mistyped price can distort.
    """
    sales = (
        InputTables(spark, data_dir)
        .merged("products")
        .counted_rows(["category", "year", "price"])
    )
    # percentile_approx does not support weights, so explode each row by its count after the last row-level shuffle.
    exploded = sales.withColumn("copy", explode(sequence(lit(1), MERGED_ROWS)))
    summaries = exploded.groupBy("category", "year").agg(
        count("*").alias("price_count"),
        percentile_approx("price", list(_QUANTILES.values()), _QUANTILE_ACCURACY).alias(
            "found"
        ),
    )
    quantile_exprs = [f"found[{i}] AS {name}" for i, name in enumerate(_QUANTILES)]
    return summaries.selectExpr("category", "year", "price_count", *quantile_exprs)


def hot_merge_keys(spark: SparkSession, data_dir: str, percent: float = 1) -> DataFrame:
    """Find the product, seller and region join keys that account for at least `percent` of the merged sales rows.

    Rows are pre-aggregated before every shuffle, so exact counts cost no more than estimates would.
    """
    join_keys = list(LOOKUP_KEYS.values())
    counts = stage(
        InputTables(spark, data_dir).merged("sellers").parts(join_keys, [LINE_COUNT])
    )
    return (
        counts.unpivot("line_count", join_keys, "key_column", "key_value")
        .where("key_value IS NOT NULL")
        .groupBy("key_column", "key_value")
        .agg(F.sum("line_count").alias("row_estimate"))
        .withColumn("total_rows", counts.agg(F.sum("line_count")).scalar())
        .where(col("row_estimate") * 100 >= col("total_rows") * percent)
    )


def estimate_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value overlap between text columns of different tables to suggest join keys.

    Two columns that share most of their values can be joined, regardless of their names.
    """
    inputs = InputTables(spark, data_dir)
    return estimate_overlaps(
        {name: inputs.tidy(name) for name in [*SALES_TABLES, "shop_exports"]}
    )


def preview_monthly_report(
    spark: SparkSession, data_dir: str, one_in: int = 10
) -> DataFrame:
    """Estimate the monthly report from a sample of the cleaned sales.

    Lines are sampled by a hash of their values, so reruns are deterministic, duplicates of a line are
    included or excluded together, and only the sample goes through the deduplication shuffle.
    """
    inputs = InputTables(spark, data_dir)
    lines = normalize(inputs.raw("order_lines"))
    sample = deduplicate(
        filter_without_pushdown(lines, pmod(xxhash64(*lines.columns), lit(one_in)) == 0)
    )
    join_chain = inputs.merged(
        "products", facts=with_calendar_columns(sample.where("price IS NOT NULL"))
    )
    sample_totals = join_chain.totals(
        ["category", "month"], [row_count("sample_rows"), total("sample_sum", "price")]
    )
    estimates = {
        "count_estimate": col("sample_rows") * one_in,
        "sum_estimate": col("sample_sum") * one_in,
    }
    return sample_totals.withColumns(estimates).drop("sample_sum")
