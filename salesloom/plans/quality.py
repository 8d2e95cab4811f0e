"""Data quality audits that show how cleaning and joins affect the reported metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, split

from salesloom.functions.amounts import cents
from salesloom.functions.dates import UNDATED, as_numeric_date
from salesloom.functions.names import with_sql_columns
from salesloom.operators.cleaning import (
    audit_cleaning,
    count_duplicates,
    deduplicate,
    normalize,
)
from salesloom.operators.filters import drop_incomplete_rows
from salesloom.operators.joins import (
    MergeChain,
    prefilter_by_keys,
    null_safe_join,
    stack,
)
from salesloom.operators.lookups import audit_join_chain, find_duplicate_keys
from salesloom.operators.measures import LINE_COUNT, row_count, summarize, total
from salesloom.operators.ordering import exact_medians
from salesloom.operators.profiling import profile_columns
from salesloom.plans.inputs import (
    LOOKUP_KEYS,
    SALES_TABLES,
    InputTables,
    with_calendar_columns,
)
from salesloom.sources.formats import save_tables
from salesloom.workspace import output_folder, stage, stage_with_count

# Failure conditions for cleaned order lines, in the order their reasons are reported.
LINE_CHECKS = {
    "no_order": "order_id IS NULL",
    "no_product": "product_id IS NULL",
    "unknown_product": "product_id IS NOT NULL AND listed IS NULL",
    "no_quantity": "quantity IS NULL",
    "no_price": "price IS NULL",
    "no_date": "sale_date IS NULL",
    "bad_date": f"sale_date IS NOT NULL AND {as_numeric_date('sale_date')} IS NULL",
}

# Reasons a joined sale is excluded from the seller reports. The first match is reported.
LOSS_CAUSES = {
    "no_product_id": "product_id IS NULL",
    "unknown_product": "in_catalog IS NULL",
    "no_category": "NOT has_category",
    "no_seller_id": "seller_id IS NULL",
    "unknown_seller": "has_name IS NULL",
    "no_seller_name": "NOT has_name",
}


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells changed and rows dropped by cleaning in each source table.

    `rows_read` is the sum of `blank_rows`, `repeated_rows` and `rows_kept`. A jump in any of them
    between loads suggests a change in the source system.
    """
    inputs = InputTables(spark, data_dir)
    table_names = [*SALES_TABLES, "shop_exports"]
    return stack(
        audit_cleaning(inputs.raw(name)).select(lit(name).alias("table_name"), "*")
        for name in table_names
    )


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and most frequent value of each column in the cleaned sales tables.

    A column flagged `is_unique` is safe as a lookup key; `top_count` indicates potential key skew.
    """
    inputs = InputTables(spark, data_dir)
    return profile_columns({name: inputs.clean(name) for name in SALES_TABLES})


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the cleaned sales into `accepted_lines` and `quarantined_lines`, and return the latter.

    Each quarantined line lists every check that it fails.
    """
    inputs = InputTables(spark, data_dir)
    output_path = output_folder(spark, out_dir)
    lines = inputs.clean("order_lines")
    catalog_ids = (
        inputs.tidy("products")
        .select("product_id")
        .distinct()
        .withColumn("listed", lit(True))
    )
    reason_exprs = ", ".join(
        f"if({condition}, '{reason}', NULL)"
        for reason, condition in LINE_CHECKS.items()
    )
    joined = null_safe_join(lines, catalog_ids, ["product_id"], "left")
    checked = stage(
        joined.selectExpr(*lines.columns, f"concat_ws(',', {reason_exprs}) AS reasons")
    )
    accepted = checked.where("reasons = ''").drop("reasons")
    rejected = checked.where("reasons != ''").withColumn(
        "reasons", split("reasons", ",")
    )
    return save_tables(
        output_path, accepted_lines=accepted, quarantined_lines=rejected
    )["quarantined_lines"].read(spark)


def audit_merge_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with a null key, no match or multiple matches at each join in the sales chain.

    Fan-out silently inflates the reports, and unmatched rows silently drop out of them.
    `unused_lookup_rows` counts unreferenced lookup rows.
    """
    return audit_join_chain(InputTables(spark, data_dir).merged(), list(LOOKUP_KEYS))


def conflicting_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the cleaned lookups, with their conflicting columns and reference counts.

    Each duplicate key fans out the rows that reference it, so use `referring_rows` to prioritize fixes.
    """
    inputs = InputTables(spark, data_dir)
    tables = {name: inputs.clean(name) for name in SALES_TABLES}

    def find_conflicts(referencing_table: str, lookup_name: str) -> DataFrame:
        key = LOOKUP_KEYS[lookup_name]
        ref_counts = (
            tables[referencing_table]
            .groupBy(col(key).alias("key_value"))
            .agg(count("*").alias("referring_rows"))
        )
        conflicts = (
            find_duplicate_keys(tables[lookup_name], key)
            .join(ref_counts, "key_value", "left")
            .fillna(0, "referring_rows")
        )
        return conflicts.select(lit(lookup_name).alias("lookup_name"), "*")

    return stack(map(find_conflicts, SALES_TABLES, SALES_TABLES[1:]))


def sales_missing_from_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales excluded from the seller reports for a missing category or seller, by cause and product.

    Causes are defined in `LOSS_CAUSES`, and `lost_sum` is the sum of the excluded unit prices.
    """
    inputs = InputTables(spark, data_dir)
    products = inputs.clean("products").selectExpr(
        "product_id",
        "seller_id",
        "true AS in_catalog",
        "category IS NOT NULL AS has_category",
    )
    sellers = inputs.clean("sellers").selectExpr(
        "seller_id", "seller_name IS NOT NULL AS has_name"
    )
    partial_aggs = MergeChain.of(
        [inputs.clean("order_lines"), products, sellers]
    ).parts(
        ["product_id", "in_catalog", "has_category", "seller_id", "has_name"],
        [LINE_COUNT, total("lost", "price")],
    )
    cause_expr = (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{name}'" for name, condition in LOSS_CAUSES.items()
        )
        + " END"
    )
    return (
        partial_aggs.where("(has_category AND has_name) IS NOT TRUE")
        .groupBy(expr(cause_expr).alias("cause"), "product_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            expr(cents("sum(lost)")).alias("lost_sum"),
        )
    )


def reconcile_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts and price sums across stages: raw, cleaned, joined and each report type.

    The sales are scanned only once, because each deduplicated line carries its raw row count.
    """
    inputs = InputTables(spark, data_dir)
    measures = [
        total("raw_rows", "copies"),
        total("raw_sum", "price * copies"),
        row_count("clean_rows", "is_kept"),
        total("clean_sum", "price"),
    ]
    lines = with_calendar_columns(count_duplicates(inputs.raw("order_lines")))
    pre_join = stage(summarize(lines, ["period", "product_id"], measures))
    post_join = inputs.merged(facts=pre_join).parts(
        ["period", "category", "seller_name"],
        [total("merged_rows", "clean_rows"), total("merged_sum", "clean_sum")],
    )
    report_exprs = {
        "monthly_sum": f"if(category IS NOT NULL AND period != '{UNDATED}', merged_sum, NULL)",
        "sellers_sum": "if(category IS NOT NULL AND seller_name IS NOT NULL, merged_sum, NULL)",
    }
    count_aggs = [
        expr(f"coalesce(sum({name}), 0)").alias(name)
        for name in ("raw_rows", "clean_rows", "merged_rows")
    ]
    sum_aggs = [
        expr(cents(f"sum({name})")).alias(name)
        for name in ("raw_sum", "clean_sum", "merged_sum", *report_exprs)
    ]
    return (
        stack([pre_join, with_sql_columns(post_join, report_exprs)])
        .groupBy("period")
        .agg(*count_aggs, *sum_aggs)
    )


def reconcile_shop_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare units and revenue per product for each order in both the order book and the shop export.

    `status` reports the first difference: `only_book`, `only_shop`, `units_differ` or `revenue_differs`;
    otherwise it is `same`.
    """
    inputs = InputTables(spark, data_dir)
    keys = ["order_id", "product_id"]
    shop, shop_count = stage_with_count(
        drop_incomplete_rows(inputs.shop_lines(), keys).select(
            *keys, "quantity", "price"
        )
    )
    # Few orders in the order book appear in the shop export, so prefilter before shuffling.
    candidates = stage(
        prefilter_by_keys(
            normalize(inputs.raw("order_lines")), shop, "order_id", shop_count
        )
    )
    matched = null_safe_join(
        deduplicate(candidates),
        shop.select("order_id").distinct(),
        ["order_id"],
        "left_semi",
    )
    book = stage(drop_incomplete_rows(matched, keys))
    shop = null_safe_join(
        shop, book.select("order_id").distinct(), ["order_id"], "left_semi"
    )

    def select_metrics(prefix: str, lines: DataFrame) -> DataFrame:
        units_expr = f"coalesce(quantity, 0) AS {prefix}_units"
        revenue_expr = f"coalesce(price * quantity, 0) AS {prefix}_revenue"
        return lines.selectExpr(*keys, units_expr, revenue_expr)

    comparison = (
        stack([select_metrics("book", book), select_metrics("shop", shop)])
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("book_units", "shop_units")),
            *(
                F.round(F.sum(name), 2).alias(name)
                for name in ("book_revenue", "shop_revenue")
            ),
        )
    )
    status_expr = """CASE
        WHEN shop_units IS NULL THEN 'only_book'
        WHEN book_units IS NULL THEN 'only_shop'
        WHEN book_units != shop_units THEN 'units_differ'
        WHEN book_revenue != shop_revenue THEN 'revenue_differs'
        ELSE 'same' END"""
    return comparison.withColumn("status", expr(status_expr))


def price_outliers(
    spark: SparkSession, data_dir: str, factor: float = 5, min_lines: int = 5
) -> DataFrame:
    """Find sales priced more than `factor` times above or below their product's median positive price.

    Products with fewer than `min_lines` positive prices are skipped.
    """
    lines = stage(
        drop_incomplete_rows(
            InputTables(spark, data_dir).clean("order_lines"), ["product_id", "price"]
        )
    )
    medians = exact_medians(lines.where("price > 0"), ["product_id"], "price").where(
        col("value_count") >= min_lines
    )
    baselines = medians.selectExpr(
        "product_id", "median AS median_price", "value_count AS priced_lines"
    )
    price = col("price")
    median = col("median_price")
    return null_safe_join(lines, baselines, ["product_id"]).where(
        (price > median * factor) | (price < median / factor)
    )
