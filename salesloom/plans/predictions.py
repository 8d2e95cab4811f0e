"""Classification, imputation, forecasting and clustering jobs for the sales data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    monotonically_increasing_id,
    percentile_approx,
)

from salesloom.models import token_votes
from salesloom.models.features import extract_column_features, extract_name_features
from salesloom.models.mixes import cluster_mixes
from salesloom.models.seasonality import forecast_counts
from salesloom.operators.filters import drop_incomplete_rows
from salesloom.operators.joins import null_safe_join
from salesloom.operators.measures import LINE_COUNT, Measure, row_count, summarize
from salesloom.plans.inputs import InputTables
from salesloom.sources.formats import save
from salesloom.uploads.opening import Uploads
from salesloom.workspace import output_folder, stage

# Maps column headers to report roles. All other columns get the role `other`.
HEADER_ROLES = {
    "Category": "category",
    "SellerName": "seller",
    "Price": "price",
    "Quantity": "quantity",
    "Total": "total",
    "SaleDate": "date",
}
OTHER_ROLE = "other"


def predict_product_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each product's category from its name, holding out that product's own labels.

    Saves `category_model`, which `token_votes.predict` can use to classify new products, and
    `category_accuracy`, the fraction of labelled rows predicted correctly.
    """
    output_path = output_folder(spark, out_dir)
    output_cols = ["product_id", "product_name", "category"]
    valid_products = drop_incomplete_rows(
        InputTables(spark, data_dir).tidy("products"), ["product_id", "product_name"]
    )
    products = stage(
        valid_products.select(*output_cols)
        .distinct()
        .withColumn("example", monotonically_increasing_id())
    )
    features = stage(
        extract_name_features(
            products.withColumnRenamed("category", "label"), "product_name"
        )
    )
    model = save(token_votes.train(features), f"{output_path}/category_model").read(
        spark
    )

    predictions = token_votes.predict_held_out(
        features, model, ["example"], group="product_id"
    )
    scored = stage(
        products.join(predictions, "example").select(
            *output_cols, "prediction", "confidence"
        )
    )
    accuracy_expr = (
        "try_divide(count_if(category = prediction), count(category)) AS accuracy"
    )
    save(
        scored.selectExpr("count(category) AS labels", accuracy_expr),
        f"{output_path}/category_accuracy",
    )
    return scored.withColumnRenamed("prediction", "predicted_category")


def guess_column_roles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each uploaded column's report role from its values, holding out all files in the same set.

    Saves `role_model`, which `token_votes.predict` can apply to `extract_column_features` output for new files.
    """
    uploads = Uploads.open(InputTables(spark, data_dir).uploads())
    example_keys = ["file_id", "place"]
    role_cases = " ".join(
        f"WHEN '{header}' THEN '{role}'" for header, role in HEADER_ROLES.items()
    )
    columns = uploads.readable.selectExpr(
        "set_id", "file_id", "posexplode(columns) AS (place, column_name)"
    )
    columns = columns.withColumn(
        "label", expr(f"CASE column_name {role_cases} ELSE '{OTHER_ROLE}' END")
    )
    features = stage(extract_column_features(columns.drop("column_name"), uploads.rows))
    model = save(
        token_votes.train(features), f"{output_folder(spark, out_dir)}/role_model"
    ).read(spark)
    return columns.join(
        token_votes.predict_held_out(features, model, example_keys, group="set_id"),
        example_keys,
    ).selectExpr(
        "file_id",
        "place + 1 AS col_no",
        "column_name",
        "label AS header_role",
        f"coalesce(prediction, '{OTHER_ROLE}') AS predicted_role",
    )


def estimate_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a unit price for each product and year with null prices, and estimate the unreported sum.

    The estimate is the product's median positive price in that year. It falls back to the median of
    the product's yearly medians, then the median across its category, then across all products. Medians
    use bounded-memory sketches, so the prices of a hot key are never collected in one task.
    """
    inputs = InputTables(spark, data_dir)
    is_valid_price = "price > 0 AND price < double('inf')"
    median_bounds = f"percentile_approx(if({is_valid_price}, price, NULL), array(0.4999, 0.5001), 1000)"
    measures = [
        row_count("missing_lines", "price IS NULL"),
        row_count("priced_lines", "price > 0"),
        Measure("in_year", f"{median_bounds}[0] / 2 + {median_bounds}[1] / 2"),
    ]
    keys = ["product_id", "year"]
    yearly = stage(
        summarize(drop_incomplete_rows(inputs.lines(), keys), keys, measures)
    )
    categories = (
        inputs.tidy("products")
        .groupBy("product_id")
        .agg(F.min("category").alias("category"))
    )
    product_medians = yearly.groupBy("product_id").agg(
        percentile_approx("in_year", 0.5).alias("of_product")
    )
    products = stage(product_medians.join(categories, "product_id", "left"))

    median_expr = percentile_approx("of_product", 0.5)
    category_medians = (
        products.where("category IS NOT NULL")
        .groupBy("category")
        .agg(median_expr.alias("of_category"))
    )
    to_impute = null_safe_join(
        yearly.where("missing_lines > 0").join(products, "product_id"),
        category_medians,
        ["category"],
        "left",
    )
    estimate = coalesce(
        "in_year", "of_product", "of_category", products.agg(median_expr).scalar()
    )
    return to_impute.withColumn("price_estimate", estimate).selectExpr(
        *keys,
        "missing_lines",
        "priced_lines",
        "price_estimate",
        "price_estimate * missing_lines AS missing_sum",
    )


def forecast_category_sales(
    spark: SparkSession, data_dir: str, held_out: int = 3, ahead: int = 3
) -> DataFrame:
    """Forecast monthly sales counts per category for a holdout period and the next `ahead` months.

    The last `held_out` months are excluded from training, so their `actual` values serve as a backtest.
    """
    sales = (
        InputTables(spark, data_dir)
        .merged("products")
        .totals(["category", "year", "month"], [row_count("events")])
    )
    counts = stage(
        sales.selectExpr(
            "category AS series", "year * 12 + month - 1 AS month_no", "events"
        )
    )
    return forecast_counts(counts, held_out, ahead).selectExpr(
        "series AS category",
        "CAST(month_no DIV 12 AS INT) AS year",
        "month_no % 12 + 1 AS month",
        "actual",
        "forecast",
    )


def segment_sellers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster sellers by their share of sales in each category and save the centroids as `segment_mixes`."""
    sales = (
        InputTables(spark, data_dir)
        .merged("products")
        .totals(["seller_id", "category"], [LINE_COUNT])
    )
    sellers = sales.groupBy("seller_id").agg(
        F.sum("line_count").alias("line_count"),
        expr(
            "map_from_entries(array_sort(collect_list(struct(category, line_count))))"
        ).alias("lines"),
    )
    mixes = sellers.selectExpr(
        "seller_id",
        "line_count",
        "transform_values(lines, (_, n) -> n / line_count) AS mix",
    )
    assignments, centroids = cluster_mixes(stage(mixes), segments)
    shares = centroids.selectExpr("segment", "explode(mix) AS (category, share)")
    save(shares, f"{output_folder(spark, out_dir)}/segment_mixes")
    return assignments.drop("mix")
