"""Jobs that keep stored tables and reports up to date as corrections and catalog changes arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, desc, expr, last, lit

from salesloom.functions.dates import UNDATED, as_numeric_date, period
from salesloom.functions.names import all_not_null
from salesloom.operators.changes import (
    IS_DELETE,
    build_scd2_history,
    get_latest_per_key,
)
from salesloom.operators.cleaning import deduplicate, normalize, tidy
from salesloom.operators.filters import drop_incomplete_rows, filter_without_pushdown
from salesloom.operators.grouping import stage_distinct_keys
from salesloom.operators.joins import chained_join, null_safe_join, salted_join, stack
from salesloom.operators.measures import (
    PRICE_STATS,
    STATS,
    Measure,
    merge_partial_aggregates,
    finalize_aggregates,
    roll_up,
    summarize,
    total,
)
from salesloom.plans.inputs import LOOKUP_KEYS, InputTables, with_calendar_columns
from salesloom.sources.formats import save
from salesloom.sources.keyed_table import KeyedTable
from salesloom.sources.period_store import PeriodPartitionedTable
from salesloom.sources.tables import CATALOG_VALUES, SCHEMAS
from salesloom.workspace import (
    broadcast_if_small,
    output_folder,
    run_concurrently,
    stage,
    stage_with_count,
)

LINE_KEY = ("order_id", "product_id")
MONTH_KEY = ("category", "year", "month")
UPDATE_ORDER = ("changed_at", "update_id")


def _latest_corrections(corrections: DataFrame) -> DataFrame:
    return get_latest_per_key(
        drop_incomplete_rows(corrections, LINE_KEY),
        LINE_KEY,
        ["corrected_at", "correction_id"],
    )


def apply_order_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert corrections into the `sales` table, which is initialized from the cleaned order lines.

    The latest correction per order and product replaces or deletes all lines with that key. Unchanged
    lines are never rewritten. Corrections with a null order or product id go to `rejects`.
    """
    inputs = InputTables(spark, data_dir)
    output_path = output_folder(spark, out_dir)
    sales = KeyedTable(
        spark,
        f"{output_path}/sales",
        f"{SCHEMAS['order_lines']}, correction_id bigint",
        LINE_KEY,
    )
    corrections = inputs.tidy("order_corrections")

    def upsert_corrections() -> None:
        if sales.next_version() == 0:
            sales.replace(
                0,
                inputs.clean("order_lines").withColumn(
                    "correction_id", lit(None).cast("bigint")
                ),
            )
        sales.upsert(
            sales.next_version(), _latest_corrections(corrections), deleted=IS_DELETE
        )

    rejects = filter_without_pushdown(corrections, f"NOT ({all_not_null(LINE_KEY)})")
    run_concurrently(
        spark, [upsert_corrections, lambda: save(rejects, f"{output_path}/rejects")]
    )
    return sales.read()


def upsert_product_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the change log into the `catalog` table, which is initialized from the cleaned products.

    Updates with a null product id go to `rejects`. `merge_counts` records how many ids were added,
    replaced and deleted.
    """
    inputs = InputTables(spark, data_dir)
    output_path = output_folder(spark, out_dir)
    catalog = KeyedTable(
        spark,
        f"{output_path}/catalog",
        f"{SCHEMAS['products']}, update_id bigint",
        ["product_id"],
    )
    if catalog.next_version() == 0:
        catalog.replace(
            0,
            inputs.clean("products").withColumn("update_id", lit(None).cast("bigint")),
        )

    updates = inputs.tidy("product_updates")
    latest_updates = get_latest_per_key(
        drop_incomplete_rows(updates, ["product_id"]), ["product_id"], UPDATE_ORDER
    )
    existing_ids = (
        catalog.read().select("product_id", lit(True).alias("listed")).distinct()
    )
    merge_counts = latest_updates.join(existing_ids, "product_id", "left").selectExpr(
        f"count_if(listed IS NULL AND NOT ({IS_DELETE})) AS added",
        f"count_if(listed AND NOT ({IS_DELETE})) AS replaced",
        f"count_if(listed AND {IS_DELETE}) AS deleted",
    )
    run_concurrently(
        spark,
        [
            lambda: catalog.upsert(
                catalog.next_version(), latest_updates, deleted=IS_DELETE
            ),
            lambda: save(merge_counts, f"{output_path}/merge_counts"),
            lambda: save(
                filter_without_pushdown(updates, "product_id IS NULL"),
                f"{output_path}/rejects",
            ),
        ],
    )
    return catalog.read()


def product_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history from the product change log and save it as `product_history`.

    Each version is valid from `valid_from` until `valid_to`, which is null for the current version.
    No-op updates do not create a version.
    """
    updates = drop_incomplete_rows(
        InputTables(spark, data_dir).tidy("product_updates"), ["product_id"]
    )
    history = build_scd2_history(updates, "product_id", *UPDATE_ORDER, CATALOG_VALUES)
    return save(history, f"{output_folder(spark, out_dir)}/product_history").read(spark)


def report_as_of_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unit prices by month and by each product's category as of the start of the sale date.

    Sales before a product's first update use the catalog category. Sales and updates are both reduced
    to one row per product and day, so window partitions stay small even for hot keys.
    """
    inputs = InputTables(spark, data_dir)
    daily_keys = ["product_id", "day"]
    daily_sales = summarize(
        drop_incomplete_rows(inputs.lines(), daily_keys), daily_keys, PRICE_STATS
    )
    # An update takes effect at the first midnight at or after its timestamp.
    updates = drop_incomplete_rows(
        inputs.tidy("product_updates"), ["product_id"]
    ).selectExpr(
        "product_id",
        *UPDATE_ORDER,
        "CAST(changed_at + INTERVAL '23:59:59.999999' HOUR TO SECOND AS DATE) AS day",
        f"struct(if({IS_DELETE}, NULL, category) AS category) AS listing",
    )
    daily_updates = get_latest_per_key(updates, daily_keys, UPDATE_ORDER).drop(
        *UPDATE_ORDER
    )

    product_window = Window.partitionBy("product_id").orderBy(
        "day", col("listing").isNull()
    )
    fill_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    timeline = stack([daily_sales, daily_updates]).withColumn(
        "listing", last("listing", ignorenulls=True).over(fill_window)
    )
    sales = timeline.where("count IS NOT NULL").selectExpr(
        "*", "year(day) AS year", "month(day) AS month"
    )
    monthly_sales = merge_partial_aggregates(
        sales, ["product_id", "listing", "year", "month"], PRICE_STATS
    )

    catalog = inputs.clean("products").selectExpr(
        "product_id AS listed_id", "category AS listed_as"
    )
    joined = monthly_sales.join(
        catalog, expr("product_id <=> listed_id AND listing IS NULL"), "left"
    )
    return roll_up(
        joined.withColumn("category", coalesce("listing.category", "listed_as")),
        MONTH_KEY,
    )


def restate_monthly_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply corrections to the stored `monthly_report` and return the old and new value of each metric.

    A maximum cannot be updated incrementally after a delete, so the affected groups are recomputed.
    Only those groups are written. Once the report exists, only lines in the affected months are
    cleaned, joined and aggregated.
    """
    inputs = InputTables(spark, data_dir)
    schema = (
        "category string, year int, month int, sum double, count bigint, max double"
    )
    report = KeyedTable(
        spark, f"{output_folder(spark, out_dir)}/monthly_report", schema, MONTH_KEY
    )

    corrections, correction_count = stage_with_count(
        _latest_corrections(inputs.tidy("order_corrections"))
    )
    corrected_keys = broadcast_if_small(
        corrections.select(*LINE_KEY, lit("removed").alias("fate")), correction_count
    )
    lines = normalize(inputs.raw("order_lines"))
    added_lines = corrections.where(f"NOT ({IS_DELETE})").select(
        *lines.columns, lit("added").alias("fate")
    )
    if report.next_version() > 0:
        month_expr = expr(period(as_numeric_date("sale_date")))
        changed_lines = stack(
            [null_safe_join(lines, corrected_keys, LINE_KEY, "left_semi"), added_lines]
        )
        affected_months = {
            month for (month,) in changed_lines.select(month_expr).distinct().collect()
        } - {UNDATED}
        lines = filter_without_pushdown(lines, month_expr.isin(sorted(affected_months)))
    lines = null_safe_join(deduplicate(lines), corrected_keys, LINE_KEY, "left").fillna(
        "kept", "fate"
    )
    chain = inputs.merged(
        "products", facts=with_calendar_columns(stack([lines, added_lines]))
    )
    partial_aggs = stage(chain.parts([*MONTH_KEY, "fate"], PRICE_STATS))

    if report.next_version() == 0:
        report.replace(0, roll_up(partial_aggs.where("fate != 'added'"), MONTH_KEY))
    affected_groups = (
        partial_aggs.where(f"fate != 'kept' AND {all_not_null(MONTH_KEY)}")
        .select(*MONTH_KEY)
        .distinct()
    )
    restated = affected_groups.join(
        roll_up(partial_aggs.where("fate != 'removed'"), MONTH_KEY),
        list(MONTH_KEY),
        "left",
    )
    report.upsert(report.next_version(), restated, deleted="count IS NULL")

    def prefix_stats(prefix: str, snapshot: DataFrame) -> DataFrame:
        return snapshot.selectExpr(
            *MONTH_KEY, *(f"{name} AS {prefix}_{name}" for name in STATS)
        )

    comparison = prefix_stats("old", report.read(before=1)).join(
        prefix_stats("new", report.read()), list(MONTH_KEY), "full"
    )
    return comparison.fillna(0, ["old_sum", "old_count", "new_sum", "new_count"])


def monthly_sales_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the joined sales into `sales_store`, partitioned by month, and summarize each partition.

    Load 1 backfills all but the latest month. Load 2 is the incremental monthly load: it adds the
    latest month and reloads the previous one to pick up late-arriving lines.
    """
    inputs = InputTables(spark, data_dir)
    store = PeriodPartitionedTable(
        spark, f"{output_folder(spark, out_dir)}/sales_store"
    )
    days = drop_incomplete_rows(
        with_calendar_columns(
            tidy(inputs.raw("order_lines").select("sale_date").distinct())
        ),
        ["day"],
    )
    latest_periods = [
        row.period
        for row in days.select("period").distinct().orderBy(desc("period")).take(2)
    ]

    lines = normalize(inputs.raw("order_lines"))
    lookups = inputs.clean_once(*LOOKUP_KEYS)

    # Each join would sort all lines of a hot key in one task. To avoid this skew, join only the distinct
    # product ids to the lookups, then join the lines once with the hot keys salted.
    product_ids, hot_keys = stage_distinct_keys(
        inputs.tidy("order_lines"), "product_id"
    )
    catalog = stage(chained_join([product_ids, *lookups]))

    def load_periods(load_no: int, period_filter: Column) -> None:
        # Duplicates share a period, so filter first and shuffle only the selected periods.
        batch = filter_without_pushdown(
            with_calendar_columns(lines), period_filter
        ).select(*lines.columns, "period")
        store.load(
            salted_join(deduplicate(batch), catalog, "product_id", hot_keys), load_no
        )

    load_periods(1, ~col("period").isin(latest_periods[:1]))
    load_periods(2, col("period").isin(latest_periods))

    measures = [
        Measure("load_no", "max(load_no)", "max"),
        Measure("row_count", "count(*)"),
        Measure("priced_rows", "count(price)"),
        total("price_sum", "price"),
    ]
    return finalize_aggregates(summarize(store.read(), ["period"], measures), measures)
