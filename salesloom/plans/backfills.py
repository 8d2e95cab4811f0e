"""Backfills that replay stored tables through the streaming jobs in batches, restarting after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesloom.plans.inputs import InputTables
from salesloom.streaming.catalog import CatalogChanges
from salesloom.streaming.inbox import UploadIngestJob
from salesloom.streaming.running import StreamJob, replay
from salesloom.streaming.sales import (
    CleanFeed,
    DailyRegionClose,
    LiveMonthlyReport,
    OrderSessions,
    SellerTotals,
)
from salesloom.workspace import output_folder


def _replay_feed(job: StreamJob, inputs: InputTables) -> DataFrame:
    return replay(job, inputs.raw("sale_feed"), arrival="received_at")


def stream_clean_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the live feed so that each sale appears exactly once.

    Sales are identified by their values, so a sale resent under a new event ID is also a duplicate.
    """
    return _replay_feed(
        CleanFeed(spark, output_folder(spark, out_dir)), InputTables(spark, data_dir)
    )


def stream_monthly_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the monthly report from the live feed, publishing it after every batch."""
    inputs = InputTables(spark, data_dir)
    return _replay_feed(
        LiveMonthlyReport(
            spark, output_folder(spark, out_dir), *inputs.clean_once("products")
        ),
        inputs,
    )


def stream_seller_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the detailed sellers report from historical order lines and update it from the live feed."""
    inputs = InputTables(spark, data_dir)
    job = SellerTotals(
        spark, output_folder(spark, out_dir), *inputs.clean_once("products", "sellers")
    )
    job.load_past(inputs.clean("order_lines"))
    return _replay_feed(job, inputs)


def stream_daily_region_close(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute daily line counts and revenue per region, reporting sales that arrive after the daily close separately."""
    inputs = InputTables(spark, data_dir)
    job = DailyRegionClose(
        spark, output_folder(spark, out_dir), *inputs.clean_once("products", "sellers")
    )
    return _replay_feed(job, inputs)


def stream_order_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize the live feed into checkouts: sales from the same order with gaps of at most 30 minutes."""
    return _replay_feed(
        OrderSessions(spark, output_folder(spark, out_dir)),
        InputTables(spark, data_dir),
    )


def stream_upload_inbox(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean each uploaded file once on arrival and return the status of every upload set."""
    return replay(
        UploadIngestJob(spark, output_folder(spark, out_dir)),
        InputTables(spark, data_dir).uploads(),
        "file_id",
    )


def stream_catalog_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each product's latest state from a change log with out-of-order entries."""
    updates = InputTables(spark, data_dir).raw("product_updates")
    return replay(
        CatalogChanges(spark, output_folder(spark, out_dir)),
        updates,
        arrival="update_id",
    )
