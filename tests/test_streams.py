"""Test streaming jobs with out-of-order input and a crash between writing a batch and committing its checkpoint."""

import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from salesloom.plans.inputs import InputTables
from salesloom.plans.sql import build_statement
from salesloom.streaming.catalog import CatalogChanges
from salesloom.streaming.inbox import UploadIngestJob
from salesloom.streaming.running import replay
from salesloom.streaming.sales import (
    CleanFeed,
    DailyRegionClose,
    LiveMonthlyReport,
    OrderSessions,
    SellerTotals,
)
from tests.support import (
    arrow_rows,
    assert_same_rows,
    exported_lines,
    rows,
    run_ahead,
    run_sql,
    session_with,
    write_tables,
)

# Job name -> (job class, source table, lookup tables).
STREAMS = {
    "stream_clean_feed": (CleanFeed, "sale_feed", []),
    "stream_monthly_report": (LiveMonthlyReport, "sale_feed", ["products"]),
    "stream_seller_totals": (SellerTotals, "sale_feed", ["products", "sellers"]),
    "stream_daily_region_close": (
        DailyRegionClose,
        "sale_feed",
        ["products", "sellers"],
    ),
    "stream_order_sessions": (OrderSessions, "sale_feed", []),
    "stream_catalog_changes": (CatalogChanges, "product_updates", []),
    "stream_upload_inbox": (UploadIngestJob, "uploads", []),
}


def ingest_rows(job, batch_df):
    """Append rows to the job's input directory and run the stream until they are processed."""
    input_dir = f"{job.folder}/inbox"
    batch_df.coalesce(1).write.mode("append").parquet(input_dir)
    job.start(
        job.spark.readStream.schema(batch_df.schema).parquet(input_dir)
    ).awaitTermination()


def remove_last_commit(job):
    """Simulate a crash by deleting the latest checkpoint commit, leaving its batch written but uncommitted."""
    commits_dir = Path(job.folder, "progress", "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_folder, tmp_path_factory):
    inputs = InputTables(spark, awkward_folder)
    root = tmp_path_factory.mktemp("streams")

    def run_stream(name):
        job_class, source, lookups = STREAMS[name]
        job = job_class(spark, f"{root}/{name}", *inputs.clean_once(*lookups))
        source_df = inputs.raw(source)
        if job_class is SellerTotals:
            job.load_past(inputs.clean("order_lines"))
        in_first_batch = F.hash(source_df.columns[0]) > 0
        ingest_rows(job, source_df.where(in_first_batch))
        ingest_rows(job, source_df.where(~in_first_batch))
        remove_last_commit(job)
        ingest_rows(job, source_df.limit(0))
        return rows(job.result())

    with run_ahead(request, run_stream) as futures:
        yield futures


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_unaffected_by_arrival_order_and_batch_replay(
    spark, awkward_folder, outcomes, tmp_path, name
):
    if name == "stream_upload_inbox":
        uploads_df = InputTables(spark, awkward_folder).raw("uploads")
        expected = rows(
            replay(
                UploadIngestJob(spark, str(tmp_path)),
                uploads_df,
                "file_id",
                deliveries=1,
            )
        )
    else:
        expected = arrow_rows(run_sql(awkward_folder, build_statement(name)))
    assert_same_rows(outcomes[name].result(), expected)


def test_small_backfill_limits_state_partitions_and_preserves_session_config(
    spark, awkward_folder, tmp_path
):
    session = session_with(spark, {"spark.sql.shuffle.partitions": "2000"})
    original_conf = session.conf.getAll
    replay(
        CleanFeed(session, str(tmp_path)),
        InputTables(session, awkward_folder).raw("sale_feed"),
        "event_id",
        1,
    )
    assert (
        len(list(Path(tmp_path, "progress/state/0").glob("[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
    assert session.conf.getAll == original_conf


def test_backfill_is_idempotent(spark, awkward_folder, tmp_path):
    job = CatalogChanges(spark, str(tmp_path))
    updates_df = InputTables(spark, awkward_folder).raw("product_updates")
    first_run_rows = rows(replay(job, updates_df, "update_id"))
    assert_same_rows(replay(job, updates_df, "update_id"), first_run_rows)
    assert len(list(Path(tmp_path, "progress", "commits").glob("[0-9]*"))) == 3


def make_timestamp(day, hour, minute=0):
    return datetime.datetime(2025, 1, day, hour, minute)


def make_synthetic_shop(spark, folder, *events):
    """Create input tables with one product, one seller and (received_at, sold_at) sale events numbered from 0."""
    feed = [
        (event_id, received_at, "O1", "P1", 2, 1.5, sold_at)
        for event_id, (received_at, sold_at) in enumerate(events)
    ]
    lookups = {
        "products": [("P1", None, "Tea", "S1")],
        "sellers": [("S1", "Ana", "North")],
    }
    return InputTables(
        spark, write_tables(folder / "tables", sale_feed=feed, **lookups)
    )


def test_late_sale_merges_two_sessions(spark, tmp_path):
    sale_times = [
        make_timestamp(1, 10),
        make_timestamp(1, 11),
        make_timestamp(1, 10, 30),
    ]
    feed_df = make_synthetic_shop(
        spark, tmp_path, *((make_timestamp(9, 0), ts) for ts in sale_times)
    ).raw("sale_feed")
    job = OrderSessions(spark, str(tmp_path))
    ingest_rows(job, feed_df.where("event_id < 2"))
    assert len(rows(job.result())) == 2
    ingest_rows(job, feed_df.where("event_id = 2"))
    assert rows(job.result()) == [("O1", sale_times[0], sale_times[1], 3, 9.0)]


def test_on_time_duplicate_removes_sale_from_late_table(spark, tmp_path):
    inputs = make_synthetic_shop(
        spark,
        tmp_path,
        (make_timestamp(2, 6), make_timestamp(1, 10)),
        (make_timestamp(2, 5, 59), make_timestamp(1, 10)),
    )
    job = DailyRegionClose(
        spark, str(tmp_path), *inputs.clean_once("products", "sellers")
    )
    ingest_rows(job, inputs.raw("sale_feed").where("event_id = 0"))
    assert rows(job.late_sales().read()) == [
        ("O1", "P1", 2, 1.5, make_timestamp(1, 10))
    ]
    ingest_rows(job, inputs.raw("sale_feed").where("event_id = 1"))
    assert rows(job.late_sales().read()) == []
    assert rows(job.result()) == [("North", datetime.date(2025, 1, 1), 1, 3.0, 0, 0.0)]


def test_monthly_report_is_published_after_every_batch(spark, tmp_path):
    inputs = make_synthetic_shop(
        spark,
        tmp_path,
        (make_timestamp(1, 9), make_timestamp(1, 9)),
        (make_timestamp(2, 9), make_timestamp(2, 9)),
    )
    job = LiveMonthlyReport(spark, str(tmp_path), inputs.clean("products"))
    for event_id, expected_line in enumerate(["Tea,1,1.5,1,1.5", "Tea,1,3.0,2,1.5"]):
        ingest_rows(job, inputs.raw("sale_feed").where(col("event_id") <= event_id))
        assert exported_lines(tmp_path / "Monthly_Report.csv") == [
            "category,month,sum,count,max",
            expected_line,
        ]
