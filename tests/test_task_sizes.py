"""Test per-task memory and shuffle volume on synthetic sales data treated as a large table.

The sales are stored in a single file, so a job that aggregates before its first shuffle holds them all in one task.
"""

from collections import defaultdict
from types import SimpleNamespace

import pytest

from salesloom.operators import grouping
from salesloom.operators.joins import chained_join
from salesloom.plans.inputs import SALES_TABLES, InputTables
from salesloom.plans.sql import build_statement
from salesloom.sources.period_store import PeriodPartitionedTable
from tests.support import (
    arrow_rows,
    assert_same_rows,
    run_sql,
    session_with,
    write_tables,
)
from tests.test_scaling import JOBS, EventLog

LINES = 100_000

# Per-task memory limit. A hash table of all order lines, or even just their IDs, exceeds it.
TASK_BYTES = 10 << 20


class TaskLog(EventLog):
    def __init__(self, spark):
        super().__init__(spark)
        self.tasks = defaultdict(list)

    def _note(self, event):
        super()._note(event)
        if metrics := event.get("Task Metrics"):
            self.tasks[event["Stage ID"]].append(metrics)


@pytest.fixture(scope="module")
def sales(tmp_path_factory):
    lines = [
        (
            f"O{n // 3:010d}",
            f"P{n % 3 and n % 499:08d}",
            n % 7,
            n % 50 * 0.25 or None,
            f"2024-0{1 + n % 9}-01",
        )
        for n in range(LINES)
    ]
    duplicates = [("O0000000001", "P00000002", 1, 9.5, "2024-01-01")] * 8_000
    edge_cases = [
        (None, "P00000001", 1, 0.0, None),
        (None, "P00000001 ", 1, -0.0, "NA"),
        (" N/A", None, 2, 1.0, " "),
    ]
    shop_rows = [
        (f"O{n:010d}", f"P{n % 2:08d}", "", "", "1", "2.5", "", "1/1/2024", "", "", "")
        for n in range(200)
    ]
    return write_tables(
        tmp_path_factory.mktemp("sales"),
        order_lines=[*lines, *lines[:100], *duplicates, *edge_cases, (None,) * 5],
        products=[
            (f"P{n % 490:08d}", "Tea", "Drinks", f"S{n % 40}") for n in range(500)
        ],
        sellers=[(f"S{n}", f"Seller {n % 35}", f"Region {n % 6}") for n in range(40)],
        sales_regions=[
            (f"Region {n % 6}", "All" if n % 4 else "Ana") for n in range(7)
        ],
        shop_exports=shop_rows,
    )


@pytest.fixture
def run(request, spark, monkeypatch):
    """Return a function that runs a job and reports its output rows, peak task metrics and shuffled row count."""
    monkeypatch.setattr(grouping, "LARGE_TABLE_BYTES", 100 << 10)
    monkeypatch.setattr(grouping, "BYTES_PER_TASK", 32 << 10)
    monkeypatch.setattr(grouping, "HOT_KEY_ROWS", 2_000)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    def run_with_metrics(job_name, folder):
        session = session_with(spark, settings)
        log = TaskLog(spark)
        tag = request.node.name
        try:
            spark.sparkContext.addJobTag(tag)
            result_table = JOBS[job_name](session, folder).toArrow()
            spark.sparkContext.addJobTag(f"after {tag}")
            session.range(1).collect()
        finally:
            spark.sparkContext.clearJobTags()
        log.wait_for(f"after {tag}")
        tasks = [task for stage in log.stages[tag] for task in log.tasks[stage]]
        shuffle_write_tasks = [
            task
            for task in tasks
            if task["Shuffle Write Metrics"]["Shuffle Records Written"]
        ]
        return SimpleNamespace(
            rows=arrow_rows(result_table),
            task_bytes=max(task["Peak Execution Memory"] for task in tasks),
            task_rows=max(
                task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
            ),
            joined_rows=max(
                task["Shuffle Read Metrics"]["Total Records Read"]
                for task in shuffle_write_tasks
            ),
            shuffled_rows=sum(
                task["Shuffle Write Metrics"]["Shuffle Records Written"]
                for task in tasks
            ),
        )

    return run_with_metrics


def run_and_check(run_job, job_name, folder):
    result = run_job(job_name, folder)
    assert_same_rows(
        result.rows, arrow_rows(run_sql(folder, build_statement(job_name)))
    )
    return result


def test_rollup_stays_within_task_memory_limit(run, sales):
    assert run_and_check(run, "region_seller_rollup", sales).task_bytes < TASK_BYTES


def test_orders_missing_from_shop_export_are_not_shuffled(run, sales):
    assert run_and_check(run, "reconcile_shop_export", sales).shuffled_rows < LINES / 10


def test_product_pairing_skips_ranking_for_small_orders(run, tmp_path):
    lines = [(f"O{n // 3}", f"P{n % 30}", 1, 1.0, None) for n in range(6_000)]
    result = run_and_check(
        run, "products_bought_together", write_tables(tmp_path, order_lines=lines)
    )
    assert result.shuffled_rows < 6 * len(lines)


def test_applying_corrections_stays_within_task_memory_limit(run, sales):
    assert run_and_check(run, "apply_order_corrections", sales).task_bytes < TASK_BYTES


def test_cleaning_keeps_tasks_small_for_single_file_with_skewed_duplicates(
    run, tmp_path
):
    lines = [(f"O{n:010d}", "P1", 1, 1.0, "2024-01-01") for n in range(LINES)]
    result = run_and_check(
        run,
        "clean_order_lines",
        write_tables(tmp_path, order_lines=lines + lines[:1] * LINES),
    )
    assert result.task_bytes < TASK_BYTES
    assert result.task_rows < LINES / 4


def test_deriving_totals_stays_within_task_memory_limit(run, sales):
    assert run_and_check(run, "derive_total_month_year", sales).task_bytes < TASK_BYTES


def test_price_imputation_stays_within_task_memory_limit(run, sales):
    result = run("estimate_missing_prices", sales)
    assert sum(row[2] for row in result.rows) == LINES / 50
    assert result.task_bytes < TASK_BYTES


def test_channel_overlap_detection_stays_within_task_memory_limit(run, sales):
    assert (
        run_and_check(run, "consolidate_sales_channels", sales).task_bytes < TASK_BYTES
    )


def test_audit_counts_duplicates_within_task_memory_limit(run, sales):
    assert run_and_check(run, "cleaning_audit", sales).task_bytes < TASK_BYTES


def test_lookup_join_distributes_hot_key_across_tasks(run, sales):
    result = run_and_check(run, "merge_without_fan_out", sales)
    assert result.task_bytes < TASK_BYTES
    assert result.task_rows < LINES / 4


def test_monthly_load_joins_each_line_once_and_distributes_hot_key(run, sales):
    result = run_and_check(run, "monthly_sales_store", sales)
    assert result.joined_rows < LINES / 4
    # Joined rows are shuffled for the partitioned write. Each order line is shuffled twice: to deduplicate and to join.
    joined_row_count = sum(row[2] for row in result.rows)
    assert result.shuffled_rows - joined_row_count < 3 * LINES


@pytest.mark.parametrize("hot_rows", [1, 10**6], ids=["all keys hot", "no key hot"])
def test_sales_store_matches_chained_join(as_if_large, tmp_path, monkeypatch, hot_rows):
    monkeypatch.setattr(grouping, "HOT_KEY_ROWS", hot_rows)
    ids = ["P1", " P1", "P2", "unlisted", None, " ", "NA "]
    days = ["2024-01-31", "2024-02-01", "2024-03-01", "x", None]
    folder = write_tables(
        tmp_path,
        order_lines=[
            *(("O1", product, 1, 2.5, day) for product in ids for day in days),
            (None,) * 5,
        ]
        * 2,
        products=[
            ("P1", "Tea", "Drinks", "S1"),
            ("P1", "Tea", "Gifts", "S9"),
            ("P2", "Mug", None, None),
        ]
        + [(None, "Pot", "Kitchen", "S1"), ("P3", "Rake", "Garden", "S1")],
        sellers=[("S1", "Ana", "North"), ("S1", "Ann", None), (None, "Omar", "North")],
        sales_regions=[("North", "Zoe"), ("North", "Inés"), (None, "Kim")],
    )
    JOBS["monthly_sales_store"](as_if_large, folder, f"{tmp_path}/out")
    stored_df = (
        PeriodPartitionedTable(as_if_large, f"{tmp_path}/out/sales_store")
        .read()
        .drop("period", "load_no")
    )
    expected_df = chained_join(
        [InputTables(as_if_large, folder).clean(name) for name in SALES_TABLES]
    )
    assert stored_df.dtypes == expected_df.dtypes
    assert_same_rows(stored_df, expected_df.collect())
