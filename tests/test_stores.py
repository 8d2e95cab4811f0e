"""Tests for stored tables under reruns and interrupted writes, and for the jobs' side outputs."""

import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from salesloom import workspace
from salesloom.errors import ColumnError
from salesloom.plans import loading, maintenance, merging, quality, reporting
from salesloom.sources.keyed_table import KeyedTable
from salesloom.sources.period_store import PeriodPartitionedTable
from tests import by_hand
from tests.support import (
    assert_same_rows,
    exported_lines,
    get_file_mtimes,
    rows,
    read_parquet_rows,
    read_table_rows,
    write_tables,
)

NOON = datetime.datetime(2024, 5, 1, 12)
SPARK_ERRORS = (PySparkException, Py4JJavaError)


def test_intermediate_results_are_staged_in_checkpoint_dir(spark):
    staged_df = workspace.stage(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )


def test_keyed_table_upserts_and_deletes_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k string, v int", ["k"], compact_after=2)
    batches = [
        [("a", 1), ("a", 2), (None, 3)],
        [("a", 4), ("b", 5)],
        [(None, -1)],
        [("b", -1)],
        [("b", 6), (None, 7)],
    ]
    expected = []
    for version, batch in enumerate(batches):
        assert table.next_version() == version
        table.upsert(
            version, spark.createDataFrame(batch, table.schema), deleted="v < 0"
        )
        assert_same_rows(table.read(before=version), expected)
        expected = [row for row in expected if row[0] not in dict(batch)] + [
            row for row in batch if row[1] >= 0
        ]
    assert_same_rows(table.read(), expected)


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k bigint, v bigint", ["k"])
    table.upsert(0, spark.range(2).selectExpr("id AS k", "id AS v"))
    original_mtimes = get_file_mtimes(tmp_path)
    table.upsert(0, spark.range(2).selectExpr("id AS k", "id AS v"))
    assert get_file_mtimes(tmp_path) == original_mtimes

    with pytest.raises(SPARK_ERRORS):
        table.upsert(
            1,
            spark.range(8).selectExpr(
                "id AS k", "if(id < 7, 9L, raise_error('stopped')) AS v"
            ),
        )
    assert_same_rows(table.read(), [(0, 0), (1, 1)])
    table.upsert(table.next_version(), spark.range(1).selectExpr("id AS k", "9L AS v"))
    assert_same_rows(table.read(), [(0, 9), (1, 1)])


def test_period_table_overwrites_only_loaded_partitions(spark, tmp_path):
    table = PeriodPartitionedTable(spark, str(tmp_path))
    schema = "period string, v int"
    table.load(spark.createDataFrame([("2024-01", 1), ("2024-02", 2)], schema), 1)
    january_mtimes = get_file_mtimes(tmp_path / "period=2024-01")
    updates_df = spark.createDataFrame([("2024-02", 3), ("2024-03", 4)], schema)
    with pytest.raises(SPARK_ERRORS):
        table.load(
            updates_df.selectExpr(
                "period", "if(v < 4, v, raise_error('stopped')) AS v"
            ),
            2,
        )
    assert_same_rows(table.read().select("v", "load_no"), [(1, 1), (2, 1)])
    for _ in range(2):
        table.load(updates_df, 2)
    assert_same_rows(table.read().select("v", "load_no"), [(1, 1), (3, 2), (4, 2)])
    assert (
        january_mtimes
        and get_file_mtimes(tmp_path / "period=2024-01") == january_mtimes
    )
    with pytest.raises(ColumnError, match="the store holds"):
        table.load(updates_df.drop("v"), 3)


@pytest.mark.parametrize(
    "job",
    [
        maintenance.apply_order_corrections,
        maintenance.upsert_product_catalog,
        maintenance.restate_monthly_report,
    ],
)
def test_maintenance_jobs_are_idempotent(spark, awkward_folder, tmp_path, job):
    first_result = rows(job(spark, awkward_folder, str(tmp_path)))
    assert_same_rows(job(spark, awkward_folder, str(tmp_path)), first_result)


def test_restatement_writes_only_groups_affected_by_corrections(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        order_lines=[
            (f"O{n}", "P1", 1, float(n), f"2024-0{month}-01")
            for n, month in enumerate([1, 2, 2], start=1)
        ],
        products=[("P1", None, "Tea", None)],
        order_corrections=[(1, "O3", "P1", "delete", None, None, None, NOON)],
    )
    result_df = maintenance.restate_monthly_report(spark, folder, f"{tmp_path}/out")
    assert_same_rows(
        result_df.drop("category", "year"),
        [(1, 1.0, 1, 1.0, 1.0, 1, 1.0), (2, 5.0, 2, 3.0, 2.0, 1, 2.0)],
    )
    (change_dir,) = Path(tmp_path, "out/monthly_report").glob("*-change")
    assert [row[:3] for row in read_parquet_rows(change_dir)] == [("Tea", 2024, 2)]


def test_catalog_upsert_counts_changes_and_rejects_missing_ids(spark, tmp_path):
    changes = {
        "P1": "upsert",
        "P2": "delete",
        "P3": "upsert",
        "P4": "upsert",
        "P5": "delete",
        " ": "upsert",
    }.items()
    folder = write_tables(
        tmp_path,
        products=[
            ("P1", "a", None, None),
            ("P1", "b", None, None),
            ("P2", "c", None, None),
        ],
        product_updates=[
            (update_id, *change, "new", None, None, NOON)
            for update_id, change in enumerate(changes)
        ],
    )
    maintenance.upsert_product_catalog(spark, folder, f"{tmp_path}/out")
    assert read_parquet_rows(tmp_path / "out/merge_counts") == [(2, 1, 1)]
    assert [row[0] for row in read_parquet_rows(tmp_path / "out/rejects")] == [5]


def test_corrections_with_missing_ids_are_rejected(spark, awkward_folder, tmp_path):
    maintenance.apply_order_corrections(spark, awkward_folder, str(tmp_path))
    corrections = read_table_rows(awkward_folder, "order_corrections")
    expected_rejects = {
        row[0] for row in corrections if None in map(by_hand.tidied, row[1:3])
    }
    assert (
        expected_rejects
        and {row[0] for row in read_parquet_rows(tmp_path / "rejects")}
        == expected_rejects
    )


def test_accepted_plus_quarantined_lines_equal_cleaned_lines(
    spark, awkward_folder, tmp_path
):
    for _ in range(2):
        quality.quarantine_bad_lines(spark, awkward_folder, str(tmp_path))
    quarantined = [
        row[:-1] for row in read_parquet_rows(tmp_path / "quarantined_lines")
    ]
    cleaned = by_hand.cleaned(read_table_rows(awkward_folder, "order_lines"))
    assert_same_rows(
        read_parquet_rows(tmp_path / "accepted_lines") + quarantined, cleaned
    )


def test_lookup_rows_dropped_by_deduplication_are_saved(spark, tmp_path):
    dropped_rows = [("North", None), ("North", "Zoe"), (None, "Max")]
    folder = write_tables(
        tmp_path, sales_regions=[*dropped_rows, ("North", "Ana"), ("South", None)]
    )
    merging.merge_without_fan_out(spark, folder, f"{tmp_path}/out")
    assert_same_rows(
        read_parquet_rows(tmp_path / "out/passed_over/sales_regions"), dropped_rows
    )


def test_rows_with_unparseable_values_are_saved_as_raw_strings(spark, tmp_path):
    valid_row = (
        "O1",
        "P1",
        "Tea",
        "Ana",
        "1",
        "2.5",
        "2.5",
        "1/5/2024",
        "TRUE",
        "00123",
        None,
    )
    invalid_row = (*valid_row[:4], "one", "2,5", *valid_row[6:])
    loading.load_shop_export(
        spark,
        write_tables(tmp_path, shop_exports=[valid_row, invalid_row]),
        f"{tmp_path}/out",
    )
    assert read_parquet_rows(tmp_path / "out/rejects") == [
        (*invalid_row, ["quantity", "price"])
    ]
    assert len(read_parquet_rows(tmp_path / "out/shop_sales")) == 2


def test_individual_reports_are_exported_in_row_number_order(as_if_large, tmp_path):
    dates = ["2024-02-01", "2024-01-01", "2023-01-09", "2024-02-30", None]
    folder = write_tables(
        tmp_path,
        order_lines=[
            ("O1", f"P{i % 2}", 1, i + 1.0, date) for i, date in enumerate(dates)
        ],
        products=[("P0", None, "Tea", "S0"), ("P1", None, "Cups", "S1")],
        sellers=[("S0", "Ana", None), ("S1", "Bo", None)],
    )
    out_dir = f"{tmp_path}/out"
    reporting.monthly_report(as_if_large, folder, out_dir)
    reporting.sellers_report(as_if_large, folder, out_dir)
    reporting.detailed_sellers_report(as_if_large, folder, out_dir, with_keys=False)
    assert {
        path.stem: " ".join(exported_lines(path)) for path in Path(out_dir).iterdir()
    } == {
        "Monthly_Report": "category,month,sum,count,max Cups,1,2.0,1,2.0 Tea,1,3.0,1,3.0 Tea,2,1.0,1,1.0",
        "Monthly_Report_Losses": "unreadable_dates 1",
        "Sellers_Report": "seller_name,Cups,Tea,All Ana,0.0,9.0,9.0 Bo,6.0,0.0,6.0 All,6.0,9.0,15.0",
        "Detailed_Sellers_Report": "sum,count,max 6.0,2,4.0 9.0,3,5.0",
    }
