"""Tests that the report job avoids redundant scans without losing rows. All sales data is synthetic."""

import uuid
from dataclasses import replace
from pathlib import Path

import pytest

from salesloom import ReportJob, Source, workspace
from salesloom.errors import ReportError
from salesloom.functions.dates import ISO_FORMAT
from salesloom.operators.reports import DETAILED_REPORT, MONTHLY_REPORT
from salesloom.session import with_settings
from tests.support import exported_lines, rows, session_with, write_file
from tests.test_report_job import ROLES, read_exports
from tests.test_task_sizes import TaskLog

LINES = 6_000
HEADER = "OrderID,SellerName,Category,Price,Quantity,SaleDate"
AMOUNTS = "Price double, Quantity bigint"


def collect_task_metrics(spark, action):
    """Run `action` and return the metrics of the Spark tasks it triggers."""
    log, tag = TaskLog(spark), uuid.uuid4().hex
    try:
        spark.sparkContext.addJobTag(tag)
        action()
        spark.sparkContext.clearJobTags()
        spark.sparkContext.addJobTag(f"after {tag}")
        spark.range(1).collect()
    finally:
        spark.sparkContext.clearJobTags()
    log.wait_for(f"after {tag}")
    return [task for stage in log.stages[tag] for task in log.tasks[stage]]


def rows_read(spark, action):
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in collect_task_metrics(spark, action)
    )


def make_dated_job(folder, lines, **options):
    source = Source(
        write_file(folder, "sales.csv", "\n".join([HEADER, *lines])), AMOUNTS, **options
    )
    return ReportJob([source], ROLES, f"{folder}/out", date_format=ISO_FORMAT)


def test_writing_rejects_does_not_rescan_valid_rows(spark, tmp_path):
    lines = [f"{n},Ana,Tea,2,1,2026-01-05" for n in range(LINES)]
    valid_job = make_dated_job(tmp_path / "a", lines)
    reject_job = make_dated_job(tmp_path / "b", [*lines, "x,Ana,Tea,2,1,someday"])
    baseline_rows_read = rows_read(spark, lambda: valid_job.run(spark, only=[]))
    assert (
        rows_read(spark, lambda: reject_job.run(spark, only=[]))
        < baseline_rows_read + LINES / 10
    )
    assert exported_lines(f"{reject_job.out_dir}/rejects") == [
        HEADER,
        "x,Ana,Tea,2.0,1,someday",
    ]


@pytest.mark.parametrize("clean, copies", [(True, 2), (False, 3)])
def test_rejects_preserve_null_keys_and_duplicates_retained_by_cleaning(
    spark, tmp_path, clean, copies
):
    invalid_lines = [
        ",,Tea,2,1,2026-02-30",
        ",,Tea,2,1,2026-02-30",
        " ,,Tea,2,1,2026-02-30",
    ]
    other_lines = [
        "1,Ana,Tea,2,1,NA",
        "1,Ana,Tea,3,1,",
        ",,,,,",
        "1,,Tea,4,1,2026-02-28",
    ]
    run = make_dated_job(tmp_path, [*invalid_lines, *other_lines], clean=clean).run(
        spark, only=[MONTHLY_REPORT]
    )
    assert [line.strip() for line in exported_lines(run.rejects.path)] == [
        HEADER,
        *[",,Tea,2.0,1,2026-02-30"] * copies,
    ]
    assert (
        sum(
            "2026-02-30" in line
            for line in exported_lines(run.cleaned["clean_sales.csv"].path)
        )
        == copies
    )
    assert exported_lines(run.reports[MONTHLY_REPORT].path)[1:] == ["Tea,2,4.0,1,4.0"]


def test_empty_source_writes_outputs_with_headers(spark, tmp_path):
    run = make_dated_job(tmp_path, []).run(spark)
    assert (
        exported_lines(run.rejects.path)
        == exported_lines(run.cleaned["clean_sales.csv"].path)
        == [HEADER]
    )
    assert [exported_lines(report.path)[1:] for report in run.reports.values()] == [
        [],
        ["All,0.0"],
        [],
    ]


def test_rejects_use_role_columns_renamed_by_join(spark, tmp_path):
    lines = "Item,Price,Quantity,Day,total\ntea,dear,1,2026-01-05,a\ntea,2,1,someday,b\ntea,3,1,2026-01-06,c\n"
    catalog = "Item,Price,Day,Category,SellerName\ntea,none,never,Drinks,Ana\n"
    sources = [
        write_file(tmp_path, "sales.csv", lines),
        write_file(tmp_path, "catalog.csv", catalog),
    ]
    roles = replace(ROLES, price="Price_x", date="Day_x")
    run = ReportJob(
        sources,
        roles,
        f"{tmp_path}/out",
        ["Item"],
        date_format=ISO_FORMAT,
        text_amounts=True,
    ).run(spark, only=[])
    header, *rejected = exported_lines(run.rejects.path)
    assert (header, sorted(rejected)) == (
        "Item,Price_x,Quantity,Day_x",
        ["tea,2,1,someday", "tea,dear,1,2026-01-05"],
    )


def test_stage_with_split_does_not_buffer_rows(spark):
    df, staged_dfs = spark.range(LINES), []
    tasks = collect_task_metrics(
        spark, lambda: staged_dfs.extend(workspace.stage_with_split(df, df.id % 3 == 0))
    )
    assert [staged_df.count() for staged_df in staged_dfs] == [LINES, LINES / 3]
    assert max(task["Peak Execution Memory"] for task in tasks) == 0


def test_with_settings_inherits_config_without_mutating_original_session(spark):
    session = session_with(
        spark,
        {"spark.sql.session.timeZone": "Asia/Tokyo", "fs.example.region": "north"},
    )
    original_conf = session.conf.getAll
    result_df = with_settings(session.range(2), {"spark.sql.shuffle.partitions": "3"})
    assert result_df.sparkSession.conf.getAll == {
        **original_conf,
        "spark.sql.shuffle.partitions": "3",
    }
    assert (rows(result_df), session.conf.getAll) == ([(0,), (1,)], original_conf)


def test_resumed_run_does_not_reaggregate_sales(spark, tmp_path):
    job = make_dated_job(
        tmp_path, [f"{n},Ana,Tea,2,1,2026-01-05" for n in range(LINES)]
    )
    job.run(spark, only=[MONTHLY_REPORT], resume=True)
    assert rows_read(spark, lambda: job.run(spark, resume=True)) < LINES / 10
    assert exported_lines(f"{job.out_dir}/{DETAILED_REPORT}.csv")[1:] == [
        f"Ana,Tea,{2.0 * LINES},{LINES},2.0"
    ]


@pytest.mark.parametrize(
    "lines",
    [
        [],
        [
            ",,Tea,1,1,2026-01-05",
            "1,Ana,,2,1,",
            ",,,,,",
            "1,Zoe,Tea,,1,NA",
            *["1,Ana,Tea,4,1,someday"] * 2,
        ],
    ],
)
def test_resumed_run_matches_uninterrupted_run_on_edge_cases(spark, tmp_path, lines):
    job = make_dated_job(tmp_path, lines)
    job.run(spark, only=[], resume=True)
    assert read_exports(job.run(spark, resume=True)) == read_exports(
        replace(job, out_dir=f"{tmp_path}/whole").run(spark)
    )


@pytest.mark.parametrize("expired", ["part-*", "*"])
def test_expired_staged_aggregates_are_recomputed(spark, tmp_path, expired):
    job = make_dated_job(tmp_path, ["1,Ana,Tea,2,1,2026-01-05"])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob(f"*/stage-*/{expired}"))
    job.run(spark, only=[], resume=True)
    staged_files = [
        path
        for path in set(checkpoint_dir.glob(f"*/stage-*/{expired}")) - existing_paths
        if path.is_file()
    ]
    assert staged_files
    for path in staged_files:
        path.unlink()
    assert read_exports(job.run(spark, only=[DETAILED_REPORT], resume=True))[
        DETAILED_REPORT
    ][1:] == ["Ana,Tea,2.0,1,2.0"]


def test_staged_aggregates_are_not_reused_when_inputs_change(spark, tmp_path):
    make_dated_job(tmp_path, ["1,Ana,Tea,2,1,2026-01-05"]).run(
        spark, only=[], resume=True
    )
    run = make_dated_job(tmp_path, ["1,Ana,Tea,30,1,2026-01-05"]).run(
        spark, only=[DETAILED_REPORT], resume=True
    )
    assert read_exports(run)[DETAILED_REPORT][1:] == ["Ana,Tea,30.0,1,30.0"]


def test_strict_run_fails_again_when_resumed(spark, tmp_path):
    job = replace(make_dated_job(tmp_path, ["1,Ana,Tea,2,1,someday"]), strict=True)
    for _ in range(2):
        with pytest.raises(ReportError, match="unreadable"):
            job.run(spark, resume=True)
