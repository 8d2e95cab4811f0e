"""Tests for safeguards against overwriting files, skipping data and repeating work. All files are synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest

from salesloom import ReportJob, cli
from salesloom.errors import ReportError, SalesloomError, SourceError
from salesloom.functions.amounts import round_float_noise
from salesloom.models.mixes import cluster_mixes
from salesloom.models.seasonality import forecast_counts
from salesloom.sources.formats import SavedTable, save
from tests.support import (
    exported_lines,
    get_file_mtimes,
    rows,
    session_with,
    write_file,
)
from tests.test_report_job import EXPECTED, PRODUCTS, ROLES, SALES


@pytest.fixture
def job(tmp_path):
    files = {
        "sales.csv": SALES,
        "products.csv": PRODUCTS,
        "sellers.csv": "SellerID,SellerName\n1,Inés\n2,Omar\n3,Zoe",
    }
    return ReportJob(
        [write_file(tmp_path / "in", *file) for file in files.items()],
        ROLES,
        str(tmp_path / "out"),
    )


@pytest.mark.parametrize(
    "change",
    [{"columns": replace(ROLES, seller="Seler")}, {"keys": ["ProductId", None]}],
)
def test_misspelled_role_column_or_join_key_writes_nothing(spark, job, change):
    with pytest.raises(SalesloomError, match="column"):
        replace(job, **change).run(spark)
    assert not Path(job.out_dir).exists()


def test_oversized_pivot_keeps_long_format_reports_without_rereading_outputs(
    spark, job, monkeypatch
):
    monkeypatch.setattr(
        SavedTable, "read", lambda table, _: pytest.fail(f"{table.path} was read back")
    )
    with pytest.raises(ReportError, match="more than 2 values"):
        job.run(session_with(spark, {"spark.sql.pivotMaxValues": "2"}))
    written_reports = {
        path.stem: exported_lines(path)
        for path in Path(job.out_dir).glob("*Report.csv")
    }
    assert written_reports == {
        name: lines for name, lines in EXPECTED.items() if name != "Sellers_Report"
    }


def test_cli_separates_same_named_files_and_counts_rejects(
    spark, job, tmp_path, capsys
):
    input_paths = [
        write_file(tmp_path, f"{month}/sales.csv", f"price,Price\n{month},1\n")
        for month in ("jan", "feb")
    ]
    assert (
        cli.main(["clean", *input_paths, "--out", job.out_dir, "--case-sensitive"]) == 0
    )
    cleaned_paths = capsys.readouterr().out.splitlines()
    assert list(map(exported_lines, cleaned_paths)) == [
        ["price,Price", "jan,1"],
        ["price,Price", "feb,1"],
    ]

    role_args = [
        "--category",
        "Category",
        "--seller",
        "SellerName",
        "--price",
        "Price",
        "--quantity",
        "Quantity",
    ]
    assert (
        cli.main(
            [
                "report",
                *job.sources,
                *role_args,
                "--date",
                "SaleDate",
                "--out",
                job.out_dir,
            ]
        )
        == 0
    )
    assert "unreadable price or date: 1," in capsys.readouterr().err


@pytest.mark.parametrize(
    "foreign", ["part-numbers.csv", "my_notes.txt", "_notes.txt", "old/report.xlsx"]
)
@pytest.mark.parametrize("earlier", [None, "xlsx"])
def test_rerun_does_not_delete_unrelated_files(spark, tmp_path, foreign, earlier):
    if earlier:
        save(spark.range(3).coalesce(1), f"{tmp_path}/out", earlier)
    write_file(tmp_path / "out", foreign, "keep me")
    original_mtimes = get_file_mtimes(tmp_path)
    with pytest.raises(SourceError, match="not an earlier output"):
        save(spark.range(1), f"{tmp_path}/out", "csv")
    assert get_file_mtimes(tmp_path) == original_mtimes


def test_six_year_old_sales_still_affect_forecast(spark):
    def run_forecast(old_events):
        events_expr = f"if(id < 24, {old_events}, 100) AS events"
        counts_df = spark.range(84).selectExpr(
            "'tea' AS series", "2018 * 12 + int(id) AS month_no", events_expr
        )
        return [
            row.forecast
            for row in forecast_counts(counts_df, 3, 3).orderBy("month_no").collect()
        ]

    steady = run_forecast(100)
    declining = run_forecast(400)
    assert steady == pytest.approx([100] * 6, rel=0.1)
    assert all(abs(a - b) > 0.5 for a, b in zip(steady, declining))


def test_clustering_raises_when_not_converged(spark):
    mixes_df = spark.range(1, 40).selectExpr(
        "map('a', id / 40, 'b', 1 - id / 40) AS mix"
    )
    with pytest.raises(ReportError, match="not settled"):
        cluster_mixes(mixes_df, 3, max_passes=1)


def test_rounding_large_sums_preserves_fractional_cents(spark):
    sums_df = spark.createDataFrame(
        [(600_000_000.004,), (600_000_000.0100001,)], "amount double"
    )
    assert rows(sums_df.selectExpr(round_float_noise("amount"))) == [
        (600_000_000.004,),
        (600_000_000.01,),
    ]
