"""End-to-end tests for the report job, using a small synthetic dataset with hand-computed expected reports."""

import uuid
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest

from salesloom import ReportColumns, ReportJob, Source, cli
from salesloom.errors import ReportError, SalesloomError
from salesloom.operators.pivot import pivot_sum
from salesloom.operators.reports import DETAILED_REPORT, MONTHLY_REPORT, SELLERS_REPORT
from salesloom.plans import steps
from tests import by_hand
from tests.support import (
    assert_same_rows,
    exported_lines,
    get_file_mtimes,
    rows,
    session_with,
    read_table_rows,
    write_file,
)
from tests.workbook_samples import sheet_cells, workbook

SALES = """\
 OrderID ,ProductID,Quantity,Price,SaleDate
1,tea,2,4.5,2025-01-05
1, tea ,2,4.50,2025-01-05
2,tea,1,5,2026-01-09
3,mug,3,9.5,2026-01-11
,,,,
4,pot,1,30,2026-02-01
5,pot,NA,20,someday
6,rake,1,,2026-02-03
7,unlisted,1,1000,2026-02-04
"""
PRODUCTS = "ProductID,Category,SellerID\ntea,Drinks,1\nmug,Kitchen,1\npot,Kitchen,2\nrake,Garden,3\n"
SELLERS = [["SellerID", "SellerName"], [1, "Inés "], [2, "Omar"], [3, "Zoe"]]
ROLES = ReportColumns("Category", "SellerName", "Price", "Quantity", date="SaleDate")

EXPECTED = {
    MONTHLY_REPORT: [
        "Category,Month,sum,count,max",
        "Drinks,1,9.5,2,5.0",
        "Kitchen,1,9.5,1,9.5",
        "Garden,2,0.0,0,",
        "Kitchen,2,30.0,1,30.0",
    ],
    SELLERS_REPORT: [
        "SellerName,Drinks,Garden,Kitchen,All",
        "Inés,9.5,0.0,9.5,19.0",
        "Omar,0.0,0.0,50.0,50.0",
        "Zoe,0.0,0.0,0.0,",
        "All,9.5,0.0,59.5,69.0",
    ],
    DETAILED_REPORT: [
        "SellerName,Category,sum,count,max",
        "Zoe,Garden,0.0,0,",
        "Omar,Kitchen,50.0,2,30.0",
        "Inés,Drinks,9.5,2,5.0",
        "Inés,Kitchen,9.5,1,9.5",
    ],
}


@pytest.fixture
def job(tmp_path):
    files = {
        "in/sales.CSV": SALES,
        "in/products.csv": PRODUCTS,
        "in/sellers.xlsx": workbook(SELLERS),
    }
    return ReportJob(
        [write_file(tmp_path, *file) for file in files.items()],
        ROLES,
        str(tmp_path / "out"),
    )


def make_flat_job(folder, content, **options):
    return ReportJob(
        [write_file(folder, "flat.csv", content)],
        replace(ROLES, date=None),
        f"{folder}/out",
        **options,
    )


def read_exports(run):
    return {name: exported_lines(report.path) for name, report in run.reports.items()}


def test_writes_reports_cleaned_copies_and_rejects(as_if_large, job):
    run = job.run(as_if_large)
    assert read_exports(run) == EXPECTED
    assert list(run.cleaned) == [
        "clean_sales.CSV",
        "clean_products.csv",
        "clean_sellers.xlsx",
    ]
    assert len(exported_lines(f"{job.out_dir}/clean_sales.CSV")) == 1 + 7
    assert exported_lines(run.rejects.path) == [
        "OrderID,ProductID,Quantity,Price,SaleDate",
        "5,pot,,20.0,someday",
    ]
    first_order_df = run.merged.where("OrderID = 1").select(
        "SellerName", "Total", "Month", "Year"
    )
    assert rows(first_order_df) == [("Inés", 9.0, 1, 2025)]


def test_revenue_by_year_overwrites_previous_export(spark, job):
    job.run(spark, only=[MONTHLY_REPORT])
    run = replace(job, measure="total", by_year=True, save_cleaned=False).run(
        spark, only=[MONTHLY_REPORT]
    )
    assert read_exports(run)[MONTHLY_REPORT][:4] == [
        "Category,Year,Month,sum,count,max",
        "Drinks,2025,1,9.0,1,9.0",
        "Drinks,2026,1,5.0,1,5.0",
        "Kitchen,2026,1,28.5,1,28.5",
    ]


def test_xlsx_export_writes_numeric_amounts_and_omits_null_cells(spark, job):
    run = replace(job, output_format="xlsx").run(spark, only=[SELLERS_REPORT])
    (path,) = Path(run.reports[SELLERS_REPORT].path).glob("*.xlsx")
    cells = sheet_cells(path.read_bytes())
    assert [cells[row, 1] for row in range(2, 6)] == [
        ("text", name) for name in ("Inés", "Omar", "Zoe", "All")
    ]
    assert (cells[5, 5], cells.get((4, 5))) == (("number", "69.0"), None)


def test_monthly_report_without_date_uses_month_column_or_is_skipped(spark, tmp_path):
    with_month = make_flat_job(
        tmp_path / "a", "SellerName,Category,Price,Quantity,Month\nAna,Tea,2,1,7\n"
    ).run(spark)
    assert read_exports(with_month)[MONTHLY_REPORT] == [
        "Category,Month,sum,count,max",
        "Tea,7,2,1,2",
    ]
    without_month = make_flat_job(
        tmp_path / "b", "SellerName,Category,Price,Quantity\nAna,Tea,2,1\n"
    ).run(spark)
    assert list(without_month.reports) == [SELLERS_REPORT, DETAILED_REPORT]


def test_accepts_all_null_amount_columns(spark, tmp_path):
    run = make_flat_job(
        tmp_path, "SellerName,Category,Price,Quantity\nAna,Tea,,NA\n"
    ).run(spark, only=[DETAILED_REPORT])
    assert read_exports(run)[DETAILED_REPORT][1:] == ["Ana,Tea,0.0,0,"]


def test_explicit_total_column_is_not_recomputed(spark, tmp_path):
    job = make_flat_job(
        tmp_path,
        "SellerName,Category,Price,Quantity,Paid\nAna,Tea,2,3,5\n",
        measure="total",
    )
    run = replace(job, columns=replace(job.columns, total="Paid")).run(
        spark, only=[DETAILED_REPORT]
    )
    assert read_exports(run)[DETAILED_REPORT][1:] == ["Ana,Tea,5,1,5"]
    assert "Total" not in run.merged.columns


def test_supports_price_from_lookup_and_arbitrary_extra_column_names(spark, tmp_path):
    sales = write_file(
        tmp_path,
        "sales.csv",
        "Item,Quantity,SaleDate,total,month\ntea,2,2026-03-01,x,y\ntea,3,,x,y\n",
    )
    catalog = write_file(
        tmp_path,
        "catalog.csv",
        "Item,Price,Category,SellerName,count\ntea,4,Drinks,Ana,9\n",
    )
    run = ReportJob([sales, catalog], ROLES, f"{tmp_path}/out", measure="total").run(
        spark
    )
    assert read_exports(run)[MONTHLY_REPORT][1:] == ["Drinks,3,8,1,8"]
    assert read_exports(run)[DETAILED_REPORT][1:] == ["Ana,Drinks,20,2,12"]


def test_explicit_schema_keeps_codes_as_strings(spark, tmp_path):
    job = make_flat_job(
        tmp_path, "SellerName,Category,Price,Quantity\n007,Tea,2.10,1\n7,Tea,3,1\n"
    )
    job = replace(
        job, sources=[Source(job.sources[0], "Price decimal(9, 2), Quantity int")]
    )
    assert read_exports(job.run(spark, only=[SELLERS_REPORT]))[SELLERS_REPORT][1:3] == [
        "007,2.10,2.10",
        "7,3.00,3.00",
    ]


@pytest.mark.parametrize(
    "change, complaint",
    [
        ({"sources": ["absent.csv"]}, "no such file"),
        ({"sources": ["old.xls"]}, "save it as .xlsx"),
        ({"sources": ["notes.txt"]}, "unsupported file format"),
        ({"output_format": "pdf"}, "output format"),
        ({"measure": "weight"}, "measure"),
        ({"columns": replace(ROLES, seller="sellername")}, "no column named"),
        ({"columns": replace(ROLES, price="ProductID")}, "must be numeric"),
        ({"columns": replace(ROLES, date=None), "by_year": True}, "needs a date"),
        ({"keys": ["Price", None]}, "products.csv has no key column"),
        ({"strict": True}, "unreadable"),
    ],
)
def test_validation_failure_writes_no_report(spark, job, change, complaint):
    with pytest.raises(SalesloomError, match=complaint):
        replace(job, save_cleaned=False, **change).run(spark)
    assert not list(Path(job.out_dir).glob("*Report*"))


@pytest.mark.parametrize("line", ["All,Tea,1,1", "Ana,All,1,1"])
def test_seller_or_category_named_all_raises(spark, tmp_path, line):
    with pytest.raises(ReportError, match="named 'All'"):
        make_flat_job(tmp_path, f"SellerName,Category,Price,Quantity\n{line}\n").run(
            spark
        )


def test_output_never_overwrites_source(spark, tmp_path):
    sources = [
        write_file(tmp_path, name, "k\n1\n") for name in ("a.csv", "clean_a.csv")
    ]
    with pytest.raises(SalesloomError, match="would be replaced"):
        ReportJob(sources, ROLES, str(tmp_path)).run(spark)


def test_resume_reuses_only_complete_up_to_date_outputs(spark, job):
    job.run(spark, only=[MONTHLY_REPORT], resume=True)
    first_mtimes = get_file_mtimes(job.out_dir)
    # Simulate a run interrupted after Spark's commit but before the output was recorded as complete.
    write_file(
        job.out_dir,
        f"Sellers_Report.csv/part-00000-{uuid.uuid4()}-c000.csv",
        "SellerName,Drinks\nInés,9",
    )
    write_file(job.out_dir, "Sellers_Report.csv/_SUCCESS", "")

    second_run = job.run(spark, resume=True)
    assert read_exports(second_run) == EXPECTED
    assert second_run.reused == {*second_run.cleaned, "Monthly_Report.csv", "rejects"}
    second_mtimes = get_file_mtimes(job.out_dir)
    assert first_mtimes.items() <= second_mtimes.items()

    job.run(spark, resume=True)
    assert get_file_mtimes(job.out_dir) == second_mtimes

    write_file("", job.sources[1], PRODUCTS + "unlisted,Garden,3\n")
    assert not job.run(spark, only=[MONTHLY_REPORT], resume=True).reused
    assert (
        not replace(job, by_year=True)
        .run(spark, only=[MONTHLY_REPORT], resume=True)
        .reused
    )


def test_pivot_axes_sort_by_native_type_and_preserve_case(spark):
    sales = [
        (10, "Ropa", Decimal("1.1")),
        (9, "ropa", Decimal("2.2")),
        (9, None, Decimal(5)),
        (None, "x", Decimal(5)),
    ]
    df = spark.createDataFrame(sales, "shop int, category string, price decimal(9, 2)")
    pivot_df = pivot_sum(df, "shop", "category", "price", margins=True)
    assert pivot_df.columns == ["shop", "Ropa", "ropa", "All"]
    lines = [" ".join(map(str, row)) for row in rows(pivot_df)]
    assert lines == ["9 0.00 2.20 2.20", "10 1.10 0.00 1.10", "All 1.10 2.20 3.30"]
    assert pivot_sum(df, "category", "shop", "price").columns == ["category", "9", "10"]


def test_pivot_exceeding_max_values_raises(spark):
    df = (
        session_with(spark, {"spark.sql.pivotMaxValues": "3"})
        .range(4)
        .selectExpr("id", "id AS label")
    )
    with pytest.raises(ReportError, match="more than 3 values"):
        pivot_sum(df, "id", "label", "id")


def test_pivot_sums_prices_by_product_and_year(as_if_large, awkward_folder):
    lines = by_hand.cleaned(read_table_rows(awkward_folder, "order_lines"))
    sales = [
        (line[1], by_hand.day(line[4]).year, line[3] or 0.0)
        for line in lines
        if line[1] and by_hand.day(line[4])
    ]
    products, years = ({sale[axis] for sale in sales} for axis in (0, 1))
    expected = [
        (
            p,
            *(
                sum((s[2] for s in sales if s[:2] == (p, y)), 0.0)
                for y in sorted(years)
            ),
        )
        for p in products
    ]
    assert_same_rows(steps.pivot_sum(as_if_large, awkward_folder), expected)


def test_cli_subcommands(spark, job, small_tables, capsys):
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
    options = ["--date", "SaleDate", "--keys", "-", "SellerID", "--out", job.out_dir]
    assert cli.main(["report", *job.sources, *role_args, *options]) == 0
    assert list(map(exported_lines, capsys.readouterr().out.splitlines())) == list(
        EXPECTED.values()
    )

    assert cli.main(["columns", *job.sources[:2]]) == 0
    assert "possible keys: ProductID" in capsys.readouterr().out
    assert cli.main(["clean", job.sources[0], "--out", f"{job.out_dir}/alone"]) == 0
    assert len(exported_lines(capsys.readouterr().out.strip())) == 1 + 7

    assert cli.main(["jobs"]) == 0
    assert "order_totals: One row per order" in capsys.readouterr().out
    assert cli.main(["jobs", "order_totals"]) == 0
    assert "Returns count negatively" in capsys.readouterr().out
    assert cli.main(["run", "order_totals", small_tables, "--out", job.out_dir]) == 0
    assert read_table_rows(job.out_dir, "order_totals")
    assert cli.main(["run", "no_such_job", small_tables, "--out", job.out_dir]) == 2
    assert "no job named" in capsys.readouterr().err
