"""Check all three reports against hand-calculated results for one quarter of a fictional shop, in four CSV files."""

from dataclasses import replace

import pytest

from salesloom import ReportColumns, ReportJob
from tests.support import exported_records, write_file

# One entry per product: (category, seller, price, {month: quantity sold}).
PRODUCTS = [
    ("Electrónica", "Ana", 899, {1: 2, 2: 1, 3: 1}),
    ("Hogar", "Bruno", 120, {1: 3, 2: 2, 3: 1}),
    ("Ropa", "Carla", 45.5, {1: 1, 2: 3}),
    ("Deportes", "Carla", 25, {1: 4, 3: 6}),
    ("Electrónica", "Ana", 1250, {1: 1, 3: 2}),
    ("Hogar", "Bruno", 60, {2: 2, 3: 3}),
    ("Ropa", "Diego", 15, {2: 5, 3: 4}),
    ("Deportes", "Diego", 340, {2: 1, 3: 2}),
]


@pytest.fixture(scope="module")
def job(tmp_path_factory):
    folder = tmp_path_factory.mktemp("quarter")
    sales = ["Product,Quantity,Price,Date"]
    products = ["Product,Category,SellerID"]
    for product_id, (category, seller, price, monthly_sales) in enumerate(PRODUCTS):
        products.append(f"{product_id},{category},{seller[0]}")
        sales += [
            f"{product_id},{quantity},{price},2026-0{month}-15"
            for month, quantity in monthly_sales.items()
        ]
    files = {
        "sales.csv": sales,
        "products.csv": products,
        "sellers.csv": [
            "SellerID,Seller,Region",
            "A,Ana,North",
            "B,Bruno,South",
            "C,Carla,East",
            "D,Diego,North",
        ],
        "regions.csv": ["Region,Manager", "North,Nora", "South,Sam", "East,Eli"],
    }
    sources = [
        write_file(folder, name, "\n".join(lines)) for name, lines in files.items()
    ]
    return ReportJob(
        sources,
        ReportColumns("Category", "Seller", "Price", "Quantity", date="Date"),
        f"{folder}/out",
    )


@pytest.fixture(scope="module")
def run(spark, job):
    return job.run(spark)


def read_report_lines(result, report_name):
    return [
        " ".join(cell.removesuffix(".0") for cell in row)
        for row in exported_records(result.reports[report_name].path)
    ]


def test_monthly_report(run):
    assert read_report_lines(run, "Monthly_Report") == [
        "Category Month sum count max",
        "Deportes 1 25 1 25",
        "Ropa 1 45.5 1 45.5",
        "Hogar 1 120 1 120",
        "Electrónica 1 2149 2 1250",
        "Ropa 2 60.5 2 45.5",
        "Hogar 2 180 2 120",
        "Deportes 2 340 1 340",
        "Electrónica 2 899 1 899",
        "Ropa 3 15 1 15",
        "Hogar 3 180 2 120",
        "Deportes 3 365 2 340",
        "Electrónica 3 2149 2 1250",
    ]


def test_sellers_report(run):
    assert read_report_lines(run, "Sellers_Report") == [
        "Seller Deportes Electrónica Hogar Ropa All",
        "Ana 0 5197 0 0 5197",
        "Bruno 0 0 480 0 480",
        "Carla 50 0 0 91 141",
        "Diego 680 0 0 30 710",
        "All 730 5197 480 121 6528",
    ]


def test_detailed_sellers_report(run):
    assert read_report_lines(run, "Detailed_Sellers_Report") == [
        "Seller Category sum count max",
        "Diego Deportes 680 2 340",
        "Diego Ropa 30 2 15",
        "Carla Ropa 91 2 45.5",
        "Carla Deportes 50 2 25",
        "Bruno Hogar 480 5 120",
        "Ana Electrónica 5197 5 1250",
    ]


def test_revenue_by_seller(spark, job, tmp_path):
    result = replace(job, measure="total", out_dir=str(tmp_path)).run(
        spark, only=["Sellers_Report"]
    )
    assert [row.split()[-1] for row in read_report_lines(result, "Sellers_Report")] == [
        "All",
        "7346",
        "1020",
        "432",
        "1155",
        "9953",
    ]
