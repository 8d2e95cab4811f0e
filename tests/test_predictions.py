"""Tests for the prediction models, evaluated on held-out data."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from salesloom.models import token_votes
from salesloom.models.features import extract_column_features, extract_name_features
from salesloom.plans import predictions
from salesloom.plans.inputs import InputTables
from tests.awkward import make_edge_case_tables
from tests.awkward_uploads import make_edge_case_uploads
from tests.by_hand import ReferenceFile, tidied
from tests.support import (
    assert_same_rows,
    rows,
    session_with,
    read_table_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def awkward_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        **make_edge_case_tables(seed=11),
        uploads=make_edge_case_uploads(seed=11),
    )


def sales(spark, folder):
    merged_df = InputTables(spark, folder).merged("products").rows()
    return (
        merged_df.select("seller_id", "category", "year", "month").toArrow().to_pandas()
    )


@pytest.mark.parametrize(
    "tables, least",
    [("awkward_folder", 0), ("medium_tables", 0.55), ("large_tables", 0.75)],
)
def test_predicts_categories_for_held_out_products(
    spark, request, tmp_path, tables, least
):
    folder = request.getfixturevalue(tables)
    result = rows(predictions.predict_product_category(spark, folder, str(tmp_path)))
    products = {
        tuple(map(tidied, row[:3])) for row in read_table_rows(folder, "products")
    }
    assert_same_rows(
        [row[:3] for row in result], [row for row in products if None not in row[:2]]
    )
    assert {row[3] for row in result} <= {row[2] for row in result} - {None}
    assert all(0 <= row[4] <= 1 for row in result)
    accuracy = np.mean([row[2] == row[3] for row in result if row[2] is not None])
    assert accuracy >= least
    assert spark.read.parquet(
        f"{tmp_path}/category_accuracy"
    ).first().accuracy == pytest.approx(accuracy)


def test_category_prediction_has_no_label_leakage(spark, tmp_path):
    kettle_rows = [
        ("P1", f"kettle {size}", "Kitchen", None) for size in ("small", "large", "huge")
    ]
    kettle_result = rows(
        predictions.predict_product_category(
            spark, write_tables(tmp_path / "alone", products=kettle_rows)
        )
    )
    assert {row[3:] for row in kettle_result} == {(None, None)}
    folder = write_tables(
        tmp_path / "two", products=[*kettle_rows, ("P2", "rake", "Garden", None)]
    )
    result = {
        (row[0], row[3])
        for row in rows(predictions.predict_product_category(spark, folder))
    }
    assert result == {("P1", "Garden"), ("P2", "Kitchen")}


def test_category_prediction_is_deterministic_and_saved_model_labels_new_names(
    spark, medium_tables, tmp_path
):
    first_result = rows(
        predictions.predict_product_category(spark, medium_tables, str(tmp_path))
    )
    other_session = session_with(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    )
    assert_same_rows(
        predictions.predict_product_category(other_session, medium_tables), first_result
    )

    _, name, _, predicted, _ = max(first_result, key=lambda row: row[4])
    features_df = extract_name_features(
        spark.createDataFrame([(1, name)], "id int, name string"), "name"
    )
    labelled_df = token_votes.predict(
        features_df, spark.read.parquet(f"{tmp_path}/category_model"), ["id"]
    )
    assert labelled_df.first().prediction == predicted


@pytest.mark.parametrize(
    "tables, least, least_named",
    [
        ("awkward_folder", 0, 0),
        ("medium_tables", 0.85, 0.75),
        ("large_tables", 0.85, 0.75),
    ],
)
def test_predicts_column_roles_for_held_out_sets(
    spark, request, tables, least, least_named
):
    folder = request.getfixturevalue(tables)
    result = rows(predictions.guess_column_roles(spark, folder))
    files = [ReferenceFile(*row) for row in read_table_rows(folder, "uploads")]
    columns = [
        (file.file_id, position, name)
        for file in files
        for position, name in enumerate(file.columns, start=1)
    ]
    assert_same_rows(
        [row[:4] for row in result],
        [(*c, predictions.HEADER_ROLES.get(c[2], "other")) for c in columns],
    )
    assert {row[4] for row in result} <= {*predictions.HEADER_ROLES.values(), "other"}
    assert np.mean([row[3] == row[4] for row in result]) >= least
    assert (
        np.mean([row[3] == row[4] for row in result if row[3] != "other"])
        >= least_named
    )


def test_saved_role_model_labels_new_file(spark, medium_tables, tmp_path):
    predictions.guess_column_roles(spark, medium_tables, str(tmp_path))
    new_rows = [(1, ["2031-01-02", "19.95"]), (1, ["2031-01-03", "24.10"])]
    cells_df = spark.createDataFrame(new_rows, "file_id int, cells array<string>")
    features_df = extract_column_features(
        spark.createDataFrame([(1, 0), (1, 1)], "file_id int, place int"), cells_df
    )
    result_df = token_votes.predict(
        features_df, spark.read.parquet(f"{tmp_path}/role_model"), ["place"]
    )
    assert_same_rows(result_df.drop("confidence"), [(0, "date"), (1, "price")])


@pytest.mark.parametrize("tables", ["awkward_folder", "medium_tables"])
def test_price_estimates_are_close_to_known_prices(spark, request, tables):
    folder = request.getfixturevalue(tables)
    prices = defaultdict(list)
    for product, year, price in rows(
        InputTables(spark, folder).lines().select("product_id", "year", "price")
    ):
        prices[product, year].append(price)
    result = rows(predictions.estimate_missing_prices(spark, folder))
    assert_same_rows(
        [row[:2] for row in result],
        [key for key in prices if None not in key and None in prices[key]],
    )
    within_tolerance = []
    for product, year, missing, priced, estimate, missing_sum in result:
        positive_prices = [
            price for price in prices[product, year] if price and price > 0
        ]
        assert (missing, priced, missing_sum) == (
            prices[product, year].count(None),
            len(positive_prices),
            estimate * missing,
        )
        assert 0 < estimate < math.inf
        if priced >= 5:
            within_tolerance.append(
                abs(estimate / np.median(positive_prices) - 1) <= 0.15
            )
    assert np.mean(within_tolerance) >= 0.9


def test_unpriced_product_falls_back_to_category_or_global_price(spark, tmp_path):
    prices = {"tea": 3.0, "sofa": 900.0, "bed": 500.0, "chai": None, "unlisted": None}
    folder = write_tables(
        tmp_path,
        order_lines=[
            ("O1", product, 1, price, "2024-01-01") for product, price in prices.items()
        ],
        products=[
            ("tea", None, "Drinks", None),
            ("chai", None, "Drinks", None),
            ("chai", "again", "Drinks", None),
        ],
    )
    expected = [("chai", 2024, 1, 0, 3.0, 3.0), ("unlisted", 2024, 1, 0, 500.0, 500.0)]
    assert_same_rows(predictions.estimate_missing_prices(spark, folder), expected)


@pytest.mark.parametrize(
    "tables", ["awkward_folder", "small_tables", "medium_tables", "large_tables"]
)
def test_forecasts_beat_naive_last_month_baseline(spark, request, tables):
    folder = request.getfixturevalue(tables)
    sales_pdf = sales(spark, folder).dropna(subset=["category", "month"])
    counts = (
        sales_pdf.groupby([sales_pdf.category, sales_pdf.year * 12 + sales_pdf.month])
        .size()
        .to_dict()
    )
    cutoff = int(max(month for _, month in counts)) - 3
    forecasts = rows(predictions.forecast_category_sales(spark, folder))
    result = {
        (category, year * 12 + month): values
        for category, year, month, *values in forecasts
    }
    training_categories = {category for category, month in counts if month <= cutoff}
    assert set(result) == {
        (category, cutoff + step)
        for category in training_categories
        for step in range(1, 7)
    }

    total_actual = error = naive_error = 0
    for (category, month), (actual, forecast) in result.items():
        assert 0 <= forecast < math.inf
        assert actual == (
            counts.get((category, month), 0) if month <= cutoff + 3 else None
        )
        if actual is not None:
            total_actual += actual
            error += abs(actual - forecast)
            naive_error += abs(actual - counts.get((category, cutoff), 0))
    assert total_actual < 500 or error < naive_error
    assert total_actual < 50_000 or error <= 0.1 * total_actual


def test_forecasts_ignore_held_out_months(spark, tmp_path):
    def run_forecast(recent):
        line_counts = {
            f"2023-{month:02d}-01": recent if month > 9 else month
            for month in range(1, 13)
        }
        lines = [
            (f"O{n}", "P1", 1, 1.0, date)
            for date, count in line_counts.items()
            for n in range(count)
        ]
        folder = write_tables(
            tmp_path / str(recent),
            order_lines=lines,
            products=[("P1", None, "Tea", None)],
        )
        return rows(predictions.forecast_category_sales(spark, folder).drop("actual"))

    assert_same_rows(run_forecast(recent=1), run_forecast(recent=50))


@pytest.mark.parametrize(
    "tables", ["awkward_folder", "small_tables", "medium_tables", "large_tables"]
)
def test_seller_segments_are_compact_and_converged(spark, request, tmp_path, tables):
    folder = request.getfixturevalue(tables)
    sales_pdf = sales(spark, folder)
    counts = pd.crosstab(sales_pdf.seller_id, sales_pdf.category)
    result = (
        predictions.segment_sellers(spark, folder, str(tmp_path))
        .toPandas()
        .set_index("seller_id")
        .sort_index()
    )
    assert result.line_count.to_dict() == counts.sum(axis=1).to_dict()
    assert set(result.segment) == {1, 2, 3, 4, 5}

    mixes = counts.div(counts.sum(axis=1), axis=0)
    centroids = mixes.groupby(result.segment).mean()
    distances = np.linalg.norm(
        mixes.values[:, None, :] - centroids.values[None, :, :], axis=2
    )
    assigned_distances = distances[np.arange(len(result)), result.segment - 1]
    assert np.allclose(result.distance, assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    assert (assigned_distances**2).sum() <= 0.8 * (
        (mixes - mixes.mean()) ** 2
    ).values.sum()
    expected_mixes = [
        (*key, share) for key, share in centroids.stack().items() if share
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/segment_mixes"), expected_mixes)


@pytest.mark.parametrize("different_mixes, segments", [(1, 1), (3, 3), (5, 5), (6, 5)])
def test_all_segments_are_used_when_one_category_dominates(
    spark, tmp_path, different_mixes, segments
):
    lines, products = [], []
    for seller in range(2 * different_mixes):
        products += [
            (f"{category}{seller}", None, category, f"S{seller}")
            for category in ("tea", "cups")
        ]
        sold_categories = ["tea"] * (2 + seller % different_mixes) + ["cups"]
        lines += [
            (f"O{n}", f"{category}{seller}", 1, 1.0, None)
            for n, category in enumerate(sold_categories)
        ]
    result_df = predictions.segment_sellers(
        spark, write_tables(tmp_path, order_lines=lines, products=products)
    )
    assignments = dict(rows(result_df.select("seller_id", "segment")))
    assert len(set(assignments.values())) == segments
    assert all(
        assignments[f"S{seller}"] == assignments[f"S{seller + different_mixes}"]
        for seller in range(different_mixes)
    )


@pytest.mark.parametrize(
    "job",
    [
        predictions.predict_product_category,
        predictions.guess_column_roles,
        predictions.estimate_missing_prices,
        predictions.forecast_category_sales,
        predictions.segment_sellers,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert rows(job(spark, write_tables(tmp_path))) == []
