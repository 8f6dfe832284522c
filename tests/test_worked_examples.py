"""Test the built-in queries on small inputs against hand-computed results."""

import math
from collections.abc import Callable
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.queries import fetching, profiles, runs, segments
from forecourt.sources.snapshot import TABLE_SCHEMAS
from tests.helpers import assert_same_rows
from tests.samples import make_listing, make_fetch_row

E = math.e


@pytest.fixture
def snapshot(tmp_path) -> Callable[..., str]:
    def write_snapshot(**tables: list[dict]) -> str:
        for name, rows in tables.items():
            schema = to_arrow_schema(TABLE_SCHEMAS[name])
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_snapshot


def assert_columns_equal(
    result_df: DataFrame, columns: str, *expected_rows: tuple
) -> None:
    assert_same_rows(
        result_df.select(columns.split()),
        [dict(zip(columns.split(), row)) for row in expected_rows],
    )


def make_prediction(
    folder: str, alpha: float, error: float | None, **extra_fields: object
) -> dict:
    predicted = None if error is None else 9 + error
    return {
        "folder": folder,
        "alpha_value": alpha,
        "true_log_price": 9.0,
        "predicted_log_price": predicted,
        **extra_fields,
    }


def make_cv_result(
    folder: str, score: float, depth: float, pruning: float = 0.0
) -> dict:
    params = {"param_max_depth": depth, "param_ccp_alpha": pruning}
    return {
        "folder": folder,
        "candidate": int(depth + 100 * pruning),
        "test_scores": [score],
        **params,
    }


def test_errors_by_segment_and_by_alpha(spark, snapshot):
    rows = [
        make_prediction("A_B_1", 1.0, 1.0, make="X", train_score=0.1),
        make_prediction("A_B_1", 1.0, -3.0, make="X", train_score=0.3),
        make_prediction("A_B_1", 1.0, 2.0),
        make_prediction("A_B_1", 1.0, None, make="X", train_score=9.0),
        make_prediction("A_B_1", 2.0, 0.5, make="X"),
        make_prediction("A_B_2", 1.0, 1.0, make="x"),
        make_prediction("A_B_2", 2.0, None),
    ]
    data_dir = snapshot(test_results=rows)
    assert_columns_equal(
        runs.segment_errors(spark, data_dir),
        "folder alpha_value make n_rows mean_error mse run_mse",
        ("A_B_1", 1.0, "X", 2, -1.0, 5.0, 14 / 3),
        ("A_B_1", 1.0, None, 1, 2.0, 4.0, 14 / 3),
        ("A_B_1", 2.0, "X", 1, 0.5, 0.25, 0.25),
        ("A_B_2", 1.0, "x", 1, 1.0, 1.0, 1.0),
    )
    assert_columns_equal(
        runs.alpha_curve(spark, data_dir),
        "folder alpha_value variable mse",
        ("A_B_1", 1.0, "test", 14 / 3),
        ("A_B_1", 1.0, "train", 0.3),
        ("A_B_1", 2.0, "test", 0.25),
        ("A_B_1", 2.0, "train", None),
    )


def test_pooled_tuning_curve_ignores_sweeps_of_other_parameters(spark, snapshot):
    depth_sweep = [
        make_cv_result("A_B_1", -0.05, 2),
        make_cv_result("A_B_1", -0.03, 6),
        make_cv_result("A_B_2", -0.01, 6),
        make_cv_result("A_B_2", -0.04, 9),
    ]
    pruning_sweep = [
        make_cv_result("A_B_3", -0.07, 6),
        make_cv_result("A_B_3", -0.5, 6, pruning=0.2),
    ]
    data_dir = snapshot(
        cv_results=[*depth_sweep, *pruning_sweep, make_cv_result("A_B_4", -0.06, 4)]
    )
    columns = "parameter parameter_value n_points mean_score"
    assert_columns_equal(
        runs.pooled_tuning_curves(spark, data_dir),
        columns,
        ("max_depth", 2.0, 1, -0.05),
        ("max_depth", 6.0, 2, -0.02),
        ("max_depth", 9.0, 1, -0.04),
        ("ccp_alpha", 0.0, 1, -0.07),
        ("ccp_alpha", 0.2, 1, -0.5),
    )
    filtered_df = runs.pooled_tuning_curves(
        spark, data_dir, ["A_B_3", "A_B_4"], {"ccp_alpha": 0}
    )
    assert_columns_equal(
        filtered_df, columns, ("max_depth", 4.0, 1, -0.06), ("max_depth", 6.0, 1, -0.07)
    )


def test_select_runs_filters_on_best_grid_point_settings(spark, snapshot):
    grid_points = [
        make_cv_result("A_B_1", -0.05, 2),
        make_cv_result("A_B_1", -0.03, 6),
        make_cv_result("A_B_2", -0.01, 2),
        make_cv_result("A_B_2", -0.04, 6),
    ]
    data_dir = snapshot(
        cv_results=grid_points,
        test_results=[make_prediction(f"A_B_{n}", 1.0, 1.0) for n in (1, 2, 3)],
    )
    selected_df = runs.select_runs(
        spark, data_dir, after=None, before=None, settings={"max_depth": 2}
    )
    assert_columns_equal(selected_df, "folder run_no", ("A_B_2", 1))


def test_price_grids(spark, snapshot):
    # The prices are about 3,041, 3,294 and 8,955.
    rows = [
        make_listing(1, mileage=10_000.0, price=E**8.02, engine=1.5),
        make_listing(2, mileage=19_999.0, price=E**8.1, engine=math.nan),
        make_listing(3, mileage=None, price=E**9.1, model="None"),
        make_listing(4, price=0.0),
    ]
    data_dir = snapshot(listings=rows)
    low_bin_mean = (E**8.02 + E**8.1) / 2
    assert_columns_equal(
        profiles.feature_price_grid(spark, data_dir),
        "feature target x_low y_low n_rows mean_target",
        ("vehicle_year", "price", 2017.0, 2500.0, 2, low_bin_mean),
        ("vehicle_year", "price", 2017.0, 7500.0, 1, E**9.1),
        ("vehicle_year", "log_price", 2017.0, 8.0, 2, 8.06),
        ("vehicle_year", "log_price", 2017.0, 9.0, 1, 9.1),
        ("mileage", "price", 10_000.0, 2500.0, 2, low_bin_mean),
        ("mileage", "log_price", 10_000.0, 8.0, 2, 8.06),
        ("engine", "price", 1.5, 2500.0, 1, E**8.02),
        ("engine", "log_price", 1.5, 8.0, 1, 8.02),
    )
    assert_columns_equal(
        profiles.segment_price_grid(spark, data_dir),
        "model feature x_low n_rows mean_log_price min_log_price max_log_price",
        ("k20", "vehicle_year", 2017.0, 2, 8.06, 8.02, 8.1),
        ("k20", "mileage", 10_000.0, 2, 8.06, 8.02, 8.1),
    )


def test_segment_summary_and_slice_of_largest_segment(spark, snapshot):
    rows = [
        make_listing(1, "2022-08-01", dealer="A", price=100.0),
        make_listing(1, "2022-08-08", dealer="A", price=300.0),
        make_listing(2, dealer="nan", price=0.0),
        make_listing(3, dealer="B", model="K20", price=None),
        make_listing(4, model=""),
    ]
    data_dir = snapshot(listings=rows)
    assert_columns_equal(
        profiles.segment_summary(spark, data_dir),
        "model n_rows n_pages n_dealers n_priced median_price",
        ("k20", 3, 2, 1, 2, 200.0),
        ("K20", 1, 1, 1, 0, None),
        (None, 1, 1, 0, 1, 10_000.0),
    )
    segment_df = profiles.segment_slice(spark, data_dir)
    assert_columns_equal(
        segment_df,
        "vehicle_year mileage log_price",
        *((2017.0, 80_000.0, math.log(price)) for price in (100, 300)),
    )


def test_zero_and_understated_mileages(spark, snapshot):
    rows = [
        make_listing(1, mileage=0.0, owners=1.0),
        make_listing(2, mileage=0.0, owners=2.0, model=None),
        make_listing(3, mileage=0.0, owners=math.nan),
        make_listing(4, mileage=0.0, owners=3.0, vehicle_year=1997.0),
        make_listing(5, mileage=0.0, owners=1.0, vehicle_year=2022.0),
        make_listing(6, mileage=5000.0),
        make_listing(7, mileage=15_000.0, price=None),
        make_listing(8, mileage=999.0, vehicle_year=2021.0),
    ]
    data_dir = snapshot(listings=rows)
    assert_columns_equal(
        profiles.zero_mileage_by_owners(spark, data_dir),
        "owners n_listings",
        (1.0, 2),
        (2.0, 0),
    )
    by_age_df = profiles.mileage_outliers_by_age(spark, data_dir)
    assert_columns_equal(
        by_age_df,
        "age n_rows n_outliers mean_km_per_year",
        (5.0, 4, 2, 2000.0),
        (1.0, 1, 1, None),
    )


def test_price_far_from_depreciation_curve_is_flagged_as_outlier(spark, snapshot):
    # Mileage is constant, so the score is -1 for the newer cars (mean log price 10) and 1 for the older ones (mean 8).
    log_prices_by_year = {2020.0: [9.7, 9.7, 9.7, 10.9], 2010.0: [8.0, 8.0, 8.0, 8.0]}
    rows = [
        make_listing(int(year) + n, vehicle_year=year, price=E**log_price)
        for year, log_prices in log_prices_by_year.items()
        for n, log_price in enumerate(log_prices)
    ]
    outliers_df = segments.price_outliers(spark, snapshot(listings=rows))
    assert_columns_equal(
        outliers_df,
        "page_id slope intercept expected_price price_ratio",
        (2023, -0.99, 9.0, E**9.99, E**0.91),
    )


def test_depreciation_curve_is_fitted_on_repaired_mileage(spark, snapshot):
    # The older car's mileage is imputed as 9 x 17,000, so age and mileage rise together and the scores are -/+ sqrt(2).
    rows = [
        make_listing(1, vehicle_year=2020.0, mileage=30_000.0, price=E**10),
        make_listing(2, vehicle_year=2012.0, mileage=150.0, price=E**8),
        make_listing(3, model="lone", price=E**7),
    ]
    assert_columns_equal(
        segments.depreciation_curves(spark, snapshot(listings=rows)),
        "model n_rows n_repaired slope intercept typical_price",
        ("k20", 2, 1, -(math.sqrt(2) - 0.01) / 2, 9.0, E**9),
        ("lone", 1, 0, 0.0, 7.0, E**7),
    )


def test_page_fetch_history_deduplicates_rows(spark, snapshot):
    rows = [
        *[make_fetch_row(1, "2022-10-03 09:00")] * 2,
        make_fetch_row(1, "2022-10-04 09:00", hit_firewall=True),
        make_fetch_row(2, "2022-10-04 10:00", page_exists=False),
    ]
    assert_columns_equal(
        fetching.page_fetch_history(spark, snapshot(fetch_log=rows)),
        "page_id n_requests n_ok first_ts last_ts last_status",
        (1, 2, 1, datetime(2022, 10, 3, 9), datetime(2022, 10, 4, 9), "blocked"),
        (2, 1, 0, datetime(2022, 10, 4, 10), datetime(2022, 10, 4, 10), "not_found"),
    )
