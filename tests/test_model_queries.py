"""Tests for the predefined model training queries, evaluated by accuracy on held-out rows."""

import inspect
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from forecourt.config import RunConfig
from forecourt.queries import cleaning_sql, models, preparation_sql
from forecourt.queries.shared_sql import PRICED_LISTINGS
from forecourt.schemas import LISTING_KEY
from tests.helpers import index_by_key, run_sql

SMALL_CONFIG = RunConfig(folds=None).with_trees(n_estimators=10)


@pytest.fixture(scope="module")
def run_path(spark, small_snapshot) -> str:
    return models.train_and_save_run(spark, small_snapshot, SMALL_CONFIG).path


def mse(predictions: pd.DataFrame) -> float:
    return ((predictions.true_log_price - predictions.predicted_log_price) ** 2).mean()


def test_predict_prices_defaults_to_five_fold_cross_validation(
    spark, tiny_snapshot, monkeypatch
):
    scoring_spy = Mock(wraps=models.scoring.price_requests)
    monkeypatch.setattr(models.scoring, "price_requests", scoring_spy)
    default_config = (
        inspect.signature(models.predict_prices).parameters["config"].default
    )
    assert (
        default_config
        == inspect.signature(models.train_price_model).parameters["config"].default
    )
    assert not models.predict_prices(
        spark, tiny_snapshot, config=default_config.with_trees(n_estimators=2)
    ).isEmpty()
    (grid_point,) = spark.read.parquet(
        f"{scoring_spy.call_args.args[0]}/cv_results"
    ).collect()
    assert (
        len(grid_point.test_scores),
        grid_point.param_max_depth,
        grid_point.effective_depth,
    ) == (5, 6, 3)


def test_grid_search_flags_first_best_point_and_evaluates_refit_model(
    spark, tiny_snapshot
):
    grid = models.DEPTH_GRID_CONFIG.with_trees(n_estimators=6).param_grid | {
        "max_depth": (1, 3, 9)
    }
    config = replace(
        models.DEPTH_GRID_CONFIG,
        param_grid=grid | {"min_samples_split": (2, 9, 10)},
        folds=2,
    )
    scores = models.full_grid_search(spark, tiny_snapshot, config).toPandas()
    assert (
        len(scores) == 18
        and scores.test_mse.nunique() == 1
        and (scores.test_mse < scores.target_variance).all()
    )
    assert (
        list(
            scores.sort_values(["point_rank", "max_depth", "min_samples_split"]).is_best
        )
        == [1] * 2 + [0] * 16
    )
    for _, scores_by_depth in scores.sort_values("max_depth").groupby(
        ["fold", "min_samples_split"]
    ):
        assert (np.diff(scores_by_depth.train_mse) < 0).all()


def test_training_error_decreases_with_tree_count_in_each_fold(spark, tiny_snapshot):
    grid = models.TREE_COUNT_GRID_CONFIG.param_grid | {"n_estimators": (1, 4, 10)}
    scores = models.tree_count_sweep(
        spark,
        tiny_snapshot,
        replace(models.TREE_COUNT_GRID_CONFIG, param_grid=grid, folds=2),
    )
    scores = scores.toPandas().sort_values("n_estimators")
    assert len(scores) == 6 and list(scores[scores.is_best].point_rank) == [1, 1]
    assert all(
        (np.diff(fold_scores.train_mse) < 0).all()
        for _, fold_scores in scores.groupby("fold")
    )
    assert (scores.test_mse <= scores.target_variance / 2).all()


def test_architectures_beat_baseline_and_are_ranked_by_test_mse(spark, tiny_snapshot):
    report = models.compare_architectures(
        spark, tiny_snapshot, config=SMALL_CONFIG
    ).toPandas()
    assert len(report) == 7 and report.n_test.nunique() == 1
    assert (report.test_mse <= report.target_variance / 2).all()
    assert (report.test_mse.rank(method="min") == report.test_rank).all()


def test_explained_variance_increases_with_component_count(spark, tiny_snapshot):
    report = models.component_sweep(
        spark, tiny_snapshot, config=SMALL_CONFIG
    ).toPandas()
    report = report.set_index("setting").loc[["1", "2", "0.99"]]
    assert (
        list(report.n_components[:2]) == [1, 2]
        and report.explained_ratio.is_monotonic_increasing
    )
    assert report.explained_ratio["0.99"] > 0.99
    assert report.test_mse["0.99"] < min(
        report.test_mse["1"], report.target_variance["0.99"] / 2
    )


def test_predicted_prices_are_close_to_comparable_listings(
    spark, small_snapshot, run_path
):
    sql = f"""
        SELECT request_id, usual FROM ({preparation_sql.VALIDATE_REQUESTS}) LEFT JOIN (
            SELECT make, model, vehicle_year AS year, avg(log_price) AS usual FROM {PRICED_LISTINGS}
            GROUP BY ALL HAVING count(*) >= 5) USING (make, model, year)
        WHERE status = 'ok'"""
    expected = index_by_key(run_sql(sql, small_snapshot), "request_id")
    prices = index_by_key(
        models.predict_prices(spark, small_snapshot, run_path), "request_id"
    )
    assert prices.keys() == expected.keys()
    errors = [
        abs(np.log(prices[key]["predicted_price"]) - row["usual"])
        for key, row in expected.items()
        if row["usual"]
    ]
    assert len(errors) >= 100 and np.median(errors) <= 0.25


def test_new_listing_predictions_beat_baseline(spark, small_snapshot):
    scored = models.value_new_listings(
        spark, small_snapshot, config=SMALL_CONFIG
    ).toPandas()
    expected = run_sql(
        f"FROM ({cleaning_sql.CLEAN_INCREMENTAL}) WHERE make || model IS NOT NULL",
        small_snapshot,
    )
    assert sorted(zip(scored.page_id, scored.download_date)) == sorted(
        index_by_key(expected, *LISTING_KEY)
    )
    assert (scored.predicted_price > 0).all() and (
        scored.log_error.notna() == (scored.price > 0)
    ).all()
    assert (scored.log_error**2).mean() <= 0.6 * np.log(
        scored.price[scored.price > 0]
    ).var(ddof=0)


def test_reloaded_run_produces_identical_predictions(spark, tiny_snapshot):
    prices = models.run_artifacts_roundtrip(
        spark, tiny_snapshot, config=SMALL_CONFIG
    ).toPandas()
    assert set(prices.folder) == {"Lasso_GradientBoostingRegressor_202210061200"}
    assert (prices.price_before > 0).all() and (
        prices.price_before == prices.price_after
    ).all()
