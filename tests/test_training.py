"""Test training, saving and scoring on synthetic listings whose prices follow a known formula."""

import json
import math
import shutil
from dataclasses import asdict, replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from forecourt.config import RunConfig
from forecourt.operators import run_reports
from forecourt.plans.comparison import compare_all_runs
from forecourt.plans.search import select_best_point
from forecourt.plans.training import TrainingRun, train
from forecourt.schemas import LISTINGS, PRICE_REQUESTS
from forecourt.sources import run_store
from forecourt.sources.run_store import IncompleteRunError, RunFolder
from tests.helpers import assert_same_rows, index_by_key
from tests.samples import make_listing, generate_listings

BASE_CONFIG = RunConfig(
    param_grid={"n_estimators": (3,), "max_depth": (5,)}, folds=None
)
GRID_SEARCH_CONFIG = replace(
    BASE_CONFIG,
    param_grid={"n_estimators": (3,), "max_depth": (1, 5)},
    alphas=(0.01, 58.0),
    folds=2,
)
START_TIME = datetime(2022, 10, 6, 12)

BASE_REQUEST = {
    "requested_at": START_TIME,
    "make": "Alder",
    "model": "009",
    "year": "2019",
    "mileage": "55000",
}
BASE_REQUEST |= {"color": "Blue", "fuel": "Diesel"}
REQUESTS = [
    BASE_REQUEST | {"request_id": 1},
    BASE_REQUEST | {"request_id": 2},
    BASE_REQUEST | {"request_id": 3, "year": "2009", "mileage": "220000"},
    BASE_REQUEST | {"request_id": 4, "model": "unseen", "color": "Mauve", "year": None},
    BASE_REQUEST
    | {"request_id": 5, "make": "Unseen", "year": "-1e308", "mileage": "1e308"},
    BASE_REQUEST | {"request_id": 6, "make": "None"},
    BASE_REQUEST | {"request_id": 7, "mileage": "55,000"},
]


@pytest.fixture(scope="module")
def listings(table):
    return table(
        LISTINGS,
        [*generate_listings(900), make_listing(1000, make="Lone", model="car")],
    )


@pytest.fixture(scope="module")
def run(listings) -> TrainingRun:
    return train(listings, GRID_SEARCH_CONFIG)


@pytest.fixture(scope="module")
def folder(run, tmp_path_factory) -> RunFolder:
    return run.save(str(tmp_path_factory.mktemp("runs")), START_TIME)


def test_grid_search_scores_all_points_on_same_folds_and_refits_best(run):
    assert [(point.alpha, point.settings.max_depth) for point in run.points] == [
        (0.01, 1),
        (0.01, 5),
        (58, 1),
        (58, 5),
    ]
    fold_sizes = {
        tuple(fold.errors.n_test for fold in point.folds) for point in run.points
    }
    assert len(fold_sizes) == 1 and sum(fold_sizes.pop()) == run.best.errors.n_train
    assert [trial.settings.max_depth for trial in run.trials] == [5, 5]
    assert run.best.alpha == select_best_point(run.points).alpha
    assert run.best.errors.test_mse <= run.best.errors.target_variance / 2


def test_holdout_rows_do_not_leak_into_training(listings):
    baseline_trial = train(listings, BASE_CONFIG).best
    is_test = col("page_id").isin(
        [row.page_id for row in baseline_trial.predictions.where("is_test").collect()]
    )
    perturbed_cols = {
        name: when(is_test, col(name) * 9).otherwise(col(name))
        for name in ("price", "mileage", "tax")
    }
    perturbed_trial = train(
        listings.withColumns(perturbed_cols).repartition(3), BASE_CONFIG
    ).best
    assert_same_rows(
        perturbed_trial.predictions.where("NOT is_test"),
        baseline_trial.predictions.where("NOT is_test"),
    )


def test_model_is_independent_of_cross_validation_and_parallelism(table, configure):
    listings_df = table(LISTINGS, generate_listings(30_000))
    baseline_df = train(listings_df, BASE_CONFIG).best.predictions
    for setting in (
        "leafNodeDefaultParallelism",
        "files.minPartitionNum",
        "shuffle.partitions",
    ):
        configure(f"spark.sql.{setting}", 3)
    assert_same_rows(
        train(listings_df, replace(BASE_CONFIG, folds=2)).best.predictions, baseline_df
    )


def test_equivalent_grid_points_are_fitted_once(listings, tmp_path):
    config = replace(
        BASE_CONFIG,
        param_grid={"n_estimators": (2,), "max_leaf_nodes": (2, 8, 12)},
        folds=2,
    )
    with pytest.warns(UserWarning, match="gives depth 3"):
        run = train(listings, config)
    two_leaves, eight_leaves, twelve_leaves = run.points
    assert (
        all(a is b for a, b in zip(eight_leaves.folds, twelve_leaves.folds))
        and two_leaves.mean_valid_mse > eight_leaves.mean_valid_mse
    )
    effective_settings = json.loads(
        Path(
            run.save(str(tmp_path)).path, run_store.EFFECTIVE_SETTINGS_FILE
        ).read_text()
    )
    assert (
        effective_settings["max_depth"] == 3
        and len(effective_settings["departures"]) == 1
    )


def test_learning_curve_ends_at_final_model_errors(run):
    curve = run.best.learning_curve().sort("tree_no").collect()
    trees = run.best.model.pipeline.stages[-1].trees
    assert [row.n_leaves for row in curve] == [
        (tree.numNodes + 1) // 2 for tree in trees
    ]
    assert curve[-1].train_mse == pytest.approx(run.best.errors.train_mse)
    assert curve[-1].test_mse == pytest.approx(run.best.errors.test_mse)


def test_train_rejects_too_few_listings(table):
    with pytest.raises(ValueError, match="Only 1 listings"):
        train(
            table(LISTINGS, [make_listing(1), make_listing(2, price=0.0)]), BASE_CONFIG
        )


def test_run_reports_on_saved_results_match_training_metrics(spark, run, folder):
    runs_dir = str(Path(folder.path).parent)
    errors_by_alpha = index_by_key(
        run_reports.compute_run_errors(run_store.read_test_results(spark, runs_dir)),
        "alpha_value",
    )
    for trial in run.trials:
        assert errors_by_alpha[trial.alpha]["test_mse"] == pytest.approx(
            trial.errors.test_mse
        )
        assert errors_by_alpha[trial.alpha]["train_mse"] == pytest.approx(
            trial.errors.train_mse
        )
    (best_point,) = run_reports.select_best_grid_points(
        run_store.read_cv_results(spark, runs_dir)
    ).collect()
    assert (best_point.param_max_depth, best_point.cv_mse) == (
        5,
        pytest.approx(select_best_point(run.points).mean_valid_mse),
    )


def test_saved_run_is_ranked_with_its_original_metrics(spark, run, folder, tmp_path):
    ranking = index_by_key(
        compare_all_runs(spark, [str(Path(folder.path).parent)], str(tmp_path)), "alpha"
    )
    for trial in run.trials:
        row = ranking[trial.alpha]
        assert (row["layout"], row["folder"], row["n_rows"]) == (
            "saved",
            folder.name,
            trial.errors.n_test,
        )
        assert row["test_mse"] == pytest.approx(trial.errors.test_mse)
        assert row["cv_mse"] == pytest.approx(
            select_best_point(run.points).mean_valid_mse
        )


def test_loading_incomplete_run_reports_missing_artifacts(spark, folder, tmp_path):
    shutil.copytree(
        folder.path,
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("fill_values", "vocabulary.json"),
    )
    with pytest.raises(IncompleteRunError, match="vocabulary.json, fill_values"):
        RunFolder.at(spark, str(tmp_path / "copy")).load_model()


def test_failed_save_leaves_run_incomplete_and_next_save_overwrites_it(
    spark, run, folder, tmp_path
):
    shutil.copytree(folder.path, tmp_path / folder.name)
    copied_folder = RunFolder.at(spark, str(tmp_path / folder.name))
    failing_df = spark.sql("SELECT int(raise_error('stop'))")
    with pytest.raises(Exception, match="stop"):
        copied_folder.save(run.best.model, failing_df, failing_df, failing_df)
    assert run_store.list_complete_runs(spark, str(tmp_path)).isEmpty()

    TrainingRun([run.best]).save(str(tmp_path), START_TIME)
    assert (
        run_store.read_test_results(spark, str(tmp_path)).count()
        == run.best.errors.n_test
    )
    assert run_store.read_cv_results(spark, str(tmp_path)).isEmpty()


def test_save_scores_only_holdout_rows_but_reports_train_and_test_errors(
    spark, run, tmp_path
):
    trial = replace(run.best)
    TrainingRun([trial]).save(str(tmp_path), START_TIME)
    assert "predictions" not in vars(trial)
    assert asdict(trial.evaluation) == pytest.approx(asdict(trial.errors), rel=1e-9)

    saved_df = run_store.read_test_results(spark, str(tmp_path))
    expected_df = trial.predictions.where("is_test").drop("is_test")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/*/test_results").select(*expected_df.columns),
        expected_df,
    )
    ((train_score,),) = saved_df.select("train_score").distinct().collect()
    assert train_score == pytest.approx(trial.errors.train_mse, rel=1e-9)
