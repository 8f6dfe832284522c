"""Queries that train and apply price models. All except the grid searches train full-size ensembles."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from forecourt.config import (
    DEPTH_GRID_CONFIG,
    PRODUCTION_CONFIG,
    TREE_COUNT_GRID_CONFIG,
    RunConfig,
)
from forecourt.operators.cleaning import clean_listings
from forecourt.plans import experiments, promotion, repeating, scoring
from forecourt.plans.cleaning import pending_rows
from forecourt.plans.search import build_fold_report
from forecourt.plans.training import TrainingRun, train, train_from_csv
from forecourt.queries.defaults import TODAY, NO_SEARCH_CONFIG
from forecourt.queries.pages import page_parser
from forecourt.queries.preparation import acceptable_requests
from forecourt.queries.storage import export_snapshot_listings
from forecourt.queries.workspace import create_scratch_warehouse, unpack_run_archive
from forecourt.schemas import LISTING_KEY, SEGMENT_KEY
from forecourt.sources.run_store import RunFolder
from forecourt.sources.scratch import create_scratch_dir
from forecourt.sources.snapshot import read_table

PREDICTION_COLUMNS = (
    *LISTING_KEY,
    *SEGMENT_KEY,
    "is_test",
    "true_log_price",
    "predicted_log_price",
)
DEPTH_AND_LEAF_GRID = {"max_depth": (2, 6), "min_samples_leaf": (9, 60)}

# Tune tree structure with 100 trees, as in ``DEPTH_GRID_CONFIG``; the tree count is tuned in a separate sweep.
SHAPE_SEARCH_CONFIG = RunConfig().with_trees(n_estimators=100)


def train_from_export(
    spark: SparkSession, data_dir: str, config: RunConfig = PRODUCTION_CONFIG
) -> tuple[TrainingRun, RunFolder]:
    """Export the snapshot's listings as CSV, train on the export and save the run."""
    return train_from_csv(
        spark,
        export_snapshot_listings(spark, data_dir),
        create_scratch_dir(spark, "runs"),
        config,
    )


def train_price_model(
    spark: SparkSession, data_dir: str, config: RunConfig = PRODUCTION_CONFIG
) -> DataFrame:
    """Train, cross-validate and save a run from a CSV export; return the best model's predictions."""
    run, _ = train_from_export(spark, data_dir, config)
    return (
        TrainingRun([run.best])
        .predictions()
        .selectExpr(*PREDICTION_COLUMNS, "if(is_test, test_mse, train_mse) AS mse")
    )


def train_shipped_model(
    spark: SparkSession, data_dir: str, config: RunConfig = NO_SEARCH_CONFIG
) -> DataFrame:
    """Train and save the production model (600 small boosted trees) and return its per-iteration learning curve."""
    run = train(read_table(spark, data_dir, "listings"), config)
    run.save(create_scratch_dir(spark, "runs"))
    return run.best.learning_curve()


def fit_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = RunConfig(),
    **tree_params: float
) -> DataFrame:
    """Fit gradient-boosted trees and score every listing. ``tree_params`` are ``TreeSettings`` fields."""
    return _fit_and_predict(
        spark, data_dir, "boosted_trees", config.with_trees(**tree_params)
    )


def fit_random_forest(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = RunConfig(),
    **tree_params: float
) -> DataFrame:
    """Fit a random forest on bootstrap samples and score every listing."""
    return _fit_and_predict(
        spark, data_dir, "random_forest", config.with_trees(**tree_params)
    )


def fit_unbagged_forest(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = RunConfig(),
    **tree_params: float
) -> DataFrame:
    """Fit randomised trees, each on the full training set, and score every listing."""
    return _fit_and_predict(
        spark, data_dir, "unbagged_forest", config.with_trees(**tree_params)
    )


def fit_histogram_boosting(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = RunConfig(),
    **tree_params: float
) -> DataFrame:
    """Fit small boosted trees on finely binned features and score every listing."""
    return _fit_and_predict(
        spark, data_dir, "histogram_boosting", config.with_trees(**tree_params)
    )


def grid_search_cv(
    spark: SparkSession,
    data_dir: str,
    param_grid: Mapping[str, Sequence[float]] = DEPTH_AND_LEAF_GRID,
    folds: int = 5,
    config: RunConfig = SHAPE_SEARCH_CONFIG,
    work_dir: str | None = None,
) -> DataFrame:
    """Run a grid search, refit and save the best model, and return the scores for every grid point and fold.

    The default config has no leaf limit, so trees can reach each requested depth. Pass the ``work_dir``
    of an interrupted search to resume it without repeating completed fits.
    """
    config = replace(
        config, param_grid={**config.param_grid, **param_grid}, folds=folds
    )
    return build_fold_report(
        spark,
        _run_grid_search(spark, data_dir, config, work_dir).points,
        list(param_grid),
    ).drop("is_best")


def full_grid_search(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEPTH_GRID_CONFIG,
    work_dir: str | None = None,
) -> DataFrame:
    """Cross-validate 81 combinations of tree depth and minimum split size, then refit, evaluate and save the best.

    This takes up to 225 fits, so pass a ``work_dir`` to let a restarted search skip the completed ones.
    """
    return _build_tuning_report(
        spark,
        _run_grid_search(spark, data_dir, config, work_dir),
        ["max_depth", "min_samples_split"],
    )


def tree_count_sweep(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = TREE_COUNT_GRID_CONFIG,
    work_dir: str | None = None,
) -> DataFrame:
    """Cross-validate ensembles of 100 to 1,000 boosted trees, then evaluate and save the best.

    The largest ensemble is fitted once per fold and once for the final model, then truncated to get the smaller ones.
    """
    return _build_tuning_report(
        spark, _run_grid_search(spark, data_dir, config, work_dir), ["n_estimators"]
    )


def alpha_sweep(
    spark: SparkSession,
    data_dir: str,
    alphas: Sequence[float] = (0.01, 1.0, 58.0),
    config: RunConfig = NO_SEARCH_CONFIG,
) -> DataFrame:
    """Train once per segment regression alpha, save the best model and return the union of all predictions."""
    run = train(read_table(spark, data_dir, "listings"), replace(config, alphas=alphas))
    run.save(create_scratch_dir(spark, "runs"))
    return run.predictions().selectExpr(
        "alpha", *PREDICTION_COLUMNS, "train_mse", "test_mse"
    )


def compare_architectures(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Rank seven combinations of segment regressor and ensemble by test error, using default ensemble sizes."""
    listings = read_table(spark, data_dir, "listings")
    return experiments.compare_architectures(
        listings, create_scratch_dir(spark, "runs"), config
    )


def component_sweep(
    spark: SparkSession, data_dir: str, config: RunConfig = NO_SEARCH_CONFIG
) -> DataFrame:
    """Measure the accuracy lost by reducing the features to one or two principal components."""
    listings = read_table(spark, data_dir, "listings")
    return experiments.component_sweep(
        listings, create_scratch_dir(spark, "component-sweep"), config
    )


def train_and_save_run(
    spark: SparkSession, data_dir: str, config: RunConfig = NO_SEARCH_CONFIG
) -> RunFolder:
    """Train on the snapshot's listings and save the run."""
    return train(read_table(spark, data_dir, "listings"), config).save(
        create_scratch_dir(spark, "runs")
    )


def predict_prices(
    spark: SparkSession,
    data_dir: str,
    run_path: str | None = None,
    config: RunConfig = PRODUCTION_CONFIG,
) -> DataFrame:
    """Predict a price for each valid request using a saved run, or a new one trained as in ``train_price_model``."""
    run_path = run_path or train_from_export(spark, data_dir, config)[1].path
    requests_df = read_table(spark, data_dir, "price_requests")
    prices_df = scoring.price_requests(
        run_path, requests_df, create_scratch_dir(spark, "rejects")
    )
    return prices_df.selectExpr("request_id", *SEGMENT_KEY, "predicted_price")


def value_new_listings(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    config: RunConfig = NO_SEARCH_CONFIG,
) -> DataFrame:
    """Predict prices for listings pending cleaning, using a model trained on the existing clean listings."""
    listings = read_table(spark, data_dir, "listings")
    (high_water_mark,) = listings.agg(F.max("download_date")).first()
    new_listings = clean_listings(
        pending_rows(
            read_table(spark, data_dir, "raw_listings"), high_water_mark, today
        )
    )
    predictions_df = scoring.value_listings(
        train(listings, config).best.model, new_listings
    )
    return predictions_df.selectExpr(
        *LISTING_KEY, *SEGMENT_KEY, "price", "predicted_price", "log_error"
    )


def run_artifacts_roundtrip(
    spark: SparkSession,
    data_dir: str,
    started_at: datetime = datetime(2022, 10, 6, 12, 0),
    config: RunConfig = NO_SEARCH_CONFIG,
) -> DataFrame:
    """Return each request's predicted price before and after saving and reloading the model."""
    run = train(read_table(spark, data_dir, "listings"), config)
    runs_root = create_scratch_dir(spark, "runs")
    run_name = run.save(runs_root, started_at).name
    loaded_model = RunFolder.named(spark, runs_root, run_name).load_model()
    before_df = run.best.model.price(acceptable_requests(spark, data_dir))
    after_df = loaded_model.price(
        before_df.withColumnRenamed("predicted_price", "price_before")
    )
    return after_df.withColumn("folder", lit(run_name)).selectExpr(
        "request_id", "folder", "price_before", "predicted_price AS price_after"
    )


def repeat_archived_run(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Retrain with the settings of an archived run (the latest by default) and compare the new and archived errors."""
    listings = read_table(spark, data_dir, "listings")
    return repeating.repeat_archived_run(
        listings,
        unpack_run_archive(spark, data_dir),
        create_scratch_dir(spark, "runs"),
        folder,
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    config: RunConfig = NO_SEARCH_CONFIG,
) -> DataFrame:
    """Refresh the tables and retrain; return both runs' predictions for the new listings and the promotion decision."""
    return promotion.retrain_and_promote(
        read_table(spark, data_dir, "page_responses"),
        page_parser(spark, data_dir),
        create_scratch_warehouse(
            spark, data_dir, "fetch_log", "raw_listings", "listings"
        ),
        create_scratch_dir(spark, "refresh"),
        create_scratch_dir(spark, "runs"),
        today,
        config,
    )


def _fit_and_predict(
    spark: SparkSession, data_dir: str, ensemble: str, config: RunConfig
) -> DataFrame:
    return train(
        read_table(spark, data_dir, "listings"), config.for_ensemble(ensemble)
    ).best.scored


def _run_grid_search(
    spark: SparkSession, data_dir: str, config: RunConfig, work_dir: str | None
) -> TrainingRun:
    run = train(read_table(spark, data_dir, "listings"), config, work_dir)
    run.save(create_scratch_dir(spark, "runs"))
    return run


def _build_tuning_report(
    spark: SparkSession, run: TrainingRun, tuned_params: Sequence[str]
) -> DataFrame:
    """Return the scores for every grid point and fold, with the refitted best model's test error on each row."""
    errors = run.best.evaluation
    metric_columns = {
        name: lit(getattr(errors, name)).cast("double")
        for name in ("target_variance", "test_mse")
    }
    return (
        build_fold_report(spark, run.points, tuned_params)
        .drop("fit_seconds")
        .withColumns(metric_columns)
    )
