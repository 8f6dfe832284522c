"""Queries that compare training runs using their result tables and archived folders."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import run_files, run_reports
from forecourt.operators.bootstrap import Bootstrap
from forecourt.operators.lookups import Lookup
from forecourt.plans import comparison, selection
from forecourt.queries.workspace import unpack_run_archive
from forecourt.session import run_concurrently
from forecourt.sources.run_archive import RunRoot
from forecourt.sources.run_store import save_results
from forecourt.sources.scratch import create_scratch_dir
from forecourt.sources.snapshot import read_table

RUN_COLUMNS = ("ts", "linear_regressor", "ensemble", "n_rows", "test_mse", "train_mse")


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test and train MSE for each archived run and alpha."""
    return comparison.compare_runs(
        spark,
        unpack_run_archive(spark, data_dir),
        create_scratch_dir(spark, "comparison"),
    )


def compare_all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write recent runs in the saved-run layout, then rank them together with archived runs by test MSE."""
    saved_dir = create_scratch_dir(spark, "runs")
    result_dfs = [
        read_table(spark, data_dir, name) for name in ("test_results", "cv_results")
    ]
    archive_dir, _ = run_concurrently(
        spark,
        lambda: unpack_run_archive(spark, data_dir),
        lambda: save_results(*result_dfs, saved_dir),
    )
    return comparison.compare_all_runs(
        spark, [archive_dir, saved_dir], create_scratch_dir(spark, "comparison")
    )


def select_model_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best regressor/ensemble pair, and each pair's best hyperparameters, from the archived runs."""
    return selection.select_model_settings(
        spark, unpack_run_archive(spark, data_dir), create_scratch_dir(spark, "study")
    )


def scan_run_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived run's config, accepting both legacy and current key names."""
    return run_files.configs(
        _read_archived_files(spark, data_dir, run_files.CONFIG_FILE)
    )


def union_run_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the cross-validation records of all archived runs by column name."""
    return run_files.cv_records(
        _read_archived_files(spark, data_dir, run_files.CV_FILE)
    )


def union_run_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the segment coefficients of all archived runs, allowing any number of slopes."""
    return run_files.coefficient_records(
        _read_archived_files(spark, data_dir, run_files.COEFFICIENT_FILE)
    )


def union_run_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the held-out predictions of all archived runs, using the schema of recent runs."""
    return run_files.held_out_records(
        _read_archived_files(spark, data_dir, run_files.TEST_FILE)
    )


def union_run_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the imputation values of all archived runs to track feature drift."""
    return run_files.fill_value_records(
        _read_archived_files(spark, data_dir, run_files.FILL_FILE)
    )


def audit_run_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which archived folders are runs and which of their files are valid."""
    root = RunRoot.at(spark, unpack_run_archive(spark, data_dir))
    return run_files.audit(root.read_files(run_files.KNOWN_FILES), root.list_files())


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test and train MSE for each recent run and alpha."""
    errors_df = run_reports.compute_run_errors(
        read_table(spark, data_dir, "test_results")
    )
    return run_reports.parse_run_folders(errors_df).selectExpr(
        "folder", "alpha_value", *RUN_COLUMNS
    )


def select_runs(
    spark: SparkSession,
    data_dir: str,
    alpha: float = 1.0,
    after: str | None = "202209100000",
    before: str | None = "202210010000",
    stamps: Sequence[str] | None = None,
    linear_regressors: Sequence[str] | None = None,
    ensembles: Sequence[str] | None = None,
    settings: Mapping[str, float | None] | None = None,
) -> DataFrame:
    """Select runs at one alpha by time range, or by the timestamps in ``stamps``, in chronological order.

    If ``settings`` is given, keep only runs whose best grid point has those tree hyperparameter values.
    """
    time_range = (after, before) if stamps is None else (None, None)
    results_df = read_table(spark, data_dir, "test_results")
    if settings:
        matching_df = run_reports.filter_by_tree_settings(
            run_reports.select_best_grid_points(
                read_table(spark, data_dir, "cv_results")
            ),
            settings,
        )
        results_df = (
            Lookup.of(matching_df.select("folder", "candidate"), ["folder"])
            .attach(results_df)
            .dropna(subset="candidate")
        )
    runs_df = run_reports.select_runs(
        results_df, alpha, *time_range, stamps, linear_regressors, ensembles
    )
    return runs_df.selectExpr("folder", *RUN_COLUMNS, "run_no")


def alpha_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test MSE by alpha for runs that evaluated multiple alphas."""
    return run_reports.alpha_curves(read_table(spark, data_dir, "test_results"))


def segment_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's test error by make and model."""
    return run_reports.segment_errors(read_table(spark, data_dir, "test_results"))


def tuning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's train and test scores for every value of each tuned hyperparameter."""
    return run_reports.tuning_curves(read_table(spark, data_dir, "cv_results"))


def tuning_confidence_bands(
    spark: SparkSession, data_dir: str, bootstrap: Bootstrap = Bootstrap()
) -> DataFrame:
    """Compute a 95% bootstrap confidence band for each tuning curve to separate real differences from noise."""
    return run_reports.tuning_bands(
        read_table(spark, data_dir, "cv_results"), bootstrap
    )


def pooled_tuning_curves(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[str] | None = None,
    fixed_params: Mapping[str, float | None] | None = None,
) -> DataFrame:
    """Compute tuning curves per architecture for hyperparameter ranges that span multiple runs.

    Pools the given ``runs``, or by default all runs that tuned the hyperparameter. ``fixed_params``
    holds other hyperparameters constant.
    """
    return run_reports.compute_pooled_tuning_curves(
        read_table(spark, data_dir, "cv_results"), runs, fixed_params
    )


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fold scores and timings per grid point, ranked within each run."""
    return run_reports.cv_summary(read_table(spark, data_dir, "cv_results"))


def best_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each test result to the hyperparameters of its run's best grid point."""
    test_results_df = read_table(spark, data_dir, "test_results").drop(
        "make", "model", "train_score"
    )
    return run_reports.with_best_parameters(
        test_results_df, read_table(spark, data_dir, "cv_results")
    )


def _read_archived_files(
    spark: SparkSession, data_dir: str, file_name: str
) -> run_files.RunFiles:
    return RunRoot.at(spark, unpack_run_archive(spark, data_dir)).read_files(
        [file_name]
    )
