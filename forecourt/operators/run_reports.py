"""Reports that compare training runs by their held-out predictions and grid search results."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from forecourt.functions.bins import magnitude_bin
from forecourt.operators.bootstrap import Bootstrap
from forecourt.operators.lookups import Lookup
from forecourt.operators.ordering import numbered, with_positions
from forecourt.schemas import PARAMETER_COLUMNS, SEGMENT_KEY, TREE_PARAMETERS
from forecourt.sources.scratch import checkpoint

# Run folders are named <linear regressor>_<ensemble>_<yyyyMMddHHmm>.
IS_RUN_FOLDER = "size(split(folder, '_')) = 3"

ERROR = "(predicted_log_price - true_log_price)"
SPLITS = ("train", "test")

# Round mean scores to this many decimals so that ties don't depend on the summation order of the folds.
SCORE_DECIMALS = 9


def parse_run_folders(df: DataFrame) -> DataFrame:
    """Keep rows whose ``folder`` is a run name, and parse that name into columns."""
    return df.where(IS_RUN_FOLDER).selectExpr(
        "*",
        "split_part(folder, '_', 3) AS ts",
        "split_part(folder, '_', 1) AS linear_regressor",
        "split_part(folder, '_', 2) AS ensemble",
        "split_part(folder, '_', 1) || split_part(folder, '_', 2) AS architecture",
    )


def compute_run_errors(test_results: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute test and train MSE per run and alpha, ignoring rows with a null prediction."""
    return (
        _drop_null_predictions(test_results)
        .groupBy(*extra_keys, "folder", "alpha_value")
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"avg({ERROR} * {ERROR}) AS test_mse"),
            expr("max(train_score) AS train_mse"),
        )
    )


def select_runs(
    test_results: DataFrame,
    alpha: float | None = None,
    after: str | None = None,
    before: str | None = None,
    stamps: Sequence[str] | None = None,
    linear_regressors: Sequence[str] | None = None,
    ensembles: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``compute_run_errors`` for the runs matching all given filters, numbered chronologically from 1.

    ``after`` and ``before`` are exclusive bounds on the timestamp in the run name.
    """
    runs_df = parse_run_folders(compute_run_errors(test_results))
    filters = (
        (alpha, lambda value: col("alpha_value") == value),
        (after, lambda timestamp: col("ts") > timestamp),
        (before, lambda timestamp: col("ts") < timestamp),
        (stamps, lambda values: col("ts").isin(*values)),
        (linear_regressors, lambda values: col("linear_regressor").isin(*values)),
        (ensembles, lambda values: col("ensemble").isin(*values)),
    )
    for filter_value, build_predicate in filters:
        if filter_value is not None:
            runs_df = runs_df.where(build_predicate(filter_value))
    run_date = expr("left(ts, 8)")
    numbered_df = numbered(
        runs_df, "run_no", [], run_date, ["ts", "folder", "alpha_value"]
    )
    return numbered_df.withColumn("run_no", col("run_no") + 1)


def alpha_curves(test_results: DataFrame) -> DataFrame:
    """Return train and test MSE by alpha, in long format, for runs with more than one alpha."""
    errors_df = compute_run_errors(test_results).selectExpr(
        "*", "count(*) OVER (PARTITION BY folder) AS n_alphas"
    )
    sweeps_df = errors_df.where("n_alphas > 1").withColumnsRenamed(
        {"test_mse": "test", "train_mse": "train"}
    )
    return sweeps_df.unpivot(
        ["folder", "alpha_value"], ["test", "train"], "variable", "mse"
    )


def segment_errors(test_results: DataFrame) -> DataFrame:
    """Compute each run's error per make and model, with its overall MSE. A positive error is an overestimate."""
    run_key = ["folder", "alpha_value"]
    segments_df = checkpoint(
        _drop_null_predictions(test_results)
        .groupBy(*run_key, *SEGMENT_KEY)
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"avg({ERROR}) AS mean_error"),
            expr(f"avg({ERROR} * {ERROR}) AS mse"),
        )
    )
    runs_df = segments_df.groupBy(*run_key).agg(
        expr("sum(mse * n_rows) / sum(n_rows) AS run_mse")
    )
    return Lookup.of(runs_df, run_key).attach(segments_df)


def cv_summary(cv_results: DataFrame) -> DataFrame:
    """Compute each grid point's mean and standard deviation across folds, and rank it within its run.

    Ties share the lowest rank, and points with a failed fold rank last.
    """
    summary_exprs = []
    for metric in ("fit_time", "score_time", "train_score", "test_score"):
        squared_diffs = (
            f"transform({metric}s, x -> (x - mean_{metric}) * (x - mean_{metric}))"
        )
        summary_exprs += [
            f"{_array_mean_sql(f'{metric}s')} AS mean_{metric}",
            f"sqrt({_array_mean_sql(squared_diffs)}) AS std_{metric}",
        ]
    summary_df = cv_results.selectExpr(
        "folder", "candidate", "size(test_scores) AS n_folds", *summary_exprs
    )
    ranked_df = with_rank(summary_df, ["folder"], "-mean_test_score", "rank_test_score")
    return ranked_df.withColumn("rank_test_score", col("rank_test_score").cast("int"))


def with_rank(
    df: DataFrame, keys: Sequence[str], loss: str, output_col: str
) -> DataFrame:
    """Rank each group's rows from 1 by rounded ``loss``, ascending with nulls last. Ties share the lowest rank."""
    df = df.withColumn(
        "_loss", expr(f"coalesce(round({loss}, {SCORE_DECIMALS}), double('inf'))")
    )
    loss_counts_df = df.groupBy(*keys, "_loss").agg(expr("count(*) AS _count"))
    positions_df = with_positions(
        loss_counts_df, keys, magnitude_bin(col("_loss")), ["_loss"], "_count"
    )
    ranks_df = positions_df.selectExpr(*keys, "_loss", f"_start + 1 AS {output_col}")
    return Lookup.of(ranks_df, [*keys, "_loss"]).attach(df).drop("_loss")


def with_cv_error(cv_results: DataFrame) -> DataFrame:
    """Add ``cv_mse``, the mean error across folds, and drop grid points with a failed fold."""
    return cv_results.selectExpr(
        "*", f"-{_array_mean_sql('test_scores')} AS cv_mse"
    ).where("abs(cv_mse) < double('inf')")


def select_best_grid_points(cv_results: DataFrame) -> DataFrame:
    """Return each run's grid point with the best mean test score, breaking ties by lowest ``candidate``."""
    point_sql = f"struct(candidate, cv_mse, {', '.join(PARAMETER_COLUMNS)})"
    best_point = expr(
        f"min_by({point_sql}, struct(round(cv_mse, {SCORE_DECIMALS}), candidate)) AS best"
    )
    return (
        with_cv_error(cv_results)
        .groupBy("folder")
        .agg(best_point)
        .select("folder", "best.*")
    )


def with_best_parameters(test_results: DataFrame, cv_results: DataFrame) -> DataFrame:
    """Join each run's best grid point to its test rows, with nulls for runs that have none."""
    return Lookup.of(select_best_grid_points(cv_results), ["folder"]).attach(
        test_results
    )


def filter_by_tree_settings(
    points_df: DataFrame, settings: Mapping[str, float | None]
) -> DataFrame:
    """Keep the grid points that match all given tree parameter values. None matches an unset parameter."""
    if unknown := set(settings) - set(TREE_PARAMETERS):
        raise ValueError(f"Unknown tree parameters {sorted(unknown)}")
    for name, value in settings.items():
        points_df = points_df.where(col(f"param_{name}").eqNullSafe(value))
    return points_df


def tuning_curves(
    cv_results: DataFrame, group_col: str = "folder", tuned_within: str | None = None
) -> DataFrame:
    """Compute train and test scores by value of each tuned parameter, averaged over the other parameters.

    There is one curve per value of ``group_col``. A grid point contributes to a parameter's curve if that
    parameter varies among the points with the same ``tuned_within``, which defaults to ``group_col``.
    """
    curves_sql = ", ".join(
        f"""struct('{split}' AS variable, count({split}) AS n_points, avg({split}) AS mean_score,
        stddev_samp({split}) AS std_score)"""
        for split in SPLITS
    )
    return (
        _select_tuned_points(cv_results, tuned_within or group_col)
        .groupBy(group_col, "parameter", "parameter_value")
        .agg(expr(f"array({curves_sql}) AS curves"))
        .selectExpr(group_col, "parameter", "parameter_value", "inline(curves)")
        .where("n_points > 0")
    )


def tuning_bands(
    cv_results: DataFrame, bootstrap: Bootstrap = Bootstrap()
) -> DataFrame:
    """Return the points of each run's ``tuning_curves`` with a bootstrap confidence interval for the mean score."""
    curve_point_key = ["folder", "parameter", "parameter_value"]
    row_key = ["folder", "candidate"]
    scores_df = _select_tuned_points(cv_results, "folder").unpivot(
        [*curve_point_key, "candidate"], list(SPLITS), "variable", "score"
    )
    intervals_df = bootstrap.intervals(
        scores_df, [*curve_point_key, "variable"], "score", row_key
    )
    return intervals_df.withColumnsRenamed(
        {"n_values": "n_points", "mean": "mean_score"}
    )


def unpivot_parameters(points_df: DataFrame) -> DataFrame:
    """Return one row per grid point and tree ``parameter``, with its ``parameter_value`` (null if unset)."""
    map_entries = ", ".join(
        f"'{name}', {column}"
        for name, column in zip(TREE_PARAMETERS, PARAMETER_COLUMNS)
    )
    return points_df.selectExpr(
        "*", f"explode(map({map_entries})) AS (parameter, parameter_value)"
    )


def compute_pooled_tuning_curves(
    cv_results: DataFrame,
    runs: Sequence[str] | None = None,
    fixed_params: Mapping[str, float | None] | None = None,
) -> DataFrame:
    """Compute ``tuning_curves`` per architecture, over the grid points that match ``fixed_params``.

    A parameter's curve pools only the runs that tuned it, so sweeps of other parameters can't bias it. If
    ``runs`` is given, those folders are treated as a single search, even if each tried only one value.
    """
    points_df = filter_by_tree_settings(
        parse_run_folders(cv_results), fixed_params or {}
    )
    if runs is None:
        return tuning_curves(points_df, "architecture", tuned_within="folder")
    return tuning_curves(
        points_df.where(col("folder").isin(list(runs))), "architecture"
    )


def _select_tuned_points(cv_results: DataFrame, group_col: str) -> DataFrame:
    """Unpivot the parameters that vary within each ``group_col`` value, with mean train and test scores."""
    keys = [group_col, "parameter"]
    params_df = unpivot_parameters(
        cv_results.selectExpr(
            "*",
            *(f"{_array_mean_sql(f'{split}_scores')} AS {split}" for split in SPLITS),
        )
    )
    tuned_df = params_df.groupBy(keys).agg(
        expr("min(parameter_value) < max(parameter_value) AS is_tuned")
    )
    return (
        Lookup.of(tuned_df.where("is_tuned"), keys)
        .attach(params_df)
        .where("is_tuned AND parameter_value IS NOT NULL")
    )


def _drop_null_predictions(test_results: DataFrame) -> DataFrame:
    return test_results.where("predicted_log_price IS NOT NULL")


def _array_mean_sql(array_sql: str) -> str:
    """Build SQL for the mean of an array, which is null if the array is empty or contains null or NaN."""
    return f"nanvl(try_divide(aggregate({array_sql}, 0D, (total, x) -> total + x), size({array_sql})), NULL)"
