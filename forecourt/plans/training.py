"""End-to-end training pipeline: grid search, refit, evaluate and save."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta
from functools import cache, partial, reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forecourt.config import PRODUCTION_CONFIG, RunConfig
from forecourt.operators.listings import drop_missing_segment
from forecourt.operators.trees import ENSEMBLES, TreeSettings
from forecourt.plans.fitting import (
    ErrorMetrics,
    ImputedHoldout,
    Holdout,
    ModelInputs,
    SegmentCurves,
    Trial,
)
from forecourt.plans.search import (
    GridPoint,
    select_best_point,
    cross_validate,
    departures,
)
from forecourt.schemas import PARAMETER_COLUMNS, TREE_PARAMETERS
from forecourt.session import map_concurrently, create_local_dataframe, run_concurrently
from forecourt.sources.csv_export import read_listings_csv
from forecourt.sources.files import StoragePath
from forecourt.sources.run_store import SAVED_CV_RESULTS, RunFolder
from forecourt.sources.scratch import materialized

MAX_CONCURRENT_ALPHAS = 4


@dataclass(frozen=True)
class TrainingRun:
    """Results of a training run: one trial per alpha, plus any cross-validated grid points."""

    trials: Sequence[Trial]
    points: Sequence[GridPoint] = ()

    @property
    def best(self) -> Trial:
        """The trial with the best alpha, selected by cross-validation if available, otherwise by test error."""
        if len(self.trials) == 1:
            return self.trials[0]
        if self.points:
            return next(
                trial
                for trial in self.trials
                if trial.alpha == select_best_point(self.points).alpha
            )
        return min(
            self.trials,
            key=lambda trial: (trial.errors.test_mse, trial.errors.train_mse),
        )

    def predictions(self) -> DataFrame:
        """Union the predictions of all trials, adding alpha, error metrics and tree parameters to each row."""
        prediction_dfs = [
            _with_trial_metadata(trial.predictions, trial, trial.errors)
            for trial in self.trials
        ]
        return reduce(DataFrame.unionByName, prediction_dfs)

    def save(
        self,
        root: str,
        started_at: datetime | None = None,
        substitutions: Sequence[str] = (),
    ) -> RunFolder:
        """Write the best model and all results to a run folder under ``root``.

        The effective settings are saved with all deviations from the requested settings, including
        ``substitutions``. Deviations across the search's grid points are recorded separately.
        """
        model = self.best.model
        settings = self.best.settings
        effective_settings = {
            "alpha": self.best.alpha,
            **asdict(settings.effective),
            "departures": [
                *substitutions,
                *ENSEMBLES[model.config.ensemble].adjustments(settings),
            ],
            "search_departures": departures(model.config) if self.points else [],
        }
        run_name = model.config.run_name(started_at or datetime.now())
        folder = RunFolder.named(self.best.scored.sparkSession, root, run_name)
        folder.save(
            model,
            test_results=self._test_results(run_name),
            cv_results=self._cv_results(run_name),
            coefficients_by_alpha=self._coefficients(),
            effective=effective_settings,
        )
        return folder

    def _test_results(self, run_name: str) -> DataFrame:
        test_dfs = [
            _with_trial_metadata(trial.tested, trial, trial.evaluation)
            for trial in self.trials
        ]
        results_df = (
            reduce(DataFrame.unionByName, test_dfs)
            .drop("is_test")
            .withColumn("folder", lit(run_name))
        )
        return results_df.withColumnsRenamed(
            {"alpha": "alpha_value", "train_mse": "train_score"}
        )

    def _cv_results(self, run_name: str) -> DataFrame:
        """Build the cross-validation results. Scores are negative MSE (higher is better) to match earlier runs."""
        records = [
            {
                "folder": run_name,
                "candidate": index,
                **_get_parameter_columns(point.settings),
                "fit_times": [fold.fit_seconds for fold in point.folds],
                "score_times": [fold.score_seconds for fold in point.folds],
                "train_scores": [-fold.errors.train_mse for fold in point.folds],
                "test_scores": [-fold.errors.test_mse for fold in point.folds],
                "alpha_value": point.alpha,
                "effective_depth": point.settings.depth,
                "effective_leaf_rows": point.settings.leaf_rows,
            }
            for index, point in enumerate(self.points)
        ]
        return create_local_dataframe(
            self.best.scored.sparkSession, records, SAVED_CV_RESULTS
        )

    def _coefficients(self) -> DataFrame:
        coefficient_dfs = [
            drop_missing_segment(trial.model.coefficients.table).withColumn(
                "alpha_value", lit(trial.alpha)
            )
            for trial in self.trials
        ]
        return reduce(DataFrame.unionByName, coefficient_dfs)


def train(
    listings: DataFrame,
    config: RunConfig = PRODUCTION_CONFIG,
    work_dir: str | None = None,
) -> TrainingRun:
    """For each alpha, run the grid search and refit the best point on the full training set.

    ``work_dir`` checkpoints the split and the score of each completed fit. A later run with the same listings
    and ``work_dir`` reuses any results whose settings match, even if the earlier run was interrupted.
    """
    spark = listings.sparkSession
    holdout = Holdout.of(listings, config, work_dir)
    build_inputs = partial(_build_distinct_inputs, holdout, config)
    run_search = partial(cross_validate, holdout, config)
    largest_candidate = max(
        config.candidates, key=lambda candidate: candidate.n_estimators
    )
    if config.folds is None:
        return TrainingRun(
            _fit_each_alpha(build_inputs(), config, lambda _: largest_candidate)
        )

    if len(ENSEMBLES[config.ensemble].plan_fits(config.candidates)) == 1:
        # Every candidate can be derived from a single fit, so the refit can run concurrently with the search.
        trials, points = run_concurrently(
            spark,
            lambda: _fit_each_alpha(
                build_inputs(), config, lambda _: largest_candidate
            ),
            run_search,
        )
        return TrainingRun(
            [
                trial.cut_to(select_best_point(points, trial.alpha).settings)
                for trial in trials
            ],
            points,
        )

    inputs, points = run_concurrently(spark, build_inputs, run_search)
    return TrainingRun(
        _fit_each_alpha(
            inputs, config, lambda alpha: select_best_point(points, alpha).settings
        ),
        points,
    )


def train_from_csv(
    spark: SparkSession,
    csv_path: str,
    runs_root: str,
    config: RunConfig = PRODUCTION_CONFIG,
    work_dir: str | None = None,
    started_at: datetime | None = None,
) -> tuple[TrainingRun, RunFolder]:
    """Run ``train`` on a CSV export, parsing it only once, and save the result as a new run under ``runs_root``.

    The run name is derived from ``started_at``, which defaults to ``find_available_run_timestamp``.
    """
    started_at = started_at or find_available_run_timestamp(spark, runs_root, config)
    with materialized(read_listings_csv(spark, csv_path)) as listings:
        run = train(listings, config, work_dir)
    return run, run.save(runs_root, started_at)


def find_available_run_timestamp(
    spark: SparkSession,
    runs_root: str,
    config: RunConfig,
    after: datetime = datetime.min,
) -> datetime:
    """Return the first minute, starting now and later than ``after``, whose run name is unused for this config."""
    earliest = max(datetime.now(), after + timedelta(minutes=1))
    timestamps = (earliest + timedelta(minutes=offset) for offset in count())
    return next(
        timestamp
        for timestamp in timestamps
        if not StoragePath(spark, f"{runs_root}/{config.run_name(timestamp)}").exists()
    )


def _build_distinct_inputs(holdout: Holdout, config: RunConfig) -> list[ModelInputs]:
    """Build model inputs for each distinct coefficient table produced by the configured alphas."""
    distinct_curves = SegmentCurves.distinct(ImputedHoldout.of(holdout, config), config)
    return map_concurrently(
        holdout.rows.sparkSession,
        partial(ModelInputs.of, config=config),
        distinct_curves,
        MAX_CONCURRENT_ALPHAS,
    )


def _fit_each_alpha(
    distinct_inputs: Sequence[ModelInputs],
    config: RunConfig,
    get_settings: Callable[[float], TreeSettings],
) -> list[Trial]:
    """Return one trial per alpha. Alphas with identical inputs and tree settings reuse the same fitted trees."""
    n_fits = min(len(distinct_inputs), MAX_CONCURRENT_ALPHAS)

    def fit_trials(inputs: ModelInputs) -> list[Trial]:
        cached_fit = cache(partial(Trial.of, inputs, config, n_fits=n_fits))
        return [
            replace(cached_fit(get_settings(alpha)), alpha=alpha)
            for alpha in inputs.curves.alphas
        ]

    trial_groups = map_concurrently(
        distinct_inputs[0].rows.sparkSession,
        fit_trials,
        distinct_inputs,
        MAX_CONCURRENT_ALPHAS,
    )
    trials_by_alpha = {
        trial.alpha: trial for trials in trial_groups for trial in trials
    }
    return [trials_by_alpha[alpha] for alpha in config.alphas]


def _with_trial_metadata(
    df: DataFrame, trial: Trial, errors: ErrorMetrics
) -> DataFrame:
    metadata = {
        "alpha": trial.alpha,
        "train_mse": errors.train_mse,
        "test_mse": errors.test_mse,
    }
    metadata |= _get_parameter_columns(trial.settings)
    return df.withColumns(
        {name: lit(value).cast("double") for name, value in metadata.items()}
    )


def _get_parameter_columns(settings: TreeSettings) -> dict[str, float | None]:
    return {
        column: getattr(settings, name)
        for column, name in zip(PARAMETER_COLUMNS, TREE_PARAMETERS)
    }
