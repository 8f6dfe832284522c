"""Grid search with cross-validation.

Medians, segment curves, scaling, principal components and bins are all refitted for each fold. The curves
are fitted on the target, so sharing them across folds would leak validation prices into the features.

Fits for all grid points and folds share one queue, longest first, to keep the cluster busy until the end.
Each fit writes its scores to a ``ScoreStore`` on completion and is never rerun.

A minimum leaf size only excludes splits. If all leaves of a fitted model already satisfy a stricter minimum,
that minimum would produce identical trees, so its fit is skipped. This is more likely on larger datasets.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cache, partial
from itertools import chain, product, zip_longest
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from forecourt.config import RunConfig
from forecourt.operators.trees import ENSEMBLES, TreeSettings
from forecourt.plans.fitting import (
    ErrorMetrics,
    BinnedExamples,
    ImputedHoldout,
    Holdout,
    ModelInputs,
    SegmentCurves,
)
from forecourt.session import map_concurrently, create_local_dataframe
from forecourt.sources.scratch import Materializer, scratch_tables
from forecourt.sources.stages import StageStore

logger = logging.getLogger(__name__)

# Limit concurrency because every running fit caches its own copy of the training rows.
CONCURRENT_FITS_SETTING = "spark.forecourt.fitsAtOnce"
DEFAULT_CONCURRENT_FITS = 12

FOLD_REPORT_SCHEMA = """fold int, n_total bigint, n_train bigint, n_valid bigint, train_mse double,
    valid_mse double, fit_seconds double, mean_valid_mse double, point_rank int, is_best boolean"""


@dataclass(frozen=True)
class FoldScore:
    """Metrics for one grid point on one fold; ``errors.test_mse`` is the validation error.

    For a grid point derived from a fit with more trees, the timings are prorated by tree count.
    """

    errors: ErrorMetrics
    fit_seconds: float
    score_seconds: float


@dataclass(frozen=True)
class GridPoint:
    """Scores for one combination of alpha and tree settings, in fold order."""

    alpha: float
    settings: TreeSettings
    folds: Sequence[FoldScore]

    @property
    def mean_valid_mse(self) -> float:
        return fmean(fold.errors.test_mse for fold in self.folds)


# Score key: (fold index, alpha, effective tree settings).
GridEntry = tuple[int, float, TreeSettings]


class ScoreStore:
    """The ``scores`` of all completed fits, persisted as one small file per fit."""

    def __init__(self, stages: StageStore) -> None:
        self.stages = stages
        self.scores: dict[GridEntry, FoldScore] = {
            (fold, alpha, TreeSettings(**settings)): FoldScore(
                **score | {"errors": ErrorMetrics(**score["errors"])}
            )
            for fold, alpha, settings, score in chain.from_iterable(stages.records())
        }

    def enter(self, scores: Mapping[GridEntry, FoldScore]) -> None:
        records = [
            (fold, alpha, asdict(settings), asdict(score))
            for (fold, alpha, settings), score in scores.items()
        ]
        self.stages.record(uuid.uuid4().hex, records)
        self.scores.update(scores)

    def lacking(
        self, fold: int, alphas: Sequence[float], points: Iterable[TreeSettings]
    ) -> list[TreeSettings]:
        """Return the grid points that are missing a score on ``fold`` for at least one of ``alphas``."""
        return [
            point
            for point in points
            if any(
                (fold, alpha, point.effective) not in self.scores for alpha in alphas
            )
        ]


@dataclass(frozen=True)
class FitTask:
    """One ensemble to fit on one fold, with the alphas and effective grid points that it scores.

    It also scores any ``stricter`` points whose minimum leaf size the fitted trees satisfy. ``n_looser`` is
    the number of less constrained fits that could make this one redundant in the same way.
    """

    fold: int
    alphas: Sequence[float]
    settings: TreeSettings
    points: Sequence[TreeSettings]
    examples: BinnedExamples
    stricter: Sequence[TreeSettings]
    n_looser: int

    @property
    def n_levels(self) -> int:
        """Total number of tree levels, the main driver of fit time."""
        return self.settings.n_estimators * self.settings.depth

    def run(self, config: RunConfig) -> dict[GridEntry, FoldScore]:
        start_time = time.perf_counter()
        model = self.examples.grow(config, self.settings)
        fit_end_time = time.perf_counter()
        if ENSEMBLES[config.ensemble].boosted:
            errors = dict(enumerate(self.examples.errors_by_tree(model), start=1))
        else:
            errors = {self.settings.n_estimators: self.examples.errors(model)}
        score_end_time = time.perf_counter()
        min_leaf_size = self.examples.smallest_leaf(model) if self.stricter else 0
        points = [
            *self.points,
            *(point for point in self.stricter if point.leaf_rows <= min_leaf_size),
        ]

        def build_score(n_trees: int) -> FoldScore:
            fraction = n_trees / self.settings.n_estimators
            return FoldScore(
                errors[n_trees],
                (fit_end_time - start_time) * fraction,
                (score_end_time - fit_end_time) * fraction,
            )

        return {
            (self.fold, alpha, point): build_score(point.n_estimators)
            for alpha in self.alphas
            for point in points
        }


def cross_validate(holdout: Holdout, config: RunConfig) -> list[GridPoint]:
    """Score every alpha and grid point on the same folds of the training rows.

    Scores cached in the holdout's stages are reused, so an interrupted or extended search only fits what is missing.
    A fit is shared by all grid points derivable from it and by alphas that produce identical coefficients.
    """
    spark = holdout.rows.sparkSession
    candidates = config.candidates
    score_store = ScoreStore(holdout.stages.under("fits", config.fit_settings))
    for adjustment in departures(config):
        logger.warning("In the search, %s", adjustment)

    def fit_pending_curves(fold: int) -> list[tuple[int, SegmentCurves]]:
        alphas = [
            alpha
            for alpha in config.alphas
            if score_store.lacking(fold, [alpha], candidates)
        ]
        if not alphas:
            return []
        imputed = ImputedHoldout.of(holdout.fold(fold, config), config)
        return [
            (fold, curves)
            for curves in SegmentCurves.distinct(
                imputed, replace(config, alphas=alphas)
            )
        ]

    def run_if_pending(fit: FitTask) -> None:
        if score_store.lacking(fit.fold, fit.alphas, fit.points):
            score_store.enter(fit.run(config))

    max_concurrency = int(
        spark.conf.get(CONCURRENT_FITS_SETTING, str(DEFAULT_CONCURRENT_FITS))
    )
    # Process one coefficient table per fold at a time, so scratch storage does not grow with the number of alphas.
    for batch in zip_longest(
        *map_concurrently(spark, fit_pending_curves, range(config.folds))
    ):
        with scratch_tables(spark) as keep:
            tasks = list(filter(None, batch))
            n_fits = min(
                max_concurrency,
                len(tasks) * len(ENSEMBLES[config.ensemble].plan_fits(candidates)),
            )
            fits_by_fold = map_concurrently(
                spark,
                lambda task: _prepare_pending_fits(
                    *task, config, score_store, keep, n_fits
                ),
                tasks,
            )
            queue = _schedule_fits(
                list(chain.from_iterable(fits_by_fold)), max_concurrency
            )
            logger.info(
                "The ledger has %d scores; %d fits are queued",
                len(score_store.scores),
                len(queue),
            )
            map_concurrently(spark, run_if_pending, queue, max_concurrency)
    return [
        GridPoint(
            alpha,
            point,
            [
                score_store.scores[fold, alpha, point.effective]
                for fold in range(config.folds)
            ],
        )
        for alpha, point in product(config.alphas, candidates)
    ]


def departures(config: RunConfig) -> list[str]:
    """List the distinct ways in which MLlib deviates from the settings requested in the grid."""
    return list(
        dict.fromkeys(
            chain.from_iterable(
                map(ENSEMBLES[config.ensemble].adjustments, config.candidates)
            )
        )
    )


def select_best_point(
    points: Sequence[GridPoint], alpha: float | None = None
) -> GridPoint:
    """Return the point with the lowest mean validation MSE, optionally for one alpha. Ties go to the first point."""
    eligible = [point for point in points if alpha is None or point.alpha == alpha]
    return min(eligible, key=lambda point: point.mean_valid_mse)


def rank_errors(errors: Sequence[float]) -> list[int]:
    """Rank errors in ascending order, starting at 1. Ties share the lowest rank, as in SQL ``RANK``."""
    return [1 + sum(other < error for other in errors) for error in errors]


def build_fold_report(
    spark: SparkSession, points: Sequence[GridPoint], tuned_params: Sequence[str]
) -> DataFrame:
    """Return one row per grid point and fold, with the ``tuned_params`` columns first.

    ``is_best`` flags the point chosen by ``select_best_point``.
    """
    best_point = select_best_point(points)
    records = [
        {
            **asdict(point.settings),
            "fold": fold_index,
            "n_total": fold.errors.n_train + fold.errors.n_test,
            "n_train": fold.errors.n_train,
            "n_valid": fold.errors.n_test,
            "train_mse": fold.errors.train_mse,
            "valid_mse": fold.errors.test_mse,
            "fit_seconds": fold.fit_seconds,
            "mean_valid_mse": point.mean_valid_mse,
            "point_rank": rank,
            "is_best": point is best_point,
        }
        for point, rank in zip(
            points, rank_errors([point.mean_valid_mse for point in points])
        )
        for fold_index, fold in enumerate(point.folds)
    ]
    float_params = {
        name
        for record in records
        for name in tuned_params
        if isinstance(record[name], float)
    }
    param_fields = [
        f"{name} {'double' if name in float_params else 'int'}" for name in tuned_params
    ]
    return create_local_dataframe(
        spark, records, ", ".join([*param_fields, FOLD_REPORT_SCHEMA])
    )


def _prepare_pending_fits(
    fold: int,
    curves: SegmentCurves,
    config: RunConfig,
    score_store: ScoreStore,
    keep: Materializer,
    n_fits: int,
) -> list[FitTask]:
    """Build the fits missing from ``score_store`` for one fold and coefficient table, materializing their data once."""
    get_examples = cache(
        partial(
            BinnedExamples.of,
            ModelInputs.of(curves, config, keep),
            config,
            keep=keep,
            n_fits=n_fits,
        )
    )
    fit_plan = ENSEMBLES[config.ensemble].plan_fits(
        score_store.lacking(fold, curves.alphas, config.candidates)
    )

    def build_fit_task(settings: TreeSettings) -> FitTask:
        examples = get_examples(*BinnedExamples.form_for(config, settings))
        # With bootstrapping, the minimum leaf size applies to each tree's own sample, which can't be measured afterwards.
        comparable_fits = fit_plan if examples.pooled else {}
        stricter_points = [
            point
            for other in comparable_fits
            if settings.is_looser_than(other)
            for point in fit_plan[other]
        ]
        n_looser = sum(other.is_looser_than(settings) for other in comparable_fits)
        return FitTask(
            fold,
            curves.alphas,
            settings,
            fit_plan[settings],
            examples,
            stricter_points,
            n_looser,
        )

    fits = list(map(build_fit_task, fit_plan))
    if not fits[0].examples.floor.n_test:
        raise ValueError(f"There are too few training rows for {config.folds} folds")
    return fits


def _schedule_fits(fits: Sequence[FitTask], max_concurrency: int) -> list[FitTask]:
    """Sort fits longest first. Skippable fits are queued after their looser fits if enough others can fill all slots."""
    can_defer = sum(not fit.n_looser for fit in fits) >= max_concurrency
    return sorted(
        fits, key=lambda fit: (fit.n_looser if can_defer else 0, -fit.n_levels)
    )
