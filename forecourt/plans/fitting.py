"""Training stages for a single price model, from ``Holdout`` to ``Trial``.

Each stage is fitted on the rows where ``is_test`` is false and then transforms all rows.
A parameter sweep branches at the stage it varies and reuses all upstream stages.
"""

from __future__ import annotations

import math
import time
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.ml import Model, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, posexplode

from forecourt.config import RunConfig
from forecourt.functions.missing import quoted
from forecourt.model import PriceModel, input_layout
from forecourt.operators.binning import BINS, Binning
from forecourt.operators.curves import coefficient_lookup
from forecourt.operators.encoding import Vocabulary
from forecourt.operators.features import drop_vintage, build_priced_features
from forecourt.operators.imputation import fit_fill_values
from forecourt.operators.listings import drop_missing_segment
from forecourt.operators.lookups import FallbackLookup
from forecourt.operators.matrix import ROTATED, PrincipalComponents
from forecourt.operators.mileage import compute_mileage_stddev
from forecourt.operators.splitting import assign_fold, stratified_split
from forecourt.operators.trees import (
    ENSEMBLES,
    WEIGHT_COLUMN,
    TreeSettings,
    truncate_boosted_model,
    estimate_max_memory_mb,
)
from forecourt.schemas import LISTING_KEY, SEGMENT_KEY
from forecourt.session import create_local_dataframe, run_concurrently
from forecourt.sources.scratch import (
    Materializer,
    checkpoint,
    materialize_and_count,
    materialize,
)
from forecourt.sources.stages import StageStore, content_digest

MIN_ROWS = 3

# A fit runs one Spark job per level of every tree, so each task needs enough rows to justify its scheduling overhead.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 500_000
BOOTSTRAP_TASKS = 8
MAX_ROWS_PER_BOOTSTRAP_TASK = 250_000

# Below this row count, the overhead of launching a forest's many short passes outweighs the time they save.
MIN_ROWS_FOR_MEMORY_LIMIT = 250_000

LEARNING_CURVE_SCHEMA = """tree_no int, n_leaves int, n_train bigint, n_test bigint, target_variance double,
    train_mse double, test_mse double"""


@dataclass(frozen=True)
class Holdout:
    """Valid listings split into training and test rows. ``stages`` caches the results derived from them."""

    rows: DataFrame
    vocabulary: Vocabulary
    stages: StageStore

    @classmethod
    def of(
        cls, listings: DataFrame, config: RunConfig, work_dir: str | None = None
    ) -> Holdout:
        """Split the listings, stratified by make and model. The vocabulary is fitted on all listings, priced or not.

        The split and vocabulary are loaded from ``work_dir`` if cached there for the same listings and settings.
        """
        stages = StageStore.of(listings, work_dir).under("split", config.split_settings)

        def split_listings() -> DataFrame:
            valid_df = drop_missing_segment(
                build_priced_features(listings, config.valuation_date)
            )
            if config.vintage_age is not None:
                valid_df = drop_vintage(valid_df, config.vintage_age)
            features = (
                "age",
                "mileage",
                *config.numeric_features,
                *config.categorical_features,
            )
            valid_df = valid_df.selectExpr(
                *LISTING_KEY, *dict.fromkeys([*SEGMENT_KEY, *features]), "log_price"
            )
            split_df = stratified_split(valid_df, config.test_size, config.seed).drop(
                "stratum_size", "n_test"
            )
            # The result is scanned many times, so one shuffle to produce evenly sized files is worth the cost.
            return split_df.hint("rebalance", "page_id")

        df, levels = run_concurrently(
            listings.sparkSession,
            lambda: stages.table("rows", split_listings),
            lambda: stages.value(
                "vocabulary",
                lambda: Vocabulary.fit(listings, config.categorical_features).levels,
            ),
        )
        if (n_rows := len(df.select("is_test").take(MIN_ROWS))) < MIN_ROWS:
            raise ValueError(f"Only {n_rows} listings have a price, a make and a model")
        return cls(df, Vocabulary(levels), stages)

    def fold(self, fold_index: int, config: RunConfig) -> Holdout:
        """Return only the training rows, with the given fold held out for validation."""
        is_held_out = assign_fold(config.folds, config.seed) == fold_index
        return replace(
            self,
            rows=_filter_training_rows(self.rows).withColumn("is_test", is_held_out),
        )


@dataclass(frozen=True)
class ImputedHoldout:
    """A holdout after imputing missing values and then correcting understated mileages."""

    rows: DataFrame
    vocabulary: Vocabulary
    fill_values: FallbackLookup

    @classmethod
    def of(cls, holdout: Holdout, config: RunConfig) -> ImputedHoldout:
        fill_values = fit_fill_values(
            _filter_training_rows(holdout.rows),
            config.numeric_features,
            config.exact_medians,
        )
        imputed_df = fill_values.fill(holdout.rows)
        repaired_df = config.mileage_rule.repair_noisily(
            imputed_df,
            compute_mileage_stddev(_filter_training_rows(imputed_df)),
            config.seed,
        )
        return cls(repaired_df, holdout.vocabulary, fill_values)


@dataclass(frozen=True)
class SegmentCurves:
    """Regression coefficients per make and model, and all the penalties (``alphas``) that produce them."""

    filled: ImputedHoldout
    alphas: Sequence[float]
    table: DataFrame

    @classmethod
    def distinct(
        cls, imputed: ImputedHoldout, config: RunConfig
    ) -> list[SegmentCurves]:
        """Return the distinct coefficient tables for the configured alphas, from a single aggregation of moments.

        Alphas that shrink every slope to 0 share one table, and therefore all downstream stages.
        """
        regression = config.regression
        alphas = sorted(set(map(float, config.alphas)))
        columns = [*SEGMENT_KEY, *regression.coefficient_names]
        curves, alpha_groups = regression.fit(
            _filter_training_rows(imputed.rows), alphas
        ).select("alpha", *columns), [alphas]
        if len(alphas) > 1:
            curves = checkpoint(curves)
            digests = curves.groupBy("alpha").agg(
                content_digest(columns).alias("digest")
            )
            alphas_by_digest = (
                digests.groupBy("digest")
                .agg(collect_list("alpha").alias("alphas"))
                .collect()
            )
            alpha_groups = (
                sorted(sorted(row.alphas) for row in alphas_by_digest) or alpha_groups
            )
        return [
            cls(imputed, group, curves.where(col("alpha") == group[0]).drop("alpha"))
            for group in alpha_groups
        ]


@dataclass(frozen=True)
class ModelInputs:
    """Imputed rows joined with their segment's coefficients and projected onto principal components.

    ``distinct`` holds the same components, deduplicated by input values within each split, with aggregated
    target statistics. Deduplicating while the rows are narrow is far cheaper than projecting and binning them.
    """

    rows: DataFrame
    distinct: DataFrame
    curves: SegmentCurves
    coefficients: FallbackLookup
    components: PrincipalComponents

    @classmethod
    def of(
        cls, curves: SegmentCurves, config: RunConfig, keep: Materializer = materialize
    ) -> ModelInputs:
        """Build the model inputs. ``keep`` materializes the rows before vector assembly, while they are still narrow."""
        coefficients = coefficient_lookup(curves.table)
        features_df, n_train = materialize_and_count(
            coefficients.fill(curves.filled.rows), "NOT is_test", keep
        )
        layout = input_layout(config, curves.filled.vocabulary)
        assembled_df = layout.assemble(features_df)
        input_columns = dict.fromkeys([*layout.numeric, *layout.vocabulary.levels])
        components, distinct_df = run_concurrently(
            features_df.sparkSession,
            lambda: PrincipalComponents.fit(
                _filter_training_rows(assembled_df), n_train
            ),
            lambda: keep(
                _merge_target_stats(
                    _with_target_stats(features_df), list(map(quoted, input_columns))
                )
            ),
        )
        projected_df = components.rotate(assembled_df).selectExpr(
            *LISTING_KEY, *SEGMENT_KEY, "is_test", "log_price", ROTATED
        )
        return cls(
            projected_df,
            components.rotate(layout.assemble(distinct_df)),
            curves,
            coefficients,
            components,
        )


@dataclass(frozen=True)
class ErrorMetrics:
    """Train and test MSE of log price, and the target variance across both splits."""

    n_train: int
    n_test: int
    target_variance: float
    train_mse: float
    test_mse: float | None

    @classmethod
    def of(cls, predictions: DataFrame) -> ErrorMetrics:
        mse_sql = "avg(pow(true_log_price - predicted_log_price, 2))"
        metrics_df = predictions.selectExpr(
            "count_if(NOT is_test) AS n_train",
            "count_if(is_test) AS n_test",
            "var_pop(true_log_price) AS target_variance",
            f"{mse_sql} FILTER (WHERE NOT is_test) AS train_mse",
            f"{mse_sql} FILTER (WHERE is_test) AS test_mse",
        )
        return cls(**metrics_df.first().asDict())

    def plus(self, train_mse: float, test_mse: float | None) -> ErrorMetrics:
        """Return a copy with the given values added to the train and test MSE."""
        return replace(
            self,
            train_mse=self.train_mse + train_mse,
            test_mse=self.test_mse + test_mse if self.n_test else None,
        )


@dataclass(frozen=True)
class BinnedExamples:
    """Model inputs discretized into bin indices, the only form in which the trees use them.

    A listing reappears week after week, mostly unchanged. When ``pooled``, listings with identical bins are
    therefore aggregated into one row with their mean log price, weighted by their count, which yields the
    same trees under squared error. ``floor`` holds the irreducible error left if every mean is predicted
    exactly. ``training`` holds the training split, partitioned and checkpointed for fitting.
    """

    binning: Binning
    rows: DataFrame
    training: DataFrame
    floor: ErrorMetrics
    pooled: bool

    @staticmethod
    def form_for(config: RunConfig, settings: TreeSettings) -> tuple[int, bool]:
        """Return the ``max_bins`` and ``pooled`` values for a fit. Bootstrapping must sample individual listings."""
        return settings.max_bins, not ENSEMBLES[config.ensemble].resamples(settings)

    @classmethod
    def of(
        cls,
        inputs: ModelInputs,
        config: RunConfig,
        max_bins: int,
        pooled: bool,
        keep: Materializer = materialize,
        n_fits: int = 1,
    ) -> BinnedExamples:
        """Bin the model inputs. ``n_fits`` is the number of fits, on any dataset, that will share the cluster."""
        n_components = max(inputs.components.count(config.n_components), 1)
        binning = Binning.fit(
            _filter_training_rows(inputs.distinct),
            n_components,
            max_bins,
            WEIGHT_COLUMN,
        )
        group_keys = [BINS] if pooled else [BINS, *LISTING_KEY]
        mean_sql = f"double(CAST(_total / {WEIGHT_COLUMN} AS decimal(22, 18)))"
        grouped_df = _merge_target_stats(
            binning.numbered(
                inputs.distinct if pooled else _with_target_stats(inputs.rows)
            ),
            group_keys,
        ).selectExpr(
            "is_test",
            *group_keys,
            WEIGHT_COLUMN,
            f"if(_least = _greatest, _least, least(greatest({mean_sql}, _least), _greatest)) AS log_price",
            f"if(_least = _greatest, 0D, greatest(_squares / {WEIGHT_COLUMN} - pow({mean_sql}, 2), 0D)) AS _variance",
        )
        observation = Observation()
        variance_sql = f"{_weighted_mean_sql('_variance + pow(log_price, 2)')} - pow({_weighted_mean_sql('log_price')}, 2)"
        metric_exprs = (
            "count_if(NOT is_test) AS n_pools",
            f"sum(if(is_test, 0, {WEIGHT_COLUMN})) AS n_train",
            f"sum(if(is_test, {WEIGHT_COLUMN}, 0)) AS n_test",
            f"greatest({variance_sql}, 0D) AS target_variance",
            f"{_weighted_mean_sql('_variance', 'NOT is_test')} AS train_mse",
            f"{_weighted_mean_sql('_variance', 'is_test')} AS test_mse",
        )
        materialized_df = keep(
            grouped_df.observe(observation, *map(expr, metric_exprs))
        )
        metrics = dict(observation.get)
        n_partitions = _choose_partition_count(
            materialized_df, metrics.pop("n_pools"), pooled, n_fits
        )
        train_df = (
            _filter_training_rows(materialized_df)
            .repartition(n_partitions, *group_keys)
            .sortWithinPartitions(*group_keys)
        )
        columns = (binning.vector(), "log_price", col(WEIGHT_COLUMN).cast("double"))
        return cls(
            binning,
            materialized_df.select("is_test", *columns),
            checkpoint(train_df.select(*columns)),
            ErrorMetrics(**metrics),
            pooled,
        )

    def grow(self, config: RunConfig, settings: TreeSettings) -> Model:
        """Fit the configured ensemble on the training split."""
        ensemble = ENSEMBLES[config.ensemble]
        estimator = ensemble.estimator(
            settings, config.seed, self.floor.n_train if self.pooled else None
        )
        # Feature sampling depends on node split order, so the order may only change for forests that use all features.
        if (
            not ensemble.boosted
            and settings.max_features == 1
            and self.floor.n_train > MIN_ROWS_FOR_MEMORY_LIMIT
        ):
            estimator.setMaxMemoryInMB(
                estimate_max_memory_mb(settings, self.binning.n_components)
            )
        return estimator.fit(self.training)

    def smallest_leaf(self, model: Model) -> int:
        """Return the minimum number of training listings in any leaf of any tree, in a single pass."""
        with_leaves = model.transform(self.training, {model.leafCol: "_leaves"})
        leaf_assignments = with_leaves.select(
            WEIGHT_COLUMN, posexplode(vector_to_array("_leaves")).alias("tree", "leaf")
        )
        leaf_sizes = leaf_assignments.groupBy("tree", "leaf").agg(
            F.sum(WEIGHT_COLUMN).alias("size")
        )
        return int(leaf_sizes.agg(F.min("size")).first()[0])

    def errors(self, model: Model) -> ErrorMetrics:
        """Compute the error metrics for any type of ensemble."""
        mse_exprs = (
            _weighted_mean_sql("pow(log_price - predicted_log_price, 2)", condition)
            for condition in ("NOT is_test", "is_test")
        )
        return self.floor.plus(
            *model.transform(self.rows).selectExpr(*mse_exprs).first()
        )

    def errors_by_tree(self, boosted_model: Model) -> list[ErrorMetrics]:
        """Compute the error metrics after each boosting iteration, in a single pass."""
        train_errors = boosted_model.evaluateEachIteration(self.training, "squared")
        test_errors = [None] * len(train_errors)
        if self.floor.n_test:
            test_errors = boosted_model.evaluateEachIteration(
                self.rows.where("is_test"), "squared"
            )
        return list(map(self.floor.plus, train_errors, test_errors))


@dataclass(frozen=True)
class Trial:
    """A fitted model, together with its training data and settings."""

    inputs: ModelInputs
    examples: BinnedExamples
    config: RunConfig
    alpha: float
    settings: TreeSettings
    trees: Model
    fit_seconds: float

    @classmethod
    def of(
        cls,
        inputs: ModelInputs,
        config: RunConfig,
        settings: TreeSettings | None = None,
        n_fits: int = 1,
    ) -> Trial:
        """Fit the ensemble with ``settings``, which defaults to the config's only grid point.

        The fit is sized to share the cluster's cores as one of ``n_fits`` concurrent fits.
        """
        if settings is None:
            if len(config.candidates) > 1:
                raise ValueError("The grid has several points; say which to fit")
            settings = config.candidates[0]
        examples = BinnedExamples.of(
            inputs, config, *BinnedExamples.form_for(config, settings), n_fits=n_fits
        )
        start_time = time.perf_counter()
        model = examples.grow(config, settings)
        return cls(
            inputs,
            examples,
            config,
            inputs.curves.alphas[0],
            settings,
            model,
            time.perf_counter() - start_time,
        )

    def cut_to(self, settings: TreeSettings) -> Trial:
        """Derive the trial for a grid point that shares this fit under ``Ensemble.plan_fits``, truncating if needed."""
        if settings.n_estimators == self.settings.n_estimators:
            return replace(self, settings=settings)
        return replace(
            self,
            settings=settings,
            trees=truncate_boosted_model(self.trees, settings.n_estimators),
        )

    @property
    def n_components(self) -> int:
        return self.examples.binning.n_components

    @cached_property
    def model(self) -> PriceModel:
        imputed = self.inputs.curves.filled
        pipeline = PipelineModel(
            [*self.inputs.components.stages, self.examples.binning, self.trees]
        )
        return PriceModel(
            self.config,
            imputed.fill_values,
            self.inputs.coefficients,
            imputed.vocabulary,
            pipeline,
        )

    @cached_property
    def scored(self) -> DataFrame:
        """All training and test rows with their predictions, recomputed on every action."""
        return self.trees.transform(
            self.examples.binning.transform(self.inputs.rows)
        ).selectExpr(
            *LISTING_KEY,
            *SEGMENT_KEY,
            "is_test",
            "log_price AS true_log_price",
            "predicted_log_price",
        )

    @cached_property
    def predictions(self) -> DataFrame:
        """``scored``, materialized for reuse."""
        return materialize(self.scored)

    @cached_property
    def errors(self) -> ErrorMetrics:
        return ErrorMetrics.of(self.predictions)

    @property
    def tested(self) -> DataFrame:
        """The test split of ``predictions``. If those are not yet materialized, only the test rows are scored."""
        return vars(self).get("predictions", self.scored).where("is_test")

    @cached_property
    def evaluation(self) -> ErrorMetrics:
        """The same metrics as ``errors``, computed from the pooled rows unless ``predictions`` is already materialized."""
        return (
            self.errors
            if "predictions" in vars(self)
            else self.examples.errors(self.trees)
        )

    def learning_curve(self) -> DataFrame:
        """Return one row per boosting iteration, with the tree's leaf count and the model's errors at that point."""
        if not ENSEMBLES[self.config.ensemble].boosted:
            raise ValueError("Only boosted trees build on one another")
        # Fetching one debug string for the whole ensemble is far cheaper than fetching each tree object.
        leaf_counts = [
            tree.count("Predict:")
            for tree in self.trees.toDebugString.split("\n  Tree ")[1:]
        ]
        records = [
            {"tree_no": tree_no, "n_leaves": n_leaves, **asdict(errors)}
            for tree_no, (n_leaves, errors) in enumerate(
                zip(leaf_counts, self.examples.errors_by_tree(self.trees)), start=1
            )
        ]
        return create_local_dataframe(
            self.inputs.rows.sparkSession, records, LEARNING_CURVE_SCHEMA
        )


def _filter_training_rows(df: DataFrame) -> DataFrame:
    return df.where("NOT is_test")


def _with_target_stats(df: DataFrame) -> DataFrame:
    """Add per-listing log price statistics that ``_merge_target_stats`` can aggregate."""
    return df.selectExpr(
        "*",
        f"1L AS {WEIGHT_COLUMN}",
        # Use decimals so that the mean does not depend on summation order.
        "CAST(log_price AS decimal(18, 14)) AS _total",
        "log_price * log_price AS _squares",
        "log_price AS _least",
        "log_price AS _greatest",
    )


def _merge_target_stats(stats_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate the target statistics by ``is_test`` and ``group_keys``."""
    return stats_df.groupBy("is_test", *group_keys).agg(
        expr(f"sum({WEIGHT_COLUMN}) AS {WEIGHT_COLUMN}"),
        expr("CAST(sum(_total) AS decimal(28, 14)) AS _total"),
        expr("sum(_squares) AS _squares"),
        expr("min(_least) AS _least"),
        expr("max(_greatest) AS _greatest"),
    )


def _weighted_mean_sql(value_sql: str, condition: str = "true") -> str:
    """Return SQL for the mean of ``value_sql`` over pooled rows matching ``condition``, weighted by listing count."""
    return f"sum(if({condition}, {WEIGHT_COLUMN} * ({value_sql}), NULL)) / sum(if({condition}, {WEIGHT_COLUMN}, NULL))"


def _choose_partition_count(
    df: DataFrame, n_rows: int, pooled: bool, n_fits: int = 1
) -> int:
    """Choose a partition count that balances tasks across a fit's cores, as each tree level waits for the slowest.

    Bootstrap samples are drawn per partition, so for unpooled data the count depends only on the number of rows.
    """
    max_rows = MAX_ROWS_PER_TASK if pooled else MAX_ROWS_PER_BOOTSTRAP_TASK
    min_partitions, max_partitions = (
        math.ceil(n_rows / limit) for limit in (max_rows, MIN_ROWS_PER_TASK)
    )
    if not pooled:
        return max(min_partitions, min(BOOTSTRAP_TASKS, max_partitions))
    cores = math.ceil(df.sparkSession.sparkContext.defaultParallelism / n_fits)
    return (
        cores * math.ceil(min_partitions / cores)
        if min_partitions > cores
        else max(min_partitions, min(cores, max_partitions))
    )
