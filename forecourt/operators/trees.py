"""MLlib estimators for the four tree ensembles, built from a shared set of hyperparameters."""

from __future__ import annotations

import math
import warnings
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark import SparkContext
from pyspark.ml import Estimator
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressor,
)

from forecourt.operators.binning import BINNED

# Maximum tree depth that MLlib supports.
MAX_TREE_DEPTH = 30

# Each boosting task receives all trees trained since the last checkpoint, so deeper trees checkpoint more often.
LEVELS_PER_CHECKPOINT = 30

# A task stores four aggregate statistics per bin, per feature, for each node that it processes.
BYTES_PER_BIN = 32
FEWEST_MB_PER_PASS, MOST_MB_PER_PASS = 2, 256

# Sample weight: the number of listings that an aggregated row represents.
WEIGHT_COLUMN = "n_listings"


class TreeSettingWarning(UserWarning):
    """Warns that a tree hyperparameter is approximated by a stricter or slightly different rule."""


@dataclass(frozen=True)
class TreeSettings:
    """Tree hyperparameters with scikit-learn-style names. ``max_features`` is a fraction of the features."""

    n_estimators: int = 100
    max_depth: int | None = 8
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    min_impurity_decrease: float = 0.0
    min_weight_fraction_leaf: float = 0.0
    max_features: float = 1.0
    max_leaf_nodes: int | None = None
    ccp_alpha: float = 0.0
    learning_rate: float = 0.1
    max_bins: int = 32

    def __post_init__(self) -> None:
        if self.ccp_alpha != 0:
            raise ValueError("MLlib can't prune trees, so ccp_alpha must be 0")
        if not 0 < self.max_features <= 1:
            raise ValueError(
                f"max_features is a share above 0 and up to 1, not {self.max_features}"
            )
        if self.max_depth is not None and not 1 <= self.max_depth <= MAX_TREE_DEPTH:
            raise ValueError(
                f"max_depth must lie between 1 and {MAX_TREE_DEPTH}, not {self.max_depth}"
            )
        if self.n_estimators < 1 or self.min_samples_leaf < 1:
            raise ValueError("n_estimators and min_samples_leaf must be at least 1")
        if self.max_leaf_nodes is not None and self.max_leaf_nodes < 2:
            raise ValueError("max_leaf_nodes must be at least 2")
        if self.max_bins < 2:
            raise ValueError("max_bins must be at least 2")

    @property
    def depth(self) -> int:
        """The effective maximum depth. MLlib grows trees level-wise, so ``max_leaf_nodes`` becomes a depth limit."""
        depth_from_leaves = (
            int(math.log2(self.max_leaf_nodes))
            if self.max_leaf_nodes
            else MAX_TREE_DEPTH
        )
        return min(self.max_depth or MAX_TREE_DEPTH, depth_from_leaves)

    @property
    def leaf_rows(self) -> int:
        """The effective minimum number of rows per leaf.

        MLlib only limits leaf size; two leaves of this size need at least ``min_samples_split`` rows.
        """
        return max(self.min_samples_leaf, math.ceil(self.min_samples_split / 2))

    @property
    def effective(self) -> TreeSettings:
        """The settings as MLlib applies them. Equal effective settings produce the same trees."""
        return replace(
            self,
            max_depth=self.depth,
            max_leaf_nodes=None,
            min_samples_leaf=self.leaf_rows,
            min_samples_split=2,
        )

    def is_looser_than(self, other: TreeSettings) -> bool:
        """Return whether ``other`` differs from these settings only by a larger minimum leaf size."""
        with_other_leaf_size = replace(self.effective, min_samples_leaf=other.leaf_rows)
        return (
            self.leaf_rows < other.leaf_rows and with_other_leaf_size == other.effective
        )

    def adjustments(self) -> list[str]:
        """Return messages describing how MLlib deviates from these settings."""
        messages = []
        if self.depth != self.max_depth:
            messages.append(
                f"max_depth={self.max_depth} with max_leaf_nodes={self.max_leaf_nodes} gives depth {self.depth}"
            )
        if self.leaf_rows != self.min_samples_leaf:
            messages.append(
                f"min_samples_split={self.min_samples_split} gives {self.leaf_rows} rows per leaf"
            )
        if self.min_impurity_decrease:
            messages.append(
                "min_impurity_decrease isn't weighted by the size of a node"
            )
        return messages


@dataclass(frozen=True)
class EnsembleSpec:
    """Specification of an ensemble type. ``label`` identifies it in run names."""

    label: str
    defaults: TreeSettings
    boosted: bool = False
    bootstrap: bool = False

    def resamples(self, settings: TreeSettings) -> bool:
        """Return whether each tree is trained on a bootstrap sample.

        Without bootstrapping or feature subsampling, all trees in a forest would be identical.
        """
        return not self.boosted and (self.bootstrap or settings.max_features == 1)

    def adjustments(self, settings: TreeSettings) -> list[str]:
        """Return messages describing how MLlib deviates from this ensemble with the given settings."""
        if self.resamples(settings) == self.bootstrap:
            return settings.adjustments()
        return [
            *settings.adjustments(),
            "with all inputs per split, bootstrap samples stand in for random thresholds",
        ]

    def plan_fits(
        self, grid_points: Iterable[TreeSettings]
    ) -> dict[TreeSettings, list[TreeSettings]]:
        """Group grid points into the fewest fits, mapping each fit's settings to the effective points it covers.

        Points with equal effective settings share a fit. So do boosted points that differ only in
        ``n_estimators``, since a smaller ensemble is a prefix of a larger one.
        """
        groups = defaultdict(list)
        for point in dict.fromkeys(point.effective for point in grid_points):
            groups[replace(point, n_estimators=1) if self.boosted else point].append(
                point
            )
        return {
            max(group, key=lambda point: point.n_estimators): group
            for group in groups.values()
        }

    def estimator(
        self, settings: TreeSettings, seed: int, total_weight: int | None = None
    ) -> Estimator:
        """Build an estimator that predicts ``log_price`` from the binned feature vector.

        If rows are aggregated and weighted by ``WEIGHT_COLUMN``, pass the number of listings as ``total_weight``.
        """
        for message in self.adjustments(settings):
            warnings.warn(message, TreeSettingWarning, stacklevel=2)
        common_params = {
            "featuresCol": BINNED,
            "labelCol": "log_price",
            "predictionCol": "predicted_log_price",
            "maxDepth": settings.depth,
            # MLlib treats any shortfall in its sample size as implicit zeros, which need an extra bin.
            "maxBins": settings.max_bins + 1,
            "minInfoGain": settings.min_impurity_decrease,
            "featureSubsetStrategy": (
                "all" if settings.max_features == 1 else str(settings.max_features)
            ),
            "seed": seed,
            **_build_leaf_size_params(settings, total_weight),
        }
        if not self.boosted:
            return RandomForestRegressor(
                numTrees=settings.n_estimators,
                bootstrap=self.resamples(settings),
                **common_params,
            )
        return GBTRegressor(
            maxIter=settings.n_estimators,
            stepSize=settings.learning_rate,
            checkpointInterval=max(2, LEVELS_PER_CHECKPOINT // settings.depth),
            **common_params,
        )


def estimate_max_memory_mb(settings: TreeSettings, n_features: int) -> int:
    """Estimate the histogram memory for one tree's widest level, so that a forest trains a few trees at a time.

    Each row updates statistics throughout this buffer. Holding all trees at once would overflow the CPU
    caches, while a smaller buffer would require several passes over the rows per tree level.
    """
    widest_level_bytes = (
        2 ** (settings.depth - 1) * n_features * (settings.max_bins + 1) * BYTES_PER_BIN
    )
    return min(
        max(math.ceil(widest_level_bytes / 2**20), FEWEST_MB_PER_PASS), MOST_MB_PER_PASS
    )


def truncate_boosted_model(
    model: GBTRegressionModel, n_trees: int
) -> GBTRegressionModel:
    """Return a model with only the first ``n_trees`` trees. Only MLlib's JVM class can be constructed from trees."""
    java_model = model._java_obj
    java_class = SparkContext._jvm.org.apache.spark.ml.regression.GBTRegressionModel
    truncated = java_class(
        model.uid,
        java_model.trees()[:n_trees],
        java_model.treeWeights()[:n_trees],
        model.numFeatures,
    )
    return model._copyValues(GBTRegressionModel(truncated), {model.maxIter: n_trees})


def _build_leaf_size_params(
    settings: TreeSettings, total_weight: int | None
) -> dict[str, object]:
    """Build MLlib's minimum leaf size parameters.

    An aggregated row can represent many listings, so its leaf limit is a weight fraction instead of a row count.
    """
    params = {
        "minInstancesPerNode": settings.leaf_rows,
        "minWeightFractionPerNode": settings.min_weight_fraction_leaf,
    }
    if total_weight is None:
        return params
    min_weight_fraction = max(
        (settings.leaf_rows - 0.5) / total_weight, settings.min_weight_fraction_leaf
    )
    # With too few listings for two leaves, the row count limit already prevents any split.
    if min_weight_fraction < 0.5:
        params = {
            "minInstancesPerNode": 1,
            "minWeightFractionPerNode": min_weight_fraction,
        }
    return {"weightCol": WEIGHT_COLUMN, **params}


ENSEMBLES = {
    "boosted_trees": EnsembleSpec(
        "GradientBoostingRegressor",
        TreeSettings(
            n_estimators=600,
            max_depth=6,
            min_samples_split=6,
            min_samples_leaf=9,
            max_features=0.7,
        ),
        boosted=True,
    ),
    "histogram_boosting": EnsembleSpec(
        "HistGradientBoostingRegressor",
        TreeSettings(max_depth=5, min_samples_leaf=20, max_bins=255),
        boosted=True,
    ),
    "random_forest": EnsembleSpec(
        "RandomForestRegressor", TreeSettings(), bootstrap=True
    ),
    # Each tree is trained on all rows; randomness comes from sampling a third of the features at each split.
    "unbagged_forest": EnsembleSpec(
        "ExtraTreesRegressor", TreeSettings(max_features=1 / 3)
    ),
}
