"""Training run configuration."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields, replace
from datetime import date, datetime
from itertools import product

from forecourt.operators.curves import REGRESSOR_LABELS, SegmentRegression
from forecourt.operators.mileage import MileageRule
from forecourt.operators.trees import ENSEMBLES, TreeSettings
from forecourt.operators.wear import WEAR_FEATURES
from forecourt.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

SPLIT_SETTINGS = (
    "valuation_date",
    "numeric_features",
    "categorical_features",
    "vintage_age",
    "test_size",
    "seed",
)


@dataclass(frozen=True)
class RunConfig:
    """Features, models and hyperparameters of a training run, validated on construction.

    ``alphas`` are the regularization strengths of the segment regression; one model is trained per value.
    ``n_components`` is the explained variance ratio if below 1, otherwise the number of principal components.
    ``param_grid`` maps ``TreeSettings`` fields to the values to search; other fields use the ensemble's
    defaults. ``folds=None`` skips cross-validation and requires a single-point grid.
    ``vintage_age`` excludes cars of that age or older, and cars of unknown age.
    """

    notes: str = ""
    valuation_date: date = date(2022, 9, 7)
    numeric_features: Sequence[str] = NUMERIC_FEATURES
    categorical_features: Sequence[str] = CATEGORICAL_FEATURES
    vintage_age: float | None = None
    exact_medians: bool = True
    annual_mileage: float = MileageRule.annual
    annual_mileage_cutoff: float = MileageRule.cutoff
    test_size: float = 0.3
    linear_regressor: str = "lasso"
    linear_features: Sequence[str] = WEAR_FEATURES
    linear_components: int = 1
    fit_intercept: bool = True
    alphas: Sequence[float] = (1.0,)
    n_components: float = 0.99
    ensemble: str = "boosted_trees"
    param_grid: Mapping[str, Sequence[float | None]] = field(default_factory=dict)
    folds: int | None = 5
    seed: int = 1023

    def __post_init__(self) -> None:
        if self.ensemble not in ENSEMBLES:
            raise ValueError(
                f"Unknown ensemble {self.ensemble!r}; choose from {sorted(ENSEMBLES)}"
            )
        if unknown := set(self.param_grid) - {
            setting.name for setting in fields(TreeSettings)
        }:
            raise ValueError(f"Unknown tree settings {sorted(unknown)}")
        if missing := set(self.regression.features) - set(self.numeric_features):
            raise ValueError(
                f"The linear features {sorted(missing)} aren't among the numeric features"
            )
        if not 0 < self.test_size < 1:
            raise ValueError(
                f"test_size must lie strictly between 0 and 1, not {self.test_size}"
            )
        if not self.alphas or not self.candidates:
            raise ValueError(
                "Give at least one alpha, and at least one value for each grid setting"
            )
        if min(self.alphas) < 0 or self.n_components <= 0:
            raise ValueError(
                "No alpha may be negative, and n_components must be above 0"
            )
        if self.folds is None and len(self.candidates) > 1:
            raise ValueError("Choosing among several grid points needs folds")
        if self.folds is not None and self.folds < 2:
            raise ValueError(f"A search needs at least 2 folds, not {self.folds}")

    @property
    def regression(self) -> SegmentRegression:
        return SegmentRegression(
            self.linear_regressor,
            self.linear_features,
            self.linear_components,
            self.fit_intercept,
        )

    @property
    def mileage_rule(self) -> MileageRule:
        return MileageRule(self.annual_mileage, self.annual_mileage_cutoff)

    @property
    def candidates(self) -> list[TreeSettings]:
        """All hyperparameter combinations in the grid, with the alphabetically last parameter varying fastest."""
        names = sorted(self.param_grid)
        grid_points = product(*(self.param_grid[name] for name in names))
        return [
            replace(ENSEMBLES[self.ensemble].defaults, **dict(zip(names, point)))
            for point in grid_points
        ]

    @property
    def split_settings(self) -> dict[str, object]:
        """The settings that determine the rows and columns of the training and test sets."""
        return {name: getattr(self, name) for name in SPLIT_SETTINGS}

    @property
    def fit_settings(self) -> dict[str, object]:
        """The settings that determine the score of a given alpha and grid point on a given fold."""
        return {
            name: value
            for name, value in asdict(self).items()
            if name not in ("notes", "alphas", "param_grid")
        }

    def with_trees(self, **settings: float | None) -> RunConfig:
        """Return a copy with each of the given tree hyperparameters fixed to a single value."""
        return replace(
            self,
            param_grid={
                **self.param_grid,
                **{name: (value,) for name, value in settings.items()},
            },
        )

    def for_ensemble(self, ensemble: str) -> RunConfig:
        """Return a copy that fits ``ensemble`` once, without cross-validation.

        For boosted trees, hyperparameters missing from the grid default to those of ``PRODUCTION_CONFIG``.
        """
        default_grid = (
            PRODUCTION_CONFIG.param_grid
            if ensemble == PRODUCTION_CONFIG.ensemble
            else {}
        )
        return replace(
            self,
            ensemble=ensemble,
            param_grid={**default_grid, **self.param_grid},
            folds=None,
        )

    def run_name(self, started_at: datetime) -> str:
        """Return the run name, formatted as ``<linear>_<ensemble>_<yyyyMMddHHmm>``."""
        return f"{REGRESSOR_LABELS[self.linear_regressor]}_{ENSEMBLES[self.ensemble].label}_{started_at:%Y%m%d%H%M}"

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=date.isoformat, indent=2)

    @classmethod
    def from_json(cls, text: str) -> RunConfig:
        """Parse a full or partial config in ``to_json`` format. Models may be specified by name or label."""
        return cls.from_mapping(json.loads(text))

    @classmethod
    def from_mapping(cls, mapping: Mapping[str, object]) -> RunConfig:
        if unknown := set(mapping) - {setting.name for setting in fields(cls)}:
            raise ValueError(f"Unknown run settings {sorted(unknown)}")
        label_to_name = {label: name for name, label in REGRESSOR_LABELS.items()}
        label_to_name |= {ensemble.label: name for name, ensemble in ENSEMBLES.items()}
        parsers = {
            "valuation_date": date.fromisoformat,
            "linear_regressor": lambda name: label_to_name.get(name, name),
            "ensemble": lambda name: label_to_name.get(name, name),
            "param_grid": lambda grid: {
                name: tuple(values) for name, values in grid.items()
            },
        }
        settings = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in mapping.items()
        }
        return cls(
            **settings
            | {
                name: parse(mapping[name])
                for name, parse in parsers.items()
                if name in mapping
            }
        )


# The production model uses small trees. The "deep" preset has no leaf limit and takes twice as long to train.
PRODUCTION_CONFIG = RunConfig().with_trees(
    n_estimators=600,
    learning_rate=0.1,
    max_depth=6,
    max_leaf_nodes=12,
    min_samples_leaf=9,
    max_features=0.7,
)

# Two grid search presets, both allowing trees to use all features and to have single-sample leaves.
_UNCONSTRAINED_TREE_PARAMS = {"max_features": (1.0,), "min_samples_leaf": (1,)}
DEPTH_GRID_CONFIG = RunConfig(
    param_grid={
        **_UNCONSTRAINED_TREE_PARAMS,
        "max_depth": tuple(range(1, 10)),
        "min_samples_split": tuple(range(2, 11)),
    }
).with_trees(n_estimators=100)
TREE_COUNT_GRID_CONFIG = RunConfig(
    param_grid={
        **_UNCONSTRAINED_TREE_PARAMS,
        "n_estimators": tuple(range(100, 1001, 100)),
    }
).with_trees(max_depth=6, min_samples_split=6)

PRESETS = {
    "shipped": PRODUCTION_CONFIG,
    "deep": RunConfig(),
    "depth-grid": DEPTH_GRID_CONFIG,
    "tree-counts": TREE_COUNT_GRID_CONFIG,
}
