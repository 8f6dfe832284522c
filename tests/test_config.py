import json

import pytest

from forecourt.config import RunConfig
from forecourt.operators.trees import ENSEMBLES, TreeSettings, TreeSettingWarning


@pytest.mark.parametrize(
    "settings",
    [
        {"ensemble": "neural"},
        {"linear_regressor": "quantile"},
        {"linear_features": ("age", "doors")},
        {"param_grid": {"depth": (3,)}},
        {"param_grid": {"max_depth": ()}},
        {"param_grid": {"max_depth": (31,)}},
        {"param_grid": {"ccp_alpha": (0.1,)}},
        {"param_grid": {"max_features": (7,)}},
        {"param_grid": {"max_depth": (2, 3)}, "folds": None},
        {"folds": 1},
        {"alphas": ()},
        {"alphas": (-1.0,)},
        {"n_components": 0},
        {"test_size": 1.0},
    ],
    ids=str,
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        RunConfig(**settings)


def test_config_round_trips_through_json():
    config = RunConfig(
        notes='a "note"',
        alphas=(0.01, 58.0),
        param_grid={"max_leaf_nodes": (None, 16)},
        n_components=2,
    )
    assert RunConfig.from_json(config.to_json()) == config
    with pytest.raises(ValueError, match="sede"):
        RunConfig.from_json('{"sede": 1}')


def test_default_boosting_params_are_passed_to_mllib_unchanged(spark):
    boosting = ENSEMBLES["boosted_trees"]
    estimator = boosting.estimator(boosting.defaults, seed=1)
    assert boosting.defaults.adjustments() == []
    assert (
        estimator.getMaxIter(),
        estimator.getStepSize(),
        estimator.getMaxDepth(),
    ) == (600, 0.1, 6)
    assert (
        estimator.getMinInstancesPerNode(),
        estimator.getFeatureSubsetStrategy(),
    ) == (9, "0.7")


def test_unsupported_params_map_to_stricter_mllib_limits_with_warnings(spark):
    settings = TreeSettings(max_leaf_nodes=12, min_samples_split=9, max_features=0.5)
    with pytest.warns(TreeSettingWarning) as caught_warnings:
        estimator = ENSEMBLES["unbagged_forest"].estimator(settings, seed=1)
    assert len(caught_warnings) == 2
    assert (
        estimator.getMaxDepth(),
        estimator.getMinInstancesPerNode(),
        estimator.getBootstrap(),
    ) == (3, 5, False)


def test_unbagged_forest_enables_bootstrap_when_using_all_features(spark):
    with pytest.warns(TreeSettingWarning, match="bootstrap"):
        assert (
            ENSEMBLES["unbagged_forest"]
            .estimator(TreeSettings(max_features=1), seed=1)
            .getBootstrap()
        )
