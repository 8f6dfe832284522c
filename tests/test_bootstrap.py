"""Tests for bootstrap confidence intervals, checked against the exact distribution or a much larger naive bootstrap."""

import math
from collections import defaultdict

import numpy as np
import pytest

from forecourt.operators.bootstrap import Bootstrap
from forecourt.queries import runs, runs_sql
from forecourt.schemas import TREE_PARAMETERS
from tests.helpers import assert_same_rows, index_by_key, run_sql

VALUES_SCHEMA = "name string, n int, x double"
CURVE_POINT_KEY = ("folder", "parameter", "parameter_value", "variable")


def assert_bounds_near_exact(
    ci_low: float, ci_high: float, values: list[float]
) -> None:
    means = np.random.default_rng(1).choice(values, (20_000, len(values))).mean(axis=1)
    outer_low, inner_low, inner_high, outer_high = np.quantile(
        means, [0.005, 0.07, 0.93, 0.995]
    )
    assert (
        outer_low - 1e-9 <= ci_low <= inner_low + 1e-9
        and inner_high - 1e-9 <= ci_high <= outer_high + 1e-9
    )


def test_confidence_bands_cover_all_tuning_curves_and_match_their_means(
    spark, small_snapshot
):
    scores = defaultdict(list)
    for grid_point in run_sql("FROM cv_results", small_snapshot):
        for param, split in (
            (param, split) for param in TREE_PARAMETERS for split in ("train", "test")
        ):
            fold_scores = np.array(grid_point[f"{split}_scores"], dtype=float)
            if len(fold_scores) and not np.isnan(fold_scores).any():
                scores[
                    grid_point["folder"], param, grid_point[f"param_{param}"], split
                ].append(fold_scores.mean())

    curves = index_by_key(
        run_sql(runs_sql.TUNING_CURVES, small_snapshot), *CURVE_POINT_KEY
    )
    bands = index_by_key(
        runs.tuning_confidence_bands(spark, small_snapshot), *CURVE_POINT_KEY
    )
    assert bands.keys() == curves.keys()
    for key, band in bands.items():
        assert band["n_points"] == len(scores[key]) and band[
            "mean_score"
        ] == pytest.approx(curves[key]["mean_score"])
        if band["n_points"] == 1:
            assert band["ci_low"] is band["ci_high"] is None
        else:
            assert_bounds_near_exact(band["ci_low"], band["ci_high"], scores[key])


def test_multi_block_group_is_resampled_as_a_whole_regardless_of_partitioning(
    table, configure
):
    groups = {
        "skewed": np.random.default_rng(0).lognormal(size=203).tolist(),
        "one outlier": [0.0] * 99 + [1.0],
        "two": [-3.0, 5.0],
        None: [7.0, None],
    }
    df = table(
        VALUES_SCHEMA,
        [(name, n, x) for name, values in groups.items() for n, x in enumerate(values)],
    )
    bootstrap = Bootstrap(block_size=16)
    intervals = index_by_key(bootstrap.intervals(df, ["name"], "x", ["n"]), "name")
    for name in ("skewed", "one outlier", "two"):
        assert intervals[name]["mean"] == pytest.approx(np.mean(groups[name]))
        assert_bounds_near_exact(
            intervals[name]["ci_low"], intervals[name]["ci_high"], groups[name]
        )
    assert list(intervals[None].values()) == [None, 1, 7, None, None]

    configure("spark.sql.shuffle.partitions", 3)
    assert_same_rows(
        bootstrap.intervals(df.repartition(5), ["name"], "x", ["n"]), intervals.values()
    )
    assert bootstrap.intervals(table(VALUES_SCHEMA, []), ["name"], "x", ["n"]).isEmpty()


@pytest.mark.parametrize("total", [1, 16, 17, 203])
def test_draw_counts_across_blocks_sum_to_group_size(total):
    bootstrap = Bootstrap(block_size=16)
    draw_counts = np.hstack(
        [bootstrap._times_drawn(total, block) for block in range(math.ceil(total / 16))]
    )
    assert (
        draw_counts.shape == (1001, total) and (draw_counts.sum(axis=1) == total).all()
    )
    assert draw_counts.mean(axis=0) == pytest.approx(1, abs=0.15)
