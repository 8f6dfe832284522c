"""Model selection from legacy runs: find the best model pairing and hyperparameters, and write the next config."""

import json
import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, struct

from forecourt.config import PRODUCTION_CONFIG
from forecourt.older_config import usable_grid
from forecourt.operators.lookups import Lookup
from forecourt.operators.run_reports import parse_run_folders, unpivot_parameters
from forecourt.plans.comparison import compute_errors_by_alpha, consolidate_runs
from forecourt.schemas import TREE_PARAMETERS
from forecourt.sources.files import StoragePath
from forecourt.sources.scratch import checkpoint, store

logger = logging.getLogger(__name__)

NEXT_CONFIG_FILE = "next_config.json"
PAIRING_KEY = ("linear_regressor", "ensemble")
TUNABLE_SETTINGS = ("alpha", *TREE_PARAMETERS)

# Pairings are compared at this alpha, and mean errors within this tolerance are treated as ties.
DEFAULT_ALPHA = 1.0
TIE_TOLERANCE = 1e-9


def select_model_settings(
    spark: SparkSession, archive_root: str, output_root: str
) -> DataFrame:
    """Return the best value of each hyperparameter for each pairing of linear regressor and ensemble.

    Pairings are ranked by ``pairing_mse``, the lowest test MSE of their runs at ``DEFAULT_ALPHA``. The archive
    is not modified. Writes the following under ``output_root``: the ``consolidate_runs`` tables, the errors of
    all ``runs``, the train and test ``curves`` of every tuned hyperparameter, the returned ``choices``, and a
    training config with the best pairing's values. The config is not written if there are no usable runs.
    """
    tables = consolidate_runs(spark, archive_root, output_root)
    errors = store(
        compute_errors_by_alpha(tables["test_results"]), f"{output_root}/runs"
    )
    pairings = (
        errors.where(col("alpha") == DEFAULT_ALPHA)
        .groupBy(*PAIRING_KEY)
        .agg(expr("min(test_mse) AS pairing_mse"))
    )
    (best_pairing,) = pairings.agg(F.min(struct("pairing_mse", *PAIRING_KEY))).first()

    trials = _build_trials(errors, tables["cv_results"])
    sweeps = (
        trials.groupBy("folder", "setting")
        .agg(expr("min(value) < max(value) AS is_tuned"))
        .where("is_tuned")
    )
    tuned_lookup = Lookup.of(sweeps, ["folder", "setting"])
    curves = store(
        _aggregate_tuning_curves(tuned_lookup.attach(trials).where("is_tuned")),
        f"{output_root}/curves",
    )
    run_counts = (
        parse_run_folders(tuned_lookup.table)
        .groupBy(*PAIRING_KEY, "setting")
        .agg(expr("count(*) AS n_runs"))
    )

    is_winner = (
        array(*PAIRING_KEY) == lit([best_pairing[name] for name in PAIRING_KEY])
        if best_pairing
        else lit(False)
    )
    choices = (
        pairings.select(
            *PAIRING_KEY,
            explode(lit(list(TUNABLE_SETTINGS))).alias("setting"),
            "pairing_mse",
        )
        .withColumn("is_winner", is_winner)
        .join(run_counts, [*PAIRING_KEY, "setting"], "left")
        .join(_select_best_values(curves), [*PAIRING_KEY, "setting"], "left")
        .fillna(0, ["n_runs", "n_trials"])
    )
    choices = store(choices, f"{output_root}/choices")
    if best_pairing:
        best_values = dict(
            choices.where("is_winner AND n_trials > 0")
            .select("setting", "best_value")
            .collect()
        )
        (StoragePath(spark, output_root) / NEXT_CONFIG_FILE).write_text(
            json.dumps(_build_next_config(best_pairing, best_values), indent=2)
        )
    return choices


def _build_trials(errors: DataFrame, cv_records: DataFrame) -> DataFrame:
    """Return ``folder, setting, value, train_mse, test_mse``, with one row per alpha and per grid point parameter."""
    alpha_trials = errors.selectExpr(
        "folder", "'alpha' AS setting", "alpha AS value", "train_mse", "test_mse"
    )
    tree_trials = unpivot_parameters(cv_records).selectExpr(
        "folder",
        "parameter",
        "parameter_value",
        "-mean_train_score",
        "-mean_test_score",
    )
    return alpha_trials.union(tree_trials).dropna(subset=["value", "test_mse"])


def _aggregate_tuning_curves(trials: DataFrame) -> DataFrame:
    agg_exprs = (
        "count(*) AS n_trials",
        "avg(train_mse) AS train_mse",
        "avg(test_mse) AS test_mse",
    )
    return (
        parse_run_folders(trials)
        .groupBy(*PAIRING_KEY, "setting", "value")
        .agg(*map(expr, agg_exprs))
    )


def _select_best_values(curves: DataFrame) -> DataFrame:
    """Select the smallest value on each tuning curve whose test MSE is within ``TIE_TOLERANCE`` of the minimum."""
    curve_key = [*PAIRING_KEY, "setting"]
    min_errors = checkpoint(
        curves.groupBy(curve_key).agg(
            expr("min(test_mse) AS _least"), expr("sum(n_trials) AS _n")
        )
    )
    tied_df = curves.join(min_errors, curve_key).where(
        col("test_mse") <= col("_least") + TIE_TOLERANCE
    )
    best_df = tied_df.groupBy(curve_key).agg(
        expr("max(_n) AS n_trials"), expr("min(struct(value, test_mse)) AS best")
    )
    return best_df.selectExpr(
        *curve_key, "n_trials", "best.value AS best_value", "best.test_mse AS best_mse"
    )


def _build_next_config(
    best_pairing: Row, best_values: dict[str, float]
) -> dict[str, object]:
    """Build ``RunConfig`` settings, using production defaults where a setting is untuned or its best value unsupported."""
    alphas = (
        [best_values["alpha"]] if "alpha" in best_values else PRODUCTION_CONFIG.alphas
    )
    requested_grid = {
        name: [int(value) if value.is_integer() else value]
        for name, value in best_values.items()
        if name != "alpha"
    }
    grid, substitutions = usable_grid(requested_grid, *PRODUCTION_CONFIG.candidates)
    for substitution in substitutions:
        logger.warning("In the next config, %s", substitution)
    return {
        "notes": "; ".join(
            [
                f"The best of the older runs, with a test error of {best_pairing.pairing_mse}",
                *substitutions,
            ]
        ),
        **{name: best_pairing[name] for name in PAIRING_KEY},
        "alphas": alphas,
        "param_grid": {name: grid[name] for name in TREE_PARAMETERS},
    }
