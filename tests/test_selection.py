"""Tests for model and hyperparameter selection from archived runs, using synthetic run files."""

from pathlib import Path

import pytest

from forecourt.config import PRODUCTION_CONFIG, RunConfig
from forecourt.plans.selection import NEXT_CONFIG_FILE, select_model_settings
from forecourt.schemas import RUN_FILES
from forecourt.sources.run_archive import unpack_run_files
from tests.helpers import index_by_key

BOOSTED_RUN_PREFIX = "Ridge_GradientBoostingRegressor"
TEST_RESULTS_HEADER = "true,predict,alpha_value,trainScore\n"
CV_RESULTS_HEADER = "param_max_depth,param_ccp_alpha,param_n_estimators,mean_test_score,mean_train_score\n"
ARCHIVE = [
    (
        f"{BOOSTED_RUN_PREFIX}_1",
        "testResults.csv",
        TEST_RESULTS_HEADER + "1,2,1,0.5\n1,1.5,10,0.1\n",
    ),
    (
        f"{BOOSTED_RUN_PREFIX}_1",
        "CV.csv",
        CV_RESULTS_HEADER + "4,0.5,50,-2.0000000001,-1\n8,0,50,-3,\n9,0,70,nan,-1\n",
    ),
    (
        f"{BOOSTED_RUN_PREFIX}_2",
        "CV.csv",
        CV_RESULTS_HEADER + "8,,,-1,-0.5\n2,,,-9,-8\n",
    ),
    (
        f"{BOOSTED_RUN_PREFIX}_3",
        "CV.csv",
        CV_RESULTS_HEADER + "3,,,-0.1,-0.1\n3,,,-0.1,-0.1\n",
    ),
    ("Ridge_Hist_1", "testResults.csv", TEST_RESULTS_HEADER + "1,2,1,\n"),
    ("Lasso_Hist_1", "testResults.csv", TEST_RESULTS_HEADER + "1,1,2,\n"),
    ("scratch", "testResults.csv", TEST_RESULTS_HEADER + "1,1,1,\n"),
]


def test_best_hyperparameters_are_written_to_next_config(
    spark, table, mounted, tmp_path
):
    unpack_run_files(table(RUN_FILES, ARCHIVE), f"{mounted}/archive")
    selection_df = select_model_settings(
        spark, f"{mounted}/archive", f"{mounted}/study"
    )
    assert selection_df.count() == 20 and {
        row.pairing_mse for row in selection_df.collect()
    } == {1}
    tuned_df = selection_df.where("n_trials > 0").select(
        "setting", "is_winner", "n_runs", "n_trials", "best_value", "best_mse"
    )
    assert sorted(tuned_df.collect()) == [
        ("alpha", True, 1, 2, 10, 0.25),
        ("ccp_alpha", True, 1, 2, 0.5, pytest.approx(2)),
        ("max_depth", True, 2, 4, 4, pytest.approx(2)),
    ]

    curves = index_by_key(
        spark.read.parquet(f"{mounted}/study/curves"), "setting", "value"
    )
    assert [
        curves["max_depth", 8][name] for name in ("n_trials", "train_mse", "test_mse")
    ] == [2, 0.5, 2]
    assert (
        spark.read.parquet(f"{mounted}/study/skipped")
        .where("reason = 'not a run'")
        .first()
        .folder
        == "scratch"
    )

    config = RunConfig.from_json((tmp_path / "study" / NEXT_CONFIG_FILE).read_text())
    assert (config.linear_regressor, config.ensemble, config.alphas) == (
        "ridge",
        "boosted_trees",
        (10,),
    )
    assert (
        config.candidates == PRODUCTION_CONFIG.with_trees(max_depth=4).candidates
        and "ccp_alpha=0.5" in config.notes
    )
    archive_files = [
        path for path in Path(tmp_path, "archive").rglob("*") if path.is_file()
    ]
    assert sorted(
        (path.parent.name, path.name, path.read_text()) for path in archive_files
    ) == sorted(ARCHIVE)


def test_empty_archive_produces_no_selection_or_config(spark, tmp_path):
    (tmp_path / "archive").mkdir()
    assert select_model_settings(
        spark, str(tmp_path / "archive"), str(tmp_path / "study")
    ).isEmpty()
    assert not (tmp_path / "study" / NEXT_CONFIG_FILE).exists()
