"""Tests for reading archived run folders and comparing runs. The files are synthetic, many deliberately malformed."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecourt.operators import run_reports
from forecourt.plans.comparison import compare_all_runs, compare_runs
from forecourt.schemas import CV_RESULTS, RUN_FILES, TEST_RESULTS
from forecourt.sources.run_archive import RunRoot, unpack_run_files
from forecourt.sources.run_store import read_test_results, save_results
from tests.helpers import stage_sizes

ARCHIVE = [
    ("A_B_1", "CFG.txt", '{"cv": 5}'),
    ("A_B_1", "CV.csv", "params,mean_test_score\n{},-1\n"),
    (
        "A_B_1",
        "testResults.csv",
        ",true,predict,alpha_value,trainScore\r\n0,1,3,1,0.5\r\n0,1,3,1.0,\r\n1,1,,1,9\r\n2,1",
    ),
    (
        "_C_2 [x]:%20é",
        "testResults.csv",
        'alpha_value,model,predict,true\n2,"a, ""b""",1,2\n2,c,inf,2\n\n',
    ),
    ("_C_2 [x]:%20é", "CV.csv", ""),
    ("_C_2 [x]:%20é", ".hidden", ""),
    ("_C_2 [x]:%20é", "notes.gz", "not compressed"),
    ("A_B_1_old", "testResults.csv", "true,predict,alpha_value\n1,1,1\n"),
    ("A_B_1_old", "fillValues.csv", "regessorFeature0,make,model\n1,A,a\n"),
]


@pytest.fixture(scope="module")
def root(table, tmp_path_factory) -> str:
    archive_dir = tmp_path_factory.mktemp("old runs")
    (archive_dir / "stray.txt").write_text("not in any run")
    unpack_run_files(table(RUN_FILES, ARCHIVE), str(archive_dir))
    return str(archive_dir)


def test_unpack_rejects_path_traversal(table, tmp_path):
    with pytest.raises(Exception, match="plain file or folder name"):
        unpack_run_files(
            table(RUN_FILES, [("..", "escape.txt", "")]), str(tmp_path / "root")
        )


def create_runs(root: Path, count: int) -> str:
    for i in range(count):
        (root / f"A_B_{i}" / "plots").mkdir(parents=True)
        (root / f"A_B_{i}" / "CFG.txt").write_text("{}")
    return str(root)


def test_read_table_scans_only_folders_containing_the_table(spark, tmp_path, configure):
    configure("spark.sql.sources.parallelPartitionDiscovery.parallelism", 10_000)
    run_root = RunRoot.at(spark, create_runs(tmp_path, 300))
    (tmp_path / "_S_T:1" / "test_results").mkdir(parents=True)
    pq.write_table(
        pa.table({"alpha_value": [1.0]}),
        tmp_path / "_S_T:1" / "test_results" / "whole.parquet",
    )
    with stage_sizes(spark) as task_counts:
        rows = (
            run_root.read_table("test_results", TEST_RESULTS)
            .rows.select("_folder", "alpha_value")
            .collect()
        )
    assert rows == [("_S_T:1", 1)] and max(task_counts) < 300


def test_comparison_resolves_columns_by_name_and_reports_skipped_inputs(
    spark, root, tmp_path
):
    summary_df = compare_runs(spark, root, str(tmp_path))
    assert sorted(
        summary_df.select(
            "architecture", "alpha", "n_rows", "test_mse", "train_mse"
        ).collect()
    ) == [
        ("AB", 1, 2, 4, 0.5),
        ("C", 2, 1, 1, None),
    ]
    assert set(spark.read.parquet(str(tmp_path / "skipped")).collect()) == {
        ("A_B_1", "testResults.csv", "malformed records", 2),
        ("A_B_1_old", None, "not a run", None),
        ("_C_2 [x]:%20é", "CFG.txt", "absent or unusable", None),
        ("_C_2 [x]:%20é", "CV.csv", "absent or unusable", None),
        ("_C_2 [x]:%20é", "testResults.csv", "malformed records", 1),
    }


def test_comparison_ranks_both_layouts_together_and_skips_invalid_runs(
    spark, table, root, tmp_path
):
    errors_by_run = {
        "A_B_1": [1.0, 1.0, None],
        "S_T_3": [0.5],
        "S_T_4": [0.1],
        "S_T_5": [0.1],
        "scratch": [0.1],
    }
    test_rows = [
        (folder, 1.0, 1, None, None, 0.0, error, 0.2)
        for folder, errors in errors_by_run.items()
        for error in errors
    ]
    cv_scores = [
        ("A_B_1", [-0.2, -0.4]),
        ("A_B_1", [math.nan, -0.1]),
        ("only_searched_1", [-0.1]),
    ]
    cv_rows = [
        {"folder": folder, "candidate": i, "test_scores": scores}
        for i, (folder, scores) in enumerate(cv_scores)
    ]
    saved_dir = tmp_path / "saved"
    save_results(
        table(TEST_RESULTS, test_rows), table(CV_RESULTS, cv_rows), str(saved_dir)
    )
    (saved_dir / "S_T_4" / "status.txt").write_text("writing")
    (corrupt_file,) = (saved_dir / "S_T_5" / "test_results").glob("*.parquet")
    corrupt_file.write_text("deliberately not Parquet")

    ranking_df = compare_all_runs(
        spark, [root, str(saved_dir)], str(tmp_path / "report")
    )
    assert sorted(
        ranking_df.select(
            "test_rank", "layout", "folder", "n_rows", "test_mse", "cv_mse"
        ).collect()
    ) == [
        (1, "saved", "S_T_3", 1, 0.25, None),
        (2, "archived", "_C_2 [x]:%20é", 1, 1, None),
        (2, "saved", "A_B_1", 2, 1, pytest.approx(0.3)),
        (4, "archived", "A_B_1", 2, 4, 1),
    ]
    skipped_df = spark.read.parquet(str(tmp_path / "report" / "skipped")).where(
        "layout = 'saved'"
    )
    assert dict(skipped_df.select("folder", "reason").collect()) == {
        "A_B_1": "no prediction",
        "S_T_4": "never finished",
        "S_T_5": "absent or unusable",
        "scratch": "not a run",
    }
    with pytest.raises(Exception, match="S_T_5/test_results/.* can't be read"):
        read_test_results(spark, str(saved_dir)).collect()


def test_comparison_supports_both_layouts_on_mounted_filesystem(spark, table, mounted):
    unpack_run_files(table(RUN_FILES, ARCHIVE[:3]), f"{mounted}/older")
    test_results_df = table(
        TEST_RESULTS, [("S_T_3", 1.0, 1, None, None, 0.0, 0.5, 0.2)]
    )
    save_results(test_results_df, table(CV_RESULTS, []), f"{mounted}/saved")
    ranking_df = compare_all_runs(
        spark, [f"{mounted}/older", f"{mounted}/saved"], f"{mounted}/report"
    )
    assert sorted(ranking_df.select("layout", "folder", "test_mse").collect()) == [
        ("archived", "A_B_1", 4),
        ("saved", "S_T_3", 0.25),
    ]
    assert spark.read.parquet(f"{mounted}/report/skipped").select(
        "reason"
    ).collect() == [("malformed records",)]


def test_run_names_that_are_invalid_folder_names_are_preserved(spark, table, tmp_path):
    run_names = ["a/b_c_1", "a_b_" + "9" * 300, "a_\x00_1", "__", "a_b_1 "]
    non_run_names = ["", "..", "a/b"]
    test_results_df = table(
        TEST_RESULTS,
        [
            (name, 1.0, 1, None, None, 0.0, 1.0, 0.2)
            for name in run_names + non_run_names
        ],
    )
    cv_results_df = table(
        CV_RESULTS,
        [{"folder": name, "candidate": 0, "test_scores": [-2.0]} for name in run_names],
    )
    save_results(test_results_df, cv_results_df, str(tmp_path / "saved"))
    ranking_df = compare_all_runs(
        spark, [str(tmp_path / "saved")], str(tmp_path / "report")
    )
    assert sorted(ranking_df.select("folder", "cv_mse").collect()) == [
        (name, 2) for name in sorted(run_names)
    ]
    skipped_df = spark.read.parquet(str(tmp_path / "report" / "skipped")).select(
        "folder", "reason"
    )
    assert sorted(skipped_df.collect()) == [
        (name, "not a run") for name in non_run_names
    ]


def test_read_table_reports_corrupt_parquet_files_but_not_zero_row_files(
    spark, tmp_path
):
    table_dir = tmp_path / "S_T_1" / "test_results"
    table_dir.mkdir(parents=True)
    pq.write_table(pa.table({"alpha_value": [1.0, 2.0]}), table_dir / "whole.parquet")
    pq.write_table(
        pa.table({"alpha_value": pa.array([], pa.float64())}),
        table_dir / "rowless.parquet",
    )
    pq.write_table(
        pa.table({"alpha_value": [3.0] * 99}), table_dir / "bad_page.parquet"
    )
    content = (table_dir / "bad_page.parquet").read_bytes()
    corrupt_files = {
        "bad_page": content[:4] + bytes(20) + content[24:],
        "cut_off": content[:-9],
        "no_bytes": b"",
    }
    for name, corrupt_bytes in corrupt_files.items():
        (table_dir / f"{name}.parquet").write_bytes(corrupt_bytes)
    result = RunRoot.at(spark, str(tmp_path)).read_table("test_results", TEST_RESULTS)
    assert sorted(result.broken.collect()) == [
        ("S_T_1", f"test_results/{name}.parquet") for name in corrupt_files
    ]
    assert sorted(row.alpha_value for row in result.rows.collect()) == [1, 2]


def test_select_runs_supports_any_combination_of_filters(table):
    folders = [
        "L_G_202209100000",
        "R_G_202209110000",
        "L_G_202209110000",
        "L_F_202209120000",
        "scratch",
    ]
    rows = [
        (folder, alpha, 1, None, None, 1.0, 2.0)
        for folder in folders
        for alpha in (1.0, 2.0)
    ]

    def select_folders(**filters) -> list[str]:
        runs = (
            run_reports.select_runs(table(TEST_RESULTS, rows), alpha=1, **filters)
            .sort("run_no")
            .collect()
        )
        assert [run.run_no for run in runs] == list(range(1, len(runs) + 1))
        return [run.folder for run in runs]

    assert select_folders(after="202209100000", before="202209120000") == [
        folders[2],
        folders[1],
    ]
    assert select_folders(linear_regressors=["L"], ensembles=["G"]) == [
        folders[0],
        folders[2],
    ]
    assert select_folders(stamps=["202209120000"]) == [folders[3]]


def test_tied_grid_points_share_a_rank_and_failed_points_rank_last(table):
    cv_scores = [
        [-0.3, -0.2, -0.1],
        [-0.1, -0.2, -0.3],
        [-0.5],
        [math.nan, 0.0],
        [],
        [None, 0.0],
    ]
    cv_rows = [
        {"folder": "A_B_1", "candidate": i, "test_scores": scores}
        for i, scores in enumerate(cv_scores)
    ]
    cv_results_df = table(CV_RESULTS, cv_rows[::-1])
    summary = run_reports.cv_summary(cv_results_df).sort("candidate").collect()
    assert [row.rank_test_score for row in summary] == [1, 1, 3, 4, 4, 4]
    assert run_reports.select_best_grid_points(cv_results_df).first().candidate == 0
    assert run_reports.select_best_grid_points(
        cv_results_df.where("candidate > 2")
    ).isEmpty()


def test_parameter_counts_as_tuned_even_if_one_value_failed(table):
    base_row = {"folder": "A_B_1", "param_n_estimators": 600.0, "train_scores": []}
    cv_rows = [
        base_row | {"param_max_depth": 2.0, "test_scores": [-1.0, -3.0]},
        base_row | {"param_max_depth": 6.0, "test_scores": [math.nan]},
    ]
    assert run_reports.tuning_curves(table(CV_RESULTS, cv_rows)).collect() == [
        ("A_B_1", "max_depth", 2, "test", 1, -2, None)
    ]
