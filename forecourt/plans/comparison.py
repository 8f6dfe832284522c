"""Consolidate run folders into tables and compare runs."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from forecourt.operators import run_files
from forecourt.operators.lookups import Lookup
from forecourt.operators.run_reports import (
    IS_RUN_FOLDER,
    parse_run_folders,
    compute_run_errors,
    with_cv_error,
    with_rank,
)
from forecourt.session import map_concurrently, run_concurrently
from forecourt.sources import run_store
from forecourt.sources.run_archive import RunRoot, RunTable
from forecourt.sources.scratch import Materializer, checkpoint, scratch_tables, store

# Maps each table consolidated from legacy runs to its source file name and reader.
CONSOLIDATED_TABLES = {
    "configs": (run_files.CONFIG_FILE, run_files.configs),
    "test_results": (run_files.TEST_FILE, run_files.held_out_records),
    "cv_results": (run_files.CV_FILE, run_files.cv_records),
    "coefficients": (run_files.COEFFICIENT_FILE, run_files.coefficient_records),
}


def consolidate_runs(
    spark: SparkSession, runs_root: str, report_root: str
) -> dict[str, DataFrame]:
    """Combine the files of all legacy runs into the ``CONSOLIDATED_TABLES`` under ``report_root`` and return them.

    Invalid input does not fail the job; it is reported in the ``skipped`` table.
    """

    def write_table(name: str) -> DataFrame:
        _, reader = CONSOLIDATED_TABLES[name]
        return store(reader(raw_files), f"{report_root}/{name}")

    with scratch_tables(spark) as keep:
        raw_files = RunRoot.at(spark, runs_root).read_files(
            [file_name for file_name, _ in CONSOLIDATED_TABLES.values()], keep
        )
        tables = dict(
            zip(
                CONSOLIDATED_TABLES,
                map_concurrently(spark, write_table, CONSOLIDATED_TABLES),
            )
        )
        csv_tables = {
            file_name: tables[name]
            for name, (file_name, _) in CONSOLIDATED_TABLES.items()
            if file_name.endswith(".csv")
        }
        store(run_files.skipped(raw_files, csv_tables), f"{report_root}/skipped")
    return tables


def compare_runs(spark: SparkSession, runs_root: str, report_root: str) -> DataFrame:
    """Run ``consolidate_runs`` and return each run's errors by alpha."""
    return compute_errors_by_alpha(
        consolidate_runs(spark, runs_root, report_root)["test_results"]
    )


def compute_errors_by_alpha(test_results: DataFrame) -> DataFrame:
    """Return the test and train MSE per run and alpha, with the fields parsed from the run's folder name."""
    return parse_run_folders(compute_run_errors(test_results)).selectExpr(
        "folder",
        "alpha_value AS alpha",
        "ts",
        "linear_regressor",
        "ensemble",
        "architecture",
        "n_rows",
        "test_mse",
        "train_mse",
    )


def compare_all_runs(
    spark: SparkSession, roots: Sequence[str], report_root: str
) -> DataFrame:
    """Rank the runs under ``roots`` by test MSE, across both the ``archived`` and ``saved`` layouts.

    A folder containing a test results table or this library's config file uses the saved layout; any other
    is read as a legacy run. Folders with the same name and layout under different roots count as one run.
    Invalid input does not fail the job; it is reported in the ``skipped`` table under ``report_root``.
    """
    with scratch_tables(spark) as keep:
        results_by_root = map_concurrently(
            spark, lambda root: _load_results(RunRoot.at(spark, root), keep), roots
        )
        all_results = [
            results for root_results in results_by_root for results in root_results
        ]
        test_df, cv_df, skipped_df = (
            reduce(DataFrame.unionByName, tables) for tables in zip(*all_results)
        )
        cv_errors = cv_df.groupBy("layout", "folder").agg(
            F.min("cv_mse").alias("cv_mse")
        )
        errors = parse_run_folders(compute_run_errors(test_df, "layout")).join(
            cv_errors, ["layout", "folder"], "left"
        )
        errors, _ = run_concurrently(
            spark,
            lambda: checkpoint(errors),
            lambda: store(skipped_df, f"{report_root}/skipped"),
        )
    return with_rank(errors, [], "test_mse", "test_rank").selectExpr(
        "layout",
        "folder",
        "alpha_value AS alpha",
        *(
            "ts",
            "linear_regressor",
            "ensemble",
            "n_rows",
            "test_mse",
            "train_mse",
            "cv_mse",
            "test_rank",
        ),
    )


class _Results(NamedTuple):
    """Test results, cross-validation errors and skipped inputs, each with a ``layout`` column."""

    tested: DataFrame
    searched: DataFrame
    skipped: DataFrame

    @classmethod
    def of(
        cls, layout: str, test_df: DataFrame, cv_df: DataFrame, skipped_df: DataFrame
    ) -> "_Results":
        test_df = test_df.select(
            "folder",
            "alpha_value",
            "true_log_price",
            "predicted_log_price",
            "train_score",
        )
        cv_df = cv_df.select("folder", "cv_mse")
        return cls(
            *(
                df.withColumn("layout", lit(layout))
                for df in (test_df, cv_df, skipped_df)
            )
        )


def _load_results(root: RunRoot, keep: Materializer) -> list[_Results]:
    spark = root.location.spark
    file_names = [
        run_files.CONFIG_FILE,
        run_files.TEST_FILE,
        run_files.CV_FILE,
        run_store.CONFIG,
        run_store.STATUS,
    ]
    raw_files, test_table, cv_table = run_concurrently(
        spark,
        lambda: root.read_files(file_names, keep),
        *(
            partial(run_store.read_part, root, part, keep)
            for part in ("test_results", "cv_results")
        ),
    )
    folders_with_config = raw_files.files.where(
        col("file_name") == run_store.CONFIG
    ).select("folder")
    saved_folders = folders_with_config.union(
        test_table.files.select("_folder")
    ).distinct()
    return run_concurrently(
        spark,
        lambda: _load_archived_results(
            raw_files._replace(
                files=raw_files.files.join(saved_folders, "folder", "left_anti")
            ),
            keep,
        ),
        lambda: _load_saved_results(
            saved_folders,
            run_store.get_finished_folders(raw_files.files),
            test_table,
            cv_table,
        ),
    )


def _load_archived_results(
    raw_files: run_files.RunFiles, keep: Materializer
) -> _Results:
    test_df = keep(run_files.held_out_records(raw_files))
    cv_df = keep(run_files.cv_records(raw_files))
    skipped_df = run_files.skipped(
        raw_files, {run_files.TEST_FILE: test_df, run_files.CV_FILE: cv_df}
    )
    return _Results.of(
        "archived",
        test_df,
        cv_df.withColumn("cv_mse", -col("mean_test_score")),
        skipped_df,
    )


def _load_saved_results(
    folders: DataFrame,
    finished_folders: DataFrame,
    test_table: RunTable,
    cv_table: RunTable,
) -> _Results:
    skip_reason_sql = f"CASE WHEN NOT {IS_RUN_FOLDER} THEN 'not a run' WHEN is_finished IS NULL THEN 'never finished' END"
    run_names = (
        test_table.rows.select("_folder", "folder")
        .distinct()
        .groupBy("_folder")
        .agg(expr("min(folder) AS folder"))
    )
    run_lookup = Lookup.of(
        folders.toDF("_folder")
        .join(
            finished_folders.selectExpr("folder AS _folder", "true AS is_finished"),
            "_folder",
            "left",
        )
        .join(run_names, "_folder", "left")
        .withColumn("folder", coalesce("folder", "_folder"))
        .selectExpr("_folder", "folder AS _run", f"{skip_reason_sql} AS _fault"),
        ["_folder"],
    )
    test_df, cv_df, invalid_files = (
        run_lookup.attach(table).where("_run IS NOT NULL AND _fault IS NULL")
        for table in (
            test_table.rows,
            cv_table.rows,
            test_table.broken.union(cv_table.broken),
        )
    )
    null_prediction_counts = (
        test_df.where("predicted_log_price IS NULL").groupBy("folder").count()
    )
    skipped_df = (
        null_prediction_counts.selectExpr(
            "folder", "'test_results'", "'no prediction'", "count"
        )
        .union(
            invalid_files.selectExpr("_run", "_file", "'absent or unusable'", "NULL")
        )
        .union(
            run_lookup.table.where("_fault IS NOT NULL").selectExpr(
                "_run", "NULL", "_fault", "NULL"
            )
        )
        .toDF("folder", "file_name", "reason", "n_records")
    )
    return _Results.of("saved", test_df, with_cv_error(cv_df), skipped_df)
