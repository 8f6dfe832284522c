"""Storage for training runs, with one directory per run containing its model and results."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha2, when

from forecourt import schemas
from forecourt.config import RunConfig
from forecourt.model import PriceModel
from forecourt.operators.encoding import Vocabulary
from forecourt.operators.lookups import FallbackLookup, Lookup
from forecourt.session import map_concurrently, run_concurrently
from forecourt.sources.files import STAGING, StoragePath
from forecourt.sources.run_archive import RunRoot, RunTable
from forecourt.sources.scratch import Materializer, materialize, store

STATUS = "status.txt"
WRITING = "writing"
COMPLETE = "complete"
CONFIG = "config.json"
VOCABULARY = "vocabulary.json"
PIPELINE = "model"
EFFECTIVE_SETTINGS_FILE = "effective_settings.json"
MODEL_PARTS = (CONFIG, VOCABULARY, PIPELINE, "fill_values", "coefficients")
RESULT_PARTS = ("test_results", "cv_results", "coefficients_by_alpha")

SAVED_CV_RESULTS = schemas.schema(
    schemas.CV_RESULTS,
    alpha_value=schemas.DOUBLE_TYPE,
    effective_depth=schemas.LONG_TYPE,
    effective_leaf_rows=schemas.LONG_TYPE,
)
RESULT_SCHEMAS = {"test_results": schemas.TEST_RESULTS, "cv_results": SAVED_CV_RESULTS}

# Run names that don't match may be invalid on some file systems, so their directories use a hash of the name.
PORTABLE_NAME_PATTERN = r"\A[A-Za-z0-9]([A-Za-z0-9_.-]{0,200}[A-Za-z0-9])?\z"
HASHED_NAME_PREFIX = "run-"


class IncompleteRunError(FileNotFoundError):
    """A run folder lacks a part, or its writing never finished."""


@dataclass(frozen=True)
class RunFolder:
    """The directory of one run. Its status file is written first and last, so interrupted saves can be detected."""

    location: StoragePath

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> RunFolder:
        return cls(StoragePath(spark, path.rstrip("/")))

    @classmethod
    def named(cls, spark: SparkSession, root: str, name: str) -> RunFolder:
        return cls(StoragePath(spark, root) / name)

    @property
    def path(self) -> str:
        return self.location.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def save(
        self,
        model: PriceModel,
        test_results: DataFrame,
        cv_results: DataFrame,
        coefficients_by_alpha: DataFrame,
        effective: Mapping[str, object] | None = None,
    ) -> None:
        """Write all run artifacts, overwriting those of any previous run with the same name."""
        tables = {
            "fill_values": model.fill_values.table,
            "coefficients": model.coefficients.table,
            "test_results": test_results,
            "cv_results": cv_results,
            "coefficients_by_alpha": coefficients_by_alpha,
        }
        (self.location / STATUS).write_text(WRITING)
        (self.location / CONFIG).write_text(model.config.to_json())
        (self.location / EFFECTIVE_SETTINGS_FILE).write_text(
            json.dumps(effective, indent=2)
        )
        (self.location / VOCABULARY).write_text(
            json.dumps(model.vocabulary.levels, indent=2)
        )
        run_concurrently(
            self.location.spark,
            lambda: (self.location / PIPELINE).replace_with(model.pipeline.save),
            *(partial(store, df, f"{self.path}/{part}") for part, df in tables.items()),
        )
        (self.location / STATUS).write_text(COMPLETE)

    def absent_parts(self) -> list[str]:
        """List the missing artifacts, including the status file unless it marks the run as complete."""
        existing_names = self.location.names()
        missing_parts = [
            part for part in MODEL_PARTS + RESULT_PARTS if part not in existing_names
        ]
        if (
            STATUS not in existing_names
            or (self.location / STATUS).read_text() != COMPLETE
        ):
            missing_parts.append(f"a {STATUS} that says {COMPLETE}")
        return missing_parts

    def load_model(self) -> PriceModel:
        """Load the saved model, which produces exactly the same predictions as it did at training time."""
        if missing_parts := self.absent_parts():
            raise IncompleteRunError(
                f"The run at {self.path} lacks {', '.join(missing_parts)}"
            )
        config = RunConfig.from_json((self.location / CONFIG).read_text())
        vocabulary = Vocabulary(json.loads((self.location / VOCABULARY).read_text()))
        pipeline, fill_values, coefficients = run_concurrently(
            self.location.spark,
            lambda: PipelineModel.load(f"{self.path}/{PIPELINE}"),
            lambda: self._lookup("fill_values", config.numeric_features),
            lambda: self._lookup("coefficients", config.regression.coefficient_names),
        )
        return PriceModel(config, fill_values, coefficients, vocabulary, pipeline)

    def held_out(self) -> DataFrame:
        """Return the distinct listing keys in this run's held-out test set."""
        return (
            self.location.spark.read.parquet(f"{self.path}/test_results")
            .select(*schemas.LISTING_KEY)
            .distinct()
        )

    def _lookup(self, part: str, columns: Sequence[str]) -> FallbackLookup:
        schema = schemas.schema(
            make=schemas.STRING_TYPE,
            model=schemas.STRING_TYPE,
            **dict.fromkeys(columns, schemas.DOUBLE_TYPE),
        )
        return FallbackLookup.of_stored(
            self.location.spark.read.schema(schema).parquet(f"{self.path}/{part}")
        )


def get_finished_folders(files_df: DataFrame) -> DataFrame:
    """Return each ``folder`` in ``RunFiles.files`` whose status file marks the run as complete."""
    return files_df.where(
        (col("file_name") == STATUS) & (col("file_text") == COMPLETE)
    ).select("folder")


def list_complete_runs(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``folder`` of each fully saved run under ``root``."""
    return get_finished_folders(RunRoot.at(spark, root).read_files([STATUS]).files)


def read_test_results(spark: SparkSession, root: str) -> DataFrame:
    """Read the test set predictions of all complete runs, for use with ``operators.run_reports``."""
    return _read_from_complete_runs(spark, root, "test_results")


def read_cv_results(spark: SparkSession, root: str) -> DataFrame:
    """Read the grid search results of all complete runs, for use with ``operators.run_reports``."""
    return _read_from_complete_runs(spark, root, "cv_results")


def read_part(root: RunRoot, part: str, keep: Materializer = materialize) -> RunTable:
    """Read one result table from all runs, including incomplete ones, with ``folder`` set to the run name.

    The run name is the directory name, unless that is a hash of the ``folder`` value stored in the row.
    """
    table = root.read_table(part, RESULT_SCHEMAS[part], keep)
    matches_stored_name = col("_folder") == _to_folder_name(col("folder"))
    run_name = when(matches_stored_name, col("folder")).otherwise(col("_folder"))
    return table._replace(rows=table.rows.withColumn("folder", run_name))


def save_results(test_results: DataFrame, cv_results: DataFrame, root: str) -> None:
    """Write the result tables, without a model, to one directory for each run that has test results.

    A run name can be any string, and round-trips unchanged through ``read_part``.
    """
    spark = test_results.sparkSession
    root_dir = StoragePath(spark, root)
    runs_df = test_results.select("folder").distinct()
    tables = {
        "test_results": test_results,
        "cv_results": cv_results.join(runs_df, "folder", "left_semi"),
    }

    def stage_table(part: str) -> None:
        # Rebalancing writes one file for a small run and splits a large run across tasks.
        rebalanced_df = (
            tables[part]
            .withColumn("run", _to_folder_name(col("folder")))
            .hint("rebalance", "run")
        )
        rebalanced_df.write.partitionBy("run").parquet((staging_dir / part).path)

    def publish_run(partition: str) -> None:
        run_dir = root_dir / partition.removeprefix("run=")
        (run_dir / STATUS).write_text(WRITING)
        for part in tables:
            if (staged_partition := staging_dir / part / partition).exists():
                (run_dir / part).replace_with(
                    lambda path: staged_partition.move_to(StoragePath(spark, path))
                )
        (run_dir / STATUS).write_text(COMPLETE)

    with root_dir.work_folder(STAGING) as staging_dir:
        map_concurrently(spark, stage_table, tables)
        map_concurrently(
            spark, publish_run, (staging_dir / "test_results").folder_names()
        )


def _to_folder_name(run_name: Column) -> Column:
    return when(run_name.rlike(PORTABLE_NAME_PATTERN), run_name).otherwise(
        concat(lit(HASHED_NAME_PREFIX), sha2(run_name, 256))
    )


def _read_from_complete_runs(spark: SparkSession, root: str, part: str) -> DataFrame:
    table = read_part(RunRoot.at(spark, root), part)
    complete_runs = Lookup.of(
        list_complete_runs(spark, root).selectExpr(
            "folder AS _folder", "true AS _counts"
        ),
        ["_folder"],
    )
    if corrupt_file := complete_runs.attach(table.broken).where("_counts").first():
        raise OSError(
            f"{corrupt_file['_folder']}/{corrupt_file['_file']} can't be read"
        )
    return (
        complete_runs.attach(table.rows)
        .where("_counts")
        .select(*RESULT_SCHEMAS[part].names)
    )
