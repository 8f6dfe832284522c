"""Test helpers for comparing results, running reference SQL and feeding streams."""

import math
import shutil
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.snapshot import TABLE_SCHEMAS

TOLERANCE = 1e-9


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(data: DataFrame | Iterable[Mapping], *key_cols: str) -> dict:
    """Index rows by a key that must be unique. A single-column key is not wrapped in a tuple."""
    rows = records(data) if isinstance(data, DataFrame) else list(data)
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} isn't unique"
    return rows_by_key


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against a snapshot's tables and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: DataFrame | Iterable[Mapping]
) -> None:
    """Assert that the rows are equal in any order, matching columns by name and allowing a float tolerance."""
    left, right = (
        records(data) if isinstance(data, DataFrame) else list(data)
        for data in (actual, expected)
    )
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    for actual_row, expected_row in zip(
        sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    ):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns differ: {actual_row.keys() ^ expected_row.keys()}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def stage_sizes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the task count of each stage of the block's jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    task_counts += [
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return left == right


def _sort_key(row: Mapping) -> list[str]:
    """Build a sort key with exactly compared columns first, so floating-point error rarely affects the order."""
    column_names = sorted(
        row, key=lambda name: (isinstance(row[name], float | list), name)
    )
    return [f"{name}={_to_sort_value(row[name])}" for name in column_names]


def _to_sort_value(value: object) -> object:
    if isinstance(value, list):
        return [_to_sort_value(item) for item in value]
    return round(value, 6) + 0.0 if isinstance(value, float) else repr(value)
