"""Check each built-in query that has a SQL equivalent against the result of running that SQL in DuckDB."""

import importlib
import inspect
import pkgutil

import pytest

from forecourt import queries
from tests.helpers import assert_same_rows, get_physical_plan, run_sql
from tests.rough_snapshot import write_fuzzed_snapshot


def _collect_queries_with_sql() -> list:
    """Return a test case for each query function with a matching constant in the corresponding ``_sql`` module."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    ]
    cases = []
    for module_name in (name for name in module_names if f"{name}_sql" in module_names):
        sql_statements = vars(importlib.import_module(f"{module_name}_sql"))
        for name, query in inspect.getmembers(
            importlib.import_module(module_name), inspect.isfunction
        ):
            if query.__module__ == module_name and name.upper() in sql_statements:
                cases.append(pytest.param(query, sql_statements[name.upper()], id=name))
    return cases


@pytest.fixture(scope="module")
def snapshot(small_snapshot, tmp_path_factory) -> str:
    snapshot_dir = tmp_path_factory.mktemp("rough")
    write_fuzzed_snapshot(small_snapshot, snapshot_dir)
    return str(snapshot_dir)


@pytest.mark.parametrize(("query", "sql"), _collect_queries_with_sql())
def test_query_matches_reference_sql(spark, snapshot, query, sql):
    result_df = query(spark, snapshot)
    expected_rows = run_sql(sql, snapshot)
    assert expected_rows
    assert_same_rows(result_df, expected_rows)
    plan = get_physical_plan(result_df)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
