"""DataFrame fixtures for edge-case documents."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.samples import CONFLICTING_COLUMNS, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def odd_documents(spark, table, tmp_path_factory) -> DataFrame:
    """Return ``EDGE_CASE_ROWS`` with extra columns whose names collide with the operators' own columns."""
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    table(DOCUMENTS_SCHEMA, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    ).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(table) -> DataFrame:
    return table(DOCUMENTS_SCHEMA, [])
