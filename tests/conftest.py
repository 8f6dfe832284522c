"""Shared fixtures: a local Spark session, sample snapshots and a factory for small DataFrames."""

import os
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.session import create_local_dataframe, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # A time zone with daylight saving exposes accidental conversions of local timestamps to instants.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Dublin",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = start_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_snapshot() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_snapshot() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that creates a DataFrame from tuples or dicts. Missing columns are null."""

    def create_df(
        schema: StructType | str, rows: Sequence[Mapping | tuple]
    ) -> DataFrame:
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        row_dicts = [
            row if isinstance(row, Mapping) else dict(zip(struct_type.names, row))
            for row in rows
        ]
        return create_local_dataframe(spark, row_dicts, struct_type)

    return create_df


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session options for one test and restore them afterwards."""
    original_conf = {}

    def set_option(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_option
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def mounted(spark: SparkSession, tmp_path: Path) -> str:
    """Return a ViewFS URI for ``tmp_path`` that only Hadoop's mount table can resolve."""
    mount_table = f"mounts{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"
