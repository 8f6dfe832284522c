"""Scratch copies of snapshot tables, for queries that modify them or read them as directories."""

from pyspark.sql import SparkSession

from forecourt.plans.loading import import_snapshot
from forecourt.sources.run_archive import unpack_run_files
from forecourt.sources.scratch import create_scratch_dir
from forecourt.sources.snapshot import read_table
from forecourt.sources.warehouse import Warehouse


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Import snapshot tables into a temporary warehouse that is deleted when the application exits."""
    return import_snapshot(
        spark, data_dir, create_scratch_dir(spark, "warehouse"), *table_names
    )


def unpack_run_archive(spark: SparkSession, data_dir: str) -> str:
    """Unpack the snapshot's ``run_files`` table into run directories and return their root path."""
    root = create_scratch_dir(spark, "archive")
    unpack_run_files(read_table(spark, data_dir, "run_files"), root)
    return root
