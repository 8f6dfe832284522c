"""Queries that read tables by date or round-trip them through CSV files and a relational database."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forecourt.operators.listings import normalize_missing
from forecourt.operators.profiling import column_census
from forecourt.session import run_concurrently
from forecourt.sources.csv_export import read_listings_csv, write_listings_csv
from forecourt.sources.database import TABLE_SCHEMAS, Database, embedded_database
from forecourt.sources.scratch import checkpoint, create_scratch_dir
from forecourt.sources.snapshot import read_table

DATABASE_URL_SETTING = "spark.forecourt.databaseUrl"


def raw_rows_of_day(
    spark: SparkSession, data_dir: str, day: date = date(2022, 9, 13)
) -> DataFrame:
    """Return the unmodified raw listings for one download date."""
    return read_table(spark, data_dir, "raw_listings").where(
        col("download_date") == day.isoformat()
    )


def listings_of_day(
    spark: SparkSession, data_dir: str, day: date = date(2022, 9, 7)
) -> DataFrame:
    """Return the clean listings for one download date, with missing values normalised to null."""
    return normalize_missing(
        read_table(spark, data_dir, "listings").where(col("download_date") == day)
    )


def export_snapshot_listings(spark: SparkSession, data_dir: str) -> str:
    """Export the snapshot's listings as CSV and return the output path."""
    path = create_scratch_dir(spark, "export")
    write_listings_csv(read_table(spark, data_dir, "listings"), path)
    return path


def export_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the listings as CSV and read them back."""
    return read_listings_csv(spark, export_snapshot_listings(spark, data_dir))


def database_roundtrip(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Write the fetch log, raw and clean tables to a database, then read them back and profile each column.

    Connects to ``url``, falling back to ``spark.forecourt.databaseUrl`` and then to an embedded database.
    An embedded database is visible only to its own process, so a URL is required on a cluster.
    """
    if url := url or spark.conf.get(DATABASE_URL_SETTING, None):
        return _store_and_describe(Database(spark, url), data_dir)
    with embedded_database(spark) as database:
        return checkpoint(_store_and_describe(database, data_dir))


def _store_and_describe(database: Database, data_dir: str) -> DataFrame:
    spark = database.spark
    database.create_tables()
    run_concurrently(
        spark,
        lambda: database.append("fetch_log", read_table(spark, data_dir, "fetch_log")),
        lambda: database.append(
            "raw_listings", read_table(spark, data_dir, "raw_listings")
        ),
        lambda: database.replace_days(
            "listings", read_table(spark, data_dir, "listings")
        ),
    )
    profile_dfs = [
        column_census(database.read(name)).select(lit(name).alias("table_name"), "*")
        for name in TABLE_SCHEMAS
    ]
    return reduce(DataFrame.unionByName, profile_dfs)
