"""Queries that clean raw listings and maintain the clean table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import backlog, cleaning
from forecourt.operators.frontier import FrontierSettings
from forecourt.plans import cleaning as jobs
from forecourt.plans import refresh
from forecourt.queries.defaults import TODAY
from forecourt.queries.pages import page_parser
from forecourt.queries.workspace import create_scratch_warehouse
from forecourt.schemas import LISTINGS
from forecourt.sources.scratch import create_scratch_dir, store
from forecourt.sources.snapshot import read_table


def weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    settings: FrontierSettings = FrontierSettings(),
) -> DataFrame:
    """Run fetch planning, ingestion and cleaning, and return the rows added to the clean table."""
    return refresh.weekly_refresh(
        read_table(spark, data_dir, "page_responses"),
        page_parser(spark, data_dir),
        create_scratch_warehouse(
            spark, data_dir, "fetch_log", "raw_listings", "listings"
        ),
        create_scratch_dir(spark, "fetch-list"),
        today,
        settings,
    )


def clean_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned text columns of each distinct raw row."""
    return cleaning.clean_fields(
        read_table(spark, data_dir, "raw_listings"), cleaning.TEXT_FIELDS
    ).distinct()


def clean_number_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed date and numeric columns of each distinct raw row."""
    return cleaning.clean_fields(
        read_table(spark, data_dir, "raw_listings"), cleaning.PARSED_FIELDS
    ).distinct()


def dedupe_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw listings, keeping the most recently ingested row per page and day."""
    return cleaning.latest_versions(read_table(spark, data_dir, "raw_listings"))


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the entire raw table without writing any output."""
    return cleaning.clean_listings(
        read_table(spark, data_dir, "raw_listings")
    ).selectExpr(*LISTINGS.names)


def clean_incremental(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Clean all days after the clean table's high-water mark and return the added rows."""
    clean_table = create_scratch_warehouse(spark, data_dir, "listings").clean
    return jobs.clean_pending_days(
        read_table(spark, data_dir, "raw_listings"), clean_table, today
    )


def clean_one_day(
    spark: SparkSession, data_dir: str, day: date = date(2022, 9, 13)
) -> DataFrame:
    """Rebuild one day of the clean table from the raw data and return that day's rows."""
    clean_table = create_scratch_warehouse(spark, data_dir, "listings").clean
    return jobs.clean_day(read_table(spark, data_dir, "raw_listings"), clean_table, day)


def merge_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving rows for days already cleaned and return the table with each row's merge outcome."""
    clean_table = create_scratch_warehouse(spark, data_dir, "listings").clean
    return jobs.merge_late_rows(
        read_table(spark, data_dir, "raw_listings"), clean_table
    )


def malformed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unparseable raw values to a quarantine table and return it."""
    malformed_df = cleaning.malformed_values(
        read_table(spark, data_dir, "raw_listings")
    )
    return store(malformed_df, create_scratch_dir(spark, "quarantine"))


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest download date in each of the clean and raw tables."""
    raw_df, clean_df = (
        read_table(spark, data_dir, name) for name in ("raw_listings", "listings")
    )
    return backlog.high_water_marks(raw_df, clean_df)


def pending_dates(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the cleaning backlog: each pending date with its raw row and page counts."""
    raw_df, clean_df = (
        read_table(spark, data_dir, name) for name in ("raw_listings", "listings")
    )
    return backlog.pending_dates(raw_df, clean_df, today)


def reconcile_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fetch log, raw table and clean table, counting missing pages per day."""
    log_df, raw_df, clean_df = (
        read_table(spark, data_dir, name)
        for name in ("fetch_log", "raw_listings", "listings")
    )
    return backlog.reconcile(log_df, raw_df, clean_df)
