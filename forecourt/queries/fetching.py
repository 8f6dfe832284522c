"""Queries on the fetch log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.dates import monday_of
from forecourt.operators import fetch_log
from forecourt.operators.frontier import FrontierSettings
from forecourt.plans.refresh import write_fetch_list
from forecourt.queries.defaults import TODAY
from forecourt.sources.scratch import create_scratch_dir
from forecourt.sources.snapshot import read_table

HISTORY_START = FrontierSettings.history_start
CURRENT_WEEK_START = monday_of(TODAY)


def refresh_frontier(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    settings: FrontierSettings = FrontierSettings(),
) -> DataFrame:
    """Write this week's batched fetch list of known and expected pages that have not been fetched yet."""
    log_df = read_table(spark, data_dir, "fetch_log")
    return write_fetch_list(
        log_df, create_scratch_dir(spark, "fetch-list"), today, settings
    )


def live_pages(
    spark: SparkSession,
    data_dir: str,
    first: date = HISTORY_START,
    last: date = CURRENT_WEEK_START,
) -> DataFrame:
    """Return the IDs of pages found to exist in the date range."""
    return fetch_log.live_pages(read_table(spark, data_dir, "fetch_log"), first, last)


def blocked_pages(
    spark: SparkSession,
    data_dir: str,
    first: date = HISTORY_START,
    last: date = CURRENT_WEEK_START,
) -> DataFrame:
    """Return the pages blocked in the date range and whether each was later fetched successfully."""
    return fetch_log.blocked_pages(
        read_table(spark, data_dir, "fetch_log"), first, last
    )


def page_fetch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request counts and latest status of every requested page."""
    return fetch_log.page_history(read_table(spark, data_dir, "fetch_log"))


def weekly_fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise request outcomes and live page churn by week."""
    return fetch_log.weekly_summary(read_table(spark, data_dir, "fetch_log"))


def distinct_pages_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly and cumulative approximate distinct counts of listing pages."""
    return fetch_log.weekly_page_estimates(read_table(spark, data_dir, "fetch_log"))
