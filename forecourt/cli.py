"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas
from forecourt.config import PRESETS, RunConfig
from forecourt.operators import run_reports
from forecourt.operators.frontier import FrontierSettings
from forecourt.plans import (
    cleaning,
    comparison,
    promotion,
    repeating,
    scoring,
    selection,
    study,
)
from forecourt.plans.loading import import_snapshot
from forecourt.plans.refresh import weekly_refresh
from forecourt.plans.training import train_from_csv
from forecourt.queries.pages import page_parser
from forecourt.session import start_session
from forecourt.sources.csv_export import read_listings_csv, write_listings_csv
from forecourt.sources.run_store import read_cv_results, read_test_results
from forecourt.sources.scratch import materialized, store
from forecourt.sources.warehouse import Warehouse, log_table
from forecourt.streaming import fetching, listings, pricing
from forecourt.streaming.inbox import Inbox

logger = logging.getLogger(__name__)

STREAMS = ("ingest", "clean", "curves", "monitor", "pages", "prices")

# argparse options for each job parameter. Parameters without a default in the job's signature are required.
OPTIONS = {
    "alpha": {"type": float, "help": "penalty of the segment fit"},
    "archive": {"help": "folder that holds the folders of older runs"},
    "config": {"type": Path, "help": "local JSON file with settings of RunConfig"},
    "csv": {"help": "folder of the CSV export"},
    "day": {"type": date.fromisoformat, "help": "download date, as yyyy-MM-dd"},
    "folder": {
        "help": "name of one older run; by default the latest that can be repeated"
    },
    "history_start": {
        "type": date.fromisoformat,
        "help": "first day from which live pages are remembered",
    },
    "inbox": {"help": "folder in which Parquet files arrive"},
    "interval": {
        "help": "keep running at this interval, such as '1 minute'; else stop when caught up"
    },
    "job": {"choices": STREAMS, "help": "which table to keep current"},
    "new_ids": {"type": int, "help": "how many new page ids to expect"},
    "output": {"help": "folder for the results"},
    "preset": {"choices": PRESETS, "help": "the settings to use without --config"},
    "progress": {"help": "folder in which this stream records its progress"},
    "requests": {"help": "Parquet table of price requests"},
    "responses": {"help": "Parquet table of fetched pages"},
    "roots": {"nargs": "+", "help": "folders that hold older or saved runs"},
    "run": {
        "help": "folder of one saved run, or a folder of runs for the one in service"
    },
    "runs": {"help": "folder that holds run folders"},
    "settings": {
        "help": "folder with extraction_rules.parquet and attribute_values.parquet"
    },
    "snapshot": {"help": "folder that holds each table as <name>.parquet"},
    "strict": {"action": "store_true", "help": "fail if any request is invalid"},
    "today": {"type": date.fromisoformat, "help": "the day to treat as today"},
    "valuation_date": {
        "type": date.fromisoformat,
        "help": "the day at which cars are valued",
    },
    "warehouse": {"help": "folder of the log, raw and clean tables"},
    "work": {
        "help": "shared folder for the split and the finished fits, from which a stopped search resumes"
    },
}


def load(spark: SparkSession, snapshot: str, warehouse: str) -> None:
    """Initialize a warehouse from a snapshot's log, raw and clean tables."""
    import_snapshot(spark, snapshot, warehouse, "fetch_log", "raw_listings", "listings")


def refresh(
    spark: SparkSession,
    warehouse: str,
    responses: str,
    settings: str,
    output: str,
    today: date | None = None,
    history_start: date = FrontierSettings.history_start,
    new_ids: int = FrontierSettings.new_ids,
) -> None:
    """Write the fetch list, ingest the responses and clean every pending day."""
    added_df = weekly_refresh(
        spark.read.schema(schemas.PAGE_RESPONSES).parquet(responses),
        page_parser(spark, settings),
        Warehouse.under(spark, warehouse),
        f"{output}/fetch_list",
        today or date.today(),
        FrontierSettings(history_start, new_ids),
    )
    logger.info("Added %d clean listings", added_df.count())


def reclean(spark: SparkSession, warehouse: str, day: date) -> None:
    """Rebuild one daily partition of the clean table from its raw rows."""
    tables = Warehouse.under(spark, warehouse)
    logger.info(
        "Wrote %d listings for %s",
        cleaning.clean_day(tables.raw.read([day]), tables.clean, day).count(),
        day,
    )


def merge_late(spark: SparkSession, warehouse: str) -> None:
    """Merge late-arriving raw rows into partitions that were already cleaned."""
    tables = Warehouse.under(spark, warehouse)
    outcome_counts = (
        cleaning.merge_late_rows(tables.raw.read(), tables.clean)
        .groupBy("outcome")
        .count()
    )
    logger.info("Rows by outcome: %s", dict(outcome_counts.collect()))


def compact(spark: SparkSession, warehouse: str) -> None:
    """Compact rows added by the clean stream into their daily partitions, so any Parquet reader can see them."""
    logger.info(
        "Compacted %d days", len(Warehouse.under(spark, warehouse).clean.compact())
    )


def export(spark: SparkSession, warehouse: str, csv: str) -> None:
    """Export the clean table as CSV, overwriting any previous export."""
    write_listings_csv(
        cleaning.read_listings(Warehouse.under(spark, warehouse).clean), csv
    )


def profile(
    spark: SparkSession, csv: str, output: str, valuation_date: date | None = None
) -> None:
    """Profile the listings and write the exploratory analysis tables."""
    with materialized(read_listings_csv(spark, csv)) as listings_df:
        study.profile_listings(
            listings_df, output, valuation_date or date.today(), RunConfig.seed
        )


def train(
    spark: SparkSession,
    csv: str,
    runs: str,
    config: Path | None = None,
    preset: str = "shipped",
    work: str | None = None,
) -> None:
    """Train, evaluate and save a price model, and print the run directory."""
    run, folder = train_from_csv(
        spark, csv, runs, _resolve_config(config, preset), work
    )
    logger.info("Best alpha %s: %s", run.best.alpha, run.best.errors)
    print(folder.path)


def retrain(
    spark: SparkSession,
    warehouse: str,
    responses: str,
    settings: str,
    output: str,
    runs: str,
    today: date | None = None,
    config: Path | None = None,
    preset: str = "shipped",
) -> None:
    """Refresh the tables, train a candidate model, and promote it if it beats the current one on new listings."""
    comparison_df = promotion.retrain_and_promote(
        spark.read.schema(schemas.PAGE_RESPONSES).parquet(responses),
        page_parser(spark, settings),
        Warehouse.under(spark, warehouse),
        output,
        runs,
        today or date.today(),
        _resolve_config(config, preset),
    )
    result = (
        store(comparison_df, f"{output}/comparison")
        .select("current_mse", "candidate_mse", "promoted")
        .first()
    )
    logger.info("%s", result or "There are no new listings to judge by")


def repeat(
    spark: SparkSession,
    csv: str,
    archive: str,
    runs: str,
    output: str,
    folder: str | None = None,
) -> None:
    """Retrain from an archived run's config, and write the new error metrics alongside the original ones."""
    with materialized(read_listings_csv(spark, csv)) as listings_df:
        store(
            repeating.repeat_archived_run(listings_df, archive, runs, folder),
            f"{output}/repeat",
        )


def price(
    spark: SparkSession,
    run: str,
    requests: str,
    output: str,
    valuation_date: date | None = None,
    strict: bool = False,
) -> None:
    """Score price requests with a saved run, and write the prices and the rejected requests."""
    prices_df = scoring.price_requests(
        run, spark.read.parquet(requests), f"{output}/rejects", valuation_date, strict
    )
    logger.info("Priced %d requests", store(prices_df, f"{output}/prices").count())


def report(spark: SparkSession, runs: str, output: str) -> None:
    """Write the error metrics and tuning curves of all saved runs."""
    test_results = read_test_results(spark, runs)
    cv_results = read_cv_results(spark, runs)
    reports: dict[str, DataFrame] = {
        "runs": run_reports.select_runs(test_results),
        "alpha_curves": run_reports.alpha_curves(test_results),
        "segment_errors": run_reports.segment_errors(test_results),
        "cv_summary": run_reports.cv_summary(cv_results),
        "tuning_curves": run_reports.tuning_curves(cv_results),
        "tuning_bands": run_reports.tuning_bands(cv_results),
    }
    for name, report_df in reports.items():
        store(report_df, f"{output}/{name}")


def compare_older(spark: SparkSession, runs: str, output: str) -> None:
    """Load the CSV and JSON files of archived runs into tables, and compare the runs."""
    store(comparison.compare_runs(spark, runs, output), f"{output}/runs")


def compare_all(spark: SparkSession, roots: Sequence[str], output: str) -> None:
    """Rank archived and saved runs together by test error."""
    store(comparison.compare_all_runs(spark, roots, output), f"{output}/ranking")


def choose(spark: SparkSession, archive: str, output: str) -> None:
    """Select the best models and hyperparameters from archived runs, and write the next training config."""
    selection.select_model_settings(spark, archive, output)


def stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    progress: str,
    warehouse: str,
    settings: str | None = None,
    run: str | None = None,
    valuation_date: date | None = None,
    alpha: float = 0.01,
    interval: str | None = None,
) -> None:
    """Run a streaming query that updates a warehouse table as files arrive."""
    if (job == "ingest" and not settings) or (job == "prices" and not run):
        raise ValueError(
            "The ingest stream needs --settings, and the prices stream needs --run"
        )
    source = Inbox(spark, inbox, progress, interval=interval)
    tables = Warehouse.under(spark, warehouse)
    if job == "ingest":
        query = listings.start_ingest(source, page_parser(spark, settings), tables)
    elif job == "clean":
        query = listings.start_cleaning(source, tables.clean)
    elif job == "curves":
        query = listings.start_curve_fitting(
            source, listings.get_curve_table(spark, f"{warehouse}/curves"), alpha
        )
    elif job == "monitor":
        request_log = log_table(spark, f"{warehouse}/monitored_requests")
        query = fetching.start_fetch_monitor(
            source,
            request_log,
            fetching.get_hourly_stats_table(spark, f"{warehouse}/hours"),
        )
    elif job == "pages":
        query = fetching.start_page_state_tracking(
            source, fetching.get_page_state_table(spark, f"{warehouse}/page_states")
        )
    else:
        prices = pricing.price_table(spark, f"{warehouse}/prices")
        rejects = pricing.reject_table(spark, f"{warehouse}/rejects")
        query = pricing.start_pricing(source, run, prices, rejects, valuation_date)
    query.awaitTermination()


def _resolve_config(config: Path | None, preset: str) -> RunConfig:
    return RunConfig.from_json(config.read_text()) if config else PRESETS[preset]


JOBS: tuple[Callable[..., None], ...] = (
    load,
    refresh,
    reclean,
    merge_late,
    compact,
    export,
    profile,
    train,
    retrain,
    repeat,
    price,
    report,
    compare_older,
    compare_all,
    choose,
    stream,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line."""
    parser = argparse.ArgumentParser(
        prog="forecourt", description="From stored advert pages to used-car prices."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(chosen=job)
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            arg_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}", **arg_kwargs, **OPTIONS[name]
            )
    args = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    args.pop("chosen")(start_session(), **args)
