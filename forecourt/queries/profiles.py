"""Data profiling and market analysis queries over the clean listings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import listings, market, profiling
from forecourt.plans import study
from forecourt.queries.defaults import SEED, VALUATION_DATE
from forecourt.queries.storage import export_listings_csv
from forecourt.schemas import LISTING_KEY, SEGMENT_KEY
from forecourt.sources.scratch import materialized, create_scratch_dir
from forecourt.sources.snapshot import read_table


def profile_listings(
    spark: SparkSession, data_dir: str, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Run the full study on a CSV export and return recent, priced listings after mileage repair and imputation."""
    with materialized(export_listings_csv(spark, data_dir)) as listings_df:
        cleaned_df = study.profile_listings(
            listings_df, create_scratch_dir(spark, "study"), valuation_date, SEED
        )
    return cleaned_df.selectExpr(
        *LISTING_KEY,
        *SEGMENT_KEY,
        "age",
        "log_price",
        "is_outlier",
        "mileage",
        *study.STUDY_FILL_COLUMNS
    )


def missingness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column, including nulls, NaNs and placeholder strings."""
    return profiling.missingness(read_table(spark, data_dir, "listings"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric columns and log price."""
    return profiling.listing_correlations(read_table(spark, data_dir, "listings"))


def price_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute histograms of price and log price."""
    return profiling.price_histograms(read_table(spark, data_dir, "listings"), bins)


def feature_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of year, mileage and engine size against price and log price."""
    return profiling.feature_price_grid(read_table(spark, data_dir, "listings"))


def segment_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate log price by year and mileage bin per segment. See ``segment_slice`` for row-level data."""
    return profiling.segment_price_grid(read_table(spark, data_dir, "listings"))


def segment_slice(
    spark: SparkSession,
    data_dir: str,
    segment: tuple[str, str] | None = None,
    features: Sequence[str] = ("vehicle_year", "mileage"),
) -> DataFrame:
    """Return the features and log price for one make and model, defaulting to the most advertised."""
    listings_df = read_table(spark, data_dir, "listings")
    return listings.select_segment(
        listings_df,
        *(segment or market.get_most_advertised_segment(listings_df)),
        features
    )


def zero_mileage_by_owners(
    spark: SparkSession, data_dir: str, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Count zero-mileage listings by number of owners."""
    return profiling.zero_mileage_by_owners(
        read_table(spark, data_dir, "listings"), valuation_date
    )


def mileage_outliers_by_age(
    spark: SparkSession, data_dir: str, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Compute mean annual mileage and count low-mileage outliers by make, model and age."""
    return profiling.yearly_distance_by_age(
        read_table(spark, data_dir, "listings"), valuation_date
    )


def latest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of each advert with a summary of its price history."""
    return market.get_latest_listings(read_table(spark, data_dir, "listings"))


def relisted_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adverts that relist a previously advertised car under a new page ID."""
    return market.find_relisted_cars(read_table(spark, data_dir, "listings"))


def advert_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves of advert time on market for each make."""
    return market.compute_advert_survival(read_table(spark, data_dir, "listings"))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing counts and the median price for each make and model."""
    return market.summarise_segments(read_table(spark, data_dir, "listings"))


def weekly_segment_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly median asking price for each make and model."""
    return market.compute_weekly_segment_prices(read_table(spark, data_dir, "listings"))


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a price guide of approximate price quantiles by make, model and year."""
    return market.build_price_guide(read_table(spark, data_dir, "listings"))
