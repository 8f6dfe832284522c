"""Features that depend on the valuation date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from forecourt.functions.dates import month_number
from forecourt.operators.listings import filter_priced

# Cars of this age or older are priced as collector's items or scrap rather than by wear.
DEFAULT_VINTAGE_AGE = 25

# Value of ``nct_remaining`` when the certificate's expiry date is unknown.
NO_CERTIFICATE_SENTINEL = -1.0


def with_age(cars: DataFrame, valuation_date: date) -> DataFrame:
    """Add ``age`` in calendar years. It is negative if ``vehicle_year`` is after the valuation year."""
    return cars.withColumn("age", valuation_date.year - col("vehicle_year"))


def with_features(cars: DataFrame, valuation_date: date) -> DataFrame:
    """Add ``age`` and ``nct_remaining``, the years until the roadworthiness certificate expires."""
    month_diff = month_number(col("nct_month")) - valuation_date.month
    years_remaining = (col("nct_year") - valuation_date.year) + month_diff / 12
    cars_with_age = with_age(cars, valuation_date)
    return cars_with_age.withColumn(
        "nct_remaining", coalesce(years_remaining, lit(NO_CERTIFICATE_SENTINEL))
    )


def build_priced_features(listings: DataFrame, valuation_date: date) -> DataFrame:
    """Return the priced listings with the target, derived features and ``stratum`` label."""
    df = with_features(filter_priced(listings), valuation_date)
    return df.withColumn("stratum", expr("make || ' ' || model"))


def drop_vintage(
    cars: DataFrame, vintage_age: float = DEFAULT_VINTAGE_AGE
) -> DataFrame:
    """Keep cars younger than ``vintage_age``. Rows with a null age are dropped."""
    return cars.where(col("age") < vintage_age)
