"""Listing normalisation, filtering and deduplication shared by most analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, log, max_by, struct

from forecourt.functions.missing import missing_as_null, quoted
from forecourt.schemas import LISTING_KEY, SEGMENT_KEY


def normalize_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN, ``''``, ``'None'`` and ``'nan'`` with null in ``columns`` (all columns by default)."""
    return df.selectExpr(
        *(
            (
                f"{missing_as_null(name, dtype)} AS {quoted(name)}"
                if columns is None or name in columns
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def filter_priced(listings: DataFrame) -> DataFrame:
    """Keep listings with a positive price, normalise missing values and add the target ``log_price``."""
    priced = listings.where("price > 0 AND NOT isnan(price)")
    return normalize_missing(priced).withColumn("log_price", log("price"))


def drop_missing_segment(df: DataFrame) -> DataFrame:
    """Drop rows with a null make or model. Missing values must already be normalised."""
    return drop_nulls(df, SEGMENT_KEY)


def drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.where(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def select_segment(
    listings: DataFrame, make: str, model: str, features: Sequence[str]
) -> DataFrame:
    """Select the keys, ``features`` and ``log_price`` of the priced listings for one make and model."""
    segment = listings.where((col("make") == make) & (col("model") == model))
    return filter_priced(segment).select(
        *LISTING_KEY, *SEGMENT_KEY, *features, "log_price"
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` and appending ``extra_aggs``.

    Partial aggregation reduces each key before the shuffle, however many duplicates it has.
    """
    value_cols_sql = ", ".join(quoted(name) for name in df.columns if name not in keys)
    latest = max_by(expr(f"struct({value_cols_sql})"), struct(order_by)).alias(
        "_latest"
    )
    grouped = df.groupBy(*keys).agg(latest, *extra_aggs)
    return grouped.select(*keys, "_latest.*", *grouped.columns[len(keys) + 1 :])
