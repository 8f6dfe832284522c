"""Median imputation per car model, falling back to the make's median and then the global median."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forecourt.functions.missing import quoted
from forecourt.operators.lookups import FallbackLookup
from forecourt.operators.medians import rolled_up_median_estimates, rolled_up_medians


def fit_fill_values(
    df: DataFrame, columns: Sequence[str], exact: bool = True
) -> FallbackLookup:
    """Build a lookup of model, make and global medians. Its ``fill`` method imputes ``df`` or new data."""
    compute_medians = rolled_up_medians if exact else rolled_up_median_estimates
    return FallbackLookup.of(compute_medians(df, columns).drop("n_rows"))


def fill_and_count(df: DataFrame, fill_values: FallbackLookup) -> DataFrame:
    """Impute nulls and add ``n_filled``, the number of values imputed in each row."""
    null_count_sql = " + ".join(
        f"int({quoted(name)} IS NULL)" for name in fill_values.overall
    )
    imputed = fill_values.fill(df.withColumn("n_filled", expr(null_count_sql)))
    return imputed.withColumn("n_filled", expr(f"n_filled - ({null_count_sql})"))
