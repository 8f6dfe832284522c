"""Exploratory analysis of the listings, and the depreciation curves and feature vectors based on it."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forecourt.operators import profiling
from forecourt.operators.curves import SegmentRegression
from forecourt.operators.encoding import Vocabulary
from forecourt.operators.features import drop_vintage, build_priced_features, with_age
from forecourt.operators.imputation import fit_fill_values
from forecourt.operators.listings import drop_nulls, normalize_missing, filter_priced
from forecourt.operators.lookups import Lookup
from forecourt.operators.matrix import FeatureLayout
from forecourt.operators.mileage import MileageRule, compute_mileage_stddev
from forecourt.operators.wear import WEAR_FEATURES
from forecourt.schemas import (
    CATEGORICAL_FEATURES,
    LISTING_KEY,
    NUMERIC_FEATURES,
    SEGMENT_KEY,
)
from forecourt.session import run_concurrently
from forecourt.sources.scratch import materialize, store

STUDY_FILL_COLUMNS = ("engine", "doors", "mpg", "owners", "tax", "nct_year")
STUDY_MILEAGE_RULE = MileageRule(spare_one_year_olds=True)


def profile_listings(
    listings: DataFrame, report_root: str, valuation_date: date, seed: int
) -> DataFrame:
    """Write all profiling tables under ``report_root`` and return the cleaned listings."""

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return store(df, f"{report_root}/{name}")

    def clean_listings() -> DataFrame:
        repaired_df = STUDY_MILEAGE_RULE.repair_noisily(
            filter_priced(non_vintage_df), compute_mileage_stddev(non_vintage_df), seed
        )
        cleaned_df = write_table(
            "listings",
            fit_fill_values(repaired_df, STUDY_FILL_COLUMNS).fill(repaired_df),
        )
        write_table("missing_after_filling", profiling.missingness(cleaned_df))
        return cleaned_df

    non_vintage_df = drop_vintage(with_age(normalize_missing(listings), valuation_date))
    reports = {
        "price_histograms": profiling.price_histograms(listings),
        "correlations": profiling.listing_correlations(listings),
        "feature_price_grid": profiling.feature_price_grid(listings),
        "segment_price_grid": profiling.segment_price_grid(listings),
        "zero_mileage_by_owners": profiling.zero_mileage_by_owners(
            listings, valuation_date
        ),
        "yearly_distance_by_age": profiling.yearly_distance_by_age(
            listings, valuation_date, STUDY_MILEAGE_RULE
        ),
        "missing_before_filling": profiling.missingness(non_vintage_df),
    }
    cleaned_df, *_ = run_concurrently(
        listings.sparkSession,
        clean_listings,
        *(partial(write_table, *report) for report in reports.items()),
    )
    return cleaned_df


def prepare_observed_wear(listings: DataFrame, valuation_date: date) -> DataFrame:
    """Return priced listings with non-null make, model, age and mileage, without imputation or mileage correction."""
    return drop_nulls(
        with_age(filter_priced(listings), valuation_date),
        [*SEGMENT_KEY, *WEAR_FEATURES],
    )


def prepare_repaired_wear(
    listings: DataFrame,
    valuation_date: date,
    impute_columns: Sequence[str] = WEAR_FEATURES,
) -> DataFrame:
    """Return priced listings with a known make and model, with ``impute_columns`` imputed and mileage corrected."""
    features_df = build_priced_features(listings, valuation_date)
    imputed_df = fit_fill_values(features_df, impute_columns).fill(features_df)
    return MileageRule().repair(drop_nulls(imputed_df, [*SEGMENT_KEY, *WEAR_FEATURES]))


def fit_depreciation_curves(repaired_df: DataFrame, alpha: float) -> DataFrame:
    """Estimate the typical price and the log price depreciation per unit of wear for each make and model."""
    curves = SegmentRegression().fit(
        repaired_df, [alpha], expr("count_if(is_outlier) AS n_repaired")
    )
    return curves.selectExpr(
        *SEGMENT_KEY,
        "n_rows",
        "n_repaired",
        "slope",
        "intercept",
        "exp(intercept) AS typical_price",
    )


def build_input_vectors(
    listings: DataFrame, valuation_date: date, alpha: float
) -> tuple[FeatureLayout, DataFrame]:
    """Assemble unscaled vectors of imputed features, depreciation coefficients and one-hot encoded categories.

    No train/test split is applied.
    """
    vocabulary, repaired_df = run_concurrently(
        listings.sparkSession,
        lambda: Vocabulary.fit(listings, CATEGORICAL_FEATURES),
        lambda: prepare_repaired_wear(listings, valuation_date, NUMERIC_FEATURES),
    )
    layout = FeatureLayout([*NUMERIC_FEATURES, "slope", "intercept"], vocabulary)
    with_curves = Lookup.of(
        fit_depreciation_curves(repaired_df, alpha), SEGMENT_KEY
    ).attach(repaired_df)
    features_df = with_curves.selectExpr(
        *LISTING_KEY, "log_price", *layout.numeric, *CATEGORICAL_FEATURES
    )
    return layout, layout.assemble(materialize(features_df))
