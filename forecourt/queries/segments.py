"""Queries that fit a depreciation curve for every make and model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from forecourt.operators import curves
from forecourt.operators.curves import SegmentRegression
from forecourt.operators.features import build_priced_features
from forecourt.operators.imputation import fit_fill_values
from forecourt.operators.listings import drop_missing_segment
from forecourt.operators.wear import WEAR_FEATURES, fit_segment_pca, with_pca_scores
from forecourt.plans import study
from forecourt.queries.defaults import CURVE_ALPHA, VALUATION_DATE
from forecourt.schemas import LISTING_KEY, NUMERIC_FEATURES, SEGMENT_KEY
from forecourt.sources.scratch import checkpoint
from forecourt.sources.snapshot import read_table

ALPHAS = (1.0, CURVE_ALPHA)


def group_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's wear score ``t``, the first principal component of age and mileage in its segment."""
    wear_df = _load_observed_wear(spark, data_dir)
    scored_df = with_pca_scores(
        wear_df, fit_segment_pca(wear_df, WEAR_FEATURES), WEAR_FEATURES, ["t"]
    )
    return scored_df.selectExpr(*LISTING_KEY, *SEGMENT_KEY, "z_age", "z_mileage", "t")


def group_lasso(
    spark: SparkSession,
    data_dir: str,
    alphas: Sequence[float] = ALPHAS,
    fit_intercept: bool = True,
) -> DataFrame:
    """Fit a lasso (L1) regression of log price on wear score per segment."""
    return _fit_penalised_regressions(
        spark, data_dir, SegmentRegression("lasso", fit_intercept=fit_intercept), alphas
    )


def group_ridge(
    spark: SparkSession,
    data_dir: str,
    alphas: Sequence[float] = ALPHAS,
    fit_intercept: bool = True,
) -> DataFrame:
    """Fit a ridge (L2) regression of log price on wear score per segment."""
    return _fit_penalised_regressions(
        spark, data_dir, SegmentRegression("ridge", fit_intercept=fit_intercept), alphas
    )


def group_elastic_net(
    spark: SparkSession,
    data_dir: str,
    alphas: Sequence[float] = ALPHAS,
    fit_intercept: bool = True,
) -> DataFrame:
    """Fit an elastic net regression of log price on wear score per segment, with equal L1 and L2 penalties."""
    return _fit_penalised_regressions(
        spark,
        data_dir,
        SegmentRegression("elastic_net", fit_intercept=fit_intercept),
        alphas,
    )


def group_huber(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Fit a Huber regression of log price on wear score per segment, for robustness to mistyped prices."""
    coefficients_df = SegmentRegression("huber").fit(
        _load_observed_wear(spark, data_dir), [alpha]
    )
    return coefficients_df.selectExpr(
        *SEGMENT_KEY, "n_rows", "slope", "intercept", "scale"
    )


def group_two_components(
    spark: SparkSession, data_dir: str, alpha: float = CURVE_ALPHA
) -> DataFrame:
    """Regress log price on both principal components of age and mileage per segment."""
    regression = SegmentRegression(n_components=2)
    coefficients_df = regression.fit(_load_observed_wear(spark, data_dir), [alpha])
    return coefficients_df.selectExpr(
        *SEGMENT_KEY, "n_rows", *regression.coefficient_names
    )


def group_fit_many_features(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = NUMERIC_FEATURES,
    alpha: float = CURVE_ALPHA,
) -> DataFrame:
    """Impute ``features``, then regress log price on their first principal component per segment."""
    features_df = build_priced_features(
        read_table(spark, data_dir, "listings"), VALUATION_DATE
    )
    imputed_df = fit_fill_values(features_df, features).fill(
        drop_missing_segment(features_df)
    )
    coefficients_df = SegmentRegression(features=features).fit(imputed_df, [alpha])
    return coefficients_df.selectExpr(
        *SEGMENT_KEY,
        "n_rows",
        "loadings[0] AS loadings",
        "variances[0] AS score_variance",
        "slope",
        "intercept"
    )


def depreciation_curves(
    spark: SparkSession, data_dir: str, alpha: float = CURVE_ALPHA
) -> DataFrame:
    """Estimate the typical price and depreciation rate of each make and model."""
    wear_df = study.prepare_repaired_wear(
        read_table(spark, data_dir, "listings"), VALUATION_DATE
    )
    return study.fit_depreciation_curves(wear_df, alpha)


def coefficient_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the curve coefficients per make and globally, as fallbacks for unseen models and makes."""
    rollup_df = curves.coefficient_rollup(
        checkpoint(depreciation_curves(spark, data_dir)), ["slope", "intercept"]
    )
    return rollup_df.select(
        expr("if(make IS NULL, 'global', 'make') AS rollup_level"), "*"
    )


def price_outliers(
    spark: SparkSession, data_dir: str, max_log_error: float = 0.7
) -> DataFrame:
    """Find listings priced far from their segment's curve, by default off by more than a factor of about two."""
    fitted_df = SegmentRegression().with_fitted(
        _load_observed_wear(spark, data_dir), CURVE_ALPHA
    )
    return curves.price_outliers(fitted_df, max_log_error).selectExpr(
        *LISTING_KEY,
        *SEGMENT_KEY,
        "price",
        "slope",
        "intercept",
        "expected_price",
        "price_ratio"
    )


def _load_observed_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.prepare_observed_wear(
        read_table(spark, data_dir, "listings"), VALUATION_DATE
    )


def _fit_penalised_regressions(
    spark: SparkSession,
    data_dir: str,
    regression: SegmentRegression,
    alphas: Sequence[float],
) -> DataFrame:
    coefficients_df = regression.fit(_load_observed_wear(spark, data_dir), alphas)
    return coefficients_df.selectExpr(
        *SEGMENT_KEY, "alpha", "n_rows", "slope", "intercept"
    )
