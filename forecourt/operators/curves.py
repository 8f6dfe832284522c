"""Depreciation curves: regressions of log price on wear, fitted per make and model."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, exp, explode, expr, lit, try_divide

from forecourt.operators.huber import fit_huber
from forecourt.operators.lookups import FallbackLookup
from forecourt.operators.wear import (
    WEAR_FEATURES,
    axis_projection_sql,
    fit_segment_pca,
    with_pca_scores,
    truncate_axes_by_variance,
)
from forecourt.schemas import SEGMENT_KEY
from forecourt.sources.scratch import checkpoint

# Maps each regressor to the label used in run names.
REGRESSOR_LABELS = {
    "lasso": "Lasso",
    "ridge": "Ridge",
    "elastic_net": "ElasticNet",
    "huber": "HuberRegressor",
}

# PCA scores are centred and uncorrelated, so each penalised least-squares slope has a closed form in
# terms of the score's variance and its covariance with the target.
SLOPE_FORMULAS = {
    "lasso": "sign({covariance}) * greatest(abs({covariance}) - alpha, 0) / {variance}",
    "ridge": "({covariance}) / ({variance} + alpha / n_rows)",
    "elastic_net": "sign({covariance}) * greatest(abs({covariance}) - alpha / 2, 0) / ({variance} + alpha / 2)",
}

# Score variance below this threshold is treated as floating-point noise.
MIN_VARIANCE = 1e-12


@dataclass(frozen=True)
class SegmentRegression:
    """Per-segment linear regression of ``log_price`` on the leading principal components of ``features``.

    An ``n_components`` below 1 is an explained variance ratio. Each segment then keeps the fewest
    components needed to exceed that ratio, and its remaining slopes are 0.
    """

    regressor: str = "lasso"
    features: Sequence[str] = WEAR_FEATURES
    n_components: float = 1
    fit_intercept: bool = True

    def __post_init__(self) -> None:
        if self.regressor not in REGRESSOR_LABELS:
            raise ValueError(
                f"Unknown regressor {self.regressor!r}; choose from {sorted(REGRESSOR_LABELS)}"
            )
        if not 0 < self.n_components < 1 and self.n_components not in range(
            1, len(self.features) + 1
        ):
            raise ValueError(
                f"{len(self.features)} features don't have {self.n_components} components"
            )

    @property
    def slope_names(self) -> list[str]:
        return self._per_component("slope")

    @property
    def score_names(self) -> list[str]:
        return self._per_component("t")

    @property
    def coefficient_names(self) -> list[str]:
        return [*self.slope_names, "intercept"]

    def fit(
        self, df: DataFrame, alphas: Sequence[float], *extra_aggs: Column
    ) -> DataFrame:
        """Return the ``wear.fit_segment_pca`` output with fitted coefficients, one row per segment and ``alpha``.

        Every regressor except Huber needs only one aggregation, so it also works on a streaming DataFrame.
        """
        if not alphas or min(alphas) < 0:
            raise ValueError("Give at least one alpha, and none below 0")
        alphas = [float(alpha) for alpha in alphas]
        pca = fit_segment_pca(df, self.features, *extra_aggs)
        if self.n_components < 1:
            pca = truncate_axes_by_variance(pca, self.n_components)
        if self.regressor == "huber":
            return self._fit_robustly(df, pca, alphas)

        covariances = [f"target_covariances[{i}]" for i in range(len(self.features))]
        slopes = []
        for axis, name in enumerate(self.slope_names):
            variance = f"variances[{axis}]"
            slope = SLOPE_FORMULAS[self.regressor].format(
                covariance=axis_projection_sql(axis, covariances), variance=variance
            )
            # Adding 0 normalises the -0.0 of a fully shrunk negative slope to 0.0.
            slopes.append(
                f"if({variance} > {MIN_VARIANCE}, {slope} + 0D, 0D) AS {name}"
            )
        intercept = "mean_log_price" if self.fit_intercept else "0D"
        per_alpha = pca.withColumn("alpha", explode(lit(alphas)))
        return per_alpha.selectExpr("*", *slopes, f"{intercept} AS intercept")

    def with_fitted(self, df: DataFrame, alpha: float) -> DataFrame:
        """Fit the regression and add the segment's coefficients and ``fitted_log_price`` to each row."""
        curves = self.fit(df, [alpha])
        scored = with_pca_scores(
            df, curves, self.features, self.score_names, self.coefficient_names
        )
        terms = [
            f"{slope} * {score}"
            for slope, score in zip(self.slope_names, self.score_names)
        ]
        return scored.withColumn(
            "fitted_log_price", expr(" + ".join(["intercept", *terms]))
        )

    def _fit_robustly(
        self, df: DataFrame, pca: DataFrame, alphas: Sequence[float]
    ) -> DataFrame:
        pca = checkpoint(pca)
        scored = with_pca_scores(df, pca, self.features, self.score_names, ["n_rows"])
        coefficient_exprs = [
            f"coefficients[{i}] AS {name}"
            for i, name in enumerate(self.coefficient_names)
        ]
        fits = [
            fit_huber(scored, self.score_names, alpha, self.fit_intercept)
            .withColumn("alpha", lit(alpha))
            .selectExpr(*SEGMENT_KEY, "alpha", *coefficient_exprs, "scale")
            for alpha in alphas
        ]
        return pca.join(reduce(DataFrame.unionByName, fits), list(SEGMENT_KEY))

    def _per_component(self, prefix: str) -> list[str]:
        count = int(self.n_components) or len(self.features)
        return (
            [prefix] if count == 1 else [f"{prefix}_{i}" for i in range(1, count + 1)]
        )


def coefficient_rollup(coefficients: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Average the coefficients per make and overall (null make), weighting each model equally."""
    aggs = [expr("count(*) AS n_models"), *(avg(name).alias(name) for name in columns)]
    overall = coefficients.agg(*aggs)
    return (
        coefficients.groupBy("make")
        .agg(*aggs)
        .unionByName(overall, allowMissingColumns=True)
    )


def coefficient_lookup(coefficients: DataFrame) -> FallbackLookup:
    """Build a per-segment coefficient lookup that falls back to rollup means for unseen models and makes."""
    columns = [name for name in coefficients.columns if name not in SEGMENT_KEY]
    return FallbackLookup.of(
        coefficients.rollup(*SEGMENT_KEY).agg(
            *(avg(name).alias(name) for name in columns)
        )
    )


def price_outliers(fitted: DataFrame, max_log_error: float) -> DataFrame:
    """Return the ``with_fitted`` rows whose absolute log price residual exceeds ``max_log_error``."""
    return (
        fitted.where(expr("abs(log_price - fitted_log_price)") > max_log_error)
        .withColumn("expected_price", exp("fitted_log_price"))
        .withColumn("price_ratio", try_divide("price", "expected_price"))
    )
