"""PCA within each make and model.

Age and mileage are highly correlated, so their first principal component serves as a single wear score.
All results derive from one aggregation of moments, so a segment's rows are never collected in one place.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, pandas_udf

from forecourt.functions.missing import quoted
from forecourt.operators.lookups import Lookup
from forecourt.schemas import SEGMENT_KEY
from forecourt.session import pickle_module_by_value

pickle_module_by_value(__name__)

WEAR_FEATURES = ("age", "mileage")

# Treat correlations this close to 0 as 0, so that floating-point error can't flip a sign.
CORRELATION_TOLERANCE = 1e-9


def fit_segment_pca(
    df: DataFrame, features: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the principal axes of each segment's standardised features, plus any extra aggregates.

    ``loadings`` and ``variances`` are sorted by descending variance. ``means``, ``deviations`` and
    ``target_covariances`` (of each standardised feature with ``log_price``) are in feature order.
    A feature must be either never null or always null; constant and null features standardise to 0.
    """
    moments_df = _compute_segment_moments(
        df, [quoted(name) for name in features], extra_aggs
    )
    if len(features) == 2:
        axes = _compute_two_feature_axes()
    else:
        decompose_udf = pandas_udf(
            _decompose_correlations,
            "loadings array<array<double>>, variances array<double>",
        )
        axes = decompose_udf("correlations")
    return (
        moments_df.withColumn("_axes", axes)
        .select("*", "_axes.*")
        .drop("_axes", "correlations")
    )


def truncate_axes_by_variance(axes_df: DataFrame, variance_ratio: float) -> DataFrame:
    """Keep the fewest axes that explain more than ``variance_ratio`` of each segment's variance; zero the rest."""
    cumsum_template = "aggregate(slice(variances, 1, {count}), 0D, (so_far, variance) -> so_far + variance)"
    is_retained = f"{cumsum_template.format(count='i')} <= {variance_ratio}D * {cumsum_template.format(count='size(variances)')}"
    loadings_sql = f"transform(loadings, (axis, i) -> if({is_retained}, axis, array_repeat(0D, size(axis))))"
    return axes_df.withColumn("loadings", expr(loadings_sql))


def with_pca_scores(
    df: DataFrame,
    axes_df: DataFrame,
    features: Sequence[str],
    score_cols: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Add each standardised feature as ``z_<feature>``, and the leading component scores as ``score_cols``.

    ``extra_cols`` lists additional columns of ``axes_df`` to join onto the rows.
    """
    params_df = axes_df.selectExpr(
        *SEGMENT_KEY,
        "means",
        "deviations",
        f"slice(loadings, 1, {len(score_cols)}) AS loadings",
        *extra_cols,
    )
    z_columns = [quoted(f"z_{name}") for name in features]
    z_score_exprs = [
        f"if(deviations[{i}] > 0, ({quoted(name)} - means[{i}]) / deviations[{i}], 0) AS {z_columns[i]}"
        for i, name in enumerate(features)
    ]
    return (
        Lookup.of(params_df, SEGMENT_KEY)
        .attach(df)
        .selectExpr("*", *z_score_exprs)
        .selectExpr(
            "*",
            *(
                f"{axis_projection_sql(axis, z_columns)} AS {name}"
                for axis, name in enumerate(score_cols)
            ),
        )
        .drop("means", "deviations", "loadings")
    )


def axis_projection_sql(axis: int, coordinates: Sequence[str]) -> str:
    """Build SQL that projects ``coordinates``, one per feature, onto a segment's zero-indexed ``axis``."""
    return " + ".join(
        f"loadings[{axis}][{i}] * {value}" for i, value in enumerate(coordinates)
    )


def _compute_segment_moments(
    df: DataFrame, features: Sequence[str], extra_aggs: Sequence[Column]
) -> DataFrame:
    # Compare min and max to detect constant features exactly; their computed standard deviation may not be 0.
    stddev_exprs = {
        x: f"if(min({x}) < max({x}), stddev_pop({x}), 0D)" for x in features
    }

    def scaled_covariance_sql(x: str, y: str, scale: str) -> str:
        covariance = (
            f"var_pop({x})" if x == y else f"covar_pop({min(x, y)}, {max(x, y)})"
        )
        return f"coalesce(try_divide({covariance}, {scale}), 0D)"

    moment_exprs = {
        "means": [f"avg({x})" for x in features],
        "deviations": list(stddev_exprs.values()),
        "correlations": [
            scaled_covariance_sql(x, y, f"{stddev_exprs[x]} * {stddev_exprs[y]}")
            for x in features
            for y in features
        ],
        "target_covariances": [
            scaled_covariance_sql(x, "log_price", stddev_exprs[x]) for x in features
        ],
    }
    return df.groupBy(*SEGMENT_KEY).agg(
        expr("count(*) AS n_rows"),
        expr("avg(log_price) AS mean_log_price"),
        *(
            expr(f"array({', '.join(exprs)}) AS {name}")
            for name, exprs in moment_exprs.items()
        ),
        *extra_aggs,
    )


def _compute_two_feature_axes() -> Column:
    """Return the closed-form PCA of two standardised features. The axes are the diagonals unless one is constant."""
    first_varies = "correlations[0] > 0"
    correlation = "correlations[1]"
    second_varies = "correlations[3] > 0"
    sign = f"if({correlation} < -{CORRELATION_TOLERANCE}, -1D, 1D)"
    inv_sqrt2 = "sqrt(0.5D)"
    return expr(f"""CASE
        WHEN {first_varies} AND {second_varies} THEN struct(
            array(array({inv_sqrt2}, {sign} * {inv_sqrt2}), array({inv_sqrt2}, -{sign} * {inv_sqrt2})) AS loadings,
            array(1 + {sign} * {correlation}, 1 - {sign} * {correlation}) AS variances)
        WHEN {second_varies} THEN struct(
            array(array(0D, 1D), array(1D, 0D)) AS loadings, array(1D, 0D) AS variances)
        ELSE struct(
            array(array(1D, 0D), array(0D, 1D)) AS loadings, array(double({first_varies}), 0D) AS variances)
        END""")


def _decompose_correlations(correlations: pd.Series) -> pd.DataFrame:
    """Eigendecompose a batch of flattened correlation matrices. Each axis's first non-zero loading is positive."""
    flat_matrices = np.stack(correlations.to_numpy())
    n_features = int(np.sqrt(flat_matrices.shape[1]))
    variances, eigenvectors = np.linalg.eigh(
        flat_matrices.reshape(-1, n_features, n_features)
    )
    loadings = eigenvectors.transpose(0, 2, 1)[:, ::-1]
    first_nonzero_idx = np.argmax(
        np.abs(loadings) > CORRELATION_TOLERANCE, axis=2, keepdims=True
    )
    loadings = loadings * np.sign(
        np.take_along_axis(loadings, first_nonzero_idx, axis=2)
    )
    return pd.DataFrame(
        {
            "loadings": loadings.tolist(),
            "variances": variances[:, ::-1].clip(0).tolist(),
        }
    )
