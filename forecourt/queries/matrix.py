"""Queries on the model's feature matrix."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.matrix import (
    FeatureLayout,
    PrincipalComponents,
    Standardisation,
)
from forecourt.plans import study
from forecourt.queries.defaults import CURVE_ALPHA, VALUATION_DATE
from forecourt.schemas import LISTING_KEY
from forecourt.session import create_local_dataframe
from forecourt.sources.scratch import create_scratch_dir, store
from forecourt.sources.snapshot import read_table

SCALING_SCHEMA = "position int, name string, mean double, deviation double"
COMPONENTS_SCHEMA = "component_no int, variance_ratio double, cumulative_ratio double, loadings array<double>"


def build_feature_matrix(
    spark: SparkSession, data_dir: str, scaling_path: str | None = None
) -> DataFrame:
    """Return each listing's standardised feature vector and write the feature names, means and standard deviations."""
    layout, vectors_df = _load_input_vectors(spark, data_dir)
    scaler = Standardisation.fit(vectors_df)
    feature_stats = [
        {"position": position, "name": name, "mean": mean, "deviation": stddev}
        for position, (name, mean, stddev) in enumerate(
            zip(layout.names, scaler.means, scaler.deviations)
        )
    ]
    store(
        create_local_dataframe(spark, feature_stats, SCALING_SCHEMA),
        scaling_path or create_scratch_dir(spark, "scaling"),
    )
    return scaler.apply(vectors_df, "features").selectExpr(
        *LISTING_KEY, "log_price", "features"
    )


def pca_by_variance(
    spark: SparkSession,
    data_dir: str,
    n_components: float = 0.99,
    projections_path: str | None = None,
) -> DataFrame:
    """Return the top principal components of the feature matrix and write each listing's projection.

    ``n_components`` is the explained variance ratio to exceed if below 1, otherwise the number of components.
    """
    _, vectors_df = _load_input_vectors(spark, data_dir)
    pca = PrincipalComponents.fit(vectors_df)
    n_selected = pca.count(n_components)
    projections_df = pca.project(vectors_df, n_selected, "components").selectExpr(
        *LISTING_KEY, "components"
    )
    store(projections_df, projections_path or create_scratch_dir(spark, "projections"))

    ratios = pca.variance_ratios[:n_selected]
    component_records = [
        {
            "component_no": component_no,
            "variance_ratio": ratio,
            "cumulative_ratio": cumulative_ratio,
            "loadings": loadings,
        }
        for component_no, (ratio, cumulative_ratio, loadings) in enumerate(
            zip(ratios, np.cumsum(ratios), pca.loadings), 1
        )
    ]
    return create_local_dataframe(spark, component_records, COMPONENTS_SCHEMA)


def _load_input_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[FeatureLayout, DataFrame]:
    return study.build_input_vectors(
        read_table(spark, data_dir, "listings"), VALUATION_DATE, CURVE_ALPHA
    )
