import numpy as np
import pytest

from forecourt.operators.encoding import Vocabulary
from forecourt.operators.matrix import (
    FeatureLayout,
    PrincipalComponents,
    Standardisation,
)
from forecourt.queries import matrix, matrix_sql
from forecourt.schemas import LISTING_KEY
from tests.helpers import index_by_key, run_sql

SCHEMA = "x double, constant double, unknown double, color string"
LAYOUT = FeatureLayout(
    ["x", "constant", "unknown"], Vocabulary({"color": ["Blue", "Red", "White"]})
)


def test_constant_and_all_null_features_standardise_to_zero(table):
    df = table(SCHEMA, [(1.0, 0.1, None, "Blue"), (3.0, 0.1, None, "Red")] * 7)
    assembled_df = LAYOUT.assemble(df)
    scaler = Standardisation.fit(assembled_df)
    assert LAYOUT.names == ["x", "constant", "unknown", "color=Red", "color=White"]
    assert scaler.means == pytest.approx([2, 0.1, 0, 0.5, 0])
    assert scaler.deviations == pytest.approx([1, 0, 0, 0.5, 0])
    assert scaler.apply(assembled_df, "features").where(
        "x = 3"
    ).first().features == pytest.approx([1, 0, 0, 1, 0])


@pytest.mark.parametrize("n_rows", [0, 1, 5])
def test_pca_selects_no_components_for_zero_variance(table, n_rows):
    assembled_df = LAYOUT.assemble(table(SCHEMA, [(1.0, 0.1, None, "Red")] * n_rows))
    assert PrincipalComponents.fit(assembled_df).count(0.99) == 0


def test_pca_selects_fewest_components_exceeding_variance_threshold(
    spark, tiny_snapshot, tmp_path
):
    listings = index_by_key(
        run_sql(matrix_sql.BUILD_FEATURE_MATRIX, tiny_snapshot), *LISTING_KEY
    )
    vectors = np.array([row["features"] for row in listings.values()])
    variances = np.linalg.svd(vectors, compute_uv=False) ** 2
    variance_ratios = variances / variances.sum()

    components = (
        matrix.pca_by_variance(spark, tiny_snapshot, 0.99, str(tmp_path))
        .sort("component_no")
        .toPandas()
    )
    loadings = np.stack(components.loadings)
    assert (
        components.cumulative_ratio.iloc[-2]
        <= 0.99
        < components.cumulative_ratio.iloc[-1]
    )
    assert components.variance_ratio.to_numpy() == pytest.approx(
        variance_ratios[: len(components)], abs=1e-9
    )
    assert loadings @ loadings.T == pytest.approx(np.eye(len(components)), abs=1e-9)

    projections = index_by_key(spark.read.parquet(str(tmp_path)), *LISTING_KEY)
    scores = np.array([projections[key]["components"] for key in listings])
    assert np.allclose(scores, vectors @ loadings.T, rtol=0, atol=1e-9)
    assert (scores**2).sum(axis=0) == pytest.approx(variances[: len(components)])


def test_pca_accepts_fixed_component_count_or_variance_ratio(table):
    df = table(
        SCHEMA,
        [(1.0, 0.1, None, "Blue"), (3.0, 0.1, None, "Red"), (2.0, 0.1, None, "White")],
    )
    pca = PrincipalComponents.fit(LAYOUT.assemble(df))
    assert [pca.count(n_components) for n_components in (1, 4, 0.5, 0.999)] == [
        1,
        4,
        1,
        2,
    ]
    for invalid_value in (0, 1.5, 6):
        with pytest.raises(ValueError):
            pca.count(invalid_value)
