"""Feature matrix preparation: vector assembly, standardisation and PCA."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    PCA,
    ElementwiseProduct,
    PCAModel,
    StandardScaler,
    StandardScalerModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit

from forecourt.functions.missing import quoted
from forecourt.operators.encoding import Vocabulary
from forecourt.session import first_call_alone

# Intermediate vector columns, in pipeline order.
RAW = "_raw"
SCALED = "_scaled"
ROTATED = "_rotated"


@dataclass(frozen=True)
class FeatureLayout:
    """Feature vector layout: numeric columns followed by category indicators."""

    numeric: Sequence[str]
    vocabulary: Vocabulary

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.vocabulary.position_names]

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add the raw feature vector. Numeric values that are still null after imputation become 0."""
        numeric_sql = ", ".join(
            f"coalesce({quoted(name)}, 0D)" for name in self.numeric
        )
        vector = concat(expr(f"array({numeric_sql})"), self.vocabulary.indicators())
        metadata = {"ml_attr": {"num_attrs": len(self.names)}}
        return df.select("*", array_to_vector(vector).alias(RAW, metadata=metadata))


@dataclass(frozen=True)
class Standardisation:
    """Centres each feature and scales it by its population standard deviation; constant features become 0.

    ``scaler`` uses the sample standard deviation, which is larger by the same factor for all features.
    Principal axes and trees are invariant to that factor, so only the output arrays are corrected.
    """

    scaler: StandardScalerModel
    n_rows: int

    @classmethod
    def fit(cls, assembled_df: DataFrame, n_rows: int | None = None) -> Standardisation:
        """Fit the scaler. Pass ``n_rows`` to avoid a count."""
        n_rows = assembled_df.count() if n_rows is None else n_rows
        scaler = StandardScaler(withMean=True, inputCol=RAW, outputCol=SCALED)
        return cls(scaler.fit(_pad_to_two_rows(assembled_df, n_rows)), n_rows)

    @property
    def means(self) -> np.ndarray:
        return self.scaler.mean.toArray()

    @property
    def deviations(self) -> np.ndarray:
        return self.scaler.std.toArray() / self._correction

    def apply(self, assembled_df: DataFrame, output_col: str) -> DataFrame:
        """Add the standardised features as an array column."""
        return self.deliver(self.scaler.transform(assembled_df), SCALED, output_col)

    def deliver(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add ``input_col`` as a scale-corrected array and drop the intermediate vector columns."""
        rescaler = ElementwiseProduct(
            scalingVec=[self._correction] * len(self.means),
            inputCol=input_col,
            outputCol=output_col,
        )
        return (
            rescaler.transform(df)
            .withColumn(output_col, vector_to_array(output_col))
            .drop(RAW, SCALED, ROTATED)
        )

    @property
    def _correction(self) -> float:
        return (self.n_rows / (self.n_rows - 1)) ** 0.5 if self.n_rows > 1 else 1.0


@dataclass(frozen=True)
class PrincipalComponents:
    """A full PCA of the standardised features, from which any number of components can be selected."""

    scaling: Standardisation
    rotation: PCAModel

    @classmethod
    def fit(
        cls, assembled_df: DataFrame, n_rows: int | None = None
    ) -> PrincipalComponents:
        scaling = Standardisation.fit(assembled_df, n_rows)
        scaled = scaling.scaler.transform(
            _pad_to_two_rows(assembled_df, scaling.n_rows)
        )
        return cls(scaling, _fit_pca(scaled, len(scaling.means)))

    @property
    def variance_ratios(self) -> np.ndarray:
        return np.nan_to_num(self.rotation.explainedVariance.toArray())

    @property
    def loadings(self) -> np.ndarray:
        """The principal axes as one unit vector per row, in descending order of variance."""
        return self.rotation.pc.toArray().T

    def count(self, n_components: float) -> int:
        """Return the number of components to keep.

        A value below 1 selects the fewest components that explain more than that fraction of the
        variance. Any other value is an exact count.
        """
        ratios = self.variance_ratios
        if 0 < n_components < 1:
            n_within_threshold = np.count_nonzero(np.cumsum(ratios) <= n_components)
            return int(min(n_within_threshold + 1, np.count_nonzero(ratios)))
        if n_components not in range(1, len(ratios) + 1):
            raise ValueError(
                f"Ask for a share below 1 or for 1 to {len(ratios)} components, not {n_components}"
            )
        return int(n_components)

    @property
    def stages(self) -> list[Transformer]:
        """The pipeline stages that transform the raw vector into all principal components."""
        return [self.scaling.scaler, self.rotation]

    def rotate(self, assembled_df: DataFrame) -> DataFrame:
        """Add a vector column with all principal components."""
        return PipelineModel(self.stages).transform(assembled_df)

    def project(
        self, assembled_df: DataFrame, n_components: int, output_col: str
    ) -> DataFrame:
        """Add the first ``n_components`` principal components as an array column."""
        return self.scaling.deliver(
            self.rotate(assembled_df), ROTATED, output_col
        ).withColumn(output_col, F.slice(output_col, 1, n_components))


@first_call_alone
def _fit_pca(scaled: DataFrame, width: int) -> PCAModel:
    """Fit a PCA with ``width`` components.

    Spark's pure-Java LAPACK initialises lazily; a race condition on first use stops any SVD from converging.
    """
    return PCA(k=width, inputCol=SCALED, outputCol=ROTATED).fit(scaled)


def _pad_to_two_rows(assembled_df: DataFrame, n_rows: int) -> DataFrame:
    """Pad the input to the two rows MLlib requires. Identical rows keep the variance at zero."""
    if n_rows > 1:
        return assembled_df
    n_features = assembled_df.schema[RAW].metadata["ml_attr"]["num_attrs"]
    vector = assembled_df.first()[RAW].toArray() if n_rows else np.zeros(n_features)
    return assembled_df.sparkSession.range(2).select(
        array_to_vector(lit(vector)).alias(RAW)
    )
