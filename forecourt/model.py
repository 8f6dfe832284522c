"""The fitted price model."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from forecourt.config import RunConfig
from forecourt.operators.encoding import Vocabulary
from forecourt.operators.features import with_features
from forecourt.operators.lookups import FallbackLookup
from forecourt.operators.matrix import FeatureLayout
from forecourt.operators.mileage import MileageRule


def prepare_for_scoring(
    cars: DataFrame,
    fill_values: FallbackLookup,
    valuation_date: date,
    mileage_rule: MileageRule = MileageRule(),
) -> DataFrame:
    """Derive features, repair mileage without adding noise, then impute missing values from ``fill_values``."""
    return fill_values.fill(mileage_rule.repair(with_features(cars, valuation_date)))


def input_layout(config: RunConfig, vocabulary: Vocabulary) -> FeatureLayout:
    """Return the feature vector layout: numeric features, segment coefficients, then category indicators."""
    return FeatureLayout(
        [*config.numeric_features, *config.regression.coefficient_names], vocabulary
    )


@dataclass(frozen=True)
class PriceModel:
    """All state fitted during training. ``pipeline`` scales, rotates and bins the feature vector, then predicts."""

    config: RunConfig
    fill_values: FallbackLookup
    coefficients: FallbackLookup
    vocabulary: Vocabulary
    pipeline: PipelineModel

    def price(self, cars: DataFrame, valuation_date: date | None = None) -> DataFrame:
        """Add ``predicted_price`` to typed car records, such as cleaned listings, leaving the input columns unchanged.

        Each row is scored independently. ``valuation_date`` defaults to the date in the run config.
        """
        as_of_date = valuation_date or self.config.valuation_date
        input_df = cars.withColumn("_given", struct("*"))
        prepared_df = prepare_for_scoring(
            input_df, self.fill_values, as_of_date, self.config.mileage_rule
        )
        with_coefficients_df = self.coefficients.fill(
            prepared_df.drop(*self.coefficients.overall)
        )
        features_df = input_layout(self.config, self.vocabulary).assemble(
            with_coefficients_df
        )
        return self.pipeline.transform(features_df).selectExpr(
            "_given.*", "exp(predicted_log_price) AS predicted_price"
        )
