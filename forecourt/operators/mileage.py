"""Detection and imputation of understated mileage, such as 0 km on a ten-year-old car."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, stddev_samp, try_divide, when

from forecourt.functions.draws import standard_normal
from forecourt.schemas import LISTING_KEY


@dataclass(frozen=True)
class MileageRule:
    """Outlier rule for cars at least a year old that average less than ``cutoff`` km per year.

    ``annual`` is the typical distance in km per year, used for imputation.
    """

    annual: float = 17_000.0
    cutoff: float = 1000.0
    spare_one_year_olds: bool = False

    def flag(self, df: DataFrame) -> DataFrame:
        """Add ``is_outlier``, which is false where age or mileage is null."""
        age = col("age")
        is_old_enough = age > 1 if self.spare_one_year_olds else age >= 1
        is_below_cutoff = try_divide("mileage", "age") < self.cutoff
        return df.withColumn(
            "is_outlier", coalesce(is_old_enough & is_below_cutoff, lit(False))
        )

    def repair(self, df: DataFrame, output_col: str = "mileage") -> DataFrame:
        """Flag outliers and impute their mileage as the typical distance for their completed years."""
        return self._replace(df, output_col, current_year=0.0)

    def repair_noisily(
        self, df: DataFrame, stddev: float, seed: int, output_col: str = "mileage"
    ) -> DataFrame:
        """Impute as in ``repair``, adding the typical distance plus Gaussian noise for the current year.

        The noise prevents a model from learning imputed mileage as an exact function of age.
        """
        noise = standard_normal(LISTING_KEY, seed, "mileage") * stddev
        return self._replace(df, output_col, current_year=noise + self.annual)

    def _replace(
        self, df: DataFrame, output_col: str, current_year: Column | float
    ) -> DataFrame:
        estimate = (col("age") - 1) * self.annual + current_year
        imputed = when(col("is_outlier"), estimate).otherwise(col("mileage"))
        return self.flag(df).withColumn(output_col, imputed)


def compute_mileage_stddev(df: DataFrame) -> float:
    """Return the sample standard deviation of the positive mileages, or 0 if there are fewer than two."""
    (stddev,) = df.where("mileage > 0").agg(stddev_samp("mileage")).first()
    return stddev or 0.0
