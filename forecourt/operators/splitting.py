"""Deterministic train/test splits and cross-validation folds for listings."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lit, pmod, row_number

from forecourt.functions.draws import lot
from forecourt.operators.lookups import Lookup
from forecourt.operators.ordering import compute_bucket_offsets, hash_bucket
from forecourt.schemas import LISTING_KEY, SEGMENT_KEY


def stratified_split(
    df: DataFrame,
    test_share: float,
    seed: int,
    strata: Sequence[str] = SEGMENT_KEY,
    row_key: Sequence[str] = LISTING_KEY,
) -> DataFrame:
    """Flag exactly ``test_share`` of each stratum, rounded to the nearest row, with ``is_test``.

    Each row gets a seeded hash, and the lowest hashes form the test set. Row counts per hash bucket
    locate the bucket that contains each stratum's cutoff. Only that bucket is sorted; all other rows
    are assigned without a shuffle. The strata columns must not be null.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    fraction = Fraction(test_share).limit_denominator(10_000)
    n_test_sql = f"({2 * fraction.numerator} * _total + {fraction.denominator}) DIV {2 * fraction.denominator}"

    hashed_df = df.withColumn("_lot", lot(row_key, seed, "split"))
    hashed_df = hashed_df.withColumn(
        "_bucket", hash_bucket(df.sparkSession, col("_lot"))
    )
    cutoffs_df = (
        compute_bucket_offsets(hashed_df, strata)
        .withColumn("n_test", expr(n_test_sql))
        .where("greatest(n_test, 1) BETWEEN _start + 1 AND _end")
        .selectExpr(
            *strata, "_total AS stratum_size", "n_test", "_bucket AS _cut", "_start"
        )
    )
    joined_df = Lookup.of(cutoffs_df, strata).attach(hashed_df)

    rank_in_bucket = row_number().over(
        Window.partitionBy(*strata, "_bucket").orderBy("_lot", *row_key)
    )
    non_boundary_df = joined_df.where("_bucket != _cut").withColumn(
        "is_test", expr("_bucket < _cut")
    )
    boundary_df = joined_df.where("_bucket = _cut").withColumn(
        "is_test", rank_in_bucket <= expr("n_test - _start")
    )
    return non_boundary_df.unionByName(boundary_df).drop(
        "_lot", "_bucket", "_cut", "_start"
    )


def assign_fold(
    n_folds: int, seed: int, row_key: Sequence[str] = LISTING_KEY
) -> Column:
    """Return a pseudorandom fold index from 0 to ``n_folds - 1``, independent of the train/test split."""
    return pmod(lot(row_key, seed, "fold"), lit(n_folds)).cast("int")
