"""PCA whitening of embeddings: centre the vectors, project them onto their principal axes and scale to unit variance.

Spark aggregates the covariance from per-partition sums. Only that matrix, whose size depends solely on the number
of dimensions, is collected to the driver, where ``feast`` finds its leading eigenpairs. No vectors are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    forall,
    lit,
    posexplode,
    when,
)

from forecourt.llm.feast import leading_eigenpairs
from forecourt.sources.scratch import materialized


@dataclass(frozen=True, eq=False)
class Moments:
    """The count, sum (exact for integers) and population covariance (divisor ``n``) of a set of vectors."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, embeddings: DataFrame) -> Moments:
        """Compute the moments of the valid vectors with the most common length; ties go to the shortest length."""
        vectors_df = embeddings.select(col("embedding").alias("vector")).where(
            _is_valid_vector(col("vector"))
        )
        size_counts_df = vectors_df.groupBy(F.size("vector").alias("size")).count()
        size, n = size_counts_df.orderBy(desc("count"), "size").first() or (0, 0)
        if not n:
            return cls(0, np.zeros(0), np.zeros((0, 0)))
        vectors_df = vectors_df.where(F.size("vector") == size)
        sums = _sum_by_cell(
            vectors_df.select(posexplode("vector").alias("cell", "value"))
        )
        first_moments = cls(n, sums, np.zeros(0))
        upper_indices = np.triu_indices(size)

        def sum_outer_products(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            centred = (first_moments.centre(batch["vector"]) for batch in batches)
            products = sum((rows.T @ rows for rows in centred), np.zeros((size, size)))[
                np.triu_indices(size)
            ]
            yield pa.record_batch(
                [np.arange(len(products)), products], ["cell", "value"]
            )

        covariance = np.zeros((size, size))
        covariance[upper_indices] = covariance.T[upper_indices] = (
            _sum_by_cell(
                vectors_df.mapInArrow(sum_outer_products, "cell long, value double")
            )
            / n
        )
        return cls(n, sums, covariance)

    def centre(self, vectors: pa.Array) -> np.ndarray:
        """Return the mean-centred vectors as matrix rows. The rounded mean is subtracted first to preserve precision."""
        rounded_mean = np.rint(self.sums / self.n).astype(self.sums.dtype)
        rows = vectors.flatten().to_numpy().reshape(-1, len(self.sums))
        return (rows - rounded_mean) - (self.sums - rounded_mean * self.n) / self.n


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """A fitted whitening transform.

    The columns of ``components`` are unit eigenvectors of the covariance, sorted by descending eigenvalue (``variances``).
    """

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(cls, embeddings: DataFrame, n_components: int = 32) -> WhiteningModel:
        """Fit on the ``embedding`` column, without deduplicating rows.

        A vector is skipped if it is null or empty, has a null or non-finite element, or differs from the most
        common length. Zero-variance directions can't be whitened, so there may be fewer than ``n_components``,
        and none for an empty table or a single distinct vector. Components with equal variance form an
        arbitrary basis of their eigenspace.
        """
        moments = Moments.of(embeddings)
        return cls(moments, *leading_eigenpairs(moments.covariance, n_components))

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def apply(self, vector: Column) -> Column:
        """Return a vector's whitened components, or null for a vector that ``fit`` would skip."""
        moments = self.moments
        projection = self.components / np.sqrt(self.variances)
        if not moments.n:
            return lit(None).cast("array<double>")

        @arrow_udf("array<double>")
        def whitened(vectors: pa.Array) -> pa.Array:
            offsets = (
                np.append(
                    0, np.cumsum(vectors.is_valid().to_numpy(zero_copy_only=False))
                )
                * projection.shape[1]
            )
            return pa.ListArray.from_arrays(
                offsets,
                (moments.centre(vectors) @ projection).ravel(),
                mask=vectors.is_null(),
            )

        return whitened(
            when(
                _is_valid_vector(vector) & (F.size(vector) == len(moments.sums)), vector
            )
        )

    def identity_error(self, embeddings: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened embeddings' covariance and the identity matrix."""
        with materialized(
            embeddings.select(self.apply(col("embedding")).alias("embedding"))
        ) as whitened_df:
            covariance = Moments.of(whitened_df).covariance
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def whiten(embeddings: DataFrame, model: WhiteningModel | None = None) -> DataFrame:
    """Add or replace the ``whitened`` array column. Empty input gives empty output.

    If no ``model`` is given, one is fitted on ``embeddings``. Vectors that fitting would skip get null.
    """
    return embeddings.withColumn(
        "whitened", (model or WhiteningModel.fit(embeddings)).apply(col("embedding"))
    )


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and all its elements are non-null and finite."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), lit(False)
    )


def _is_valid_vector(vector: Column) -> Column:
    return is_finite(vector) & (F.size(vector) > 0)


def _sum_by_cell(df: DataFrame) -> np.ndarray:
    """Sum ``value`` per ``cell`` and collect the totals, ordered by ``cell``."""
    return (
        df.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")["value"]
        .to_numpy()
    )
