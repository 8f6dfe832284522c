"""Approximate equal-frequency binning of principal components, applied before tree training.

By default, MLlib derives bins from a per-task sample, so the model changes with the number of tasks.
These bins are computed from counts over all training rows. Trees then see only bin indices, so
identical rows can be aggregated and the result repartitioned to match the cluster's parallelism.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, expr, lit, posexplode, rint

from forecourt.operators.matrix import ROTATED
from forecourt.session import set_huge_method_limit

# Columns holding a row's bin indices, as an array and as an ML vector.
BINS, BINNED = "_bins", "_binned"

# The histogram grid is linear within GRID_CORE of 0 and logarithmic beyond. Components of standardised
# inputs therefore fall into a few thousand cells, regardless of row count or outliers.
GRID_CORE = 0.01
CELLS_PER_LOG_UNIT = 128


class Binning(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that maps the leading principal components to 1-based bin indices.

    ``edges`` holds the ascending upper bounds of each retained component's bins, excluding the last bin.
    """

    edges = Param(
        Params._dummy(),
        "edges",
        "upper bounds of the bins",
        TypeConverters.toListListFloat,
    )

    def __init__(self, edges: Sequence[Sequence[float]] = ()) -> None:
        super().__init__()
        self._set(edges=edges)

    @classmethod
    def fit(
        cls,
        rotated_df: DataFrame,
        n_components: int,
        max_bins: int,
        weight_col: str | None = None,
    ) -> Binning:
        """Fit at most ``max_bins`` bins per leading component, using a single aggregation over all rows.

        ``weight_col`` names an optional column of frequency weights.
        """
        weight = (col(weight_col) if weight_col else lit(1)).alias("times")
        values_df = rotated_df.select(
            weight,
            posexplode(_leading_components(n_components)).alias("component", "value"),
        )
        cell = rint(asinh(col("value") / GRID_CORE) * CELLS_PER_LOG_UNIT).alias("cell")
        histogram = (
            values_df.groupBy("component", cell).sum("times").toArrow().sort_by("cell")
        )
        components, cells, counts = (column.to_numpy() for column in histogram.columns)
        return cls(
            [
                _compute_bin_edges(
                    cells[components == i], counts[components == i], max_bins
                )
                for i in range(n_components)
            ]
        )

    @property
    def n_components(self) -> int:
        return len(self.getOrDefault(self.edges))

    def numbered(self, rotated_df: DataFrame) -> DataFrame:
        """Add ``BINS``, the array of a row's bin indices. Upper bounds are inclusive, and NaN goes to the last bin."""
        set_huge_method_limit(rotated_df.sparkSession)
        all_edges = self.getOrDefault(self.edges)
        split_components = [i for i, edges in enumerate(all_edges) if edges]
        value_cols, bucket_cols = (
            [f"_{prefix}_{i}" for i in split_components]
            for prefix in ("component", "bucket")
        )
        df = rotated_df.withColumn("_components", vector_to_array(ROTATED))
        df = df.selectExpr(
            "*",
            *(
                f"_components[{i}] AS {name}"
                for i, name in zip(split_components, value_cols)
            ),
        )
        if split_components:
            splits = [
                [-np.inf, *np.nextafter(all_edges[i], np.inf), np.inf]
                for i in split_components
            ]
            bucketizer = Bucketizer(
                splitsArray=splits,
                inputCols=value_cols,
                outputCols=bucket_cols,
                handleInvalid="keep",
            )
            df = bucketizer.transform(df)
        bin_exprs = (
            f"least(int(_bucket_{i}), {len(edges)}) + 1" if edges else "1"
            for i, edges in enumerate(all_edges)
        )
        return df.withColumn(BINS, expr(f"array({', '.join(bin_exprs)})")).drop(
            "_components", *value_cols, *bucket_cols
        )

    def vector(self) -> Column:
        """Return ``BINS`` as the feature vector for tree models."""
        return array_to_vector(BINS).alias(
            BINNED, metadata={"ml_attr": {"num_attrs": self.n_components}}
        )

    def _transform(self, rotated_df: DataFrame) -> DataFrame:
        return self.numbered(rotated_df).select("*", self.vector()).drop(BINS)


def _leading_components(n_components: int) -> Column:
    return F.slice(vector_to_array(col(ROTATED)), 1, n_components)


def _compute_bin_edges(
    cells: np.ndarray, counts: np.ndarray, max_bins: int
) -> list[float]:
    """Choose edges greedily: each bin gets an equal share of the remaining rows, and at least ``total / (2 * max_bins)``."""
    cumulative_counts = np.cumsum(counts)
    total = counts.sum()
    n_assigned = 0
    edge_cells = []
    min_bin_size = total / (2 * max_bins)
    for bins_left in range(max_bins, 1, -1):
        edge_index = np.searchsorted(
            cumulative_counts,
            n_assigned + max((total - n_assigned) / bins_left, min_bin_size),
        )
        if (
            edge_index == len(cumulative_counts)
            or total - cumulative_counts[edge_index] < min_bin_size
        ):
            break
        n_assigned = cumulative_counts[edge_index]
        edge_cells.append(cells[edge_index])
    return (
        GRID_CORE * np.sinh((np.array(edge_cells) + 0.5) / CELLS_PER_LOG_UNIT)
    ).tolist()
