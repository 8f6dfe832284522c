"""Percentile bootstrap confidence intervals for group means, for groups of any size.

Each group's values are split into blocks of bounded size. Each block independently computes how many of
a resample's draws fall into it, so resampling is exact without loading a whole group into one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    expr,
    posexplode,
    sort_array,
)

from forecourt import schemas
from forecourt.functions.draws import lot
from forecourt.operators.ordering import hash_bucket, with_positions
from forecourt.session import pickle_module_by_value
from forecourt.sources.scratch import checkpoint

pickle_module_by_value(__name__)

BLOCK_BATCH_SIZE = 512


@dataclass(frozen=True)
class Bootstrap:
    """Resample each group with replacement ``resamples`` times, in blocks of at most ``block_size`` values."""

    resamples: int = 1000
    confidence: float = 0.95
    seed: int = 0
    block_size: int = 1000

    def __post_init__(self) -> None:
        if (
            self.resamples < 2
            or not 0 < self.confidence < 1
            or self.seed < 0
            or self.block_size < 1
        ):
            raise ValueError(f"Unusable settings: {self}")

    def intervals(
        self, df: DataFrame, keys: Sequence[str], value_col: str, row_key: Sequence[str]
    ) -> DataFrame:
        """Return ``n_values``, ``mean`` and the confidence bounds ``ci_low`` and ``ci_high`` for each group.

        Null values are ignored, and the bounds are null for a group with a single value. ``row_key``
        identifies rows within a group, which spreads equal values across blocks. The bounds don't
        depend on row order or partitioning.
        """
        hashed = df.where(col(value_col).isNotNull()).withColumn(
            "_lot", lot([*row_key, value_col], self.seed, "bootstrap")
        )
        indexed = with_positions(
            hashed, keys, hash_bucket(df.sparkSession, col("_lot")), ["_lot", value_col]
        )
        blocks = checkpoint(
            indexed.groupBy(
                *keys, "_total", expr(f"_start DIV {self.block_size} AS _block")
            ).agg(
                array_sort(collect_list(col(value_col).cast("double"))).alias("_values")
            )
        )
        is_single_block = col("_total") <= self.block_size
        sums = self._sums(blocks.where(is_single_block)).unionByName(
            _merge_block_sums(self._sums(blocks.where(~is_single_block)))
        )

        tail_rank = max(round(self.resamples * (1 - self.confidence) / 2), 1)
        sorted_sums = sums.withColumn(
            "_ordered", sort_array(F.slice("_sums", 2, self.resamples))
        )
        return sorted_sums.selectExpr(
            *keys,
            "_total AS n_values",
            "_sums[0] / _total AS mean",
            f"if(_total > 1, element_at(_ordered, {tail_rank}) / _total, NULL) AS ci_low",
            f"if(_total > 1, element_at(_ordered, {-tail_rank}) / _total, NULL) AS ci_high",
        )

    def _sums(self, blocks: DataFrame) -> DataFrame:
        """Compute ``_sums`` per block: the sum of its values, followed by its partial sum for each resample."""
        passthrough_schema = blocks.drop("_block", "_values").schema

        def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block_groups = (
                    batch.select(["_total", "_block"])
                    .to_pandas()
                    .groupby(["_total", "_block"])
                )
                for (
                    group_size,
                    block_index,
                ), row_indices in block_groups.indices.items():
                    draw_counts = self._times_drawn(int(group_size), int(block_index))
                    for start in range(0, len(row_indices), BLOCK_BATCH_SIZE):
                        chunk = batch.take(
                            row_indices[start : start + BLOCK_BATCH_SIZE]
                        )
                        sums = (
                            chunk["_values"]
                            .flatten()
                            .to_numpy()
                            .reshape(len(chunk), -1)
                            @ draw_counts.T
                        )
                        sum_lists = pa.ListArray.from_arrays(
                            np.arange(len(chunk) + 1) * len(draw_counts), sums.ravel()
                        )
                        yield chunk.select(passthrough_schema.names).append_column(
                            "_sums", sum_lists
                        )

        return blocks.mapInArrow(
            resample,
            schemas.schema(passthrough_schema, _sums=schemas.DOUBLE_ARRAY_TYPE),
        )

    def _times_drawn(self, group_size: int, block_index: int) -> np.ndarray:
        """Return the draw counts of a block's values: a row of ones, followed by one row per resample.

        Draws are allocated by recursively bisecting the range of blocks. All blocks in a range use the
        same seed for its split, so their counts add up to ``group_size`` in each resample.
        """
        start = 0
        end = math.ceil(group_size / self.block_size)
        n_draws = np.full(self.resamples, group_size)
        while True:
            rng = np.random.default_rng([self.seed, group_size, start, end])
            size = min(end * self.block_size, group_size) - start * self.block_size
            mid = (start + end) // 2
            if end - start == 1:
                return np.vstack(
                    [np.ones(size), rng.multinomial(n_draws, np.full(size, 1 / size))]
                )
            left_draws = rng.binomial(n_draws, (mid - start) * self.block_size / size)
            start, end, n_draws = (
                (start, mid, left_draws)
                if block_index < mid
                else (mid, end, n_draws - left_draws)
            )


def _merge_block_sums(block_sums: DataFrame) -> DataFrame:
    """Sum the ``_sums`` arrays element-wise across the blocks of each group."""
    group_cols = block_sums.drop("_sums").columns
    exploded = block_sums.select(
        *group_cols, posexplode("_sums").alias("_position", "_sum")
    )
    totals = exploded.groupBy(*group_cols, "_position").agg(F.sum("_sum").alias("_sum"))
    return totals.groupBy(*group_cols).agg(
        expr("array_sort(collect_list(struct(_position, _sum)))._sum AS _sums")
    )
