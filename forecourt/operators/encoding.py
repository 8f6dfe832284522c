"""Category vocabularies and one-hot encoding."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    lit,
)

from forecourt.operators.listings import normalize_missing
from forecourt.operators.lookups import collect_bounded
from forecourt.operators.ordering import numbered

# Each level takes one element of a dense vector, so this encoding doesn't suit high-cardinality columns.
MAX_LEVELS = 10_000


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows per column and category, including null, in a single scan."""
    unpivoted = normalize_missing(df.select(*columns)).unpivot(
        [], list(columns), "column_name", "category"
    )
    return unpivoted.groupBy("column_name", "category").agg(expr("count(*) AS n_rows"))


def category_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``category_counts`` numbered in encoding order: null first, then by code point."""
    first_char = expr("coalesce(left(category, 1), '')")
    levels = numbered(
        category_counts(df, columns),
        "level_no",
        ["column_name"],
        first_char,
        ["category"],
    )
    return levels.selectExpr(
        "column_name", "int(level_no) AS level_no", "category", "n_rows"
    )


@dataclass(frozen=True)
class Vocabulary:
    """The ordered levels of each categorical column. The first is the baseline and is dropped when encoding."""

    levels: dict[str, list[str | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Vocabulary:
        levels: dict[str, list[str | None]] = {name: [] for name in columns}
        if columns:
            category_rows = collect_bounded(
                category_counts(df, columns), MAX_LEVELS, "categories"
            )
            for row in sorted(category_rows, key=lambda row: row.category or ""):
                levels[row.column_name].append(row.category)
        return cls(levels)

    @property
    def position_names(self) -> list[str]:
        return [
            f"{name}={level}"
            for name, levels in self.levels.items()
            for level in levels[1:]
        ]

    def indicators(self) -> Column:
        """Concatenate the one-hot vectors of all columns. Baseline and unknown values encode as all zeros."""
        return concat(
            array().cast("array<double>"),
            *(
                _block(name, levels[1:])
                for name, levels in self.levels.items()
                if levels[1:]
            ),
        )


def _block(column_name: str, levels: list[str | None]) -> Column:
    """One-hot encode a column by slicing a constant array that has a single 1 padded with zeros."""
    width = len(levels)
    padded = expr(
        f"concat(array_repeat(0D, {width}), array(1D), array_repeat(0D, {width}))"
    )
    position = coalesce(array_position(lit(levels), col(column_name)), lit(0))
    return F.slice(padded, (width + 2 - position).cast("int"), width)
