"""Exact medians for groups of any size.

Spark's ``median`` collects all distinct values of a group in one buffer. This module uses value
counts to locate the narrow bucket that contains the median, and sorts only that bucket.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from forecourt.functions.bins import magnitude_bin
from forecourt.functions.missing import quoted
from forecourt.operators.ordering import with_positions
from forecourt.schemas import SEGMENT_KEY

CONTAINS_MEDIAN = "2 * _start <= _total AND 2 * _end >= _total"

# A KLL sketch of this size has a rank error under 0.3% at the median, with 99% confidence.
SKETCH_SIZE = 1000


def compute_grouped_medians(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``n_rows`` and the median of each column's non-null values per group. Null keys form groups too."""
    return _medians_from_counts(_count_values(rows, keys, columns), keys, columns)


def rolled_up_medians(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact medians per model, per make (null model) and overall (null make and model).

    The table is scanned once; higher rollup levels are aggregated from the model-level value counts.
    """
    counts_df = _expand_rollup_levels(_count_values(rows, SEGMENT_KEY, columns))
    placeholder_df = rows.sparkSession.sql(
        "SELECT 0 AS _column, 0D AS _value, 0L AS _count"
    )
    totals_df = (
        counts_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy(*SEGMENT_KEY, "_column", "_value")
        .agg(expr("sum(_count) AS _count"))
    )
    return _medians_from_counts(totals_df, SEGMENT_KEY, columns)


def rolled_up_median_estimates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate ``rolled_up_medians`` with a KLL sketch per model and column, merged for the higher levels."""
    quoted_cols = [quoted(name) for name in columns]
    sketches_df = rows.groupBy(*SEGMENT_KEY).agg(
        expr("count(*) AS n_rows"),
        *(
            expr(f"kll_sketch_agg_double(double({name}), {SKETCH_SIZE}) AS {name}")
            for name in quoted_cols
        ),
    )
    placeholder_df = rows.sparkSession.sql("SELECT 0L AS n_rows")
    merged_df = (
        _expand_rollup_levels(sketches_df)
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy(*SEGMENT_KEY)
        .agg(
            expr("sum(n_rows) AS n_rows"),
            *(
                expr(f"kll_merge_agg_double({name}, {SKETCH_SIZE}) AS {name}")
                for name in quoted_cols
            ),
        )
    )
    median_template = "if(kll_sketch_get_n_double({0}) > 0, kll_sketch_get_quantile_double({0}, 0.5D), NULL) AS {0}"
    return merged_df.selectExpr(
        *SEGMENT_KEY, "n_rows", *map(median_template.format, quoted_cols)
    )


def _count_values(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count each value per group and column. Column 0 is a constant, so its count is the group size."""
    values_sql = ", ".join(["0D", *(f"double({quoted(name)})" for name in columns)])
    return (
        rows.selectExpr(*keys, f"posexplode(array({values_sql})) AS (_column, _value)")
        .where("_value IS NOT NULL AND NOT isnan(_value)")
        .groupBy(*keys, "_column", "_value")
        .agg(expr("count(*) AS _count"))
    )


def _expand_rollup_levels(rows: DataFrame) -> DataFrame:
    """Emit each row once per rollup level with non-null keys, setting the finer-grained keys to null."""
    depths_sql = "explode(sequence(0, CASE WHEN make IS NULL THEN 0 WHEN model IS NULL THEN 1 ELSE 2 END))"
    rollup_keys = {
        "make": expr("if(_depth > 0, make, NULL)"),
        "model": expr("if(_depth > 1, model, NULL)"),
    }
    return (
        rows.selectExpr("*", f"{depths_sql} AS _depth")
        .withColumns(rollup_keys)
        .drop("_depth")
    )


def _medians_from_counts(
    counts_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    middle_values_df = with_positions(
        counts_df,
        [*keys, "_column"],
        magnitude_bin(col("_value")),
        ["_value"],
        "_count",
        CONTAINS_MEDIAN,
    )
    return middle_values_df.groupBy(*keys).agg(
        expr("max(_total) AS n_rows"),
        *(
            expr(f"avg(_value) FILTER (WHERE _column = {position}) AS {quoted(name)}")
            for position, name in enumerate(columns, start=1)
        ),
    )
