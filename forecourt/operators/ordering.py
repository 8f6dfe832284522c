"""Row numbering and cumulative positions within groups of any size.

A window function sorts each group in a single task. This module first splits the sort order into
coarse range buckets. Only bucket sizes are accumulated per group, and rows are sorted within each bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lit, shiftright, struct

BUCKETS_PER_TASK = 8


def hash_bucket(spark: SparkSession, hash_col: Column) -> Column:
    """Map a 64-bit hash to ordered, equal-width buckets, with several buckets per shuffle partition."""
    min_buckets = BUCKETS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return shiftright(hash_col, 64 - (min_buckets - 1).bit_length())


def compute_bucket_offsets(
    df: DataFrame, keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Compute the start and end offsets of each ``_bucket`` within its group.

    A bucket covers positions ``_start`` (exclusive) to ``_end`` (inclusive), out of ``_total``.
    ``weight`` is a SQL expression for the number of positions that a row occupies.
    """
    sizes_df = df.groupBy(*keys, "_bucket").agg(expr(f"sum({weight}) AS _size"))
    window_sql = f"PARTITION BY {', '.join(keys)} ORDER BY _bucket"
    cumulative_df = sizes_df.selectExpr(
        "*",
        f"sum(_size) OVER ({window_sql} ROWS UNBOUNDED PRECEDING) AS _end",
        f"sum(_size) OVER ({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _total",
    )
    return cumulative_df.selectExpr(
        *keys, "_bucket", "_end - _size AS _start", "_end", "_total"
    )


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    weight: str = "1",
    predicate: str = "true",
) -> DataFrame:
    """Add each row's position range in its group: ``_start`` (exclusive) to ``_end`` (inclusive), of ``_total``.

    ``bucket`` must be non-decreasing along ``order_by`` and have bounded cardinality.
    ``predicate`` is a SQL filter on the three new columns. It prunes whole buckets first, so it
    must hold for a range of positions whenever it holds for any part of that range.
    """
    group_key = struct(*keys) if keys else lit(0)
    # Wrapping the join keys in structs makes them non-null. Null keys then match, and no null filter is
    # pushed down to just one side of the join, so both sides can reuse the shuffles that produced ``df``.
    bucketed_df = df.withColumns({"_group": group_key, "_bucket": struct(bucket)})
    offsets_df = (
        compute_bucket_offsets(bucketed_df, ["_group"], weight)
        .where(predicate)
        .drop("_end")
    )
    bucket_window = Window.partitionBy("_group", "_bucket").orderBy(*order_by)
    running_total = expr(f"sum({weight})").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed_df.join(offsets_df.hint("shuffle_hash"), ["_group", "_bucket"])
        .withColumn("_end", col("_start") + running_total)
        .withColumn("_start", expr(f"_end - {weight}"))
        .where(predicate)
        .drop("_group", "_bucket")
    )


def numbered(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add a zero-based row number within each group, sorted by ``order_by``."""
    return (
        with_positions(df, keys, bucket, order_by)
        .withColumnRenamed("_start", output_col)
        .drop("_end", "_total")
    )
