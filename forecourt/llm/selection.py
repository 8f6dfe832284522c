"""Helpers for joining to materialized numeric tables, avoiding shuffles where possible and mitigating skew."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from forecourt.operators.lookups import (
    BROADCAST_SETTING,
    DEFAULT_BROADCAST_BYTES,
    ENTRY_BYTES,
    VALUE_BYTES,
)

# Writes a DataFrame to the shared scratch directory and reads it back.
Materializer = Callable[[DataFrame], DataFrame]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized numeric table if it fits in ``spark.forecourt.broadcastBytes``.

    Larger tables get a sort-merge join hint, which lets Spark split skewed partitions.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    estimated_bytes = df.count() * (ENTRY_BYTES + VALUE_BYTES * len(df.columns))
    return broadcast(df) if estimated_bytes <= max_bytes else df.hint("merge")


def materialize_lookup(agg_df: DataFrame, keep: Materializer) -> DataFrame:
    """Materialize an aggregate with ``keep`` and add a hint for joining it back to its source rows.

    Joining it directly would send all rows for a key to one task, since Spark can't split a
    skewed partition when there is an aggregation between the shuffle and the join.
    """
    return broadcast_if_small(keep(agg_df))
