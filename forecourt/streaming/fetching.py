"""Streaming queries over the fetch log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr
from pyspark.sql.streaming import StreamingQuery

from forecourt import schemas
from forecourt.functions.dates import hour_start
from forecourt.operators.fetch_log import (
    distinct_requests,
    hourly_summary,
    merge_page_states,
    page_states,
)
from forecourt.operators.listings import get_latest_per_key
from forecourt.sources.files import StoragePath
from forecourt.sources.scratch import materialized
from forecourt.sources.tables import PartitionedTable
from forecourt.streaming.inbox import Inbox

HOURLY_STATS_SCHEMA = schemas.schema(
    hour_start=schemas.TIMESTAMP_NTZ_TYPE,
    n_requests=schemas.LONG_TYPE,
    n_blocked=schemas.LONG_TYPE,
    n_not_found=schemas.LONG_TYPE,
    mean_seconds=schemas.DOUBLE_TYPE,
    max_seconds=schemas.DOUBLE_TYPE,
    fetch_date=schemas.DATE_TYPE,
)
PAGE_STATES_SCHEMA = schemas.schema(
    page_id=schemas.LONG_TYPE,
    last_ts=schemas.TIMESTAMP_NTZ_TYPE,
    last_status=schemas.STRING_TYPE,
    first_live_ts=schemas.TIMESTAMP_NTZ_TYPE,
    last_live_ts=schemas.TIMESTAMP_NTZ_TYPE,
    shard=schemas.LONG_TYPE,
)

# Shard by id range, so shards that hold only inactive pages are never compacted again.
IDS_PER_RANGE = 2**16
NUM_PAGE_SHARDS = 256


def get_hourly_stats_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table maintained by ``start_fetch_monitor``, with one row per clock hour."""
    return PartitionedTable(
        StoragePath(spark, path), HOURLY_STATS_SCHEMA, "fetch_date", "date(hour_start)"
    )


def get_page_state_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table maintained by ``start_page_state_tracking``. Read it with ``read_current_page_states``."""
    shard_expr = f"pmod(page_id DIV {IDS_PER_RANGE}, {NUM_PAGE_SHARDS})"
    return PartitionedTable(
        StoragePath(spark, path), PAGE_STATES_SCHEMA, "shard", shard_expr
    )


def start_fetch_monitor(
    inbox: Inbox, log_table: PartitionedTable, stats_table: PartitionedTable
) -> StreamingQuery:
    """Start a stream that updates hourly request counts and response times from incoming log rows.

    Requests are deduplicated against ``log_table``, which handles arbitrarily late duplicates
    without unbounded streaming state. Only the hours spanned by a micro-batch are recomputed.
    """

    def upsert_hourly_stats(batch_df: DataFrame) -> None:
        log_table.append_new(distinct_requests(batch_df), schemas.FETCH_KEY)
        # Use the first and last microsecond of each request's hour, so that full hours are recomputed.
        start = hour_start(col("request_end_ts"))
        hour_bounds = explode(
            array(start, start + expr("INTERVAL '59:59.999999' MINUTE TO SECOND"))
        )
        extent = log_table.extent_of(
            batch_df.select(hour_bounds.alias("request_end_ts")), "request_end_ts"
        )
        stats_df = hourly_summary(
            log_table.read(extent.partitions).where(extent.covers)
        )
        stats_table.upsert(
            stats_df,
            lambda versions_df: get_latest_per_key(
                versions_df, ["hour_start"], "n_requests"
            ),
            extent.partitions,
        )

    return inbox.start(inbox.read(schemas.FETCH_LOG), upsert_hourly_stats)


def start_page_state_tracking(
    inbox: Inbox, state_table: PartitionedTable, max_writes_per_shard: int = 64
) -> StreamingQuery:
    """Start a stream that tracks each page's latest fetch state from incoming log rows.

    A micro-batch only appends its own states, however many shards its ids span. A shard is compacted to one
    row per page once it exceeds ``max_writes_per_shard`` writes, which bounds the merge-on-read cost.
    """

    def append_and_compact(batch_df: DataFrame) -> None:
        with materialized(page_states(batch_df)) as changes_df:
            state_table.append(changes_df)
            affected_shards = state_table.partitions_of(changes_df)
        if shards_to_compact := [
            shard
            for shard in affected_shards
            if state_table.count_writes(shard) > max_writes_per_shard
        ]:
            state_table.replace_partitions(
                merge_page_states(state_table.read(shards_to_compact))
            )

    return inbox.start(inbox.read(schemas.FETCH_LOG), append_and_compact)


def read_current_page_states(state_table: PartitionedTable) -> DataFrame:
    """Return one row per page by merging the compacted states with the changes appended since."""
    return merge_page_states(state_table.read())
