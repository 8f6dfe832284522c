"""Streaming queries that ingest responses, clean listings and fit depreciation curves."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from forecourt import schemas
from forecourt.operators.cleaning import clean_listings
from forecourt.operators.curves import SegmentRegression
from forecourt.operators.listings import get_latest_per_key
from forecourt.operators.responses import PageParser
from forecourt.plans.ingest import ingest_responses
from forecourt.plans.study import prepare_observed_wear
from forecourt.sources.files import StoragePath
from forecourt.sources.tables import PartitionedTable
from forecourt.sources.versioned import VersionedTable
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.inbox import Inbox

CURVES_SCHEMA = schemas.schema(
    make=schemas.STRING_TYPE,
    model=schemas.STRING_TYPE,
    n_rows=schemas.LONG_TYPE,
    slope=schemas.DOUBLE_TYPE,
    intercept=schemas.DOUBLE_TYPE,
    last_date=schemas.DATE_TYPE,
    shard=schemas.LONG_TYPE,
)
NUM_CURVE_SHARDS = 4

# Ages are centred, so any reference date gives the same fit, but the stored moments require it to stay fixed.
AGE_REFERENCE_DATE = date(2022, 1, 1)


def get_curve_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table maintained by ``start_curve_fitting``, with one row per make and model."""
    return PartitionedTable(
        StoragePath(spark, path),
        CURVES_SCHEMA,
        "shard",
        f"pmod(xxhash64(make, model), {NUM_CURVE_SHARDS})",
    )


def start_ingest(
    inbox: Inbox, parser: PageParser, warehouse: Warehouse
) -> StreamingQuery:
    """Start a stream that parses incoming responses into the fetch log and raw table, skipping duplicates."""
    responses_df = inbox.read(schemas.PAGE_RESPONSES)
    return inbox.start(
        responses_df,
        lambda batch_df: ingest_responses(
            batch_df, parser, warehouse, check_all_days=False
        ),
    )


def start_cleaning(
    inbox: Inbox, clean_table: VersionedTable, min_deltas: int = 16
) -> StreamingQuery:
    """Start a stream that cleans incoming raw rows and appends them to the clean table as new row versions.

    A micro-batch appends its rows without reading the table. A daily partition is compacted only when it has
    at least ``min_deltas`` delta writes whose combined size is at least that of its base data. Bytes written and
    retained therefore scale with the input rows, not with the number of batches that touch a partition.
    """

    def append_and_compact(batch_df: DataFrame) -> None:
        affected_days = clean_table.add_versions(clean_listings(batch_df))
        clean_table.compact(
            [day for day in affected_days if clean_table.is_crowded(day, min_deltas)]
        )

    return inbox.start(inbox.read(schemas.RAW_LISTINGS), append_and_compact)


def start_curve_fitting(
    inbox: Inbox, curve_table: PartitionedTable, alpha: float
) -> StreamingQuery:
    """Start a stream that incrementally updates each segment's lasso fit from incoming clean listings.

    The streaming state is one row of moments per segment, so earlier listings are never read again.
    """
    training_df = prepare_observed_wear(
        inbox.read(schemas.LISTINGS), AGE_REFERENCE_DATE
    )
    fits_df = SegmentRegression().fit(
        training_df, [alpha], expr("max(download_date) AS last_date")
    )

    def upsert_curves(updates_df: DataFrame) -> None:
        curve_table.upsert(
            updates_df,
            lambda versions_df: get_latest_per_key(
                versions_df, schemas.SEGMENT_KEY, "n_rows"
            ),
            range(NUM_CURVE_SHARDS),
        )

    return inbox.start(fits_df, upsert_curves)
