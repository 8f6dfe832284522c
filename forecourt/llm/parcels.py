"""Shuffle large numbers of small integer records by packing them into a few compressed rows.

Spark's per-row overhead far outweighs a payload of a few integers. Records are therefore stored as a matrix with
one row per field and one column per record, and records for the same bucket are shuffled as one compressed block.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.words import mix64

PACKED_SCHEMA = "bucket long, n_fields long, n_records long, content binary"
CODEC = "zstd"
BYTES_PER_VALUE = 8


def pack_records(
    records: np.ndarray, keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Hash-partition records by key and return one compressed block per non-empty bucket."""
    bucket_ids = (mix64(keys.astype(np.uint64)) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order].astype(np.int64)
    bounds = np.flatnonzero(np.diff(bucket_ids, prepend=-1, append=-1))
    payloads = pa.array(
        [
            _compress_records(records.take(order[start:end], axis=1))
            for start, end in pairwise(bounds)
        ],
        pa.binary(),
    )
    shape_columns = {
        "n_fields": np.full(len(payloads), len(records)),
        "n_records": np.diff(bounds),
    }
    return pa.record_batch(
        {"bucket": bucket_ids[bounds[:-1]], **shape_columns, "content": payloads}
    )


def deliver(blocks: DataFrame) -> DataFrame:
    """Repartition and sort blocks by bucket. They are costly to process for their size, so partitions aren't coalesced."""
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartitionById(
        n_partitions, (blocks["bucket"] % n_partitions).cast("int")
    ).sortWithinPartitions("bucket")


def unpack_records(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield one matrix of records per bucket from batches sorted by bucket."""
    blocks = (block for batch in batches for block in batch.to_pylist())
    for _, bucket_blocks in groupby(blocks, itemgetter("bucket")):
        yield np.hstack(
            [
                _decompress_records(
                    block["content"], block["n_fields"], block["n_records"]
                )
                for block in bucket_blocks
            ]
        )


def _compress_records(records: np.ndarray) -> bytes:
    """Delta-encode the first field in place, split the values into byte planes and compress them."""
    records[0] = np.diff(records[0], prepend=0)
    byte_planes = (
        records.view(np.uint8).reshape(*records.shape, BYTES_PER_VALUE).swapaxes(1, 2)
    )
    return pa.compress(byte_planes.tobytes(), CODEC, asbytes=True)


def _decompress_records(payload: bytes, n_fields: int, n_records: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(payload, n_fields * BYTES_PER_VALUE * n_records, CODEC), np.uint8
    )
    records = (
        byte_planes.reshape(n_fields, BYTES_PER_VALUE, n_records)
        .swapaxes(1, 2)
        .copy()
        .view(np.int64)[..., 0]
    )
    records[0] = np.cumsum(records[0])
    return records
