"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

import itertools
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from forecourt.sources.files import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Writes a DataFrame to shared storage and reads it back.
Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> StoragePath:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    context_checkpoint_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context_checkpoint_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = (
            StoragePath(spark, tempfile.gettempdir()).session_folder("forecourt").path
        )
    if not context_checkpoint_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return StoragePath(spark, checkpoint_dir)


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory on shared storage that is deleted when the application exits."""
    return get_checkpoint_dir(spark).session_folder(prefix).path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute a summary DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet, so that downstream steps benefit from column pruning."""
    return store(rows, f"{create_scratch_dir(rows.sparkSession, 'table')}/rows")


def materialize_and_count(
    rows: DataFrame, condition: str = "true", keep: Materializer = materialize
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count the rows matching a SQL condition in the same pass."""
    observation = Observation()
    return (
        keep(rows.observe(observation, expr(f"count_if({condition}) AS n_rows"))),
        observation.get["n_rows"],
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``Materializer`` whose tables are deleted when the block succeeds, for use in loops and streams."""
    table_ids = itertools.count()
    with get_checkpoint_dir(spark).work_folder("tables") as work_dir:
        yield lambda rows: store(rows, f"{work_dir.path}/{next(table_ids)}")


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a single DataFrame for the duration of the block, using ``scratch_tables``."""
    with scratch_tables(rows.sparkSession) as materializer:
        yield materializer(rows)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path``, backing up any previous version, and read it back."""
    StoragePath(rows.sparkSession, path).replace_with(rows.write.mode("append").parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
