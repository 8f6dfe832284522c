"""Spark session setup and helpers for running jobs."""

import sys
import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import wraps
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# The JVM does not JIT-compile methods whose bytecode exceeds this limit.
HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
JIT_METHOD_LIMIT_BYTES = 8000


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with the recommended settings, none of which is required."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("forecourt")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def set_huge_method_limit(spark: SparkSession) -> None:
    """Keep generated methods for wide stages small enough to JIT-compile, unless a limit is already configured."""
    if spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(HUGE_METHOD_LIMIT_KEY, str(JIT_METHOD_LIMIT_BYTES))


def map_concurrently(
    spark: SparkSession,
    function: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Apply ``function`` to each item in a thread pool, so the resulting Spark jobs run concurrently.

    Each thread inherits the caller's job group and tags, so cancelling by group or tag still stops all jobs.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(function), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)


def first_call_alone(function: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate ``function`` to run under a lock until one call succeeds, then allow concurrent calls."""
    lock = threading.Lock()
    succeeded = threading.Event()

    @wraps(function)
    def wrapper(*args: Any) -> Result:
        with lock:
            if not succeeded.is_set():
                result = function(*args)
                succeeded.set()
                return result
        return function(*args)

    return wrapper


def create_local_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side records, using Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
