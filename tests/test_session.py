import threading
import time

import pytest

from forecourt.session import map_concurrently, first_call_alone


def test_map_concurrently_preserves_order_and_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "pricing")
    try:
        results = map_concurrently(
            spark,
            lambda n: (n, context.getLocalProperty("owner")),
            range(12),
            at_once=3,
        )
    finally:
        context.setLocalProperty("owner", None)
    assert results == [(n, "pricing") for n in range(12)]


def test_map_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0, 2])


def test_later_calls_block_until_first_completes_then_run_concurrently(spark):
    events = []
    barrier = threading.Barrier(3, timeout=30)

    @first_call_alone
    def record_events(_: int) -> None:
        events.append("start")
        if len(events) == 1:
            time.sleep(0.3)
        else:
            barrier.wait()
        events.append("end")

    map_concurrently(spark, record_events, range(4))
    assert events == ["start", "end"] + ["start"] * 3 + ["end"] * 3
