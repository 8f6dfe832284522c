"""Array column expressions that have no built-in Spark equivalent."""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    substring,
    transform,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it.

    Spark would otherwise re-evaluate it for every array element processed by a lambda in ``func``.
    """
    return transform(array(value), lambda x: func(x))[0]


def total(numbers: Column) -> Column:
    """Return the sum of an integer array, or 0 if it is empty."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Return the cumulative sums of an array: element ``i`` is the sum of elements 0 to ``i``.

    Uses a Hillis-Steele scan, which doubles the offset on each pass and costs O(n log n). Appending
    running totals one at a time would copy the array n times.
    """

    def scan_step(sums: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(
            sums, lambda value, i: value + coalesce(get(sums, i - offset), lit(0))
        )

    def scan(values: Column) -> Column:
        last_step = log2(greatest(size(values), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), values, scan_step)

    return let(numbers, scan)


def to_code_points(text: Column) -> Column:
    """Encode text as UTF-32 (four bytes per character) to give ``slice_code_points`` constant-time indexing."""
    return encode(text, "UTF-32")


def slice_code_points(code_points: Column, start: Column, end: Column) -> Column:
    """Decode the zero-based character range ``[start, end)`` of text encoded by ``to_code_points``."""
    # The decoder strips a leading byte order mark, so prepend one to preserve any that belongs to the text.
    byte_order_mark = lit(codecs.BOM_UTF32_BE)
    return decode(
        concat(
            byte_order_mark, substring(code_points, start * 4 + 1, (end - start) * 4)
        ),
        "UTF-32",
    )
