"""Strict parsers from strings to numbers and dates. Malformed input becomes null.

Spark's casts alone are too lenient: they accept ``NaN``, ``1d`` or ``2022-9``.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, transform, when

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
SCIENTIFIC_PATTERN = DECIMAL_PATTERN + r"(?:[eE][+-]?[0-9]++)?"


def parse_number(text: Column, pattern: str = SCIENTIFIC_PATTERN) -> Column:
    """Parse a string matching ``pattern`` as a finite double, ignoring leading and trailing ASCII whitespace."""
    number = text.try_cast("double")
    return when(
        text.rlike(rf"\A\s*+{pattern}\s*+\z") & (F.abs(number) < math.inf), number
    )


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it.

    A projection containing this expression is compiled into many small methods instead of one. This matters
    when parsing dozens of columns, because the JVM doesn't JIT-compile methods larger than 8,000 bytes.
    """
    return transform(array(value), lambda x: func(x))[0]


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
