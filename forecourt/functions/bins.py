"""Coarse, order-preserving binning of numeric values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log, when

# Offset that makes the logarithm of every positive double positive.
LOG_OFFSET = 746.0
BINS_PER_LOG_UNIT = 64

# Doubles of at least this magnitude have no fractional part and may overflow the integer returned by floor().
MIN_INTEGRAL_DOUBLE = 2.0**52


def magnitude_bin(value: Column) -> Column:
    """Return a non-decreasing log-scale bin index. Bins are about 1.6% wide; under 200,000 cover all doubles."""
    bin_index = floor((log(F.abs(value)) + LOG_OFFSET) * BINS_PER_LOG_UNIT)
    return when(value > 0, bin_index).when(value < 0, -bin_index).when(value == 0, 0)


def bin_start(value: Column, width: Column | float) -> Column:
    """Round the value down to the nearest multiple of ``width``."""
    quotient = value / width
    return (
        when(F.abs(quotient) < MIN_INTEGRAL_DOUBLE, floor(quotient)).otherwise(quotient)
        * width
    )
