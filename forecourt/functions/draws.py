"""Deterministic, hash-based random numbers.

Each value is a hash of the seed, a salt and the row's key columns. Unlike ``rand``, it doesn't depend on
how rows are partitioned, so task retries and reruns produce the same value.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64


def lot(key_cols: Sequence[str], seed: int, salt: str) -> Column:
    """Hash the key columns to a uniform 64-bit integer. Different salts give independent values."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def uniform(key_cols: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniform sample from the open interval (0, 1)."""
    return (
        shiftrightunsigned(lot(key_cols, seed, salt), 12).cast("double") + 0.5
    ) / 2.0**52


def standard_normal(key_cols: Sequence[str], seed: int, salt: str) -> Column:
    """Return a standard normal sample, using the Box-Muller transform."""
    radius = sqrt(log(uniform(key_cols, seed, f"{salt} radius")) * -2.0)
    return radius * cos(uniform(key_cols, seed, f"{salt} angle") * math.tau)
