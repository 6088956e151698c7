"""Deterministic pseudo-random values.

Each value is a hash of the row's key columns. Unlike ``rand(seed)``, it does not change with the
partitioning or when a failed task is retried.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform(seed: int, salt: str, *key_columns: Column) -> Column:
    """Hash ``key_columns`` to a uniform value in [0, 1). Different salts give independent values."""
    hash_value = F.xxhash64(F.lit(seed).cast("bigint"), F.lit(salt), *key_columns)
    return F.shiftrightunsigned(hash_value, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def scale_to_integer_range(uniform_value: Column, low: int, high: int) -> Column:
    """Scale a uniform value in [0, 1) to an integer from ``low`` to ``high``, inclusive."""
    return (F.floor(uniform_value * (high - low + 1)) + low).cast("bigint")


def scale_to_decimal_range(uniform_value: Column, low: float, high: float) -> Column:
    """Scale a uniform value in [0, 1) to the range ``low`` to ``high``, rounded to two decimal places."""
    hundredths = F.floor((low + uniform_value * (high - low)) * 100 + 0.5)
    return (hundredths.cast("decimal(12,0)") * Decimal("0.01")).cast("decimal(12,2)")
